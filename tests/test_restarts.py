"""Jobs and streams that stop between two writes, or between batches, and run again."""

import random

import pytest
from brigade.plans import jobs
from brigade.sources import sinks
from brigade.sources.tables import Tables
from brigade.streaming import incremental


class Stopped(Exception):
    pass


def stop_after(monkeypatch, name, writes):
    """Let ``sinks.<name>`` work ``writes`` times and fail from then on."""
    real, done = getattr(sinks, name), []

    def write(*args, **kwargs):
        if len(done) == writes:
            raise Stopped
        done.append(1)
        return real(*args, **kwargs)

    monkeypatch.setattr(sinks, name, write)


def stored(spark, out, *names):
    return {n: sorted(map(str, spark.read.parquet(f"{out}/{n}").collect())) for n in names}


def test_intake_stopped_between_writes_is_mended_by_a_rerun(spark, sf0001, tmp_path):
    names = "customer_orders", "order_items", "create_order_rejects", "inventory_items"
    t = Tables(spark, sf0001)
    jobs.order_intake(t, f"{tmp_path}/whole")
    whole = stored(spark, f"{tmp_path}/whole", *names)
    before = sorted(map(str, t.inventory_items.collect()))
    assert whole["customer_orders"] and whole["inventory_items"] != before
    for name, writes in (("append_new", 1), ("write_table", 0)):
        out = f"{tmp_path}/{name}{writes}"
        with pytest.MonkeyPatch.context() as patch:
            stop_after(patch, name, writes)
            with pytest.raises(Stopped):
                jobs.order_intake(t, out)
        jobs.order_intake(t, out)
        assert stored(spark, out, *names) == whole
    jobs.order_intake(t, out)
    assert stored(spark, out, *names) == whole


def test_streams_without_a_counted_row_give_an_empty_result(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    t.raw("customer_orders").where("status = 'pending'").write.parquet(f"{tmp_path}/orders")
    t.raw("order_requests").where("kind = 'create_order'").write.parquet(f"{tmp_path}/requests")
    assert incremental.streaming_daily_revenue(spark, f"{tmp_path}/orders", t.restaurants, f"{tmp_path}/a").count() == 0
    assert incremental.streaming_status_updates(spark, f"{tmp_path}/requests", t, f"{tmp_path}/b").count() == 0


def test_a_second_reorder_run_of_the_day_adds_nothing(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    first = [df.count() for df in jobs.reorder_stock(t, str(tmp_path))]
    assert first[0] > 0 and [df.count() for df in jobs.reorder_stock(t, str(tmp_path))] == first
