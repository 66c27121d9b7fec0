"""Table changes: idempotent appends, keyed updates and the audit log.

Parquet tables have no row-level update, so a change produces the table's new
snapshot (written next to the old one) plus, for audited tables, one log row
per changed row. Keyed appends skip keys the table already holds, which makes a
retried batch add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.columns import ts_lit
from brigade.operators.quality import apply_defaults


def append_rows(stored: DataFrame, batch: DataFrame, table: str, key: str, as_of: str) -> DataFrame:
    """The table after appending ``batch``: defaults filled, one copy per key.

    Rows whose key the table already holds are skipped, so appending the same
    batch twice changes nothing.
    """
    rows = apply_defaults(batch, table, as_of).select(*stored.columns).dropDuplicates([key])
    new = rows.join(stored.select(key), key, "left_anti")
    return stored.unionByName(new)


def new_rows(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The rows of ``batch`` whose key ``stored`` does not hold yet, one per key."""
    return batch.dropDuplicates([key]).join(stored.select(key), key, "left_anti")


def apply_updates(df: DataFrame, changes: DataFrame, key: str, as_of: str) -> DataFrame:
    """Matched rows take the change set's values, nulls included, and ``updated_at = as_of``.

    ``changes`` holds the key and the columns to set. A matched row gets a new
    ``updated_at`` even when no value changed; unmatched rows keep every value.
    """
    cols = [c for c in changes.columns if c != key]
    tagged = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_matched"))
    joined = df.join(tagged, key, "left")
    matched = F.col("_matched").isNotNull()
    out = []
    for c in df.columns:
        if c in cols:
            out.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(matched, ts_lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def audit_changes(before: DataFrame, after: DataFrame, changed_keys: DataFrame, table: str, key: str,
                  as_of: str) -> DataFrame:
    """One log row per updated row, with the whole row before and after as JSON.

    Null values stay in the JSON as explicit keys.
    """
    opts = {"ignoreNullFields": "false"}
    old = before.select(F.col(key).alias("row_id"), F.to_json(F.struct(*before.columns), opts).alias("old_row"))
    new = after.select(F.col(key).alias("row_id"), F.to_json(F.struct(*after.columns), opts).alias("new_row"))
    keys = changed_keys.select(F.col(key).alias("row_id")).distinct()
    return keys.join(old, "row_id").join(new, "row_id").select(
        F.lit(table).alias("table_name"), "row_id", ts_lit(as_of).alias("changed_at"), "old_row", "new_row"
    )
