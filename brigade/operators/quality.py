"""Data-quality checks and repairs: repeats, row rules, uniqueness, references, defaults.

Each check is one scan per table: the row rules of a table are evaluated as an
array of rule names and exploded, so a table is read once however many rules
it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.columns import stable_id, ts_lit
from brigade.sources.schema import (
    ALLOWED,
    FOREIGN_KEYS,
    KEYS,
    KITCHEN_NOT_NULL,
    MAX_LENGTH,
    NOT_NULL,
    SCHEMAS,
    TABLES,
)
from brigade.sources.tables import Tables


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Every distinct row once; rows are repeats only when all columns are equal (nulls too)."""
    return df.distinct()


def _rules(table: str, columns: list[str]) -> list:
    """(rule name, broken-condition) pairs for one table."""
    rules = []
    for c in NOT_NULL.get(table, []):
        rules.append((f"{c}:not_null", F.col(c).isNull()))
    for c in columns:
        if c in MAX_LENGTH:
            rules.append((f"{c}:too_long", F.length(F.col(c)) > MAX_LENGTH[c]))
    for (tab, c), values in ALLOWED.items():
        if tab == table:
            rules.append((f"{c}:not_allowed", ~F.col(c).isin(*values)))
    ranges = {
        "menu_items": [("price", F.col("price") < 0), ("cost", F.col("cost") < 0)],
        "order_items": [("quantity", F.col("quantity") <= 0)],
        "reviews": [("rating", ~F.col("rating").between(1, 5))],
    }
    for c, broken in ranges.get(table, []):
        rules.append((f"{c}:out_of_range", broken))
    return rules


def _violations(df: DataFrame, table: str, key: str, rules: list) -> DataFrame:
    flags = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))
    return (
        df.select(F.col(key).cast("string").alias("row_id"), F.explode(flags).alias("rule"))
        .select(F.lit(table).alias("table_name"), "row_id", "rule")
    )


def kitchen_rows(t: Tables) -> DataFrame:
    return t.restaurants.select(F.col("id").alias("restaurant_id"), F.explode("kitchens").alias("k")).select(
        "restaurant_id", "k.*"
    )


def kitchen_violations(kitchens: DataFrame) -> DataFrame:
    rules = [(f"{c}:not_null", F.col(c).isNull()) for c in KITCHEN_NOT_NULL]
    rules.append(("capacity:out_of_range", F.col("capacity") <= 0))
    rules.append(("safety_rating:out_of_range", ~F.col("safety_rating").between(1, 5)))
    return _violations(kitchens, "kitchens", "id", rules)


def table_violations(df: DataFrame, table: str) -> DataFrame:
    return _violations(df, table, KEYS[table], _rules(table, df.columns))


def check_rows(t: Tables) -> DataFrame:
    """Every (table, row id, rule) broken by a row; a rule on a null value passes except not_null."""
    out = kitchen_violations(kitchen_rows(t))
    for table in TABLES:
        out = out.unionByName(table_violations(t.table(table), table))
    return out.distinct()


def check_unique(t: Tables) -> DataFrame:
    """Key and email values held by two or more distinct rows."""
    checks = [(table, KEYS[table], t.raw(table).distinct()) for table in TABLES]
    checks.append(("kitchens", "id", t.raw("restaurants").distinct().select(F.explode("kitchens").alias("k"))
                   .select("k.*").distinct()))
    checks.append(("customers", "email", t.raw("customers").distinct()))
    checks.append(("staff", "email", t.raw("staff").distinct()))
    out = None
    for table, column, rows in checks:
        dup = (
            rows.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= 2)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
        )
        out = dup if out is None else out.unionByName(dup)
    return out


def check_references(t: Tables) -> DataFrame:
    """Rows whose non-null foreign key names no parent row."""
    out = None
    for child, column, parent in FOREIGN_KEYS:
        parents = t.table(parent).select(F.col("id").alias("_parent"))
        rows = t.table(child).where(F.col(column).isNotNull())
        missing = rows.join(parents, rows[column] == parents["_parent"], "left_anti").select(
            F.lit(child).alias("table_name"),
            F.col("id").alias("row_id"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_value"),
        )
        out = missing if out is None else out.unionByName(missing)
    return out.distinct()


# Declared defaults: column -> default, applied only when the column is absent.
DEFAULTS = {
    "restaurants": {"status": "active"},
    "menu_items": {"availability": True},
}


def apply_defaults(df: DataFrame, table: str, as_of: str) -> DataFrame:
    """Fill the declared columns a source omitted; an explicit null stays null.

    Missing ids are generated from the row's content and, among identical
    rows, its number, so a rerun gives the same ids; both timestamps default to ``as_of``.
    """
    schema = SCHEMAS[table]
    present = set(df.columns)
    out = df
    for field in schema.fields:
        if field.name in present:
            continue
        if field.name in ("created_at", "updated_at"):
            value = ts_lit(as_of)
        elif field.name == KEYS[table] == "id":
            content = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
            copy = F.row_number().over(Window.partitionBy(content).orderBy(content))
            value = stable_id(table, F.concat(content, F.when(copy > 1, copy.cast("string")).otherwise("")))
        elif field.name in DEFAULTS.get(table, {}):
            value = F.lit(DEFAULTS[table][field.name])
        else:
            value = F.lit(None)
        out = out.withColumn(field.name, value.cast(field.dataType))
    return out.select(*schema.fieldNames())
