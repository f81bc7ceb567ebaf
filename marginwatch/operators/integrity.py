"""Integrity of the raw extracts: orphans, count mismatches, status conflicts,
bad rows set aside, and a per-column profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from marginwatch.functions.columns import is_invalid_status

# (relation, child table, child column, parent table, parent column)
RELATIONS = [
    ("items_to_orders", "order_items", "order_id", "shop_orders", "order_id"),
    ("items_to_users", "order_items", "user_id", "users", "id"),
    ("items_to_products", "order_items", "product_id", "products", "id"),
    ("orders_to_users", "shop_orders", "user_id", "users", "id"),
]


def relation_report(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Orphan rows, NULL references and unreferenced parents of one relation.

    Child references are first counted per value (a partial aggregate), so a
    hot reference such as a reseller's user id is one row in the join; one
    full outer join of references and parent keys then yields all three counts.
    """
    refs = child.groupBy(F.col(child_col).alias("_ref")).agg(F.count(F.lit(1)).alias("_rows"))
    keys = (
        parent.where(F.col(parent_col).isNotNull())
        .select(F.col(parent_col).alias("_ref"))
        .distinct()
        .withColumn("_parent", F.lit(True))
    )
    joined = refs.join(keys, "_ref", "full_outer")
    has_rows = F.col("_rows").isNotNull()
    no_parent = F.col("_parent").isNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_ref").isNotNull() & has_rows & no_parent, F.col("_rows"))), F.lit(0))
        .cast("bigint")
        .alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull() & has_rows, F.col("_rows"))), F.lit(0))
        .cast("bigint")
        .alias("null_reference_rows"),
        F.count_if(~no_parent & ~has_rows).alias("unreferenced_parents"),
    )


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per relation between the raw tables."""
    parts = [
        relation_report(tables[child], ccol, tables[parent], pcol).select(
            F.lit(name).alias("relation"), "orphan_rows", "null_reference_rows", "unreferenced_parents"
        )
        for name, child, ccol, parent, pcol in RELATIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_item_count_reconciliation(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose recorded item count differs from the distinct items received."""
    recorded = orders.where(F.col("order_id").isNotNull()).select("order_id", "num_of_item").distinct()
    actual = (
        order_items.where(F.col("order_id").isNotNull() & F.col("id").isNotNull())
        .groupBy("order_id")
        .agg(F.count_distinct("id").alias("actual_items"))
    )
    joined = recorded.join(actual, "order_id", "left").select(
        "order_id",
        F.col("num_of_item").alias("recorded_items"),
        F.coalesce("actual_items", F.lit(0)).cast("bigint").alias("actual_items"),
    )
    return joined.where(F.col("recorded_items").isNull() | (F.col("recorded_items") != F.col("actual_items")))


def status_mismatch_items(current_items: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Current items whose status differs from their current order's status
    (two NULLs agree; text compared exactly)."""
    orders = current_orders.select("order_id", F.col("status").alias("order_status"))
    return (
        current_items.select("id", "order_id", F.col("status").alias("item_status"))
        .join(orders, "order_id")
        .where(~F.col("item_status").eqNullSafe(F.col("order_status")))
        .select("id", "order_id", "item_status", "order_status")
    )


def quarantine_rules(tables: dict[str, DataFrame]) -> dict[str, list[tuple[str, Column | DataFrame]]]:
    """Rules per raw table: (reason, predicate) or (reason, DataFrame of bad rows)."""
    products = tables["products"]
    items = tables["order_items"]
    known = products.where(F.col("id").isNotNull()).select(F.col("id").alias("product_id")).distinct()
    unknown_product = items.where(F.col("product_id").isNotNull()).join(known, "product_id", "left_anti")
    return {
        "users": [("null_id", F.col("id").isNull())],
        "products": [
            ("null_id", F.col("id").isNull()),
            ("null_cost", F.col("cost").isNull()),
            ("null_retail_price", F.col("retail_price").isNull()),
        ],
        "shop_orders": [
            ("null_id", F.col("order_id").isNull()),
            ("invalid_status", is_invalid_status("status")),
        ],
        "order_items": [("null_id", F.col("id").isNull()), ("unknown_product", unknown_product)],
    }


def quarantined_rows(table: DataFrame, rules: list) -> DataFrame:
    """Every bad row of one table with its reason; a row breaking two rules
    appears twice."""
    parts = []
    for reason, rule in rules:
        bad = table.where(rule) if isinstance(rule, Column) else rule.select(*table.columns)
        parts.append(bad.withColumn("reason", F.lit(reason)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Null, blank and distinct counts and the value range of every column.

    Two aggregate passes per table: plain counts and ranges in one, the exact
    distinct counts of all columns in the other (Spark expands each row once per
    column for those; keeping the plain aggregates out of that expansion makes
    the expanded rows narrow). Each pass yields one row, unpivoted to one row
    per column and joined by column position.
    """

    def as_text(value, field):
        if isinstance(field.dataType, TimestampType):
            # Instants are written as their UTC wall clock, whatever the session zone.
            utc = F.to_utc_timestamp(value, F.current_timezone())
            return F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return value.cast("string")

    fields = list(df.schema)
    plain = [F.count(F.lit(1)).alias("_total")]
    for i, field in enumerate(fields):
        c = F.col(f"`{field.name}`")
        is_string = isinstance(field.dataType, StringType)
        blank = F.count_if(F.regexp_like(c, F.lit(r"^\s*$"))) if is_string else F.lit(0).cast("bigint")
        plain += [
            F.count_if(c.isNull()).alias(f"_null{i}"),
            blank.alias(f"_blank{i}"),
            as_text(F.min(c), field).alias(f"_min{i}"),
            as_text(F.max(c), field).alias(f"_max{i}"),
        ]
    ranges = df.agg(*plain).select(
        F.col("_total"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pos"),
                        F.lit(field.name).alias("column_name"),
                        F.col(f"_null{i}").alias("null_rows"),
                        F.col(f"_blank{i}").cast("bigint").alias("blank_rows"),
                        F.col(f"_min{i}").alias("min_value"),
                        F.col(f"_max{i}").alias("max_value"),
                    )
                    for i, field in enumerate(fields)
                ]
            )
        ).alias("r"),
    ).select("_total", "r.*")
    distinct = df.agg(*[F.count_distinct(F.col(f"`{f.name}`")).alias(f"_d{i}") for i, f in enumerate(fields)]).select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("pos"), F.col(f"_d{i}").alias("distinct_values")) for i in range(len(fields))])
        ).alias("d")
    ).select("d.*")
    return ranges.join(distinct, "pos").orderBy("pos").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("_total").alias("total_rows"),
        "null_rows",
        "blank_rows",
        "distinct_values",
        "min_value",
        "max_value",
    )
