"""The four raw shop extracts: declared columns, schema validation and reading.

Each extract is one Parquet file or folder per table (``<dir>/<name>.parquet``).
Only the footer is read to validate a schema, so validation costs no scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

RAW_TABLES = ("users", "products", "shop_orders", "order_items")

# Columns each job needs from each extract, with the type it expects.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "users": [
        ("id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("gender", "string"),
        ("age", "bigint"),
        ("city", "string"),
        ("state", "string"),
        ("country", "string"),
        ("created_at", "timestamp"),
        ("traffic_source", "string"),
    ],
    "products": [
        ("id", "bigint"),
        ("name", "string"),
        ("category", "string"),
        ("brand", "string"),
        ("department", "string"),
        ("cost", "double"),
        ("retail_price", "double"),
    ],
    "shop_orders": [
        ("order_id", "bigint"),
        ("user_id", "bigint"),
        ("status", "string"),
        ("created_at", "timestamp"),
        ("returned_at", "timestamp"),
        ("shipped_at", "timestamp"),
        ("num_of_item", "bigint"),
    ],
    "order_items": [
        ("id", "bigint"),
        ("order_id", "bigint"),
        ("user_id", "bigint"),
        ("product_id", "bigint"),
        ("status", "string"),
        ("created_at", "timestamp"),
        ("sale_price", "double"),
    ],
}

# Full schemas of the extracts as the shop publishes them; used for streams,
# which need a schema up front, and for building empty or test tables.
_T = {"bigint": LongType(), "string": StringType(), "double": DoubleType(), "timestamp": TimestampType()}


def _schema(cols: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, _T[t], True) for n, t in cols])


DECLARED_SCHEMAS: dict[str, StructType] = {
    "users": _schema(
        [
            ("id", "bigint"),
            ("first_name", "string"),
            ("last_name", "string"),
            ("email", "string"),
            ("age", "bigint"),
            ("gender", "string"),
            ("state", "string"),
            ("street_address", "string"),
            ("postal_code", "string"),
            ("city", "string"),
            ("country", "string"),
            ("latitude", "double"),
            ("longitude", "double"),
            ("traffic_source", "string"),
            ("created_at", "timestamp"),
        ]
    ),
    "products": _schema(
        [
            ("id", "bigint"),
            ("cost", "double"),
            ("category", "string"),
            ("name", "string"),
            ("brand", "string"),
            ("retail_price", "double"),
            ("department", "string"),
            ("sku", "string"),
            ("distribution_center_id", "bigint"),
        ]
    ),
    "shop_orders": _schema(
        [
            ("order_id", "bigint"),
            ("user_id", "bigint"),
            ("status", "string"),
            ("gender", "string"),
            ("created_at", "timestamp"),
            ("returned_at", "timestamp"),
            ("shipped_at", "timestamp"),
            ("delivered_at", "timestamp"),
            ("num_of_item", "bigint"),
        ]
    ),
    "order_items": _schema(
        [
            ("id", "bigint"),
            ("order_id", "bigint"),
            ("user_id", "bigint"),
            ("product_id", "bigint"),
            ("inventory_item_id", "bigint"),
            ("status", "string"),
            ("created_at", "timestamp"),
            ("shipped_at", "timestamp"),
            ("delivered_at", "timestamp"),
            ("returned_at", "timestamp"),
            ("sale_price", "double"),
        ]
    ),
}


class SchemaError(ValueError):
    """A raw extract lacks a required column or carries an unusable type."""


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _type_ok(found: str | None, expected: str) -> bool:
    if found is None:
        return False
    return found == expected or (expected == "timestamp" and found == "timestamp_ntz")


def schema_report(spark: SparkSession, data_dir: str, tables=RAW_TABLES) -> DataFrame:
    """One row per required column: expected type, type found in the file, ok flag.

    Reads Parquet footers only. ``found_type`` is NULL when the column is missing.
    """
    rows = []
    for name in tables:
        found = {f.name: f.dataType.simpleString() for f in spark.read.parquet(raw_path(data_dir, name)).schema}
        for column, expected in REQUIRED_COLUMNS[name]:
            got = found.get(column)
            rows.append((name, column, expected, got, _type_ok(got, expected)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, found_type string, ok boolean"
    )


def check_schema(df: DataFrame, name: str) -> None:
    """Raise SchemaError when ``df`` lacks a required column of table ``name``."""
    found = {f.name: f.dataType for f in df.schema}
    problems = []
    for column, expected in REQUIRED_COLUMNS[name]:
        got = found.get(column)
        if got is None:
            problems.append(f"{name}.{column} is missing")
        elif not _type_ok(got.simpleString(), expected):
            problems.append(f"{name}.{column} is {got.simpleString()}, expected {expected}")
    if problems:
        raise SchemaError("; ".join(problems))


def _normalise_timestamps(df: DataFrame) -> DataFrame:
    """Read wall-clock (NTZ) timestamps as UTC instants so dates do not move.

    Casting NTZ to an instant reads the wall clock in the session zone;
    shifting by that zone's offset turns it into the same wall clock in UTC.
    """
    ntz = [f.name for f in df.schema if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    zone = F.current_timezone()
    return df.withColumns({c: F.from_utc_timestamp(F.col(c).cast("timestamp"), zone) for c in ntz})


def read_raw(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw extract with every source column kept.

    Fails with SchemaError when a required column is missing or unusable.
    """
    df = spark.read.parquet(raw_path(data_dir, name))
    if validate:
        check_schema(df, name)
    return _normalise_timestamps(df)


def read_all_raw(spark: SparkSession, data_dir: str, validate: bool = True) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name, validate) for name in RAW_TABLES}
