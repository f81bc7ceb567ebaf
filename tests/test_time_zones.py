"""Calendar dates and profile text do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F

from marginwatch.functions.columns import utc_date
from marginwatch.operators.integrity import column_profile
from marginwatch.sources.raw import _normalise_timestamps


@pytest.fixture
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda tz: spark.conf.set("spark.sql.session.timeZone", tz)
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_dates_and_text_are_utc(spark, zone, tz):
    zone(tz)
    df = spark.sql(
        "SELECT timestamp_ntz'2024-03-31 23:30:00' AS wall, timestamp'2024-03-31 23:30:00 UTC' AS instant"
    )
    normal = _normalise_timestamps(df)
    row = normal.select(
        (F.unix_micros("wall") == F.unix_micros("instant")).alias("same"), utc_date("instant").alias("d")
    ).first()
    assert row["same"] and str(row["d"]) == "2024-03-31"
    text = column_profile("t", normal).where("column_name = 'instant'").first()["min_value"]
    assert text == "2024-03-31 23:30:00.000000"
