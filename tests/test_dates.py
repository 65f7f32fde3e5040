"""Days and hours of arrival are UTC in any session time zone."""

from __future__ import annotations

import pytest

from tallyspark.functions.dates import utc_date, utc_hour


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_utc_day_and_hour(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("SELECT timestamp'2024-01-01 23:45:10 UTC' AS t, timestamp'1969-12-31 22:10:00 UTC' AS old").select(
            utc_date("t").cast("string"), utc_hour("t").cast("long"), utc_date("old").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(row) == ("2024-01-01", 1704150000, "1969-12-31")
