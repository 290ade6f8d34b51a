import datetime as dt
import math

from pyspark.sql import functions as F

from curata.functions.columns import normalize_key, parse_reading, parse_utc_timestamp, release_celsius


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).first()["x"]


def test_reading_accepts_decimals_and_words_only(spark):
    assert _one(spark, parse_reading, " 12.5 ") == 12.5
    assert _one(spark, parse_reading, "-.5e2") == -50.0
    assert math.isnan(_one(spark, parse_reading, "nan"))
    assert _one(spark, parse_reading, "-Infinity") == float("-inf")
    assert _one(spark, parse_reading, "INF") == float("inf")
    for bad in ["12d", "0x1p3", "1_000", "21,5", "\t5", "", None, "5\n"]:
        assert _one(spark, parse_reading, bad) is None, bad


def test_timestamps_are_strict_utc_wall_clock(spark):
    assert _one(spark, parse_utc_timestamp, "2026-1-5T9:3:7Z") == dt.datetime(2026, 1, 5, 9, 3, 7)
    assert _one(spark, parse_utc_timestamp, " 2026-02-01T10:00:00Z ") == dt.datetime(2026, 2, 1, 10, 0, 0)
    for bad in ["2026-02-30T00:00:00Z", "2026-01-01T24:00:00Z", "2026-01-01T00:00:00.5Z", "2026-01-01T00:00:00+01:00", "2026-01-01 00:00:00Z", "epoch", "26-01-01T00:00:00Z"]:
        assert _one(spark, parse_utc_timestamp, bad) is None, bad


def test_keys_trim_spaces_only_and_upper_case(spark):
    assert _one(spark, normalize_key, " r0000000001 ") == "R0000000001"
    assert _one(spark, normalize_key, "\tr1") == "\tR1"
    assert _one(spark, normalize_key, "celsius") == "CELSIUS"
    assert _one(spark, normalize_key, "é") == "É"


def test_release_rounding_is_half_away_from_zero_on_the_double(spark):
    from decimal import Decimal

    assert _one(spark, release_celsius, 1.005, "double") == Decimal("1.00")
    assert _one(spark, release_celsius, 0.125, "double") == Decimal("0.13")
    assert _one(spark, release_celsius, -0.125, "double") == Decimal("-0.13")


def test_timestamps_follow_the_calendar_and_are_not_split(spark):
    # Made-up times at the edges of the calendar.
    texts = ["2024-02-29T12:00:00Z", "1900-02-29T12:00:00Z", "2026-13-01T00:00:00Z", "2026-01-01T24:00:00Z", "2026-01-01T00:60:00Z", "9999-12-31T23:59:59Z"]
    times = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", parse_utc_timestamp("t").alias("t"))
    real = [dt.datetime(2024, 2, 29, 12), None, None, None, None, dt.datetime(9999, 12, 31, 23, 59, 59)]
    assert [r.t for r in sorted(times.collect())] == real
    # Splitting each text into its fields took most of the time of typing a record.
    assert "split(" not in times._jdf.queryExecution().analyzed().toString()
