"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tarn.functions import numbers, text, times
from tests.comparing import to_sorted_rows


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(to_sorted_rows(spark.range(1).select(*columns))[0])


def test_timestamp_parsing_requires_valid_values_in_exact_format(evaluate):
    invalid_values = [
        "2022-02-29 00:00:00",
        "2022-03-01 24:00:00",
        "2022-03-01 00:00:60",
        "",
    ]
    invalid_values += [
        "2022-3-1 00:00:00",
        " 2022-03-01 00:00:00",
        "2022-03-01 00:00:00\n",
        None,
    ]
    invalid_values += ["0000-01-01 00:00:00"]
    assert set(
        evaluate(*[times.parse_seconds(F.lit(value)) for value in invalid_values])
    ) == {None}
    # 2022-03-13 02:30 falls in the daylight saving time gap of the test time zone.
    assert evaluate(
        times.parse_seconds(F.lit("2022-03-13 02:30:00")),
        times.parse_iso_millis(F.lit("2020-02-29T23:59:59.999")),
        times.parse_iso_millis(F.lit("2020-02-29T23:59:59.99")),
    ) == [datetime(2022, 3, 13, 2, 30), datetime(2020, 2, 29, 23, 59, 59, 999000), None]


def test_date_functions_use_utc_and_floor_pre_epoch_timestamps(evaluate):
    timestamp = times.timestamp_literal("1969-12-31T23:59:59.250")
    assert evaluate(
        times.utc_day(timestamp),
        times.utc_week(timestamp),
        times.utc_month(timestamp),
        times.hour_of_day(timestamp),
        times.time_bucket(timestamp, times.HOUR),
        times.format_timestamp(timestamp),
        times.format_timestamp(timestamp, millis=True),
    ) == [
        date(1969, 12, 31),
        date(1969, 12, 29),
        "1969-12",
        23,
        datetime(1969, 12, 31, 23),
        "1969-12-31 23:59:59",
        "1969-12-31 23:59:59.250",
    ]


def test_epoch_micros_accepts_strings_datetimes_and_epoch_millis():
    new_york_time = datetime(2021, 12, 31, 19, tzinfo=timezone(timedelta(hours=-5)))
    timestamps = [
        "2022-01-01",
        "2021-12-31T19:00:00-05:00",
        new_york_time,
        1_640_995_200_000,
    ]
    assert {times.epoch_micros(timestamp) for timestamp in timestamps} == {
        1_640_995_200_000_000
    }


def test_finite_or_null_returns_null_for_nan_and_infinity(evaluate):
    values = [1.5, -0.0, math.nan, math.inf, -math.inf]
    assert evaluate(*[numbers.finite_or_null(F.lit(x)) for x in values]) == [
        1.5,
        0.0,
        None,
        None,
        None,
    ]


def test_safe_ratio_is_single_precision_and_null_for_zero_divisor(evaluate):
    ratios = [
        numbers.safe_ratio(F.lit(4.0000001), F.lit(divisor))
        for divisor in (1.0, 0.0, -0.0)
    ]
    assert evaluate(*ratios) == [4.0, None, None]


def test_text_helpers(evaluate):
    assert evaluate(
        text.equals_ignore_case(F.lit("ErRoR"), "error"),
        text.equals_ignore_case(F.lit("error\n"), "error"),
        text.mask_digits(F.lit("a12.5 ٣")),
        text.split_codes(F.lit(" 01,,01 , \t2")),
        text.map_lookup(F.create_map(F.lit("a"), F.lit("x")), "a"),
        text.map_lookup(F.create_map(F.lit("a"), F.lit("x")), "b"),
    ) == [True, False, "a#.# ٣", ["01", "01", "\t2"], "x", None]
