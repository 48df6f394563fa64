"""Views for searching and checking the manually entered permit archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.text import split_codes
from tarn.functions.times import HOUR, parse_iso_millis, time_bucket, format_timestamp
from tarn.operators.distributions import count_in_periods
from tarn.operators.joins import lookup_join
from tarn.operators.relational import (
    count_by,
    filter_like,
    filter_not_null,
    project,
    unpivot_rows,
)
from tarn.sources.datasets import Inputs, read_dataset
from tarn.sources.trips import PICKUP

STREET_PATTERN = "%AVENUE between _% LANE and %"


def permit_borough_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count permits by raw borough value, including null."""
    return count_by(
        read_dataset(spark, inputs, "film_permits"), "borough", name="permit_cnt"
    )


def permit_unpivot(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Unpivot each permit into column name and value pairs, including nulls."""
    return unpivot_rows(read_dataset(spark, inputs, "film_permits"), ["eventid"])


def permit_street_search(
    spark: SparkSession, inputs: Inputs, pattern: str = STREET_PATTERN
) -> DataFrame:
    """Find the permits whose ``parkingheld`` street list matches a SQL LIKE pattern."""
    permits = read_dataset(spark, inputs, "film_permits")
    return filter_like(permits, "parkingheld", pattern).select(
        "eventid", "borough", "parkingheld"
    )


def permit_time_typing(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse permit timestamps and ZIP codes into typed columns. Invalid timestamps become null."""
    return project(
        _with_parsed_timestamps(read_dataset(spark, inputs, "film_permits")),
        "eventid",
        "start_time",
        "end_time",
        start_hour=time_bucket("start_time", HOUR),
        duration_ms=F.unix_millis("end_time") - F.unix_millis("start_time"),
        entered_text=format_timestamp("entered"),
        entered_ms=F.unix_millis("entered"),
        zipcodes=split_codes("zipcode_s"),
    )


def permit_pickup_activity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the taxi pickups in each permit's borough while the permit was active."""
    permits = filter_not_null(
        read_dataset(spark, inputs, "film_permits"), "eventid", "borough"
    )
    periods = (
        _with_parsed_timestamps(permits)
        .where(F.col("end_time") > F.col("start_time"))
        .select("eventid", "borough", "start_time", "end_time")
        .distinct()
    )
    zones = filter_not_null(read_dataset(spark, inputs, "taxi_zones"), "borough")
    trips = filter_not_null(read_dataset(spark, inputs, "taxi_trips"), PICKUP)
    borough_lookup = project(zones, "borough", pulocationid="locationid")
    pickups = lookup_join(trips, borough_lookup, ["pulocationid"])
    return count_in_periods(
        periods, pickups, "borough", "start_time", "end_time", PICKUP, "n_pickups"
    )


def _with_parsed_timestamps(permits: DataFrame) -> DataFrame:
    source_cols = {
        "start_time": "startdatetime",
        "end_time": "enddatetime",
        "entered": "enteredon",
    }
    return permits.withColumns(
        {name: parse_iso_millis(source) for name, source in source_cols.items()}
    )
