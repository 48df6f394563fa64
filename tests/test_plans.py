"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from tarn import jobs
from tarn.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from tarn.operators.ordering import with_previous
from tarn.session import session_settings
from tarn.sources.click_messages import decode_clicks, get_valid_clicks
from tarn.sources.clicks import get_timestamped_clicks
from tarn.sources.datasets import read_dataset

# The JVM interprets methods above this bytecode size (in bytes) instead of JIT-compiling them.
JIT_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_click_filters_do_not_repeat_decoding(spark, small_data, plan_of):
    decoded_df = decode_clicks(read_dataset(spark, small_data, "click_messages"))
    clicks_df = get_timestamped_clicks(get_valid_clicks(decoded_df), "user_id")
    plan = plan_of(clicks_df)
    assert plan.count("split(regexp_replace(") == 1
    assert "ReadSchema: struct<msg_value:binary>" in plan and "Python" not in plan
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(clicks_df, "codegen"))
    assert 0 < max(map(int, method_sizes)) < JIT_METHOD_LIMIT


def test_time_range_uses_partition_pruning_and_predicate_pushdown(
    spark, awkward_data, plan_of
):
    plan = plan_of(jobs.trip_mixed_layout_range_read(spark, awkward_data))
    for unit in ("day", "hour"):
        assert re.search(
            rf"PartitionFilters: .*tpep_pickup_datetime__{unit}#\d+L >=", plan
        )
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(tpep_pickup_datetime", plan
            )
        )
        == 3
    )


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(1, True), (500, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, plan_of, text_length, is_broadcast
):
    lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {text_length}) AS text")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        plan = plan_of(lookup_join(spark.range(100), lookup_df, ["id"]))
    assert ("Broadcast" in plan) == is_broadcast


def test_salted_join_prunes_unused_columns(spark, small_data, as_if_large, plan_of):
    trips_df = read_dataset(spark, small_data, "taxi_trips")
    joined_df = lookup_join(
        trips_df, spark.range(9).toDF("vendorid"), ["vendorid"]
    ).select("trip_id")
    plan = plan_of(joined_df)
    assert (
        "ReadSchema: struct<trip_id:bigint,vendorid:bigint>" in plan
        and "Broadcast" not in plan
    )


def test_top_items_applies_partial_limit_before_shuffle(spark, small_data, plan_of):
    plan = plan_of(jobs.click_top_items(spark, small_data))
    assert "row_number(), 10, Partial" in plan
    assert "StringStartsWith(url,/item/)" in plan and "timestamp" not in plan


def test_preview_avoids_global_sort(spark, small_data, plan_of):
    plan = plan_of(jobs.trip_latest_preview(spark, small_data))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_zscores_need_no_join_or_shuffle(spark, small_data, plan_of):
    plan = plan_of(jobs.trip_fare_zscores(spark, small_data))
    assert "Exchange" not in plan and "Join" not in plan
    assert "ReadSchema: struct<trip_id:bigint,fare_amount:double>" in plan


def test_sessionization_uses_two_shuffles(spark, small_data, plan_of):
    assert (
        plan_of(jobs.click_sessions(spark, small_data), "simple").count("Exchange") == 2
    )


def test_with_previous_uses_one_shuffle(spark, plan_of):
    pairs_df = spark.range(100).selectExpr("id DIV 2 AS pair", "id")
    plan = plan_of(with_previous(pairs_df, ["pair"], ["id"], ["id"]), "simple")
    assert plan.count("Exchange hashpartitioning") == 1


def test_transitions_shuffle_clicks_by_day_only_once(spark, awkward_data, plan_of):
    transitions_df = jobs.click_event_transitions(spark, awkward_data)
    transitions_df.collect()
    plan = plan_of(transitions_df, "simple").partition("== Initial Plan ==")[0]
    # One shuffle each for deduplication, partitioning by day and handling day boundaries.
    assert (
        len(re.findall(r"- Exchange hashpartitioning\((?:user_id|_block)", plan)) == 3
    )
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan
