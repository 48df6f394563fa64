"""Tests for exactly-once stream processing across batches, restarts and crashes."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tarn import jobs
from tarn.jobs.streams import equivalent_sql
from tarn.sources.files import create_dataframe
from tarn.sources.schemas import MESSAGE
from tarn.sources.topics import FileTopic
from tarn.streaming.aggregates import (
    current_profiles,
    keep_user_profiles,
)
from tarn.streaming.ingest import read_click_stream, ingest_clicks
from tarn.streaming.sessions import keep_sessions
from tarn.tables import Warehouse
from tarn.tables.migration import add_column
from tarn.tables.upkeep import compact_and_expire
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.inputs import time_at, make_click, make_message

# A synthetic, truncated message payload.
MALFORMED_JSON = b'{"url": '


@pytest.fixture
def topic(tmp_path):
    return FileTopic(str(tmp_path / "topic"), files_per_batch=1)


def send_messages(spark, topic, messages):
    topic.replay(create_dataframe(spark, messages, MESSAGE).coalesce(1))


def catch_up(warehouse, topic, **options):
    query = ingest_clicks(
        warehouse, topic, "web", "clicks", checkpoint_interval_ms=None, **options
    )
    query.awaitTermination()
    return warehouse.table("web.clicks")


def test_file_with_old_modification_time_is_ingested(spark, warehouse, topic):
    send_messages(spark, topic, [make_message(1, make_click(0))])
    catch_up(warehouse, topic)
    existing_paths = set(Path(topic.path).iterdir())
    send_messages(spark, topic, [make_message(2, make_click(1))])
    for path in set(Path(topic.path).iterdir()) - existing_paths:
        os.utime(path, (time_at().timestamp(),) * 2)
    assert catch_up(warehouse, topic).read().count() == 2


def test_strict_ingestion_fails_before_writing_batch(spark, warehouse, topic):
    send_messages(
        spark, topic, [make_message(1, make_click(0)), make_message(2, MALFORMED_JSON)]
    )
    with pytest.raises(StreamingQueryException, match="message 2 is invalid: not_json"):
        catch_up(warehouse, topic, strict=True)
    assert warehouse.table("web.clicks").head is None


def test_batch_replay_is_idempotent_after_version_expires(spark, warehouse, topic):
    def run_maintenance_and_fail(table, batch):
        if batch.number == 1:
            compact_and_expire(table)
            raise RuntimeError("on purpose")

    send_messages(spark, topic, [make_message(1, make_click(0))])
    send_messages(
        spark, topic, [make_message(2, make_click(1)), make_message(3, MALFORMED_JSON)]
    )
    with pytest.raises(StreamingQueryException, match="on purpose"):
        catch_up(warehouse, topic, after_batch=run_maintenance_and_fail)
    reopened_warehouse = Warehouse(spark, warehouse.root)
    table = catch_up(reopened_warehouse, topic)
    assert [version.operation for version in table.log.kept_versions()] == ["replace"]
    assert (
        table.read().count(),
        reopened_warehouse.table("web.clicks_rejects").read().count(),
    ) == (2, 1)


def test_single_user_batches_are_balanced_with_one_file_per_writer(
    spark, warehouse, topic
):
    for start in (0, 300):
        send_messages(
            spark,
            topic,
            [
                make_message(n, make_click(n, user="guest"))
                for n in range(start, start + 300)
            ],
        )
    table = catch_up(warehouse, topic, n_writers=3)
    rows_per_file = table.scan().groupBy("_origin.file_path").count().collect()
    assert (
        table.head == 2
        and len(rows_per_file) == 6
        and all(60 < n < 140 for _, n in rows_per_file)
    )
    assert warehouse.table("web.clicks_rejects").head is None


def test_distributed_ingestion_reports_writer_for_each_row(spark, medium_data):
    ingested_df = jobs.stream_distributed_ingest(spark, medium_data)
    expected = run_sql(medium_data, equivalent_sql.INGESTED_CLICKS_SQL)
    assert_same_rows(ingested_df.select(expected.column_names), expected)
    files = to_sorted_rows(
        ingested_df.select("batch_id", "writer", "file_path").distinct()
    )
    assert [file[:2] for file in files] == [(0, 0), (0, 1)]
    clicks_df = ingested_df.select("timestamp", "event", "user_id", "writer").distinct()
    assert clicks_df.count() == clicks_df.drop("writer").distinct().count()


def test_single_user_batch_does_not_rewrite_other_profiles(spark, warehouse, topic):
    def update_profiles(user_ids, first_offset):
        send_messages(
            spark,
            topic,
            [
                make_message(first_offset + n, make_click(n, user=f"u{n}"))
                for n in user_ids
            ],
        )
        keep_user_profiles(
            read_click_stream(spark, topic), warehouse, "web.profiles"
        ).awaitTermination()
        return warehouse.table("web.profiles")

    initial_files = set(update_profiles(range(20), 0).read().inputFiles())
    table = update_profiles([3], 100)
    assert (
        initial_files < set(table.read().inputFiles())
        and table.read_added(table.head).count() == 1
    )
    assert to_sorted_rows(current_profiles(table).groupBy("n_clicks").count()) == [
        (1, 19),
        (2, 1),
    ]
    assert update_profiles(range(20), 200).read().count() == 20


def test_multi_day_session_is_extended_by_later_batch(spark, warehouse, topic):
    event_seconds = [*range(0, 3 * 86400, 1800), *range(3 * 86400, 3 * 86400 + 144)]
    messages = [
        make_message(offset, make_click(second))
        for offset, second in enumerate(event_seconds)
    ]
    send_messages(spark, topic, messages[:144])
    send_messages(spark, topic, messages[144:])
    keep_sessions(
        read_click_stream(spark, topic), warehouse, "web.sessions"
    ).awaitTermination()
    sessions_df = warehouse.table("web.sessions").read().drop("shelf")
    assert_same_rows(
        sessions_df,
        [("ann", time_at(), time_at(seconds=event_seconds[-1]), len(event_seconds))],
    )
