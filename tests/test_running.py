"""Tests for the CLI, the shared checkpoint directory and scoped session settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tarn import cli, jobs
from tarn.errors import NotFoundError, TarnError
from tarn.session import session_settings
from tarn.sources.datasets import dataset_path, read_dataset
from tarn.tables import Warehouse
from tarn.workspace import keeps_only_result, new_folder, materialize_to_parquet
from tests.comparing import assert_same_rows
from tests.inputs import make_click, make_message


@pytest.fixture
def tarn(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_cli_lists_all_jobs_with_descriptions(tarn):
    lines = tarn("jobs").splitlines()
    assert len(lines) == len(jobs.__all__) and all(line.endswith(".") for line in lines)


def test_cli_prints_or_saves_job_result(spark, tarn, small_data, tmp_path):
    assert "Queens" in tarn("run", "permit_borough_counts", "--data", small_data)
    tarn(
        "run",
        "permit_borough_counts",
        "--data",
        small_data,
        "--output",
        tmp_path / "out",
    )
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(saved_df, jobs.permit_borough_counts(spark, small_data))


def test_cli_ingests_topic_exactly_once_and_runs_maintenance(
    spark, tarn, data_of, warehouse
):
    topic = dataset_path(
        data_of(click_messages=[make_message(1, make_click(0))]), "click_messages"
    )
    for _ in range(2):
        tarn(
            "ingest",
            topic,
            "--warehouse",
            warehouse.root,
            "--table",
            "hits",
            "--catch-up",
        )
    report = tarn(
        "tidy", "web.hits", "--warehouse", warehouse.root, "--older-than", "2999-01-01"
    )
    assert report.startswith("expired 0 versions")
    for cutoff in ("today", "7d", "1648000000000"):
        assert tarn(
            "expire", "web.hits", "--warehouse", warehouse.root, "--older-than", cutoff
        )
    tarn("follow", "web.hits", "web.typed", "--warehouse", warehouse.root)
    assert warehouse.table("web.typed").read().count() == 1
    assert Warehouse(spark, warehouse.root).table("web.hits").read().count() == 1


def test_batch_sessions_match_streaming_sessions(spark, tarn, data_of, warehouse):
    data_dir = data_of(
        click_messages=[make_message(i, make_click(i * i * 500)) for i in range(4)]
    )
    topic = dataset_path(data_dir, "click_messages")
    warehouse_args = ["--warehouse", warehouse.root]
    tarn("ingest", topic, *warehouse_args, "--catch-up")
    tarn("keep", "sessions", topic, *warehouse_args, "--catch-up")
    output_path = f"{data_dir}/sessions"
    input_args = ["--input", "click_history", "web.clicks"]
    tarn("run", "click_sessions", *input_args, *warehouse_args, "--output", output_path)
    live_sessions_df = warehouse.table("web.sessions").read().drop("shelf")
    assert live_sessions_df.count() == 2
    assert_same_rows(
        spark.read.parquet(output_path).select(live_sessions_df.columns),
        live_sessions_df,
    )


def test_file_based_job_accepts_dataframe_inputs(spark, small_data):
    inputs = {"click_messages": read_dataset(spark, small_data, "click_messages")}
    expected_df = jobs.click_stream_ingest(spark, small_data)
    assert_same_rows(jobs.click_stream_ingest(spark, inputs), expected_df)
    with pytest.raises(NotFoundError, match="click_history"):
        jobs.click_funnel(spark, inputs)


def test_cli_errors_exit_with_single_line_message(tarn, data_of, warehouse):
    topic = dataset_path(
        data_of(click_messages=[make_message(7, None)]), "click_messages"
    )
    with pytest.raises(SystemExit, match=r"\Atarn: message 7 is invalid: empty\Z"):
        tarn("ingest", topic, "--warehouse", warehouse.root, "--strict", "--catch-up")
    with pytest.raises(SystemExit, match=r"\Atarn: no table web.absent\Z"):
        tarn(
            "tidy",
            "web.absent",
            "--warehouse",
            warehouse.root,
            "--older-than",
            "2022-01-01",
        )


def test_scratch_dirs_are_under_checkpoint_dir(spark):
    assert new_folder(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_operator_cleans_up_intermediate_files(spark):
    @keeps_only_result
    def double_ids(df):
        return materialize_to_parquet(df, "halfway").selectExpr("2 * id AS id")

    assert_same_rows(double_ids(spark.range(2)), [(0,), (2,)])
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("halfway-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TarnError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=context), "trial")


def test_session_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(RuntimeError), session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
        raise RuntimeError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
