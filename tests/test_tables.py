"""Tests for loading, modifying and migrating versioned tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarn.errors import (
    AlreadyExistsError,
    ConcurrentWriteError,
    NotFoundError,
    SchemaMismatchError,
)
from tarn.sources.files import create_dataframe
from tarn.sources.schemas import INT, LOG, TEXT, TIME, nullable_schema
from tarn.tables import (
    OneOf,
    Warehouse,
    by_day,
    by_hour,
    by_value,
    changes,
    loading,
    migration,
    reports,
)
from tests.comparing import assert_same_rows, ids, to_sorted_rows
from tests.inputs import time_at

READING_SCHEMA = nullable_schema(id=INT, name=TEXT, time=TIME)


@pytest.fixture
def table(warehouse):
    """Create a table with two versions, each adding one file."""
    table = warehouse.create_table("lab.readings", READING_SCHEMA)
    loading.insert_values(table, [(1, "a", time_at(hours=1)), (2, None, None)])
    loading.insert_values(table, [(3, "it's", time_at(days=1))])
    return table


def test_reopened_table_retains_schema_and_versions(spark, warehouse, table):
    migration.rename_column(table, "name", "label")
    reopened_table = Warehouse(spark, warehouse.root).table("lab.readings")
    assert reopened_table.read().columns == ["id", "label", "time"]
    assert (ids(reopened_table.read()), ids(reopened_table.read(version=1))) == (
        [1, 2, 3],
        [1, 2],
    )


def test_stale_writer_is_rejected(spark, warehouse, table):
    loading.truncate(Warehouse(spark, warehouse.root).table("lab.readings"))
    with pytest.raises(ConcurrentWriteError):
        loading.insert_values(table, [(4, "b", None)])
    assert ids(warehouse.table("lab.readings").read()) == []


def test_create_ensure_replace_and_drop_table(warehouse, table):
    with pytest.raises(AlreadyExistsError):
        warehouse.create_table("lab.readings", READING_SCHEMA)
    with pytest.raises(ValueError):
        warehouse.table("lab/../readings")
    with pytest.raises(NotFoundError):
        table.read(version=3)
    assert ids(warehouse.ensure_table("lab.readings", READING_SCHEMA).read()) == [
        1,
        2,
        3,
    ]
    assert ids(warehouse.replace_table("lab.readings", READING_SCHEMA).read()) == []
    warehouse.drop_table("lab.readings")
    with pytest.raises(NotFoundError):
        warehouse.table("lab.readings")


def test_failed_replace_preserves_existing_table(spark, warehouse, table):
    with pytest.raises(Exception, match="on purpose"):
        failing_column = F.raise_error(F.lit("on purpose")).cast("int").alias("id")
        warehouse.save_table("lab.readings", spark.range(1).select(failing_column))
    assert ids(warehouse.table("lab.readings").read()) == [1, 2, 3]


def test_batch_columns_are_resolved_by_name_or_position(spark, table, tmp_path):
    create_dataframe(spark, [("b", 4)], "NAME string, Id smallint").write.parquet(
        str(tmp_path / "in")
    )
    loading.append_files(table, str(tmp_path / "in"))
    positional_df = create_dataframe(
        spark, [(5, "c", None)], "name int, id string, x timestamp"
    )
    loading.insert_by_position(table, positional_df)
    assert to_sorted_rows(table.read().where("id > 3")) == [
        (4, "b", None),
        (5, "c", None),
    ]


def test_timestamp_ntz_is_loaded_as_utc(spark, table):
    ntz_df = spark.sql("SELECT 4 AS id, TIMESTAMP_NTZ '2022-03-01 00:00:00.5' AS time")
    loading.append(table, ntz_df)
    assert_same_rows(table.read_added(table.head), [(4, None, time_at(seconds=0.5))])


def test_migrated_schema_can_be_reused_for_new_table(spark, warehouse, table):
    migration.rename_column(table, "name", "label")
    new_table = warehouse.save_table(
        "lab.copy", create_dataframe(spark, [(1, "a", None)], table.schema)
    )
    assert_same_rows(new_table.read(), [(1, "a", None)])


@pytest.mark.parametrize("schema", ["id int, color string", "id bigint", "id string"])
def test_schema_mismatch_leaves_table_unchanged(spark, table, schema):
    with pytest.raises(SchemaMismatchError):
        loading.append_batches(
            table, [table.read(), create_dataframe(spark, [], schema)]
        )
    assert (table.head, ids(table.read())) == (2, [1, 2, 3])


def test_not_null_is_enforced_for_fields_and_array_elements(spark, warehouse):
    logs_table = warehouse.create_table(
        "ops.logs", LOG, [by_hour("event_time"), by_value("level")]
    )
    valid_row = ("", time_at(hours=1), "", [])
    invalid_rows = [
        ("info", time_at(hours=1), None, None),
        ("info", time_at(hours=1), "m", ["f", None]),
    ]
    for row, expected_error in zip(
        invalid_rows, ["message is null", "call_stack holds a null"]
    ):
        with pytest.raises(Exception, match=expected_error):
            loading.insert_values(logs_table, [valid_row, row])
    assert logs_table.head is None

    quarantine_table = warehouse.create_table(
        "ops.rejects", LOG.toNullable().add("reason", TEXT)
    )
    loading.append_validated(
        logs_table,
        create_dataframe(spark, [valid_row, *invalid_rows], LOG),
        quarantine_table,
    )
    assert_same_rows(logs_table.read(), [valid_row])
    expected_rejects = [
        (*invalid_rows[0], "message is null"),
        (*invalid_rows[1], "call_stack holds a null"),
    ]
    assert_same_rows(quarantine_table.read(), expected_rejects)


def test_truncate_and_reload_is_idempotent(table):
    batches = [table.read_added(2), table.read_added(1)]
    for _ in range(2):
        loading.truncate_and_reload(table, [*map(table.write, batches)])
    assert ids(table.read()) == [1, 2, 3]


def test_append_by_column_value_job_count_is_independent_of_batch_count(spark, table):
    def append_and_count_jobs(n_batches):
        df = spark.range(24).selectExpr(
            "int(id)", f"concat('a/', char(97 + id % {n_batches})) name"
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"split-{n_batches}")
        versions = loading.append_by_column_value(table, df, "name")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert list(versions) == sorted(versions) and len(versions) == n_batches
        assert ids(table.read_added(versions["a/b"])) == list(range(1, 24, n_batches))
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"split-{n_batches}")
        )

    assert append_and_count_jobs(2) == append_and_count_jobs(12) > 0


def test_delete_preserves_null_predicate_rows_and_unaffected_files(table):
    unaffected_files = set(table.read_added(2).inputFiles())
    changes.delete_rows(table, F.col("name") == "a")
    assert ids(table.read()) == [2, 3]
    assert unaffected_files < set(table.read().inputFiles())
    assert ids(table.read(version=2)) == [1, 2, 3]


def test_update_evaluates_assignments_against_original_row(table):
    assignments = {"id": F.col("id") * 10, "NAME": F.col("id")}
    changes.update_rows(table, assignments, where=F.col("name") < "b")
    assert_same_rows(table.read().drop("time"), [(10, "1"), (2, None), (3, "it's")])


def test_merges_are_null_safe_and_idempotent(spark, table):
    source_df = create_dataframe(
        spark, [(7, None, None), (8, "new", None)], READING_SCHEMA
    )
    for _ in range(2):
        changes.insert_missing(table, source_df, ["name"])
        assert ids(table.read()) == [1, 2, 3, 8]
    for _ in range(2):
        changes.upsert(table, source_df, ["name"])
        assert ids(table.read()) == [1, 3, 7, 8]


def test_re_adding_dropped_column_does_not_restore_old_values(table):
    migration.drop_column(table, "name")
    migration.add_column(table, "name", "double", after="id")
    loading.insert_values(table, [(4, 0.5, None)])
    assert_same_rows(
        table.read().drop("time"), [(1, None), (2, None), (3, None), (4, 0.5)]
    )


def test_unsafe_schema_changes_are_rejected(table):
    migration.widen_column(table, "id", "bigint")
    migration.change_partitioning(table, add=[by_day("time")])
    for unsafe_change in (
        lambda: migration.widen_column(table, "id", "int"),
        lambda: migration.drop_column(table, "time"),
        lambda: migration.change_partitioning(table, add=[by_day("name")]),
        lambda: migration.change_partitioning(table, add=[by_value("time")]),
        lambda: migration.change_partitioning(table, drop=[by_hour("time")]),
    ):
        with pytest.raises(SchemaMismatchError):
            unsafe_change()
    with pytest.raises(AlreadyExistsError):
        migration.rename_column(table, "id", "NAME")


def test_partition_values_support_arbitrary_strings(warehouse):
    names = [
        "",
        None,
        "a/b=c",
        "é" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "A",
        "a",
        "007",
        "%{*}",
    ]
    table = warehouse.create_table("lab.named", READING_SCHEMA, [by_value("name")])
    loading.insert_values(table, [(i, name, None) for i, name in enumerate(names)])
    assert reports.partitions_report(table).count() == len(names)
    assert ids(table.read(OneOf("name", ["", "007", "%{*}"]))) == [0, 7, 8]
    changes.delete_rows(table, F.col("id") == 2)
    assert [row.name for row in table.read().orderBy("id").collect()] == names[
        :2
    ] + names[3:]


def test_reports_describe_versions_loads_and_files(table):
    changes.delete_rows(table, F.col("id") == 3)
    versions_df = reports.versions_report(table).select(
        "version", "parent_version", "operation"
    )
    assert_same_rows(
        versions_df, [(1, None, "append"), (2, 1, "append"), (3, 2, "delete")]
    )
    loads_df = reports.loads_report(table).select("added_in", "written_rows", "n_files")
    assert_same_rows(loads_df, [(1, 2, 1)])
    (file,) = reports.files_report(table).collect()
    assert (file.file_format, file.record_count) == ("parquet", 2)
    assert (file.statistics.id, file.statistics.name) == (
        (0, 0, 1, 2),
        (1, 0, "a", "a"),
    )
    (match,) = reports.find_matching_files(table, where=F.col("id") == 2).collect()
    assert (match.file_path, match.n_matches) == (file.file_path, 1)


def test_table_supports_sql_expressions_and_views(spark, table):
    changes.update_rows(table, {"id": "id + 10"}, where="name IS NULL")
    changes.delete_rows(table, "name = 'a'")
    reports.create_views(table, "readings")
    assert ids(spark.sql("SELECT * FROM readings")) == [3, 12]
    assert spark.sql("SELECT max(version) FROM readings_history").first()[0] == 4
    assert spark.sql("SELECT sum(record_count) FROM readings_files").first()[0] == 2


def test_diff_versions_skips_shared_files(table):
    changes.update_rows(table, {"id": "id + 10"}, where="name IS NULL")
    diff_df = reports.diff_versions(table, 2, 3)
    assert_same_rows(diff_df.select("id", "change"), [(2, -1), (12, 1)])
    assert set(diff_df.inputFiles()).isdisjoint(table.read_added(2).inputFiles())
    assert ids(reports.diff_versions(table, None, 1)) == [1, 2]
