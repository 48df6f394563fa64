"""Write-audit-publish on the permit table.

The table should cover the four outer boroughs. Each job stages a change in isolation from
readers, audits the set of boroughs, and counts the permits per borough at each stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.jobs.permits.feed import read_feed_records
from tarn.operators.audits import audit_value_set, has_exact_value_set
from tarn.operators.joins import lookup_join
from tarn.operators.relational import count_by, filter_equal, union_with_labels
from tarn.sources.datasets import Inputs, read_dataset
from tarn.sources.schemas import PERMIT
from tarn.tables import MAIN, Table, Warehouse, publishing
from tarn.tables.changes import delete_rows
from tarn.tables.loading import insert_values
from tarn.tables.reports import branches_report
from tarn.tables.retention import expire_versions
from tarn.workspace import checkpoint

# The boroughs that the published permits must cover, and the one to exclude.
EXPECTED_BOROUGHS = ["Queens", "Brooklyn", "Bronx", "Staten Island"]
EXCLUDED_BOROUGH = "Manhattan"

RETAINED_VERSIONS = 100


def covers_expected_boroughs(permits: DataFrame) -> bool:
    """Return whether the permits contain exactly the expected set of boroughs."""
    return has_exact_value_set(permits, "borough", EXPECTED_BOROUGHS)


def permit_staged_audit_publish(
    spark: SparkSession, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage a delete of Manhattan rows under an audit id and publish it if the audit passes."""
    table = load_feed(warehouse or Warehouse(spark), inputs, "city.staged_permits")
    audit_id = publishing.new_audit_id()
    delete_rows(table.staged(audit_id), _is_excluded())
    version = publishing.staged_version(table, audit_id)
    main_before = table.read()
    staged = table.read(version=version)
    passed = publishing.audit_and_publish(table, version, covers_expected_boroughs)
    counts = _count_by_state_and_borough(
        "stage", main_before=main_before, staged=staged, main_after=table.read()
    )
    return counts.withColumn("audit_passed", F.lit(passed))


def permit_branch_audit_publish(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    branch: str = "etl_job_42",
) -> DataFrame:
    """Delete Manhattan rows on a branch and publish that commit if the audit passes."""
    table = load_feed(warehouse or Warehouse(spark), inputs, "city.branched_permits")

    def count_by_branch() -> DataFrame:
        return _count_by_state_and_borough(
            "ref_name", **{MAIN: table.read(), branch: table.on_branch(branch).read()}
        )

    delete_rows(publishing.create_branch(table, branch), _is_excluded())
    counts_after_write = count_by_branch()
    version = filter_equal(branches_report(table), "branch", branch).first().version
    passed = publishing.audit_and_publish(table, version, covers_expected_boroughs)
    counts = union_with_labels(
        "phase", written=counts_after_write, finished=count_by_branch()
    )
    return counts.withColumn("audit_passed", F.lit(passed))


def permit_branch_discard(
    spark: SparkSession,
    inputs: Inputs,
    warehouse: Warehouse | None = None,
    branch: str = "new_etl_job",
    borough_pattern: str = "%",
) -> DataFrame:
    """Delete rows matching ``borough_pattern`` on a branch; drop the branch if the audit fails."""
    warehouse = warehouse or Warehouse(spark)
    archive = read_dataset(spark, inputs, "film_permits")
    table = warehouse.save_table("city.guarded_permits", archive)
    branch_table = publishing.create_branch(table, branch)
    version = delete_rows(branch_table, F.col("borough").like(borough_pattern))
    branch_permits = branch_table.read()
    main_before = table.read()
    if not publishing.audit_and_publish(table, version, covers_expected_boroughs):
        publishing.drop_branch(table, branch)
    return _count_by_state_and_borough(
        "stage", branch=branch_permits, main_before=main_before, main_after=table.read()
    )


def insert_audit_and_expire(
    table: Table, new_permits: Iterable[Sequence[str]]
) -> DataFrame:
    """Delete Manhattan rows, write-audit-publish ``new_permits``, then expire versions.

    If the audit fails, the insert is never published, so expiry removes its version and files.
    Returns per-borough counts and the retained version count for the staged version and, after
    expiry, the published and initial versions. See ``retention.expiry_runs`` for what was removed.
    """

    def count_by_stage(**stages: DataFrame) -> DataFrame:
        n_versions = len(table.log.kept_versions())
        return _count_by_state_and_borough("stage", **stages).withColumn(
            "n_versions", F.lit(n_versions)
        )

    initial_version = table.head
    delete_rows(table, _is_excluded())
    version = insert_values(table.staged(publishing.new_audit_id()), new_permits)
    publishing.audit_and_publish(table, version, covers_expected_boroughs)
    staged_counts = checkpoint(count_by_stage(staged=table.read(version=version)))

    expire_versions(table, retain_last=RETAINED_VERSIONS)
    return staged_counts.union(
        count_by_stage(
            main_after=table.read(), first_after=table.read(version=initial_version)
        )
    )


def permit_borough_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the expected, missing and unexpected boroughs for each permit category."""
    permits = read_dataset(spark, inputs, "film_permits")
    included_permits = permits.where(~F.col("borough").eqNullSafe(EXCLUDED_BOROUGH))
    findings = checkpoint(
        audit_value_set(included_permits, "borough", EXPECTED_BOROUGHS, by=["category"])
    )
    results = findings.groupBy("category").agg(
        F.every(F.col("status") == "ok").alias("passed")
    )
    return lookup_join(
        findings.withColumnRenamed("n_rows", "permit_cnt"), results, ["category"]
    )


def load_feed(warehouse: Warehouse, inputs: Inputs, table_name: str) -> Table:
    """Load all records from the feed's valid documents into a new table."""
    return warehouse.save_table(
        table_name, read_feed_records(warehouse.spark, inputs).select(PERMIT.names)
    )


def _is_excluded() -> Column:
    return F.col("borough") == EXCLUDED_BOROUGH


def _count_by_state_and_borough(label_col: str, /, **states: DataFrame) -> DataFrame:
    return count_by(
        union_with_labels(label_col, **states), label_col, "borough", name="permit_cnt"
    )
