"""Recover quarantined messages once the click table's schema has the columns they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarn.sources.click_messages import decode_leniently
from tarn.tables import Table
from tarn.tables.changes import delete_rows
from tarn.tables.loading import append, overwrite

# The ``reason`` value that flags a message to be moved from quarantine to the click table.
RECOVERED = "recovered"


def replay_quarantine(clicks: Table, quarantine: Table) -> None:
    """Append quarantined messages that match the click table's schema, in a single commit.

    Keys are matched case-insensitively. Other messages stay quarantined with an updated reason.
    Commits are not atomic across tables, so messages are first flagged in quarantine, then
    appended, then deleted. Each step records a progress marker, and a replay starts by finishing
    any interrupted one.
    """
    progress_key = f"replay/{quarantine.name}/{quarantine.log.generation}"
    _finish_pending_replay(clicks, quarantine, progress_key)
    reason = decode_leniently(F.col("msg_value"), clicks.schema).reason
    revalidated = quarantine.read().withColumnRenamed("reason", "old_reason")
    revalidated = revalidated.withColumn("reason", F.coalesce(reason, F.lit(RECOVERED)))
    if not revalidated.where(F.col("reason") != F.col("old_reason")).isEmpty():
        replay_id = (quarantine.progress(progress_key) or 0) + 1
        overwrite(
            quarantine.once(progress_key, replay_id), revalidated.drop("old_reason")
        )
        _finish_pending_replay(clicks, quarantine, progress_key)


def _finish_pending_replay(clicks: Table, quarantine: Table, progress_key: str) -> None:
    replay_id = quarantine.progress(progress_key)
    is_recovered = F.col("reason") == RECOVERED
    if replay_id and (
        quarantine_target := quarantine.once(f"{progress_key}/finished", replay_id)
    ):
        if clicks_target := clicks.once(progress_key, replay_id):
            click = decode_leniently(F.col("msg_value"), clicks.schema).alias("click")
            decoded = quarantine.read().where(is_recovered).select(click)
            append(clicks_target, decoded.select("click.*").drop("reason"))
        delete_rows(quarantine_target, is_recovered)
