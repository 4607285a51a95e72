"""Backfill late-arriving commits that the silver high-water mark filtered out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from forgeboard.functions.calendar import month_start
from forgeboard.models.silver import stg_commits
from forgeboard.operators.frames import union_all
from forgeboard.operators.joins import join_salted
from forgeboard.operators.newest import get_latest_records
from forgeboard.runtime.scratch import stash
from forgeboard.schemas import COMMITS
from forgeboard.storage.table import Table


def backfill_commits(table: Table, raw_commits: DataFrame) -> DataFrame:
    """Add the latest record of each SHA missing from silver commits and return monthly row counts.

    The backfill is append-only: no existing file is rewritten, and no file is created for a month
    without new rows.
    """
    before, version = table.read(), table.version()
    # Anti-join on the keys alone first, to avoid shuffling the messages of stored commits.
    stored_shas = before.selectExpr("commit_sha AS sha").distinct()
    missing_shas = stash(
        raw_commits.select("sha").distinct().join(stored_shas, "sha", "left_anti")
    )
    late_commits = get_latest_records(
        join_salted(raw_commits, missing_shas, ["sha"], "left_semi"), COMMITS
    )
    table.append(stg_commits(late_commits))

    stages = {
        "before": before,
        "added": table.read_since(version),
        "after": table.read(),
    }
    month = month_start("author_date")
    tagged = union_all(
        df.select(month.alias("month"), lit(name).alias("stage"))
        for name, df in stages.items()
    )
    counts = [expr(f"count_if(stage = '{name}') AS rows_{name}") for name in stages]
    return tagged.groupBy("month").agg(*counts)
