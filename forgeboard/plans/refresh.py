"""Incremental refresh of gold tables, writing only the rows that each export changes.

Each job first persists its state under a batch label and then derives the table update from that
state, so a run interrupted between two writes completes correctly on retry. A label identifies the
batch's export date and source tables, so one table's export may arrive later than the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from forgeboard.models import gold, silver
from forgeboard.operators.frames import union_all
from forgeboard.runtime.scratch import working_space
from forgeboard.runtime.session import run_concurrently
from forgeboard.schemas import ACTIVITY_SOURCES, COMMITS, PULL_REQUESTS, SOURCES, Source
from forgeboard.sources.exports import Exports, export_dates, export_date_predicate
from forgeboard.storage.loading import load_append_new, load_newest
from forgeboard.storage.table import Table

# Metrics are not computed for a null repo_id, so those rows are kept while the day has commits.
_HAS_EVENTS = (
    "repo_id IS NULL OR commits_count + prs_opened + issues_opened + issues_closed > 0"
)


class FactRefresh:
    """Maintains the daily fact table in ``folder`` from the latest record for each key.

    The latest records and a journal of added and retracted events are stored alongside it. The
    journal and fact table are bucketed, so changed days are matched without a driver collect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        key_options = {"keys": gold.FACT_KEY, "match_nulls": True}
        self.table = Table(spark, f"{folder}/fact_repo_activity", **key_options)
        self._journal = Table(spark, f"{folder}/journal", **key_options)
        self._newest = {
            source: Table(spark, f"{folder}/newest/{source.name}", source.keys)
            for source in ACTIVITY_SOURCES
        }

    def catch_up(self, exports: Exports) -> DataFrame:
        """Apply pending exports, oldest first, and return the fact table."""
        state_tables = list(self._newest.values())
        for batch, label in _iter_pending_batches(
            exports, ACTIVITY_SOURCES, self.table, state_tables
        ):
            self.apply(batch, label)
        return self.table.read()

    def apply(self, batch: Exports, label: str) -> None:
        """Recompute the days affected by the batch's records or by the records they supersede."""
        if self.table.has(label):
            return
        load_latest = partial(self._keep_newest, batch, label)
        run_concurrently(
            self.table.spark,
            [partial(load_latest, source) for source in ACTIVITY_SOURCES],
        )
        self._journal.append(
            gold.preaggregate_events(self._changed_events(label)), label
        )

        if not self.table.exists():
            fact_df = gold.daily_activity(self._journal.read()).where(_HAS_EVENTS)
            self.table.replace(fact_df, label, grouped=True)
            return
        changed_keys_df = self._journal.read_load(label).select(*gold.FACT_KEY)
        with working_space(self.table.spark) as materialize:
            # Materialize the events to avoid rescanning the whole journal on each use.
            events_df = materialize(self._journal.read_matching(changed_keys_df))
            fact_df = gold.daily_activity(events_df).where(_HAS_EVENTS)
            # An upsert reads its input several times, but only materializes it for large tables.
            fact_df = fact_df if self.table.has_many_buckets() else materialize(fact_df)
            self.table.upsert(fact_df, label, remove=changed_keys_df, grouped=True)

    def _keep_newest(self, batch: Exports, label: str, source: Source) -> None:
        df = batch.of(source)
        if source is COMMITS:
            # The message dominates row size and only breaks ties between rows with equal metrics.
            df = df.withColumn("message", expr("string(NULL)"))
        load_newest(
            self._newest[source], df, source.recency, label, keep_superseded=True
        )

    def _changed_events(self, label: str) -> DataFrame:
        loaded_dfs = [table.read_load(label) for table in self._newest.values()]
        # export_date is never null. Parquet can prune row groups on a field, but not on its struct.
        superseded_dfs = [
            df.where("superseded.export_date IS NOT NULL").select(
                *source.keys, "superseded.*"
            )
            for source, df in zip(self._newest, loaded_dfs)
        ]
        retractions_df = gold.negate_events(
            gold.activity_events_from_bronze(*superseded_dfs)
        )
        return gold.activity_events_from_bronze(*loaded_dfs).unionByName(retractions_df)


class ContributorRefresh:
    """Maintains the contributor dimension and known contributor-repository pairs in ``folder``."""

    _PAIR = ("contributor_id", "repo_id")
    _FOLDS = {
        "first_contribution_at": F.min,
        "repos_contributed_to": F.sum,
        "total_activities": F.sum,
        "first_export": F.min,
        "last_export": F.max,
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, f"{folder}/dim_contributor", ["contributor_id"])
        pair_schema = "contributor_id string, repo_id string"
        self._met = Table(
            spark, f"{folder}/repositories_met", self._PAIR, schema=pair_schema
        )

    def catch_up(self, exports: Exports) -> DataFrame:
        """Apply pending exports, oldest first, and return the dimension table."""
        sources = (COMMITS, PULL_REQUESTS)
        for batch, label in _iter_pending_batches(
            exports, sources, self.table, [self._met]
        ):
            self.apply(batch, label)
        return self.table.read()

    def apply(self, batch: Exports, label: str) -> None:
        """Merge one batch into the stored aggregates of the contributors it contains."""
        if self.table.has(label):
            return
        commits_df = silver.stg_commits(batch.commits, keep=["export_date"])
        pull_requests_df = silver.stg_pull_requests(
            batch.pull_requests, keep=["export_date"]
        )
        activity_df = gold.contributions(
            commits_df, pull_requests_df, keep=["export_date"]
        )
        pairs_df = activity_df.where("repo_id IS NOT NULL").select(*self._PAIR)
        load_append_new(self._met, pairs_df.distinct(), label)

        partial_dfs = [
            activity_df.selectExpr(
                "contributor_id",
                "contributed_at AS first_contribution_at",
                "0L AS repos_contributed_to",
                "1L AS total_activities",
                "export_date AS first_export",
                "export_date AS last_export",
            ),
            self._met.read_load(label).selectExpr(
                "contributor_id", "1L AS repos_contributed_to"
            ),
        ]
        if self.table.exists():
            partial_dfs.append(self.table.read_matching(activity_df))
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self._FOLDS.items()
        ]
        self.table.upsert(
            union_all(partial_dfs).groupBy("contributor_id").agg(*agg_exprs), label
        )


def _iter_pending_batches(
    exports: Exports,
    sources: Sequence[Source],
    table: Table,
    state_tables: Sequence[Table],
) -> Iterator[tuple[Exports, str]]:
    """Yield each batch not yet loaded into ``table``, with its label (export date and sources).

    A batch left in ``state_tables`` by an interrupted run is resumed first, with the same sources.
    """
    labels = dict.fromkeys(
        load.label for t in (table, *state_tables) for load in t.loads()
    )
    labels = [label for label in labels if "__" in label]
    seen = {(label[:10], name) for label in labels for name in label.split("__")[1:]}
    dates = run_concurrently(
        table.spark, [partial(export_dates, exports.of(s)) for s in sources]
    )
    available = {
        (day.isoformat(), s.name) for s, days in zip(sources, dates) for day in days
    }
    for day, pending in groupby(sorted(available - seen), itemgetter(0)):
        labels.append("__".join([day, *(name for _, name in pending)]))

    completed_labels = {load.label for load in table.loads()}
    for label in (label for label in labels if label not in completed_labels):
        day, *source_names = label.split("__")
        export = exports.where(export_date_predicate(date.fromisoformat(day)))
        yield Exports(
            *(export.of(s).where(lit(s.name in source_names)) for s in SOURCES)
        ), label
    if not table.exists():
        yield exports.where("false"), "empty"
