"""The model dependency graph, for running queries without materializing a warehouse."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from forgeboard.models import gold, scoring, silver
from forgeboard.runtime.scratch import stash
from forgeboard.schemas import SOURCES_BY_NAME
from forgeboard.sources.exports import Exports


class Models:
    """Lazily built models for one set of bronze tables and the run date ``as_of``."""

    def __init__(self, bronze: Exports, as_of: date):
        self.bronze = bronze
        self.as_of = as_of
        self._stored: set[str] = set()

    def read(self, name: str) -> DataFrame:
        """Return a raw table or model by name."""
        if name in SOURCES_BY_NAME:
            return self.bronze.of(SOURCES_BY_NAME[name])
        return getattr(self, name)

    def store(self, *names: str) -> None:
        """Eagerly materialize the named models, in order, for downstream reuse."""
        for name in names:
            setattr(self, name, stash(self.read(name)))
            self._stored.add(name)

    @cached_property
    def stg_repositories(self) -> DataFrame:
        return silver.stg_repositories(self.bronze.repositories, self.as_of)

    @cached_property
    def stg_commits(self) -> DataFrame:
        return silver.stg_commits(self.bronze.commits)

    @cached_property
    def stg_pull_requests(self) -> DataFrame:
        return silver.stg_pull_requests(self.bronze.pull_requests)

    @cached_property
    def stg_issues(self) -> DataFrame:
        return silver.stg_issues(self.bronze.issues)

    @cached_property
    def dim_repository(self) -> DataFrame:
        return gold.dim_repository(self.bronze.repositories, self.as_of)

    @cached_property
    def dim_contributor(self) -> DataFrame:
        return gold.dim_contributor(self.stg_commits, self.stg_pull_requests)

    @cached_property
    def dim_date(self) -> DataFrame:
        """The date dimension, ending on the latest repository export date."""
        return gold.build_dim_date_until(
            self.bronze.repositories.selectExpr("max(export_date)")
        )

    @cached_property
    def events(self) -> DataFrame:
        return gold.activity_events(
            self.stg_commits, self.stg_pull_requests, self.stg_issues
        )

    @cached_property
    def fact_repo_activity(self) -> DataFrame:
        return gold.daily_activity(self.events)

    @cached_property
    def recent_activity(self) -> DataFrame:
        if "fact_repo_activity" in self._stored:
            return scoring.recent_activity(self.fact_repo_activity, self.as_of)
        return scoring.recent_activity_from_events(self.events, self.as_of)

    @cached_property
    def repo_metrics(self) -> DataFrame:
        return scoring.repo_metrics(self.dim_repository, self.recent_activity)

    @cached_property
    def scoring_repositories(self) -> DataFrame:
        return scoring.scoring_repositories(self.repo_metrics)
