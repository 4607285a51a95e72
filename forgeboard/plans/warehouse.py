"""Warehouse layout: tables, views and their storage locations."""

from __future__ import annotations

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from forgeboard.models import silver
from forgeboard.operators.frames import create_empty_df
from forgeboard.schemas import REPOSITORIES, SOURCES, SOURCES_BY_NAME, Source
from forgeboard.sources.exports import read_raw
from forgeboard.storage.table import Table

LAYERS = {
    "bronze": tuple(SOURCES_BY_NAME),
    "silver": ("stg_repositories", "stg_commits", "stg_pull_requests", "stg_issues"),
    "gold": (
        "dim_repository",
        "dim_contributor",
        "dim_date",
        "fact_repo_activity",
        "scoring_repositories",
    ),
    "snapshots": ("snap_repositories",),
    "audit": ("test_results",),
}

_TABLE_KEYS = {
    **{source.name: source.keys for source in SOURCES},
    "stg_issues": ("repo_id", "issue_number"),
    "snap_repositories": (*REPOSITORIES.keys, "valid_from"),
}
# Keyed tables are bucketed. Silver commits are append-only, with a watermark on this column.
_MONTH_PARTITION_COLUMNS = {"stg_commits": "author_date"}


class Warehouse:
    """Provides access to the tables under ``<root>/<layer>/<name>`` for the run date ``as_of``.

    The run date defaults to today and is fixed at construction, so all models in a run share it.
    ``bronze_dir`` is a directory of raw tables to use instead of the warehouse's own bronze layer,
    and ``keys`` overrides key columns by table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: date | None = None,
        *,
        bronze_dir: str | None = None,
        keys: dict[str, tuple[str, ...]] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.as_of = as_of or date.today()
        self.bronze_dir = bronze_dir
        self.views = {
            "stg_repositories": silver.repositories_view(self.as_of),
            "stg_pull_requests": silver.pull_requests_view(),
        }
        keys = {**_TABLE_KEYS, **(keys or {})}
        self.tables = {
            name: Table(
                spark,
                f"{root}/{layer}/{name}",
                keys.get(name, ()),
                month_of=_MONTH_PARTITION_COLUMNS.get(name),
            )
            for layer, names in LAYERS.items()
            for name in names
            if name not in self.views
        }

    def bronze(self, source: Source) -> Table:
        return self.tables[source.name]

    def rejected(self, source: Source) -> Table:
        """Return the quarantine table for CSV records that don't match the source schema."""
        return Table(self.spark, f"{self.root}/quarantine/rejected/{source.name}")

    def keyless(self, source: Source) -> Table:
        """Return the quarantine table for rows with a null key column. Each export loads once."""
        path = f"{self.root}/quarantine/keyless/{source.name}"
        return Table(self.spark, path, ["export_date"], month_of="export_date")

    def read_bronze(self, source: Source, *, by_key: bool = False) -> DataFrame:
        """Read a bronze table (see ``Table.read``). Return an empty DataFrame if never loaded."""
        if self.bronze_dir is not None:
            return read_raw(self.spark, self.bronze_dir, source)
        if self.bronze(source).exists():
            return self.bronze(source).read(by_key=by_key)
        return create_empty_df(self.spark, f"{source.schema}, file_name string")

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        if name in self.views:
            view = self.views[name]
            return view.of(self.read_bronze(view.source))
        if name in SOURCES_BY_NAME:
            return self.read_bronze(SOURCES_BY_NAME[name])
        return self.tables[name].read()

    def publish(self, *layers: str) -> None:
        """Create ``<layer>_<name>`` temp views for existing datasets, in all layers by default."""
        for layer in layers or LAYERS:
            for name in LAYERS[layer]:
                if (
                    layer == "bronze"
                    or name in self.views
                    or self.tables[name].exists()
                ):
                    self.read(name).createOrReplaceTempView(f"{layer}_{name}")

    def materialize(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        kind: Literal["table", "view"] = "table",
    ) -> DataFrame:
        """Publish a custom model as a view (computed on read) or a table (fully overwritten)."""
        if kind not in ("table", "view"):
            raise ValueError(f"a model is a 'table' or a 'view', not {kind!r}")
        if kind == "table":
            table = Table(self.spark, f"{self.root}/{layer}/{name}")
            table.replace(df)
            df = table.read()
        df.createOrReplaceTempView(f"{layer}_{name}")
        return df
