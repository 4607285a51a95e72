"""Publish a warehouse to the catalog, with one database per layer.

Catalog readers see the tables as of the last release. This supports write-audit-publish: a build is
written and tested first, and reaches dashboards only after it passes.
"""

from __future__ import annotations

from forgeboard.plans.warehouse import LAYERS, Warehouse
from forgeboard.schemas import SOURCES_BY_NAME
from forgeboard.sources.exports import raw_path
from forgeboard.storage.metastore import create_view, register_folder, register_table


def release(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Register each existing table and view as ``<prefix><layer>.<name>`` and return the names."""
    spark, registered = warehouse.spark, {}
    for layer, names in LAYERS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{layer}")
        for name in names:
            qualified_name = f"{prefix}{layer}.{name}"
            view = warehouse.views.get(name)
            if view and view.source.name in registered:
                create_view(
                    spark, qualified_name, view.statement(registered[view.source.name])
                )
            elif layer == "bronze" and warehouse.bronze_dir:
                path = raw_path(warehouse.bronze_dir, SOURCES_BY_NAME[name])
                register_folder(spark, path, qualified_name)
            elif not view and warehouse.tables[name].exists():
                register_table(warehouse.tables[name], qualified_name)
            else:
                continue
            registered[name] = qualified_name
    return list(registered.values())
