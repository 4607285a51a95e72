"""Register stored tables in the catalog so that other sessions and SQL tools can query them."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from forgeboard.operators.frames import quoted
from forgeboard.runtime.files import FileSystemClient
from forgeboard.storage.layout import location_clause
from forgeboard.storage.table import LOAD_ID, LOAD_PART, LoadPartition, Table


def create_view(spark: SparkSession, view_name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")


def register_folder(spark: SparkSession, folder: str, view_name: str) -> None:
    """Create or replace a view over a plain folder of Parquet files."""
    qualified_path = quoted(FileSystemClient(spark, folder).qualified(folder))
    create_view(spark, view_name, f"SELECT * FROM parquet.{qualified_path}")


def register_table(table: Table, view_name: str) -> None:
    """Atomically point a view at the table's current snapshot, without copying data.

    The view selects partitions of ``<view_name>_loads``, an external table over the table's
    folders. Later writes are not visible through the view until the table is registered again.
    """
    partitions = table.current_pieces()
    schema = table.read().schema
    external_table = f"{view_name}_loads"
    _sync_external_table(table, external_table, schema.toNullable(), partitions)
    load_predicates = [
        f"{LOAD_ID.name} = '{load.id}' AND {LOAD_PART.name} IN ({', '.join(map(_partition_value, load_partitions))})"
        for load, load_partitions in groupby(partitions, lambda piece: piece.load)
    ]
    columns = ", ".join(map(quoted, schema.names))
    condition = " OR ".join(load_predicates) or "false"
    create_view(
        table.spark,
        view_name,
        f"SELECT {columns} FROM {external_table} WHERE {condition}",
    )


def _sync_external_table(
    table: Table,
    external_table: str,
    schema: StructType,
    partitions: list[LoadPartition],
) -> None:
    """Create the external table if it doesn't exist, then add missing columns and partitions."""
    spark = table.spark
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {external_table} ({schema.toDDL()}) USING parquet
            PARTITIONED BY ({StructType([LOAD_ID, LOAD_PART]).toDDL()})
            {location_clause(FileSystemClient(spark, table.path).qualified(table.path))}"""
    )
    existing_columns = spark.table(external_table).columns
    if new_fields := [field for field in schema if field.name not in existing_columns]:
        spark.sql(
            f"ALTER TABLE {external_table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
        )
    if partitions:
        partition_specs = " ".join(
            f"""PARTITION ({LOAD_ID.name} = '{partition.load.id}', {LOAD_PART.name} = {_partition_value(partition)})
                {location_clause(partition.folder)}"""
            for partition in partitions
        )
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_specs}")


def _partition_value(piece: LoadPartition) -> str:
    return str(piece.part or 0)
