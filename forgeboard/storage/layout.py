"""Partition layouts that let a batch read and rewrite only the affected partitions of a table.

Both layouts are native to Spark: monthly partition folders and hash bucketing by key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month, pmod, year
from pyspark.sql.types import StructType

from forgeboard.operators.frames import quoted
from forgeboard.runtime.files import escape_glob
from forgeboard.runtime.scratch import create_scratch_dir
from forgeboard.runtime.session import (
    estimated_bytes,
    parquet_codec,
    shuffle_partitions,
)

PART = "load_part"
UNDATED = -(2**31)

BUCKET_BYTES = 32 * 2**20
MIN_BUCKETS = 2
# In-memory expansion factor: a task sorts a bucket's decoded rows, several times their file size.
_DECODED = 4

# Controls whether Spark writes ``_SUCCESS``. Tables write it themselves once a load completes.
MARKS_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class MonthlyLayout:
    """One partition per month of ``time`` (e.g. 202403), plus one for rows where it is null."""

    time: str
    is_small = False

    @property
    def tag(self) -> str:
        return f"months-{_hash_column_names([self.time])}"

    @property
    def part(self) -> Column:
        return month_number(col(self.time))

    def save(self, df: DataFrame, folder: str) -> None:
        writer = df.write.option(MARKS_SUCCESS, False).partitionBy(PART)
        writer.parquet(folder, compression=parquet_codec(df.sparkSession))


@dataclass(frozen=True)
class Bucketed:
    """One partition per hash bucket of ``keys``. Joins on them shuffle only the other side."""

    keys: tuple[str, ...]
    count: int

    @classmethod
    def for_rows(cls, df: DataFrame, keys: tuple[str, ...]) -> Bucketed:
        """Choose a bucket count from the estimated data size, up to one per shuffle partition.

        The count divides the shuffle partition count, so a shuffle by key aligns with the buckets.
        """
        estimated_buckets = _estimate_bucket_count(df)
        num_partitions = shuffle_partitions(df.sparkSession)
        if estimated_buckets <= MIN_BUCKETS:
            return cls(keys, MIN_BUCKETS)
        return cls(
            keys,
            next(
                count
                for count in range(estimated_buckets, num_partitions + 1)
                if num_partitions % count == 0
            ),
        )

    @classmethod
    def from_tag(cls, tag: str, keys: tuple[str, ...]) -> Bucketed | None:
        match = re.fullmatch(rf"(\d+)buckets-{_hash_column_names(keys)}", tag)
        return match and cls(keys, int(match[1]))

    @property
    def tag(self) -> str:
        return f"{self.count}buckets-{_hash_column_names(self.keys)}"

    @property
    def part(self) -> Column:
        return pmod(F.hash(*map(quoted, self.keys)), self.count)

    @property
    def is_small(self) -> bool:
        """Whether the table is too small to justify a partition pruning or repartitioning job."""
        return self.count == MIN_BUCKETS

    def divides_shuffles(self, spark: SparkSession) -> bool:
        """Return whether each partition of a shuffle by the keys maps to a single bucket."""
        return shuffle_partitions(spark) % self.count == 0

    def is_outgrown_by(self, df: DataFrame) -> bool:
        return _estimate_bucket_count(df) >= 4 * self.count

    def save(self, df: DataFrame, folder: str) -> None:
        options = (
            f"'{MARKS_SUCCESS}' false, compression '{parquet_codec(df.sparkSession)}'"
        )
        clauses = (
            f"OPTIONS ({options}) PARTITIONED BY ({PART}) {location_clause(folder)}"
        )
        with self._declared(df.sparkSession, df.schema, clauses) as table_name:
            df.write.insertInto(table_name)

    def read(
        self, spark: SparkSession, root: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the given subfolders of ``root`` as a bucketed scan."""
        pattern = escape_glob(root) + "/{" + ",".join(folders) + "}"
        clauses = f"OPTIONS (recursiveFileLookup true) {location_clause(pattern)}"
        with self._declared(spark, schema, clauses) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _declared(
        self, spark: SparkSession, schema: StructType, clauses: str
    ) -> Iterator[str]:
        """Temporarily register a bucketed external table and yield its name.

        Spark reads bucketing metadata only from the catalog. Dropping the table keeps its files.
        """
        table_name = f"forgeboard_{uuid4().hex}"
        keys = ", ".join(map(quoted, self.keys))
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({keys}) INTO {self.count} BUCKETS {clauses}"""
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")


Layout = MonthlyLayout | Bucketed


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` as a bucketed scratch table so joins on ``key`` don't shuffle it.

    Each task writes one file per bucket, so each input partition should hold few distinct keys.
    """
    spark = df.sparkSession
    layout = Bucketed((key,), shuffle_partitions(spark))
    folder = create_scratch_dir(spark, "stash")
    layout.save(df.withColumn(PART, layout.part), folder)
    root, _, folder_name = folder.rpartition("/")
    return layout.read(spark, root, [folder_name], df.schema)


def month_number(time: Column) -> Column:
    return coalesce(year(time) * 100 + month(time), lit(UNDATED))


def location_clause(folder: str) -> str:
    return "LOCATION '" + re.sub(r"['\\]", r"\\\g<0>", folder) + "'"


def _estimate_bucket_count(df: DataFrame) -> int:
    bucket_count = _DECODED * estimated_bytes(df) // BUCKET_BYTES
    return min(bucket_count, shuffle_partitions(df.sparkSession))


def _hash_column_names(columns: Sequence[str]) -> str:
    return f"{crc32(','.join(columns).encode()):08x}"
