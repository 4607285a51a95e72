"""A copy-on-write Parquet table stored as a sequence of immutable directories.

Plain Parquet can't be updated in place, and overwriting it is not atomic, so rows can be lost.
Every write therefore goes to a new directory, a *load*, which is committed by its ``_SUCCESS`` file.
Interrupted writes are never visible, and readers see a consistent snapshot.

Upserts merge on write: the load holds the new state of the affected partitions (months or
buckets). A read is a plain scan of each partition's current directories and needs no key. There is
no separate transaction log or index. A single writer per table is assumed.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Container, Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
)
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from forgeboard.operators.frames import all_not_null, create_empty_df, quoted, union_all
from forgeboard.operators.joins import fits_broadcast
from forgeboard.runtime.files import FileSystemClient, escape_glob
from forgeboard.runtime.scratch import working_space
from forgeboard.runtime.session import broadcast_limit, estimated_bytes, parquet_codec
from forgeboard.storage.layout import (
    MARKS_SUCCESS,
    PART,
    Bucketed,
    Layout,
    MonthlyLayout,
    month_number,
)

log = logging.getLogger(__name__)

# Compact a table into a single load once its current rows span this many loads.
COMPACT_AFTER = 24

LOAD_ID = StructField("load_id", StringType())
LOAD_PART = StructField(PART, IntegerType())
# The load that originally wrote a row. Preserved when a later load rewrites the row's partition.
ORIGIN = StructField("load_number", IntegerType())

_WHOLE = ("replace", "compact")


class Load(NamedTuple):
    """A committed write. The label identifies its input, such as an export date or micro-batch."""

    id: str
    number: int
    kind: str
    label: str
    layout: str
    folder: str

    @classmethod
    def in_folder(cls, folder: str) -> Load:
        load_id = folder.rpartition("=")[2]
        number, kind, label, layout, _attempt = load_id.split(".")
        return cls(load_id, int(number), kind, label, layout, folder)


class LoadPartition(NamedTuple):
    """One partition of a load, or the entire load if the table is unpartitioned."""

    load: Load
    part: int | None

    @property
    def subfolder(self) -> str:
        return f"{LOAD_ID.name}={self.load.id}" + f"/{PART}={self.part}" * (
            self.part is not None
        )

    @property
    def folder(self) -> str:
        return f"{self.load.folder.rpartition('/')[0]}/{self.subfolder}"


class Table:
    """A versioned Parquet table at ``path``; ``keys`` identify rows for upserts and lookups.

    The table is partitioned by the month of the ``month_of`` column if given, and otherwise
    bucketed by its keys. Keys containing a null never match unless ``match_nulls`` is set.
    A table with a declared ``schema`` reads as empty until its first load.

    Pass ``grouped`` to a write if the rows are already hash-partitioned by the table's key, to
    avoid a second shuffle into buckets. Setting it incorrectly only produces more files.

    Pass ``loose`` to an append to skip bucketing unless the table is already bucketed; each task
    then writes its rows without a shuffle. The next write without ``loose`` buckets the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        *,
        match_nulls: bool = False,
        month_of: str | None = None,
        schema: StructType | str | None = None,
    ):
        if keys and month_of and month_of not in keys:
            raise ValueError(
                "a keyed table can be partitioned only by a column of its key"
            )
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)
        self.match_nulls = match_nulls
        self.month_of = month_of
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._files = FileSystemClient(spark, path)
        self._schemas: dict[Load, StructType] = {}
        self._pieces: dict[Load, list[LoadPartition]] = {}

    def loads(self) -> list[Load]:
        """Return all committed loads, oldest first."""
        markers = self._files.glob(self.path, f"{LOAD_ID.name}=*/_SUCCESS")
        return [Load.in_folder(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def live_loads(self) -> list[Load]:
        """Return the latest full load (replace or compact) and all loads after it."""
        return _get_active_loads(self.loads())

    def exists(self) -> bool:
        return bool(self.loads())

    def version(self) -> int:
        """Return the latest load number, or 0 if there are no loads."""
        return max((load.number for load in self.loads()), default=0)

    def has(self, label: str | None) -> bool:
        """Return whether a load with this label has been committed."""
        return any(load.label == label for load in self.loads())

    def has_parts(self) -> bool:
        """Return whether the table is partitioned by month or bucketed."""
        return bool(self.month_of) or any(load.layout for load in self.live_loads())

    def has_many_buckets(self) -> bool:
        """Return whether the table has enough buckets to require a shuffle by key on write."""
        layout = self._stored_layout(self.loads())
        return isinstance(layout, Bucketed) and not layout.is_small

    def current_pieces(self) -> list[LoadPartition]:
        """Return the load partitions that make up the current snapshot."""
        return self._current(self.loads())

    def unused_folders(self) -> list[str]:
        """Return the directories that ``read`` no longer references.

        Nothing is deleted here. Their Parquet files may be expired once earlier readers finish;
        ``_SUCCESS`` files must be retained because they record which inputs were loaded.
        """
        loads = self.loads()
        referenced = set(self._current(loads))
        partitions = [
            partition for load in loads for partition in self._pieces_of(load)
        ]
        return [
            partition.folder for partition in partitions if partition not in referenced
        ]

    def read(self, *, by_key: bool = False) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame.

        ``by_key`` reads one bucket per task, so grouping by the table's key needs no shuffle.
        """
        loads = self.loads()
        partitions = self._current(loads)
        layout = self._stored_layout(loads)
        if by_key and partitions and isinstance(layout, Bucketed):
            return self._scan_buckets(loads, partitions, layout).drop(ORIGIN.name)
        return self._scan(loads, partitions).drop(ORIGIN.name)

    def read_since(self, version: int) -> DataFrame:
        """Read the current rows that were written after ``version``."""
        loads = self.loads()
        newer_partitions = [p for p in self._current(loads) if p.load.number > version]
        return (
            self._scan(loads, newer_partitions)
            .where(f"{ORIGIN.name} > {version}")
            .drop(ORIGIN.name)
        )

    def read_load(self, label: str) -> DataFrame:
        """Read the rows inserted or updated by the load with this label."""
        *_, load = (load for load in self.loads() if load.label == label)
        df = self._scan([load], self._pieces_of(load))
        return df.where(f"{ORIGIN.name} = {load.number}").drop(ORIGIN.name)

    def read_matching(
        self, batch_df: DataFrame, *, whole_buckets: bool = False
    ) -> DataFrame:
        """Read the current rows whose key is in ``batch_df``, scanning only affected partitions.

        ``whole_buckets`` returns all rows of the affected buckets, including ``ORIGIN``, for an
        ``upsert`` that writes them back. Call ``make_room`` first so the bucketing doesn't change.
        """
        loads = self.loads()
        if not loads:
            return self.read()
        layout = self._stored_layout(loads)
        partition_ids = _get_affected_partitions(batch_df, layout) if layout else None
        if whole_buckets:
            partitions = self._current(loads, partition_ids)
            return (
                self._scan_buckets(loads, partitions, layout)
                if partitions
                else self._scan(loads, [])
            )
        use_broadcast = _can_broadcast(batch_df.select(*map(quoted, self.keys)))
        return self._joined(
            loads, partition_ids, batch_df, "left_semi", use_broadcast
        ).drop(ORIGIN.name)

    def read_months(
        self, df: DataFrame, time: str, *, and_later: bool = False
    ) -> DataFrame:
        """Read the current rows for the months that the SQL expression ``time`` has in ``df``."""
        loads = self.loads()
        if not isinstance(self._stored_layout(loads), MonthlyLayout):
            return self.read()
        months = _collect_partition_values(
            df.selectExpr(f"{time} AS time"), month_number(col("time"))
        )
        partition_ids = range(min(months), 2**31) if months and and_later else months
        return self._scan(loads, self._current(loads, partition_ids)).drop(ORIGIN.name)

    def read_latest(self, time: str) -> DataFrame:
        """Read a subset of the current rows that includes the one with the maximum ``time``.

        The scan is pruned to the latest month, or to loads from the last advancing upsert onwards.
        Any other upsert may have removed the latest row, so it forces a full scan.
        """
        loads = self.loads()
        partitions = self._current(loads)
        can_prune = all(partition.load.kind != "upsert" for partition in partitions)
        if (
            partitions
            and can_prune
            and self._stored_layout(loads) == MonthlyLayout(time)
        ):
            partitions = self._current(
                loads, {max(partition.part for partition in partitions)}
            )
        elif can_prune:
            last_advance = max(
                (p.load.number for p in partitions if p.load.kind == "advance"),
                default=0,
            )
            partitions = [p for p in partitions if p.load.number >= last_advance]
        return self._scan(loads, partitions).drop(ORIGIN.name)

    def replace(
        self, df: DataFrame, label: str | None = None, *, grouped: bool = False
    ) -> None:
        """Overwrite the table's data and schema with ``df``."""
        self._write(df, "replace", label, self.loads(), grouped=grouped)

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        *,
        grouped: bool = False,
        loose: bool = False,
    ) -> None:
        """Append ``df``, aligning columns by name, unless this label was already loaded."""
        if loads := self._loads_to_build_on(df, label, grouped, loose):
            aligned_df = _align_schema(df, self._schema(loads))
            self._write(
                aligned_df, "append", label, loads, grouped=grouped, loose=loose
            )

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        *,
        remove: DataFrame | None = None,
        advancing: bool = False,
        grouped: bool = False,
        whole_buckets: bool = False,
    ) -> None:
        """Upsert ``df``, replacing existing rows with matching keys. Idempotent per label.

        Existing rows with a key in ``remove`` are deleted, whether or not ``df`` replaces them.
        ``advancing`` indicates that all rows are newer than the existing ones; see ``read_latest``.
        ``whole_buckets`` indicates that ``df`` holds complete buckets; see ``read_matching``.
        """
        if not self.keys:
            raise ValueError(f"the table at {self.path} has no key to upsert by")
        if whole_buckets:
            self._rewrite_buckets(df, label)
            return
        if not (loads := self._loads_to_build_on(df, label, grouped)):
            return
        changes_df = _align_schema(df, self._schema(loads))
        changes_df = changes_df.withColumn(ORIGIN.name, lit(loads[-1].number + 1))
        if remove is not None:
            changes_df = union_all([changes_df, remove.select(*self.keys)])
        layout = self._stored_layout(loads)
        with working_space(self.spark) as materialize:
            changes_df = changes_df if layout.is_small else materialize(changes_df)
            partition_ids = _get_affected_partitions(changes_df, layout)
            incoming_df = changes_df.where(f"{ORIGIN.name} IS NOT NULL")
            use_broadcast = _can_broadcast(changes_df.select(*map(quoted, self.keys)))
            if (
                not use_broadcast
                and self.match_nulls
                and isinstance(layout, MonthlyLayout)
            ):
                # Existing rows need a shuffle by key anyway, so include the incoming rows in it.
                incoming_df, retained_df = incoming_df.limit(0), self._merged(
                    loads, partition_ids, changes_df
                )
            else:
                retained_df = self._joined(
                    loads, partition_ids, changes_df, "left_anti", use_broadcast
                )
            kind = "advance" if advancing else "upsert"
            self._write(
                incoming_df,
                kind,
                label,
                loads,
                staying=retained_df,
                rewritten=partition_ids,
                grouped=grouped,
            )

    def compact(self) -> None:
        """Rewrite the current rows as a single load, sizing the bucket count to the data."""
        loads = self.loads()
        if len(_get_active_loads(loads)) > 1:
            self._write(self._scan(loads, self._current(loads)), "compact", None, loads)

    def make_room(self, batch_df: DataFrame) -> int | None:
        """Compact the table if needed to fit ``batch_df``, and return its bucket count, if any."""
        if not self.exists():
            return None
        loads = self._loads_to_build_on(
            union_all([batch_df, self.read()]), None, grouped=False
        )
        layout = self._stored_layout(loads)
        return layout.count if isinstance(layout, Bucketed) else None

    def _rewrite_buckets(self, df: DataFrame, label: str | None) -> None:
        """Write rows that are already partitioned by bucket. A null ``ORIGIN`` marks a new row."""
        if not self.has(label):
            loads = self.loads()
            origin = coalesce(ORIGIN.name, lit(loads[-1].number + 1))
            df = _align_schema(df, self._schema(loads)).withColumn(ORIGIN.name, origin)
            self._write(df.limit(0), "upsert", label, loads, staying=df)

    def _loads_to_build_on(
        self, df: DataFrame, label: str | None, grouped: bool, loose: bool = False
    ) -> list[Load]:
        """Return the base loads for an incremental write, compacting first if needed.

        An empty list means no further write is needed: either the label was already loaded, or the
        table was new and ``df`` has just been written as its initial load.
        """
        loads = self.loads()
        if not loads:
            self._write(df, "replace", label, loads, grouped=grouped, loose=loose)
        if not loads or any(load.label == label for load in loads):
            return []
        partitions = self._current(loads)
        layout = self._stored_layout(loads)
        if isinstance(layout, Bucketed):
            needs_new_layout = any(
                map(layout.is_outgrown_by, (df, self._scan(loads, partitions)))
            )
        else:
            needs_partitioning = self.month_of or (self.keys and not loose)
            needs_new_layout = not layout and (loads[-1].layout or needs_partitioning)
        if (
            needs_new_layout
            or len({partition.load for partition in partitions}) >= COMPACT_AFTER
        ):
            self._write(
                self._scan(loads, partitions), "compact", None, loads, room_for=df
            )
            return self.loads()
        return loads

    def _new_layout(self, *dfs: DataFrame) -> Layout | None:
        if self.month_of:
            return MonthlyLayout(self.month_of)
        return (
            Bucketed.for_rows(max(dfs, key=estimated_bytes), self.keys)
            if self.keys
            else None
        )

    def _stored_layout(self, loads: list[Load]) -> Layout | None:
        """Return the stored layout if it matches this table's month column or keys."""
        tag = loads[-1].layout if loads else ""
        if self.month_of:
            return (
                MonthlyLayout(self.month_of)
                if MonthlyLayout(self.month_of).tag == tag
                else None
            )
        return Bucketed.from_tag(tag, self.keys)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        loads: list[Load],
        *,
        staying: DataFrame | None = None,
        rewritten: Iterable[int] = (),
        room_for: DataFrame | None = None,
        grouped: bool = False,
        loose: bool = False,
    ) -> None:
        """Write and commit a load.

        ``staying`` holds the other rows of the ``rewritten`` partitions. They are already
        co-located by partition, so they are not shuffled.
        """
        if label is not None and not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"a label is made of letters, digits, '-' and '_', not {label!r}"
            )
        load_number = loads[-1].number + 1 if loads else 1
        layout = self._stored_layout(loads)
        if kind in _WHOLE and (self.month_of or not loose):
            layout = self._new_layout(df, df if room_for is None else room_for)
        id_fields = [
            f"{load_number:08d}",
            kind,
            label or "",
            layout.tag if layout else "",
            uuid4().hex[:8],
        ]
        folder = self._files.qualified(
            f"{self.path}/{LOAD_ID.name}={'.'.join(id_fields)}"
        )

        schema = df.drop(ORIGIN.name).schema
        if ORIGIN.name not in df.columns:
            df = df.withColumn(ORIGIN.name, lit(load_number))
        if layout:
            df = df.withColumn(PART, layout.part)
            if isinstance(layout, Bucketed):
                skip_shuffle = layout.is_small or (
                    grouped and layout.divides_shuffles(df.sparkSession)
                )
            else:
                skip_shuffle = loose
            df = df if skip_shuffle else df.hint("rebalance", PART)
        if staying is not None:
            df = union_all([df, staying.withColumn(PART, layout.part)])
        if layout:
            layout.save(df, folder)
        else:
            writer = df.write.option(MARKS_SUCCESS, False)
            writer.parquet(folder, compression=parquet_codec(df.sparkSession))
        # An empty directory supersedes a partition whose rows were all deleted.
        for partition_id in rewritten:
            self._files.make_folder(f"{folder}/{PART}={partition_id}")
        self._files.write_text(f"{folder}/_SUCCESS", schema.json())
        log.info("finished %s", folder)

    def _schema(self, loads: list[Load]) -> StructType:
        """Return the table schema. Each load keeps all earlier columns and lists them in its marker."""
        if self._declared is not None:
            return self._declared
        if not loads:
            raise FileNotFoundError(f"no rows have been written at {self.path}")
        if (latest_load := loads[-1]) not in self._schemas:
            schema_json = json.loads(
                self._files.read_text(f"{latest_load.folder}/_SUCCESS")
            )
            self._schemas[latest_load] = StructType.fromJson(schema_json)
        return self._schemas[latest_load]

    def _pieces_of(self, load: Load) -> list[LoadPartition]:
        if not load.layout:
            return [LoadPartition(load, None)]
        if load not in self._pieces:
            folders = self._files.glob(load.folder, f"{PART}=*")
            self._pieces[load] = [
                LoadPartition(load, int(path.rpartition("=")[2])) for path in folders
            ]
        return self._pieces[load]

    def _current(
        self, loads: list[Load], partition_ids: Container[int] | None = None
    ) -> list[LoadPartition]:
        partitions: list[LoadPartition] = []
        for load in _get_active_loads(loads):
            load_partitions = self._pieces_of(load)
            replaced_ids = (
                () if load.kind == "append" else {p.part for p in load_partitions}
            )
            partitions = [
                p for p in partitions if p.part not in replaced_ids
            ] + load_partitions
        return [
            p for p in partitions if partition_ids is None or p.part in partition_ids
        ]

    def _scan(self, loads: list[Load], partitions: list[LoadPartition]) -> DataFrame:
        schema = StructType([*self._schema(loads), ORIGIN])
        if not partitions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *[escape_glob(partition.folder) for partition in partitions]
        )

    def _scan_buckets(
        self, loads: list[Load], partitions: list[LoadPartition], layout: Bucketed
    ) -> DataFrame:
        schema = StructType([*self._schema(loads), ORIGIN])
        root = self._files.qualified(self.path)
        return layout.read(self.spark, root, [p.subfolder for p in partitions], schema)

    def _merged(
        self, loads: list[Load], partition_ids: Container[int], changes_df: DataFrame
    ) -> DataFrame:
        """Return the given partitions with ``changes_df`` applied, using null-safe key matching."""
        existing_df = self._scan(loads, self._current(loads, partition_ids))
        combined_df = union_all(
            [changes_df.withColumn("_is_change", lit(True)), existing_df]
        )
        is_changed = bool_or("_is_change").over(
            Window.partitionBy(*map(quoted, self.keys))
        )
        return (
            combined_df.withColumn("_is_changed", is_changed)
            .where(f"_is_changed IS NULL OR (_is_change AND {ORIGIN.name} IS NOT NULL)")
            .drop("_is_change", "_is_changed")
        )

    def _joined(
        self,
        loads: list[Load],
        partition_ids: Container[int] | None,
        batch_df: DataFrame,
        how: str,
        use_broadcast: bool,
    ) -> DataFrame:
        """Join the existing rows of the given partitions to the keys of ``batch_df``.

        Keys too large to broadcast are repartitioned to match the buckets, unless the table is
        still so much smaller than the batch that they would overload those buckets.
        """
        partitions = self._current(loads, partition_ids)
        layout = self._stored_layout(loads)
        key_aliases = [f"_key_{i}" for i in range(len(self.keys))]
        keys = batch_df.select(*map(quoted, self.keys)).toDF(*key_aliases)
        would_auto_broadcast = estimated_bytes(keys) <= broadcast_limit(
            batch_df.sparkSession
        )
        # Without the hint, Spark's size estimate would broadcast large key sets that compress well.
        distinct_keys_df = (
            keys.distinct().hint("merge") if would_auto_broadcast else keys.distinct()
        )

        def join_on_keys(
            existing_df: DataFrame,
            keys_df: DataFrame,
            match_nulls: bool,
            how: str = how,
        ) -> DataFrame:
            operator = "<=>" if match_nulls else "="
            conditions = [
                f"{quoted(key)} {operator} {alias}"
                for key, alias in zip(self.keys, key_aliases)
            ]
            return existing_df.join(keys_df, expr(" AND ".join(conditions)), how)

        if use_broadcast:
            return join_on_keys(
                self._scan(loads, partitions), broadcast(keys), self.match_nulls
            )
        if (
            not partitions
            or not isinstance(layout, Bucketed)
            or layout.is_outgrown_by(keys)
        ):
            return join_on_keys(
                self._scan(loads, partitions), distinct_keys_df, self.match_nulls
            )
        existing_df = self._scan_buckets(loads, partitions, layout)
        bucketed_keys_df = distinct_keys_df.repartition(layout.count, *key_aliases)
        if not self.match_nulls:
            return join_on_keys(existing_df, bucketed_keys_df, match_nulls=False)
        # A null-safe join can't use bucketing, so apply it only to keys that contain a null.
        key_not_null = all_not_null(self.keys)
        key_has_null = f"NOT {all_not_null(key_aliases)}"
        if how == "left_semi" and fits_broadcast(keys.where(key_has_null)):
            # Neither join shuffles the existing rows, so both can share a single scan.
            use_broadcast = broadcast(
                keys.where(key_has_null).distinct().selectExpr("*", "true AS _alike")
            )
            joined_df = join_on_keys(
                existing_df,
                bucketed_keys_df.selectExpr("*", "true AS _equal"),
                False,
                "left",
            ).drop(*key_aliases)
            joined_df = join_on_keys(joined_df, use_broadcast, True, "left").drop(
                *key_aliases
            )
            return joined_df.where("_equal OR _alike").drop("_equal", "_alike")
        null_key_df = join_on_keys(
            existing_df.where(f"NOT {key_not_null}"),
            distinct_keys_df.where(key_has_null),
            match_nulls=True,
        )
        return join_on_keys(
            existing_df.where(key_not_null), bucketed_keys_df, match_nulls=False
        ).union(null_key_df)


def _get_active_loads(loads: list[Load]) -> list[Load]:
    base_version = max(
        (load.number for load in loads if load.kind in _WHOLE), default=0
    )
    return [load for load in loads if load.number >= base_version]


def _can_broadcast(keys: DataFrame) -> bool:
    """Return whether ``keys`` can be broadcast, measuring them only if the size estimate fits."""
    return estimated_bytes(keys) <= broadcast_limit(
        keys.sparkSession
    ) and fits_broadcast(keys)


def _get_affected_partitions(batch_df: DataFrame, layout: Layout) -> set[int]:
    return (
        set(range(layout.count))
        if layout.is_small
        else _collect_partition_values(batch_df, layout.part)
    )


def _collect_partition_values(df: DataFrame, partition_expr: Column) -> set[int]:
    """Collect the distinct partition values. The month or bucket count bounds the result size."""
    return set(df.agg(collect_set(partition_expr)).first()[0])


def _align_schema(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Align ``df`` to the table schema, filling missing columns with null and putting new ones last."""
    input_types = dict(df.dtypes)
    for field in table_schema:
        expected_type = field.dataType.simpleString()
        if input_types.get(field.name, expected_type) != expected_type:
            raise TypeError(
                f"{field.name} is stored as {expected_type}, not {input_types[field.name]}"
            )
    if list(input_types)[: len(table_schema)] == table_schema.names:
        return df
    missing_cols = {
        f.name: lit(None).cast(f.dataType)
        for f in table_schema
        if f.name not in input_types
    }
    new_fields = [field for field in df.schema if field.name not in table_schema.names]
    return df.withColumns(missing_cols).to(
        StructType([*table_schema.toNullable(), *new_fields])
    )
