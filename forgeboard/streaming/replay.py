"""Replay historical exports through a streaming job in chronological order."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import groupby
from posixpath import basename

from pyspark.sql import SparkSession

from forgeboard.runtime.files import FileSystemClient
from forgeboard.runtime.scratch import create_scratch_dir
from forgeboard.runtime.session import parquet_codec, run_concurrently
from forgeboard.schemas import Source
from forgeboard.sources.exports import raw_path, read_raw
from forgeboard.streaming.job import StreamJob, get_job_sources, watching


def replay(
    spark: SparkSession, data_dir: str, job_factory: Callable[..., StreamJob]
) -> StreamJob:
    """Replay the raw tables into the job's input directory, one export per batch, oldest first.

    The job stops after each export, then is recreated and resumed for the next one.
    """
    replay_dir = create_scratch_dir(spark, "replay")
    fs = FileSystemClient(spark, replay_dir)
    staging_dir = f"{replay_dir}/waiting"
    input_dir = f"{replay_dir}/watched"
    create_job = partial(watching, spark, input_dir, job_factory, f"{replay_dir}/job")

    def stage_partitions(source: Source) -> None:
        fs.make_folder(raw_path(input_dir, source))
        writer = read_raw(spark, data_dir, source).write.partitionBy("export_date")
        writer.parquet(raw_path(staging_dir, source), compression=parquet_codec(spark))

    run_concurrently(
        spark,
        [partial(stage_partitions, source) for source in get_job_sources(job_factory)],
    )
    partition_paths = sorted(fs.glob(staging_dir, "*/export_date=*"), key=basename)
    for _, export_paths in groupby(partition_paths, basename):
        for path in export_paths:
            fs.move(path, input_dir + path.removeprefix(staging_dir))
        create_job().catch_up()
    return create_job()
