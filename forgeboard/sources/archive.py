"""Read and unpack a landing archive: a table of file names, delivery dates and contents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from forgeboard.runtime.scratch import create_scratch_dir


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    reader = spark.read.schema("file_name string, delivered_on date, content string")
    return reader.parquet(f"{data_dir}/export_files.parquet")


def unpack(archive: DataFrame, landing_dir: str) -> None:
    """Write each archived file to ``<landing_dir>/<delivered_on>/<file_name>`` from the executors.

    ``landing_dir`` must be a full URI. Each file is written to a temporary path and renamed once
    complete, so streaming readers never see partial files and task retries are idempotent.
    """
    uri = quote(re.sub(r"^s3a:", "s3:", landing_dir), safe=":/@")

    def write_partition(files: Iterator[Row]) -> None:
        fs, root = FileSystem.from_uri(uri)
        for file in files:
            if "/" in file.file_name or file.file_name in ("", ".", ".."):
                raise ValueError(f"{file.file_name!r} is not a plain file name")
            delivery_dir = f"{root}/{file.delivered_on.isoformat()}"
            temp_path = f"{delivery_dir}/.{uuid4().hex}"
            fs.create_dir(delivery_dir)
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(file.content.encode())
            fs.move(temp_path, f"{delivery_dir}/{file.file_name}")

    archive.foreachPartition(write_partition)


def restore_archive(archive: DataFrame) -> str:
    """Unpack the whole archive into a new scratch directory and return its path."""
    landing_dir = create_scratch_dir(archive.sparkSession, "landing")
    unpack(archive, landing_dir)
    return landing_dir


def unpack_deliveries(archive: DataFrame, landing_dir: str) -> Iterator[date]:
    """Unpack deliveries one at a time, oldest first, yielding each date after writing its files."""
    delivery_dates = sorted(
        row.delivered_on for row in archive.select("delivered_on").distinct().collect()
    )
    for delivery_date in delivery_dates:
        unpack(archive.where(col("delivered_on") == delivery_date), landing_dir)
        yield delivery_date
