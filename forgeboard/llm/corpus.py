"""Shared operator helpers for reading tables, tokenising words and deduplicating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from forgeboard.runtime.files import escape_glob

# Words are delimited by ASCII whitespace: space, tab, LF, vertical tab, form feed and CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose output is keyed by it.

    Rows with a null id can't be reported on and are dropped. Among duplicates, the row with the
    lexicographically greatest text is kept. Text is shuffled only if there are duplicates.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs_with_id
    row = col("row")
    max_row = max_by(row, struct(row["text"], to_json(row))).alias("chosen")
    struct_df = docs_with_id.select(struct("*").alias("row"))
    return struct_df.groupBy(row["doc_id"]).agg(max_row).select("chosen.*")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns of the same name."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns({name: col(temp_name)[name] for name in fields}).drop(
        temp_name
    )
