"""Test the command-line interface for corpus queries."""

from forgeboard.llm.__main__ import main
from forgeboard.llm.corpus import read_table


def test_writes_query_result_to_output_dir(spark, sample_dir, tmp_path):
    main(["page_texts", sample_dir, "--output", f"{tmp_path}/texts"], spark)
    output_df = spark.read.parquet(f"{tmp_path}/texts")
    assert output_df.count() == read_table(spark, sample_dir, "pages").count()
