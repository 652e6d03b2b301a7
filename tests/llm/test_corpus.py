import random

import pytest
from pyspark.sql import functions as F

from crawlweave.llm.corpus import read_texts
from tests.llm.samples import make_df, physical_plan


def write_random_corpus(spark, data_dir, texts, files):
    """Write random, poorly compressible texts with a column that shadows Spark's ``_metadata``."""
    rng = random.Random(4)
    rows = [(doc_id, rng.randbytes(5000).hex(), "own") for doc_id in range(texts)]
    documents = make_df(spark, rows, "doc_id long, text string, _metadata string")
    documents.repartition(files).write.parquet(f"{data_dir}/documents.parquet")
    return rows


def test_single_large_file_is_repartitioned_across_all_cores_without_losing_rows(
    spark, tmp_path
):
    rows = write_random_corpus(spark, tmp_path, texts=800, files=1)
    documents = read_texts(spark, tmp_path, "documents", "doc_id")
    num_partitions = documents.select(F.spark_partition_id()).distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism
    assert sorted(documents.collect()) == rows


@pytest.mark.parametrize(("texts", "files"), [(0, 1), (10, 1), (2000, 4)])
def test_small_and_multi_file_tables_are_not_shuffled(spark, tmp_path, texts, files):
    write_random_corpus(spark, tmp_path, texts, files)
    assert "Exchange" not in physical_plan(
        read_texts(spark, tmp_path, "documents", "doc_id")
    )
