from crawlweave.llm.__main__ import main
from tests.llm.samples import read_parquet_rows


def test_writes_query_result_to_parquet(spark, corpus_dir, tmp_path):
    main(["license_scan", "--data", corpus_dir, "--output", f"{tmp_path}/scan.parquet"])
    assert len(read_parquet_rows(tmp_path, "scan")) == len(
        read_parquet_rows(corpus_dir, "documents")
    )
