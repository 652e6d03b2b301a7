"""Sample data and DataFrame helpers for tests. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünïcödé İstanbul ΟΔΟΣ 漢字かな 👩\u200d👩\u200d👧 e\u0301 \u00a0\u2028\ufeff",
    "nul\x00 and \x1c\x1f controls",
    "it's <|endoftext|> they'll   \n\n  go ",
]


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame from tuples via Arrow, so executors need no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def read_parquet_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
