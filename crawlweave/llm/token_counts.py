"""Exact token counts for texts of any length, using a tokenizer from the ``tokenizers`` library.

Encoding needs on the order of a hundred bytes of memory per character, so long texts are split into
overlapping chunks that are encoded in parallel across the cluster. Adjacent chunks are merged at a
pre-token boundary that appears in both and is far enough from either chunk's edge:

* The left chunk is correct up to that boundary. It was correct at the previous merge point, and
  truncation can only affect its last few pre-tokens, for example by splitting a special token.
* The right chunk is correct from that boundary on, because the pre-tokenizer is a stateless forward
  scan and no token spans two pre-tokens.

If an overlap contains no such boundary, the text is chunked again with a larger overlap.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlweave.llm.rows import unpack_rows
from crawlweave.llm.words import Words
from crawlweave.llm.workers import make_arrow_udf, lengths_to_offsets
from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import materialize, materialize_measured
from crawlweave.plans.skew import lookup_join

_CHUNK_GROWTH_FACTOR = 8
_MAX_CACHED_WORDS = 500_000
_ENCODED_CHUNK_TYPE = pa.struct(
    {
        "tokens": pa.int64(),
        "head": pa.map_(pa.int64(), pa.int64()),
        "tail": pa.map_(pa.int64(), pa.int64()),
    }
)


def count_tokens(
    documents: DataFrame,
    tokenizer: Broadcast,
    drops_white_space: bool = False,
    chunk_chars: int = 32_768,
    overlap_chars: int = 1_024,
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text``.

    The count matches encoding the text in a single call, without added special tokens, truncation
    or padding. All rows are preserved regardless of their other columns. Null text has zero tokens.

    Args:
        documents: Input rows with a ``text`` column.
        tokenizer: The tokenizer's JSON file, as returned by ``broadcast_vocabulary``.
        drops_white_space: Whether the tokenizer splits on whitespace and discards it. If so,
            single-chunk texts are counted word by word, encoding each distinct word only once.
        chunk_chars: The stride between consecutive chunks, in characters.
        overlap_chars: The initial overlap between consecutive chunks, in characters.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character.")
    counter = _WordCounter(tokenizer) if drops_white_space else _TextCounter(tokenizer)
    count_udf = make_arrow_udf(documents.sparkSession, counter, "long")
    rows = documents.select(F.struct("*").alias("row"), "text")
    is_long = F.expr(f"(char_length(text) > {chunk_chars}) IS TRUE")

    long_rows = rows.filter(is_long).withColumn("digest", F.sha2("text", 256))
    texts = materialize(long_rows.select("digest", "text").distinct())
    long_counts = _count_in_chunks(texts, tokenizer, chunk_chars, overlap_chars)
    counted = union_all(
        [
            rows.filter(~is_long).select("row", count_udf("text").alias("n_tokens")),
            lookup_join(long_rows, long_counts, "digest").select("row", "n_tokens"),
        ]
    )
    return unpack_rows(counted, "n_tokens")


def _count_in_chunks(
    texts: DataFrame, tokenizer: Broadcast, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return ``n_tokens`` per ``digest``. Retries always stop once a text fits in one chunk."""
    results = []
    for attempt in count():
        overlap = overlap_chars * _CHUNK_GROWTH_FACTOR**attempt
        chunks = encode_chunks(texts, tokenizer, max(chunk_chars, overlap), overlap)
        counts, metrics = materialize_measured(
            merge_chunk_counts(chunks), failed=F.count_if(~F.col("aligned"))
        )
        results.append(counts.filter("aligned").drop("aligned"))
        if not metrics["failed"]:
            return union_all(results)
        texts = materialize(texts.join(counts.filter("NOT aligned"), "digest", "semi"))


def encode_chunks(
    texts: DataFrame, tokenizer: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return one row per chunk, with ``digest``, ``start``, ``tokens``, ``head`` and ``tail``.

    ``head`` and ``tail`` map each safe boundary in the overlaps to the number of preceding tokens.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text_scalar in zip(batch["digest"].to_pylist(), batch["text"]):
                text = text_scalar.as_py()
                starts = range(0, max(len(text) - overlap, 1), stride)
                chunks = [text[start : start + stride + overlap] for start in starts]
                yield pa.record_batch(
                    {"digest": [digest] * len(starts), "start": starts, "chunk": chunks}
                )

    def encode(chunks: pa.Array) -> pa.Array:
        encoder = load_tokenizer(tokenizer.value)
        encoded = [
            _encode_chunk(encoder, chunk, stride, overlap)
            for chunk in chunks.to_pylist()
        ]
        return pa.array(encoded, _ENCODED_CHUNK_TYPE)

    result_type = "tokens long, head map<long, long>, tail map<long, long>"
    encode_udf = make_arrow_udf(texts.sparkSession, encode, result_type)
    return (
        texts.mapInArrow(split_into_chunks, "digest string, start long, chunk string")
        .repartition("digest", "start")
        .select("digest", "start", encode_udf("chunk").alias("encoded"))
        .select("digest", "start", "encoded.*")
    )


def merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return ``n_tokens`` per ``digest``, valid only if all of its chunks are ``aligned``."""
    next_head = F.lead("head").over(Window.partitionBy("digest").orderBy("start"))
    return (
        chunks.withColumn("next", next_head)
        .withColumn(
            "seam", F.expr("array_min(array_intersect(map_keys(tail), map_keys(next)))")
        )
        .groupBy("digest")
        .agg(
            F.expr("every(next IS NULL OR seam IS NOT NULL) AS aligned"),
            F.expr(
                "sum(if(next IS NULL, tokens, tail[seam] - next[seam])) AS n_tokens"
            ),
        )
    )


def _encode_chunk(tokenizer: Tokenizer, chunk: str, stride: int, overlap: int) -> dict:
    """Encode a chunk, keying each boundary by its offset in the overlap and the next token's ID."""
    encoding = tokenizer.encode(chunk, add_special_tokens=False)
    token_ids = encoding.ids
    word_ids = encoding.word_ids
    offsets = encoding.offsets
    # A truncated special token splits into at most one pre-token per character.
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = max([4, *(len(token.content) for token in added_tokens)])
    head, tail = {}, {}
    for index, (start, _) in enumerate(offsets):
        if (
            overlap <= start < stride
            or not margin <= word_ids[index] <= word_ids[-1] - margin
        ):
            continue
        if word_ids[index - 1] != word_ids[index] and offsets[index - 1][1] <= start:
            boundaries, offset = (
                (head, start) if start < overlap else (tail, start - stride)
            )
            boundaries[offset << 32 | token_ids[index]] = index
    return {"tokens": len(token_ids), "head": head, "tail": tail}


@lru_cache(maxsize=2)
def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer from bytes. Parallelism is off by default because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _TextCounter:
    """Counts tokens in single-chunk texts by encoding each text in full."""

    def __init__(self, tokenizer: Broadcast):
        self._tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._counts(texts.fill_null("").to_pylist()), pa.int64())

    def _counts(self, texts: list[str]) -> Iterator[int]:
        encode = load_tokenizer(self._tokenizer.value).encode_batch_fast
        for start in range(0, len(texts), 256):
            yield from map(
                len, encode(texts[start : start + 256], add_special_tokens=False)
            )


class _WordCounter(_TextCounter):
    """Counts tokens in single-chunk texts by summing cached per-word token counts."""

    def __init__(self, tokenizer: Broadcast):
        super().__init__(tokenizer)
        self._known: dict[str, int] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.between_spaces(texts)
        encoded = words.words.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [self._known.get(word, -1) for word in unique_words], np.int64
        )
        cache_misses = np.flatnonzero(counts < 0)
        counts[cache_misses] = list(self._counts(unique_words[cache_misses].tolist()))
        if len(self._known) < _MAX_CACHED_WORDS:
            cacheable = cache_misses[counts[cache_misses] <= 16]
            self._known.update(zip(unique_words[cacheable], counts[cacheable].tolist()))
        return pa.array(
            np.diff(
                lengths_to_offsets(counts[encoded.indices.to_numpy()])[words.offsets]
            )
        )
