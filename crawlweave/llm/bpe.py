"""Byte-level BPE encoding and decoding with a rank file in tiktoken's format.

A regex pre-tokenizes text into pieces. Within each piece, the lowest-ranked adjacent pair is merged
until no merges remain. A segment tree over byte positions keeps the leftmost lowest-ranked pair at
its root, so each merge takes three O(log n) updates and arbitrarily long pieces are safe. Merging
is vectorized across pieces, with one tree per array row. No shuffle is required.
"""

import base64
from collections import defaultdict
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from crawlweave.llm.workers import make_arrow_udf, lengths_to_offsets, concat_ranges

# The split pattern that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A task clears its cache of encoded pieces when either limit is exceeded.
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_IDS = 8_000_000
# Below this many same-width pieces, vectorization is not worth the overhead; merge individually.
_VECTORIZED_MERGE_THRESHOLD = 12
# Every code point below U+0378 has long been assigned, and U+FFFF never will be.
_MAYBE_UNASSIGNED = regex.compile(r"[^\x00-\u0377]")
_NEVER_ASSIGNED = "\uffff"
_DROP_ASSIGNED = normalizers.Replace(Regex(r"\P{Cn}+"), "")


def encode_texts(
    documents: DataFrame, ranks: Broadcast, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode each full ``text`` as ``token_ids``, replacing any existing column of that name.

    ``ranks`` comes from ``broadcast_vocabulary``. All rows are preserved, null or empty text yields
    an empty array, and special tokens are encoded as ordinary text.
    """
    encode_udf = make_arrow_udf(
        documents.sparkSession, _Encoder(ranks, pattern), "array<int>"
    )
    # Mark as nondeterministic so the optimizer does not rerun the UDF wherever the ids are read.
    return documents.withColumn("token_ids", encode_udf.asNondeterministic()("text"))


def decode_ids(documents: DataFrame, ranks: Broadcast) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, replacing any existing column of that name.

    The result is binary because a truncated sequence may not be valid UTF-8. A null array decodes
    to empty bytes, and a null or unknown id decodes to U+FFFD.
    """
    decode_udf = make_arrow_udf(
        documents.sparkSession,
        lambda ids: load_vocabulary(ranks.value).decode(ids),
        "binary",
    )
    return documents.withColumn("decoded", decode_udf("token_ids"))


def split_pieces(text: str, pattern: regex.Pattern) -> list[str]:
    """Pre-tokenize ``text`` with ``pattern``, using the tokenizer libraries' Unicode categories.

    ``regex`` adopts new Unicode versions sooner than those libraries, so characters they consider
    unassigned are masked with a permanently unassigned code point before matching.
    """
    if text.isascii() or not _MAYBE_UNASSIGNED.search(text):
        return pattern.findall(text)
    unassigned = _DROP_ASSIGNED.normalize_str("".join(set(text)))
    if not unassigned:
        return pattern.findall(text)
    masked = text.translate(dict.fromkeys(map(ord, unassigned), _NEVER_ASSIGNED))
    return [text[match.start() : match.end()] for match in pattern.finditer(masked)]


class Vocabulary:
    """A BPE vocabulary built from a rank file. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # Sentinel used as the id of a missing token and as the rank of an unmergeable pair.
        self.nothing = max(ranks.values()) + 1
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

        merges = {self._pair(self.nothing, self.nothing): self.nothing}
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges[self._pair(ranks[token[:split]], ranks[token[split:]])] = (
                        rank
                    )
        self._pairs, self._pair_ranks = np.array(sorted(merges.items())).T.copy()

        token_bytes = ["\ufffd".encode()] * (self.nothing + 1)
        for token, rank in ranks.items():
            token_bytes[rank] = token
        self._spellings = pa.array(token_bytes)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty ``pieces``, returning concatenated ids and per-piece token counts."""
        vocab_ids = np.array(
            [self.ranks.get(piece, self.nothing) for piece in pieces], np.int64
        )
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        offsets = lengths_to_offsets(lengths)
        in_vocab = vocab_ids != self.nothing
        piece_indices = [np.flatnonzero(in_vocab)]
        ids = [vocab_ids[in_vocab]]

        widths = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
        for width in np.unique(widths[~in_vocab]).tolist():
            rows = np.flatnonzero(~in_vocab & (widths == width))
            if len(rows) < _VECTORIZED_MERGE_THRESHOLD:
                merged = [self._merge_alone(pieces[row]) for row in rows]
                piece_indices.append(np.repeat(rows, list(map(len, merged))))
                ids += merged
                continue
            tokens = np.full((len(rows), width + 1), self.nothing)
            byte_mask = np.arange(width + 1) < lengths[rows, None]
            tokens[byte_mask] = self._byte_ids[
                data[concat_ranges(offsets[rows], lengths[rows])]
            ]
            self._merge_in_step(tokens, width)
            token_mask = tokens != self.nothing
            piece_indices.append(np.repeat(rows, token_mask.sum(axis=1)))
            ids.append(tokens[token_mask])
        piece_indices = np.concatenate(piece_indices)
        ordered_ids = np.concatenate(ids)[np.argsort(piece_indices, kind="stable")]
        return ordered_ids.astype(np.int32), np.bincount(
            piece_indices, minlength=len(pieces)
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = sequences.flatten().fill_null(self.nothing).to_numpy()
        in_range = (ids >= 0) & (ids < self.nothing)
        token_bytes = self._spellings.take(np.where(in_range, ids, self.nothing))
        offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, token_bytes), b"")

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece and return its ids. Tokens are indexed by byte offset.

        Each leaf holds ``rank * width + position`` for the pair starting at that position, so the
        minimum at the root is the lowest-ranked pair, with ties going to the leftmost.
        """
        width = len(piece)
        sentinel = self.nothing * len(piece)
        next_pos = list(range(1, width + 2))
        prev_pos = [0, *range(width)]
        tree = [sentinel] * (2 * width)

        def update_tree(position: int, end: int) -> None:
            rank = self.ranks.get(piece[position:end]) if end <= width else None
            node = position + width
            min_key = sentinel if rank is None else rank * width + position
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for position in range(width):
            update_tree(position, position + 2)
        while tree[1] < sentinel:
            left = tree[1] % width
            right = next_pos[left]
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            update_tree(right, width + 1)
            for position in (prev_pos[left], left):
                update_tree(position, next_pos[next_pos[position]])

        ids, position = [], 0
        while position < width:
            ids.append(self.ranks[piece[position : next_pos[position]]])
            position = next_pos[position]
        return ids

    def _merge_in_step(self, tokens: np.ndarray, width: int) -> None:
        """Apply BPE merges to all rows of byte ids in place; freed slots get the sentinel id."""
        rows = np.arange(len(tokens))
        positions = np.arange(width + 1)
        next_pos = np.tile(positions + 1, (len(rows), 1))
        prev_pos = np.tile((positions - 1).clip(min=0), (len(rows), 1))
        tree = np.empty((len(rows), 2 * width), np.int64)
        tree[:, width:] = (
            self._rank(tokens[:, :-1], tokens[:, 1:]) * width + positions[:-1]
        )
        height = width.bit_length() - 1
        for level in reversed(range(height)):
            child_keys = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(
                child_keys[:, ::2], child_keys[:, 1::2]
            )

        while len(rows := rows[tree[rows, 1] < self.nothing * width]):
            rank, left = np.divmod(tree[rows, 1], width)
            right = next_pos[rows, left]
            successor = next_pos[rows, right]
            tokens[rows, left], tokens[rows, right] = rank, self.nothing
            next_pos[rows, left], prev_pos[rows, successor] = successor, left

            changed = np.array([prev_pos[rows, left], left, right])
            ranks = self._rank(
                tokens[rows, changed], tokens[rows, next_pos[rows, changed]]
            )
            nodes = changed + width
            tree_offsets = rows * 2 * width
            tree.put(tree_offsets + nodes, ranks * width + changed)
            for _ in range(height):
                nodes >>= 1
                parents = tree_offsets + nodes
                children = parents + nodes
                tree.put(
                    parents, np.minimum(tree.take(children), tree.take(children + 1))
                )

    def _pair(self, left, right):
        return left * (self.nothing + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = self._pair(left, right)
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self.nothing
        )


@lru_cache(maxsize=2)
def load_vocabulary(content: bytes) -> Vocabulary:
    """Parse a rank file with one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in content.splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


class _Encoder:
    """Per-task text encoder that caches the token ids of each distinct piece."""

    def __init__(self, ranks: Broadcast, pattern: str):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._numbers = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        if (
            not 0 < len(self._numbers) <= _MAX_CACHED_PIECES
            or len(self._ids) > _MAX_CACHED_IDS
        ):
            self._numbers = defaultdict(count().__next__)
            self._ids, self._lengths = np.empty(0, np.int32), np.empty(0, np.int64)
        indexed_texts = [
            list(
                map(self._numbers.__getitem__, split_pieces(text or "", self._pattern))
            )
            for text in texts.to_pylist()
        ]
        uncached_pieces = islice(
            reversed(self._numbers), len(self._numbers) - len(self._lengths)
        )
        vocabulary = load_vocabulary(self._ranks.value)
        ids, lengths = vocabulary.encode(
            [piece.encode() for piece in uncached_pieces][::-1]
        )
        self._ids, self._lengths = np.append(self._ids, ids), np.append(
            self._lengths, lengths
        )

        piece_indices = np.fromiter(chain.from_iterable(indexed_texts), np.int64)
        lengths = self._lengths[piece_indices]
        text_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets([len(text) for text in indexed_texts])
        ]
        all_ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[piece_indices], lengths)
        ]
        return pa.ListArray.from_arrays(pa.array(text_offsets, pa.int32()), all_ids)
