"""MinHash signatures and an inverted-index similarity join within one block of documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from crawlweave.llm.words import Words, extend_hashes
from crawlweave.llm.workers import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, threshold and MinHash settings for near-duplicate detection.

    Attributes:
        shingle_words: The number of words per shingle; a shorter text forms a single shingle.
            Words are split on ASCII whitespace, and only A-Z are lowercased.
        percent: The minimum Jaccard similarity of two shingle sets, as a percentage.
        coordinates: The length of a signature.
        miss_probability: The false negative rate for a pair at exactly ``percent``, that is, the
            probability of too few matching coordinates. It falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_probability: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(f"No signature can tell near duplicates by {self}.")

    @cached_property
    def min_matches(self) -> int:
        """The required number of matching coordinates: a lower binomial quantile."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_probability for cdf in accumulate(pmf))

    @property
    def max_mismatches(self) -> int:
        return self.coordinates - self.min_matches

    @property
    def prefix_matches(self) -> int:
        """The minimum prefix collisions of a matching pair; unrelated pairs rarely reach it."""
        return min(8, self.min_matches)

    @property
    def prefix_length(self) -> int:
        return self.max_mismatches + self.prefix_matches

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each full text as sorted 64-bit hashes."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        hashes, sets = words.hashes(), []
        for start, end in pairwise(words.offsets.tolist()):
            shingles = hashes[start:end]
            for offset in range(1, min(self.shingle_words, end - start)):
                shingles = extend_hashes(shingles[:-1], hashes[start + offset : end])
            shingles = np.sort(shingles)
            sets.append(
                np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature, with one hash per (coordinate, value) pair."""
        length = self.coordinates
        permutations = np.array(
            [[xxh32_intdigest(b"", i) | 1] for i in range(length)], np.uint32
        )
        minhashes = np.zeros((len(sets), length), np.uint64)
        for row, shingles in zip(minhashes, sets):
            if len(shingles):
                high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
                batch_size = (1 << 18) // len(shingles) + 1
                for start in range(0, length, batch_size):
                    permuted = permutations[start : start + batch_size] * high_bits
                    row[start : start + batch_size] = shingles[permuted.argmin(axis=1)]
        return extend_hashes(minhashes, np.arange(length, dtype=np.uint64)).view(
            np.int64
        )


class PostingLists:
    """An inverted index from signature (coordinate, value) pairs to sorted document indices.

    Searches use DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
    Approximate String Searches" (2008): merge the shortest posting lists, then binary search the
    long ones only for the documents that can still reach the threshold.
    """

    def __init__(self, signatures: np.ndarray, similarity: SimilarityConfig):
        self._similarity = similarity
        self._documents = len(signatures)
        _, list_ids, sizes = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        list_ids = list_ids.reshape(signatures.shape)
        self._lists = np.take_along_axis(
            list_ids, sizes[list_ids].argsort(axis=1), axis=1
        )
        self._starts = lengths_to_offsets(sizes)
        entries = list_ids * self._documents + np.arange(self._documents)[:, None]
        self._entries = np.sort(entries, axis=None)
        self._members = self._entries % self._documents

    def merge_prefix(self, probe: int) -> np.ndarray:
        """Count each earlier document's collisions in the shortest posting lists of ``probe``."""
        list_ids = self._lists[probe, : self._similarity.prefix_length]
        starts = self._starts[list_ids]
        ends = self._entries.searchsorted(list_ids * self._documents + probe)
        return np.bincount(
            self._members[concat_ranges(starts, ends - starts)], minlength=probe
        )

    def skip_rest(
        self, probe: int, candidates: np.ndarray, collisions: np.ndarray
    ) -> np.ndarray:
        """Search the remaining lists and return the ``candidates`` that reach the match threshold.

        Results are ordered by descending collision count.
        """
        remaining = self._lists[probe, self._similarity.prefix_length :]
        while len(remaining) and len(candidates):
            search_keys = remaining[:32, None] * self._documents + candidates
            remaining = remaining[32:]
            found = (
                self._entries[self._entries.searchsorted(search_keys)] == search_keys
            )
            collisions = collisions + found.sum(axis=0)
            can_match = collisions + len(remaining) >= self._similarity.min_matches
            candidates = candidates[can_match]
            collisions = collisions[can_match]
        return candidates[np.argsort(-collisions, kind="stable")]


class ShingleSetVerifier:
    """Verifies candidate pairs by the exact Jaccard similarity of their shingle sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self._sets, self._percent = sets, percent
        self._sizes = np.array([len(shingles) for shingles in sets])
        bits = max(8, int(self._sizes.mean()).bit_length() + 2)
        buckets = (
            (shingles >> np.uint64(64 - bits)).view(np.int64) for shingles in sets
        )
        parities = [
            np.packbits(np.bincount(ids, minlength=1 << bits) % 2 == 1)
            for ids in buckets
        ]
        self._parities = np.array(parities).view(np.uint64)

    def may_link(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the ``candidates`` that could reach the Jaccard threshold.

        There are no false negatives: each bucket whose parity differs implies at least one shingle
        in the symmetric difference.
        """
        diff_bits = np.bitwise_count(self._parities[candidates] ^ self._parities[probe])
        total_sizes = self._sizes[candidates] + self._sizes[probe]
        return (100 + self._percent) * diff_bits.sum(axis=1) <= (
            100 - self._percent
        ) * total_sizes

    def link(self, probe: int, other: int) -> bool:
        overlap = len(
            np.intersect1d(self._sets[probe], self._sets[other], assume_unique=True)
        )
        return 100 * overlap >= self._percent * (
            self._sizes[probe] + self._sizes[other] - overlap
        )


def spanning_links(
    sets: list[np.ndarray],
    components: np.ndarray,
    chunk_ids: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Yield verified near-duplicate pairs that form a spanning forest (fewer edges than sets).

    Pairs with equal ``components`` are already connected, and pairs with equal ``chunk_ids`` are
    compared elsewhere, so both are skipped.
    """
    index = PostingLists(similarity.signatures(sets), similarity)
    verifier = ShingleSetVerifier(sets, similarity.percent)
    components = components.copy()
    for probe in range(1, len(sets)):
        eligible = (components[:probe] != components[probe]) & (
            chunk_ids[:probe] != chunk_ids[probe]
        )
        if not eligible.any():
            continue
        collisions = index.merge_prefix(probe)
        candidates = np.flatnonzero(
            eligible & (collisions >= similarity.prefix_matches)
        )
        # Try the top candidates first: one match in a duplicate cluster lets us skip the rest.
        for batch in np.split(candidates[np.argsort(-collisions[candidates])], [4]):
            batch = batch[components[batch] != components[probe]]
            batch = batch[verifier.may_link(probe, batch)]
            for other in index.skip_rest(probe, batch, collisions[batch]):
                if components[other] != components[probe] and verifier.link(
                    probe, other
                ):
                    components[components == components[probe]] = components[other]
                    yield probe, other
