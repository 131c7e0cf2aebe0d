"""Shingling, MinHash signatures, and signature-based Jaccard similarity filtering."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from finishline.llm.arrays import (
    distinct,
    hash_ngrams,
    mix64,
    iter_utf8_texts,
    hash_words,
)

SKETCH_SCHEMA = "key struct<doc_id: bigint, version: bigint>, size bigint, digest binary, tokens array<bigint>, summary binary"
_PARITY_BITS = 1024
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class MinHash:
    """Match texts whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    A signature has ``coordinates`` bands, each a hash of ``minima`` independent min-hashes. With 1 (standard MinHash),
    a single common shingle can make unrelated texts collide, and collisions grow quadratically with corpus size;
    with 2 they are rare. The false negative probability for a pair at the threshold is at most ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    minima: int = 2
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.coordinates, self.minima) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingle_words, coordinates and minima must be at least 1, and percent from 1 to 100"
            )
        if self.match_threshold < 1:
            raise ValueError(
                "too few coordinates for this similarity and chance of a miss"
            )

    @property
    def match_threshold(self) -> int:
        """The highest required number of matching bands that keeps the false negative rate within ``miss_chance``."""
        n = self.coordinates
        p = (self.percent / 100) ** self.minima
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set of ASCII-lowercased text. A text shorter than ``shingle_words`` is one shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def similar(self, left: set, right: set) -> bool:
        """Check whether the exact Jaccard similarity meets the threshold, using integer arithmetic."""
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the shingle set's ``size``, ``digest``, ``tokens`` and ``summary`` per (``key``, ``text``) row.

        A token is a band hash adjusted so that ``token % coordinates`` is the band index. The summary holds one byte
        per token, followed by a bitmap of the shingle count parity in each of 1,024 hash buckets.
        """
        num_perm = self.coordinates * self.minima
        multipliers = np.random.default_rng(self.seed).integers(
            0, 1 << 32, num_perm, np.uint32
        ) | np.uint32(1)
        for batch in batches:
            min_hashes = np.full(
                (batch.num_rows, num_perm), np.iinfo(np.uint32).max, np.uint32
            )
            parities = np.zeros((batch.num_rows, _PARITY_BITS // 8), np.uint8)
            sizes, digests = [], []
            for row, text in enumerate(iter_utf8_texts(batch["text"])):
                word_hashes = hash_words(text.lower().split())
                shingle_hashes = distinct(
                    hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes)))
                )
                sizes.append(len(shingle_hashes))
                digests.append(xxh3_128_digest(shingle_hashes))
                hashes32 = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
                parities[row] = np.packbits(
                    np.bincount(hashes32 % _PARITY_BITS, minlength=_PARITY_BITS) & 1
                )
                for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
                    permuted = np.multiply.outer(
                        multipliers,
                        hashes32[start : start + _SHINGLES_PER_BATCH] | np.uint32(1),
                    )
                    np.minimum(
                        min_hashes[row], permuted.min(axis=1), out=min_hashes[row]
                    )
            band_hashes = np.uint64(0)
            for band_row in np.split(min_hashes, self.minima, axis=1):
                band_hashes = mix64(band_hashes + band_row)
            summaries = np.hstack(
                [(band_hashes >> np.uint64(56)).astype(np.uint8), parities]
            )
            tokens = (band_hashes >> np.uint64(2)).view(np.int64)
            tokens += np.arange(self.coordinates) - tokens % self.coordinates
            signatures = pa.FixedSizeListArray.from_arrays(
                tokens.ravel(), self.coordinates
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "tokens": signatures.cast(pa.list_(pa.int64())),
                    "summary": pa.array(map(bytes, summaries), pa.binary()),
                }
            )

    def may_be_similar(
        self, left: np.ndarray, right: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Compare summaries row-wise, flagging pairs with enough band matches that could meet the Jaccard threshold.

        Equal tokens have equal summary bytes, so matches are never undercounted. The Hamming distance between the
        parity bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        band_matches = np.count_nonzero(
            left[:, : self.coordinates] == right[:, : self.coordinates], axis=1
        )
        parity_diff = (left[:, self.coordinates :] ^ right[:, self.coordinates :]).view(
            np.uint64
        )
        hamming_distance = np.bitwise_count(parity_diff).sum(axis=1, dtype=np.int64)
        within_bound = hamming_distance * (100 + self.percent) <= total_size * (
            100 - self.percent
        )
        return (band_matches >= self.match_threshold) & within_bound
