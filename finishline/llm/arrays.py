"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty. On bytes, ``split`` and ``lower`` are ASCII-only."""
    for text in texts:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that each output bit depends on many input bits."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO
    return mixed


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def iter_ngram_hashes(values: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams of the 64-bit ``values``, for each n from 1 to ``max_n``."""
    hashes = mix64(values)
    yield hashes
    for offset in range(1, max_n):
        hashes = mix64(hashes[:-1] + values[offset:])
        yield hashes


def hash_ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Return the hashes of all n-grams of the 64-bit ``values``."""
    *_, hashes = iter_ngram_hashes(values, n)
    return hashes


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on a few hundred hashes."""
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into group indices and offsets: [2, 0, 3] gives [0, 0, 2, 2, 2] and [0, 1, 0, 1, 2]."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def to_byte_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length binary values to a byte matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        len(column), -1
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``batch_size`` rows, never splitting a key across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, batch.num_rows, batch_size):
            chunk = batch.slice(offset, batch_size)
            last_group_start = int(np.flatnonzero(changes(chunk[key].to_numpy()))[-1])
            if last_group_start or buffered and buffered[-1][key][-1] != chunk[key][0]:
                yield pa.concat_batches([*buffered, chunk.slice(0, last_group_start)])
                buffered = []
            buffered.append(chunk.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)
