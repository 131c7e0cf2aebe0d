"""Remove passages that occur in an earlier document, by partitioning sliding windows on their minimisers.

A window's minimiser is the smallest of its n-gram hashes, so identical windows always share one and adjacent
windows usually do. A run of consecutive windows with the same minimiser, a super-k-mer (Li et al., 2013), is shuffled
to that minimiser's bucket as a single string, where its windows are sorted by content. A run whose minimiser occurs
in no other document cannot contain a duplicate and is filtered out before the shuffle.

To limit skew, oversized buckets are split into slices, salted by document and run offset. Each slice is sorted
independently, and only the digests of each slice's first occurrences are compared across slices.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.llm.arrays import (
    changes,
    expand_counts,
    hash_ngrams,
    iter_utf8_texts,
    rebatch_by_key,
    hash_words,
)
from finishline.llm.documents import (
    MAX_DOC_ID,
    select_with_barrier,
    to_keyed_texts,
    split_words,
)
from finishline.llm.runs import persist_result, staging
from finishline.operators.skew import Stage, lookup_join

_KEY_SCHEMA = "key struct<doc_id: bigint, version: bigint>"
_WINDOWS_PER_RUN = 64
_RUNS_PER_BATCH = 1024
MIN_RUNS_PER_SLICE, MAX_RUNS_PER_SLICE = 64, 2048


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``words`` consecutive words. ``minimiser_words`` affects only how much text is shuffled."""

    words: int = 50
    minimiser_words: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.minimiser_words <= self.words:
            raise ValueError("minimiser_words must be from 1 to the words of a window")

    def find_runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group each text's windows into runs and yield their ``start``, number of ``windows`` and ``minimiser``."""
        for batch in batches:
            runs = []
            for row, text in enumerate(iter_utf8_texts(batch["text"])):
                words = text.split()
                if len(words) < self.words:
                    continue
                ngram_hashes = hash_ngrams(
                    hash_words(words), self.minimiser_words
                ).view(np.int64)
                minimisers = _sliding_minimum(
                    ngram_hashes, self.words - self.minimiser_words + 1
                )
                positions = np.arange(len(minimisers))
                offset_in_run = positions - np.maximum.accumulate(
                    positions * changes(minimisers)
                )
                starts = np.flatnonzero(offset_in_run % _WINDOWS_PER_RUN == 0)
                counts = np.append(starts[1:], len(positions)) - starts
                runs.append(
                    (np.full(len(starts), row), starts, counts, minimisers[starts])
                )
            if runs:
                rows, starts, counts, minimisers = map(np.concatenate, zip(*runs))
                columns = (
                    batch["key"].take(rows),
                    starts.astype(np.int32),
                    counts.astype(np.int32),
                    minimisers,
                )
                yield pa.record_batch(
                    list(columns), ["key", "start", "windows", "minimiser"]
                )

    def sort_buckets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield spans that occur in an earlier document in the same bucket. Packed runs must be sorted by bucket.

        For sliced buckets, also yield each remaining window with a ``digest``, since it may occur in another slice.
        """
        for runs in rebatch_by_key(batches, "bucket", _RUNS_PER_BATCH):
            words = pc.split_pattern(runs["packed"], " ")
            word_ids = words.flatten().dictionary_encode().indices.to_numpy()
            run_index, offset_in_run = expand_counts(runs["windows"].to_numpy())
            window_starts = words.offsets.to_numpy()[run_index] + offset_in_run
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, self.words)[
                window_starts
            ]
            _, window_ids = np.unique(
                windows.view(f"S{self.words * word_ids.itemsize}").ravel(),
                return_inverse=True,
            )
            rank = runs["rank"].to_numpy()[run_index]
            min_rank = np.full(len(window_ids), MAX_DOC_ID)
            np.minimum.at(min_rank, window_ids, rank)
            is_duplicate = rank > min_rank[window_ids]

            is_start = changes(run_index) | changes(is_duplicate)
            first = np.flatnonzero(is_start & is_duplicate)
            last = np.flatnonzero(np.append(is_start[1:], True) & is_duplicate)
            unresolved = np.flatnonzero(
                ~is_duplicate & runs["sliced"].to_numpy(zero_copy_only=False)[run_index]
            )
            digests = [None] * len(first) + self._digests(
                runs["packed"], words, window_starts[unresolved]
            )
            first = np.append(first, unresolved)
            last = np.append(last, unresolved)
            start = (runs["start"].to_numpy()[run_index] + offset_in_run).astype(
                np.int32
            )
            keys = runs["key"].take(run_index[first])
            digests = pa.array(digests, pa.binary())
            columns = keys, start[first], start[last] + self.words, digests
            yield pa.record_batch(list(columns), ["key", "start", "stop", "digest"])

    def _digests(
        self, packed: pa.Array, words: pa.ListArray, window_starts: np.ndarray
    ) -> list[bytes]:
        if not len(window_starts):
            return []
        joined = b" ".join(iter_utf8_texts(packed))
        byte_offsets = np.append(
            0, np.cumsum(pc.binary_length(words.flatten()).to_numpy() + 1)
        )
        bounds = zip(
            byte_offsets[window_starts].tolist(),
            (byte_offsets[window_starts + self.words] - 1).tolist(),
        )
        return [
            blake2b(joined[start:end], digest_size=16).digest() for start, end in bounds
        ]


def _pack_candidate_runs(texts: DataFrame, windows: Windows, stage: Stage) -> DataFrame:
    """Return the runs whose minimiser occurs in multiple documents, each with its packed text and ``bucket``."""
    rank = F.coalesce("key.doc_id", F.lit(MAX_DOC_ID))
    runs = stage(
        texts.mapInArrow(
            windows.find_runs,
            f"{_KEY_SCHEMA}, start int, windows int, minimiser bigint",
        )
    )
    minimiser_stats = runs.groupBy("minimiser").agg(
        F.count("*").alias("runs"), (F.min(rank) < F.max(rank)).alias("shared")
    )
    shared_minimisers = stage(minimiser_stats.filter("shared").drop("shared"))

    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs_per_partition = (
        shared_minimisers.agg(F.sum("runs")).first()[0] or 0
    ) // num_partitions
    num_slices = F.ceil(
        F.col("runs")
        / min(max(runs_per_partition // 4, MIN_RUNS_PER_SLICE), MAX_RUNS_PER_SLICE)
    )
    bucket = F.xxhash64(
        "minimiser", F.pmod(F.xxhash64("key", "start"), num_slices)
    ).alias("bucket")
    run = F.struct("start", "windows", bucket, (num_slices > 1).alias("sliced"))
    runs_by_doc = stage(
        lookup_join(runs, shared_minimisers, ["minimiser"])
        .groupBy("key")
        .agg(F.collect_set(run).alias("runs"))
    )

    candidate_docs = texts.dropDuplicates(["key"]).join(runs_by_doc, "key")
    packed = F.array_join(
        F.slice("words", F.col("start") + 1, F.col("windows") + (windows.words - 1)),
        " ",
    )
    return (
        select_with_barrier(
            candidate_docs,
            F.col("key"),
            F.col("runs"),
            split_words(F.col("text")).alias("words"),
        )
        .select("key", "words", F.inline("runs"))
        .select(
            "bucket",
            "sliced",
            "key",
            rank.alias("rank"),
            "start",
            "windows",
            packed.alias("packed"),
        )
    )


def _find_repeated_spans(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return, per document ``key``, the word ``spans`` that occur in earlier documents. Spans may overlap."""
    with staging(texts.sparkSession) as stage:
        buckets = (
            _pack_candidate_runs(texts, windows, stage)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        candidates = stage(
            buckets.mapInArrow(
                windows.sort_buckets,
                f"{_KEY_SCHEMA}, start int, stop int, digest binary",
            )
        )
        candidates = candidates.withColumn(
            "rank", F.coalesce("key.doc_id", F.lit(MAX_DOC_ID))
        )
        unresolved = candidates.filter("digest IS NOT NULL")
        rank_bounds = unresolved.groupBy("digest").agg(
            F.min("rank").alias("earliest"), F.max("rank").alias("latest")
        )
        cross_slice_duplicates = lookup_join(
            unresolved, stage(rank_bounds.filter("earliest < latest")), ["digest"]
        ).filter("rank > earliest")
        spans = candidates.filter("digest IS NULL").unionByName(
            cross_slice_duplicates.select(*candidates.columns)
        )
        return persist_result(
            spans.groupBy("key").agg(
                F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
            )
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_counts = []
        removed_counts = []
        merged_spans = []
        texts = []
        for text, spans in zip(iter_utf8_texts(batch["text"]), batch["spans"]):
            words = text.split()
            retained_words = []
            merged = []
            cursor = 0
            for span in spans.as_py() or ():
                if not merged or span["start"] > cursor:
                    retained_words += words[cursor : span["start"]]
                    merged.append(span)
                merged[-1]["stop"] = cursor = max(cursor, span["stop"])
            retained_words += words[cursor:]
            word_counts.append(len(words))
            removed_counts.append(len(words) - len(retained_words))
            merged_spans.append(merged)
            texts.append(b" ".join(retained_words))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(word_counts, pa.int64()),
                "n_removed": pa.array(removed_counts, pa.int64()),
                "spans": pa.array(merged_spans, batch["spans"].type),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns, per row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as zero-based word offsets, and
    ``text``, the remaining words joined by single spaces. Words are split on ASCII whitespace and compared without
    normalisation. Windows are matched against the original input, and repeats within a document are preserved.

    Null texts have no words, and no words are removed from texts shorter than a window. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = to_keyed_texts(docs)
    texts_with_spans = texts.join(
        _find_repeated_spans(texts, windows), "key", "left"
    ).select("key.doc_id", "text", "spans")
    schema = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: int, stop: int>>, text string"
    return texts_with_spans.mapInArrow(_remove_spans, schema)
