"""Detect benchmark contamination and remove the matching spans or documents. Uses only DataFrame functions.

The hashes of all benchmark windows (word n-grams) are broadcast and joined map-side with every document
window. Only hash matches are shuffled, and each is then verified against the exact benchmark phrase.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.documents import (
    ascii_lower,
    select_with_barrier,
    document_key,
    to_keyed_rows,
    null_to_empty,
)
from finishline.llm.runs import persist_result, staging
from finishline.operators.skew import lookup_join

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WINDOW_WORDS = 10
HASHES_PER_BROADCAST = 5_000_000


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(f"[^{_SEPARATORS}]+"), 0)


def _window_starts(length: Column) -> Column:
    last_start = F.size("words") - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct window's ``phrase``, ``length`` and ``hash``, and the benchmark ``items`` containing it."""
    item = F.col("item_id").cast("string").alias("item")
    words = _tokenize(null_to_empty("text")).alias("words")
    return (
        select_with_barrier(benchmark, item, words)
        .filter(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .withColumn("start", F.explode(_window_starts(F.col("length"))))
        .withColumns(
            {
                "phrase": F.array_join(_window_words(), " "),
                "hash": F.xxhash64(_window_words()),
            }
        )
        .groupBy("phrase", "hash", "length")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )


def _find_candidate_windows(
    docs: DataFrame, hashes: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the windows of ``docs`` matching ``hashes``. Every document keeps a row, possibly with a null phrase."""
    is_match = F.col("hash").isNotNull()
    return (
        select_with_barrier(
            docs, document_key(), _tokenize(null_to_empty("text")).alias("words")
        )
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn("start", F.explode_outer(_window_starts(F.col("length"))))
        .join(F.broadcast(hashes), F.xxhash64(_window_words()) == F.col("hash"), "left")
        .filter(is_match | (F.coalesce("start", F.lit(0)) == 0))
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            F.struct("start", (F.col("start") + F.col("length")).alias("stop")).alias(
                "span"
            ),
            F.when(is_match, F.array_join(_window_words(), " ")).alias("phrase"),
        )
    )


def _merge_spans(starts: Column, stops: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted ``starts`` and ``stops``."""
    merged_starts = F.filter(
        starts,
        lambda start, index: F.coalesce(start > F.get(stops, index - 1), F.lit(True)),
    )
    merged_stops = F.filter(
        stops,
        lambda stop, index: F.coalesce(F.get(starts, index + 1) > stop, F.lit(True)),
    )
    return F.zip_with(
        merged_starts,
        merged_stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans``, along with their trailing separators, from ``text``."""

    def build_removal_mask(span: Column, index: Column) -> Column:
        gap = span["start"] - F.coalesce(F.get(spans, index - 1)["stop"], F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(False), gap),
            F.array_repeat(F.lit(True), span["stop"] - span["start"]),
        )

    tokens = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    cleaned_tokens = F.zip_with(
        tokens,
        F.flatten(F.transform(spans, build_removal_mask)),
        lambda token, in_span: F.when(in_span, "").otherwise(token),
    )
    return F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        F.array_join(cleaned_tokens, ""),
    )


@dataclass(frozen=True)
class Contamination:
    """Contamination results for ``docs``. ``findings`` has one row per distinct document ``key``."""

    docs: DataFrame
    findings: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and merged ``spans`` for each document.

        Each span is a half-open range of zero-based word offsets.
        """
        return self.findings.select(
            "key.doc_id", "n_words", "n_hit", "item_ids", "spans"
        )

    def _contaminated(self) -> DataFrame:
        """Materialize contaminated keys and spans so Spark knows their size and can skip a corpus shuffle if small."""
        return persist_result(self.findings.filter("n_hit > 0").select("key", "spans"))

    def without_documents(self) -> DataFrame:
        """Return the rows of ``docs`` with no benchmark match."""
        return (
            to_keyed_rows(self.docs)
            .join(self._contaminated(), "key", "left_anti")
            .select("row.*")
        )

    def without_spans(self) -> DataFrame:
        """Return all rows of ``docs`` with the contaminated spans removed from their text."""
        text = F.col("row.text")
        cleaned_text = F.when(F.col("spans").isNull(), text).otherwise(
            _remove_spans(text, F.col("spans"))
        )
        docs_with_spans = to_keyed_rows(self.docs).join(
            self._contaminated(), "key", "left"
        )
        return docs_with_spans.select(
            F.col("row").withField("text", cleaned_text).alias("row")
        ).select("row.*")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hashes_per_broadcast: int = HASHES_PER_BROADCAST,
) -> Contamination:
    """Find every occurrence in ``docs`` of ``window_words`` consecutive words of a ``benchmark`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window_words`` forms a single window. A benchmark with more than ``hashes_per_broadcast`` windows is sharded
    by hash, and the corpus is scanned once per shard.

    Null and empty texts have no words, in both documents and items. An item with a null ID still matches but is not
    listed. Rows with the same ID and text are reported once and kept or removed together; other rows with duplicate or
    null IDs are evaluated separately. Other columns pass through. An empty benchmark produces no matches.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    with staging(docs.sparkSession) as stage:
        windows = stage(build_benchmark_windows(benchmark, window_words))
        num_windows, lengths = windows.agg(
            F.count("*"), F.sort_array(F.collect_set("length"))
        ).first()
        num_shards = max(1, -(-num_windows // hashes_per_broadcast))
        hash_shards = (
            windows.select("hash")
            .filter(F.pmod("hash", num_shards) == shard_id)
            .distinct()
            for shard_id in range(num_shards)
        )
        candidates = reduce(
            DataFrame.union,
            (
                stage(_find_candidate_windows(docs, shard, lengths or [window_words]))
                for shard in hash_shards
            ),
        )

        verified = lookup_join(
            candidates.filter("phrase IS NOT NULL"),
            windows.select("phrase", "items"),
            ["phrase"],
        )
        findings = (
            verified.unionByName(
                candidates.select("key", "n_words"), allowMissingColumns=True
            )
            .groupBy("key", "n_words")
            .agg(
                F.collect_set("span").alias("spans"),
                F.collect_set("items").alias("items"),
            )
        )
        findings = select_with_barrier(
            findings,
            F.col("key"),
            F.col("n_words"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("item_ids"),
            F.sort_array("spans.start").alias("starts"),
            F.sort_array("spans.stop").alias("stops"),
        ).withColumn("spans", _merge_spans(F.col("starts"), F.col("stops")))
        n_hit = F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda total, span: total + span["stop"] - span["start"],
        )
        return Contamination(
            docs,
            persist_result(findings.withColumn("n_hit", n_hit).drop("starts", "stops")),
        )
