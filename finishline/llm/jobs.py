"""Jobs that apply each corpus operator to full tables, with output that accounts for every input row.

Each job takes a SparkSession and a directory containing ``documents``, ``benchmark``, ``labels``, ``pages`` or
``conversations`` as ``NAME.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.llm.chat import (
    TURNS_PER_PART,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
)
from finishline.llm.decontamination import WINDOW_WORDS, find_contamination
from finishline.llm.documents import select_with_barrier
from finishline.llm.exact_dedup import StreamingDeduplicator, sha256
from finishline.llm.examples import SampleLimits
from finishline.llm.language import fit_language_model
from finishline.llm.minhash import MinHash
from finishline.llm.mixing import build_cyclic_schedule, plan_mix
from finishline.llm.near_dedup import near_duplicate_groups
from finishline.llm.quality import fit_quality_model
from finishline.llm.runs import persist_result
from finishline.llm.substring_dedup import Windows, remove_repeated_passages
from finishline.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    PropagationSettings,
    extract_host_links,
    classify_urls,
)
from finishline.llm.warc import WarcLayout, read_warc, write_warc
from finishline.operators.skew import lookup_join
from finishline.session import create_small_dataframe
from finishline.sources.workspace import Workspace

MIN_QUALITY_SCORE = 0.3
# Each rule is (host, path prefix, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
# Hosts whose names contain any of these words are used as blocked seeds.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = (1, 2, 3),
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan a mix of ``budget`` times the corpus word count, cycling ``weights`` over sources, and report usage."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(
        docs, build_cyclic_schedule(docs, weights), budget, max_epochs, seed
    ).usage()


def audit_archive(records: DataFrame) -> DataFrame:
    """Return the stored payload size and digest of each WARC record and, for revisits, the referenced page."""
    size = F.length("payload").cast("long").alias("payload_bytes")
    digest = sha256(F.col("payload"))
    stats = records.select(
        "record_id",
        "record_type",
        "page_id",
        "refers_to",
        size,
        digest.alias("payload_digest"),
    )
    persisted = persist_result(stats)
    originals = persisted.filter("refers_to IS NULL")
    revisits = persisted.filter("refers_to IS NOT NULL")
    lookup = originals.select("record_id", "page_id", "payload_bytes", "payload_digest")
    lookup = lookup.withColumnsRenamed({"record_id": "refers_to", "page_id": "holder"})
    resolved = lookup_join(
        revisits.select("page_id", "record_type", "refers_to"),
        lookup,
        ["refers_to"],
        "left",
    )
    return originals.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("holder").alias("refers_to"),
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    layout: WarcLayout = WarcLayout(),
) -> DataFrame:
    """Write the pages as WARC files in ``work_dir``, then audit each page using only those files."""
    archive = Workspace.open(spark, work_dir)
    write_warc(read_table(spark, data_dir, "pages"), archive, layout)
    return audit_archive(read_warc(archive))


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report how many words of each document are covered by benchmark n-grams, and which items match."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(docs, benchmark, window_words)
    return contamination.report().select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map each document to its canonical document. When resuming from a ``work_dir``, only new files are read."""
    deduplicator = StreamingDeduplicator(
        f"{data_dir}/documents.parquet", Workspace.open(spark, work_dir)
    )
    return (
        deduplicator.catch_up()
        .decisions()
        .withColumnRenamed("digest", "text_sha256")
        .drop("locator")
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, minhash: MinHash = MinHash(shingle_words=2)
) -> DataFrame:
    """Group near-duplicate documents: by default, those with a word-bigram Jaccard similarity of at least 80%."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), minhash)


def quality_scores(
    spark: SparkSession, data_dir: str, sample: SampleLimits = SampleLimits()
) -> DataFrame:
    """Train a model on ``labels.quality``, holding out one of five folds, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(5, 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    model = fit_quality_model(docs.filter(~is_held_out), labels, sample)
    scored = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def language_predictions(
    spark: SparkSession, data_dir: str, sample: SampleLimits = SampleLimits()
) -> DataFrame:
    """Train a model, holding out one of three folds, and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(3, 1)
    prediction = fit_language_model(docs.filter(~is_held_out), sample).predict(
        F.col("text")
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.select("doc_id", "held_out", "found.*")


def audit_transcripts(
    transcripts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse transcripts and return per-conversation counts and digests of the turns and the text in loss spans.

    A digest needs the full text, so multi-part conversations are reassembled here; single-part ones shuffle no text.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = select_with_barrier(
        transcripts,
        *map(F.col, ("conv_id", "part", "parts")),
        template.parse(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans"), template).alias(
            "loss"
        ),
        F.length("formatted").alias("chars"),
    )

    def aggregate_digest(text: Column) -> Column:
        is_single_part = F.col("parts") == 1
        sorted_parts = F.sort_array(
            F.collect_list(
                F.when(~is_single_part, F.struct("part", text.alias("text")))
            )
        )
        return F.coalesce(
            F.max(F.when(is_single_part, sha256(text))),
            sha256(F.array_join(sorted_parts["text"], "")),
        )

    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        aggregate_digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        aggregate_digest(F.col("loss")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def chat_transcripts(
    spark: SparkSession, data_dir: str, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format conversations as training text with a loss mask that selects the assistant turns."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), turns_per_part=turns_per_part
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Remove passages seen in earlier documents; report the removed word count and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), windows
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256")
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation from the link graph."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    return classify_urls(
        pages, rules, extract_host_links(pages), blocked_words, propagation
    )
