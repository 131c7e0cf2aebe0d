"""Training corpus pipeline: language identification, deduplication, decontamination and source mixing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input columns, regardless of their names. Every stage returns an empty result for empty input and
processes text of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from finishline.llm.decontamination import find_contamination
from finishline.llm.exact_dedup import drop_exact_duplicates
from finishline.llm.jobs import read_table
from finishline.llm.language import fit_language_model
from finishline.llm.mixing import build_cyclic_schedule, plan_mix
from finishline.llm.near_dedup import drop_near_duplicates
from finishline.sources.workspace import Workspace, scratch_space


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' language tags and keep the documents it can classify.

    Drops text that is null, empty, has no letters or is ambiguous between languages. Rows are classified by text
    only, including duplicates and rows with no id or tag. If no document is tagged, the result is empty.
    """
    return fit_language_model(docs).keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id (nulls last).

    Null text is treated as an empty string.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep each cluster's smallest id (nulls last).

    Texts with no words are never matched. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    ).without_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them by training ``position``.

    Null is treated as its own source, texts with no words are dropped, duplicate rows count once, and ties are broken
    by id. Existing ``epoch`` and ``position`` columns are overwritten.
    """
    return plan_mix(docs, build_cyclic_schedule(docs)).training_order(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to shared storage and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    output_workspace = Workspace.open(spark)
    with scratch_space(spark) as scratch:
        for name, stage in STAGES:
            docs = (output_workspace if stage is STAGES[-1][1] else scratch).write(
                name, stage(spark, docs, sf_dir)
            )
    return docs
