"""Labelled training examples for the text classifiers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finishline.llm.documents import null_to_empty, uniform
from finishline.operators.skew import Stage, lookup_join


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls and ids with conflicting labels."""
    by_doc = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    return (
        by_doc.agg(F.min("label").alias("label"), F.max("label").alias("last"))
        .filter("label = last")
        .drop("last")
    )


@dataclass(frozen=True)
class SampleLimits:
    """Sample size limits: sampling stops at ``rows`` examples or once the total text size reaches ``text_bytes``."""

    rows: int = 20_000
    text_bytes: int = 64 << 20
    seed: int = 0

    def draw(self, docs: DataFrame, labels: DataFrame, stage: Stage) -> DataFrame:
        """Draw a class-balanced sample of untruncated texts, so that rare labels stay represented.

        ``labels`` must have one row per ``doc_id``. Returns ``place`` (zero-based sample rank), ``label``, ``text`` and
        ``labelled`` (the label's document count). For duplicate ids, the lexicographically greatest text is used.
        """
        texts = docs.select("doc_id", null_to_empty("text").alias("text"))
        sizes = stage(
            texts.groupBy("doc_id")
            .agg(F.max(F.octet_length("text")).alias("bytes"))
            .join(labels, "doc_id")
        )
        label_counts = stage(sizes.groupBy("label").agg(F.count("*").alias("labelled")))
        sort_key = uniform(F.xxhash64(F.lit(self.seed), "doc_id")) * F.col("labelled")
        candidates = (
            lookup_join(sizes, label_counts, ["label"])
            .withColumn("turn", sort_key)
            .filter(F.col("turn") <= 2 * self.rows)
        )
        window = Window.orderBy("turn", "doc_id")
        sampled = (
            candidates.orderBy("turn", "doc_id")
            .limit(self.rows)
            .withColumns(
                {
                    "place": F.row_number().over(window) - 1,
                    "through": F.sum("bytes").over(window),
                }
            )
            .filter(F.col("through") - F.col("bytes") < self.text_bytes)
            .select("doc_id", "place", "label", "labelled")
        )
        examples = texts.join(F.broadcast(stage(sampled)), "doc_id")
        return stage(
            examples.groupBy("place", "label", "labelled").agg(
                F.max("text").alias("text")
            )
        )
