"""Mix sources according to target weights that vary over training, using only DataFrame functions.

Each source's share of the mix is linearly interpolated between the knots of a schedule. The integral of that share
is the source's cumulative demand. Its documents are shuffled deterministically for each epoch, and each is positioned
where the cumulative demand reaches the document's midpoint. Sorting by that position gives the training order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.documents import (
    deduplicate_by_key,
    document_key,
    null_to_empty,
    uniform,
    split_words,
)
from finishline.llm.runs import persist_result, staging
from finishline.operators.ordered import running_totals
from finishline.operators.skew import Stage, lookup_join


@dataclass(frozen=True)
class Schedule:
    """A piecewise linear schedule of source weights.

    ``weights`` has a ``source`` column and a ``weights`` array column with one weight for each of the ``knots``.
    Knots are fractions of the training run, strictly increasing from 0 to 1. A source may be null. Missing, null and
    negative weights are treated as 0, and weights of duplicate sources are summed.
    """

    weights: DataFrame
    knots: Sequence[float] = (0.0, 1.0)

    def __post_init__(self) -> None:
        if (
            self.knots[0] != 0
            or self.knots[-1] != 1
            or any(a >= b for a, b in pairwise(self.knots))
        ):
            raise ValueError("knots must rise from 0 to 1")


@dataclass(frozen=True)
class Mix:
    """A planned training data mix.

    ``documents``: ``key``, ``source``, ``size`` in words, and the source's ``source_size`` and ``target``.
    ``placements``: one row per use of a document, range-sorted: ``position``, ``key``, ``source``, ``epoch``, ``size``.
    """

    documents: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return usage statistics for each document.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words used) and ``first_position``.
        """
        stats = self.placements.groupBy("key").agg(
            F.sum("size").alias("taken"), F.min("position").alias("first")
        )
        return self.documents.join(stats, "key", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            F.col("first").alias("first_position"),
        )

    def training_order(self, docs: DataFrame) -> DataFrame:
        """Return one row of ``docs`` per placement, range-sorted. Overwrites any ``epoch`` and ``position`` columns."""
        return (
            self.placements.join(
                deduplicate_by_key(docs.drop("epoch", "position"), "source"), "key"
            )
            .orderBy("position", "key", "epoch")
            .select("row.*", "epoch", "position")
        )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("stream")


def build_cyclic_schedule(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), contrast: float = 0.5
) -> Schedule:
    """Assign mean weights from ``cycle`` round-robin to the sources, sorted by code point with nulls last.

    Weights start closer to uniform by the fraction ``contrast``, and end further from uniform by the same amount.
    """
    sources = (
        docs.select(_source_join_key())
        .distinct()
        .select("stream.source", F.isnull("stream.source").alias("unnamed"))
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        ((F.col("place") - 1) % len(cycle)).cast("int"),
    )
    with staging(docs.sparkSession) as stage:
        partitioned = sources.repartitionByRange("unnamed", "source")
        partitioned = stage(
            partitioned.withColumns(
                {"range": F.spark_partition_id(), "place": F.lit(1)}
            )
        )
        ranked = running_totals(
            partitioned, [], ["unnamed", "source"], F.col("range"), {"place": F.sum}
        )
        weighted = persist_result(ranked.select("source", weight.alias("weight")))
    mean_weight = weighted.agg(F.avg("weight")).first()[0] or 0.0
    shift = contrast * (mean_weight - F.col("weight"))
    endpoint_weights = F.array(F.col("weight") + shift, F.col("weight") - shift)
    return Schedule(weighted.select("source", endpoint_weights.alias("weights")))


def _integrate_schedule(
    sources: DataFrame, schedule: Schedule, stage: Stage
) -> DataFrame:
    """Add each source's normalised weights (``shares``) and their cumulative integral (``demands``) at each knot."""
    knot_indices = range(len(schedule.knots))
    clamped_weights = (
        F.greatest(F.get("weights", i).cast("double"), F.lit(0.0)) for i in knot_indices
    )
    weights = schedule.weights.groupBy(_source_join_key()).agg(
        F.array(*map(F.sum, clamped_weights)).alias("weights")
    )
    sources = stage(sources.join(weights, "stream", "left"))
    totals = sources.agg(*(F.sum(F.col("weights")[i]) for i in knot_indices)).first()
    shares = [
        F.coalesce(F.col("weights")[i] / (totals[i] or 1.0), F.lit(0.0))
        for i in knot_indices
    ]
    demands = [F.lit(0.0)]
    for (start, end), (start_share, end_share) in zip(
        pairwise(schedule.knots), pairwise(shares)
    ):
        demands.append(demands[-1] + (start_share + end_share) / 2 * (end - start))
    return sources.withColumns(
        {"shares": F.array(*shares), "demands": F.array(*demands)}
    ).drop("weights")


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> tuple[Column, float]:
    """Return each source's target word count and the total, redistributing capped sources' shortfall by weight.

    Each iteration either caps at least one more source or terminates, and collects only a few sums to the driver.
    """
    weight = F.element_at("demands", -1)
    cap = (F.col("source_size") * max_epochs).cast("double")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        required_scale = (
            (corpus_words * budget - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if required_scale <= scale * (1 + 1e-12):
            return F.least(cap, weight * scale), (
                corpus_words * budget if uncapped_weight else capped_words or 0.0
            )
        scale = required_scale


def _progress_at(demand: Column, knots: Sequence[float]) -> Column:
    """Return the fraction of training at which a source's piecewise quadratic cumulative demand reaches ``demand``."""
    solutions = []
    for i, (start, end) in enumerate(pairwise(knots)):
        share = F.col("shares")[i]
        remaining = demand - F.col("demands")[i]
        slope = (F.col("shares")[i + 1] - share) / (end - start)
        elapsed = F.try_divide(
            2 * remaining,
            share
            + F.sqrt(F.greatest(share * share + 2 * slope * remaining, F.lit(0.0))),
        )
        solutions.append(F.when(demand <= F.col("demands")[i + 1], start + elapsed))
    return F.coalesce(*solutions, F.lit(1.0))


def _assign_positions(
    documents: DataFrame, knots: Sequence[float], total_words: float, seed: int
) -> DataFrame:
    """Select each source's documents in seeded order up to its target, and map their offsets to training positions."""
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    candidates = (
        documents.filter("size > 0 AND target > 0")
        .withColumn("epoch", F.explode(epochs))
        .withColumns(
            {
                "draw": uniform(F.xxhash64(F.lit(seed), "key", "epoch")),
                "through": F.col("size"),
            }
        )
    )
    # Avoid skew: sum a source's n documents in about sqrt(n) blocks of sqrt(n) rather than in a single task.
    block = F.floor(F.col("draw") * F.ceil(F.sqrt("source_documents")))
    cumulative = running_totals(
        candidates, ["stream", "epoch"], ["draw", "key"], block, {"through": F.sum}
    )
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("through") - F.col("size") / 2
    )
    progress = _progress_at(
        midpoint / F.col("target") * F.element_at("demands", -1), knots
    )
    position = F.round(progress * total_words).cast("long").alias("position")
    return cumulative.filter(midpoint <= F.round("target", 3)).select(
        position, "key", "stream.source", "epoch", "size"
    )


def plan_mix(
    docs: DataFrame,
    schedule: Schedule,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the word count of ``docs``, which has ``doc_id``, ``source`` and ``text``.

    Documents are never split and are used at most ``max_epochs`` times, so a source misses its target by at most half
    a document. A source whose target was capped or raised keeps the shape of its schedule. A position is the number
    of words scheduled for training before the document's midpoint.

    Null or empty texts have size 0 and are never placed. A null source is treated as a regular source. Rows with the
    same id, source and text are deduplicated; other rows with duplicate or null ids are separate documents. Position
    ties are broken by id. Other columns are ignored, and empty input produces an empty mix.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    with staging(docs.sparkSession) as stage:
        word_count = (
            F.size(split_words(null_to_empty("text"))).cast("long").alias("size")
        )
        sizes = stage(
            docs.select(
                document_key("source"), _source_join_key(), word_count
            ).distinct()
        )
        source_stats = sizes.groupBy("stream").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("source_documents")
        )
        sources = _integrate_schedule(source_stats, schedule, stage)
        target, total_words = _allocate_targets(sources, budget, max_epochs)
        documents = persist_result(
            lookup_join(sizes, stage(sources.withColumn("target", target)), ["stream"])
        )
        placements = persist_result(
            _assign_positions(documents, schedule.knots, total_words, seed).orderBy(
                "position", "key", "epoch"
            )
        )
    return Mix(
        documents.select("key", "stream.source", "size", "source_size", "target"),
        placements,
    )
