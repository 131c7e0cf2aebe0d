"""Evaluation metrics for scores. Each metric is computed per group, such as a report, a fold or a feature.

Rows with a missing score or label are not counted, but their group still appears in the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finishline.operators.labels import LABEL
from finishline.operators.skew import lookup_join

# The column in prediction reports that holds the probability that a user completes the course.
SCORE = "is_gone"


def valid_score() -> Column:
    """Return the score if it is a valid probability, or null if it is missing, NaN or outside [0, 1]."""
    return F.when(F.col(SCORE).between(0, 1), F.col(SCORE))


def _class_conditions() -> dict[str, Column]:
    return {"positives": F.col(LABEL), "negatives": ~F.col(LABEL)}


def _merge_ranges(ranges: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Merge adjacent score ranges into one per ``keys``.

    ``wins`` counts concordant (correctly ranked) positive-negative pairs. The merged count is the sum of the
    counts within each range, plus each range's positives times the negatives in all lower ranges.
    """
    lower_ranges = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(F.sum("negatives").over(lower_ranges), F.lit(0)).cast(
        "double"
    )
    return (
        ranges.withColumn("wins", F.col("wins") + F.col("positives") * negatives_below)
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "distinct_values", "wins")
            )
        )
    )


def _pair_count() -> Column:
    return F.col("positives").cast("double") * F.col("negatives")


def _auc_from_pairs() -> Column:
    return F.try_divide(F.least("wins", _pair_count()), _pair_count())


def _group_by_score(scored: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Build the initial score ranges, one per distinct ``value``. Pairs within a range are ties and count as 0.5."""
    value = F.col("value")
    return (
        scored.select(
            *by, LABEL, F.nanvl(F.col(score).cast("double"), F.lit(None)).alias("value")
        )
        .groupBy(*by, "value")
        .agg(
            *(
                F.count_if(value.isNotNull() & in_class).alias(name)
                for name, in_class in _class_conditions().items()
            )
        )
        .withColumns(
            {
                "wins": _pair_count() / 2,
                "distinct_values": F.expr("int(positives + negatives > 0)"),
            }
        )
    )


def roc_auc(scored: DataFrame, by: Sequence[str], score: str = SCORE) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as 0.5. The AUC is null for a group with only one class.

    Also returns ``positives``, ``negatives`` and ``distinct_values``. To avoid sorting a whole group,
    equal scores are aggregated first and then merged in three stages using log-scale buckets. No window
    partition holds more than a few million values, regardless of the score distribution.
    """
    value = F.col("value")
    # Positive doubles lie between 2**-1074 and 2**1024, so the shifted exponent is always positive.
    magnitude = F.least(F.log2(F.abs(value)), F.lit(1024.0)) + 1075
    ranges = _group_by_score(scored, by, score).withColumn(
        "fine", (F.signum(value) * magnitude * 2**32).cast("long")
    )
    ranges = _merge_ranges(ranges, [*by, "fine"], "value").withColumn(
        "coarse", F.shiftright("fine", 22)
    )
    groups = _merge_ranges(_merge_ranges(ranges, [*by, "coarse"], "fine"), by, "coarse")
    return groups.withColumn("auc", _auc_from_pairs()).drop("wins")


def approximate_roc_auc(
    scored: DataFrame, by: Sequence[str], quantiles: int = 500
) -> DataFrame:
    """Estimate the ROC AUC to within ``1.1 / quantiles``, in a single pass that shuffles only quantile sketches.

    Each class is represented by evenly spaced quantiles of its scores, and those are compared exactly.
    """
    score = F.nanvl(F.col(SCORE), F.lit(None))
    fractions = F.expr(
        f"array({', '.join(f'{(index + 0.5) / quantiles}D' for index in range(quantiles))})"
    )
    sketches = scored.groupBy(*by, LABEL).agg(
        F.count(score).alias("rows"),
        F.percentile_approx(score, fractions, 20 * quantiles).alias("values"),
    )
    # Every quantile represents the same fraction of its class, so the class size can be used as its weight.
    points = (
        sketches.repartition(*by)
        .withColumn("value", F.explode_outer("values"))
        .groupBy(*by, "value")
        .agg(
            *(
                F.sum(F.when(in_class, F.col("rows")).otherwise(0)).alias(name)
                for name, in_class in _class_conditions().items()
            )
        )
        .withColumns({"wins": _pair_count() / 2, "distinct_values": F.lit(1)})
    )
    class_counts = (
        F.expr(f"{name} div {quantiles}").alias(name) for name in _class_conditions()
    )
    return _merge_ranges(points, by, "value").select(
        *by, *class_counts, _auc_from_pairs().alias("auc")
    )


def confusion_counts(
    scored: DataFrame, by: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix (``tp``, ``fp``, ``fn``, ``tn``). Scores above ``threshold`` predict completion."""
    predicted = F.nanvl(F.col(SCORE), F.lit(None)) > threshold
    actual = F.col(LABEL)
    return scored.groupBy(*by).agg(
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & actual).alias("fn"),
        F.count_if(~predicted & ~actual).alias("tn"),
    )


def score_histogram(scored: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Count each group's valid scores in equal-width bins between their minimum and maximum, including empty bins.

    Bins are closed on the right; the minimum score falls in the first bin.
    """
    scores = scored.select(*by, valid_score().alias("score")).dropna(subset="score")
    bounds = scores.groupBy(*by).agg(
        F.min("score").alias("low"), F.max("score").alias("high")
    )
    edges = [f"low + {index} * ((high - low) / {bins})" for index in range(bins)] + [
        "high"
    ]
    cumulative_counts = ["0", *(f"count_if(score <= {edge})" for edge in edges[1:])]
    bin_exprs = [
        f"struct({bin_number} AS bin, {edges[bin_number - 1]} AS lower_edge, {edges[bin_number]} AS upper_edge,"
        f" {cumulative_counts[bin_number]} - {cumulative_counts[bin_number - 1]} AS scores)"
        for bin_number in range(1, bins + 1)
    ]
    return (
        lookup_join(scores, bounds, by)
        .groupBy(*by, "low", "high")
        .agg(F.array(*map(F.expr, bin_exprs)).alias("bins"))
        .select(*by, F.inline("bins"))
    )


def report_coverage(
    reports: DataFrame, by: Sequence[str], users: DataFrame
) -> DataFrame:
    """Check that each report has exactly one valid score for each of the distinct ``users``, and count violations."""
    per_user = reports.groupBy(*by, "user_id").agg(
        F.count("*").alias("rows"), F.count_if(valid_score().isNull()).alias("unusable")
    )
    violations = {
        "missing_users": users.count() - F.count("known"),
        "unknown_users": F.count_if(F.col("known").isNull()),
        "repeated_users": F.count_if(F.col("rows") > 1),
        "unusable_rows": F.sum("unusable"),
    }
    return (
        per_user.join(
            users.select("user_id", F.lit(True).alias("known")), "user_id", "left"
        )
        .groupBy(*by)
        .agg(
            F.sum("rows").alias("report_rows"),
            *(count.alias(name) for name, count in violations.items()),
        )
        .withColumn("accepted", F.greatest(*violations) == 0)
    )
