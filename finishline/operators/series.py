"""Per-user activity time series with one channel per action, and per-channel statistics.

A series has one point for each second in which the user was active. A channel takes two values: its
level where the action occurred and 0 elsewhere. Every statistic can therefore be derived from integer
counts of points, pairs and triples. To compute those counts, consecutive points are packed into 64-bit
bitmap words, where a lag is a bit shift and a count is ``bit_count``. Words are processed independently,
so one very long series parallelizes as well as many short ones with the same total number of points.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.functions.actions import action_bit, has_action
from finishline.functions.clock import period_number
from finishline.functions.statistics import corrected_kurtosis, corrected_skewness
from finishline.operators import skew
from finishline.operators.ordered import running_totals
from finishline.schema import ACTIONS, DAY

# The value of a channel where its action occurred. With rank levels, ``discovered`` is always 0.
RANK_LEVELS = {action: rank for rank, action in enumerate(ACTIONS)}
INDICATOR_LEVELS = dict.fromkeys(ACTIONS, 1)

AUTOCORRELATION_LAGS = range(10)
C3_LAGS = range(1, 4)

# Each word stores its own points, followed by enough lookahead points to cover the longest lag.
_MAX_LOOKAHEAD = max(max(AUTOCORRELATION_LAGS), 2 * max(C3_LAGS))
_POINTS_PER_WORD = 63 - _MAX_LOOKAHEAD
# Memory growth factor: the aggregated counts of a short series use more memory than its input rows.
_COUNTS_GROWTH = 2


def _build_formulas() -> dict[str, str]:
    """Build the SQL expression for each statistic.

    A channel has ``n`` points, of which ``hits`` (the fraction ``share``) equal ``level`` and the rest are 0.
    """
    is_constant = "level = 0 OR hits IN (0, n)"
    indicator_variance = "(share * (n - hits) / n)"

    def autocorrelation(lag: int) -> str:
        covariance = (
            f"(pairs_{lag} - share * paired_hits_{lag}) / (n - {lag}) + share * share"
        )
        return f"if({is_constant} OR n <= {lag}, NULL, {f'({covariance}) / {indicator_variance}' if lag else '1D'})"

    def c3(lag: int) -> str:
        return (
            f"if(n <= {2 * lag}, 0D, pow(level, 3) * triples_{lag} / (n - {2 * lag}))"
        )

    return {
        "length": "n",
        "minimum": "if(hits = n, level, 0D)",
        "maximum": "if(hits > 0, level, 0D)",
        "mean": "level * share",
        "median": "level * (sign(2 * hits - n) + 1) / 2",
        "variance": f"level * level * {indicator_variance}",
        "skewness": corrected_skewness(
            f"(n - 2 * hits) / n / sqrt({indicator_variance})", "n", is_constant
        ),
        "kurtosis": corrected_kurtosis(
            f"1 / {indicator_variance} - 6", "n", is_constant
        ),
        **{
            f"autocorrelation__lag_{lag}": autocorrelation(lag)
            for lag in AUTOCORRELATION_LAGS
        },
        **{f"c3__lag_{lag}": c3(lag) for lag in C3_LAGS},
    }


_FORMULAS = _build_formulas()
SERIES_STATISTICS = tuple(_FORMULAS)
SERIES_FEATURES = tuple(
    f"{channel}__{statistic}" for channel in ACTIONS for statistic in SERIES_STATISTICS
)


def _aggregate_points(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("user_id", "timestamp").agg(
        F.bit_or(action_bit()).alias("actions")
    )


def action_channels(
    interactions: DataFrame, levels: Mapping[str, int] = RANK_LEVELS
) -> DataFrame:
    """Return the time series with one row per user and ``timestamp`` and one column per channel."""
    channels = [
        F.when(has_action("actions", name), level).otherwise(0).alias(name)
        for name, level in levels.items()
    ]
    return _aggregate_points(interactions).select("user_id", "timestamp", *channels)


def _pack_bitmap_words(interactions: DataFrame) -> DataFrame:
    """Pack points into bitmaps per user and word: ``present`` marks every point and each channel marks its action."""
    # Each point counts as 1. Deriving that from ``actions`` lets the count and the bitmaps reuse one shuffle.
    points = _aggregate_points(interactions).withColumn(
        "place", (F.col("actions") >= 0).cast("int")
    )
    indexed = running_totals(
        points,
        ["user_id"],
        ["timestamp"],
        period_number("timestamp", DAY),
        {"place": F.sum},
    )
    first_word = f"greatest(place - 1 - {_MAX_LOOKAHEAD}, 0) div {_POINTS_PER_WORD}"
    last_word = f"(place - 1) div {_POINTS_PER_WORD}"
    return (
        indexed.withColumn(
            "word", F.expr(f"explode(sequence({first_word}, {last_word}))")
        )
        .withColumn(
            "bit", F.expr(f"shiftleft(1L, int(place - 1 - word * {_POINTS_PER_WORD}))")
        )
        .groupBy("user_id", "word")
        .agg(
            F.bit_or("bit").alias("present"),
            *(
                F.bit_or(
                    F.when(has_action("actions", name), F.col("bit")).otherwise(0)
                ).alias(name)
                for name in ACTIONS
            ),
        )
    )


def _count_expressions() -> dict[str, str]:
    """Build the SQL aggregates that count points, pairs and triples in a channel's bitmap words.

    Lookahead bits are masked out, so each pair or triple is counted only in the word its first point belongs to.
    """

    def count_bits(*words: str) -> str:
        return f"sum(bit_count({' & '.join(words)} & {(1 << _POINTS_PER_WORD) - 1}L))"

    def shift_right(word: str, lag: int) -> str:
        return f"shiftright({word}, {lag})"

    counts = {"n": count_bits("present"), "hits": count_bits("bits")}
    for lag in AUTOCORRELATION_LAGS:
        counts[f"pairs_{lag}"] = count_bits("bits", shift_right("bits", lag))
        counts[f"paired_hits_{lag}"] = (
            f"{count_bits('bits', shift_right('present', lag))} + {count_bits(shift_right('bits', lag))}"
        )
    for lag in C3_LAGS:
        counts[f"triples_{lag}"] = count_bits(
            "bits", shift_right("bits", lag), shift_right("bits", 2 * lag)
        )
    return counts


def series_statistics(
    interactions: DataFrame,
    levels: Mapping[str, int] = RANK_LEVELS,
    windowed: bool = False,
) -> DataFrame:
    """Compute ``SERIES_STATISTICS`` per user and ``channel``. Levels must be non-negative.

    Lags are measured in points, not seconds. Variance is the population variance, skewness and kurtosis are
    bias-corrected, and c3 is the mean of ``x[i] * x[i + lag] * x[i + 2 * lag]`` (Schreiber and Schmitz, 1997).

    A ``windowed`` series has at most one point per second of its window, and so only a few words. These are
    repartitioned by user, so neither the much wider counts nor :func:`pivot_series_statistics` need a shuffle.
    """
    words = _pack_bitmap_words(interactions)
    if windowed:
        words = skew.spread(words, "user_id", growth=_COUNTS_GROWTH)
    stack_args = ", ".join(
        f"'{name}', double({level}), {name}" for name, level in levels.items()
    )
    return (
        words.selectExpr(
            "user_id",
            "present",
            f"stack({len(levels)}, {stack_args}) AS (channel, level, bits)",
        )
        .groupBy("user_id", "channel", "level")
        .agg(
            *(
                F.expr(f"{count_expr} AS {name}")
                for name, count_expr in _count_expressions().items()
            )
        )
        .withColumn("share", F.col("hits") / F.col("n"))
        .selectExpr(
            "user_id",
            "channel",
            *(f"{formula} AS {name}" for name, formula in _FORMULAS.items()),
        )
    )


def pivot_series_statistics(statistics: DataFrame) -> DataFrame:
    """Pivot per-channel statistics into one row per user with the ``SERIES_FEATURES`` columns."""
    entries = F.collect_list(F.struct("channel", F.struct(*SERIES_STATISTICS)))
    feature_exprs = [
        f"channels['{name}'].{stat} AS {name}__{stat}"
        for name in ACTIONS
        for stat in SERIES_STATISTICS
    ]
    by_user = statistics.groupBy("user_id").agg(
        F.map_from_entries(entries).alias("channels")
    )
    return by_user.selectExpr("user_id", *feature_exprs)


def unpivot_series_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot the matrix into one row per user and channel, reversing :func:`pivot_series_statistics`."""
    row_exprs = [
        ", ".join([f"'{name}'", *(f"{name}__{stat}" for stat in SERIES_STATISTICS)])
        for name in ACTIONS
    ]
    return matrix.selectExpr(
        "user_id",
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (channel, {', '.join(SERIES_STATISTICS)})",
    )
