"""Relational feature definitions, the feature catalogue, and the subset used by the models.

A feature applies an *aggregate* to an *operand* over a user's early-window rows, optionally filtered
by a *condition*. It is named ``aggregate__operand`` or ``aggregate__operand__condition``.
"""

import re
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.errors import DataError
from finishline.operators.asof import ASOF_ACTION_RANKS, ASOF_MEASURES, ASOF_USERS
from finishline.operators.course import LESSON_ATTRIBUTES, SECTION_ATTRIBUTES
from finishline.operators.gaps import GAPS
from finishline.schema import (
    ACTIONS,
    COURSE_FLAGS,
    COURSE_MEASURES,
    COURSE_TYPES,
    DAY,
    EARLY_WINDOW,
)
from finishline.session import create_small_dataframe

# Supported aggregates for each operand role.
AGGREGATES_BY_ROLE = {
    "rows": ("count",),
    "time": ("avg_time_between", "time_since_first", "time_since_last"),
    "numeric": ("sum", "mean", "min", "max", "median", "std", "skew", "trend", "last"),
    "discrete": ("num_unique", "mode", "last"),
    "boolean": ("percent_true", "last"),
}
# Aggregates that support a filter condition.
CONDITIONAL_AGGREGATES = (
    "count",
    *AGGREGATES_BY_ROLE["time"],
    "mean",
    "trend",
    "percent_true",
)


@dataclass(frozen=True)
class FeatureOptions:
    """Options for computing features over the ``window`` seconds after a user's first row.

    ``std`` is the sample standard deviation unless ``population_std`` is set. ``trend`` is the slope per ``trend_seconds``.
    With ``step_gaps_of_all_users``, ``gap_by_step`` is measured from the step's previous row across all users, not per user.
    Step statistics are computed as of the cutoff, rounded down to a multiple of ``cutoff_period`` seconds.
    """

    window: int = EARLY_WINDOW
    population_std: bool = False
    trend_seconds: int = DAY
    step_gaps_of_all_users: bool = False
    cutoff_period: int = 1

    def __post_init__(self) -> None:
        if self.trend_seconds < 1 or self.cutoff_period < 1:
            raise ValueError("trend_seconds and cutoff_period must be at least 1")


class Operand(NamedTuple):
    """The ``role`` and ``source`` of a value available on every early-window row."""

    role: str
    source: str

    @property
    def varies_by_row(self) -> bool:
        """Whether the value can differ between a user's rows on the same step."""
        return self.source == "interaction" and self.role not in ("rows", "time")


def _course_operand(name: str) -> Operand:
    role = (
        "numeric"
        if name in COURSE_MEASURES
        else "boolean" if name in COURSE_FLAGS else "discrete"
    )
    source = (
        "section"
        if name in SECTION_ATTRIBUTES
        else "lesson" if name in LESSON_ATTRIBUTES else "step"
    )
    return Operand(role, source)


OPERANDS = {
    "rows": Operand("rows", "interaction"),
    "date": Operand("time", "interaction"),
    **dict.fromkeys(
        ("action", "day_of_month", "month", "weekday"),
        Operand("discrete", "interaction"),
    ),
    "is_weekend": Operand("boolean", "interaction"),
    **dict.fromkeys(
        ("time_since", "days_since", *GAPS), Operand("numeric", "interaction")
    ),
    **{name: _course_operand(name) for name in COURSE_TYPES},
    **dict.fromkeys(ASOF_MEASURES, Operand("numeric", "step_history")),
    **dict.fromkeys(
        ASOF_USERS + ASOF_ACTION_RANKS, Operand("discrete", "step_history")
    ),
}
# Operands that are compared by action rank and reported by action name.
ACTION_OPERANDS = ("action", *ASOF_ACTION_RANKS)


class Condition(NamedTuple):
    """A row filter on either the ``action`` or the step's ``block`` name."""

    kind: str
    value: str

    @property
    def slug(self) -> str:
        """The column name suffix: the value itself, or a sanitised form with a checksum if it is unsafe or ambiguous."""
        sanitised = "_".join(re.findall("[a-z0-9]+", self.value))
        if self.kind == "action" or (
            sanitised == self.value and sanitised not in ("", *ACTIONS)
        ):
            return self.value
        return "_".join(
            filter(None, ["block", sanitised, f"{zlib.crc32(self.value.encode()):08x}"])
        )

    def holds(self) -> Column:
        """Return a boolean column that is true for rows matching the condition."""
        return (
            F.col("action" if self.kind == "action" else "step_block_name")
            == self.value
        )


def condition_label(condition: Condition | None) -> str:
    """Return the condition's display label, such as ``block=code``, or ``all`` for None."""
    return f"{condition.kind}={condition.value}" if condition else "all"


def build_conditions(block_names: Iterable[str]) -> list[Condition | None]:
    """Return None (unfiltered), then one condition per known action and one per block name."""
    return [
        None,
        *(Condition("action", name) for name in ACTIONS),
        *(Condition("block", name) for name in block_names),
    ]


class Feature(NamedTuple):
    """One column of a relational feature matrix."""

    aggregate: str
    operand: str
    condition: Condition | None = None

    @property
    def name(self) -> str:
        """The output column name."""
        return "__".join(
            [
                self.aggregate,
                self.operand,
                *([self.condition.slug] if self.condition else []),
            ]
        )


def all_features(block_names: Iterable[str]) -> list[Feature]:
    """Return every supported combination of aggregate, operand and optional condition."""
    return [
        Feature(aggregate, name, condition)
        for condition in build_conditions(block_names)
        for name, operand in OPERANDS.items()
        for aggregate in AGGREGATES_BY_ROLE[operand.role]
        if condition is None or aggregate in CONDITIONAL_AGGREGATES
    ]


def resolve_features(
    names: Sequence[str], block_names: Iterable[str] = ()
) -> list[Feature]:
    """Look up features by name. Raise ``DataError`` if a name is unknown for a course with these block names."""
    features_by_name = {
        feature.name: feature for feature in all_features({*block_names, *MODEL_BLOCKS})
    }
    unknown_names = [name for name in names if name not in features_by_name]
    if unknown_names:
        raise DataError(f"unknown features: {unknown_names}")
    return [features_by_name[name] for name in dict.fromkeys(names)]


def resolve_course_features(names: Sequence[str], course: DataFrame) -> list[Feature]:
    """Call :func:`resolve_features`, collecting only the course's block names that ``names`` may reference."""
    slugs = {name.rpartition("__")[2] for name in names}
    checksums = [
        int(slug[-8:], 16)
        for slug in slugs
        if re.fullmatch("block_.*[0-9a-f]{8}", slug)
    ]
    block = F.col("step_block_name")
    matched_df = course.filter(
        block.isin(sorted(slugs)) | F.crc32(block.cast("binary")).isin(checksums)
    )
    return resolve_features(
        names,
        [row.step_block_name for row in matched_df.select(block).distinct().collect()],
    )


def build_feature_catalogue(
    spark: SparkSession, features: Sequence[Feature]
) -> DataFrame:
    """Build a DataFrame with one row per feature definition."""
    rows = [
        (
            feature.name,
            feature.aggregate,
            feature.operand,
            condition_label(feature.condition),
            *OPERANDS[feature.operand],
        )
        for feature in features
    ]
    return create_small_dataframe(
        spark,
        rows,
        "feature string, aggregate string, operand string, condition string, role string, source string",
    )


# Features used by the models. An operand group in a name expands to one feature per member.
MODEL_BLOCKS = ("choice", "code", "text")
OPERAND_GROUPS = {
    "asof": sorted(ASOF_MEASURES),
    "measure": sorted([*ASOF_MEASURES, "days_since", *GAPS, *COURSE_MEASURES]),
}
MODEL_FAMILIES = (
    "avg_time_between__date__correct",
    "avg_time_between__date__choice",
    "count__rows__correct",
    "count__rows__passed",
    "count__rows__viewed",
    "count__rows__code",
    "count__rows",
    "mode__asof_mode_user",
    "num_unique__action",
    "num_unique__step_id",
    "num_unique__asof_last_user",
    "num_unique__assignment_id",
    "num_unique__step_position",
    "percent_true__step_actions_submit__passed",
    "percent_true__step_worth",
    "skew__days_since",
    "skew__asof_rows",
    "time_since_first__date__correct",
    "time_since_last__date__correct",
    "time_since_last__date",
    "last__asof",
    "max__asof",
    "median__asof",
    "min__asof",
    "mean__asof",
    "mean__asof__discovered",
    "mean__asof__started_attempt",
    "mean__asof__viewed",
    "mean__measure__correct",
    "mean__measure__passed",
    "mean__measure__choice",
    "mean__measure__text",
    "std__measure",
    "sum__measure",
    "trend__measure__correct",
)


def family_members(family: str) -> list[str]:
    """Expand a ``MODEL_FAMILIES`` entry into its feature names."""
    aggregate, group, *condition = family.split("__")
    return [
        "__".join([aggregate, operand, *condition])
        for operand in OPERAND_GROUPS.get(group, [group])
    ]


RELATIONAL_FEATURES = tuple(
    name for family in MODEL_FAMILIES for name in family_members(family)
)
