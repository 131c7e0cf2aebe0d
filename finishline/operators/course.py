"""Course table operations: attribute lookups and normalization into steps, lessons and sections."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.operators.interactions import number_interactions
from finishline.operators.matrices import nan_to_null, union_tables
from finishline.operators.skew import collect_bounded, lookup_join
from finishline.schema import COURSE_TYPES, NUMERIC_FLAGS

MAX_BLOCK_NAMES = 10_000

SECTION_ATTRIBUTES = ("section_position", "section_title")
LESSON_ATTRIBUTES = (
    *(
        name
        for name in COURSE_TYPES
        if name.startswith("lesson_") and name != "lesson_id"
    ),
    "section_id",
)


def clean_course(course: DataFrame, flag_default: bool = True) -> DataFrame:
    """Replace NaN with null and fill missing values in the ``NUMERIC_FLAGS`` columns with ``flag_default``."""
    return nan_to_null(course).fillna(flag_default, list(NUMERIC_FLAGS))


def with_course(
    df: DataFrame, course: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Left join course ``attributes`` on ``step_id`` and add a ``listed`` flag. Unlisted steps get null attributes."""
    steps = clean_course(course).select(
        "step_id", F.lit(True).alias("listed"), *attributes
    )
    joined = lookup_join(df, steps, ["step_id"], "left")
    return joined.select(
        *df.columns, F.col("listed").isNotNull().alias("listed"), *attributes
    )


def block_names(course: DataFrame, max_blocks: int = MAX_BLOCK_NAMES) -> list[str]:
    """Return the distinct step types, such as ``text``, for use in column names. Raise if over ``max_blocks``."""
    step_types = course.select("step_block_name").dropna().distinct()
    return sorted(
        row.step_block_name
        for row in collect_bounded(step_types, max_blocks, "kinds of step")
    )


def first_graded_steps(course: DataFrame, count: int) -> list[int]:
    """Return the ids of the first ``count`` steps explicitly marked as graded, in course order."""
    order = [
        F.asc_nulls_last(name)
        for name in ("section_position", "unit_position", "step_position", "step_id")
    ]
    return [
        row.step_id
        for row in course.filter("step_worth")
        .orderBy(*order)
        .select("step_id")
        .take(count)
    ]


class Entities(NamedTuple):
    """Normalized tables: each interaction references a user and a step, each step a lesson, each lesson a section."""

    users: DataFrame
    interactions: DataFrame
    steps: DataFrame
    lessons: DataFrame
    sections: DataFrame


def _extract_parent(
    children: DataFrame, parent_key: str, child_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per ``parent_key`` with its first child's attributes and a ``conflict`` flag if children differ."""
    values = F.struct(*attributes)
    return (
        children.groupBy(parent_key)
        .agg(
            F.min_by(values, child_key).alias("first"),
            (F.min(values) != F.max(values)).alias("conflict"),
        )
        .select(parent_key, "first.*", "conflict")
    )


def normalize(interactions: DataFrame, course: DataFrame) -> Entities:
    """Normalize the log and the flat course table so that each attribute is stored in a single table."""
    parent_attributes = LESSON_ATTRIBUTES + SECTION_ATTRIBUTES
    lessons = _extract_parent(course, "lesson_id", "step_id", parent_attributes)
    numbered = number_interactions(interactions)
    return Entities(
        users=interactions.groupBy("user_id").agg(
            F.min("timestamp").alias("first_timestamp")
        ),
        interactions=numbered.select(
            F.concat_ws(":", "user_id", "seq").alias("interaction_id"),
            *numbered.columns,
        ),
        steps=clean_course(course).drop(*parent_attributes),
        lessons=nan_to_null(lessons.drop(*SECTION_ATTRIBUTES)),
        sections=_extract_parent(
            lessons, "section_id", "lesson_id", SECTION_ATTRIBUTES
        ),
    )


def summarize_entities(entities: Entities) -> DataFrame:
    """Return one row per user, step, lesson and section with its parent, title, child count and conflict flag."""

    def summarize_entity(
        entity: str, df: DataFrame, children: DataFrame, *extra_exprs: str
    ) -> DataFrame:
        join_key = f"{entity}_id"
        child_counts = children.groupBy(join_key).agg(F.count("*").alias("children"))
        return df.join(child_counts, join_key, "left").selectExpr(
            f"'{entity}' AS entity",
            f"{join_key} AS entity_id",
            "children",
            *extra_exprs,
        )

    users, interactions, steps, lessons, sections = entities
    summary = union_tables(
        [
            summarize_entity("user", users, interactions),
            summarize_entity("step", steps, interactions, "lesson_id AS parent_id"),
            summarize_entity(
                "lesson",
                lessons,
                steps,
                "section_id AS parent_id",
                "lesson_title AS title",
                "conflict",
            ),
            summarize_entity(
                "section", sections, lessons, "section_title AS title", "conflict"
            ),
        ]
    )
    filled = summary.fillna({"children": 0, "conflict": False})
    return filled.select(
        "entity", "entity_id", "parent_id", "title", "children", "conflict"
    )
