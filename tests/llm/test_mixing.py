"""Tests for mixing sources according to a curriculum schedule."""

from collections import Counter

import pytest

from finishline.llm.mixing import Schedule, build_cyclic_schedule, plan_mix
from finishline.llm.runs import session_settings
from finishline.session import create_small_dataframe
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    collect_sorted_tuples,
)

WEIGHTS_SCHEMA = "source string, weights array<double>"


def water_filling_targets(sizes: dict, weights: dict) -> dict:
    targets, uncapped_weights = {}, dict(weights)
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source in uncapped_weights
            if uncapped_weights[source] * level > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * level for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def test_source_proportions_follow_schedule_regardless_of_partitioning(
    spark, without_broadcasts
):
    docs = documents(
        spark,
        [
            (n, generate_prose(n, 5 + n % 7), "aa", "hot" if n % 3 else None)
            for n in range(1500)
        ],
    )
    schedule = Schedule(
        create_small_dataframe(
            spark, [("hot", [9.0, 1.0, 0.0]), (None, [1.0, 1.0, 4.0])], WEIGHTS_SCHEMA
        ),
        (0, 0.5, 1),
    )
    ordered_rows = (
        plan_mix(docs, schedule)
        .training_order(docs)
        .select("doc_id", "source", "text", "position")
        .collect()
    )
    total_words = sum(len(row.text.split()) for row in ordered_rows)
    cumulative_words = 0
    hot_words = Counter()
    for row in ordered_rows:
        num_words = len(row.text.split())
        assert abs(row.position - (cumulative_words + num_words / 2)) <= 12
        hot_words[int(10 * cumulative_words / total_words)] += num_words * (
            row.source == "hot"
        )
        cumulative_words += num_words
    proportions = [hot_words[decile] / (total_words / 10) for decile in range(10)]
    assert proportions == pytest.approx(
        [0.86, 0.78, 0.70, 0.62, 0.54, 0.45, 0.35, 0.25, 0.15, 0.05], abs=0.02
    )
    repartitioned = plan_mix(docs.repartition(5), schedule).placements
    assert collect_sorted_tuples(repartitioned, "key.doc_id", "position") == sort_rows(
        (row.doc_id, row.position) for row in ordered_rows
    )


def test_caps_and_redistributes_targets_on_edge_cases(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + n, generate_prose(n, 200), "aa", "zines") for n in range(300)
    ]
    docs = documents(spark, rows)
    mix = plan_mix(docs, build_cyclic_schedule(docs))
    source_sizes, max_doc_sizes = Counter(), Counter()
    for _, text, _, source in set(rows):
        source_sizes[source] += len((text or "").encode().split())
        max_doc_sizes[source] = max(
            max_doc_sizes[source], len((text or "").encode().split())
        )
    targets = water_filling_targets(
        source_sizes, {"": 1, "books": 2, "web": 3, "zines": 1, "é": 2, None: 3}
    )
    assert dict(
        collect_sorted_tuples(mix.documents, "source", "target")
    ) == pytest.approx(targets)
    assert (
        dict(collect_sorted_tuples(mix.documents, "source", "source_size"))
        == source_sizes
    )
    usage = mix.usage().collect()
    assert len(usage) == len(set(rows)) and all(
        row.taken in [row.size * epochs for epochs in range(4)] for row in usage
    )

    ordered_rows = mix.training_order(docs).collect()
    sampled_words = Counter()
    for row in ordered_rows:
        sampled_words[row.source] += len(row.text.encode().split())
        assert all(
            row[name] == name
            for name in CLASHING_COLUMNS
            if name not in ("epoch", "position")
        )
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )


def test_weights_cycle_over_many_sources_with_common_prefix(spark):
    sources = [
        *sorted(["", "\uffff", "\U0001f600", *(f"www.{n}.test" for n in range(500))]),
        None,
    ]
    docs = documents(
        spark,
        [(doc_id, "text", "aa", source) for doc_id, source in enumerate(sources * 2)],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = dict(build_cyclic_schedule(docs, contrast=0).weights.collect())
    assert weights == {
        source: [1.0 + idx % 3] * 2 for idx, source in enumerate(sources)
    }


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    mix = plan_mix(docs, build_cyclic_schedule(docs))
    assert mix.usage().isEmpty() and mix.training_order(docs).isEmpty()


def test_schedule_rejects_duplicate_knots(spark):
    with pytest.raises(ValueError, match="knots"):
        Schedule(create_small_dataframe(spark, [], WEIGHTS_SCHEMA), (0, 0.5, 0.5, 1))
