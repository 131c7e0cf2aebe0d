"""Tests for substring deduplication across documents."""

import pytest

from finishline.llm.substring_dedup import Windows, remove_repeated_passages
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    sort_rows,
    mutate_text,
    generate_prose,
    collect_sorted_tuples,
)


def brute_force_dedup(rows, window_size):
    tokenized_docs = [
        (row[0], (row[1] or "").encode().split())
        for row in sorted(rows, key=lambda row: id_order(row[0]))
    ]
    first_seen, results = {}, []
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window_size]), doc_id)
                != doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        cleaned_text = b" ".join(
            word for idx, word in enumerate(words) if idx not in removed_positions
        )
        results.append(
            (doc_id, len(words), len(removed_positions), cleaned_text.decode())
        )
    return sort_rows(results)


@pytest.mark.parametrize("windows", [Windows(), Windows(words=3, minimiser_words=1)])
def test_dedup_matches_brute_force_with_edge_cases_and_skew(
    spark, without_broadcasts, windows
):
    passage = generate_prose(10, 70)
    base_text = generate_prose(11, 200)
    rare_words = generate_prose(12, 50).split()
    rows = [
        (
            100 + n,
            f"{generate_prose(1000 + n % 150, n % 4)} {passage}\n{generate_prose(2000 + n, 30)}",
        )
        for n in range(400)
    ]
    rows += EDGE_CASE_ROWS
    rows += [(600 + n, mutate_text(base_text, n % 40, 2)) for n in range(150)]
    rows += [
        (20, " ".join(rare_words * 2)),
        (21, " ".join(rare_words[:49])),
        (22, " ".join(rare_words).upper()),
        (23, " ".join(rare_words)),
    ]
    rows += [(30, "la " * 500), (31, "la " * 50 + "di"), (32, "la " * 49)]
    cleaned = remove_repeated_passages(documents(spark, rows), windows)
    assert collect_sorted_tuples(
        cleaned, "doc_id", "n_words", "n_removed", "text"
    ) == brute_force_dedup(rows, windows.words)


def test_merges_overlapping_and_adjacent_spans(spark):
    docs = documents(spark, [(1, "a b c d"), (2, "x a b c d a b c y b c d")])
    cleaned = remove_repeated_passages(docs, Windows(3, 2))
    assert collect_sorted_tuples(cleaned, "doc_id", "spans", "text") == [
        (1, [], "a b c d"),
        (2, [(1, 8), (9, 12)], "x y"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
