"""Tests for detecting and removing benchmark contamination."""

import re

import pytest

from finishline.llm.decontamination import find_contamination
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    collect_sorted_tuples,
    with_clashing_columns,
)


def items(spark, rows):
    return with_clashing_columns(spark, rows, "item_id bigint, text string")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, benchmark):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item))
        for item_id, item in benchmark
        if tokenize_words(item)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + ngram_size]) in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


@pytest.mark.parametrize("hashes_per_broadcast", [10**6, 12_000])
def test_contamination_matches_brute_force_on_edge_cases(
    spark, without_broadcasts, hashes_per_broadcast
):
    question = generate_prose(9, 25)
    benchmark = [
        (2, question),
        (10, question),
        (10, question),
        (3, "one"),
        (4, None),
        (5, "?!"),
        (6, "ünï code"),
    ]
    benchmark += [
        (None, generate_prose(3, 12)),
        (7, " ".join(LONG_TEXT.split()[-30_000:])),
        (8, "alpha beta gamma"),
    ]
    rows = EDGE_CASE_ROWS + [
        (20, f"Intro: {question.upper().replace(' ', ', ')} outro"),
        (21, " ".join(question.split()[:9])),
        (22, " ".join(question.split()[3:13] + ["gap"] + question.split()[:11])),
        (23, "alpha beta, ALPHA-beta_gamma alpha beta gamma alphabeta gamma"),
    ]
    contamination = find_contamination(
        documents(spark, rows), items(spark, benchmark), 10, hashes_per_broadcast
    )
    expected = {row[:2]: brute_force_contamination(row[1], benchmark) for row in rows}
    report = collect_sorted_tuples(
        contamination.report(), "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert report == sort_rows(
        (doc_id, *result) for (doc_id, _), result in expected.items()
    )
    assert collect_sorted_tuples(
        contamination.without_documents(), "*"
    ) == collect_sorted_tuples(
        documents(spark, [row for row in rows if not expected[row[:2]][1]]), "*"
    )


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    docs = documents(
        spark,
        [(1, "  Keep,\nRED fox; this é! red fox red-fox"), (2, "Red  hen."), (3, None)],
    )
    contamination = find_contamination(docs, items(spark, [(1, "red fox")]))
    assert collect_sorted_tuples(
        contamination.report().filter("doc_id = 1"), "spans"
    ) == [([(1, 3), (5, 9)],)]
    cleaned = contamination.without_spans()
    assert cleaned.columns == docs.columns
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == [
        (1, "  Keep,\nthis é! "),
        (2, "Red  hen."),
        (3, None),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), items(spark, [(1, "a b")]))
        .report()
        .isEmpty()
    )
    report = find_contamination(
        documents(spark, [(1, "a b")]), items(spark, [])
    ).report()
    assert collect_sorted_tuples(report, "n_words", "n_hit") == [(2, 0)]
