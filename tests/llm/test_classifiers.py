"""Tests for the quality classifier, language identification and training data sampling."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from finishline.llm.examples import SampleLimits
from finishline.llm.language import SpectrumKernel, fit_language_model
from finishline.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    indicators,
    log_count_ratios,
)
from finishline.session import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_prose,
    collect_sorted_tuples,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def generate_low_quality_text(seed: int) -> str:
    """Generate low-quality text: repeated words for even seeds, uppercase exclamations for odd seeds."""
    words = generate_prose(seed, 40).split()
    return (
        " ".join(f"{word.upper()}!!" for word in words)
        if seed % 2
        else " ".join(f"{word} " * 5 for word in words)
    )


def test_sampling_respects_row_and_byte_limits_and_keeps_rare_labels(spark, workspace):
    docs = documents(spark, [(n, "x" * 10) for n in range(500)] + [(0, "x" * 10)] * 300)
    labels = create_small_dataframe(
        spark, [(n, int(n < 10)) for n in range(500)], LABEL_SCHEMA
    )
    sampled_labels = collect_sorted_tuples(
        SampleLimits(rows=50).draw(docs, labels, workspace.stage), "label"
    )
    assert len(sampled_labels) == 50 and sampled_labels.count((1,)) == 10
    assert (
        SampleLimits(text_bytes=195).draw(docs, labels, workspace.stage).count() == 20
    )


def test_log_count_ratios_match_naive_bayes(spark):
    texts = [("a b", 1), ("a c", 1), ("a B!", 0)]
    ratios = log_count_ratios(
        create_small_dataframe(spark, texts, "text string, label int")
    )
    counts = np.zeros((2, len(ratios)))
    for text, label in texts:
        counts[label, indicators(text.encode())] += 1
    negative, positive = counts[:, counts.any(axis=0)] + 1
    assert ratios[counts.any(axis=0)] == pytest.approx(
        np.log((positive / positive.sum()) / (negative / negative.sum()))
    )


def test_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(1)
    mask = rng.random((80, 6)) < 0.6
    ratios = rng.normal(size=6)
    mask[:, 0] = True
    features = np.column_stack(
        [mask * ratios / np.linalg.norm(mask * ratios, axis=1)[:, None], np.ones(80)]
    )
    labels = np.sign(features[:, 1] - features[:, 2] + rng.normal(scale=0.3, size=80))
    fitted_weights = np.append(
        *dual_coordinate_descent(
            list(map(np.flatnonzero, mask)), labels, ratios, 2.0, 1e-7
        )
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + 2.0 * np.maximum(0, 1 - labels * (features @ weights)).sum()
        )

    assert all(
        objective(fitted_weights)
        <= objective(fitted_weights + rng.normal(scale=0.01, size=7)) + 1e-5
        for _ in range(500)
    )


def test_quality_model_handles_edge_case_rows_and_labels(spark, without_broadcasts):
    rows = [
        (n, generate_low_quality_text(n) if n % 5 == 0 else generate_prose(n, 60))
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(100, 300)]
    labels += [
        (1, 0),
        (2, 0),
        (4, 1),
        (6, 1),
        (6, 1),
        (None, 1),
        (7, None),
        (8, 0),
        (8, 1),
        (3, 7),
        (999, 1),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + rows)
    model = fit_quality_model(docs, create_small_dataframe(spark, labels, LABEL_SCHEMA))
    scores = docs.select("doc_id", model.score(F.col("text"))).collect()
    assert len(scores) == len(EDGE_CASE_ROWS + rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert scores_by_id[1] == scores_by_id[2] and all(
        (scores_by_id[n] >= 0.3) == (n % 5 > 0) for n in range(300, 400)
    )


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.6, 1)],
    ids=["none", "one class"],
)
def test_quality_model_handles_empty_or_single_class_training_data(
    spark, labels, low, high
):
    docs = documents(spark, [(1, "a b"), (2, "c d")])
    model = fit_quality_model(
        docs.limit(len(labels)), create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert all(
        low <= score <= high
        for (score,) in docs.select(model.score(F.col("text"))).collect()
    )
    assert documents(spark, []).select(model.score(F.col("text"))).isEmpty()


def test_spectrum_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Banana band", "bandana ñ"]
    ngrams = [
        {f" {t.lower()} "[i : i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n)}
        for t in texts
    ]
    (vectors,) = SpectrumKernel(longest=3, slot_bits=20).blocks(pa.array(texts))
    expected = len(ngrams[0] & ngrams[1]) / (len(ngrams[0]) * len(ngrams[1])) ** 0.5
    assert vectors[0] @ vectors[1] == pytest.approx(expected, rel=1e-5)


def test_language_identification_handles_edge_case_rows(spark, without_broadcasts):
    train_rows = [
        (100 + n, generate_prose(n, 30, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 40)
    ]
    model = fit_language_model(
        documents(spark, EDGE_CASE_ROWS + train_rows + [(9, "123", "digits")]),
        landmarks=30,
    )
    assert model.languages == list(SYLLABLES)

    test_rows = [
        (500 + n, generate_prose(500 + n, 8, lang).upper(), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    test_rows += [(600, "1 " * 100_000 + generate_prose(1, 99, "cc"), "cc")]
    test_rows += [(601, "12 ?!", "und"), (602, None, "und"), (603, "", "und")]
    predictions = (
        documents(spark, test_rows)
        .select("lang", model.predict(F.col("text")))
        .collect()
    )
    assert all(
        pred.lang_pred == lang and (0 < pred.score <= 1) != (lang == "und")
        for lang, pred in predictions
    )
    filtered_docs = model.keep_identified(
        documents(spark, EDGE_CASE_ROWS), wanted=["bb"]
    )
    assert collect_sorted_tuples(filtered_docs, "*") == collect_sorted_tuples(
        documents(spark, [row for row in EDGE_CASE_ROWS if row[2] == "bb"]), "*"
    )


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []))
    assert documents(spark, [(1, "text")]).select(model.predict(F.col("text"))).first()[
        0
    ] == ("und", 0.0)
