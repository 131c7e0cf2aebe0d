"""Tests for near-duplicate detection and clustering."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from finishline.llm.arrays import to_byte_matrix, rebatch_by_key
from finishline.llm.components import connected_components
from finishline.llm.minhash import MinHash
from finishline.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from finishline.session import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    sort_rows,
    mutate_text,
    generate_prose,
    collect_sorted_tuples,
)


def brute_force_clusters(rows, shingle_size):
    shingle_sets = []
    for words in ((row[1] or "").encode().lower().split() for row in rows):
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    clusters = [{idx} for idx in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            merged = clusters[i] | clusters[j]
            clusters = [
                merged if idx in merged else cluster
                for idx, cluster in enumerate(clusters)
            ]
    keep_ids = [
        min((rows[idx][0] for idx in cluster), key=id_order) for cluster in clusters
    ]
    return sort_rows(
        (row[0], len(shingles), keep_id, row[0] == keep_id)
        for row, shingles, keep_id in zip(rows, shingle_sets, keep_ids)
    )


def make_near_duplicate_rows():
    """Generate documents above, below and at the similarity threshold, plus a transitive chain and a shared passage."""
    base_text = generate_prose(1, 120)
    passage = generate_prose(2, 60)
    unique_words = [f"w{n}" for n in range(101)]
    texts = [mutate_text(base_text, n, n % 9) for n in range(200)] + [
        f"{passage} {generate_prose(100 + n, n % 20)}" for n in range(80)
    ]
    texts += [
        " ".join(generate_prose(3, 400).split()[offset : offset + 100])
        for offset in range(0, 300, 9)
    ]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:81]),
        " ".join(unique_words[21:]),
        *["hot copy of a text"] * 40,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "minhash, block_size",
    [(MinHash(2), 256), (MinHash(5), 4), (MinHash(2, coordinates=100, minima=1), 16)],
)
def test_clusters_match_brute_force(spark, without_broadcasts, minhash, block_size):
    clusters = near_duplicate_groups(
        documents(spark, make_near_duplicate_rows()), minhash, block_size
    )
    assert collect_sorted_tuples(clusters, "*") == brute_force_clusters(
        make_near_duplicate_rows(), minhash.shingle_words
    )


def test_deduplicates_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert collect_sorted_tuples(
        near_duplicate_groups(docs), "*"
    ) == brute_force_clusters(EDGE_CASE_ROWS, 5)
    expected_rows = [
        row for idx, row in enumerate(EDGE_CASE_ROWS) if idx not in (4, 6, 8, 12)
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(docs), "*"
    ) == collect_sorted_tuples(documents(spark, expected_rows), "*")


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_pairs_at_threshold_have_expected_collision_rate_and_no_false_negatives():
    minhash = MinHash(shingle_words=1)
    texts = [
        " ".join(f"{pair}.{n}" for n in range(offset, offset + 45))
        for pair in range(3000)
        for offset in (0, 5)
    ]
    (sketches,) = minhash.sketch([pa.record_batch({"key": texts, "text": texts})])
    tokens = np.array(sketches["tokens"].to_pylist())
    summaries = to_byte_matrix(sketches["summary"])
    collisions = (tokens[::2] == tokens[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.64, abs=0.3)
    assert collisions.var() == pytest.approx(64 * 0.64 * 0.36, rel=0.1)
    assert minhash.may_be_similar(
        summaries[::2], summaries[1::2], np.full(3000, 90)
    ).all()


def test_long_chain_forms_single_connected_component(spark, workspace):
    nodes = random.Random(1).sample(range(300), 300)
    edges = create_small_dataframe(
        spark,
        [*pairwise(nodes), (900, 901), (901, 900), (902, 902)],
        "a bigint, b bigint",
    )
    assert dict(
        connected_components(edges, workspace.stage).collect()
    ) == dict.fromkeys(range(1, 300), 0) | {901: 900}


def test_rebatching_never_splits_key_across_batches():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    batches = rebatch_by_key(
        [pa.record_batch({"k": keys[:4]}), pa.record_batch({"k": keys[4:]})], "k", 2
    )
    assert [batch["k"].to_pylist() for batch in batches] == [
        [1, 1],
        [2] * 5,
        [3],
        [4, 4],
    ]
