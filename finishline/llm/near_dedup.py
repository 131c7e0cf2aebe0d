"""Group near-duplicate documents using an inverted index join on MinHash signature coordinates.

Documents with the same shingle set collapse into one node, indexed under each of its coordinate-value tokens.
A pair is a candidate if it collides on at least T of the K tokens, and an edge if its full shingle sets are similar.

* **Prefix filtering.** With tokens ordered by frequency, a candidate pair must share one of the K - T + 1 rarest
  tokens of both nodes. Only those posting lists are merged. The long ones are skipped, and their collisions are
  counted from the signatures.
* **Size filtering.** Each posting list is sorted by set size, and the merge stops at sets too large to be similar.
  It also skips pairs that are already connected.
* **Hub matching.** Each node is first compared with the hub of its posting lists. This connects a very large group
  of near-duplicates in linear time, leaving nothing to merge within it. The merge covers all remaining pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.arrays import (
    to_byte_matrix,
    changes,
    expand_counts,
    iter_utf8_texts,
    rebatch_by_key,
)
from finishline.llm.components import connected_components
from finishline.llm.documents import filter_documents_by_key, to_keyed_texts
from finishline.llm.minhash import SKETCH_SCHEMA, MinHash
from finishline.llm.runs import persist_result, staging
from finishline.operators.skew import Stage, lookup_join

POSTINGS_PER_BLOCK = 256
_POSTINGS_AT_ONCE, _PAIRS_AT_ONCE = 512, 4096


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by id, with null ids last."""
    return F.struct(F.col("key.doc_id").isNull().alias("unnamed"), F.col("key"))


def _build_prefixes(nodes: DataFrame, minhash: MinHash, stage: Stage) -> DataFrame:
    """Return each ``node`` with its prefix ``tokens`` and ``centrality``, the total frequency of its shared tokens.

    Tokens unique to one node sort first and cannot match, so they count towards the prefix length but are omitted.
    """
    postings = nodes.filter("size > 0").select(
        "node", F.explode("tokens").alias("token")
    )
    shared_tokens = stage(
        postings.groupBy("token")
        .agg(F.count("*").alias("postings"))
        .filter("postings > 1")
    )
    prefix_length = F.size("by_rarity") - minhash.match_threshold + 1
    return (
        postings.join(shared_tokens, "token")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("postings", "token"))).alias(
                "by_rarity"
            ),
            F.sum("postings").alias("centrality"),
        )
        .filter(prefix_length > 0)
        .select(
            "node",
            "centrality",
            F.slice("by_rarity.token", 1, prefix_length).alias("tokens"),
        )
    )


def _verify_pair_batches(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that reach the match threshold and whose full shingle sets are similar."""
    cached_text, cached_shingles = None, set()
    for batch in filter(len, batches):
        total_size = batch["size"].to_numpy() + batch["other_size"].to_numpy()
        summaries = to_byte_matrix(batch["summary"]), to_byte_matrix(
            batch["other_summary"]
        )
        batch = batch.filter(minhash.may_be_similar(*summaries, total_size))
        is_similar = []
        for text, other_text in zip(
            iter_utf8_texts(batch["text"]), iter_utf8_texts(batch["other_text"])
        ):
            if other_text != cached_text:
                cached_text = other_text
                cached_shingles = minhash.shingles(other_text)
            is_similar.append(minhash.similar(minhash.shingles(text), cached_shingles))
        yield batch.select(["node", "other"]).filter(pa.array(is_similar, pa.bool_()))


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the candidate ``pairs`` of ``node`` and ``other`` that pass the similarity check."""
    other_texts = texts.toDF("other", "other_size", "other_summary", "other_text")
    paired_texts = lookup_join(pairs, other_texts, ["other"]).join(texts, "node")
    return paired_texts.mapInArrow(
        partial(_verify_pair_batches, minhash), "node bigint, other bigint"
    )


def _generate_hub_pairs(postings: DataFrame, attempt: int, stage: Stage) -> DataFrame:
    """Pair each node with the most frequent hub across its posting lists.

    A list's hub is its most central node on the first attempt, and a pseudorandom node on later attempts.
    """
    hub_score = F.xxhash64("node", F.lit(attempt)) if attempt else F.col("centrality")
    hubs = stage(
        postings.groupBy("token").agg(
            F.max(F.struct(hub_score.alias("merit"), "node")).alias("hub")
        )
    )
    hub_counts = (
        postings.join(hubs, "token")
        .filter("node != hub.node")
        .groupBy("node", "hub")
        .count()
    )
    return hub_counts.groupBy("node").agg(
        F.max(F.struct("count", "hub"))["hub"]["node"].alias("other")
    )


def _find_cross_component_lists(postings: DataFrame) -> DataFrame:
    """Find the posting lists that span multiple components.

    Returns each list's ``largest`` component and the posting counts in it (``insiders``) and not in it (``outsiders``).
    """
    return (
        postings.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.max(F.struct("count", "component")).alias("top"),
            F.sum("count").alias("all"),
        )
        .select(
            "token",
            F.col("top.component").alias("largest"),
            F.col("top.count").alias("insiders"),
            (F.col("all") - F.col("top.count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )


def _assign_tiles(postings: DataFrame, block_size: int) -> DataFrame:
    """Split posting lists into blocks and replicate each posting to every ``tile`` (block pair) that needs it.

    Blocks outside the largest component are numbered first. Blocks of the largest component are paired only with
    those, never with each other. Postings with the same ``party`` are not compared within a tile.
    """
    outer_blocks = F.ceil(F.col("outsiders") / block_size)
    inner_blocks = F.ceil(F.col("insiders") / block_size)
    in_largest = F.col("component") == F.col("largest")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_largest, outer_blocks + F.pmod(node_hash, inner_blocks)
    ).otherwise(F.pmod(node_hash, outer_blocks))
    partner_blocks = F.sequence(
        F.lit(0), outer_blocks - 1 + F.when(in_largest, 0).otherwise(inner_blocks)
    )
    fits_one_block = F.col("insiders") + F.col("outsiders") <= block_size
    return (
        postings.withColumn("block", F.when(fits_one_block, 0).otherwise(block))
        .withColumn(
            "partner",
            F.explode(
                F.when(fits_one_block, F.array("block")).otherwise(partner_blocks)
            ),
        )
        .select(
            F.xxhash64(
                "token", F.least("block", "partner"), F.greatest("block", "partner")
            ).alias("tile"),
            F.when(F.col("block") == F.col("partner"), F.col("node"))
            .otherwise(F.col("block"))
            .alias("party"),
            *("token", "node", "component", "size", "summary", "tokens"),
        )
    )


def _merge_tiles(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield unconnected pairs that reach the match threshold. Postings must be sorted by tile and size.

    A pair can occur in many posting lists, so it is emitted only for the first coordinate on which its prefixes match.
    """
    for batch in rebatch_by_key(batches, "tile", _POSTINGS_AT_ONCE):
        node, component, party, size = (
            batch[name].to_numpy() for name in ("node", "component", "party", "size")
        )
        summaries = to_byte_matrix(batch["summary"])
        token = batch["token"].to_numpy()
        prefixes = np.full((len(node), minhash.coordinates), -1)
        tokens = batch["tokens"].flatten().to_numpy()
        prefixes[
            expand_counts(batch["tokens"].value_lengths().to_numpy())[0],
            tokens % minhash.coordinates,
        ] = tokens
        tile_offset = np.cumsum(changes(batch["tile"].to_numpy())) << 40
        upper_bound = np.searchsorted(
            tile_offset + size,
            tile_offset + size * 100 // minhash.percent,
            side="right",
        )
        left_indices, offsets = expand_counts(upper_bound - np.arange(len(node)) - 1)
        right_indices = left_indices + offsets + 1
        is_candidate = (component[left_indices] != component[right_indices]) & (
            party[left_indices] != party[right_indices]
        )
        left_indices = left_indices[is_candidate]
        right_indices = right_indices[is_candidate]
        for start in range(0, len(left_indices), _PAIRS_AT_ONCE):
            left = left_indices[start : start + _PAIRS_AT_ONCE]
            right = right_indices[start : start + _PAIRS_AT_ONCE]
            may_match = minhash.may_be_similar(
                summaries[left], summaries[right], size[left] + size[right]
            )
            left, right = left[may_match], right[may_match]
            prefix_matches = (prefixes[left] == prefixes[right]) & (prefixes >= 0)[left]
            is_first_match = (
                prefix_matches.argmax(axis=1) == token[left] % minhash.coordinates
            )
            endpoints = node[left[is_first_match]], node[right[is_first_match]]
            yield pa.record_batch(
                {"node": np.maximum(*endpoints), "other": np.minimum(*endpoints)}
            )


def _cluster_nodes(
    prefixes: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_size: int,
    stage: Stage,
) -> DataFrame:
    """Map each non-root ``node`` to the ``root`` of its connected component."""
    postings = prefixes.select("node", "centrality", F.explode("tokens").alias("token"))
    roots, previous_pair_count = None, float("inf")
    for attempt in count():
        edges = _verify_pairs(
            stage(_generate_hub_pairs(postings, attempt, stage)), texts, minhash
        )
        roots = connected_components(
            edges if roots is None else edges.union(roots), stage
        )
        labelled_postings = postings.select("node", "token").join(roots, "node", "left")
        labelled_postings = stage(
            labelled_postings.select(
                "node", "token", F.coalesce("root", "node").alias("component")
            )
        )
        cross_component_lists = stage(_find_cross_component_lists(labelled_postings))
        postings = labelled_postings.join(cross_component_lists, "token")
        list_size = (F.col("insiders") + F.col("outsiders")).cast("double")
        posting_count, pair_count = cross_component_lists.agg(
            F.sum(list_size), F.sum(list_size * F.col("outsiders"))
        ).first()
        if not posting_count:
            return roots
        # Hub matching is only worthwhile while the lists are long and each attempt at least halves the remaining pairs.
        if (
            pair_count <= posting_count * block_size
            or pair_count > previous_pair_count / 2
        ):
            break
        previous_pair_count = pair_count
    node_details = texts.select("node", "size", "summary").join(
        prefixes.select("node", "tokens"), "node"
    )
    tiles = _assign_tiles(postings.join(node_details, "node"), block_size)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "size")
    pairs = stage(
        sorted_tiles.mapInArrow(
            partial(_merge_tiles, minhash), "node bigint, other bigint"
        ).distinct()
    )
    return connected_components(
        _verify_pairs(pairs, texts, minhash).union(roots), stage
    )


def _assign_representatives(
    docs: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return each row's ``key``, its shingle set ``size``, and the key of its group's representative (``keeper``)."""
    with staging(docs.sparkSession) as stage:
        sketches = stage(to_keyed_texts(docs).mapInArrow(minhash.sketch, SKETCH_SCHEMA))
        sketch_aggs = (
            F.first(name).alias(name) for name in ("size", "tokens", "summary")
        )
        nodes = sketches.groupBy("digest").agg(
            F.min(_document_sort_key())["key"].alias("key"), *sketch_aggs
        )
        nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()))

        prefixes = stage(_build_prefixes(nodes, minhash, stage))
        candidates = stage(
            nodes.join(prefixes, "node", "left_semi").select(
                "key", "node", "size", "summary"
            )
        )
        texts = to_keyed_texts(docs).dropDuplicates(["key"]).join(candidates, "key")
        texts = stage(texts.select("node", "size", "summary", "text"))
        roots = _cluster_nodes(prefixes, texts, minhash, block_size, stage)

        clustered = candidates.join(roots, "node", "left").select(
            "key", "node", F.coalesce("root", "node").alias("root")
        )
        representatives = stage(
            clustered.groupBy("root").agg(
                F.min(_document_sort_key())["key"].alias("keeper")
            )
        )
        digest_lookup = nodes.join(
            clustered.join(representatives, "root").select("node", "keeper"),
            "node",
            "left",
        ).filter("size > 0")
        digest_lookup = stage(
            digest_lookup.select("digest", F.coalesce("keeper", "key").alias("keeper"))
        )
        assignments = lookup_join(
            sketches.select("key", "size", "digest"), digest_lookup, ["digest"], "left"
        )
        return persist_result(
            assignments.select(
                "key", "size", F.coalesce("keeper", "key").alias("keeper")
            )
        )


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = POSTINGS_PER_BLOCK
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``docs``.

    Groups are connected components of the similarity graph. Each is identified by its smallest id, whose document is
    kept. ``block_size`` limits the number of postings held by one merge and does not affect the result.

    Texts that are null or have no words have no shingles and match nothing. Rows with duplicate or null ids are
    compared by their own texts, and a row with a null id is kept only if all ids in its component are null. Rows with
    the same id and text get the same result. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_representatives(docs, minhash, block_size).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per component of :func:`near_duplicate_groups`, preserving all columns."""
    return filter_documents_by_key(
        docs,
        _assign_representatives(docs, minhash, POSTINGS_PER_BLOCK)
        .filter("key = keeper")
        .select("key"),
    )
