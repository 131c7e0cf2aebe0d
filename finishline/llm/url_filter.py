"""Classify URLs with allow/block rules, falling back to host reputation in the link graph. Uses only the DataFrame API.

Trust propagates along links from trusted hosts, as in TrustRank (Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust
propagates along reversed links from blocked hosts, since linking to spam is a stronger signal than being linked from
it (Krishnan and Raj, 2006). Both are personalised PageRank scores, computed in the same iterations.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.documents import ascii_lower, null_to_empty
from finishline.llm.runs import persist_result, staging
from finishline.operators.skew import Stage, lookup_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationSettings:
    """Parameters for reputation propagation and thresholds for blocking a host.

    ``damping`` is the PageRank damping factor. Iteration stops once the ranks are guaranteed to be within
    ``tolerance`` of their converged values. A host is blocked if its distrust exceeds ``blocking_share`` of its
    combined trust and distrust, and is at least ``least_distrust`` times the mean distrust over all hosts.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    blocking_share: float = 0.5
    least_distrust: float = 0.1

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError("damping must be from 0 to below 1, and tolerance above 0")


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end of the URL.
    """
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?``, ``#`` or the end of the URL."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return one (``source``, ``target``) host pair per page and host linked by an anchor in its ``html``."""
    targets = F.array_distinct(
        F.regexp_extract_all(null_to_empty("html"), F.lit(_LINKED_HOST), 1)
    )
    links = pages.select(
        extract_host(null_to_empty("url")).alias("source"),
        F.explode(targets).alias("target"),
    )
    return links.withColumn("target", ascii_lower(F.col("target")))


def _build_transitions(links: DataFrame, stage: Stage) -> tuple[DataFrame, DataFrame]:
    """Return the transition and out-degree tables, both keyed by ``verdict`` and ``host``.

    The transition table has one row per ``neighbour``. Both tables hold the host's out-degree in ``count``.
    """
    forward_edges = links.select(F.lit(ALLOW), "source", "target").toDF(
        "verdict", "host", "neighbour"
    )
    edges = forward_edges.union(links.select(F.lit(BLOCK), "target", "source"))
    degrees = stage(edges.groupBy("verdict", "host").count())
    return (
        stage(lookup_join(edges, degrees, ["verdict", "host"], sizes=degrees)),
        degrees,
    )


def _normalize_ranks(ranks: DataFrame) -> DataFrame:
    """Scale ``rank`` so that it sums to 1 for each of the two verdicts."""
    is_allow = F.col("verdict") == ALLOW
    trust, distrust = ranks.agg(
        F.sum(F.when(is_allow, F.col("rank"))), F.sum(F.when(~is_allow, F.col("rank")))
    ).first()
    return ranks.withColumn(
        "rank",
        F.col("rank") / F.when(is_allow, trust or 1.0).otherwise(distrust or 1.0),
    )


def _run_power_iteration(
    ranks: DataFrame, transitions: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Run one power iteration, returning each host's new ``rank``, previous rank (``before``) and ``seed`` weight."""
    keys, zero = ["verdict", "host"], F.lit(0.0)
    ranked_edges = lookup_join(
        transitions, ranks.select(*keys, "rank"), keys, sizes=degrees
    )
    return (
        ranks.select(
            *keys,
            "seed",
            F.col("rank").alias("before"),
            ((1 - damping) * F.col("seed")).alias("rank"),
        )
        .union(
            ranked_edges.select(
                "verdict",
                "neighbour",
                zero,
                zero,
                damping * F.col("rank") / F.col("count"),
            )
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("seed", "before", "rank")))
    )


def rank_hosts(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from ``seeds``. Each sums to 1 if it has seeds.

    ``seeds`` has ``host`` and ``verdict``, and ``links`` has ``source`` and ``target``. Seeds and links are
    deduplicated; nulls and self-loops are ignored. A random walk that reaches a dangling host restarts at a seed.
    """
    damping = propagation.damping
    # Each iteration's L1 change is at most damping times the previous one, so this bounds the remaining error.
    error_bound = (
        F.sum(F.abs(F.col("rank") - F.col("before"))) * damping / (1 - damping)
    )
    not_converged = (2 * error_bound > propagation.tolerance * F.sum("rank")).alias(
        "unsettled"
    )
    with staging(links.sparkSession) as stage:
        edges = stage(
            links.filter("source != target").select("source", "target").distinct()
        )
        transitions, degrees = _build_transitions(edges, stage)
        valid_seeds = (
            seeds.filter(F.col("verdict").isin(ALLOW, BLOCK))
            .select("verdict", "host")
            .dropna()
            .distinct()
        )
        ranks = _normalize_ranks(
            stage(valid_seeds.withColumn("rank", F.lit(1.0)))
        ).withColumn("seed", F.col("rank"))
        while True:
            ranks = stage(_run_power_iteration(ranks, transitions, degrees, damping))
            if (
                ranks.groupBy("verdict")
                .agg(not_converged)
                .filter("unsettled")
                .isEmpty()
            ):
                break
        sums = (
            F.sum(F.when(F.col("verdict") == verdict, F.col("rank")).otherwise(0.0))
            for verdict in (ALLOW, BLOCK)
        )
        return persist_result(
            _normalize_ranks(ranks)
            .groupBy("host")
            .agg(*sums)
            .toDF("host", "trust", "distrust")
        )


def _apply_rules(urls: DataFrame, rules: DataFrame, stage: Stage) -> DataFrame:
    """Add the longest matching ``rule`` and its ``verdict``. Rules are joined on the suffixes of distinct hosts."""
    domain = ascii_lower(F.col("host"))
    prefix = null_to_empty("path")
    rule_struct = F.struct(
        F.length(F.concat(domain, prefix)).alias("length"),
        F.col("verdict"),
        F.concat(domain, prefix).alias("name"),
        prefix.alias("prefix"),
    )
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rules_by_domain = stage(
        valid_rules.groupBy(domain.alias("domain")).agg(
            F.collect_set(rule_struct).alias("rules")
        )
    )
    max_labels = (
        rules_by_domain.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    suffixes = F.array(
        *(
            F.substring_index("host", ".", -num_labels)
            for num_labels in range(1, max_labels + 1)
        )
    )
    domains = stage(urls.select("host").distinct()).withColumn(
        "domain", F.explode(F.array_distinct(suffixes))
    )
    rules_by_host = lookup_join(domains, rules_by_domain, ["domain"]).groupBy("host")
    rules_by_host = stage(
        rules_by_host.agg(F.flatten(F.collect_list("rules")).alias("rules"))
    )
    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["prefix"]))
    )
    urls_with_rules = lookup_join(urls, rules_by_host, ["host"], "left").withColumn(
        "best", best_match
    )
    return urls_with_rules.select(
        *urls.columns, F.col("best.name").alias("rule"), "best.verdict"
    )


def _seed_verdicts(
    urls_with_rules: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Return each host with a seed ``verdict`` based on its name and its pages' rule verdicts; null for non-seeds."""
    num_allowed = F.count_if(F.col("verdict") == ALLOW)
    num_blocked = F.count_if(F.col("verdict") == BLOCK)
    word_pattern = "|".join(map(re.escape, blocked_words))
    has_blocked_word = (
        F.col("host").rlike(f"(?<![a-z])(?:{word_pattern})(?![a-z])")
        if word_pattern
        else F.lit(False)
    )
    verdict = F.when(has_blocked_word | (2 * num_blocked > F.count("*")), BLOCK).when(
        num_allowed > num_blocked, ALLOW
    )
    return (
        urls_with_rules.filter("host != ''")
        .groupBy("host")
        .agg(verdict.alias("verdict"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    blocked_words: Sequence[str] = (),
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each input row.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. The longest match wins,
    and block rules win ties. Unmatched URLs fall back to host reputation, and hosts with no reputation are allowed.
    Blocked seeds are hosts with more than half of their pages blocked by rules, or whose name contains one of
    ``blocked_words`` with no adjacent letters. Trusted seeds are hosts with more pages allowed than blocked by rules.

    A URL that is null or lacks ``://`` has an empty host and path. Rows with null or duplicate ids are still classified
    individually. A null rule path is treated as empty. Rules without a host or a known verdict are ignored, as are
    extra columns.
    """
    with staging(pages.sparkSession) as stage:
        url = null_to_empty("url")
        urls = pages.select(
            "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
        )
        urls_with_rules = persist_result(_apply_rules(urls, rules, stage))
        hosts = stage(_seed_verdicts(urls_with_rules, blocked_words))
        ranks = rank_hosts(links.filter("source != ''"), hosts, propagation)
        min_distrust = propagation.least_distrust / max(hosts.count(), 1)
    trust = F.coalesce("trust", F.lit(0.0))
    distrust = F.coalesce("distrust", F.lit(0.0))
    is_distrusted = (distrust > propagation.blocking_share * (trust + distrust)) & (
        distrust >= min_distrust
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return lookup_join(urls_with_rules, ranks, ["host"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
