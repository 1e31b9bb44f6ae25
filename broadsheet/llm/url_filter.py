"""Allow or block web pages using URL rules and trust scores propagated from those rules over the host graph.

Trust is personalised PageRank seeded from allowed hosts and propagated along links (Gyongyi et al., 2004). Distrust is
seeded from blocked hosts and propagated along reversed links, since a host is responsible for its outbound links
(Krishnan and Raj, 2006). Distrust is diluted as more hosts link to the same blocked host, so a third score, exposure,
propagates it undivided along each host's highest-scoring path. Only built-in Spark functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from broadsheet.llm.frames import stored, unnest_columns, nest_columns
from broadsheet.operators.joins import fits_broadcast, lookup_join
from broadsheet.runtime import materialize

DAMPING = 0.85
ITERATIONS = 20
MIN_DISTRUST = 0.05
SCORE_COLUMNS = ("trust", "distrust", "exposure")

HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]++)"""
)
PARENT_DOMAIN_PATTERN = r"^[^.]++\.([^.]++\..*[^0-9])$"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    min_distrust: float = MIN_DISTRUST,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
    tie_subdomains: bool = True,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the ``SCORE_COLUMNS`` to each page (``url``, ``html``).

    The longest matching rule applies, with block rules winning ties. If no rule matches, a page is blocked when its
    host's distrust exceeds its trust and either distrust or exposure is at least ``min_distrust``. This catches link
    farms of any size. A host's seed scores are the fractions of its pages that the rules allow or block.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML has no links. Every row gets a verdict, including duplicates. Existing output columns are overwritten. Empty
    input produces empty output.
    """
    parsed = nest_columns(
        pages, host=_lower_ascii(_extract_url_part(1)), path=_extract_url_part(2)
    )
    with_rule = parsed.withColumn("ruling", _match_longest_rule(rules))
    rates = [
        avg(col("ruling.verdict").eqNullSafe(verdict).cast("double"))
        for verdict in ("allow", "block")
    ]
    seeds = (
        with_rule.filter(col("host") != "")
        .groupBy("host")
        .agg(rates[0].alias("trust"), rates[1].alias("distrust"))
    )
    scores = propagate_trust(
        host_links(pages, tie_subdomains), seeds, damping, iterations
    )

    trust, distrust, exposure = (coalesce(name, lit(0.0)) for name in SCORE_COLUMNS)
    # With zero trust, any exposure marks the host as distrusted, even if its distrust was rounded to zero.
    is_distrusted = (distrust > trust) | ((trust == 0) & (exposure > 0))
    graph_verdict = when(
        is_distrusted & (greatest(distrust, exposure) >= min_distrust), "block"
    ).otherwise("allow")
    return unnest_columns(
        lookup_join(with_rule, scores, ["host"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("ruling.rule"),
        verdict=coalesce("ruling.verdict", graph_verdict),
        trust=trust,
        distrust=distrust,
        exposure=exposure,
    )


def host_links(pages: DataFrame, tie_subdomains: bool = True) -> DataFrame:
    """Return the distinct host-level edges (``source``, ``target``) from page links, excluding self-loops.

    ``tie_subdomains`` adds edges in both directions between each crawled host and its parent domain, so that a new
    subdomain inherits its site's reputation. Top-level domains and IP addresses are never treated as parents.
    """
    source = _lower_ascii(_extract_url_part(1)).alias("source")
    linked_hosts = array_distinct(
        regexp_extract_all(col("html").cast("string"), lit(LINKED_HOST_PATTERN), 1)
    )
    links = pages.select(
        source, explode(transform(linked_hosts, _lower_ascii)).alias("target")
    )
    if tie_subdomains:
        parent_links = (
            pages.select(source)
            .distinct()
            .withColumn("target", regexp_extract("source", PARENT_DOMAIN_PATTERN, 1))
        )
        links = links.union(parent_links).union(parent_links.select("target", "source"))
    return links.filter("source != target AND source != '' AND target != ''").distinct()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute scores for every ``host`` reachable from ``seeds`` (``host``, ``trust``, ``distrust``).

    In each iteration a host retains ``1 - damping`` of its seed and splits ``damping`` of its score across its edges;
    dangling hosts propagate nothing. All score types share one join per iteration. Sums use map-side aggregation, and
    high-degree hosts are salted. Scores are rounded to 12 decimals so that summation order cannot break a tie.

    ``exposure`` propagates like ``distrust``, but is not divided by degree, and each host takes the maximum incoming
    value. It does not propagate to parent domains, since one bad subdomain would then fully expose all its siblings.
    """
    node_keys = ["walk", "host"]
    bidirectional_expr = "stack(2, 'trust', source, target, 'distrust', target, source) AS (walk, host, next)"
    edges = stored(links.selectExpr(bidirectional_expr), "host-links")
    degrees = stored(
        edges.groupBy(*node_keys).agg(count("*").alias("degree")), "host-degrees"
    )
    edges = stored(
        lookup_join(edges, degrees, node_keys, demand="degree"), "host-edges"
    )
    is_parent_edge = col("next") == regexp_extract("host", PARENT_DOMAIN_PATTERN, 1)
    exposure_edges = edges.filter(
        (col("walk") == "distrust") & ~is_parent_edge
    ).withColumn("walk", lit("exposure"))
    edges = stored(edges.unionByName(exposure_edges), "host-walks")
    is_exposure = col("walk") == "exposure"
    unpivot_expr = "stack(3, 'trust', trust, 'distrust', distrust, 'exposure', distrust) AS (walk, score)"
    seed_scores = seeds.selectExpr("host", unpivot_expr)
    scores = stored(seed_scores.filter(col("score") > 0), "host-seeds")
    restart_scores = scores.withColumn("score", (1 - damping) * col("score"))

    def update_scores(scored_edges: DataFrame) -> DataFrame:
        contribution = (
            damping * col("score") / when(is_exposure, 1).otherwise(col("degree"))
        )
        contributions = scored_edges.select(
            "walk", col("next").alias("host"), contribution.alias("score")
        )
        score = when(is_exposure, F.max("score")).otherwise(F.sum("score"))
        return (
            contributions.unionByName(restart_scores)
            .groupBy(*node_keys)
            .agg(score.alias("score"))
        )

    # An iteration in which every edge has a score gives an upper bound on the row count.
    can_broadcast = fits_broadcast(update_scores(edges.withColumn("score", lit(1.0))))
    for _ in range(iterations):
        scores = materialize(
            update_scores(lookup_join(edges, scores, node_keys, small=can_broadcast))
        )
    totals = [
        F.round(
            F.sum(when(col("walk") == name, col("score")).otherwise(0.0)), 12
        ).alias(name)
        for name in SCORE_COLUMNS
    ]
    return stored(scores.groupBy("host").agg(*totals), "host-scores")


def _extract_url_part(group: int) -> Column:
    return coalesce(
        regexp_extract(col("url").cast("string"), HOST_AND_PATH_PATTERN, group), lit("")
    )


def _lower_ascii(name: Column) -> Column:
    return translate(name, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block"),
            reverse=True,
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
