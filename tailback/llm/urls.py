"""Rule-based URL classification, falling back to trust propagation over the host link graph.

Trust is personalised PageRank from trusted seeds, assuming that good hosts link to good hosts.
Distrust is the same from blocked seeds on the reversed graph: linking to bad hosts is suspicious.
PageRank splits a host's distrust among all hosts that link to it, which would hide a large link
farm. Exposure therefore follows the same edges, weighted by their share of the linking host's
outgoing links. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from tailback.errors import InvalidSetting
from tailback.llm.scratch import ScratchDir
from tailback.operators.joins import salted_join
from tailback.session import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host of an absolute or scheme-relative link. Comments, scripts and styles are
# consumed whole without capturing a host, so that links inside them are skipped.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script>|\z)|style\b.*?(?:</style>|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+))"""
)


class Rule(NamedTuple):
    """A verdict for a lower-case host and all its subdomains, limited to a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for score propagation and the threshold for blocking a host.

    Scores equal PageRank up to a constant factor: a full seed starts at 1, so thresholds are
    independent of graph size. A host is blocked if its distrust exceeds its trust, and its distrust
    or exposure is at least ``min_distrust``. Its own blocked share counts towards that threshold
    only if it is over half, since a rule for one path should not block the others. Propagation
    stops after ``max_steps`` iterations, or once an iteration adds no more than ``tolerance`` to
    any host.
    """

    damping: float = 0.85
    max_steps: int = 20
    tolerance: float = 1e-4
    min_distrust: float = 0.05

    def __post_init__(self):
        if not 0 <= self.damping < 1 or min(self.max_steps, self.tolerance) < 0:
            raise InvalidSetting(
                "need a damping in [0, 1), and no negative steps or tolerance"
            )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the host, from after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return _ascii_lower(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``."""
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise InvalidSetting(
            f"a rule needs a host and the verdict {ALLOW!r} or {BLOCK!r}"
        )

    def precedence(rule: Rule) -> tuple:
        return -len(rule.host + rule.path), -len(rule.host), rule.verdict != BLOCK

    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("name"), verdict.alias("verdict"))
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    no_rule = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, sorted(rules, key=precedence)), no_rule)


def build_host_graph(pages: DataFrame) -> DataFrame:
    """Return edges between hosts: ``source``, ``target`` and ``weight`` (number of linking pages)."""
    targets = transform(regexp_extract_all("html", lit(_LINK_PATTERN), 1), _ascii_lower)
    links = pages.select(
        extract_host("url").alias("source"),
        explode(array_distinct(targets)).alias("target"),
    )
    external_links = links.filter("source <> '' AND target <> '' AND source <> target")
    return external_links.groupBy("source", "target").agg(count("*").alias("weight"))


def _build_transitions(links: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Compute the ``share`` of a ``host``'s trust, distrust or exposure sent to each ``neighbour``."""
    edges = links.selectExpr(
        "stack(3, 'trust', source, target, source, 'distrust', target, source, target, "
        "'exposure', target, source, source) AS (kind, host, neighbour, owner)",
        "xxhash64(source, target) AS link",
        "weight",
    )
    totals = edges.groupBy("kind", "owner").agg(F.sum("weight").alias("total"))
    joined = salted_join(edges, totals, ["kind", "owner"], "link")
    return scratch.store(
        joined.selectExpr("kind", "host", "neighbour", "weight / total AS share")
    )


def _with_shares(seeds: DataFrame) -> DataFrame:
    share = "double(share)" if "share" in seeds.columns else "1D"
    return seeds.selectExpr("host", "verdict", f"coalesce({share}, 1D) AS share")


def _initial_scores(seeds: DataFrame) -> DataFrame:
    valid_seeds = _with_shares(seeds).filter("host IS NOT NULL AND share > 0")
    kinds = f"if(verdict = '{ALLOW}', array('trust'), array('distrust', 'exposure'))"
    seed_scores = valid_seeds.filter(col("verdict").isin(ALLOW, BLOCK)).selectExpr(
        f"explode({kinds}) AS kind", "host", "share"
    )
    return seed_scores.groupBy("kind", "host").agg(F.max("share").alias("mass"))


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute the ``trust``, ``distrust`` and ``verdict`` of each ``host`` reachable from a seed.

    ``seeds`` has a ``host``, a ``verdict`` and an optional ``share``, the fraction of the host that
    the verdict applies to (default 1). ``links`` is the output of :func:`build_host_graph`.
    """
    with ScratchDir(links.sparkSession, "link-graph") as scratch:
        transitions = _build_transitions(scratch.store(links), scratch)
        steps = [scratch.store(_initial_scores(seeds))]
        for _ in range(settings.max_steps):
            if steps[-1].filter(col("mass") > settings.tolerance).isEmpty():
                break
            contributions = salted_join(
                transitions, steps[-1], ["kind", "host"], "neighbour"
            )
            by_neighbour = contributions.groupBy("kind", col("neighbour").alias("host"))
            mass = settings.damping * F.sum(col("mass") * col("share"))
            steps.append(scratch.store(by_neighbour.agg(mass.alias("mass"))))
        seed_scores = steps[0].withColumn("counted", col("mass") > 0.5)
        propagated_scores = (
            step.withColumn("counted", lit(True)) for step in steps[1:]
        )
        by_host = reduce(DataFrame.union, propagated_scores, seed_scores).groupBy(
            "host"
        )

        def sum_mass(condition: str) -> Column:
            return expr(f"sum(if({condition}, mass, 0D))")

        trust = sum_mass("kind = 'trust'")
        distrust = sum_mass("kind = 'distrust'")
        risk_scores = (
            sum_mass(f"counted AND kind = '{kind}'")
            for kind in ("distrust", "exposure")
        )
        should_block = (greatest(*risk_scores) >= settings.min_distrust) & (
            distrust > trust
        )
        verdict = when(should_block, BLOCK).otherwise(ALLOW).alias("verdict")
        return materialize(
            by_host.agg(trust.alias("trust"), distrust.alias("distrust"), verdict)
        )


def _derive_seeds_from_rules(pages_with_rules: DataFrame) -> DataFrame:
    """Compute the ``share`` of each host's pages that the rules allow, and the share they block."""
    shares = (
        f"'{verdict}', count_if(rule.verdict = '{verdict}') / count(*)"
        for verdict in (ALLOW, BLOCK)
    )
    hosts = pages_with_rules.groupBy("host").agg(
        expr(f"map({', '.join(shares)}) AS shares")
    )
    return hosts.select("host", explode("shares").alias("verdict", "share"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return each ``page_id``'s ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule applies; ties go to the longer host, then to a blocking rule.
    Unmatched pages inherit their host's verdict. Each host is seeded with the shares of its pages
    that the rules allow and block. Additional ``seeds`` (``host``, ``verdict``), such as a
    blocklist, get full weight. Hosts unreachable from any seed are allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null HTML has no
    links. Each input row yields one output row, including duplicates. Other columns are ignored.
    """
    parsed = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    pages_with_rules = parsed.withColumn("rule", _longest_matching_rule(rules))
    all_seeds = _derive_seeds_from_rules(pages_with_rules)
    if seeds is not None:
        all_seeds = all_seeds.union(_with_shares(seeds.select("host", "verdict")))
    hosts = propagate_trust(build_host_graph(pages), all_seeds, settings)
    return salted_join(pages_with_rules, hosts, ["host"], "page_id", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "rule.name AS rule",
        f"coalesce(rule.verdict, verdict, '{ALLOW}') AS verdict",
        "coalesce(trust, 0D) AS trust",
        "coalesce(distrust, 0D) AS distrust",
    )
