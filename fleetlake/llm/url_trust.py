"""URL filtering by rules, and by trust that spreads over links between hosts.

Trust starts at hosts that a rule allows and follows links; distrust starts at blocked
hosts and follows links backwards, to those that link to them. Both are personalised
PageRanks, computed together, and the larger share decides for a page without a rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored

DAMPING = 0.85
TOLERANCE = 1e-4  # stop when all scores together move less
MAX_STEPS = 60  # damping alone brings the change below the tolerance within these steps
STEPS_AT_ONCE = 5  # computed in one plan, before scores are stored and compared


@dataclass(frozen=True)
class UrlRule:
    verdict: str  # allow or block
    host: str
    path: str = "/"


def _host(url: str) -> str:
    found = f"regexp_extract({url}, '^(?s:.*?)://([^/?#]*)', 1)"
    return f"translate({found}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path``; both are empty without ``://`` or a url."""
    return pages.withColumns({"host": F.expr(f"coalesce({_host('url')}, '')"), "path": F.expr(
        "coalesce(regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1), '')")})


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def longest_rule(rules: list[UrlRule]) -> str:
    """SQL for the longest rule that fits ``host`` and ``path``, as a struct or NULL."""
    ordered = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    cases = [f"WHEN (host = {_quoted(r.host)} OR endswith(host, {_quoted('.' + r.host)}))"
             f" AND startswith(path, {_quoted(r.path)})"
             f" THEN struct({_quoted(r.host + r.path)} AS rule, {_quoted(r.verdict)} AS verdict)" for r in ordered]
    return f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS STRUCT<rule: STRING, verdict: STRING>)"


def rule_sides(rules: list[UrlRule]) -> str:
    """SQL for the distinct verdicts of all rules that fit some path of ``host``."""
    sides = []
    for verdict in ("allow", "block"):
        fits = [f"host = {_quoted(r.host)} OR endswith(host, {_quoted('.' + r.host)})"
                for r in rules if r.verdict == verdict]
        sides.append(f"IF({' OR '.join(fits) or 'false'}, '{verdict}', NULL)")
    return f"array_compact(array({', '.join(sides)}))"


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``(src, dst)`` between hosts.

    A page's host links to the hosts in its ``href`` addresses. A host and the domain it is a
    part of (``blog.a.org`` and ``a.org``) vouch for each other, and so on up to the domain
    below the top level. Domains without pages count too, as they connect their parts.
    """
    hrefs = pages.selectExpr("host AS src", "explode(regexp_extract_all(html,"
                             " '(?i)href\\\\s*=\\\\s*[\"\\']?(https?://[^/?#\"\\'\\\\s>]+)', 1)) AS url")
    links = hrefs.selectExpr("src", f"{_host('url')} AS dst")
    # Labels of each known host; a numeric address is no part of another.
    named = pages.select("host").union(links.select("dst")).distinct().where(
        "host NOT RLIKE '(^|[.])[0-9]+(:[0-9]*)?$'").selectExpr("split(host, '[.]') AS labels")
    parts = named.where("size(labels) > 2").selectExpr(
        "labels", "explode(sequence(1, size(labels) - 2)) AS i").selectExpr(
        "array_join(slice(labels, i, size(labels)), '.') AS src",
        "array_join(slice(labels, i + 1, size(labels)), '.') AS dst")
    return (links.union(parts).union(parts.select("dst", "src"))
            .where("src != dst AND src != '' AND dst != ''").distinct())


def spread_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds`` of ``(host, verdict)``.

    Both together sum to at most 1 over all hosts. Every seed host starts with the same
    amount, half of it on each side if it has both verdicts, so the number of seeds on a
    side decides nothing. Scores are combined per link target before the shuffle, so hosts
    with very many links cost no more than others.
    """
    both = links.selectExpr("'allow' AS kind", "src", "dst").union(links.selectExpr("'block'", "dst", "src"))
    degree = both.groupBy("kind", "src").agg(F.count("*").alias("degree"))
    edges = stored(both.join(degree, ["kind", "src"]), "host-links")
    hosts = seeds.groupBy("host").agg(F.collect_set("verdict").alias("kinds"))
    n_hosts = hosts.count()
    start = stored(hosts.selectExpr("explode(kinds) AS kind", "host",
                                    f"1D / size(kinds) / {max(n_hosts, 1)} AS base"), "seeds")
    scores = start.withColumnRenamed("base", "score")
    kept = start.selectExpr("kind", "host", f"{1 - DAMPING}D * base AS score")
    for _ in range(0, MAX_STEPS, STEPS_AT_ONCE):
        new = scores
        for _ in range(STEPS_AT_ONCE):
            sent = new.withColumnRenamed("host", "src").join(edges, ["kind", "src"]).selectExpr(
                "kind", "dst AS host", f"{DAMPING}D * score / degree AS score")
            new = sent.union(kept).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        new = stored(new, "trust")
        moved = new.join(scores.withColumnRenamed("score", "old"), ["kind", "host"], "full").agg(
            F.sum(F.expr("abs(coalesce(score, 0) - coalesce(old, 0))"))).first()[0]
        scores = new
        if (moved or 0) < TOLERANCE:
            break
    return scores.groupBy("host").agg(F.expr("sum(IF(kind = 'allow', score, 0)) AS trust"),
                                      F.expr("sum(IF(kind = 'block', score, 0)) AS distrust"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], least_trust_share: float = 0.5) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust_share)`` for every row of ``pages``.

    The longest fitting rule decides. Without one a host is allowed if its share of trust in
    trust and distrust is at least ``least_trust_share``; a host that neither reaches, and a
    page without a host, has no evidence against it, a NULL share, and is allowed. Hosts
    start with the verdicts of all rules for any of their paths, whichever pages are given.
    """
    split = host_and_path(pages.select("page_id", "url", "html"))
    ruled = split.withColumn("found", F.expr(longest_rule(rules)))
    seeds = split.where("host != ''").select("host").distinct().selectExpr(
        "host", f"explode({rule_sides(rules)}) AS verdict")
    # Rounded, so that the order of additions can't tip a balanced host.
    trust = spread_trust(host_links(split), seeds).selectExpr(
        "host", "round(trust / (trust + distrust), 9) AS trust_share")
    return ruled.drop("html", "url").join(trust, "host", "left").selectExpr(
        "page_id", "host", "path", "found.rule AS rule",
        f"coalesce(found.verdict, IF(trust_share < {least_trust_share}, 'block', 'allow')) AS verdict", "trust_share")
