"""License notices in texts by ordered signature rules, in DataFrame operations only.

Texts are reduced to lower-case words. A cheap search for a few telling words keeps most
texts away from the rules; the others meet only the rules whose keyword they contain. Of
overlapping detections the widest wins, and of equally wide ones that of the first rule.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.decontaminate import N_WORDS, WORDS
from fleetlake.llm.license_texts import IDENTIFIERS, SENTENCES
from fleetlake.llm.tables import text_key

# License families: label, keyword, pattern of the name, and versions ('' for none). The
# patterns run over words separated by one blank, so "2.0" reads "2 0".
FAMILIES = (
    ("gpl", "gnu", "gnu (?:general public license|gpl)", ("1 0", "2 0", "3 0", "1", "2", "3", "")),
    ("lgpl", "gnu", "gnu (?:lesser|library) general public license", ("2 0", "2 1", "3 0", "2", "3", "")),
    ("agpl", "gnu", "gnu affero general public license", ("1 0", "3 0", "3", "")),
    ("gfdl", "gnu", "gnu free documentation license", ("1 1", "1 2", "1 3", "")),
    ("apache", "apache", "apache (?:software )?license", ("1 0", "1 1", "2 0", "2", "")),
    ("mit", "mit", "mit license", ("",)),
    ("bsd", "bsd", "(?:(?:2|3|4|two|three|four) clause )?bsd license", ("",)),
    ("mpl", "mozilla", "mozilla public license", ("1 0", "1 1", "2 0", "")),
    ("epl", "eclipse", "eclipse public license", ("1 0", "2 0", "")),
    ("cddl", "cddl", "cddl license", ("1 0", "1 1", "")),
    ("eupl", "union", "european union public licen[cs]e", ("1 0", "1 1", "1 2", "")),
    ("artistic", "artistic", "artistic license", ("1 0", "2 0", "")),
    ("boost", "boost", "boost software license", ("1 0", "")),
    ("isc", "isc", "isc license", ("",)),
    ("zlib", "zlib", "zlib (?:libpng )?license", ("",)),
    ("python", "python", "python software foundation license", ("2", "")),
    ("cc-by", "by", "cc by", ("1 0", "2 0", "2 5", "3 0", "4 0", "")),
    ("cc-by-sa", "by", "cc by sa", ("1 0", "2 0", "2 5", "3 0", "4 0", "")),
    ("cc-by-nc", "by", "cc by nc", ("1 0", "2 0", "2 5", "3 0", "4 0", "")),
    ("cc-by-nd", "by", "cc by nd", ("1 0", "2 0", "2 5", "3 0", "4 0", "")),
    ("cc-by-nc-sa", "by", "cc by nc sa", ("2 0", "2 5", "3 0", "4 0", "")),
    ("cc-by-nc-nd", "by", "cc by nc nd", ("2 0", "2 5", "3 0", "4 0", "")),
    ("cc0", "cc0", "cc0", ("1 0", "")),
    ("cc-by", "attribution", "creative commons attribution", ("2 0", "2 5", "3 0", "4 0", "")),
    ("odbl", "database", "open (?:data commons )?database license", ("1 0", "")),
    ("unlicense", "unlicense", "the unlicense", ("",)),
)
# How a notice introduces the name, and how sure that makes a grant.
FORMS = (("(?:is |are )?(?:licensed|released|distributed|available) under (?:the terms of )?(?:the |a )?", 1.0),
         ("(?:subject to|according to|terms of) (?:the )?", 0.9), ("", 0.6))
# An identifier follows the tag itself or, in an expression, "or" and "and".
TAGGED = "(?<= license identifier| license identifier [a-z0-9 ]{1,80} (?:or|and)) "
# Phrases whose every place is counted; their labels always stay.
BASE = (("gpl", "gnu", "gnu general public license"), ("apache", "apache", "apache license"),
        ("cc-by", "by", "cc by"), ("mit", "mit", "mit license"))
# Every notice has one of these in the text as it is, so that most texts aren't split at all.
RAW_GATE = ("licen", "cc", "creative", "spdx", "gpl", "hereby", "copyright", "redistribut", "endorse", "advertising",
            "liable", "domain", "perl", "openssl", "apache", "mulan")
GATE = (" licen", " cc by ", " cc0 ", " unlicense ", " creative commons ", " spdx ", "gpl", " hereby ", " copyright ",
        " redistribution ", " endorse or promote ", " advertising materials ", " held liable ", " public domain ",
        " perl itself ", " openssl project ", " apache ", " mulan psl ")


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    keyword: str
    pattern: str
    score: float
    base: bool = False


def signature_rules() -> list[Rule]:
    """All rules, the most specific first: identifiers, sentences, then names by how they are introduced."""
    found = [(name.lower(), "spdx", TAGGED + " ".join(re.findall("[a-z0-9]+", name.lower())), 1.0) for name in IDENTIFIERS]
    for line in SENTENCES:
        label, keyword, pattern = line.split(" | ")
        found.append((label, keyword, f" {pattern}", 0.9))
    found += [(label + ("-" + version.replace(" ", ".") if version else ""), keyword,
               f" {intro}{name}" + (f" (?:version |v )?{version}" if version else ""), score)
              for intro, score in FORMS for label, keyword, name, versions in FAMILIES for version in versions]
    rules = [Rule(i, *rule) for i, rule in enumerate(found)]
    return rules + [Rule(len(found) + i, label, keyword, f" {phrase}", 0.5, True)
                    for i, (label, keyword, phrase) in enumerate(BASE)]


def detections(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """``(text_key, first, end, label, priority, score, base)``, one per place of a rule.

    ``first`` and ``end`` count words from 0; ``end`` is exclusive.
    """
    gate = " OR ".join(f"contains(words, '{g}')" for g in GATE)
    raw = " OR ".join(f"contains(lower(text), '{g}')" for g in RAW_GATE)
    texts = docs.where(raw).select(text_key().alias("text_key"), F.expr(f"concat(' ', array_join({WORDS}, ' '), ' ') AS words"))
    keywords = "|".join(sorted({r[0] for r in rules.select("keyword").distinct().collect()}))
    known = (texts.where(gate).dropDuplicates(["text_key"])
             .selectExpr("*", f"explode(array_distinct(regexp_extract_all(words, ' ({keywords})(?= )', 1))) AS keyword"))
    # Text between the matches, and the matches, in words; their running sum gives the places.
    return (known.join(F.broadcast(rules), "keyword").where("words RLIKE pattern")
            .selectExpr("text_key", "label", "priority", "score", "base",
                        "transform(split(words, pattern), p -> length(p) - length(replace(p, ' ', ''))) AS gaps",
                        "transform(regexp_extract_all(words, pattern, 0),"
                        " m -> length(m) - length(replace(m, ' ', ''))) AS sizes")
            .selectExpr("text_key", "label", "priority", "score", "base", """inline(aggregate(
                sequence(0, size(sizes) - 1),
                struct(0 AS at, CAST(array() AS ARRAY<STRUCT<first: INT, end: INT>>) AS spans),
                (s, i) -> struct(s.at + gaps[i] + sizes[i] AS at, concat(s.spans, array(struct(
                    s.at + gaps[i] AS first, s.at + gaps[i] + sizes[i] AS end))) AS spans),
                s -> s.spans))"""))


def license_scan(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """License labels per document, one row per input row.

    ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``: how
    often and where the base phrases stand, and the labels left after suppression. ``score``
    is the surest detection's, 0 without any. A NULL or wordless text has no detections.
    """
    spark: SparkSession = docs.sparkSession
    table = spark.createDataFrame(
        [(r.priority, r.label, r.keyword, r.pattern + "(?= )", r.score, r.base) for r in rules or signature_rules()],
        "priority int, label string, keyword string, pattern string, score double, base boolean")
    # In this order a detection that lies within another one comes after it.
    found = detections(docs, table).selectExpr(
        "*", "coalesce(max(end) OVER (PARTITION BY text_key ORDER BY first, end DESC, priority"
             " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= end, false) AS contained")
    labels = found.groupBy("text_key").agg(
        F.expr("count_if(base) AS n_base"), F.expr("min(first) FILTER (WHERE base) AS first_word"),
        F.expr("max(first) FILTER (WHERE base) AS last_word"),
        F.expr("array_sort(collect_set(label) FILTER (WHERE base)) AS base_labels"),
        F.expr("array_sort(collect_set(label) FILTER (WHERE base OR NOT contained)) AS labels"),
        F.max("score").alias("score"))
    return (docs.select("doc_id", text_key().alias("text_key"), F.expr(N_WORDS).alias("n_words"))
            .join(labels, "text_key", "left")
            .selectExpr("doc_id", "n_words", "coalesce(n_base, 0L) AS n_base",
                        "CAST(first_word AS BIGINT) AS first_word", "CAST(last_word AS BIGINT) AS last_word",
                        "coalesce(base_labels, array()) AS base_labels", "coalesce(labels, array()) AS labels",
                        "coalesce(score, 0D) AS score"))
