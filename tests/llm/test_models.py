"""The classifiers on held-out made-up texts, and url verdicts on a small web."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.quality import grade_tails, keep_acceptable, quality_model
from fleetlake.llm.toxicity import toxicity_model, toxicity_score
from fleetlake.llm.url_trust import UrlRule, judge_urls, spread_trust


@pytest.fixture(scope="module")
def graded(spark):
    """Texts of grade 0 (symbols), 1 (with a made-up insult) and 2 (plain)."""
    rng, out = random.Random(1), []
    for i in range(600):
        words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 90))]
        grade = i % 3
        if grade == 0:
            words = [w + "###" for w in words]
        if grade == 1:
            words[rng.randrange(len(words))] = "zorkhead"
        out.append((i, " ".join(words), grade))
    return spark.createDataFrame(out, "doc_id long, text string, label int").cache()


def test_toxicity_on_held_out_texts(graded):
    labels = graded.selectExpr("doc_id", "CAST(label = 1 AS INT) AS label")
    model = toxicity_model(graded.select("doc_id", "text"), labels.where("doc_id < 400"))
    held = graded.where("doc_id >= 400").select("label", toxicity_score(model).alias("score")).collect()
    assert sum((r.score >= 0.7) == (r.label == 1) for r in held) >= 0.95 * len(held)


def test_grades_on_held_out_texts(graded):
    docs = graded.select("doc_id", "text")
    model = quality_model(docs, graded.where("doc_id < 400").select("doc_id", "label"), grades=3)
    held = graded.where("doc_id >= 400").select("label", grade_tails(model).alias("t")).collect()
    assert all(r.t[0] >= r.t[1] for r in held)
    assert sum((r.t[0] >= 0.5) == (r.label >= 1) for r in held) >= 0.95 * len(held)
    assert keep_acceptable(docs, model).columns == docs.columns


def test_models_without_labels_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x y"), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, label int")
    assert {r[0] for r in docs.select(toxicity_score(toxicity_model(docs, none))).collect()} == {0.5}
    assert keep_acceptable(docs, quality_model(docs, none, 3)).count() == 4
    one = spark.createDataFrame([(2, 1)], "doc_id long, label int")
    assert docs.select(F.size(grade_tails(quality_model(docs, one, 3)))).distinct().first()[0] == 2


def test_url_rules_and_trust(spark):
    # Made-up pages: good.org is allowed by rule, bad.com blocked; others only link.
    pages = spark.createDataFrame([
        (1, "https://GOOD.org/a?x", '<a href="https://friend.net/1">'), (2, "http://bad.com/en/1", ""),
        (3, "http://friend.net", ""), (4, "http://farm.net/x", "<a href='http://bad.com/en/1'>"),
        (5, "http://sub.good.org/no/1#f", ""), (6, None, None), (7, "no address", "x"), (7, "http://alone.net/", None),
        (8, "\nsee\nhttp://A.org/x", ""),
    ], "page_id long, url string, html string")
    rules = [UrlRule("allow", "org"), UrlRule("block", "good.org", "/no/"), UrlRule("block", "bad.com")]
    got = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {(1, "good.org", "/a", "org/", "allow"), (2, "bad.com", "/en/1", "bad.com/", "block"),
                   (3, "friend.net", "", None, "allow"), (4, "farm.net", "/x", None, "block"),
                   (5, "sub.good.org", "/no/1", "good.org/no/", "block"), (6, "", "", None, "allow"),
                   (7, "", "", None, "allow"), (7, "alone.net", "/", None, "allow"),
                   (8, "a.org", "/x", "org/", "allow")}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_trust_between_parts_of_a_domain(spark):
    # Made-up pages: the domains themselves have none; mixed.com has rules of both kinds.
    urls = ["http://bad.shop.com/1", "http://new.shop.com/1", "http://a.good.com/1", "http://b.good.com/1",
            "http://mixed.com/x", *[f"http://mixed.com/no/{i}" for i in range(3)], "http://mixed.com/yes/1",
            *[f"http://block{i}.net/" for i in range(5)], "http://10.0.0.1/"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [UrlRule("block", "bad.shop.com"), UrlRule("allow", "a.good.com"), UrlRule("allow", "mixed.com", "/yes/"),
             UrlRule("block", "mixed.com", "/no/"), *[UrlRule("block", f"block{i}.net") for i in range(5)]]
    got = {r.page_id: (r.verdict, r.trust_share) for r in judge_urls(pages, rules).collect()}
    assert got[1] == ("block", 0) and got[3] == ("allow", 1) and got[4] == ("allow", 0.5)
    assert got[len(urls) - 1] == ("allow", None)


def test_trust_adds_up(spark):
    ring = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string")
    seeds = spark.createDataFrame([("a", "allow")], "host string, verdict string")
    scores = {r.host: r.trust for r in spread_trust(ring, seeds).collect()}
    assert abs(sum(scores.values()) - 1) < 0.01 and scores["a"] > scores["b"] > scores["c"]
