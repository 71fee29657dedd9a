"""The Merkle manifest against a recursive version on small made-up rows."""

import hashlib

from pyspark.sql import functions as F

from fleetlake.llm.manifest import folded, merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree long"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def top(nodes: list[str], arity: int) -> str:
    while len(nodes) > 1:
        nodes = [h(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0]


def made_up_rows():
    rows = [(i, f"s{i % 7 if i % 3 else 0}", "en", 5, f"text {i}\nü", "x", 9) for i in range(211)]
    rows += [(300, "lone", None, None, None, "x", 9), (301, "", "", 0, "", "x", 9), (302, None, "de", 1, "a", "x", 9),
             (None, None, "de", 1, "a", "x", 9), (303, "s1", "de", 1, "b", "x", 9), (303, "s1", "de", 1, "b", "x", 9)]
    return rows


def test_every_row_leads_to_the_root(spark):
    rows = made_up_rows()
    for arity in (2, 3, 4):
        groups = {}
        for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
            groups.setdefault(r[1], []).append(leaf(r))
        names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
        subroots = {s: top(groups[s], arity) for s in names}
        root = top([subroots[s] for s in names], arity)
        got = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), arity=arity).withColumn(
            "again", F.expr(folded("path", "leaf"))).collect()
        assert {(r.root, r.again) for r in got} == {(root, root)}
        assert sorted((str(r.doc_id), r.leaf, r.subroot) for r in got) == sorted(
            (str(r[0]), leaf(r), subroots[r[1]]) for r in rows)


def test_a_changed_copy_is_found(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    checked = merkle_manifest(docs, found={"text": "replace(text, '\n', '')"}).withColumn(
        "same", F.expr(f"{folded('path', 'found_leaf')} = root"))
    assert {r.doc_id for r in checked.where("same").collect()} == {None, 300, 301, 302, 303}
    assert checked.count() == len(made_up_rows())


def test_small_tables(spark):
    one = merkle_manifest(spark.createDataFrame(made_up_rows()[:1], SCHEMA)).first()
    assert one.root == one.leaf == one.subroot == leaf(made_up_rows()[0]) and one.path == []
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
