"""Landing payload parsing checked against a brute-force parse with Python's json."""

import json
from collections import Counter

import duckdb
import pytest

from fleetlake.session import configure
from fleetlake.sources.landing import corrupt_files, infer_record_schema, landing_records

TEXT = ("truck_id", "event_ts", "event_id")
NUMS = ("lat", "lon", "speed_kmh")


def _objects(payload):
    s = payload.strip()
    if s.startswith("["):
        if not s.endswith("]"):
            return None
        try:
            v = json.loads(payload)
        except ValueError:
            return None
        return [o for o in v if isinstance(o, dict)] if isinstance(v, list) else None
    out = []
    for line in payload.split("\n"):
        if not line.strip():
            continue
        try:
            o = json.loads(line)
        except ValueError:
            return None
        if not isinstance(o, dict):
            return None
        out.append(o)
    return out


def _text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v)


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _files(folder):
    return duckdb.sql(f"SELECT source_file, payload FROM '{folder}/landing_files.parquet'").fetchall()


@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_records_match_python_parse(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for f, p in _files(folder):
        for o in _objects(p) or []:
            want[(f, *(_text(o.get(k)) for k in TEXT), *(_num(o.get(k)) for k in NUMS))] += 1
    recs = landing_records(spark.read.parquet(f"{folder}/landing_files.parquet"))
    got = Counter(tuple(r) for r in recs.select("source_file", *TEXT, *NUMS).collect())
    assert got == want


@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_corrupt_files_match_python_parse(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {}
    for f, p in _files(folder):
        o = _objects(p)
        if o is None:
            want[f] = ("UNPARSEABLE", len(p))
        elif not o:
            want[f] = ("EMPTY", len(p))
    got = {r["source_file"]: (r["reason"], r["payload_chars"])
           for r in corrupt_files(spark.read.parquet(f"{folder}/landing_files.parquet")).collect()}
    assert got == want


def test_schema_inference_matches_python_types(spark, odd_dir):
    kinds, present, nulls = {}, Counter(), Counter()
    for _, p in _files(odd_dir):
        for o in _objects(p) or []:
            for k, v in o.items():
                present[k] += 1
                if v is None:
                    nulls[k] += 1
                    continue
                kind = ("boolean" if isinstance(v, bool) else "bigint" if isinstance(v, int)
                        else "double" if isinstance(v, float) else "string")
                kinds.setdefault(k, set()).add(kind)

    def merged(k):
        ks = kinds.get(k, set())
        if not ks or "string" in ks:
            return "string"
        if ks == {"boolean"}:
            return "boolean"
        if "boolean" in ks:
            return "string"
        return "double" if "double" in ks else "bigint"

    want = {k: (merged(k), present[k], nulls[k]) for k in present}
    got = {r["field_name"]: (r["field_type"], r["present_count"], r["null_count"])
           for r in infer_record_schema(spark.read.parquet(f"{odd_dir}/landing_files.parquet")).collect()}
    assert got == want


def test_odd_payload_shapes(spark):
    # made-up payloads covering each shape
    rows = [
        ("a", '[{"truck_id":"T1","lat":1,"lon":2.5,"speed_kmh":60,"event_id":"x","heading":3}]'),
        ("b", '{"truck_id":"T2","lat":"41.2","lon":true}\n\n{"truck_id":"T3","lat":null}\n'),
        ("c", '[{"truck_id":"T1","lat":41.5'),
        ("d", "[]"),
        ("e", '{"a":1}\n{"b":'),
        ("f", '[1, "x", {"truck_id": 7}]'),
    ]
    files = spark.createDataFrame([(f, None, p) for f, p in rows], "source_file string, landed_at timestamp, payload string")
    recs = sorted(tuple(r) for r in landing_records(files).select("source_file", "truck_id", "lat", "lon", "speed_kmh").collect())
    assert recs == [("a", "T1", 1.0, 2.5, 60.0), ("b", "T2", None, None, None), ("b", "T3", None, None, None),
                    ("f", "7", None, None, None)]
    bad = {r["source_file"]: r["reason"] for r in corrupt_files(files).collect()}
    assert bad == {"c": "UNPARSEABLE", "d": "EMPTY", "e": "UNPARSEABLE"}


# Made-up payloads: each holds the same two readings in another form.
@pytest.mark.parametrize("payload", [
    '\n[{"event_id": "a", "lat": 1.5}, {"event_id": "b"}]\n',
    '\t[{"event_id": "a", "lat": 1.5},\r\n {"event_id": "b"}] ',
    '{"event_id": "a", "lat": 1.5}\r\n{"event_id": "b"}\r\n',
    '[{"event_id": "x", "event_id": "a", "lat": 1.5}, {"event_id": "b"}]',
])
def test_records_whatever_surrounds_or_repeats(spark, payload):
    configure(spark)
    files = spark.createDataFrame([("f", None, payload)], "source_file string, landed_at timestamp, payload string")
    rows = sorted((r.event_id, r.lat) for r in landing_records(files).collect())
    assert rows == [("a", 1.5), ("b", None)]


@pytest.mark.parametrize("payload", ['[{"event_id": "a"}] [{"event_id": "b"}]', '[{"event_id": "a"}, {"eve', "[1"])
def test_broken_arrays_give_no_records(spark, payload):
    files = spark.createDataFrame([("f", None, payload)], "source_file string, landed_at timestamp, payload string")
    assert landing_records(files).count() == 0
    assert [r.reason for r in corrupt_files(files).collect()] == ["UNPARSEABLE"]


def test_file_beyond_the_size_of_one_variant_value(spark):
    record = '{"event_id": "made up", "truck_id": "' + "x" * 1000 + '"}'
    files = spark.range(1).selectExpr(
        "'f' AS source_file", "CAST(NULL AS TIMESTAMP) AS landed_at",
        f"concat('[', repeat(concat('{record}', IF(id = 0, ',', '')), 139999), '{record}]') AS payload")
    assert landing_records(files).count() == 140000
