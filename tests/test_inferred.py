"""Ingest under an inferred schema, on made-up landing files."""

from pyspark.sql import functions as F

from fleetlake.streaming import inferred as N
from fleetlake.streaming.ingest import IngestPaths, raw_parquet_files


def deliver(spark, folder, *payloads):
    rows = [(f"f{hash(p)}-{i}", p) for i, p in enumerate(payloads)]
    (spark.createDataFrame(rows, "source_file string, payload string").withColumn("landed_at", F.lit("2025-06-02").cast("timestamp"))
     .select("source_file", "landed_at", "payload").coalesce(1).write.mode("append").parquet(folder))


def test_schema_is_stored_reused_and_widened(spark, tmp_path):
    paths, landing = IngestPaths.under(f"{tmp_path}/out"), f"{tmp_path}/landing"
    deliver(spark, landing, '[{"id":"a","n":1,"x":1.5,"ok":true,"none":null},{"id":"b","n":2,"x":3}]', "[{]", "[]")
    N.ingest_inferred(spark, raw_parquet_files(spark, landing), paths)
    deliver(spark, landing, '{"id":7,"n":2.0,"x":"far","ok":0,"N":12,"source_file":"s"}\n{"n":99999999999999999999,"x":1e3,"N":null,"none":[1]}')
    for _ in range(2):  # the second time there is nothing new
        N.ingest_inferred(spark, raw_parquet_files(spark, landing), paths)
        report = {r[0]: tuple(r)[1:] for r in N.column_report(spark, paths).collect()}
        assert report == {"id": ("string", 1, 3, 0), "n": ("bigint", 1, 2, 2), "x": ("double", 1, 3, 1), "ok": ("boolean", 1, 1, 1),
                          "none": ("string", 1, 1, 0), "N": ("bigint", 2, 1, 0), "source_file": ("string", 2, 1, 0)}
    rows = N.inferred_records(spark, paths)
    assert rows.columns[3:-1] == ["id", "n", "none", "ok", "x", "N_2", "source_file_2"]
    assert {r.id: r.rescued for r in rows.collect()} == {
        "a": {}, "b": {}, "7": {"n": "2.0", "x": "far", "ok": "0"}, None: {"n": "99999999999999999999"}}


def test_nothing_landed(spark, tmp_path):
    assert N.column_report(spark, IngestPaths.under(str(tmp_path))).count() == 0
