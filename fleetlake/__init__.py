"""fleetlake: truck GPS telematics on Apache Spark.

Raw landing files become a raw record table, then a validated, deduplicated and
enriched clean event table (silver) with a quarantine and per-batch quality
metrics, and finally a truck-day summary (gold) plus a set of reports over them.

Layout:
  functions/  column expressions (time parsing, geodesy, validity rules)
  operators/  DataFrame -> DataFrame building blocks (dedup, enrich, tracks, ...)
  sources/    readers and table operations (landing payloads, Parquet tables)
  plans/      composite batch jobs and reports
  streaming/  Structured Streaming jobs (ingest, refinement, windows, upserts)
"""

__version__ = "0.1.0"
