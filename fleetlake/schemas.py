"""Explicit schemas of every table the pipeline reads or writes."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(name, dtype, nullable=True):
    return StructField(name, dtype, nullable)


# One delivered raw file: its path, the time it landed and its whole text.
RAW_FILE = StructType([_s("source_file", StringType()), _s("landed_at", TimestampType()),
                       _s("payload", StringType())])

# A GPS reading as carried by a landing file.
PING_FIELDS = StructType([
    _s("truck_id", StringType()), _s("event_ts", StringType()), _s("lat", DoubleType()),
    _s("lon", DoubleType()), _s("speed_kmh", DoubleType()), _s("event_id", StringType()),
])

# The raw record table (one row per delivered record, nothing validated).
RAW_RECORD = StructType([
    _s("event_id", StringType()), _s("truck_id", StringType()), _s("event_ts", StringType()),
    _s("lat", DoubleType()), _s("lon", DoubleType()), _s("speed_kmh", DoubleType()),
    _s("source_file", StringType()), _s("landed_at", TimestampType()),
    _s("ingest_ts", TimestampType()),
])

# Delivered records as the refinement consumes them (the raw table without the clock).
DELIVERED = StructType([f for f in RAW_RECORD.fields if f.name != "ingest_ts"])

CORRUPT_FILE = StructType([
    _s("source_file", StringType()), _s("landed_at", TimestampType()), _s("reason", StringType()),
    _s("payload_chars", LongType()), _s("ingest_ts", TimestampType()),
])

DIMENSION_ATTRS = ["make", "model", "capacity_lbs", "home_depot", "region", "driver"]

TRUCK_DIMENSION = StructType([
    _s("truck_id", StringType(), False), _s("make", StringType()), _s("model", StringType()),
    _s("capacity_lbs", LongType()), _s("home_depot", StringType()), _s("region", StringType()),
    _s("driver", StringType()),
])

TRUCK_DIMENSION_V2 = StructType(TRUCK_DIMENSION.fields + [_s("vehicle_type", StringType())])

SILVER = StructType([
    _s("event_id", StringType()), _s("truck_id", StringType()), _s("event_ts", TimestampType()),
    _s("lat", DoubleType()), _s("lon", DoubleType()), _s("speed_kmh", DoubleType()),
    _s("source_file", StringType()), _s("landed_at", TimestampType()), _s("batch_no", LongType()),
    _s("make", StringType()), _s("model", StringType()), _s("capacity_lbs", LongType()),
    _s("home_depot", StringType()), _s("region", StringType()), _s("driver", StringType()),
])

QUARANTINE = StructType([
    _s("event_id", StringType()), _s("truck_id", StringType()), _s("event_ts", TimestampType()),
    _s("lat", DoubleType()), _s("lon", DoubleType()), _s("speed_kmh", DoubleType()),
    _s("source_file", StringType()), _s("landed_at", TimestampType()), _s("batch_no", LongType()),
    _s("rejection_reason", StringType()), _s("quarantine_ts", TimestampType()),
])

BATCH_METRICS = StructType([
    _s("batch_id", LongType()), _s("files", LongType()), _s("processed_count", LongType()),
    _s("invalid_coordinate_count", LongType()), _s("duplicate_count", LongType()),
    _s("duplicates_removed_count", LongType()), _s("already_seen_count", LongType()),
    _s("silver_inserted_count", LongType()), _s("processed_ts", TimestampType()),
])

GOLD_KEYS = ["truck_id", "event_date", "make", "model", "region", "home_depot", "driver"]

TRUCK_DAY = StructType([
    _s("truck_id", StringType()), _s("event_date", DateType()), _s("make", StringType()),
    _s("model", StringType()), _s("region", StringType()), _s("home_depot", StringType()),
    _s("driver", StringType()), _s("total_events", LongType()), _s("avg_speed_kmh", DoubleType()),
    _s("max_speed_kmh", DoubleType()), _s("min_speed_kmh", DoubleType()),
    _s("distance_km", DoubleType()), _s("active_hours", DoubleType()),
])

