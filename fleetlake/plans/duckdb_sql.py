"""Expected-result SQL (DuckDB dialect) stating what the jobs compute.

Each ``*_SQL`` constant is a complete query over views named like the input
tables (``gps_pings``, ``truck_details``, ``truck_loads``). The test-suite runs
them in DuckDB and compares the results with the Spark jobs. Date and hour
logic goes through ``timezone('UTC', ...)`` so the results do not depend on the
DuckDB session time zone; timestamps are returned as instants (TIMESTAMPTZ).
"""

_ISO = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"

# Batch = whole landing hours since 2025-06-02T00:00:00Z (= 1748822400 s).
_REC = r"""
rec{s} AS (
  SELECT event_id, truck_id, event_ts AS event_ts_text,
    CASE WHEN regexp_full_match(event_ts, '{iso}')
      THEN try_cast(CASE WHEN regexp_matches(event_ts, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN event_ts
                         ELSE event_ts || '+00:00' END AS TIMESTAMPTZ) END AS event_ts,
    lat, lon, speed_kmh, source_file, landed_at,
    CAST(floor((epoch_us(landed_at) - 1748822400000000) / 3600000000) AS BIGINT) AS batch_no,
    coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS valid
  FROM gps_pings {where})"""

SURVIVOR_ORDER = ("event_ts ASC NULLS LAST, truck_id ASC NULLS LAST, lat ASC NULLS LAST, "
                  "lon ASC NULLS LAST, speed_kmh ASC NULLS LAST, landed_at, source_file")

_SILVER = f"""
ranked{{s}} AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, batch_no ORDER BY {SURVIVOR_ORDER}) AS rn_b,
            min(batch_no) OVER (PARTITION BY event_id) AS first_b,
            count(*) OVER (PARTITION BY event_id, batch_no) AS copies
  FROM rec{{s}} WHERE valid),
silver{{s}} AS (
  SELECT r.event_id, r.truck_id, r.event_ts, r.lat, r.lon, r.speed_kmh, r.source_file, r.landed_at,
         r.batch_no, d.make, d.model, d.capacity_lbs, d.home_depot, d.region, d.driver{{extra}}
  FROM ranked{{s}} r LEFT JOIN {{dim}} d ON r.truck_id = d.truck_id
  WHERE r.rn_b = 1 AND (r.event_id IS NULL OR r.batch_no = r.first_b))"""

TRACK_ORDER = ("event_ts ASC NULLS FIRST, event_id ASC NULLS FIRST, lat ASC NULLS FIRST, "
               "lon ASC NULLS FIRST, speed_kmh ASC NULLS FIRST, source_file ASC NULLS FIRST, "
               "landed_at ASC NULLS FIRST")


def _haversine(lat1, lon1, lat2, lon2):
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"2 * 6371.0 * asin(sqrt(least(greatest({a}, 0.0), 1.0)))"


_SEGMENTS = f"""
seq{{s}} AS (
  SELECT *, lag(lat) OVER w AS previous_lat, lag(lon) OVER w AS previous_lon,
         lag(event_ts) OVER w AS previous_event_ts
  FROM silver{{s}} WINDOW w AS (PARTITION BY truck_id ORDER BY {TRACK_ORDER})),
segments{{s}} AS (
  SELECT *, CASE WHEN previous_lat IS NULL THEN 0.0
    ELSE {_haversine('previous_lat', 'previous_lon', 'lat', 'lon')} END AS segment_km
  FROM seq{{s}})"""

# Half-up rounding of a two-decimal mean, exact in integers.
_MEAN_2DP = """CAST(CASE WHEN count(speed_kmh) = 0 THEN NULL ELSE
  sign(sum(CAST(round(speed_kmh * 100) AS BIGINT)))
  * ((2 * abs(sum(CAST(round(speed_kmh * 100) AS BIGINT))) + count(speed_kmh)) // (2 * count(speed_kmh)))
  / 100.0 END AS DOUBLE)"""

UTC_DATE = "CAST(timezone('UTC', {c}) AS DATE)"

_GOLD = f"""
gold{{s}} AS (
  SELECT truck_id, {UTC_DATE.format(c='event_ts')} AS event_date, make, model, region,
         home_depot, driver{{extra}}, count(*) AS total_events, {_MEAN_2DP} AS avg_speed_kmh,
         round(max(speed_kmh), 2) AS max_speed_kmh, round(min(speed_kmh), 2) AS min_speed_kmh,
         round(sum(segment_km), 2) AS distance_km,
         (floor(epoch(max(event_ts))) - floor(epoch(min(event_ts)))) / 3600.0 AS active_hours
  FROM segments{{s}} GROUP BY ALL)"""

# Dimension after applying the loads (insert-only, refused loads skipped).
_LOADED_DIM = """
load_stats AS (
  SELECT load_id, sum(n) AS row_count,
         coalesce(sum(n) FILTER (WHERE truck_id IS NULL), 0) AS null_key_count,
         count(*) FILTER (WHERE truck_id IS NOT NULL AND n > 1) AS repeated_key_count
  FROM (SELECT load_id, truck_id, count(*) AS n FROM truck_loads GROUP BY ALL) GROUP BY load_id),
accepted AS (SELECT load_id FROM load_stats WHERE null_key_count = 0 AND repeated_key_count = 0),
inserted AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.truck_id ORDER BY l.load_id) AS rn
    FROM truck_loads l JOIN accepted a USING (load_id)
    WHERE l.truck_id NOT IN (SELECT truck_id FROM truck_details)) WHERE rn = 1),
loaded_dim AS (
  SELECT truck_id, make, model, capacity_lbs, home_depot, region, driver,
         CAST(NULL AS VARCHAR) AS vehicle_type FROM truck_details
  UNION ALL
  SELECT truck_id, make, model, capacity_lbs, home_depot, region, driver, vehicle_type FROM inserted)"""


def chain(upto: str, s: str = "", where: str = "", dim: str = "truck_details",
          vehicle_type: bool = False) -> str:
    """CTE text from the parsed records up to ``upto`` (rec, silver, segments, gold)."""
    extra = ", d.vehicle_type" if vehicle_type else ""
    parts = [_REC.format(s=s, where=where, iso=_ISO)]
    if upto in ("silver", "segments", "gold"):
        parts.append(_SILVER.format(s=s, dim=dim, extra=extra))
    if upto in ("segments", "gold"):
        parts.append(_SEGMENTS.format(s=s))
    if upto == "gold":
        parts.append(_GOLD.format(s=s, extra=", vehicle_type" if vehicle_type else ""))
    return ",".join(parts)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


PING_COLS = "event_id, truck_id, event_ts_text AS event_ts, lat, lon, speed_kmh, source_file, landed_at"
CUTOFF = "WHERE landed_at < TIMESTAMPTZ '2025-06-16 00:00:00+00'"

REFINE_PINGS_TO_SILVER_SQL = _with(chain("silver")) + "SELECT * FROM silver"
RESUME_SILVER_AFTER_STOP_SQL = REFINE_PINGS_TO_SILVER_SQL

SUMMARIZE_TRUCK_DAYS_SQL = _with(chain("gold")) + "SELECT * FROM gold"
REFRESH_TRUCK_DAYS_INCREMENTAL_SQL = SUMMARIZE_TRUCK_DAYS_SQL
STREAM_TRUCK_DAY_UPSERT_SQL = SUMMARIZE_TRUCK_DAYS_SQL
EXPORT_TRUCK_DAYS_BY_DATE_SQL = SUMMARIZE_TRUCK_DAYS_SQL

PARSE_PING_TIMES_SQL = _with(chain("rec")) + \
    "SELECT event_id, truck_id, source_file, event_ts_text, event_ts FROM rec"

BATCH_DUPLICATE_KEYS_SQL = _with(chain("rec")) + """
SELECT batch_no, event_id, count(*) AS copies FROM rec
WHERE valid AND event_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

BATCH_DUPLICATE_ROWS_SQL = _with(chain("rec")) + f"""
SELECT {PING_COLS} FROM (
  SELECT *, count(*) OVER (PARTITION BY batch_no, event_id) AS n FROM rec
  WHERE valid AND event_id IS NOT NULL) WHERE n > 1"""

DEDUP_PINGS_BY_EVENT_ID_SQL = _with(chain("rec")) + f"""
SELECT {PING_COLS}, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at ASC NULLS LAST,
           event_ts ASC NULLS LAST, truck_id ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST,
           speed_kmh ASC NULLS LAST, source_file ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY event_id) AS copies
  FROM rec) WHERE rn = 1"""

CONFLICTING_EVENT_PAYLOADS_SQL = """
SELECT event_id, count(*) AS versions, sum(n) AS deliveries, min(f) AS first_landed_at,
       max(l) AS last_landed_at
FROM (SELECT event_id, truck_id, event_ts, lat, lon, speed_kmh, count(*) AS n, min(landed_at) AS f,
             max(landed_at) AS l
      FROM gps_pings WHERE event_id IS NOT NULL GROUP BY ALL)
GROUP BY event_id HAVING count(*) > 1"""

FILE_INGEST_AUDIT_SQL = _with(chain("rec")) + """
SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows,
       count(*) FILTER (WHERE NOT valid) AS invalid_rows,
       count(*) FILTER (WHERE event_id IS NULL) AS null_event_id_rows,
       count(*) FILTER (WHERE event_ts IS NULL) AS bad_time_rows,
       count(DISTINCT truck_id) AS distinct_trucks, min(event_ts) AS min_event_ts,
       max(event_ts) AS max_event_ts
FROM rec GROUP BY source_file"""

TRUCK_QUALITY_SCORECARD_SQL = _with(chain("rec")) + """
SELECT truck_id, count(*) AS delivered, count(*) FILTER (WHERE NOT valid) AS invalid_coordinates,
       count(*) FILTER (WHERE event_ts IS NULL) AS bad_times,
       count(*) FILTER (WHERE speed_kmh IS NULL) AS null_speeds,
       count(*) - count(DISTINCT event_id) - count(*) FILTER (WHERE event_id IS NULL) AS repeated,
       count(*) FILTER (WHERE NOT valid) / count(*) AS invalid_share
FROM rec GROUP BY truck_id"""

_DELAY = "(epoch_us(landed_at) - epoch_us(event_ts)) / 1e6"

ARRIVAL_DELAY_BY_FILE_SQL = _with(chain("rec")) + f"""
SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows, min({_DELAY}) AS min_delay_s,
       max({_DELAY}) AS max_delay_s, avg({_DELAY}) AS avg_delay_s
FROM rec WHERE event_ts IS NOT NULL GROUP BY source_file"""

UNKNOWN_TRUCK_PINGS_SQL = _with(chain("silver")) + """
SELECT s.truck_id, s.pings, s.first_event_ts, s.last_event_ts,
       CASE WHEN nm.n = 1 THEN nm.m END AS near_match
FROM (SELECT truck_id, count(*) AS pings, min(event_ts) AS first_event_ts,
             max(event_ts) AS last_event_ts FROM silver GROUP BY truck_id) s
LEFT JOIN (SELECT upper(trim(truck_id)) AS k, count(*) AS n, min(truck_id) AS m
           FROM truck_details GROUP BY 1) nm ON upper(trim(s.truck_id)) = nm.k
WHERE s.truck_id IS NULL OR s.truck_id NOT IN (SELECT truck_id FROM truck_details)"""

LATE_PING_REPORT_SQL = _with(chain("silver")) + f"""
SELECT truck_id, {UTC_DATE.format(c='event_ts')} AS event_date, count(*) AS rows,
       count(*) FILTER (WHERE {UTC_DATE.format(c='landed_at')} > {UTC_DATE.format(c='event_ts')}) AS late_rows,
       CAST(max(floor((epoch_us(landed_at) - epoch_us(event_ts)) / 1e6)) AS BIGINT) AS max_delay_seconds
FROM silver WHERE event_ts IS NOT NULL GROUP BY ALL HAVING late_rows > 0"""

PING_SEGMENT_DISTANCES_SQL = _with(chain("segments")) + """
SELECT event_id, truck_id, event_ts, lat, lon, previous_lat, previous_lon, previous_event_ts, segment_km
FROM segments"""

OUT_OF_ORDER_PINGS_SQL = _with(chain("silver")) + """,
base AS (SELECT * FROM silver WHERE event_ts IS NOT NULL AND truck_id IS NOT NULL),
per_batch AS (SELECT truck_id, batch_no, max(event_ts) AS m FROM base GROUP BY ALL),
prior AS (SELECT truck_id, batch_no, max(m) OVER (PARTITION BY truck_id ORDER BY batch_no
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM per_batch)
SELECT b.event_id, b.truck_id, b.event_ts, b.batch_no,
       CAST(floor((epoch_us(p.p) - epoch_us(b.event_ts)) / 1e6) AS BIGINT) AS behind_seconds
FROM base b JOIN prior p USING (truck_id, batch_no) WHERE b.event_ts < p.p"""

TIMESTAMP_TIES_SQL = _with(chain("silver")) + """
SELECT truck_id, event_ts, count(*) AS rows,
       list_sort(coalesce(list(event_id) FILTER (WHERE event_id IS NOT NULL), [])) AS event_ids
FROM silver WHERE event_ts IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

GPS_JUMPS_SQL = _with(chain("segments")) + """
SELECT event_id, truck_id, event_ts, previous_event_ts, segment_km, implied_kmh FROM (
  SELECT *, CASE WHEN event_ts <> previous_event_ts THEN
    segment_km / ((epoch_us(event_ts) - epoch_us(previous_event_ts)) / 1e6 / 3600.0) END AS implied_kmh
  FROM segments WHERE previous_event_ts IS NOT NULL AND event_ts IS NOT NULL)
WHERE implied_kmh > 250 OR (event_ts = previous_event_ts AND segment_km > 0.5)"""

_TIMED_TRACK = f"""
tt AS (SELECT *, lag(event_ts) OVER w AS prev_ts, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
       FROM silver WHERE event_ts IS NOT NULL AND truck_id IS NOT NULL
       WINDOW w AS (PARTITION BY truck_id ORDER BY {TRACK_ORDER}))"""

PING_GAPS_SQL = _with(chain("silver"), _TIMED_TRACK) + """
SELECT truck_id, prev_ts AS gap_start, event_ts AS gap_end,
       CAST(floor((epoch_us(event_ts) - epoch_us(prev_ts)) / 1e6) AS BIGINT) AS gap_seconds
FROM tt WHERE prev_ts IS NOT NULL AND epoch_us(event_ts) - epoch_us(prev_ts) > 3600000000"""


def _runs(start_cond: str) -> str:
    return f"""
flagged AS (SELECT *, CASE WHEN {start_cond} THEN 1 ELSE 0 END AS st,
                  CASE WHEN plat IS NULL THEN 0.0 ELSE {_haversine('plat', 'plon', 'lat', 'lon')} END AS seg
            FROM tt),
runs AS (SELECT *, sum(st) OVER (PARTITION BY truck_id ORDER BY {TRACK_ORDER}
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM flagged)"""


TRIP_SEGMENTATION_SQL = _with(chain("silver"), _TIMED_TRACK, _runs(
    "prev_ts IS NULL OR epoch_us(event_ts) - epoch_us(prev_ts) > 1800000000")) + """
SELECT truck_id, min(event_ts) AS trip_start, max(event_ts) AS trip_end, count(*) AS pings,
       sum(CASE WHEN st = 1 THEN 0.0 ELSE seg END) AS distance_km, max(speed_kmh) AS max_speed_kmh
FROM runs GROUP BY truck_id, run"""

STREAM_SESSION_TRIPS_SQL = _with(chain("silver"), _TIMED_TRACK, _runs(
    "prev_ts IS NULL OR epoch_us(event_ts) - epoch_us(prev_ts) >= 1800000000")) + """
SELECT truck_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS pings, max(speed_kmh) AS max_speed_kmh
FROM runs GROUP BY truck_id, run"""

STOP_DETECTION_SQL = _with(chain("silver"), _TIMED_TRACK) + f""",
mv AS (SELECT *, sum(CASE WHEN speed_kmh IS NULL OR speed_kmh <> 0 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY truck_id ORDER BY {TRACK_ORDER}
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM tt)
SELECT truck_id, min(event_ts) AS stop_start, max(event_ts) AS stop_end, count(*) AS pings,
       arg_min(lat, row_number_key) AS lat, arg_min(lon, row_number_key) AS lon
FROM (SELECT *, row_number() OVER (PARTITION BY truck_id, run ORDER BY {TRACK_ORDER}) AS row_number_key
      FROM mv WHERE speed_kmh = 0)
GROUP BY truck_id, run HAVING epoch_us(max(event_ts)) - epoch_us(min(event_ts)) >= 600000000"""

SPEEDING_BY_TRUCK_DAY_SQL = _with(chain("silver")) + f"""
SELECT truck_id, {UTC_DATE.format(c='event_ts')} AS event_date,
       count(*) FILTER (WHERE speed_kmh > 100) AS speeding_pings, count(*) AS pings,
       max(speed_kmh) AS max_speed_kmh
FROM silver WHERE event_ts IS NOT NULL GROUP BY ALL HAVING speeding_pings > 0"""

_UTC_HOUR = "timezone('UTC', date_trunc('hour', timezone('UTC', {c})))"

GRID_CELL_HOURLY_DENSITY_SQL = _with(chain("silver")) + f"""
SELECT CAST(floor(lat * 10) AS BIGINT) AS cell_lat, CAST(floor(lon * 10) AS BIGINT) AS cell_lon,
       {_UTC_HOUR.format(c='event_ts')} AS hour, count(*) AS pings, count(DISTINCT truck_id) AS trucks,
       avg(speed_kmh) AS avg_speed_kmh
FROM silver WHERE event_ts IS NOT NULL GROUP BY ALL"""

LATEST_TRUCK_POSITION_SQL = _with(chain("silver")) + """
SELECT truck_id, event_id, event_ts, lat, lon, speed_kmh FROM (
  SELECT *, row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC, event_id DESC NULLS LAST,
           lat DESC, lon DESC, speed_kmh DESC NULLS LAST) AS rn
  FROM silver WHERE event_ts IS NOT NULL AND truck_id IS NOT NULL) WHERE rn = 1"""
STREAM_LATEST_POSITION_UPSERT_SQL = LATEST_TRUCK_POSITION_SQL

FIRST_LAST_POSITION_PER_TRUCK_DAY_SQL = _with(chain("silver")) + f"""
SELECT truck_id, event_date,
       arg_min(event_ts, k) AS first_event_ts, arg_min(lat, k) AS first_lat, arg_min(lon, k) AS first_lon,
       arg_max(event_ts, k) AS last_event_ts, arg_max(lat, k) AS last_lat, arg_max(lon, k) AS last_lon
FROM (SELECT *, {UTC_DATE.format(c='event_ts')} AS event_date,
             row_number() OVER (PARTITION BY truck_id, {UTC_DATE.format(c='event_ts')}
                                ORDER BY event_ts, event_id NULLS FIRST, lat, lon) AS k
      FROM silver WHERE event_ts IS NOT NULL)
GROUP BY truck_id, event_date"""

TRUCK_POSITION_AS_OF_SQL = _with(chain("silver")) + f"""
SELECT truck_id, as_of, event_id, event_ts, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY truck_id, as_of ORDER BY event_ts DESC,
           event_id DESC NULLS LAST, lat DESC, lon DESC) AS rn
  FROM (SELECT *, CASE WHEN event_ts = {_UTC_HOUR.format(c='event_ts')} THEN event_ts
                       ELSE {_UTC_HOUR.format(c='event_ts')} + INTERVAL 1 HOUR END AS as_of
        FROM silver WHERE event_ts IS NOT NULL AND truck_id IS NOT NULL)) WHERE rn = 1"""

SUSPECT_COORDINATE_PINGS_SQL = _with(chain("silver")) + """
SELECT event_id, truck_id, event_ts, lat, lon,
       CASE WHEN lat = 0 AND lon = 0 THEN 'ZERO_POINT' ELSE 'ON_BOUND' END AS reason
FROM silver WHERE (lat = 0 AND lon = 0) OR abs(lat) = 90 OR abs(lon) = 180"""

IMPLAUSIBLE_SPEED_PINGS_SQL = _with(chain("silver")) + """
SELECT event_id, truck_id, event_ts, speed_kmh,
       CASE WHEN speed_kmh < 0 THEN 'NEGATIVE' ELSE 'TOO_HIGH' END AS reason
FROM silver WHERE speed_kmh < 0 OR speed_kmh > 200"""

QUARANTINE_REASON_DAILY_SQL = _with(chain("rec")) + f"""
SELECT {UTC_DATE.format(c='event_ts')} AS event_date,
       CASE WHEN lat IS NULL OR lat NOT BETWEEN -90 AND 90 THEN 'INVALID_LATITUDE'
            ELSE 'INVALID_LONGITUDE' END AS rejection_reason,
       count(*) AS rows, count(DISTINCT truck_id) AS trucks
FROM rec WHERE NOT valid GROUP BY ALL"""

DIMENSION_COVERAGE_SQL = _with(chain("silver")) + f"""
SELECT d.truck_id, count(s.truck_id) AS pings, min(s.event_ts) AS first_event_ts,
       max(s.event_ts) AS last_event_ts, count(DISTINCT {UTC_DATE.format(c='s.event_ts')}) AS active_days
FROM truck_details d LEFT JOIN silver s ON s.truck_id = d.truck_id GROUP BY d.truck_id"""

DIMENSION_ATTRIBUTE_VARIANTS_SQL = """
SELECT column_name, lower(trim(value)) AS normalized_value, list_sort(list(DISTINCT value)) AS variants,
       count(*) AS trucks
FROM (UNPIVOT (SELECT make, model, home_depot, region, driver FROM truck_details)
      ON make, model, home_depot, region, driver INTO NAME column_name VALUE value)
WHERE value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT value) >= 2"""

HOURLY_FLEET_ACTIVITY_PROFILE_SQL = _with(chain("silver")) + """
SELECT CAST(isodow(timezone('UTC', event_ts)) AS INTEGER) AS day_of_week,
       CAST(hour(timezone('UTC', event_ts)) AS INTEGER) AS hour_of_day,
       count(*) AS pings, count(DISTINCT truck_id) AS trucks, avg(speed_kmh) AS avg_speed_kmh
FROM silver WHERE event_ts IS NOT NULL GROUP BY ALL"""

TRUCK_LIFETIME_SUMMARY_SQL = _with(chain("segments")) + f"""
SELECT truck_id, count(*) AS pings, count(DISTINCT {UTC_DATE.format(c='event_ts')}) AS active_days,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       round(sum(segment_km), 2) AS distance_km, max(speed_kmh) AS max_speed_kmh
FROM segments GROUP BY truck_id"""

WEEKLY_TRUCK_SUMMARY_SQL = _with(chain("segments")) + f"""
SELECT truck_id, CAST(date_trunc('week', {UTC_DATE.format(c='event_ts')}) AS DATE) AS week_start,
       count(*) AS events, count(DISTINCT {UTC_DATE.format(c='event_ts')}) AS active_days,
       round(sum(segment_km), 2) AS distance_km
FROM segments WHERE event_ts IS NOT NULL GROUP BY ALL"""

_GOLD_Q = _with(chain("gold"))

FLEET_DAILY_TOTALS_SQL = _GOLD_Q + """
SELECT event_date, count(DISTINCT truck_id) AS trucks, count(*) AS truck_days,
       sum(total_events) AS events, sum(distance_km) AS distance_km, sum(active_hours) AS active_hours
FROM gold WHERE event_date IS NOT NULL GROUP BY event_date"""

REGION_DEPOT_ROLLUP_SQL = _GOLD_Q + """
SELECT CASE grouping(region, home_depot) WHEN 0 THEN 'depot' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       region, home_depot, event_date, count(*) AS truck_days, sum(total_events) AS events,
       sum(distance_km) AS distance_km
FROM gold WHERE event_date IS NOT NULL
GROUP BY GROUPING SETS ((event_date, region, home_depot), (event_date, region), (event_date))"""

DRIVER_DAILY_SUMMARY_SQL = _GOLD_Q + """
SELECT driver, event_date, count(DISTINCT truck_id) AS trucks, sum(total_events) AS events,
       sum(distance_km) AS distance_km, sum(active_hours) AS active_hours
FROM gold WHERE driver IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL"""

DEPOT_DAILY_ACTIVITY_SQL = _GOLD_Q + """
SELECT home_depot, event_date, count(DISTINCT truck_id) AS trucks, sum(total_events) AS events,
       sum(distance_km) AS distance_km, max(max_speed_kmh) AS max_speed_kmh
FROM gold WHERE event_date IS NOT NULL GROUP BY ALL"""

_TRUCK_DAY_KM = """
td AS (SELECT region, event_date, truck_id, sum(distance_km) AS distance_km
       FROM gold WHERE truck_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL)"""

TOP_TRUCKS_BY_DAILY_DISTANCE_SQL = _with(chain("gold")) + """,
d AS (SELECT event_date, truck_id, sum(distance_km) AS distance_km
      FROM gold WHERE truck_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL)
SELECT event_date, truck_id, distance_km, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY event_date ORDER BY distance_km DESC) AS rank FROM d)
WHERE rank <= 10"""

TRUCK_DISTANCE_RANK_IN_REGION_SQL = _with(chain("gold"), _TRUCK_DAY_KM) + """
SELECT region, event_date, truck_id, distance_km,
       CAST(rank() OVER (PARTITION BY region, event_date ORDER BY distance_km DESC) AS INTEGER) AS rank,
       CASE WHEN sum(distance_km) OVER (PARTITION BY region, event_date) <> 0
            THEN distance_km / sum(distance_km) OVER (PARTITION BY region, event_date) END AS share
FROM td"""

CUMULATIVE_TRUCK_DISTANCE_SQL = _with(chain("gold")) + """,
d AS (SELECT truck_id, event_date, sum(distance_km) AS day_km
      FROM gold WHERE truck_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL)
SELECT truck_id, event_date, day_km,
       sum(day_km) OVER (PARTITION BY truck_id ORDER BY event_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_km
FROM d"""

MAKE_MODEL_UTILIZATION_SQL = _GOLD_Q + """
SELECT make, model, count(DISTINCT truck_id) AS trucks, count(*) AS truck_days,
       avg(distance_km) AS avg_distance_km, avg(active_hours) AS avg_active_hours
FROM gold WHERE event_date IS NOT NULL GROUP BY ALL"""

TRUCK_DAY_QUALITY_SUMMARY_SQL = _with(chain("gold")) + f""",
g AS (SELECT truck_id, event_date, sum(total_events) AS e, sum(distance_km) AS km FROM gold GROUP BY ALL),
q AS (SELECT truck_id, {UTC_DATE.format(c='event_ts')} AS event_date, count(*) AS n
      FROM rec WHERE NOT valid GROUP BY ALL)
SELECT coalesce(g.truck_id, q.truck_id) AS truck_id,
       CASE WHEN g.e IS NOT NULL THEN g.event_date ELSE q.event_date END AS event_date,
       coalesce(g.e, 0) AS events, coalesce(g.km, 0.0) AS distance_km, coalesce(q.n, 0) AS quarantined
FROM g FULL JOIN q ON g.truck_id IS NOT DISTINCT FROM q.truck_id
                  AND g.event_date IS NOT DISTINCT FROM q.event_date"""

_KEYS = ["truck_id", "event_date", "make", "model", "region", "home_depot", "driver"]
_VALS = ["total_events", "avg_speed_kmh", "max_speed_kmh", "min_speed_kmh", "distance_km", "active_hours"]

TRUCK_DAY_CHANGES_AFTER_LATE_DATA_SQL = (
    _with(chain("gold", s="_old", where=CUTOFF), chain("gold")) + "SELECT "
    + ", ".join(f"CASE WHEN n.total_events IS NOT NULL THEN n.{k} ELSE o.{k} END AS {k}" for k in _KEYS)
    + """, CASE WHEN o.total_events IS NULL THEN 'ADDED' WHEN n.total_events IS NULL THEN 'REMOVED'
           ELSE 'CHANGED' END AS change,
       o.total_events AS old_total_events, n.total_events AS new_total_events,
       o.distance_km AS old_distance_km, n.distance_km AS new_distance_km
FROM gold n FULL JOIN gold_old o ON """
    + " AND ".join(f"n.{k} IS NOT DISTINCT FROM o.{k}" for k in _KEYS)
    + "\nWHERE o.total_events IS NULL OR n.total_events IS NULL OR "
    + " OR ".join(f"n.{v} IS DISTINCT FROM o.{v}" for v in _VALS))

# Per-batch counts, aggregated separately over all rows and over valid rows.
_BATCH_COUNTS = """
all_b AS (SELECT batch_no, count(DISTINCT source_file) AS files, count(*) AS processed,
                 count(*) FILTER (WHERE NOT valid) AS invalid FROM rec GROUP BY batch_no),
val_b AS (SELECT batch_no, count(*) AS valid_rows,
                 count(*) FILTER (WHERE event_id IS NOT NULL AND copies > 1) AS duplicate_count,
                 count(*) FILTER (WHERE rn_b = 1) AS kept,
                 count(*) FILTER (WHERE rn_b = 1 AND (event_id IS NULL OR batch_no = first_b)) AS inserted
          FROM ranked GROUP BY batch_no),
metrics AS (
  SELECT a.batch_no AS batch_id, a.files, a.processed AS processed_count,
         a.invalid AS invalid_coordinate_count, coalesce(v.duplicate_count, 0) AS duplicate_count,
         coalesce(v.valid_rows, 0) - coalesce(v.kept, 0) AS duplicates_removed_count,
         coalesce(v.kept, 0) - coalesce(v.inserted, 0) AS already_seen_count,
         coalesce(v.inserted, 0) AS silver_inserted_count
  FROM all_b a LEFT JOIN val_b v USING (batch_no))"""

DAILY_QUALITY_TREND_SQL = _with(chain("silver"), _BATCH_COUNTS) + """
SELECT CAST(to_timestamp(1748822400 + batch_id * 3600) AT TIME ZONE 'UTC' AS DATE) AS landed_date,
       sum(files) AS files, sum(processed_count) AS processed, sum(invalid_coordinate_count) AS invalid,
       sum(duplicates_removed_count) AS removed, sum(already_seen_count) AS already_seen,
       sum(silver_inserted_count) AS inserted
FROM metrics GROUP BY 1"""

STREAM_QUALITY_ALERTS_SQL = _with(chain("silver"), _BATCH_COUNTS) + """
SELECT batch_id, files, processed_count, invalid_coordinate_count,
       invalid_coordinate_count / processed_count AS invalid_share
FROM metrics WHERE processed_count >= 20 AND invalid_coordinate_count / processed_count > 0.05"""

REDELIVERED_EVENTS_SQL = _with(chain("silver")) + """
SELECT k.batch_no, k.event_id, k.source_file, s.source_file AS first_source_file,
       (k.truck_id IS NOT DISTINCT FROM s.truck_id AND k.event_ts IS NOT DISTINCT FROM s.event_ts
        AND k.lat IS NOT DISTINCT FROM s.lat AND k.lon IS NOT DISTINCT FROM s.lon
        AND k.speed_kmh IS NOT DISTINCT FROM s.speed_kmh) AS same_payload
FROM ranked k JOIN silver s ON k.event_id = s.event_id
WHERE k.rn_b = 1 AND k.event_id IS NOT NULL AND k.batch_no > k.first_b"""

STREAM_HOURLY_PING_COUNTS_SQL = _with(chain("silver")) + f""",
ev AS (SELECT * FROM silver WHERE event_ts IS NOT NULL AND truck_id IS NOT NULL),
pb AS (SELECT batch_no, max(event_ts) AS m FROM ev GROUP BY batch_no),
wm AS (SELECT batch_no, max(m) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - INTERVAL 2 HOUR AS wm FROM pb),
kept AS (SELECT ev.*, {_UTC_HOUR.format(c='event_ts')} AS ws FROM ev JOIN wm USING (batch_no)
         WHERE wm.wm IS NULL OR {_UTC_HOUR.format(c='event_ts')} + INTERVAL 1 HOUR > wm.wm)
SELECT truck_id, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS pings,
       avg(speed_kmh) AS avg_speed_kmh
FROM kept GROUP BY truck_id, ws"""

STREAM_SLIDING_SPEED_AVG_SQL = _with(chain("silver")) + """,
ev AS (SELECT *, epoch_us(event_ts) // 300000000 * 300000000 AS slot
       FROM silver WHERE event_ts IS NOT NULL AND truck_id IS NOT NULL),
w AS (SELECT ev.*, make_timestamptz(slot - k * 300000000) AS ws FROM ev, unnest([0, 1, 2]) AS t(k))
SELECT truck_id, ws AS window_start, ws + INTERVAL 15 MINUTE AS window_end, count(*) AS pings,
       avg(speed_kmh) AS avg_speed_kmh, max(speed_kmh) AS max_speed_kmh
FROM w GROUP BY truck_id, ws"""

STREAM_UNKNOWN_TRUCK_FIRST_SEEN_SQL = _with(chain("silver")) + """
SELECT truck_id, min(batch_no) AS first_batch_no, arg_min(n, batch_no) AS rows_in_first_batch
FROM (SELECT truck_id, batch_no, count(*) AS n FROM silver
      WHERE truck_id IS NOT NULL AND truck_id NOT IN (SELECT truck_id FROM truck_details) GROUP BY ALL)
GROUP BY truck_id"""

VALIDATE_TRUCK_LOADS_SQL = _with(_LOADED_DIM) + """
SELECT s.load_id, s.row_count, s.null_key_count, s.repeated_key_count,
       s.null_key_count = 0 AND s.repeated_key_count = 0 AS accepted,
       (SELECT count(*) FROM inserted i WHERE i.load_id = s.load_id) AS new_truck_count
FROM load_stats s"""

LOAD_TRUCK_DIMENSION_SQL = _with(_LOADED_DIM) + "SELECT * FROM loaded_dim"

ADD_VEHICLE_TYPE_COLUMN_SQL = """
SELECT truck_id, make, model, capacity_lbs, home_depot, region, driver,
       CAST(NULL AS VARCHAR) AS vehicle_type FROM truck_details"""

REFINE_PINGS_WITH_LOADED_DIMENSION_SQL = (
    _with(_LOADED_DIM, chain("silver", dim="loaded_dim", vehicle_type=True)) + "SELECT * FROM silver")

DAILY_DISTANCE_BY_VEHICLE_TYPE_SQL = (
    _with(_LOADED_DIM, chain("gold", dim="loaded_dim", vehicle_type=True)) + """
SELECT vehicle_type, event_date, count(DISTINCT truck_id) AS trucks, sum(total_events) AS events,
       sum(distance_km) AS distance_km
FROM gold WHERE event_date IS NOT NULL GROUP BY ALL""")

DRIVER_SPEEDING_DAILY_SQL = _with(chain("silver")) + f"""
SELECT driver, {UTC_DATE.format(c='event_ts')} AS event_date, count(*) AS pings,
       count(*) FILTER (WHERE speed_kmh > 100) AS speeding_pings,
       count(*) FILTER (WHERE speed_kmh > 100) / count(*) AS speeding_share, max(speed_kmh) AS max_speed_kmh
FROM silver WHERE event_ts IS NOT NULL AND driver IS NOT NULL GROUP BY ALL"""

TRUCK_IDLE_SHARE_DAILY_SQL = _with(chain("silver")) + f"""
SELECT truck_id, {UTC_DATE.format(c='event_ts')} AS event_date, count(*) AS pings,
       count(*) FILTER (WHERE speed_kmh = 0) AS idle_pings,
       CASE WHEN count(speed_kmh) > 0 THEN count(*) FILTER (WHERE speed_kmh = 0) / count(speed_kmh) END AS idle_share
FROM silver WHERE event_ts IS NOT NULL GROUP BY ALL"""
