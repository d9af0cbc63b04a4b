"""Expected-result SQL (DuckDB dialect) for the jobs over landed CSV rows.

Each constant states, over views named like the landed tables, what the job
of the same name in ``tripwright.plans.landed`` returns; tests run both and
compare. The statements are assembled from the shared fragments below so
that the cleaning and feature rules are written once.
"""

from __future__ import annotations

TRIP = ("id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude, "
        "dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration")

_DOUBLES = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
_OTHERS = ("id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "store_and_fwd_flag",
           "trip_duration")

COMPLETE_PREDICATE = " AND ".join(
    [f"{c} IS NOT NULL" for c in _OTHERS] + [f"({c} IS NOT NULL AND NOT isnan({c}))" for c in _DOUBLES])


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"({c} IS NULL)"


PICKUP_TS = (
    "CASE WHEN regexp_full_match(trim(pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(replace(trim(pickup_datetime), 'T', ' '), '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match(trim(pickup_datetime), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(trim(pickup_datetime), '%m/%d/%Y %H:%M') END")


def _valid(lat: str, lon: str) -> str:
    return (f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}) "
            f"AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)")


def hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2)")
    return (f"(CASE WHEN {_valid(lat1, lon1)} AND {_valid(lat2, lon2)} "
            f"THEN 2 * 6371.0088 * asin(sqrt(least(1.0, {a}))) END)")


DIST = hav("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


def _grid(lat: str, lon: str) -> str:
    min_lat, max_lat = 40.7831 - 0.15 / 2, 40.7831 + 0.15 / 2
    min_lon, max_lon = -73.9712 - 0.15 / 2, -73.9712 + 0.15 / 2
    sl, so = (max_lat - min_lat) / 7, (max_lon - min_lon) / 7
    i = f"floor(({lat} - {min_lat!r}) / {sl!r})"
    j = f"floor(({lon} - {min_lon!r}) / {so!r})"
    return (f"CAST(CASE WHEN {lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}) "
            f"AND {i} >= 0 AND {i} < 7 AND {j} >= 0 AND {j} < 7 THEN {i} * 7 + {j} ELSE -1 END AS BIGINT)")


def _near(lat: str, lon: str, plat: float, plon: float) -> str:
    return f"coalesce({hav(lat, lon, repr(plat), repr(plon))} <= 2.0, false)"


AIRPORTS = {
    "start_at_airport1": _near("pickup_latitude", "pickup_longitude", 40.6413, -73.7781),
    "end_at_airport1": _near("dropoff_latitude", "dropoff_longitude", 40.6413, -73.7781),
    "start_at_airport2": _near("pickup_latitude", "pickup_longitude", 40.6895, -74.1745),
    "end_at_airport2": _near("dropoff_latitude", "dropoff_longitude", 40.6895, -74.1745),
}
IS_AIRPORT = "(" + " OR ".join(AIRPORTS.values()) + ")"
HOUR = f"CAST(hour({PICKUP_TS}) AS INTEGER)"
JAM = f"({HOUR} BETWEEN 7 AND 9 OR {HOUR} BETWEEN 16 AND 19)"

CLEAN_CTE = f"""complete AS (SELECT {TRIP} FROM trip_landing WHERE {COMPLETE_PREDICATE}),
dq AS (SELECT quantile_cont(trip_duration, 0.01) AS lo, quantile_cont(trip_duration, 0.995) AS hi FROM complete),
clean AS (SELECT c.* FROM complete c, dq WHERE c.trip_duration BETWEEN dq.lo AND dq.hi
          AND c.passenger_count <= 6 AND c.trip_duration BETWEEN 60 AND 43200)"""

CAL_CTE = f"""{CLEAN_CTE},
cal AS (SELECT *, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
        CAST(month(ts) AS INTEGER) AS month, ln(1 + dist) AS log_haversine
        FROM (SELECT *, {PICKUP_TS} AS ts, {DIST} AS dist FROM clean) WHERE ts IS NOT NULL)"""

FEATURES_CTE = f"""{CAL_CTE},
feats AS (SELECT id, vendor_id - 1 AS vendor_id, ts AS pickup_datetime, dropoff_datetime, passenger_count,
  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
  CAST(CASE WHEN store_and_fwd_flag = 'N' THEN 0 ELSE 1 END AS INTEGER) AS store_and_fwd_flag,
  CASE WHEN trip_duration > -1 THEN ln(1 + trip_duration) END AS log_trip_duration,
  day_of_week, hour, month, log_haversine,
  (hour BETWEEN 7 AND 9 OR hour BETWEEN 16 AND 19) AS is_jamm, NOT (hour BETWEEN 7 AND 9 OR hour BETWEEN 16 AND 19) AS is_free,
  {AIRPORTS['start_at_airport1']} AS start_at_airport1, {AIRPORTS['end_at_airport1']} AS end_at_airport1,
  {AIRPORTS['start_at_airport2']} AS start_at_airport2, {AIRPORTS['end_at_airport2']} AS end_at_airport2,
  {IS_AIRPORT} AS is_airport,
  {_grid('pickup_latitude', 'pickup_longitude')} AS pickup_cell, {_grid('dropoff_latitude', 'dropoff_longitude')} AS dropoff_cell
  FROM cal),
lq AS (SELECT quantile_cont(log_haversine, 0.01) AS lo, quantile_cont(log_haversine, 0.995) AS hi FROM feats),
engineered AS (SELECT f.* FROM feats f, lq WHERE f.log_haversine BETWEEN lq.lo AND lq.hi)"""

DROP_INCOMPLETE = f"SELECT {TRIP} FROM trip_landing WHERE {COMPLETE_PREDICATE}"
TRIM_DURATION = f"""WITH complete AS (SELECT {TRIP} FROM trip_landing WHERE {COMPLETE_PREDICATE}),
dq AS (SELECT quantile_cont(trip_duration, 0.01) AS lo, quantile_cont(trip_duration, 0.995) AS hi FROM complete)
SELECT c.* FROM complete c, dq WHERE c.trip_duration BETWEEN dq.lo AND dq.hi"""
LIMIT_PASSENGERS = f"SELECT {TRIP} FROM trip_landing WHERE passenger_count <= 6"
BOUND_DURATION = f"SELECT {TRIP} FROM trip_landing WHERE trip_duration BETWEEN 60 AND 43200"
CLEAN_TRIPS = f"WITH {CLEAN_CTE} SELECT * FROM clean"
ENGINEER_FEATURES = f"WITH {FEATURES_CTE} SELECT * FROM engineered"
SPLIT_LABEL = (f"WITH {FEATURES_CTE} SELECT log_trip_duration AS label, * EXCLUDE (log_trip_duration) "
               "FROM engineered")
TRIM_DISTANCE = f"""WITH {FEATURES_CTE}
SELECT (SELECT count(*) FROM feats) AS rows_in, lq.lo, lq.hi, (SELECT count(*) FROM engineered) AS rows_out FROM lq"""

CLEANING_REPORT = f"""WITH {FEATURES_CTE},
complete_rows AS (SELECT * FROM complete c, dq WHERE c.trip_duration BETWEEN dq.lo AND dq.hi)
SELECT * FROM (VALUES
 (1, 'input', (SELECT count(*) FROM trip_landing), 11),
 (2, 'drop_incomplete', (SELECT count(*) FROM complete), 11),
 (3, 'trim_duration', (SELECT count(*) FROM complete_rows), 11),
 (4, 'limit_passengers', (SELECT count(*) FROM complete_rows WHERE passenger_count <= 6), 11),
 (5, 'bound_duration', (SELECT count(*) FROM clean), 11),
 (6, 'features', (SELECT count(*) FROM feats), 24),
 (7, 'trim_distance', (SELECT count(*) FROM engineered), 24)) AS t(stage_order, stage, rows, cols)"""

LOG_TARGET = ("SELECT file_name, line_no, CASE WHEN trip_duration > -1 THEN ln(1 + trip_duration) END "
              "AS log_trip_duration FROM trip_landing")
PARSE_TIMESTAMP = f"SELECT file_name, line_no, {PICKUP_TS} AS pickup_ts FROM trip_landing"
CALENDAR_FEATURES = (f"SELECT file_name, line_no, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, "
                     f"CAST(hour(ts) AS INTEGER) AS hour, CAST(month(ts) AS INTEGER) AS month "
                     f"FROM (SELECT *, {PICKUP_TS} AS ts FROM trip_landing)")
HAVERSINE_KM = f"SELECT file_name, line_no, {DIST} AS distance_km FROM trip_landing"
LOG_DISTANCE = f"SELECT file_name, line_no, ln(1 + {DIST}) AS log_haversine FROM trip_landing"
RUSH_HOUR_FLAGS = f"SELECT file_name, line_no, {JAM} AS is_jamm, NOT {JAM} AS is_free FROM trip_landing"
AIRPORT_FLAGS = ("SELECT file_name, line_no, " + ", ".join(f"{v} AS {k}" for k, v in AIRPORTS.items())
                 + f", {IS_AIRPORT} AS is_airport FROM trip_landing")
RECODE_VENDOR = "SELECT file_name, line_no, vendor_id - 1 AS vendor_code FROM trip_landing"
ENCODE_FLAG = ("SELECT file_name, line_no, CAST(CASE WHEN store_and_fwd_flag = 'N' THEN 0 ELSE 1 END AS INTEGER) "
               "AS flag_code FROM trip_landing")
GRID_CELLS = (f"SELECT file_name, line_no, {_grid('pickup_latitude', 'pickup_longitude')} AS pickup_cell, "
              f"{_grid('dropoff_latitude', 'dropoff_longitude')} AS dropoff_cell FROM trip_landing")

IMPUTE = "WITH m AS (SELECT " + ", ".join(
    f"quantile_cont(CASE WHEN NOT isnan({c}) THEN {c} END, 0.5) AS m_{c}" for c in _DOUBLES
) + " FROM trip_landing) SELECT file_name, line_no, " + ", ".join(
    f"CASE WHEN {_missing(c)} THEN m_{c} ELSE {c} END AS {c}" for c in _DOUBLES) + " FROM trip_landing, m"

_INCOMPLETE = " OR ".join(_missing(c) for c in _DOUBLES + _OTHERS)


def _bad_lat(c):
    return f"coalesce(NOT ({c} BETWEEN -90 AND 90) AND NOT isnan({c}), false)"


def _bad_lon(c):
    return f"coalesce(NOT ({c} BETWEEN -180 AND 180) AND NOT isnan({c}), false)"


VALIDATE_TRIPS = f"""SELECT file_name, line_no, id, reasons FROM (SELECT file_name, line_no, id, list_filter([
  CASE WHEN {_bad_lat('pickup_latitude')} OR {_bad_lat('dropoff_latitude')} OR {_bad_lon('pickup_longitude')}
       OR {_bad_lon('dropoff_longitude')} THEN 'coordinates' END,
  CASE WHEN coalesce(NOT (trip_duration BETWEEN 60 AND 43200), false) THEN 'duration' END,
  CASE WHEN {_INCOMPLETE} THEN 'incomplete' END,
  CASE WHEN coalesce(passenger_count > 6, false) THEN 'passengers' END,
  CASE WHEN pickup_datetime IS NOT NULL AND ({PICKUP_TS}) IS NULL THEN 'pickup_time' END], lambda x: x IS NOT NULL) AS reasons
  FROM trip_landing) WHERE len(reasons) > 0"""


def _per_column(template: str, columns) -> str:
    return " UNION ALL ".join(template.format(c=c, present=f"NOT {_missing(c)}") for c in columns)


ALL = _OTHERS[:1] + ("vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count") + _DOUBLES + (
    "store_and_fwd_flag", "trip_duration")

COMPLETENESS = _per_column(
    "SELECT '{c}' AS column_name, count(*) FILTER (WHERE {present}) AS non_null, "
    "count(*) FILTER (WHERE NOT ({present})) AS nulls, CASE WHEN count(*) = 0 THEN 0.0 ELSE "
    "floor(count(*) FILTER (WHERE {present}) / count(*) * 10000 + 0.5) / 10000 END AS value FROM trip_landing", ALL)

UNIQUENESS = _per_column(
    "SELECT '{c}' AS column_name, count(DISTINCT CASE WHEN {present} THEN {c} END) AS n_unique, "
    "count(*) - count(DISTINCT CASE WHEN {present} THEN {c} END) AS duplicates, CASE WHEN count(*) = 0 THEN 0.0 ELSE "
    "floor(count(DISTINCT CASE WHEN {present} THEN {c} END) / count(*) * 10000 + 0.5) / 10000 END AS value "
    "FROM trip_landing", ALL)

QUALITY_SUMMARY = ("SELECT column_name, nulls AS nans, c.value AS completeness, u.value AS uniqueness FROM ("
                   + COMPLETENESS + ") c JOIN (" + UNIQUENESS + ") u USING (column_name) ORDER BY column_name")

_NORMALIZED = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _DOUBLES else c for c in ALL)
DUPLICATE_ROWS = f"""WITH g AS (SELECT count(*) AS c FROM trip_landing GROUP BY {_NORMALIZED})
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS duplicate_rows,
CASE WHEN coalesce(sum(c), 0) = 0 THEN 0.0 ELSE sum(c - 1) / sum(c) END AS duplicate_rate FROM g"""

DATASET_SUMMARY = f"""WITH d AS ({DUPLICATE_ROWS}),
u AS ({UNIQUENESS}), n AS (SELECT count(*) AS n FROM trip_landing)
SELECT d.rows AS n_samples, 11 AS n_features, d.duplicate_rate,
CAST((SELECT count(*) FROM u, n WHERE n.n > 0 AND u.n_unique / n.n < 0.01) AS INTEGER) AS low_unique_cols FROM d"""

NUMERIC_STATS = _per_column(
    "SELECT '{c}' AS column_name, avg(v) AS mean, stddev_samp(v) AS stddev, quantile_cont(v, 0.05) AS p5, "
    "quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, "
    "quantile_cont(v, 0.95) AS p95 FROM (SELECT CAST({c} AS DOUBLE) AS v FROM trip_landing WHERE {present})",
    _DOUBLES + ("trip_duration",))

_CATS = ("id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "store_and_fwd_flag")
_NUMERIC_CATS = ("vendor_id", "passenger_count")


def _vc(c):
    key = f"CAST({c} AS BIGINT)" if c in _NUMERIC_CATS else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, {key} AS num_key, count(*) AS cnt "
            f"FROM trip_landing WHERE {c} IS NOT NULL GROUP BY {c}")


VALUE_COUNTS = " UNION ALL ".join(_vc(c) for c in _CATS)
_RANKED = (f"SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, num_key ASC NULLS LAST, "
           f"value COLLATE \"C\" ASC) AS rnk FROM ({VALUE_COUNTS})")
TOP_VALUES = (f"SELECT column_name, CAST(rnk AS INTEGER) AS rank, value, cnt AS count, "
              f"cnt / sum(cnt) OVER (PARTITION BY column_name) AS share FROM ({_RANKED}) r WHERE rnk <= 10")
TOP_VALUES = (f"WITH r AS ({_RANKED}), t AS (SELECT column_name, sum(cnt) AS present FROM r GROUP BY column_name) "
              f"SELECT column_name, CAST(rnk AS INTEGER) AS rank, value, cnt AS count, cnt / present AS share "
              f"FROM r JOIN t USING (column_name) WHERE rnk <= 10")
CATEGORICAL_STATS = (f"WITH r AS ({_RANKED}), n AS (SELECT count(*) AS n FROM trip_landing), "
                     f"names AS (SELECT unnest({list(_CATS)!r}) AS column_name) "
                     f"SELECT names.column_name, CAST(coalesce((SELECT count(*) FROM r WHERE r.column_name = names.column_name), 0) AS BIGINT) AS n_unique, "
                     f"t.value AS top_value, t.cnt / n.n AS top_freq FROM names CROSS JOIN n "
                     f"LEFT JOIN (SELECT * FROM r WHERE rnk = 1) t ON t.column_name = names.column_name")

TRIP_COUNTS = (f"WITH {CAL_CTE} SELECT hour, month, day_of_week, count(*) AS trip_count FROM cal "
               "GROUP BY hour, month, day_of_week")
HOURLY_PROFILE = (f"WITH {CAL_CTE}, tc AS (SELECT hour, month, day_of_week, count(*) AS trip_count FROM cal "
                  "GROUP BY ALL) SELECT hour, month, avg(trip_count) AS avg_trip_count, "
                  "CAST(count(*) AS INTEGER) AS n_weekdays FROM tc GROUP BY hour, month")
WEEKDAY_DURATION = (f"WITH {CAL_CTE} SELECT day_of_week, count(*) AS trips, avg(trip_duration) AS mean_duration_sec "
                    "FROM cal GROUP BY day_of_week")
HISTOGRAM = f"""WITH {CAL_CTE},
lv AS (SELECT 'trip_duration' AS column_name, CAST(trip_duration AS DOUBLE) AS v FROM cal
       UNION ALL SELECT 'log_haversine', log_haversine FROM cal WHERE log_haversine IS NOT NULL AND NOT isnan(log_haversine)),
r AS (SELECT column_name, min(v) AS mn, max(v) AS mx FROM lv GROUP BY column_name),
b AS (SELECT lv.column_name, CASE WHEN mx = mn THEN 1 ELSE least(CAST(floor((v - mn) / ((mx - mn) / 50.0)) AS INTEGER) + 1, 50) END AS bin
      FROM lv JOIN r USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS cnt FROM b GROUP BY ALL)
SELECT r.column_name, g.bin, CASE WHEN mx = mn THEN mn ELSE mn + (g.bin - 1) * ((mx - mn) / 50.0) END AS lo,
  CASE WHEN mx = mn THEN mn ELSE mn + g.bin * ((mx - mn) / 50.0) END AS hi, CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM r CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)) g
LEFT JOIN c ON c.column_name = r.column_name AND c.bin = g.bin"""

BOX_STATS = f"""WITH {CAL_CTE},
lv AS (SELECT 'passenger_count' AS value_column, 'vendor_id' AS group_column, CAST(vendor_id AS BIGINT) AS group_value,
              CAST(passenger_count AS DOUBLE) AS v FROM cal
       UNION ALL SELECT 'trip_duration', 'passenger_count', CAST(passenger_count AS BIGINT), CAST(trip_duration AS DOUBLE) FROM cal),
q AS (SELECT value_column, group_column, group_value, count(*) AS n, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM lv GROUP BY ALL),
w AS (SELECT q.value_column, q.group_value, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM lv JOIN q USING (value_column, group_value) GROUP BY ALL),
o AS (SELECT lv.value_column, lv.group_value, count(*) FILTER (WHERE v < whisker_low OR v > whisker_high) AS n_outliers
      FROM lv JOIN w USING (value_column, group_value) GROUP BY ALL)
SELECT q.value_column, q.group_column, q.group_value, q.n, q1, median, q3, q3 - q1 AS iqr, whisker_low, whisker_high,
       CAST(n_outliers AS BIGINT) AS n_outliers FROM q JOIN w USING (value_column, group_value) JOIN o USING (value_column, group_value)"""

RUSH_AIRPORT_SUMMARY = (f"WITH {FEATURES_CTE} SELECT hour, is_jamm, is_airport, count(*) AS trips, "
                        "avg(log_trip_duration) AS mean_log_duration FROM engineered GROUP BY ALL")
CELL_FLOW_MATRIX = (f"WITH {FEATURES_CTE} SELECT pickup_cell, dropoff_cell, count(*) AS trips, "
                    "avg(log_trip_duration) AS mean_log_duration, avg(log_haversine) AS mean_log_haversine "
                    "FROM engineered GROUP BY ALL")

READ_PARQUET = f"SELECT file_name, line_no, {TRIP} FROM trip_landing"
SLICE_ROWS = f"""WITH f AS (SELECT * FROM trip_landing WHERE file_name = 'landing/csv/trips_backfill_2024h1.csv'),
n AS (SELECT max(line_no) AS n FROM f),
b AS (SELECT least(greatest(CASE WHEN -1000 < 0 THEN -1000 + n ELSE -1000 END, 0), n) AS s, n AS e FROM n)
SELECT file_name, line_no, {TRIP} FROM f, b WHERE line_no - 1 >= b.s AND line_no - 1 < b.e"""

RESENT_TRIPS = f"""SELECT id, times_sent, files, durations, dropoffs, (durations > 1 OR dropoffs > 1) AS corrected FROM (
  SELECT trim(id) AS id, count(DISTINCT (file_name, line_no)) AS times_sent, count(DISTINCT file_name) AS files,
         count(DISTINCT trip_duration) AS durations, count(DISTINCT {PICKUP_TS.replace("pickup", "dropoff")}) AS dropoffs
  FROM trip_landing GROUP BY trim(id)) WHERE times_sent > 1"""
LATE_TRIPS = f"""WITH t AS (SELECT file_name, epoch({PICKUP_TS}) AS s FROM trip_landing),
m AS (SELECT file_name, quantile_cont(s, 0.5) AS med, quantile_cont(s, 0.99) AS last FROM t GROUP BY file_name),
l AS (SELECT t.file_name, s, s < med - (last - med) * 1.25 - 86400 AS late FROM t JOIN m USING (file_name))
SELECT file_name, count(*) AS rows, count(s) AS parsed_rows, count(*) FILTER (WHERE late) AS late_rows,
       CASE WHEN count(s) > 0 THEN (count(*) FILTER (WHERE late)) / count(s) END AS late_share
FROM l GROUP BY file_name"""

DENSITY_CURVE = f"""WITH {CAL_CTE},
lv AS (SELECT 'trip_duration' AS column_name, CAST(trip_duration AS DOUBLE) AS v FROM cal
       UNION ALL SELECT 'log_haversine', log_haversine FROM cal WHERE log_haversine IS NOT NULL AND NOT isnan(log_haversine)),
st AS (SELECT column_name, count(*) AS n, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx FROM lv GROUP BY column_name
       HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT st.*, sd * pow(CAST(n AS DOUBLE), -0.2) AS h, CAST(r.range AS INTEGER) AS j,
             mn + r.range * (mx - mn) / 199.0 AS x FROM st CROSS JOIN range(0, 200) r),
vc AS (SELECT column_name, v, count(*) AS c FROM lv GROUP BY ALL),
k AS (SELECT g.column_name, g.j, sum(vc.c * exp(-(((g.x - vc.v) / g.h) * ((g.x - vc.v) / g.h)) / 2)) AS s
      FROM g JOIN vc USING (column_name) GROUP BY ALL)
SELECT g.column_name, g.j, g.x, coalesce(k.s, 0) / (g.n * g.h * sqrt(2 * pi())) AS density,
       coalesce(k.s, 0) / (g.n * g.h * sqrt(2 * pi())) * g.n * (g.mx - g.mn) / 50.0 AS scaled_count
FROM g LEFT JOIN k USING (column_name, j)"""
