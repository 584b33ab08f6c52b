"""Plain SQL statements of what the main jobs return, for DuckDB over the raw
tables registered as views under their own names.

They are written in the literal form of each rule, not in the form the Spark
jobs use: the weather history replays staging after every delivery time, the
band join compares every trip with every observation, and misses are found
with NOT EXISTS. Comparing the two forms checks the rewrites. Parameters are
those of the jobs: first-run watermark 2016-07-01 00:00:02 and a 1461-day
window.
"""

STAGED_TRIPS = """
SELECT bikeid AS bike_id, starttime AS start_time, stoptime AS stop_time, tripduration AS trip_duration,
       start_station_id, start_station_name, start_station_latitude, start_station_longitude,
       'POINT(' || CAST(start_station_longitude AS VARCHAR) || ' ' || CAST(start_station_latitude AS VARCHAR) || ')'
           AS start_location,
       CASE WHEN start_station_longitude IS NOT NULL AND start_station_latitude IS NOT NULL
            THEN {'lon': start_station_longitude, 'lat': start_station_latitude} END AS start_location_geography,
       end_station_id, end_station_name, end_station_latitude, end_station_longitude,
       'POINT(' || CAST(end_station_longitude AS VARCHAR) || ' ' || CAST(end_station_latitude AS VARCHAR) || ')'
           AS end_location,
       CASE WHEN end_station_longitude IS NOT NULL AND end_station_latitude IS NOT NULL
            THEN {'lon': end_station_longitude, 'lat': end_station_latitude} END AS end_location_geography,
       usertype AS user_type, birth_year, gender,
       metadata_filename, metadata_file_row_number, metadata_file_last_modified,
       strftime(starttime, '%Y%m') AS start_time_year_month
FROM bike_trips
WHERE start_station_latitude > 0
  AND starttime BETWEEN TIMESTAMP '2016-07-01 00:00:02'
                    AND TIMESTAMP '2016-07-01 00:00:02' + INTERVAL 1461 DAY
"""

WEATHER_READINGS = """
SELECT make_timestamp(CAST(round(CAST(data->>'$.time' AS DOUBLE) * 1000000) AS BIGINT)) AS time_readable,
       data->>'$.city.name' AS city_name,
       data->>'$.city.country' AS country,
       CAST(round(CAST(data->>'$.city.id' AS DOUBLE)) AS BIGINT) AS city_id,
       data->>'$.city.findname' AS city_findname,
       CAST(data->>'$.city.coord.lat' AS DOUBLE) AS city_latitude,
       CAST(data->>'$.city.coord.lon' AS DOUBLE) AS city_longitude,
       data->>'$.weather[0].description' AS weather_description,
       data->>'$.weather[0].main' AS weather_main,
       CAST(data->>'$.main.temp' AS DOUBLE) AS temperature,
       CAST(round(CAST(data->>'$.main.humidity' AS DOUBLE)) AS BIGINT) AS humidity,
       CAST(data->>'$.main.pressure' AS DOUBLE) AS pressure,
       CAST(data->>'$.wind.speed' AS DOUBLE) AS wind_speed,
       CAST(data->>'$.wind.deg' AS DOUBLE) AS wind_deg,
       metadata_filename, metadata_file_row_number, metadata_file_last_modified
FROM weather_docs
WHERE data->>'$.time' IS NOT NULL
"""

_POINT = """'POINT(' || CAST(city_longitude AS VARCHAR) || ' ' || CAST(city_latitude AS VARCHAR) || ')'"""
_GEO = """CASE WHEN city_longitude IS NOT NULL AND city_latitude IS NOT NULL
            THEN {'lon': city_longitude, 'lat': city_latitude} END"""

_STAGED_WEATHER_COLUMNS = f"""time_readable, city_name, country, city_id, city_findname, city_latitude,
       city_longitude, weather_description, weather_main, temperature, humidity, pressure,
       wind_speed, wind_deg, {_POINT} AS city_location, {_GEO} AS city_location_geography,
       metadata_filename, metadata_file_row_number, metadata_file_last_modified"""

STAGED_WEATHER = f"""
WITH r AS ({WEATHER_READINGS})
SELECT {_STAGED_WEATHER_COLUMNS}
FROM r
QUALIFY row_number() OVER (PARTITION BY time_readable
                           ORDER BY metadata_file_row_number DESC, metadata_filename ASC,
                                    metadata_file_last_modified DESC) = 1
"""

# Replay: staging after each delivery time t; a new version whenever the
# winning document of a time changes.
WEATHER_HISTORY = f"""
WITH r AS ({WEATHER_READINGS}),
deliveries AS (SELECT DISTINCT metadata_file_last_modified AS t FROM weather_docs),
staged_at AS (
  SELECT d.t, r.*
  FROM deliveries d JOIN r ON r.metadata_file_last_modified <= d.t
  QUALIFY row_number() OVER (PARTITION BY d.t, r.time_readable
                             ORDER BY r.metadata_file_row_number DESC, r.metadata_filename ASC,
                                      r.metadata_file_last_modified DESC) = 1
),
winners AS (
  SELECT DISTINCT time_readable, city_name, country, city_id, city_findname, city_latitude, city_longitude,
         weather_description, weather_main, temperature, humidity, pressure, wind_speed, wind_deg,
         metadata_filename, metadata_file_row_number, metadata_file_last_modified
  FROM staged_at
)
SELECT {_STAGED_WEATHER_COLUMNS},
       md5(strftime(time_readable, '%Y-%m-%d %H:%M:%S.%f') || '-'
           || strftime(metadata_file_last_modified, '%Y-%m-%d %H:%M:%S.%f')) AS version_id,
       metadata_file_last_modified AS updated_at,
       metadata_file_last_modified AS valid_from,
       coalesce(lead(metadata_file_last_modified) OVER (PARTITION BY time_readable
                                                        ORDER BY metadata_file_last_modified),
                TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM winners
"""

_ATTRS = ("country, city_name, weather_main, weather_detail, temperature_celsius, humidity, wind_speed, "
          "city_latitude, city_longitude, city_location, temperature_kelvin, pressure, wind_deg, city_id, "
          "city_findname")
_ATTR_ORDER = ", ".join(f"{a.strip()} ASC NULLS LAST" for a in _ATTRS.split(","))

CONFORMED_WEATHER = f"""
WITH h AS ({WEATHER_HISTORY})
SELECT time_readable, country, city_name, weather_main,
       upper(substring(weather_description, 1, 1)) || substring(weather_description, 2) AS weather_detail,
       temperature - 273.15 AS temperature_celsius,
       humidity, wind_speed, city_latitude, city_longitude, city_location,
       temperature AS temperature_kelvin, pressure, wind_deg, city_id, city_findname,
       city_location_geography, updated_at
FROM h
"""

DIM_WEATHER = f"""
WITH c AS ({CONFORMED_WEATHER}),
ordered AS (
  SELECT *,
         row_number() OVER (PARTITION BY time_readable ORDER BY updated_at, {_ATTR_ORDER}) AS r1,
         row_number() OVER (PARTITION BY time_readable, {_ATTRS} ORDER BY updated_at, {_ATTR_ORDER}) AS r2
  FROM c
),
kept AS (
  SELECT * FROM ordered
  QUALIFY row_number() OVER (PARTITION BY time_readable, r1 - r2 ORDER BY updated_at, {_ATTR_ORDER}) = 1
),
bounded AS (
  SELECT *,
         CASE WHEN r1 = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE updated_at END AS scd_valid_from,
         coalesce(lead(updated_at) OVER (PARTITION BY time_readable ORDER BY updated_at, {_ATTR_ORDER}),
                  TIMESTAMP '9999-12-31 00:00:00') AS scd_valid_to
  FROM kept
)
SELECT md5(strftime(time_readable, '%Y-%m-%d %H:%M:%S.%f') || '-'
           || strftime(scd_valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS scd_dim_weather_id,
       time_readable, {_ATTRS}, scd_valid_from, scd_valid_to,
       CASE WHEN scd_valid_to = TIMESTAMP '9999-12-31 00:00:00' THEN 'Y' ELSE 'N' END AS scd_current_flag
FROM bounded
"""

DIM_DATE = """
SELECT strftime(d, '%Y%m%d') AS dim_date_id, CAST(d AS DATE) AS date, CAST(month(d) AS INTEGER) AS month,
       CAST(year(d) AS INTEGER) AS year, strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter
FROM range(DATE '2016-01-01', DATE '2020-01-01', INTERVAL 1 DAY) t(d)
"""

TRIP_FEATURES = f"""
WITH s AS ({STAGED_TRIPS}),
h AS (SELECT *, metadata_file_last_modified AS updated_at FROM s),
g AS (
  SELECT *, radians(start_station_latitude) AS p1, radians(end_station_latitude) AS p2,
         radians(end_station_latitude - start_station_latitude) AS dp,
         radians(end_station_longitude - start_station_longitude) AS dl,
         CAST(year(start_time) AS BIGINT) - birth_year AS a
  FROM h
),
hv AS (SELECT *, pow(sin(dp / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2) AS hh FROM g)
SELECT start_time - INTERVAL 120 MINUTE AS start_time_min,
       start_time + INTERVAL 120 MINUTE AS start_time_max,
       start_station_latitude - 0.11 AS start_station_latitude_min,
       start_station_latitude + 0.11 AS start_station_latitude_max,
       start_station_longitude - 0.11 AS start_station_longitude_min,
       start_station_longitude + 0.11 AS start_station_longitude_max,
       bike_id, start_time, CAST(start_time AS DATE) AS trip_start_date, stop_time,
       strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(trip_duration), '%H:%M:%S') AS trip_duration,
       CASE WHEN hour(start_time) BETWEEN 6 AND 11 THEN 'Morning'
            WHEN hour(start_time) BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN hour(start_time) BETWEEN 18 AND 20 THEN 'Evening' ELSE 'Night' END AS period_of_day,
       2 * 6371008.8 * asin(sqrt(CASE WHEN hh > 1 THEN 1 ELSE hh END)) AS trip_distance_meters,
       user_type, a AS age,
       CASE WHEN a BETWEEN 0 AND 17 THEN '0-17' WHEN a BETWEEN 18 AND 24 THEN '18-24'
            WHEN a BETWEEN 25 AND 34 THEN '25-34' WHEN a BETWEEN 35 AND 44 THEN '35-44'
            WHEN a BETWEEN 45 AND 54 THEN '45-54' WHEN a BETWEEN 55 AND 64 THEN '55-64'
            WHEN a >= 65 THEN '65+' ELSE 'Unknown' END AS age_range,
       CASE WHEN gender = 1 THEN 'Male' WHEN gender = 2 THEN 'Female' ELSE 'Unknown' END AS gender,
       birth_year, start_station_name, end_station_name, trip_duration AS trip_duration_seconds,
       start_station_id, start_station_latitude, start_station_longitude, start_location,
       end_station_id, end_station_latitude, end_station_longitude, end_location, updated_at
FROM hv
"""

_ENRICHED_COLUMNS = """bike_id, start_time, trip_weather_time_diff, dim_date_id_trip, scd_dim_weather_id,
       stop_time, trip_duration, period_of_day, trip_distance_meters, user_type, age, age_range, gender,
       birth_year, start_station_name, end_station_name, trip_duration_seconds, start_station_id,
       start_station_latitude, start_station_longitude, start_location, end_station_id,
       end_station_latitude, end_station_longitude, end_location"""


def _enriched(pick_order: str) -> str:
    return f"""
WITH f AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({TRIP_FEATURES})),
w AS MATERIALIZED ({DIM_WEATHER}),
dd AS ({DIM_DATE}),
t1 AS (
  SELECT f.rid, w.scd_dim_weather_id, w.time_readable AS w_time, w.scd_valid_from AS w_valid_from
  FROM f JOIN w
    ON w.city_latitude BETWEEN f.start_station_latitude_min AND f.start_station_latitude_max
   AND w.city_longitude BETWEEN f.start_station_longitude_min AND f.start_station_longitude_max
   AND f.start_time BETWEEN w.scd_valid_from AND w.scd_valid_to
   AND w.time_readable BETWEEN f.start_time_min AND f.start_time_max
),
t2 AS (
  SELECT f.rid, w.scd_dim_weather_id, w.time_readable AS w_time, w.scd_valid_from AS w_valid_from
  FROM f JOIN w
    ON CAST(w.time_readable AS DATE) = f.trip_start_date
   AND w.city_latitude BETWEEN f.start_station_latitude_min AND f.start_station_latitude_max
   AND w.city_longitude BETWEEN f.start_station_longitude_min AND f.start_station_longitude_max
   AND f.start_time BETWEEN w.scd_valid_from AND w.scd_valid_to
  WHERE NOT EXISTS (SELECT 1 FROM t1 WHERE t1.rid = f.rid)
),
cand AS (
  SELECT f.*, c.scd_dim_weather_id, c.w_time, c.w_valid_from,
         date_diff('minute', f.start_time, c.w_time) AS trip_weather_time_diff
  FROM f LEFT JOIN (SELECT * FROM t1 UNION ALL SELECT * FROM t2) c USING (rid)
),
picked AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY bike_id, start_time
                             ORDER BY {pick_order}, w_time ASC NULLS LAST,
                                      w_valid_from ASC NULLS LAST, updated_at DESC NULLS LAST) = 1
)
SELECT p.bike_id, p.start_time, p.trip_weather_time_diff, dd.dim_date_id AS dim_date_id_trip,
       p.scd_dim_weather_id, p.stop_time, p.trip_duration, p.period_of_day, p.trip_distance_meters,
       p.user_type, p.age, p.age_range, p.gender, p.birth_year, p.start_station_name, p.end_station_name,
       p.trip_duration_seconds, p.start_station_id, p.start_station_latitude, p.start_station_longitude,
       p.start_location, p.end_station_id, p.end_station_latitude, p.end_station_longitude, p.end_location
FROM picked p LEFT JOIN dd ON dd.date = p.trip_start_date
"""


ENRICHED_TRIPS = _enriched("trip_weather_time_diff ASC NULLS LAST")
ENRICHED_TRIPS_NEAREST = _enriched("abs(trip_weather_time_diff) ASC NULLS LAST")


def _fact(distance_band: str) -> str:
    return f"""
WITH e AS ({ENRICHED_TRIPS}),
b AS (
  SELECT *, round(trip_duration_seconds / 60) AS m, trip_distance_meters AS d FROM e
)
SELECT CAST(count(*) AS BIGINT) AS trip_count, dim_date_id_trip, scd_dim_weather_id,
       CASE WHEN m BETWEEN 0 AND 10 THEN '0-10' WHEN m BETWEEN 11 AND 20 THEN '11-20'
            WHEN m BETWEEN 21 AND 30 THEN '21-30' WHEN m BETWEEN 31 AND 40 THEN '31-40'
            WHEN m BETWEEN 41 AND 50 THEN '41-50' ELSE '50+' END AS trip_duration_min_range,
       period_of_day,
       {distance_band} AS trip_distance_range,
       sum(d) / 1000 AS trip_distance_sum_km,
       user_type, age_range, gender
FROM b
GROUP BY ALL
"""


FACT_TRIPS = _fact("""CASE WHEN d BETWEEN 0 AND 1000 THEN '0-1' WHEN d BETWEEN 1001 AND 2000 THEN '1-2'
            WHEN d BETWEEN 2001 AND 3000 THEN '2-3' WHEN d BETWEEN 3001 AND 4000 THEN '3-4'
            WHEN d BETWEEN 4001 AND 5000 THEN '4-5' ELSE '5+' END""")

FACT_TRIPS_CONTIGUOUS = _fact("""CASE WHEN d >= 0 AND d <= 1000 THEN '0-1' WHEN d > 1000 AND d <= 2000 THEN '1-2'
            WHEN d > 2000 AND d <= 3000 THEN '2-3' WHEN d > 3000 AND d <= 4000 THEN '3-4'
            WHEN d > 4000 AND d <= 5000 THEN '4-5' ELSE '5+' END""")

MATCH_TIER_COUNTS = f"""
WITH f AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({TRIP_FEATURES})),
w AS MATERIALIZED ({DIM_WEATHER}),
band AS (
  SELECT DISTINCT f.rid
  FROM f JOIN w
    ON w.city_latitude BETWEEN f.start_station_latitude_min AND f.start_station_latitude_max
   AND w.city_longitude BETWEEN f.start_station_longitude_min AND f.start_station_longitude_max
   AND f.start_time BETWEEN w.scd_valid_from AND w.scd_valid_to
   AND w.time_readable BETWEEN f.start_time_min AND f.start_time_max
),
day AS (
  SELECT DISTINCT f.rid
  FROM f JOIN w
    ON CAST(w.time_readable AS DATE) = f.trip_start_date
   AND w.city_latitude BETWEEN f.start_station_latitude_min AND f.start_station_latitude_max
   AND w.city_longitude BETWEEN f.start_station_longitude_min AND f.start_station_longitude_max
   AND f.start_time BETWEEN w.scd_valid_from AND w.scd_valid_to
),
per_row AS (
  SELECT f.rid, f.trip_start_date, band.rid IS NOT NULL AS t1, day.rid IS NOT NULL AS t2
  FROM f LEFT JOIN band USING (rid) LEFT JOIN day USING (rid)
)
SELECT trip_start_date,
       CAST(count(*) FILTER (WHERE t1) AS BIGINT) AS first_tier,
       CAST(count(*) FILTER (WHERE NOT t1 AND t2) AS BIGINT) AS fallback,
       CAST(count(*) FILTER (WHERE NOT t1 AND NOT t2) AS BIGINT) AS unmatched
FROM per_row GROUP BY trip_start_date
"""

TRIPS_BY_RIDER_GROUP = f"""
WITH fact AS ({FACT_TRIPS})
SELECT user_type, age_range, gender, CAST(sum(trip_count) AS BIGINT) AS trips, sum(trip_distance_sum_km) AS km
FROM fact GROUP BY ALL
"""

DAILY_TRIP_TOTALS = f"""
WITH fact AS ({FACT_TRIPS}), dd AS ({DIM_DATE})
SELECT dd.date, CAST(sum(trip_count) AS BIGINT) AS trips, sum(trip_distance_sum_km) AS km
FROM fact LEFT JOIN dd ON fact.dim_date_id_trip = dd.dim_date_id
GROUP BY dd.date
"""

TRIPS_BY_WEATHER = f"""
WITH fact AS ({FACT_TRIPS}), w AS ({DIM_WEATHER})
SELECT w.weather_main, fact.period_of_day, CAST(sum(trip_count) AS BIGINT) AS trips,
       sum(trip_distance_sum_km) AS km
FROM fact LEFT JOIN w ON fact.scd_dim_weather_id = w.scd_dim_weather_id
GROUP BY ALL
"""


# -- checks -------------------------------------------------------------------
TRIP_REPORT = f"""
WITH f AS ({FACT_TRIPS}), d AS ({DIM_DATE}), w AS ({DIM_WEATHER})
SELECT d.year, d.quarter, w.weather_main, f.period_of_day, f.user_type,
       CAST(sum(trip_count) AS BIGINT) AS trips, sum(trip_distance_sum_km) AS km
FROM f LEFT JOIN d ON d.dim_date_id = f.dim_date_id_trip LEFT JOIN w ON w.scd_dim_weather_id = f.scd_dim_weather_id
GROUP BY ALL
"""

_TRIP_SOURCE = ("tripduration, starttime, stoptime, start_station_id, start_station_name, "
                "start_station_latitude, start_station_longitude, end_station_id, end_station_name, "
                "end_station_latitude, end_station_longitude, bikeid, usertype, birth_year, gender")

DUPLICATE_TRIP_KEYS = f"""
SELECT bikeid, starttime, count(*) AS rows, count(DISTINCT metadata_filename) AS files,
       count(DISTINCT ({_TRIP_SOURCE})) AS versions
FROM bike_trips
GROUP BY bikeid, starttime
HAVING count(*) > 1
"""

_READING_FIELDS = ("city_name, country, city_id, city_findname, city_latitude, city_longitude, "
                   "weather_description, weather_main, temperature, humidity, pressure, wind_speed, wind_deg")

WEATHER_CORRECTIONS = f"""
WITH r AS ({WEATHER_READINGS}),
d AS (SELECT * FROM r QUALIFY row_number() OVER (
        PARTITION BY metadata_filename, metadata_file_row_number, metadata_file_last_modified) = 1)
SELECT time_readable, count(*) AS documents, count(DISTINCT metadata_filename) AS files,
       min(metadata_file_last_modified) AS first_loaded_at, max(metadata_file_last_modified) AS last_loaded_at,
       count(DISTINCT ({_READING_FIELDS})) > 1 AS readings_differ,
       count(DISTINCT city_name) AS cities
FROM d
GROUP BY time_readable
HAVING count(*) > 1
"""

SOURCE_FRESHNESS = """
WITH n AS (
  SELECT 'trips' AS source, max(metadata_file_last_modified) AS newest_loaded_at FROM bike_trips
  UNION ALL
  SELECT 'weather', max(metadata_file_last_modified) FROM weather_docs
),
a AS (
  SELECT source, newest_loaded_at,
         (epoch_us(TIMESTAMP '2020-02-01 00:00:00') - epoch_us(newest_loaded_at)) / 86400000000.0 AS age_days
  FROM n
)
SELECT source, newest_loaded_at, age_days,
       CASE WHEN newest_loaded_at IS NULL OR age_days > 24 THEN 'error'
            WHEN age_days > 12 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

INVALID_TRIP_ROWS = """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN tripduration IS NULL THEN 'duration_missing' END,
      CASE WHEN tripduration <= 0 THEN 'duration_not_positive' END,
      CASE WHEN bikeid IS NULL THEN 'bike_missing' END,
      CASE WHEN starttime IS NULL THEN 'start_missing' END,
      CASE WHEN start_station_latitude IS NULL THEN 'start_latitude_missing' END,
      CASE WHEN start_station_latitude <= 0 THEN 'start_latitude_not_positive' END,
      CASE WHEN gender IS NOT NULL AND gender NOT IN (0, 1, 2) THEN 'gender_not_accepted' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM bike_trips)
WHERE len(reasons) > 0
"""

WEATHER_DOC_CHECKS = """
SELECT * FROM (
  SELECT data, metadata_filename, metadata_file_row_number, metadata_file_last_modified,
    CASE WHEN NOT coalesce(json_valid(data) AND json_type(data) = 'OBJECT', false) THEN ['not_json']
    ELSE list_filter([
      CASE WHEN data->>'$.time' IS NULL THEN 'time_missing' END,
      CASE WHEN data->>'$.city.findname' IS NOT NULL AND data->>'$.city.findname' <> 'NEW YORK'
           THEN 'findname_not_accepted' END,
      CASE WHEN coalesce(json_array_length(data->'$.weather'), 0) = 0 THEN 'weather_empty' END,
      CASE WHEN CAST(data->>'$.main.humidity' AS DOUBLE) <> floor(CAST(data->>'$.main.humidity' AS DOUBLE))
           THEN 'humidity_fractional' END
    ], lambda x: x IS NOT NULL) END AS reasons
  FROM weather_docs)
WHERE len(reasons) > 0
"""

UNLOADED_FILES = """
SELECT l.file_path, l.stage_name, l.size_bytes, l.modified_at
FROM landed_files l
WHERE (l.stage_name = 'trips' AND regexp_full_match(l.file_path, '.*trips*.*csv.*')
       AND NOT EXISTS (SELECT 1 FROM bike_trips b
                       WHERE b.metadata_filename = l.file_path AND b.metadata_file_last_modified = l.modified_at))
   OR (l.stage_name = 'weather' AND regexp_full_match(l.file_path, '.*weather*.*json.*')
       AND NOT EXISTS (SELECT 1 FROM weather_docs w
                       WHERE w.metadata_filename = l.file_path AND w.metadata_file_last_modified = l.modified_at))
"""


# -- table diff ---------------------------------------------------------------
def _table_diff(old_sql: str, new_sql: str, keys: list[str], cols: list[str], keep_identical: bool) -> str:
    """Literal table diff: repeated keys per side, then a full outer join on the
    keys with IS NOT DISTINCT FROM, one or two rows per key."""
    names = keys + cols
    sel = ", ".join(names)
    key_match = " AND ".join(f"ua.{k} IS NOT DISTINCT FROM ub.{k}" for k in keys)
    same = " AND ".join(f"ua.{c} IS NOT DISTINCT FROM ub.{c}" for c in cols)
    a_cols = ", ".join(f"a_{n} AS {n}" for n in names)
    b_cols = ", ".join(f"b_{n} AS {n}" for n in names)
    j_cols = ", ".join([f"ua.{n} AS a_{n}" for n in names] + [f"ub.{n} AS b_{n}" for n in names])
    identical = "" if keep_identical else "WHERE row_status <> 'identical'"
    return f"""
WITH a AS (SELECT {sel}, count(*) OVER (PARTITION BY {", ".join(keys)}) AS n FROM ({old_sql})),
b AS (SELECT {sel}, count(*) OVER (PARTITION BY {", ".join(keys)}) AS n FROM ({new_sql})),
ua AS (SELECT * FROM a WHERE n = 1),
ub AS (SELECT * FROM b WHERE n = 1),
j AS (SELECT {j_cols}, ua.n IS NOT NULL AS has_a, ub.n IS NOT NULL AS has_b,
             ({same}) AS same
      FROM ua FULL OUTER JOIN ub ON {key_match}),
rows AS (
  SELECT {a_cols}, true AS in_a, true AS in_b, 'identical' AS row_status FROM j WHERE has_a AND has_b AND same
  UNION ALL
  SELECT {a_cols}, true, false, 'modified' FROM j WHERE has_a AND has_b AND NOT same
  UNION ALL
  SELECT {b_cols}, false, true, 'modified' FROM j WHERE has_a AND has_b AND NOT same
  UNION ALL
  SELECT {a_cols}, true, false, 'removed' FROM j WHERE has_a AND NOT has_b
  UNION ALL
  SELECT {b_cols}, false, true, 'added' FROM j WHERE has_b AND NOT has_a
  UNION ALL
  SELECT {sel}, true, false, 'nonunique_pk' FROM a WHERE n > 1
  UNION ALL
  SELECT {sel}, false, true, 'nonunique_pk' FROM b WHERE n > 1
),
kept AS (SELECT * FROM rows {identical})
SELECT *, count(*) OVER (PARTITION BY row_status) AS num_rows_in_status FROM kept
"""


_TRIP_KEYS = ["bikeid", "starttime"]
_TRIP_COMPARED = [c.strip() for c in _TRIP_SOURCE.split(",") if c.strip() not in _TRIP_KEYS]

RECONCILE_TRIP_DELIVERIES = _table_diff(
    "SELECT * FROM bike_trips WHERE metadata_file_last_modified <= TIMESTAMP '2019-12-31 00:00:00'",
    "SELECT * FROM bike_trips", _TRIP_KEYS, _TRIP_COMPARED, keep_identical=True)

AUDIT_TRIPS = _table_diff(
    f"""SELECT bikeid AS bike_id, starttime AS start_time, stoptime AS stop_time FROM bike_trips
        WHERE starttime <= (SELECT max(start_time) FROM ({ENRICHED_TRIPS}))""",
    f"SELECT bike_id, start_time, stop_time FROM ({ENRICHED_TRIPS})",
    ["bike_id", "start_time"], ["stop_time"], keep_identical=False)

AUDIT_SAMPLE_LIMIT = f"""
WITH d AS ({AUDIT_TRIPS}),
r AS (SELECT *, dense_rank() OVER (PARTITION BY row_status
                                   ORDER BY bike_id ASC NULLS LAST, start_time ASC NULLS LAST) AS k FROM d)
SELECT bike_id, start_time, stop_time, in_a, in_b, row_status, num_rows_in_status FROM r WHERE k <= 10000000
"""

HIGH_WATERMARK = f"""
SELECT coalesce(max(start_time), TIMESTAMP '2016-07-01 00:00:02') AS watermark FROM ({ENRICHED_TRIPS})
"""


# -- more staging, history and dimension reads ----------------------------------
LATEST_TRIP_VERSIONS = """
SELECT * FROM bike_trips
WHERE bikeid IS NOT NULL AND starttime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bikeid, starttime
                           ORDER BY metadata_file_last_modified DESC, metadata_file_row_number DESC,
                                    metadata_filename ASC) = 1
"""

STAGED_WEATHER_NEWEST_FILE = f"""
WITH r AS ({WEATHER_READINGS})
SELECT {_STAGED_WEATHER_COLUMNS}
FROM r
QUALIFY row_number() OVER (PARTITION BY time_readable
                           ORDER BY metadata_file_last_modified DESC, metadata_file_row_number DESC,
                                    metadata_filename ASC) = 1
"""

# Weather history read as of 2018-01-01.
WEATHER_AS_OF = f"""
WITH h AS ({WEATHER_HISTORY})
SELECT time_readable, city_name, country, city_id, city_findname, city_latitude, city_longitude,
       weather_description, weather_main, temperature, humidity, pressure, wind_speed, wind_deg, updated_at
FROM h
WHERE valid_from <= TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2018-01-01 00:00:00' < valid_to
"""

DIM_WEATHER_CURRENT = f"""
WITH d AS ({DIM_WEATHER})
SELECT scd_dim_weather_id, time_readable, {_ATTRS}, scd_valid_from FROM d WHERE scd_current_flag = 'Y'
"""

DIM_WEATHER_EXACT = f"""
WITH c AS ({CONFORMED_WEATHER}),
ordered AS (
  SELECT *,
         row_number() OVER (PARTITION BY time_readable ORDER BY updated_at, {_ATTR_ORDER}) AS r1,
         lag(({_ATTRS})) OVER (PARTITION BY time_readable ORDER BY updated_at, {_ATTR_ORDER}) AS prev
  FROM c
),
kept AS (SELECT * FROM ordered WHERE r1 = 1 OR prev IS DISTINCT FROM ({_ATTRS})),
bounded AS (
  SELECT *,
         CASE WHEN r1 = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE updated_at END AS scd_valid_from,
         coalesce(lead(updated_at) OVER (PARTITION BY time_readable ORDER BY updated_at, {_ATTR_ORDER}),
                  TIMESTAMP '9999-12-31 00:00:00') AS scd_valid_to
  FROM kept
)
SELECT md5(strftime(time_readable, '%Y-%m-%d %H:%M:%S.%f') || '-'
           || strftime(scd_valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS scd_dim_weather_id,
       time_readable, {_ATTRS}, scd_valid_from, scd_valid_to,
       CASE WHEN scd_valid_to = TIMESTAMP '9999-12-31 00:00:00' THEN 'Y' ELSE 'N' END AS scd_current_flag
FROM bounded
"""

# Staged weather up to a 2018-01-01 delivery cutoff, merged with what came after.
UPSERTED_WEATHER = f"""
WITH r AS ({WEATHER_READINGS}),
target AS (
  SELECT * FROM r WHERE metadata_file_last_modified <= TIMESTAMP '2018-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY time_readable ORDER BY metadata_file_row_number DESC,
                             metadata_filename ASC, metadata_file_last_modified DESC) = 1
),
batch AS (
  SELECT * FROM r WHERE metadata_file_last_modified > TIMESTAMP '2018-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY time_readable ORDER BY metadata_file_row_number DESC,
                             metadata_filename ASC, metadata_file_last_modified DESC) = 1
),
merged AS (
  SELECT * FROM target WHERE time_readable NOT IN (SELECT time_readable FROM batch)
  UNION ALL
  SELECT * FROM batch
)
SELECT {_STAGED_WEATHER_COLUMNS} FROM merged
"""

STATION_HISTORY = """
WITH obs AS (
  SELECT DISTINCT * FROM (
    SELECT start_station_id AS station_id, start_station_name AS station_name,
           start_station_latitude AS latitude, start_station_longitude AS longitude, starttime AS t
    FROM bike_trips
    UNION ALL
    SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude, starttime
    FROM bike_trips)
  WHERE station_id IS NOT NULL AND t IS NOT NULL
),
ordered AS (
  SELECT *,
         row_number() OVER w AS r1,
         lag((station_name, latitude, longitude)) OVER w AS prev
  FROM obs
  WINDOW w AS (PARTITION BY station_id ORDER BY t, station_name ASC NULLS LAST,
               latitude ASC NULLS LAST, longitude ASC NULLS LAST)
),
starts AS (SELECT * FROM ordered WHERE r1 = 1 OR prev IS DISTINCT FROM (station_name, latitude, longitude)),
bounded AS (
  SELECT *,
         CASE WHEN r1 = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE t END AS valid_from,
         coalesce(lead(t) OVER (PARTITION BY station_id ORDER BY t, station_name ASC NULLS LAST,
                                latitude ASC NULLS LAST, longitude ASC NULLS LAST),
                  TIMESTAMP '9999-12-31 00:00:00') AS valid_to
  FROM starts
)
SELECT station_id, station_name, latitude, longitude, valid_from, valid_to,
       CASE WHEN valid_to = TIMESTAMP '9999-12-31 00:00:00' THEN 'Y' ELSE 'N' END AS current_flag
FROM bounded
"""


def _staged_window(start: str, days: int) -> str:
    return STAGED_TRIPS.replace("TIMESTAMP '2016-07-01 00:00:02'", start).replace("INTERVAL 1461 DAY",
                                                                              f"INTERVAL {days} DAY")


_TRIP_VERSION_ID = """md5(coalesce(CAST(bike_id AS VARCHAR), '<null>') || '-'
           || coalesce(strftime(start_time, '%Y-%m-%d %H:%M:%S.%f'), '<null>') || '-'
           || strftime(metadata_file_last_modified, '%Y-%m-%d %H:%M:%S.%f'))"""

# Trip history after two runs of 365 days: the first from the first-run
# watermark, the second from the first run's newest start time.
TRIP_HISTORY_TWO_RUNS = f"""
WITH h AS (SELECT * FROM ({_staged_window("TIMESTAMP '2016-07-01 00:00:02'", 365)})),
w2 AS (SELECT max(start_time) AS t FROM h),
b AS (SELECT * FROM ({_staged_window("(SELECT t FROM w2)", 365)})),
closed AS (
  SELECT h.*, {_TRIP_VERSION_ID} AS version_id, metadata_file_last_modified AS updated_at,
         metadata_file_last_modified AS valid_from,
         coalesce((SELECT max(b.metadata_file_last_modified) FROM b
                   WHERE b.bike_id = h.bike_id AND b.start_time = h.start_time
                     AND b.metadata_file_last_modified > h.metadata_file_last_modified),
                  TIMESTAMP '9999-12-31 00:00:00') AS valid_to
  FROM h
),
added AS (
  SELECT b.*, {_TRIP_VERSION_ID} AS version_id, metadata_file_last_modified AS updated_at,
         metadata_file_last_modified AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
  FROM b
  WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.bike_id = b.bike_id AND h.start_time = b.start_time)
     OR EXISTS (SELECT 1 FROM h WHERE h.bike_id = b.bike_id AND h.start_time = b.start_time
                AND h.metadata_file_last_modified < b.metadata_file_last_modified)
)
SELECT * FROM closed
UNION ALL
SELECT * FROM added
"""

TRIP_HISTORY_AS_OF = f"""
SELECT bike_id, start_time, stop_time, trip_duration, start_station_id, end_station_id, user_type,
       birth_year, gender, metadata_filename, metadata_file_last_modified, valid_from, valid_to
FROM ({TRIP_HISTORY_TWO_RUNS})
WHERE valid_from <= TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2018-01-01 00:00:00' < valid_to
"""

# First run of the trip history over the full window: every staged row open.
TRIP_HISTORY_FIRST_RUN = f"""
SELECT *, {_TRIP_VERSION_ID} AS version_id, metadata_file_last_modified AS updated_at,
       metadata_file_last_modified AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
FROM ({STAGED_TRIPS})
"""


def _distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"2 * 6371008.8 * asin(sqrt(CASE WHEN {h} > 1 THEN 1 ELSE {h} END))"


STATION_BALANCE = f"""
WITH t AS ({LATEST_TRIP_VERSIONS}),
e AS (SELECT start_station_id AS station_id, date_trunc('hour', starttime) AS hour, 1 AS d, 0 AS a FROM t
      UNION ALL SELECT end_station_id, date_trunc('hour', stoptime), 0, 1 FROM t),
h AS (SELECT station_id, hour, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals
      FROM e WHERE station_id IS NOT NULL AND hour IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY hour) AS BIGINT) AS balance FROM h
"""

BIKE_RELOCATIONS = f"""
WITH t AS ({LATEST_TRIP_VERSIONS}),
c AS (SELECT *, lag(stoptime) OVER w AS left_at, lag(end_station_id) OVER w AS from_station_id,
             lag(end_station_latitude) OVER w AS lat, lag(end_station_longitude) OVER w AS lon
      FROM t WINDOW w AS (PARTITION BY bikeid ORDER BY starttime))
SELECT bikeid, starttime, left_at, from_station_id, start_station_id AS to_station_id,
       {_distance("lat", "lon", "start_station_latitude", "start_station_longitude")} AS distance_meters
FROM c WHERE from_station_id <> start_station_id
"""

# Landed weather lines as documents: new files by path and time, blank lines left out.
_ALL_WEATHER_DOCS = """
SELECT data, metadata_filename, metadata_file_row_number, metadata_file_last_modified FROM weather_docs
UNION ALL
SELECT line, file_path, row_number() OVER (PARTITION BY file_path, file_modified ORDER BY line_number), file_modified
FROM weather_json_lines l
WHERE regexp_full_match(file_path, '.*weather*.*json.*') AND trim(line, chr(9) || chr(10) || chr(13) || ' ') <> ''
  AND NOT EXISTS (SELECT 1 FROM weather_docs d WHERE d.metadata_filename = l.file_path
                  AND d.metadata_file_last_modified = l.file_modified)
"""

TRIP_WEATHER_BY_SITE = f"""
WITH t AS ({LATEST_TRIP_VERSIONS}),
docs AS ({_ALL_WEATHER_DOCS}),
r AS ({WEATHER_READINGS.replace("FROM weather_docs", "FROM docs")}),
s AS (SELECT * FROM r WHERE city_id IS NOT NULL AND city_latitude IS NOT NULL AND city_longitude IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY city_id, time_readable
                                 ORDER BY metadata_file_last_modified DESC, metadata_file_row_number DESC,
                                          metadata_filename) = 1),
c AS (SELECT bikeid, starttime, city_id,
             {_distance("start_station_latitude", "start_station_longitude", "city_latitude", "city_longitude")} AS d,
             time_readable, s.weather_main, temperature - 273.15 AS temperature_celsius
      FROM t LEFT JOIN s
        ON time_readable BETWEEN starttime - INTERVAL 120 MINUTE AND starttime + INTERVAL 120 MINUTE
       AND city_latitude BETWEEN start_station_latitude - 0.11 AND start_station_latitude + 0.11
       AND city_longitude BETWEEN start_station_longitude - 0.11 AND start_station_longitude + 0.11)
SELECT bikeid, starttime, city_id, d AS site_distance_meters, time_readable, weather_main, temperature_celsius
FROM c
QUALIFY row_number() OVER (PARTITION BY bikeid, starttime
                           ORDER BY d, abs(epoch_us(time_readable) - epoch_us(starttime)), time_readable, city_id) = 1
"""

WEATHER_EFFECT_ON_TRIPS = f"""
WITH w AS ({DIM_WEATHER_CURRENT}),
t AS (SELECT date_trunc('hour', starttime) AS hour FROM ({LATEST_TRIP_VERSIONS})
      WHERE starttime >= TIMESTAMP '2016-01-01' AND starttime < TIMESTAMP '2020-01-01'),
h AS (SELECT unnest(generate_series((SELECT min(hour) FROM t), (SELECT max(hour) FROM t), INTERVAL 1 HOUR)) AS hour),
n AS (SELECT h.hour, (SELECT count(*) FROM t WHERE t.hour = h.hour) AS trips,
             (SELECT max(time_readable) FROM w
              WHERE time_readable <= h.hour AND time_readable >= h.hour - INTERVAL 120 MINUTE) AS read_at
      FROM h),
e AS (SELECT n.*, w.weather_main, avg(trips) OVER (PARTITION BY date_trunc('month', hour), date_part('hour', hour)) AS usual
      FROM n LEFT JOIN w ON w.time_readable = n.read_at)
SELECT weather_main, count(*) AS hours, CAST(sum(trips) AS BIGINT) AS trips, sum(usual) AS expected_trips,
       CASE WHEN sum(usual) <> 0 THEN sum(trips) / sum(usual) - 1 END AS effect
FROM e GROUP BY weather_main
"""
