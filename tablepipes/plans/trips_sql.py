"""Reference SQL (DuckDB dialect) for the trip and weather jobs."""

_MINUTES = "date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime)"

DAILY_TRIP_METRICS = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, sum(total_amount) AS total_amount,
  count(*) AS total_trips, CAST(sum({_MINUTES}) AS BIGINT) AS total_driving_time,
  sum({_MINUTES}) / count(*) AS average_trip_time
FROM trips GROUP BY 1"""

ZONE_DAILY_TRIP_METRICS = f"""
SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_day, count(*) AS total_trips,
  sum(total_amount) AS total_amount, CAST(sum({_MINUTES}) AS BIGINT) AS total_driving_time,
  sum({_MINUTES}) / count(*) AS average_trip_time
FROM trips GROUP BY 1, 2"""

_OUTSIDE = "strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)"

TRIP_FILE_PROFILE = f"""
SELECT source_file, count(*) AS row_count, min(tpep_pickup_datetime) AS first_pickup,
  max(tpep_pickup_datetime) AS last_pickup, count(*) FILTER (WHERE {_OUTSIDE}) AS outside_month_rows
FROM trips GROUP BY 1"""

TRIP_QUALITY_REPORT = f"""
SELECT source_file, count(*) AS row_count,
  count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_duration,
  count(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime) AS zero_duration,
  count(*) FILTER (WHERE passenger_count IS NULL) AS missing_passengers,
  count(*) FILTER (WHERE total_amount < 0) AS negative_total,
  count(*) FILTER (WHERE {_OUTSIDE}) AS outside_month,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips t2 WHERE t2.source_file = t.source_file)) AS repeated_rows
FROM trips t GROUP BY source_file"""

_DAILY_ROWS = """
resp AS (
  SELECT fetch_id, fetched_at, CAST(json_extract(body, '$.daily') AS JSON) AS d FROM weather_responses
  WHERE http_status = 200
),
rows AS (
  SELECT fetch_id, fetched_at, i,
    json_extract_string(d, '$.time[' || i || ']') AS time,
    CAST(json_extract(d, '$.temperature_2m_mean[' || i || ']') AS DOUBLE) AS temperature_2m_mean,
    CAST(json_extract(d, '$.wind_speed_10m_max[' || i || ']') AS DOUBLE) AS wind_speed_10m_max,
    CAST(json_extract(d, '$.precipitation_hours[' || i || ']') AS DOUBLE) AS precipitation_hours,
    CAST(json_extract(d, '$.sunshine_duration[' || i || ']') AS DOUBLE) AS sunshine_duration
  FROM resp, range(0, CAST(json_array_length(d, '$.time') AS BIGINT)) r(i)
)"""

WEATHER_DAILY_ROWS = "WITH " + _DAILY_ROWS + """
SELECT fetch_id, fetched_at, time, temperature_2m_mean, wind_speed_10m_max, precipitation_hours,
  sunshine_duration FROM rows"""

_NORMALIZED = _DAILY_ROWS + """,
latest AS (
  SELECT *, row_number() OVER (PARTITION BY time ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM rows
),
weather AS (
  SELECT time, CAST(time AS DATE) AS date, temperature_2m_mean AS temperature_celsius,
    wind_speed_10m_max AS wind_speed, precipitation_hours AS hours_precipitation,
    CASE WHEN sunshine_duration IS NULL THEN NULL WHEN sunshine_duration = 0 THEN 0.0
      ELSE round(sunshine_duration / 3600.0 * pow(10, 2 - floor(log10(abs(sunshine_duration / 3600.0)))))
           / pow(10, 2 - floor(log10(abs(sunshine_duration / 3600.0)))) END AS hours_sunshine
  FROM latest WHERE rn = 1
)"""

NORMALIZE_WEATHER = "WITH " + _NORMALIZED + """
SELECT * FROM weather"""

DAILY_METRICS_WITH_WEATHER = "WITH " + _NORMALIZED + f""",
daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, sum(total_amount) AS total_amount,
    count(*) AS total_trips, CAST(sum({_MINUTES}) AS BIGINT) AS total_driving_time,
    sum({_MINUTES}) / count(*) AS average_trip_time
  FROM trips GROUP BY 1
)
SELECT d.*, w.time, w.temperature_celsius, w.wind_speed, w.hours_precipitation, w.hours_sunshine
FROM daily d LEFT JOIN weather w ON d.pickup_day = w.date"""

TRIP_EXPORT_HISTORY = "WITH " + _NORMALIZED + f""",
files AS (SELECT DISTINCT source_file FROM trips),
daily AS (
  SELECT f.source_file, CAST(tpep_pickup_datetime AS DATE) AS pickup_day, sum(total_amount) AS total_amount,
    count(*) AS total_trips, CAST(sum({_MINUTES}) AS BIGINT) AS total_driving_time,
    sum({_MINUTES}) / count(*) AS average_trip_time
  FROM files f JOIN trips t ON t.source_file <= f.source_file GROUP BY 1, 2
)
SELECT d.*, w.time, w.temperature_celsius, w.wind_speed, w.hours_precipitation, w.hours_sunshine
FROM daily d LEFT JOIN weather w ON d.pickup_day = w.date"""

TRIP_ZONE_SKEW_REPORT = """
WITH per_zone AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, PULocationID, count(*) AS n FROM trips GROUP BY ALL
),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY pickup_day) AS total,
    row_number() OVER (PARTITION BY pickup_day ORDER BY n DESC, PULocationID) AS rn
  FROM per_zone
)
SELECT pickup_day, CAST(total AS BIGINT) AS total_trips, PULocationID AS busiest_zone, n AS busiest_zone_trips,
  n / total AS busiest_zone_share
FROM ranked WHERE rn = 1"""

WEATHER_FETCH_FAILURES = "WITH " + _DAILY_ROWS + """,
covered AS (SELECT DISTINCT CAST(time AS DATE) AS day FROM rows),
failed AS (SELECT * FROM weather_responses WHERE http_status IS DISTINCT FROM 200),
days AS (
  SELECT f.fetch_id, CAST(d.day AS DATE) AS day FROM failed f,
    generate_series(CAST(f.start_date AS DATE), CAST(f.end_date AS DATE), INTERVAL 1 DAY) AS d(day)
)
SELECT f.fetch_id, f.fetched_at, f.http_status, f.start_date, f.end_date,
  (SELECT count(*) FROM days WHERE days.fetch_id = f.fetch_id) AS requested_days,
  (SELECT count(*) FROM days WHERE days.fetch_id = f.fetch_id AND days.day NOT IN (SELECT day FROM covered))
    AS uncovered_days
FROM failed f"""
