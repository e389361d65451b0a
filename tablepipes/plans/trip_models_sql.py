"""Reference SQL (DuckDB dialect) for the price audit and the weather effects."""

from tablepipes.plans.trips_sql import DAILY_METRICS_WITH_WEATHER

TRIP_PRICE_AUDIT_BY_ZONE = """
WITH priced AS (
  SELECT PULocationID, total_amount AS y, trip_distance AS d,
    (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS m
  FROM trips WHERE total_amount > 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
),
c AS (
  SELECT avg(y) AS y, avg(d) AS d, avg(m) AS m, var_pop(d) AS dd, var_pop(m) AS mm, covar_pop(d, m) AS dm,
    covar_pop(d, y) AS dy, covar_pop(m, y) AS my FROM priced
),
slopes AS (
  SELECT *, (dy * mm - my * dm) / (dd * mm - dm * dm) AS b, (my * dd - dy * dm) / (dd * mm - dm * dm) AS c FROM c
),
expected AS (
  SELECT p.PULocationID, p.y, s.y + s.b * (p.d - s.d) + s.c * (p.m - s.m) AS e FROM priced p, slopes s
)
SELECT PULocationID, count(*) AS trips, sum(y) AS actual_amount, sum(e) AS expected_amount, avg(abs(y - e)) AS mean_error
FROM expected GROUP BY PULocationID"""

WEATHER_EFFECT_ON_TRIPS = f"WITH daily AS ({DAILY_METRICS_WITH_WEATHER})\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS measure, count({x}) AS days, corr(total_trips, {x}) AS trips_correlation, "
    f"corr(total_amount, {x}) AS revenue_correlation, regr_slope(total_trips, {x}) AS trips_per_unit FROM daily"
    for x in ("temperature_celsius", "wind_speed", "hours_precipitation", "hours_sunshine"))
