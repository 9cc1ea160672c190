"""DuckDB SQL equivalents of the queries in ``ridelake.queries.ridership``."""

from ridelake.queries.reports_sql import (
    GENDER,
    IN_OPERATING_YEARS,
    OPERATING_YEAR_START,
    REAL_PERIOD,
    SEASON,
    with_model_ctes,
)

RIDERSHIP_GROWTH = with_model_ctes(f"""
WITH monthly AS (
    SELECT period, user_type, {OPERATING_YEAR_START} AS opened, count(*) AS no_trips
    FROM trips WHERE {IN_OPERATING_YEARS} GROUP BY ALL
)
SELECT now.period, now.user_type, now.no_trips,
       earlier.no_trips AS trips_year_before,
       (now.no_trips - earlier.no_trips) / earlier.no_trips AS growth,
       (sum(now.no_trips) OVER (PARTITION BY now.user_type, now.opened ORDER BY now.period))::BIGINT
           AS year_to_date
FROM monthly now
LEFT JOIN monthly earlier
       ON earlier.user_type = now.user_type AND earlier.period::INTEGER = now.period::INTEGER - 100
""")

RIDER_MIX_TOTALS = with_model_ctes(f"""
SELECT grouping(real_period, season, user_type, gender)::INTEGER AS totalled,
       real_period, season, user_type, gender,
       count(*) AS no_trips,
       count(DISTINCT bike_id) AS no_bikes,
       avg(trip_duration_sec // 60) AS avg_minutes
FROM (
    SELECT * REPLACE ({GENDER} AS gender), {REAL_PERIOD} AS real_period, {SEASON} AS season
    FROM trips WHERE {IN_OPERATING_YEARS}
)
GROUP BY CUBE (real_period, season, user_type, gender)
HAVING count(*) > 0
""")

DAILY_RIDERSHIP = with_model_ctes("""
WITH calendar AS (
    SELECT unnest(generate_series(min(start_time::DATE), max(start_time), INTERVAL 1 DAY))::DATE
               AS ride_date
    FROM trips
), recent AS (
    SELECT start_time::DATE + days_ago::INTEGER AS ride_date, days_ago, bike_id
    FROM (SELECT *, unnest(range(7)) AS days_ago FROM trips)
)
SELECT ride_date,
       count(*) FILTER (days_ago = 0) AS no_trips,
       avg(no_trips) OVER (ORDER BY ride_date ROWS 6 PRECEDING) AS avg_trips_7d,
       count(DISTINCT bike_id) AS bikes_7d
FROM calendar LEFT JOIN recent USING (ride_date)
GROUP BY ride_date
""")

PEAK_CONCURRENT_RIDES = with_model_ctes("""
WITH rides AS (
    SELECT start_time, end_time FROM trips WHERE end_time > start_time
), steps AS (
    SELECT start_time AS moment, 1 AS step FROM rides
    UNION ALL
    SELECT end_time, -1 FROM rides
    UNION ALL
    SELECT unnest(generate_series(min(start_time::DATE), max(end_time), INTERVAL 1 DAY)), 0
    FROM rides
), levels AS (
    SELECT moment, (sum(sum(step)) OVER (ORDER BY moment))::BIGINT AS under_way
    FROM steps GROUP BY moment
)
SELECT moment::DATE AS ride_date, under_way AS peak_rides, moment AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY ride_date ORDER BY under_way DESC, moment) = 1
""")

SPEED_BY_AGE_GENDER = with_model_ctes(f"""
SELECT age, {GENDER} AS gender, user_type,
       count(*) AS no_trips,
       avg(distance_miles) AS avg_miles,
       sum(distance_miles) / (sum(trip_duration_sec) / 3600) AS mph
FROM measured
WHERE trip_duration_sec IS NOT NULL
GROUP BY ALL
""")
