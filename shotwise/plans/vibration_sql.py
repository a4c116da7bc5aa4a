"""DuckDB reference queries for the time series jobs."""

from shotwise.plans.common_sql import expand_template, number, try_parse_timestamp

_AXIS = (
    number("regexp_replace(@, '[Kk]', '', 'g')")
    + " * CASE WHEN regexp_matches(@, '[Kk]') THEN 1000 ELSE 1 END"
)

_READINGS = f"""
typed AS (
    SELECT reading_id, sensor_id, {try_parse_timestamp("read_time")} AS moment, {expand_template("xyz", _AXIS + " AS @")}
    FROM vibration_readings
),
readings AS (SELECT *, epoch(moment)::BIGINT AS tick FROM typed WHERE moment IS NOT NULL)"""

AXIS_SERIES = f"""
WITH {_READINGS}
SELECT reading_id, unnest(['x', 'y', 'z']) AS axis, sensor_id, tick AS epoch_seconds, unnest([x, y, z]) AS axis_value
FROM readings
"""

SAMPLING_INTERVALS = f"""
WITH {_READINGS},
stepped AS (
    SELECT *, tick - lag(tick) OVER sensor AS step, row_number() OVER sensor - 1 AS place
    FROM readings WINDOW sensor AS (PARTITION BY sensor_id ORDER BY tick, reading_id)
),
sensors AS (
    SELECT sensor_id, count(DISTINCT step) AS n_intervals, max(step) AS longest,
        n_intervals = 1 AND longest > 0 AS is_regular
    FROM stepped GROUP BY sensor_id
)
SELECT reading_id, sensor_id, n_intervals, is_regular, CASE WHEN is_regular THEN longest ELSE 1 END AS step_seconds,
    CASE WHEN is_regular THEN tick ELSE place END AS time_index
FROM stepped JOIN sensors USING (sensor_id)
"""

MINUTE_BUCKETS = f"""
WITH {_READINGS},
buckets AS (
    SELECT sensor_id, unnest(generate_series(min(moment), max(moment), INTERVAL 60 SECONDS)) AS bucket_start
    FROM readings GROUP BY sensor_id
)
SELECT buckets.sensor_id, bucket_start, count(reading_id) AS n_readings, {expand_template("xyz", "avg(@) AS mean_@")}
FROM buckets LEFT JOIN readings ON buckets.sensor_id = readings.sensor_id
    AND moment >= bucket_start AND moment < bucket_start + INTERVAL 60 SECONDS
GROUP BY ALL
"""

VALID_WINDOWS = f"""
WITH {_READINGS},
placed AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY tick, reading_id) - 1 AS place FROM readings)
SELECT sensor_id, place AS window_start, moment AS start_time, last(moment) OVER ahead AS target_time,
    {expand_template("xyz", "(list(@) OVER ahead)[1:100] AS window_@")}, last(x) OVER ahead AS target_x
FROM placed WINDOW ahead AS (PARTITION BY sensor_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 100 FOLLOWING)
QUALIFY count(x + y + z) OVER ahead = 101
"""

UNROLLED_MEDIANS = """
SELECT series_id, series_position, count(*) AS n_predictions, median(v) AS median_value
FROM (
    SELECT series_id, window_start + unnest(range(len(predicted))) AS series_position, unnest(predicted) AS v
    FROM (SELECT DISTINCT * FROM window_predictions)
)
WHERE isfinite(v) AND series_position >= 99 GROUP BY ALL
"""

_SCALED = """
    CASE WHEN max(@) OVER own - min(@) OVER own < 1e-9 THEN -1
        ELSE 2 * (coalesce(@, avg(@) OVER own) - min(@) OVER own) / (max(@) OVER own - min(@) OVER own) - 1 END AS @"""

SCALED_AXIS_WINDOWS = f"""
WITH {_READINGS},
minutes AS (SELECT *, (tick - min(tick) OVER (PARTITION BY sensor_id)) // 60 AS place FROM readings),
buckets AS (SELECT sensor_id, min(moment) AS origin, unnest(range(max(place) + 1)) AS place FROM minutes GROUP BY 1),
series AS (
    SELECT sensor_id, place, origin + to_minutes(place) AS moment, unnest(['x', 'y', 'z']) AS axis,
        unnest([avg(x), avg(y), avg(z)]) AS usual, unnest([max(x), max(y), max(z)]) AS peak
    FROM buckets LEFT JOIN minutes USING (sensor_id, place) GROUP BY sensor_id, origin, place
),
scaled AS (
    SELECT * REPLACE ({expand_template(["usual", "peak"], _SCALED)}) FROM series WINDOW own AS (PARTITION BY sensor_id, axis)
)
SELECT sensor_id, axis, place AS window_start, moment AS start_time, moment + INTERVAL 100 MINUTES AS target_time,
    (list(usual) OVER ahead)[1:100] AS window_mean, (list(peak) OVER ahead)[1:100] AS window_max,
    (list(usual) OVER ahead)[101:105] AS target_values
FROM scaled WINDOW ahead AS (PARTITION BY sensor_id, axis ORDER BY place ROWS BETWEEN CURRENT ROW AND 104 FOLLOWING)
QUALIFY count(usual) OVER ahead = 105
"""
