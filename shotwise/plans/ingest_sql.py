"""DuckDB reference queries for the ingest jobs."""

from shotwise.plans.common_sql import (
    expand_template,
    finite_or_null,
    try_parse_timestamp,
)
from shotwise.schema import NAME_COLUMNS, PLANT_TEMPERATURES, SENSORS, SHOT_COLUMNS

LAST_DAY_WEIGHTS = """
SELECT DISTINCT point_time, measurement, scale_id, cavity, field_value AS weight
FROM (SELECT *, max(point_time) OVER () AS now FROM weight_points)
WHERE measurement = 'line25_scale' AND field_name = 'Weight'
    AND point_time >= now - INTERVAL 24 HOURS AND point_time < now
"""

LAST_DAY_SHOTS = f"""
SELECT * REPLACE (
    {expand_template(NAME_COLUMNS, "coalesce(@, '') AS @")}, {expand_template(SENSORS + PLANT_TEMPERATURES, finite_or_null("@") + " AS @")}
)
FROM shots WHERE time_stamp > (SELECT max(time_stamp) FROM shots) - INTERVAL 1440 MINUTES
"""

MERGED_STORE = f"""
WITH timed AS (SELECT *, {try_parse_timestamp("time_stamp")} AS moment FROM shot_landing),
cleaned AS (
    SELECT {expand_template(SHOT_COLUMNS, "@")} FROM (SELECT *, max(moment) OVER () AS now FROM timed)
    WHERE moment > now - INTERVAL 24 HOURS AND moment < now AND idx <> 'idx'
    QUALIFY row_number() OVER (PARTITION BY idx ORDER BY doc_id) = 1
)
SELECT cleaned.*, store_id FROM cleaned LEFT JOIN shot_store USING (idx)
UNION ALL SELECT * FROM shot_store ANTI JOIN cleaned USING (idx)
"""

INGEST_TICKS = """
WITH ticks AS (
    SELECT unnest(generate_series(max(time_stamp) - INTERVAL 45 MINUTES, max(time_stamp), INTERVAL 15 MINUTES)) AS tick
    FROM shots
),
weights AS (SELECT DISTINCT * FROM weight_points WHERE measurement = 'line25_scale' AND field_name = 'Weight'),
merged AS (
    SELECT tick, idx::VARCHAR AS idx
    FROM ticks JOIN shots ON time_stamp > tick - INTERVAL 24 HOURS AND time_stamp < tick
),
inserted AS (SELECT idx, min(tick) AS tick FROM merged ANTI JOIN shot_store USING (idx) GROUP BY idx)
SELECT tick,
    (SELECT count(*) FROM weights WHERE point_time >= tick - INTERVAL 24 HOURS AND point_time < tick) AS weights_landed,
    (SELECT count(*) FROM shots WHERE time_stamp > tick - INTERVAL 24 HOURS AND time_stamp <= tick) AS shots_landed,
    (SELECT count(*) FROM merged WHERE merged.tick = ticks.tick) AS shots_merged,
    (SELECT count(*) FROM inserted WHERE inserted.tick = ticks.tick) AS shots_inserted,
    (SELECT count(*) FROM shot_store) + (SELECT count(*) FROM inserted WHERE inserted.tick <= ticks.tick) AS store_rows
FROM ticks
"""

PIVOTED_MEASUREMENTS = """
SELECT point_time, measurement, scale_id, cavity,
    any_value(field_value) FILTER (field_name = 'Weight') AS weight,
    any_value(field_value) FILTER (field_name = 'Tare') AS tare,
    any_value(field_value) FILTER (field_name = 'Temperature') AS temperature
FROM weight_points GROUP BY ALL
"""
