"""DuckDB reference query for the sequence model's training windows."""

from shotwise.plans.common_sql import (
    SHOT_DOCUMENTS,
    build_cleansing_ctes,
    expand_template,
)
from shotwise.schema import SENSORS

SENSOR_WINDOWS = f"""
WITH {SHOT_DOCUMENTS},
taken AS (
    SELECT * FROM shot_documents
    WHERE time_stamp IS NOT NULL AND coalesce(machine_name NOT IN ('7', '6i', ''), true)
        AND msg_offset IN (SELECT msg_offset FROM document_cells WHERE {expand_template(SENSORS, "@ IS NOT NULL", " AND ")})
),
{build_cleansing_ctes("taken", "true")},
means AS (SELECT time_stamp, avg(plasticizing_time) AS mean FROM cleansed GROUP BY time_stamp),
series AS (
    SELECT time_stamp, row_number() OVER (ORDER BY time_stamp) - 1 AS place,
        coalesce(2 * (mean - min(mean) OVER ()) / nullif(max(mean) OVER () - min(mean) OVER (), 0), 0) - 1 AS v
    FROM means
)
SELECT place AS window_start, time_stamp AS start_time,
    list(v) OVER (ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS window_values,
    lead(v, 100) OVER (ORDER BY place) AS target_value
FROM series QUALIFY target_value IS NOT NULL
"""
