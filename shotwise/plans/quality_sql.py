"""DuckDB reference queries for the data quality jobs."""

from shotwise.plans.common_sql import (
    MESSAGES,
    SHOT_DOCUMENTS,
    expand_template,
    number,
    try_parse_timestamp,
)
from shotwise.schema import (
    BASE_SENSORS,
    NAME_COLUMNS,
    PLANT_COLUMNS,
    SENSORS,
    SHOT_COLUMNS,
)

DECODED_SHOTS = f"WITH {SHOT_DOCUMENTS} SELECT * FROM shot_documents"

REJECTED_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_offset, msg_time,
    CASE WHEN msg_value IS NULL THEN 'no_value'
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_envelope'
        WHEN payload IS NULL THEN 'no_payload'
        WHEN json_type(change) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
        ELSE 'no_document' END AS reason,
    msg_value
FROM messages WHERE document IS NULL
"""

TYPED_DEDUPLICATED_SHOTS = f"""
SELECT idx, doc_id, {expand_template(NAME_COLUMNS, "@")}, shot_number, {try_parse_timestamp("time_stamp")} AS time_stamp,
    {expand_template(SENSORS, number("@") + " AS @")}, count(*) OVER (PARTITION BY idx) AS n_copies
FROM shot_landing WHERE idx <> 'idx' QUALIFY doc_id = min(doc_id) OVER (PARTITION BY idx)
"""

LANDING_CELL_COUNTS = f"""
WITH names AS (SELECT unnest([{expand_template(SHOT_COLUMNS + PLANT_COLUMNS, "'@'")}]) AS column_name),
cells AS (
    SELECT doc_id, unnest([{expand_template(SHOT_COLUMNS + PLANT_COLUMNS, "'@'")}]) AS column_name,
        unnest([{expand_template(SHOT_COLUMNS + PLANT_COLUMNS, "@")}]) AS cell
    FROM shot_landing WHERE idx IS DISTINCT FROM 'idx'
)
SELECT column_name, count(doc_id) AS n_rows, count(doc_id) - count(cell) AS n_null,
    count(*) FILTER (cell = '') AS n_empty,
    count(*) FILTER (cell <> '' AND CASE
        WHEN column_name IN ('idx', {expand_template(NAME_COLUMNS, "'@'")}) THEN false
        WHEN column_name = 'time_stamp' THEN {try_parse_timestamp("cell")} IS NULL
        ELSE {number("cell")} IS NULL END) AS n_invalid
FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name
"""

DUPLICATES_BY_MACHINE = f"""
WITH landed AS (
    SELECT machine_name, idx,
        row_number() OVER (PARTITION BY {expand_template(SHOT_COLUMNS + PLANT_COLUMNS, "@")} ORDER BY doc_id) > 1 AS is_repeat
    FROM shot_landing WHERE idx IS DISTINCT FROM 'idx'
),
versioned AS (SELECT *, count(*) FILTER (NOT is_repeat) OVER (PARTITION BY machine_name, idx) AS versions FROM landed)
SELECT machine_name, count(*) AS n_rows, count(*) FILTER (is_repeat) AS n_duplicates, count(DISTINCT idx) AS n_shots,
    count(DISTINCT idx) FILTER (versions > 1) AS n_conflicting
FROM versioned GROUP BY machine_name
"""

COMPLETE_DISTINCT_SHOTS = f"""
SELECT min(idx) AS idx, {expand_template(NAME_COLUMNS, "@")}, shot_number, time_stamp, {expand_template(BASE_SENSORS, "@")},
    count(*) AS n_copies
FROM shots
WHERE {expand_template((*NAME_COLUMNS, "shot_number", "time_stamp"), "@ IS NOT NULL", " AND ")}
    AND {expand_template(BASE_SENSORS, "isfinite(@)", " AND ")}
GROUP BY ALL
"""
