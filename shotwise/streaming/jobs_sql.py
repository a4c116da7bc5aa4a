"""DuckDB batch queries that reproduce each streaming job's final output from the full input."""

from shotwise.plans.common_sql import (
    PRODUCT,
    RECONSTRUCTED_DOCUMENTS,
    SHOT_DOCUMENTS,
    expand_template,
    product_route,
)
from shotwise.schema import SHOT_COLUMNS

MESSAGE_OUTCOMES = f"""
WITH {SHOT_DOCUMENTS}
SELECT msg_offset,
    CASE WHEN document IS NULL THEN 'quarantined' WHEN shot_documents.msg_time IS NULL THEN 'header' ELSE 'shot'
        END AS outcome,
    idx, machine_name, time_stamp
FROM messages LEFT JOIN shot_documents USING (msg_offset)
"""

FIRST_FRESH_SHOTS = f"""
WITH {SHOT_DOCUMENTS}
SELECT time_stamp, msg_offset, idx, machine_name FROM shot_documents WHERE time_stamp >= msg_time - INTERVAL 30 MINUTES
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY time_stamp)
"""

MIRRORED_STORE = f"""
WITH {SHOT_DOCUMENTS},
patches AS (
    SELECT idx, {expand_template(SHOT_COLUMNS[1:], "arg_max([@], msg_offset) FILTER (json_exists(document, '$.@')) AS @")}
    FROM document_cells WHERE idx IS NOT NULL GROUP BY idx
)
SELECT idx, {expand_template(SHOT_COLUMNS[1:], "coalesce(patches.@, [shot_store.@])[1] AS @")}, store_id
FROM shot_store FULL JOIN patches USING (idx)
"""

FEED_RUNS = f"""
WITH {SHOT_DOCUMENTS},
stepped AS (
    SELECT machine_name, time_stamp,
        date_diff('second', lag(time_stamp) OVER (PARTITION BY machine_name ORDER BY time_stamp), time_stamp) AS pause
    FROM shot_documents WHERE time_stamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 900) OVER (PARTITION BY machine_name ORDER BY time_stamp) AS run_no FROM stepped
)
SELECT machine_name, min(time_stamp) AS run_start, max(time_stamp) AS run_end, count(*) AS n_documents
FROM numbered GROUP BY machine_name, run_no
"""

DAILY_PRODUCT_COUNTS = f"""
WITH {SHOT_DOCUMENTS}
SELECT time_stamp::DATE AS shot_date, {PRODUCT} AS product, count(DISTINCT idx) AS n_shots
FROM shot_documents WHERE time_stamp IS NOT NULL AND idx IS NOT NULL AND additional_info_1 IS NOT NULL GROUP BY ALL
"""

MAIN_PRODUCT_LOSSES = f"""
WITH RECURSIVE {RECONSTRUCTED_DOCUMENTS}
SELECT msg_offset, idx, time_stamp, model_id, (e1 + e2 + e3 + e4) / 4 AS loss_mae, loss_mae > 0.1 AS anomaly
FROM rebuilt WHERE contains(additional_info_1, '9000a')
"""

SLIDING_WEEK_TOP_PRODUCTS = f"""
SELECT window_end, product, count(*) AS n_shots, {product_route("product")} AS route
FROM (
    SELECT time_stamp::DATE + to_days(unnest([1, 2, 3, 4, 5, 6, 7])) AS window_end, {PRODUCT} AS product
    FROM shots WHERE time_stamp IS NOT NULL AND additional_info_1 IS NOT NULL
)
GROUP BY window_end, product QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, product) = 1
"""

ALL_PART_WEIGHTS = """
SELECT DISTINCT point_time, scale_id, cavity, field_value AS weight
FROM weight_points WHERE measurement = 'line25_scale' AND field_name = 'Weight'
"""
