"""DuckDB reference queries for the scoring jobs."""

from shotwise.plans.common_sql import (
    DEVIATIONS,
    LATEST_MODELS,
    RECONSTRUCTED_DOCUMENTS,
    SHOT_DOCUMENTS,
    expand_template,
    product_route,
)
from shotwise.schema import FEATURES

RECENT_SCORES = f"""
WITH RECURSIVE {RECONSTRUCTED_DOCUMENTS},
batches AS (
    SELECT *, msg_offset AS id, 0 AS batch FROM rebuilt
    WHERE time_stamp >= (SELECT max(time_stamp) FROM shot_documents) - INTERVAL 30 MINUTES
),
{DEVIATIONS}
SELECT time_stamp, msg_offset, (e1 + e2 + e3 + e4) / 4 AS loss_mae, score_standard, score_minmax,
    0.1::DOUBLE AS threshold, loss_mae > 0.1 AS anomaly
FROM batches JOIN deviations USING (id) QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY time_stamp)
"""

LOGGED_RECONSTRUCTIONS = f"""
WITH RECURSIVE {RECONSTRUCTED_DOCUMENTS}
SELECT model_id || '-' || msg_offset AS result_id, try_cast(idx AS BIGINT) AS idx, time_stamp,
    time_bucket(INTERVAL 15 MINUTES, msg_time) + INTERVAL 15 MINUTES AS scored_at,
    (SELECT file_id FROM newest WHERE model_name = 'scaler_data') AS scaler_id,
    {expand_template(FEATURES, "scaled[#] AS in_@")}, {expand_template(FEATURES, "signal[#] AS out_@")}
FROM rebuilt WHERE contains(additional_info_1, '9000a')
"""

SCORING_TICKS = f"""
WITH {SHOT_DOCUMENTS}, {LATEST_MODELS},
ticks AS (
    SELECT unnest(generate_series(max(time_stamp) - INTERVAL 45 MINUTES, max(time_stamp), INTERVAL 15 MINUTES)) AS tick
    FROM shots
),
leaders AS (
    SELECT tick, additional_info_1 AS leader
    FROM ticks JOIN shots ON time_stamp > tick - INTERVAL 7 DAYS AND time_stamp <= tick
    WHERE additional_info_1 IS NOT NULL GROUP BY tick, additional_info_1
    QUALIFY row_number() OVER (PARTITION BY tick ORDER BY count(*) DESC, additional_info_1) = 1
),
routes AS (SELECT tick, {product_route("leader")} AS route FROM ticks LEFT JOIN leaders USING (tick)),
scored AS (
    SELECT tick, route, time_stamp
    FROM routes JOIN shot_documents ON time_stamp BETWEEN tick - INTERVAL 30 MINUTES AND tick
    WHERE cycle_time + cushion_position IS NOT NULL AND (route = 'path_vari' OR (
        filling_time + plasticizing_time IS NOT NULL
        AND (SELECT count(*) FROM newest WHERE model_name IN ('scaler_data', 'autoencoder')) = 2
    ))
),
inserted AS (SELECT route, time_stamp, min(tick) AS tick FROM scored GROUP BY ALL)
SELECT tick, route,
    (SELECT count(*) FROM scored WHERE scored.tick = routes.tick) AS n_scored,
    (SELECT count(*) FROM inserted WHERE inserted.tick = routes.tick) AS n_inserted,
    (SELECT count(*) FROM inserted WHERE inserted.tick <= routes.tick AND inserted.route = 'path_main') AS plant_rows
FROM routes
"""
