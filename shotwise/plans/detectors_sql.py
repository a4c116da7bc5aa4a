"""DuckDB reference query for scoring shots with a saved one-class model."""

SUPPORT_VECTOR_DECISIONS = """
WITH newest AS (
    SELECT * FROM one_class_models JOIN model_registry USING (file_id) WHERE model_name = 'one_class'
    ORDER BY inserted_time DESC, file_id DESC LIMIT 1
),
vectors AS (SELECT file_id, gamma, rho, unnest(support_vectors) AS v, unnest(coefficients) AS weight FROM newest)
SELECT idx, machine_name, time_stamp, file_id,
    sum(weight * exp(-gamma * ((cycle_time - v[1]) ** 2 + (cushion_position - v[2]) ** 2))) - max(rho) AS decision,
    decision < 0 AS anomaly
FROM shots, vectors
WHERE contains(additional_info_1, '9000a') AND isfinite(cycle_time) AND isfinite(cushion_position)
GROUP BY idx, machine_name, time_stamp, file_id
"""
