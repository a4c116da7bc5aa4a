"""DuckDB reference queries for the jobs that process logged reconstructions."""

from shotwise.plans.common_sql import DEVIATIONS, expand_template, finite_or_null
from shotwise.schema import FEATURES

_ERRORS = f"""
errors AS (
    SELECT *, {expand_template(FEATURES, "abs(out_@ - in_@) AS e#")}, (e1 + e2 + e3 + e4) / 4 AS loss
    FROM (SELECT DISTINCT * FROM reconstructions) WHERE {expand_template(FEATURES, "isfinite(in_@) AND isfinite(out_@)", " AND ")}
)"""

REPLICATED_RESULTS = (
    "SELECT * EXCLUDE (result_id) FROM (SELECT DISTINCT * FROM reconstructions)"
)

FIRST_RESULT_PER_TIME = """
SELECT time_stamp, result_id, idx, scored_at FROM reconstructions
QUALIFY row_number() OVER (PARTITION BY time_stamp ORDER BY scored_at, result_id) = 1
"""

LATEST_VERSIONS = """
SELECT model_name, file_id, inserted_time, count(*) OVER (PARTITION BY model_name) AS n_versions FROM model_registry
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY inserted_time DESC, file_id DESC) = 1
"""

UNSCALED_OUTPUTS = f"""
SELECT DISTINCT result_id, idx, scaler_id,
    {expand_template(FEATURES, finite_or_null("out_@") + " * coalesce(nullif(data_max[#] - data_min[#], 0), 1) + data_min[#] AS @")}
FROM reconstructions LEFT JOIN model_registry ON scaler_id = file_id AND model_name = 'scaler_data'
"""

ERROR_COVARIANCES = f"""
WITH {_ERRORS},
cells AS (
    SELECT result_id, scaler_id, unnest([{expand_template(FEATURES, "'@'")}]) AS feature, unnest([e1, e2, e3, e4]) AS e FROM errors
)
SELECT a.scaler_id, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_results,
    avg(a.e) AS mean_a, avg(b.e) AS mean_b, covar_samp(a.e, b.e) AS covariance
FROM cells a JOIN cells b USING (result_id) GROUP BY ALL
"""

DETECTOR_METRICS = f"""
WITH {_ERRORS},
flags AS (
    SELECT loss > 0.1 AS predicted, coalesce(class_label = 1, false) AS actual
    FROM errors LEFT JOIN labeled_shots USING (idx)
)
SELECT count(*) FILTER (predicted AND actual) AS tp, count(*) FILTER (predicted AND NOT actual) AS fp,
    count(*) FILTER (NOT predicted AND actual) AS fn, count(*) FILTER (NOT predicted AND NOT actual) AS tn,
    tp / nullif(tp + fp, 0) AS precision_value, tp / nullif(tp + fn, 0) AS recall_value,
    tn / nullif(tn + fp, 0) AS specificity, sqrt(recall_value * specificity) AS g_mean,
    (recall_value + specificity) / 2 AS flag_auc
FROM flags
"""

LOSS_AUC = f"""
WITH {_ERRORS},
losses AS (
    SELECT unnest([machine_name, NULL]) AS machine_name, class_label, round(loss, 9) AS loss
    FROM errors JOIN labeled_shots USING (idx)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY machine_name ORDER BY loss)
        + (count(*) OVER (PARTITION BY machine_name, loss) - 1) / 2 AS middle_rank
    FROM losses UNION ALL SELECT NULL, NULL, NULL, NULL
)
SELECT machine_name, count(*) FILTER (class_label = 1) AS n_outliers, count(*) FILTER (class_label = 0) AS n_normal,
    (sum(middle_rank * class_label) - n_outliers * (n_outliers + 1) / 2) / nullif(n_outliers * n_normal, 0) AS auc
FROM ranked GROUP BY machine_name
"""

LOSS_HISTOGRAM = f"""
WITH {_ERRORS},
losses AS (SELECT result_id, loss FROM errors JOIN labeled_shots USING (idx) WHERE class_label = 0),
bins AS (
    SELECT *, low + width * bin_no AS bin_from, low + width * (bin_no + 1) AS bin_to FROM (
        SELECT unnest(range(20))::INT AS bin_no, min(loss) AS low, (max(loss) - min(loss)) / 20 AS width,
            count(*) AS total
        FROM losses HAVING count(*) > 0
    )
),
placed AS (
    SELECT result_id, max(bin_no) AS bin_no
    FROM losses JOIN bins ON loss >= bin_from - 1e-12 AND (width > 0 OR bin_no = 0) GROUP BY result_id
)
SELECT bin_no, bin_from, bin_to, count(result_id) AS n_results, count(result_id) / max(total) AS share
FROM bins LEFT JOIN placed USING (bin_no) GROUP BY ALL
"""

DEVIATIONS_BY_RUN = f"""
WITH {_ERRORS}, batches AS (SELECT *, result_id AS id, scored_at AS batch FROM errors), {DEVIATIONS}
SELECT id AS result_id, batch AS scored_at, deviation, score_standard, score_minmax FROM deviations
"""
