"""DuckDB reference queries for the sensor jobs."""

from shotwise.plans.common_sql import (
    LATEST_MODELS,
    PRODUCT,
    build_cleansing_ctes,
    expand_template,
    finite_or_null,
)
from shotwise.schema import BASE_SENSORS, FEATURES, MODELLED_SENSORS, SENSORS

_READINGS = f"""
readings AS (
    SELECT idx, machine_name, time_stamp, {PRODUCT} AS product, {expand_template(SENSORS, finite_or_null("@") + " AS @")} FROM shots
),
named AS (SELECT idx, product, {expand_template(BASE_SENSORS, "@")} FROM readings WHERE product IS NOT NULL),
cells AS (
    SELECT product, unnest([{expand_template(SENSORS, "'@'")}]) AS sensor, unnest([{expand_template(SENSORS, "@")}]) AS v
    FROM readings WHERE product IS NOT NULL
)"""

_LOW, _HIGH = (
    f"quantile_cont(@, {probability}) OVER (PARTITION BY product)"
    for probability in (0.025, 0.975)
)
_WITHIN_FENCES = f"@ BETWEEN {_LOW} - 1.5 * ({_HIGH} - {_LOW}) - 1e-9 AND {_HIGH} + 1.5 * ({_HIGH} - {_LOW}) + 1e-9"

SENSOR_SUMMARY = f"""
WITH {_READINGS}
SELECT product, sensor, count(v) AS n_values, count(*) - count(v) AS n_missing, avg(v) AS mean_value,
    stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
    quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM cells GROUP BY ALL
"""

_SKEW = (
    "CASE WHEN count(@) < 3 THEN NULL WHEN min(@) = max(@) THEN 0 ELSE skewness(@) END"
)

SENSOR_SKEW = f"""
WITH {_READINGS},
logged AS (
    SELECT *, log10(v + abs(min(v) OVER (PARTITION BY product, sensor)) + 1) AS w
    FROM cells WHERE sensor IN ({expand_template(BASE_SENSORS, "'@'")})
),
centred AS (SELECT product, sensor, {expand_template("vw", "@ - avg(@) OVER (PARTITION BY product, sensor) AS @")} FROM logged),
skews AS (SELECT product, sensor, count(v) AS n_values, {expand_template("vw", _SKEW + " AS skew_@")} FROM centred GROUP BY ALL)
SELECT product, sensor, n_values, skew_v AS skew_value, coalesce(skew_v > 2, false) AS is_skewed,
    CASE WHEN skew_v > 2 THEN skew_w END AS skew_after_log
FROM skews
"""

TRIMMED_SEQUENTIALLY = f"""
WITH {_READINGS}
SELECT * FROM {"(SELECT * FROM " * len(BASE_SENSORS)} named {expand_template(BASE_SENSORS, f"QUALIFY {_WITHIN_FENCES})", " ")}
"""

TRIMMED_SINGLE_PASS = f"WITH {_READINGS} SELECT * FROM named QUALIFY {expand_template(BASE_SENSORS, _WITHIN_FENCES, ' AND ')}"

_VALUE_RANGE = (
    "coalesce(nullif(max(@) OVER own - min(@) OVER own, 0), 'infinity'::DOUBLE)"
)

IMPUTED_AND_RESCALED = f"""
WITH {_READINGS}
SELECT idx, machine_name,
    {expand_template(BASE_SENSORS, f"2 * (coalesce(@, avg(@) OVER own) - min(@) OVER own) / {_VALUE_RANGE} - 1 AS @")}
FROM readings WINDOW own AS (PARTITION BY machine_name)
"""

_Z_SCORE = """CASE WHEN min(@) OVER own = max(@) OVER own THEN @ - @
    ELSE (@ - avg(@) OVER own) / stddev_pop(@) OVER own END"""

STANDARD_SCORES = f"""
WITH {_READINGS}
SELECT idx, product, {expand_template(BASE_SENSORS, _Z_SCORE + " AS @")} FROM named WINDOW own AS (PARTITION BY product)
"""

CLEANSED_SERIES = f"""
WITH {_READINGS}, {build_cleansing_ctes("(FROM readings WHERE time_stamp IS NOT NULL)", "machine_name")}
SELECT machine_name, time_stamp, count(*) AS n_shots, {expand_template(MODELLED_SENSORS, "avg(@) AS @")} FROM cleansed GROUP BY ALL
"""

SCALED_BY_STORED_BOUNDS = f"""
WITH {_READINGS}, {LATEST_MODELS}
SELECT idx, file_id AS scaler_id,
    {expand_template(FEATURES, "(@ - data_min[#]) / coalesce(nullif(data_max[#] - data_min[#], 0), 1) AS @")},
    coalesce({expand_template(FEATURES, "readings.@ NOT BETWEEN data_min[#] AND data_max[#]", " OR ")}, false) AS out_of_range
FROM readings JOIN newest ON model_name = 'scaler_data' WHERE contains(product, '9000a')
"""
