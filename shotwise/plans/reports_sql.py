"""DuckDB reference queries for the production reports."""

from shotwise.plans.common_sql import (
    PRODUCT,
    expand_template,
    finite_or_null,
    product_route,
)
from shotwise.schema import PLANT_COLUMNS, SENSORS

_REPORTED = f"""
reported AS (
    SELECT *, CASE WHEN machine_name = '' THEN 25 ELSE 6 END AS machine_line, {PRODUCT} AS product
    FROM (SELECT *, max(time_stamp) OVER () AS now FROM shots)
    WHERE coalesce(machine_name NOT IN ('7', '6i'), true) AND additional_info_1 IS NOT NULL
),
periods AS (
    SELECT * FROM (SELECT *, unnest([1, 6]) AS months_back FROM reported)
    WHERE time_stamp > now - to_months(months_back)
)"""

WEEKLY_ROUTE = f"""
SELECT *, {product_route("product")} AS route FROM (
    SELECT {PRODUCT} AS product, count(*) AS n_shots FROM shots
    WHERE additional_info_1 IS NOT NULL AND time_stamp > (SELECT max(time_stamp) FROM shots) - INTERVAL 7 DAYS
    GROUP BY ALL ORDER BY n_shots DESC, product LIMIT 1
)
"""

PRODUCT_RANKS = f"""
WITH {_REPORTED}
SELECT machine_line, months_back, product, count(*) AS n_shots,
    rank() OVER (PARTITION BY machine_line, months_back ORDER BY count(*) DESC) AS product_rank,
    max(now)::DATE AS report_date
FROM periods GROUP BY machine_line, months_back, product
"""

MAIN_PRODUCT_STATISTICS = f"""
WITH {_REPORTED},
leaders AS (
    SELECT machine_line, product FROM periods WHERE months_back = 1 GROUP BY machine_line, product
    QUALIFY row_number() OVER (PARTITION BY machine_line ORDER BY count(*) DESC, product) = 1
),
cells AS (
    SELECT machine_line, months_back, product, now, unnest([{expand_template(SENSORS + PLANT_COLUMNS, "'@'")}]) AS column_name,
        unnest([{expand_template(SENSORS + PLANT_COLUMNS, finite_or_null("@"))}]) AS v
    FROM periods SEMI JOIN leaders USING (machine_line, product)
)
SELECT machine_line, months_back, column_name, product, count(v) AS n_values, avg(v) AS mean_value,
    stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
    quantile_cont(v, 0.75) AS p75, max(v) AS max_value, now::DATE AS report_date
FROM cells GROUP BY ALL
"""

WEEKLY_PRODUCT_RANKS = f"""
WITH {_REPORTED},
reports AS (
    SELECT unnest(generate_series(max(time_stamp), min(time_stamp), -INTERVAL 7 DAYS)) AS report_time FROM shots
)
SELECT report_time, machine_line, product, count(*) AS n_shots,
    rank() OVER (PARTITION BY report_time, machine_line ORDER BY count(*) DESC) AS product_rank
FROM reported JOIN reports ON time_stamp > report_time - INTERVAL 1 MONTH AND time_stamp <= report_time
GROUP BY report_time, machine_line, product
"""

DISTINCT_VALUES_BY_MACHINE = f"""
SELECT machine_name, count(*) AS n_shots, count(DISTINCT {PRODUCT}) AS n_products,
    count(DISTINCT additional_info_2) AS n_lots, count(DISTINCT time_stamp) AS n_times,
    count(DISTINCT time_stamp::DATE) AS n_days
FROM shots GROUP BY machine_name
"""
