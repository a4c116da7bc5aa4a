"""DuckDB reference queries for the defect analysis jobs."""

from shotwise.plans.common_sql import expand_template, number, try_parse_timestamp
from shotwise.schema import (
    DEFECT_KINDS,
    LEDGER_COLUMNS,
    LEDGER_NUMERIC_COLUMNS,
    WEATHER_COLUMNS,
)

_RATE = "CASE WHEN produced <> 0 THEN defective / produced WHEN defective = 0 THEN 0 END AS defect_rate"
_VARIABLES = (*DEFECT_KINDS, "defect_rate", *WEATHER_COLUMNS)

_LEDGER = f"""
split AS (
    SELECT *, [
        CASE WHEN cell[1] = '"' THEN replace(cell[2:-3], '""', '"') ELSE cell[1:-2] END
        FOR cell IN regexp_extract_all(
            CASE WHEN line_no = 1 THEN ltrim(line_text, chr(65279)) ELSE line_text END || ',', '("([^"]|"")*"|[^,]*),'
        )
    ] AS cells, max(line_no) OVER (PARTITION BY file_name) AS last_no
    FROM defect_csv_lines
),
records AS (
    SELECT 'sheet' AS source_kind, sheet_name AS source_name, row_no, {expand_template(LEDGER_COLUMNS, "@")} FROM defect_sheets
    UNION ALL
    SELECT 'csv', file_name, line_no, {expand_template(LEDGER_COLUMNS, "cells[list_position(names, '@')]")}
    FROM split JOIN (SELECT file_name, cells AS names FROM split WHERE line_no = 1) USING (file_name)
    WHERE line_no > 1 AND line_no < last_no AND line_text <> ''
),
typed AS (
    SELECT * REPLACE (
        {try_parse_timestamp("(production_date || ' 00:00:00')")}::DATE AS production_date,
        {expand_template(LEDGER_NUMERIC_COLUMNS, "coalesce(" + number("replace(@, ',', '')") + ", 0) AS @")}
    )
    FROM records
),
ledger AS (
    SELECT source_kind, source_name, row_no, production_date, year(production_date)::INT AS production_year,
        month(production_date)::INT AS production_month, {expand_template(LEDGER_NUMERIC_COLUMNS, "@")},
        nullif(air_quality, '') AS air_quality, {_RATE}
    FROM typed
)"""

_BANDED = f"""{_LEDGER},
factors AS (SELECT unnest(['temperature', 'humidity', 'air_quality']) AS factor),
banded AS (
    SELECT row_no, defect_rate, unnest(['temperature', 'humidity', 'air_quality']) AS factor, unnest([
        CASE WHEN temperature <= 5 THEN 1 WHEN temperature <= 10 THEN 2 WHEN temperature <= 15 THEN 3
            WHEN temperature <= 25 THEN 4 ELSE 5 END,
        CASE WHEN humidity < 55 THEN 1 WHEN humidity < 65 THEN 2 WHEN humidity < 75 THEN 3
            WHEN humidity < 85 THEN 4 ELSE 5 END,
        list_position(['매우나쁨', '나쁨', '보통', '좋음', '매우좋음'], air_quality)
    ]) AS band
    FROM ledger
)"""

DEFECT_LEDGER = f"WITH {_LEDGER} SELECT * FROM ledger"

MONTHLY_RATES = f"""
WITH {_LEDGER}
SELECT *, {_RATE} FROM (
    SELECT source_kind, source_name, production_year, production_month, count(*) AS n_rows,
        sum(produced) AS produced, sum(defective) AS defective
    FROM ledger GROUP BY ALL
)
"""

CORRELATIONS = f"""
WITH {_LEDGER},
cells AS (
    SELECT source_kind, source_name, row_no, unnest([{expand_template(_VARIABLES, "'@'")}]) AS variable,
        unnest([{expand_template(_VARIABLES, "@")}]) AS v
    FROM ledger
),
pairs AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, count(a.v + b.v) AS n_rows,
        nullif(corr(a.v, b.v), 'nan'::DOUBLE) AS r
    FROM cells a JOIN cells b USING (source_kind, source_name, row_no) GROUP BY ALL
),
names AS (
    SELECT *, unnest([{expand_template(_VARIABLES, "'@'")}]) AS variable_b
    FROM (SELECT unnest([{expand_template(_VARIABLES, "'@'")}]) AS variable_a)
)
SELECT variable_a, variable_b, coalesce(n_rows, 0) AS n_rows, r, CASE WHEN abs(r) < 0.1 THEN 'none'
    ELSE CASE WHEN abs(r) < 0.3 THEN 'weak' WHEN abs(r) < 0.7 THEN 'clear' ELSE 'strong' END
        || CASE WHEN r > 0 THEN '_positive' WHEN r < 0 THEN '_negative' END END AS strength
FROM names LEFT JOIN pairs USING (variable_a, variable_b)
"""

WEATHER_BANDS = f"""
WITH {_BANDED}
SELECT factor, band, count(row_no) AS n_rows, avg(defect_rate) AS mean_rate
FROM (SELECT factor, unnest([1, 2, 3, 4, 5]) AS band FROM factors) LEFT JOIN banded USING (factor, band) GROUP BY ALL
"""

BAND_COMPARISONS = f"""
WITH {_BANDED},
rated AS (
    SELECT *, avg(defect_rate) OVER (PARTITION BY factor) AS grand FROM banded WHERE band + defect_rate IS NOT NULL
),
bands AS (
    SELECT factor, band, count(*) AS n, avg(defect_rate - grand) AS shift, coalesce(var_samp(defect_rate), 0) AS spread
    FROM rated GROUP BY ALL
),
sums AS (
    SELECT factor, count(band) AS k, coalesce(sum(n), 0)::BIGINT AS total, sum(n * shift * shift) AS explained,
        sum((n - 1) * spread) AS unexplained, min(spread) AS least_spread,
        sum((n - 1) * ln(nullif(spread, 0))) AS logs, sum(1 / (n - 1)) AS inverses
    FROM factors LEFT JOIN bands USING (factor) GROUP BY factor
)
SELECT factor, k::INT AS n_groups, total AS n_rows,
    CASE WHEN k > 1 AND unexplained > 0 THEN explained / (k - 1) / (unexplained / (total - k)) END AS f_value,
    CASE WHEN k > 1 AND least_spread > 0 THEN ((total - k) * ln(unexplained / (total - k)) - logs)
        / (1 + (inverses - 1 / (total - k)) / (3 * (k - 1))) END AS bartlett_value
FROM sums
"""
