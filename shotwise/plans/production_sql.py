"""DuckDB reference queries for production runs and shot history slices."""

SHOTS_IN_RUNS = """
WITH stepped AS (
    SELECT idx, machine_name, time_stamp, epoch_us(time_stamp) - epoch_us(lag(time_stamp) OVER machine) AS pause
    FROM shots WHERE time_stamp IS NOT NULL WINDOW machine AS (PARTITION BY machine_name ORDER BY time_stamp, idx)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 900000000) OVER (PARTITION BY machine_name ORDER BY time_stamp, idx) AS run_no
    FROM stepped
)
SELECT idx, machine_name, run_no,
    row_number() OVER (PARTITION BY machine_name, run_no ORDER BY time_stamp, idx) - 1 AS run_position,
    min(time_stamp) OVER run AS run_start, count(*) OVER run AS run_size, count(*) OVER run < 30 AS is_short
FROM numbered WINDOW run AS (PARTITION BY machine_name, run_no)
"""

RUNS_BY_ARRIVAL = """
WITH stepped AS (
    SELECT idx, machine_name,
        date_diff('second', lag(time_stamp) OVER (PARTITION BY machine_name ORDER BY idx), time_stamp) AS step
    FROM shots WHERE time_stamp IS NOT NULL
)
SELECT idx, machine_name,
    count(*) FILTER ((step % 86400 + 86400) % 86400 > 900) OVER (PARTITION BY machine_name ORDER BY idx) AS run_no
FROM stepped
"""

LABEL_SHARES_BY_RUN = """
WITH stepped AS (
    SELECT *, epoch_seconds - lag(epoch_seconds) OVER (PARTITION BY machine_name ORDER BY epoch_seconds) AS pause
    FROM labeled_shots
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 900) OVER (PARTITION BY machine_name ORDER BY epoch_seconds) AS run_no
    FROM stepped
)
SELECT machine_name, run_no, min(epoch_seconds) AS start_seconds, max(epoch_seconds) AS end_seconds,
    count(*) AS n_shots, count(*) FILTER (class_label = 1) AS n_outliers,
    100 * avg(class_label) AS outlier_percent, 100 * avg(1 - class_label) AS normal_percent
FROM numbered GROUP BY ALL
"""

HISTORY_SLICE = """
SELECT row_number() OVER (ORDER BY time_stamp NULLS LAST, idx) - 1 AS row_position,
    idx, machine_name, additional_info_1, time_stamp
FROM shots QUALIFY row_position >= 362 AND row_position < 1629
"""
