"""Brute-force DuckDB reference query for neighbouring pairs."""

from shotwise.plans.common_sql import LABELLED_POINTS, expand_template
from shotwise.schema import BASE_SENSORS

CLOSE_PAIRS = f"""
WITH {LABELLED_POINTS}
SELECT a.idx AS idx_a, b.idx AS idx_b, machine_name, sqrt({expand_template(BASE_SENSORS, "(a.@ - b.@) ** 2", " + ")}) AS distance
FROM points a JOIN points b USING (machine_name) WHERE a.idx < b.idx AND distance <= 1
"""
