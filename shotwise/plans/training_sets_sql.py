"""DuckDB reference query for the training table's log transform."""

from shotwise.plans.common_sql import expand_template
from shotwise.schema import BASE_SENSORS

_TRANSFORMED = """CASE WHEN min(@) OVER () < max(@) OVER () AND skewness(centred_#) OVER () > 2
    THEN log10(@ + abs(min(@) OVER ()) + 1) ELSE @ END AS @"""

LOG_TRANSFORMED_SENSORS = f"""
SELECT idx, class_label, {expand_template(BASE_SENSORS, _TRANSFORMED)}
FROM (SELECT *, {expand_template(BASE_SENSORS, "@ - avg(@) OVER () AS centred_#")} FROM labeled_shots)
"""
