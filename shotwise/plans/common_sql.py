"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Constants are hard-coded rather than imported from the jobs, so that the reference queries verify them too.
"""

from collections.abc import Iterable

from shotwise.schema import BASE_SENSORS, FEATURES, SENSORS, SHOT_COLUMNS


def expand_template(names: Iterable[str], template: str, separator: str = ", ") -> str:
    """Render the template once per name, replacing ``@`` with the name and ``#`` with its 1-based index."""
    return separator.join(
        template.replace("@", name).replace("#", str(i))
        for i, name in enumerate(names, 1)
    )


def finite_or_null(expr: str) -> str:
    """Build SQL that casts to double, returning null for NaN or infinity."""
    return f"(CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END)"


def number(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, returning null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END)"


def try_parse_timestamp(expr: str) -> str:
    """Build SQL that parses a timestamp, returning null unless it round-trips to the same string."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"(CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0 THEN {parsed} END)"


def product_route(product_name: str) -> str:
    """Build SQL that maps a product name to its route."""
    return f"CASE WHEN contains({product_name}, '9000a') THEN 'path_main' ELSE 'path_vari' END"


def build_cleansing_ctes(source: str, partition_by: str) -> str:
    """Build CTEs, ending in ``cleansed``, that mask, scale and impute the source's sensor columns per group."""
    window = f"WINDOW own AS (PARTITION BY {partition_by})"
    is_inlier = "@ BETWEEN quantile_cont(@, 0.05) OVER own - 1e-9 AND quantile_cont(@, 0.95) OVER own + 1e-9"
    scaled = "(@ - min(@) OVER own) / coalesce(nullif(max(@) OVER own - min(@) OVER own, 0), 1) AS @"
    return f"""
masked AS (SELECT * REPLACE ({expand_template(SENSORS, f"CASE WHEN {is_inlier} THEN @ END AS @")}) FROM {source} {window}),
scaled AS (SELECT * REPLACE ({expand_template(SENSORS, scaled)}) FROM masked {window}),
averaged AS (SELECT *, list_avg([{expand_template(SENSORS, "@")}]) AS row_mean FROM scaled),
cleansed AS (
    SELECT * REPLACE ({expand_template(SENSORS, "coalesce(@, row_mean) AS @")}) FROM averaged WHERE row_mean IS NOT NULL
)"""


PRODUCT = r"regexp_replace(additional_info_1, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')"

MESSAGES = """
envelopes AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS envelope FROM shot_changes
),
payloads AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(envelope, '$.payload') = 'VARCHAR' THEN envelope ->> '$.payload' END AS payload
    FROM envelopes
),
changes AS MATERIALIZED (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS change FROM payloads),
messages AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(change, '$.fullDocument') = 'OBJECT' THEN json_extract(change, '$.fullDocument')
        END AS document
    FROM changes
)"""

SHOT_DOCUMENTS = f"""{MESSAGES},
document_cells AS MATERIALIZED (
    SELECT msg_offset, msg_time, document, {expand_template(SHOT_COLUMNS, "json_extract_string(document, '$.@') AS @")}
    FROM messages WHERE document IS NOT NULL AND json_extract_string(document, '$.idx') IS DISTINCT FROM 'idx'
),
shot_documents AS MATERIALIZED (
    SELECT * EXCLUDE (document)
        REPLACE ({try_parse_timestamp("time_stamp")} AS time_stamp, {expand_template(SENSORS, number("@") + " AS @")})
    FROM document_cells
)"""

LATEST_MODELS = """
newest AS (
    SELECT * FROM model_registry
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY inserted_time DESC, file_id DESC) = 1
)"""

# Requires WITH RECURSIVE. The last CTE has reconstruction errors for shot documents with a timestamp and all features.
RECONSTRUCTED_DOCUMENTS = f"""{SHOT_DOCUMENTS}, {LATEST_MODELS},
network AS (SELECT file_id, layers FROM newest WHERE model_name = 'autoencoder'),
inputs AS (
    SELECT msg_offset,
        [{expand_template(FEATURES, "(@ - data_min[#]) / coalesce(nullif(data_max[#] - data_min[#], 0), 1)")}] AS scaled
    FROM shot_documents JOIN newest ON model_name = 'scaler_data'
    WHERE time_stamp IS NOT NULL AND {expand_template(FEATURES, "@ IS NOT NULL", " AND ")}
),
passes AS (
    SELECT msg_offset, scaled, 0 AS depth, scaled AS signal FROM inputs
    UNION ALL
    SELECT msg_offset, scaled, depth + 1, [
        greatest(
            layer.bias[j] + list_sum([signal[i] * layer.weights[i][j] FOR i IN range(1, len(signal) + 1)]),
            CASE WHEN depth + 1 < n_layers THEN 0 END
        ) FOR j IN range(1, len(layer.bias) + 1)
    ]
    FROM passes JOIN (
        SELECT unnest(layers) AS layer, unnest(range(len(layers))) AS place, len(layers) AS n_layers FROM network
    ) ON place = depth
),
rebuilt AS (
    SELECT shot_documents.*, file_id AS model_id, scaled, signal, {expand_template(FEATURES, "abs(signal[#] - scaled[#]) AS e#")}
    FROM passes JOIN network ON depth = len(layers) JOIN shot_documents USING (msg_offset)
)"""

# Reads ``batches`` (id, batch and errors e1 to e4) and produces ``deviations`` with standard and min-max scores.
DEVIATIONS = f"""
centred AS (SELECT id, batch, {expand_template(FEATURES, "e# - avg(e#) OVER (PARTITION BY batch) AS x#")} FROM batches),
weighted AS (
    SELECT id, batch,
        {", ".join(expand_template(FEATURES, f"x# * covar_samp(x#, x{k}) OVER own", " + ") + f" AS u{k}" for k in "1234")}
    FROM centred WINDOW own AS (PARTITION BY batch)
),
pairwise AS (
    SELECT weighted.id, batch, coalesce(avg(abs({expand_template(FEATURES, "u# * x#", " + ")})), 0) AS deviation
    FROM weighted JOIN centred USING (batch) GROUP BY ALL
),
deviations AS (
    SELECT id, batch, deviation,
        CASE WHEN varies THEN abs(deviation - mean) / std ELSE 0 END AS score_standard,
        CASE WHEN varies THEN (deviation - low) / (high - low) ELSE 0 END AS score_minmax
    FROM pairwise JOIN (
        SELECT batch, avg(deviation) AS mean, stddev_pop(deviation) AS std, min(deviation) AS low,
            max(deviation) AS high, count(*) >= 3 AND high > low * (1 + 1e-9) AS varies
        FROM pairwise GROUP BY batch
    ) USING (batch)
)"""

LABELLED_POINTS = f"""
points AS MATERIALIZED (
    SELECT idx, machine_name, class_label,
        (5 * (row_number() OVER (PARTITION BY class_label ORDER BY idx) - 1)
            // count(*) OVER (PARTITION BY class_label))::INT AS fold,
        {expand_template(BASE_SENSORS, "coalesce((@ - avg(@) OVER ()) / nullif(stddev_pop(@) OVER (), 0), 0) AS @")}
    FROM labeled_shots
)"""
