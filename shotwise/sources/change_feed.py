"""Parse the shot store's change feed.

Each message is a JSON object whose ``payload`` is a JSON-encoded string. The payload's
``fullDocument`` holds the shot's fields as strings. The decoders support batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_extract_all,
    schema_of_variant,
    size,
    when,
)

from shotwise.functions.cells import number, valid_time
from shotwise.functions.frames import with_columns_evaluated_once
from shotwise.functions.plant import is_header
from shotwise.schema import SENSORS, SHOT_COLUMNS, ddl_fields, to_plant_column_name
from shotwise.sources.tables import read_table, repartition_small_scan

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_TIMESTAMP_PATTERN = r"time_stamp\D*+(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)"


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored change feed, repartitioning small scans because parsing costs far more than reading."""
    return repartition_small_scan(
        read_table(spark, data_dir, "shot_changes"), "msg_offset"
    )


def _may_contain_escaped_alnum() -> Column:
    """Check whether a message contains a Unicode escape that could encode a letter or digit."""
    return col("msg_value").contains("\\u00")


def may_contain(text: str) -> Column:
    """Build a cheap prefilter for raw messages containing the alphanumeric ``text``, with no false negatives."""
    return col("msg_value").contains(text) | _may_contain_escaped_alnum()


def may_be_since(time: Column) -> Column:
    """Build a cheap prefilter for raw messages with a shot at or after ``time``, with no false negatives.

    All messages pass if ``time`` is null.
    """
    max_timestamp = array_max(
        regexp_extract_all("msg_value", lit(_TIMESTAMP_PATTERN), 1)
    )
    return (
        time.isNull()
        | (max_timestamp >= time.cast("string"))
        | _may_contain_escaped_alnum()
    )


def _parse_json_with_sentinel(text: Column, *members: str) -> Column:
    """Parse JSON with a sentinel appended to detect trailing content, which ``from_json`` otherwise ignores."""
    wrapped_json = concat(lit('{"items": ['), text, lit(', {"end_mark": ""}]}'))
    item_fields = ", ".join([*members, "end_mark string"])
    return from_json(
        wrapped_json,
        f"items array<struct<{item_fields}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )


def _valid_object_or_null(parsed: Column) -> Column:
    """Return the parsed object if the input was exactly one valid JSON object, otherwise null."""
    items = parsed["items"]
    has_sentinel = (size(items) == 2) & get(items, 1)["end_mark"].isNotNull()
    return when(parsed["damage"].isNull() & has_sentinel, get(items, 0))


def document_schema(columns: Sequence[str]) -> str:
    """Return the document schema pruned to ``idx`` and ``columns``, so the parser can skip other fields."""
    return f"struct<{ddl_fields(dict.fromkeys(['idx', *columns]), 'string')}>"


def open_messages(messages: DataFrame, document: str) -> DataFrame:
    """Parse each message into a ``document`` column of the given type, or set its rejection ``reason``."""
    envelope_df = with_columns_evaluated_once(
        messages,
        {"_outer": _parse_json_with_sentinel(col("msg_value"), "payload variant")},
    )
    envelope = _valid_object_or_null(col("_outer"))
    payload_variant = envelope["payload"]
    payload = when(
        schema_of_variant(payload_variant) == "STRING", payload_variant.cast("string")
    )
    payload_df = with_columns_evaluated_once(
        envelope_df,
        {"_inner": _parse_json_with_sentinel(payload, f"fullDocument {document}")},
    )
    full_document = _valid_object_or_null(col("_inner"))["fullDocument"]
    reason = (
        when(full_document.isNotNull(), None)
        .when(col("msg_value").isNull(), "no_value")
        .when(envelope.isNull(), "bad_envelope")
        .when(payload.isNull(), "no_payload")
        .when(
            _valid_object_or_null(_parse_json_with_sentinel(payload)).isNull(),
            "bad_payload",
        )
        .otherwise("no_document")
    )
    return payload_df.select(
        *messages.columns, full_document.alias("document"), reason.alias("reason")
    )


def build_column_casts(columns: Sequence[str]) -> dict[str, Column]:
    """Build expressions that cast the timestamp and sensor columns in ``columns`` from strings."""
    parsers = {"time_stamp": valid_time, **dict.fromkeys(SENSORS, number)}
    return {name: parsers[name](name) for name in columns if name in parsers}


def has_all_sensors() -> Column:
    """Check whether a parsed document has a non-null value, valid or not, for every sensor."""
    return expr(" AND ".join(f"document.{name} IS NOT NULL" for name in SENSORS))


def extract_shots(
    parsed_df: DataFrame, columns: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Return one typed shot row per parsed message, excluding rejects and ingested header rows."""
    documents_df = parsed_df.filter(
        col("document").isNotNull() & ~is_header("document.idx")
    )
    flattened_df = documents_df.select(
        "msg_offset",
        "msg_time",
        *(f"document.{name}" for name in columns),
        *extra_columns,
    )
    return with_columns_evaluated_once(flattened_df, build_column_casts(columns))


def extract_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return parsed messages that have no document, with their rejection reason and raw value."""
    return parsed_df.filter(col("document").isNull()).select(
        "msg_offset", "msg_time", "reason", "msg_value"
    )


def decode_shots(
    messages: DataFrame, columns: Sequence[str] = SHOT_COLUMNS
) -> DataFrame:
    """Decode messages into typed shots with the given columns, without deduplicating redeliveries or corrections."""
    return extract_shots(open_messages(messages, document_schema(columns)), columns)


def decode_plant_shots(
    messages: DataFrame, columns: Sequence[str] = SHOT_COLUMNS
) -> DataFrame:
    """Decode shots like ``decode_shots``, from documents that use the plant's column names."""
    parsed_df = open_messages(
        messages, document_schema([to_plant_column_name(name) for name in columns])
    )
    return extract_shots(
        parsed_df.withColumn(
            "document", col("document").cast(document_schema(columns))
        ),
        columns,
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Parse raw messages and return those that have no document."""
    return extract_rejects(open_messages(messages, document_schema([])))


def parse_messages_with_rejects(
    messages: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse messages for jobs that need both shots and rejects. Only rejects retain their raw value."""
    parsed_df = open_messages(messages, document_schema(columns))
    rejected_value = when(col("document").isNull(), col("msg_value")).alias("msg_value")
    return parsed_df.select(
        "msg_offset", "msg_time", "document", "reason", rejected_value
    )
