"""Readers for CSV files staged by this library and for manual exports whose columns vary by file."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StructType

from shotwise.functions.frames import with_columns_evaluated_once
from shotwise.operators.ordering import with_position
from shotwise.operators.skew import join_lookup

BYTE_ORDER_MARK = "\ufeff"

# Doubled quotes and a fixed line separator let any string round-trip. Timestamps keep full precision.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Without this option, the parser drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Matches one quoted or unquoted field and its trailing comma.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def read_staged_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files written with ``CSV_DIALECT``, failing on malformed input rather than loading corrupt values."""
    # Use a null marker that never occurs in the data, so only unquoted empty fields become null.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, 1-based ``line_no`` and ``line_text`` for ``parse_csv_exports``."""
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    numbered_df = with_position(lines_df, ["file_name"], ["block", "serial"])
    return numbered_df.select(
        "file_name", (col("position") + 1).alias("line_no"), "line_text"
    )


def _split_csv_line(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def _unquote(cell: Column) -> Column:
    unquoted = cell.substr(lit(2), length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(cell)


def parse_csv_exports(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV export lines into string columns using each file's own header.

    The header (first line), totals footer (last line) and empty lines are skipped.
    Fields missing from a file or from a short line are null.
    """
    header = regexp_replace(min_by("line_text", "line_no"), f"^{BYTE_ORDER_MARK}", "")
    file_metadata_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.max("line_no").alias("total_no"),
        transform(_split_csv_line(header), _unquote).alias("names"),
    )
    column_indices = array(
        *((array_position("names", name) - 1).cast("int") for name in columns)
    )
    layouts_df = file_metadata_df.withColumn("places", column_indices).drop("names")
    data_lines_df = join_lookup(
        lines_df.filter("line_text != ''"), layouts_df, ["file_name"]
    ).filter("line_no > header_no AND line_no < total_no")
    selected_fields = transform("places", lambda index: _unquote(get("raw", index)))
    records_df = with_columns_evaluated_once(
        data_lines_df, {"raw": _split_csv_line(col("line_text"))}
    ).withColumn("cells", selected_fields)
    return records_df.selectExpr(
        "file_name",
        "line_no",
        *(f"cells[{index}] AS {name}" for index, name in enumerate(columns)),
    )
