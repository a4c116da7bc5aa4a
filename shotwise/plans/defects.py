"""Defect analysis: build a ledger from manual sheets and CSV exports, and relate defects to weather conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    month,
    year,
)

from shotwise.functions.cells import grouped_number, valid_date
from shotwise.functions.frames import create_local_df, with_columns_evaluated_once
from shotwise.functions.plant import defect_rate
from shotwise.operators.significance import (
    band_statistics,
    compare_bands,
    correlation_matrix,
    pearson_tests,
)
from shotwise.schema import (
    DEFECT_KINDS,
    LEDGER_COLUMNS,
    LEDGER_NUMERIC_COLUMNS,
    WEATHER_COLUMNS,
)
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.csv_files import parse_csv_exports
from shotwise.sources.tables import read_table

# Each weather factor has five bands. Temperature bands include their upper bound, humidity bands their lower bound.
# Air quality levels are ordered from very bad to very good.
TEMPERATURE_EDGES = (5, 10, 15, 25)
HUMIDITY_EDGES = (55, 65, 75, 85)
AIR_QUALITY_LEVELS = ("매우나쁨", "나쁨", "보통", "좋음", "매우좋음")
FACTORS = ("temperature", "humidity", "air_quality")

CORRELATION_COLUMNS = (*DEFECT_KINDS, "defect_rate", *WEATHER_COLUMNS)
PEARSON_TEST_COLUMNS = (
    "crack",
    "shrinkage",
    "first_run",
    "bubble",
    "temperature",
    "humidity",
)


def parse_ledger(sheets: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Parse sheet rows and CSV data lines into one typed DataFrame. Missing or invalid numbers default to 0."""
    sheet_rows = sheets.selectExpr(
        "'sheet' AS source_kind", "sheet_name AS source_name", "row_no", *LEDGER_COLUMNS
    )
    export_rows = parse_csv_exports(export_lines, LEDGER_COLUMNS).selectExpr(
        "'csv' AS source_kind",
        "file_name AS source_name",
        "line_no AS row_no",
        *LEDGER_COLUMNS,
    )
    numeric_exprs = {
        name: coalesce(grouped_number(name), lit(0.0))
        for name in LEDGER_NUMERIC_COLUMNS
    }
    typed = with_columns_evaluated_once(
        sheet_rows.unionByName(export_rows),
        {"production_date": valid_date("production_date"), **numeric_exprs},
    )
    return typed.select(
        "source_kind",
        "source_name",
        "row_no",
        "production_date",
        year("production_date").alias("production_year"),
        month("production_date").alias("production_month"),
        *LEDGER_NUMERIC_COLUMNS,
        expr("nullif(air_quality, '') AS air_quality"),
        defect_rate(),
    )


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ledger(
        read_table(spark, data_dir, "defect_sheets"),
        read_table(spark, data_dir, "defect_csv_lines"),
    )


def _compute_rate_stats_by_band(ledger: DataFrame) -> DataFrame:
    """Compute ``band_statistics`` of the defect rate for each ``factor`` and non-empty ``band``."""
    bands = ledger.select(
        "defect_rate",
        sum(
            ((col("temperature") > edge).cast("int") for edge in TEMPERATURE_EDGES), 1
        ).alias("temperature"),
        sum(
            ((col("humidity") >= edge).cast("int") for edge in HUMIDITY_EDGES), 1
        ).alias("humidity"),
        array_position(lit(list(AIR_QUALITY_LEVELS)), col("air_quality"))
        .cast("int")
        .alias("air_quality"),
    )
    unpivoted = bands.unpivot("defect_rate", list(FACTORS), "factor", "band").filter(
        "band > 0"
    )
    return band_statistics(unpivoted, ["factor", "band"], "defect_rate")


def build_defect_ledger(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Combine the defect sheets and CSV exports, whose schemas differ, into one typed table with defect rates."""
    return (
        Warehouse(spark, out_dir)
        .table("defect_ledger")
        .replace(_read_ledger(spark, data_dir))
    )


def monthly_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly produced and defective totals and the defect rate for each sheet or export."""
    return (
        _read_ledger(spark, data_dir)
        .groupBy("source_kind", "source_name", "production_year", "production_month")
        .agg(
            count("*").alias("n_rows"),
            F.sum("produced").alias("produced"),
            F.sum("defective").alias("defective"),
        )
        .select("*", defect_rate())
    )


def defect_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of defect types, defect rate and weather, with a strength label per pair."""
    return correlation_matrix(_read_ledger(spark, data_dir), CORRELATION_COLUMNS)


def defect_pearson_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Pearson correlation tests of the defect rate against four defect types, temperature and humidity."""
    return pearson_tests(
        _read_ledger(spark, data_dir), "defect_rate", PEARSON_TEST_COLUMNS
    )


def defect_weather_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean defect rate for the five bands each of temperature, humidity and air quality."""
    band_keys = [
        (factor, band)
        for factor in FACTORS
        for band in range(1, len(AIR_QUALITY_LEVELS) + 1)
    ]
    bands = create_local_df(spark, band_keys, "factor string, band int")
    band_stats = bands.join(
        _compute_rate_stats_by_band(_read_ledger(spark, data_dir)),
        bands.columns,
        "left",
    )
    return band_stats.selectExpr(
        *bands.columns, "nvl(n_rows, 0) AS n_rows", "mean AS mean_rate"
    )


def defect_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the defect rate's mean (ANOVA) and variance (Bartlett's test) differ between weather bands."""
    factors = create_local_df(spark, [(factor,) for factor in FACTORS], "factor string")
    test_results = compare_bands(
        _compute_rate_stats_by_band(_read_ledger(spark, data_dir)), "factor"
    )
    return factors.join(test_results, "factor", "left").fillna(
        0, ["n_groups", "n_rows"]
    )
