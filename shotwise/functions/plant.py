"""Plant-specific business rules for products, machine lines and the two processing routes."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from shotwise.functions.cells import stripped

# Substring present in every name of the main product, the only product with trained models.
MAIN_PRODUCT_MARKER = "9000a"
MAIN_ROUTE = "path_main"
OTHER_ROUTE = "path_vari"

# Machines excluded from reports, and the production lines for unnamed machines and for all others.
UNREPORTED_MACHINES = ("7", "6i")
DEFAULT_LINE = 25
NAMED_LINE = 6


def product() -> Column:
    """Return the product name, trimming whitespace entered by machine operators."""
    return stripped("additional_info_1").alias("product")


def is_main_product(product_col: str = "additional_info_1") -> Column:
    """Check whether ``product_col`` identifies the main product."""
    return col(product_col).contains(MAIN_PRODUCT_MARKER)


def product_route(product_col: str) -> Column:
    """Return the training and scoring route for the dominant product in ``product_col``."""
    return (
        when(is_main_product(product_col), MAIN_ROUTE)
        .otherwise(OTHER_ROUTE)
        .alias("route")
    )


def is_reported_machine() -> Column:
    """Check whether the shot's machine is included in reports."""
    machine = col("machine_name")
    return machine.isNull() | ~machine.isin(*UNREPORTED_MACHINES)


def machine_line() -> Column:
    """Return the production line of the shot's machine."""
    return (
        when(col("machine_name") == "", DEFAULT_LINE)
        .otherwise(NAMED_LINE)
        .alias("machine_line")
    )


def is_header(idx_col: str = "idx") -> Column:
    """Check whether the row is a CSV header that was ingested as data. Never returns null."""
    return col(idx_col).eqNullSafe("idx")


def defect_rate() -> Column:
    """Compute ``defective / produced``. Returns 0 for an idle day and null for defects without production."""
    return expr(
        "IF(produced = 0 AND defective = 0, 0, try_divide(defective, produced)) AS defect_rate"
    )
