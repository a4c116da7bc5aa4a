"""The output directory for job tables, reports, exports, models and progress tracking."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shotwise.session import new_scratch_dir
from shotwise.sinks.folders import VersionedDirectory
from shotwise.sinks.tables import KeyedTable, Table
from shotwise.sources.csv_files import BYTE_ORDER_MARK, CSV_DIALECT

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 20


class Warehouse:
    """Named outputs under a root directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_dir(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def folder(self, name: str) -> VersionedDirectory:
        """Return a versioned directory for atomic writes in any format."""
        return VersionedDirectory(self.spark, self.path(name))

    def table(
        self, name: str, schema: StructType | str | None = None, part: str | None = None
    ) -> Table:
        """Return the named table. If a schema is given, it reads as empty before its first write."""
        return Table(self.spark, self.path(name), schema, part)

    def keyed_table(
        self, name: str, keys: Sequence[str], schema: str, part: str = "0"
    ) -> KeyedTable:
        """Return the named keyed table, which holds one row per key."""
        return KeyedTable(self.spark, self.path(name), keys, schema, part)

    def report(self, name: str, df: DataFrame) -> None:
        """Overwrite the table ``reports/<name>`` with ``df`` and log its first rows."""
        report_df = self.table(f"reports/{name}").replace(df)
        if log.isEnabledFor(logging.INFO):
            for row in report_df.take(_MAX_LOGGED_ROWS):
                log.info("%s: %s", name, row.asDict())

    def export_csv(
        self,
        name: str,
        df: DataFrame,
        batch: str | None = None,
        byte_order_mark: bool = False,
    ) -> str:
        """Write UTF-8 CSV files with a header and return the output directory.

        Spreadsheet programs need the byte order mark to recognise UTF-8.
        """
        if byte_order_mark:
            df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
        return (
            self.folder(name)
            .write(df.write.options(**CSV_DIALECT).csv, batch, whole=True)
            .path
        )
