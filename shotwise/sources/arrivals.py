"""Incremental ingestion of files added to an input table since a job last read it."""

from pyspark.sql import DataFrame

from shotwise.functions.frames import create_local_df
from shotwise.schema import TABLE_SCHEMAS
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.tables import table_path

_FILE_SCHEMA = "path string, length bigint, modified bigint"


class IncrementalFileSource:
    """A source of the table files that are new or modified since the named consumer last processed them.

    Progress is tracked by file rather than by key, so late-arriving rows are always picked up. Rows are redelivered
    if a file is rewritten or a job stops before ``acknowledge``, so consumers must still deduplicate by key.
    """

    def __init__(
        self, warehouse: Warehouse, data_dir: str, table: str, consumer_name: str
    ):
        self._spark = warehouse.spark
        self._schema = TABLE_SCHEMAS[table]
        self._taken = warehouse.table(f"progress/{consumer_name}_files", _FILE_SCHEMA)
        listing_df = self._spark.read.load(table_path(data_dir, table), "binaryFile")
        current_files_df = listing_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )
        self.files = current_files_df.join(
            self._taken.read(), current_files_df.columns, "anti"
        ).collect()

    def rows(self) -> DataFrame:
        """Read the rows of the new and modified files."""
        if not self.files:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(file.path for file in self.files)
        )

    def acknowledge(self) -> None:
        """Mark the files as processed. Call this only after the consumer has durably stored its output."""
        if self.files:
            self._taken.append(
                create_local_df(self._spark, self.files, _FILE_SCHEMA).coalesce(1)
            )
