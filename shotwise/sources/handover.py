"""Load tables shared between jobs, falling back to the input table until the warehouse table exists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shotwise.operators.merging import first_per_key
from shotwise.schema import TABLE_SCHEMAS
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.connectors import conform_to_schema
from shotwise.sources.tables import read_table

TRAINING_TABLE = "labeled_shots"
RECONSTRUCTION_LOG = "reconstructions"


def load_labelled_shots(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Load the training table with one row per numeric idx, preferring the outlier version of a corrected shot."""
    table = warehouse.table(TRAINING_TABLE)
    if not table.exists():
        return read_table(warehouse.spark, data_dir, TRAINING_TABLE)
    shots = conform_to_schema(table.read(), TRAINING_TABLE).filter("idx IS NOT NULL")
    return first_per_key(shots, ["idx"], [-col("class_label"), *shots.columns])


def load_reconstruction_log(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Load the log of autoencoder inputs and their reconstructions."""
    table = warehouse.table(RECONSTRUCTION_LOG, TABLE_SCHEMAS[RECONSTRUCTION_LOG])
    return (
        table.read()
        if table.exists()
        else read_table(warehouse.spark, data_dir, RECONSTRUCTION_LOG)
    )
