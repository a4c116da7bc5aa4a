"""The model registry: a table with one row per saved version of a model."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from shotwise.functions.frames import create_local_df
from shotwise.functions.times import get_max_timestamp, utc_now
from shotwise.models.network import Network
from shotwise.schema import TABLE_SCHEMAS
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.tables import read_table


@dataclass(frozen=True)
class ModelVersion:
    """A model version to register. Scaler bounds and network layers are stored inline; other models use files."""

    model_name: str
    bounds: tuple[Sequence[float], Sequence[float]] = ((), ())
    network: Network | None = None
    file_id: str = field(default_factory=lambda: uuid.uuid4().hex)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each model's latest ``file_id`` and ``inserted_time``, plus ``n_versions``. Ties go to the highest ID."""
    latest_df = versions.groupBy("model_name").agg(
        F.max(struct("inserted_time", "file_id")).alias("newest"),
        count("*").alias("n_versions"),
    )
    return latest_df.select(
        "model_name", "newest.file_id", "newest.inserted_time", "n_versions"
    )


class ModelRegistry:
    """A copy-on-write registry that reads the input table until the first write, then uses a warehouse copy."""

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self._given = read_table(warehouse.spark, data_dir, "model_registry")
        self._copy = warehouse.table("model_registry", TABLE_SCHEMAS["model_registry"])
        self._copying = Lock()

    @cached_property
    def _latest_at_first(self) -> datetime:
        return get_max_timestamp(self.versions(), "inserted_time") or datetime.min

    def has_batch(self, batch: str) -> bool:
        """Return whether the named batch has been registered."""
        return batch in self._copy.batches()

    def versions(self, before: str | None = None) -> DataFrame:
        """Return all versions, or only those registered prior to the batch named by ``before``."""
        return self._copy.read(before) if self._copy.exists() else self._given

    def newest(self, *model_names: str, before: str | None = None) -> dict[str, Row]:
        """Return the latest version of each named model, omitting models with no versions."""
        filtered_df = self.versions(before).filter(col("model_name").isin(*model_names))
        latest_df = filtered_df.groupBy("model_name").agg(
            max_by(struct("*"), struct("inserted_time", "file_id"))
        )
        return dict(latest_df.collect())

    def register(
        self, versions: Sequence[ModelVersion], batch: str | None = None
    ) -> None:
        """Atomically register related versions as the latest. The write is idempotent if ``batch`` is given."""
        with self._copying:
            if not self._copy.exists():
                self._copy.replace(self._given)
        now = max(
            utc_now(),
            self._latest_at_first + timedelta(microseconds=len(self._copy.batches())),
        )
        rows = []
        for version in versions:
            layers = version.network.stored_layers() if version.network else []
            rows.append(
                (
                    version.file_id,
                    version.model_name,
                    now,
                    *map(list, version.bounds),
                    layers,
                )
            )
        self._copy.append(
            create_local_df(self._copy.spark, rows, self._given.schema).coalesce(1),
            batch,
        )
