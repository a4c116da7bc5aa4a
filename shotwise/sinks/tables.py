"""Parquet tables with four write modes: append, overwrite, insert-if-absent and upsert."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from shotwise.functions.frames import (
    null_safe_join,
    typed_literal,
    create_local_df,
    union_all,
)
from shotwise.operators.merging import first_per_key, compute_upserts
from shotwise.operators.skew import estimate_total_bytes
from shotwise.session import BROADCAST_BYTES, materialize
from shotwise.sinks.folders import PARTITION_COLUMN, VersionedDirectory, Commit

_COMPACTION_PREFIX = "compaction-"


def prefilter_by_keys(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows whose keys may match ``source_df``, without a shuffle.

    A range filter on the first key lets Parquet skip files. Small key sets also get a broadcast semi join.
    """
    keys_df = source_df.select(*keys)
    first_key = col(keys[0])
    min_key, max_key, n_bytes = keys_df.agg(
        F.min(first_key), F.max(first_key), estimate_total_bytes(keys_df.schema)
    ).first()
    data_type = keys_df.schema[0].dataType
    in_range_df = target_df.filter(
        first_key.isNull()
        | first_key.between(
            typed_literal(min_key, data_type), typed_literal(max_key, data_type)
        )
    )
    return (
        null_safe_join(in_range_df, broadcast(keys_df), keys, "semi")
        if n_bytes <= BROADCAST_BYTES.of(source_df)
        else in_range_df
    )


class Table:
    """A Parquet table with atomic writes.

    A write with a ``batch`` name is idempotent: retrying a committed batch writes nothing. Each write
    returns the rows it stored, read back from the table. If a ``part`` expression is given, each write
    is partitioned by its value so that readers can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        part: str | None = None,
    ):
        self.spark = spark
        self.folder = VersionedDirectory(spark, path)
        self.schema = schema
        self.part = part

    def load(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits."""
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(
                    f"nothing has been written to {self.folder.path}"
                )
            return create_local_df(self.spark, [], self.schema)
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(
            *(commit.path for commit in commits), recursiveFileLookup=True
        )

    def _store(
        self, build_df: Callable[[], DataFrame], batch: str | None, whole: bool = False
    ) -> DataFrame:
        def write_parquet(path: str) -> None:
            df = build_df()
            self.schema = df.schema
            if self.part is None:
                df.write.parquet(path)
            else:
                df.withColumn(PARTITION_COLUMN, expr(self.part)).write.partitionBy(
                    PARTITION_COLUMN
                ).parquet(path)

        return self.load([self.folder.write(write_parquet, batch, whole)])

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition value to write fewer files, splitting large partitions across tasks."""
        return (
            df.withColumn(PARTITION_COLUMN, expr(self.part))
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.folder.writes())

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [commit.batch for commit in self.folder.writes()]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the named batch."""
        return self.load(self.folder.current(before))

    def part_names(self) -> set[str]:
        """Return the partition values in the current snapshot, as strings."""
        return {
            name
            for commit in self.folder.current()
            for name in self.folder.parts(commit)
        }

    def read_parts(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the partitions whose value satisfies ``predicate``, without opening files in other partitions."""
        partitions_by_commit = map(self.folder.parts, self.folder.current())
        return self.load(
            [
                commit
                for partitions in partitions_by_commit
                for name, commit in partitions.items()
                if predicate(name)
            ]
        )

    def read_batch(self, *batches: str) -> DataFrame:
        """Read the rows written by the named batches."""
        return self.load(
            [commit for commit in self.folder.writes() if commit.batch in batches]
        )

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append all rows of ``df``."""
        return self._store(lambda: df, batch)

    def replace(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``. Readers see the previous snapshot until the write commits."""
        return self._store(lambda: df, batch, whole=True)

    def insert_absent(
        self, df: DataFrame, keys: Sequence[str], batch: str | None = None
    ) -> DataFrame:
        """Insert the rows whose key is not yet in the table. ``df`` must have one row per key.

        List a timestamp column first in ``keys`` so that only files overlapping its range are read.
        """

        def find_new_rows() -> DataFrame:
            if not self.exists():
                return df
            self.schema = df.schema
            source_df = materialize(df)
            return null_safe_join(
                source_df,
                prefilter_by_keys(self.read(), source_df, keys).select(*keys),
                keys,
                "anti",
            )

        return self._store(find_new_rows, batch)

    def forward_to(self, target: "Table", without: Sequence[str] = ()) -> None:
        """Copy the appended batches that are missing from ``target``, delivering each row exactly once."""
        delivered_batches = set(target.batches())
        for commit in self.folder.writes():
            if not commit.whole and commit.batch not in delivered_batches:
                target.append(self.load([commit]).drop(*without), commit.batch)

    def compact(self) -> None:
        """Compact the table into a single commit so that reads open fewer directories."""
        self.replace(self.read())


def _filter_live_rows(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter("_live").drop("_version", "_live")


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the affected rows, and reads return the latest version of each key. The table
    is partitioned by ``part``, an integer expression over the keys. A batch reads only the partitions
    that contain its keys, and each partition is compacted independently after ``COMPACT_AFTER`` upserts.
    """

    COMPACT_AFTER = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        part: str = "0",
    ):
        self.keys = list(keys)
        self._versions = Table(
            spark, path, f"{schema}, _version bigint, _live boolean", part
        )
        self._parts_of = cache(self._versions.folder.parts)

    def _versioned(self, df: DataFrame, live: bool) -> DataFrame:
        commits = self._versions.folder.writes()
        version = lit(commits[-1].number + 1 if commits else 0).cast("bigint")
        return df.withColumns({"_version": version, "_live": lit(live)})

    def _rewrite(self, df: DataFrame) -> None:
        self._versions.replace(self._versions.gathered(self._versioned(df, live=True)))

    def load_once(self, df: DataFrame) -> None:
        """Write ``df`` as the initial load if the table has no commits."""
        if not self._versions.exists():
            self._rewrite(df)

    def _parts(self, before: str | None = None) -> dict[str, list[Commit]]:
        """Return the commits of each partition: its base, flagged as ``whole``, and any later upserts."""
        partitions = defaultdict(list)
        for commit in self._versions.folder.current(before):
            for name, partition_commit in self._parts_of(commit).items():
                if commit.batch.startswith(_COMPACTION_PREFIX):
                    partitions[name] = [partition_commit._replace(whole=True)]
                else:
                    partitions[name].append(partition_commit)
        return partitions

    def _newest(self, partitions: Iterable[list[Commit]]) -> DataFrame:
        """Return the latest version of each key in the given partitions, including tombstones."""
        commits = [commit for partition in partitions for commit in partition]
        df = self._versions.load([commit for commit in commits if commit.whole])
        if upserts := [commit for commit in commits if not commit.whole]:
            changes_df = self._versions.load(upserts)
            latest_df = first_per_key(changes_df, self.keys, [-col("_version")])
            df = null_safe_join(
                df, changes_df.select(*self.keys), self.keys, "anti"
            ).unionByName(latest_df)
        return df

    def last_batch(self, before: str | None = None) -> str | None:
        """Return the name of the latest batch, or of the one before the named batch, ignoring partition compactions."""
        names = [commit.batch for commit in self._versions.folder.current(before)]
        return next(
            (
                name
                for name in reversed(names)
                if not name.startswith(_COMPACTION_PREFIX)
            ),
            None,
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the named batch."""
        return _filter_live_rows(self._newest(self._parts(before).values()))

    def stored_for(self, df: DataFrame, before: str | None = None) -> DataFrame:
        """Read all rows in the partitions that the keys of ``df`` map to."""
        partitions = self._parts(before)
        if len(partitions) > 1:
            affected_partitions = (
                df.selectExpr(f"string({self._versions.part})").distinct().collect()
            )
            partitions = {name: partitions[name] for (name,) in affected_partitions}
        return _filter_live_rows(self._newest(partitions.values()))

    def put(
        self, df: DataFrame, batch: str | None = None, remove: DataFrame | None = None
    ) -> DataFrame:
        """Upsert the full rows in ``df`` and, in the same commit, delete the other keys listed in ``remove``."""
        change_dfs = [self._versions.load([]), self._versioned(df, live=True)]
        if remove is not None:
            change_dfs.append(self._versioned(remove.select(*self.keys), live=False))
        written_df = self._versions.append(union_all(change_dfs), batch)
        if partitions_to_compact := [
            commits
            for commits in self._parts().values()
            if len(commits) > self.COMPACT_AFTER
        ]:
            self._versions.append(
                self._versions.gathered(self._newest(partitions_to_compact)),
                f"{_COMPACTION_PREFIX}{uuid.uuid4().hex}",
            )
        return _filter_live_rows(written_df)

    def compact(self) -> None:
        """Compact the table into a single commit, after which ``VersionedDirectory.unused`` lists all earlier ones."""
        self._rewrite(self.read())

    def upsert(self, changes_df: DataFrame, batch: str | None = None) -> DataFrame:
        """Upsert the columns in ``changes_df``, including nulls. Existing rows keep their other columns.

        ``changes_df`` must have one row per key and should be materialized because it is read several times.
        Only new or changed rows are written and returned.
        """
        return self.put(
            compute_upserts(self.stored_for(changes_df), changes_df, self.keys), batch
        )
