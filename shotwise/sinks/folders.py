"""Atomic writes on plain file systems and object stores.

Each write goes to a new subdirectory and is committed by creating an empty marker file of the same name
in ``_finished``. Nothing is renamed, overwritten or deleted, so an interrupted write leaves the previous
snapshot readable, and files never disappear during a read. Different batches may be appended
concurrently, but a full overwrite requires exclusive access to the directory.
"""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from shotwise.session import resolve_hadoop_path

# A write may be partitioned into subdirectories by this column.
PARTITION_COLUMN = "part"

_COMMIT_MARKER_DIR = "_finished"
_BATCH_NAME = re.compile(r"[\w-]+", re.ASCII)
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class Commit(NamedTuple):
    """A committed write. If ``whole`` is set, it is a full overwrite that supersedes all earlier commits."""

    number: int
    whole: bool
    batch: str
    path: str


class VersionedDirectory:
    """A directory of sequentially numbered commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _names_in(self, path: str) -> list[str]:
        fs, hadoop_path = resolve_hadoop_path(self.spark, path)
        return (
            [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else []
        )

    def writes(self) -> list[Commit]:
        """List all commits, oldest first, including superseded commits whose data files have been deleted."""
        commits = []
        for name in self._names_in(f"{self.path}/{_COMMIT_MARKER_DIR}"):
            version, mode, batch, _ = name.split(".")
            commits.append(
                Commit(int(version), mode == "whole", batch, f"{self.path}/{name}")
            )
        return sorted(commits)

    def current(self, before: str | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or in the snapshot just before the named batch."""
        active_commits: list[Commit] = []
        for commit in self.writes():
            if commit.batch == before:
                break
            if commit.whole:
                active_commits.clear()
            active_commits.append(commit)
        return active_commits

    def parts(self, commit: Commit) -> dict[str, Commit]:
        """Map each partition value in ``commit`` to a copy of the commit that points to the partition's directory."""
        partition_dirs = (
            name
            for name in self._names_in(commit.path)
            if name.startswith(f"{PARTITION_COLUMN}=")
        )
        return {
            name.partition("=")[2]: commit._replace(path=f"{commit.path}/{name}")
            for name in partition_dirs
        }

    def pattern(self) -> str:
        """Return a glob that matches only the current snapshot, for readers that take a single path."""
        names = ",".join(commit.path.rpartition("/")[2] for commit in self.current())
        return _GLOB_CHARACTER.sub(r"\\\g<0>", self.path) + f"/{{{names}}}"

    def unused(self) -> list[str]:
        """List the directories of superseded and uncommitted writes, for cleanup by an external retention job."""
        existing_paths = {
            f"{self.path}/{name}"
            for name in self._names_in(self.path)
            if name != _COMMIT_MARKER_DIR
        }
        return sorted(existing_paths - {commit.path for commit in self.current()})

    def write(
        self,
        write_fn: Callable[[str], None],
        batch: str | None = None,
        whole: bool = False,
    ) -> Commit:
        """Call ``write_fn`` with a new path and commit the result. A named batch is committed at most once."""
        if batch is not None and not _BATCH_NAME.fullmatch(batch):
            raise ValueError(
                f"a batch name holds only letters, digits, '_' and '-': {batch!r}"
            )
        commits = self.writes()
        for commit in commits:
            if commit.batch == batch:
                return commit
        version = commits[-1].number + 1 if commits else 0
        attempt_id = uuid.uuid4().hex[:12]
        name = f"{version:08d}.{'whole' if whole else 'part'}.{batch or attempt_id}.{attempt_id}"
        commit = Commit(version, whole, batch or attempt_id, f"{self.path}/{name}")
        write_fn(commit.path)
        fs, marker_path = resolve_hadoop_path(
            self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}/{name}"
        )
        fs.create(marker_path, False).close()
        return commit
