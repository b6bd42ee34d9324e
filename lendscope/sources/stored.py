"""Result tables with atomic commits.

Spark's overwrite mode clears a directory before writing, so a job that fails midway loses the table, and
a merge cannot read the table it replaces. Here every write goes to a new directory, and a small JSON
commit file then lists the directories that make up the table::

    totals/commit-0000000002.json          {"folders": {"year=2019": "write=wb3/year=2019", ...}, ...}
    totals/write=wa7/year=2018/part-*.parquet
    totals/write=wb3/year=2019/part-*.parquet

A table supports one writer at a time. A long-running writer, such as a streaming query, deletes its own superseded
writes after several versions, which gives readers time to finish. Data written by earlier runs is never deleted.
"""

import json
import uuid
from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lendscope.session import session_settings
from lendscope.sources.filesystem import SharedFolder

Tag = int | str | None

RETAINED_VERSIONS = 10

# By default a task sorts its rows by partition before writing. Concurrent writers avoid the sort by keeping a file
# open per partition. Open files hold buffers, so a task that reaches this limit falls back to sorting the rest.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES_PER_TASK = 8


@dataclass(frozen=True)
class _Commit:
    number: int
    schema: dict
    partition_by: list[str]
    folders: dict[str, str]
    tag: Tag

    @property
    def file_name(self) -> str:
        return f"commit-{self.number:010d}.json"

    @property
    def writes(self) -> set[str]:
        return {folder.split("/")[0] for folder in self.folders.values()}


class StoredTable:
    """An optionally partitioned table at ``path`` whose readers never see a partial write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str | bool | int] | None = None,
    ):
        self.path = path
        self._spark = spark
        self._partition_by = list(partition_by)
        self._file_format = file_format
        self._options = options or {}
        self._folder = SharedFolder(spark, path)
        self._own_commits: deque[_Commit] = deque()
        self._own_writes: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._last_commit() is not None

    def tag(self) -> Tag:
        """Return the tag recorded with the latest commit, such as a batch id."""
        commit = self._last_commit()
        return commit.tag if commit else None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commit = self._required_commit()
        schema = StructType.fromJson(commit.schema)
        if not commit.folders:
            columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self._spark.range(0).select(*columns)
        paths = [f"{self.path}/{folder}" for folder in commit.folders.values()]
        df = self._spark.read.load(
            paths, self._file_format, schema, basePath=self.path, **self._options
        )
        return df.select(*schema.names)

    def create(self, schema: StructType) -> "StoredTable":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._save(_Commit(1, schema.jsonValue(), self._partition_by, {}, None))
        return self

    def partitions(self) -> list[str]:
        """Return the values of the non-empty top-level partitions as strings."""
        commit = self._last_commit()
        return [name.partition("=")[2] for name in commit.folders] if commit else []

    def overwrite(self, df: DataFrame, tag: Tag = None) -> "StoredTable":
        """Replace all rows."""
        self._write(df, tag, dropping=None)
        return self

    def overwrite_partitions(
        self, df: DataFrame, tag: Tag = None, dropping: Iterable[int] = ()
    ) -> "StoredTable":
        """Replace or add the top-level partitions present in ``df``, keeping all others not listed in ``dropping``."""
        if not self._partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        self._write(df, tag, {f"{self._partition_by[0]}={value}" for value in dropping})
        return self

    def current_folders(self) -> list[str]:
        """Return the data directories of the current snapshot, for tools that read the files directly."""
        return sorted(
            f"{self.path}/{folder}"
            for folder in self._required_commit().folders.values()
        )

    def unused_folders(self) -> list[str]:
        """Return directories of superseded or uncommitted writes, safe to delete once no job or reader is active."""
        return [f"{self.path}/{name}" for name in self._unused_writes()]

    def archive_unused_folders(self) -> None:
        """Move the :meth:`unused_folders` to ``_replaced``, hiding them from tools that ignore the commit files."""
        for name in self._unused_writes():
            self._folder.move_into(name, "_replaced")

    def _unused_writes(self) -> list[str]:
        referenced_dirs = self._required_commit().writes
        return [
            name
            for name in self._folder.names(f"write=w{'[0-9a-f]' * 32}")
            if name not in referenced_dirs
        ]

    def _write(self, df: DataFrame, tag: Tag, dropping: set[str] | None) -> None:
        last_commit = self._last_commit()
        if last_commit and last_commit.partition_by != self._partition_by:
            raise FileExistsError(
                f"{self.path} holds another job's table, partitioned by {last_commit.partition_by}"
            )
        write_dir = f"write=w{uuid.uuid4().hex}"
        self._write_files(df, f"{self.path}/{write_dir}")

        inherited_folders = (
            last_commit.folders if last_commit and dropping is not None else {}
        )
        folders = {
            name: folder
            for name, folder in inherited_folders.items()
            if name not in dropping
        }
        if self._partition_by:
            partitions = self._folder.names(f"{write_dir}/{self._partition_by[0]}=*")
            folders.update(
                {partition: f"{write_dir}/{partition}" for partition in partitions}
            )
        else:
            folders["all"] = write_dir
        version = last_commit.number + 1 if last_commit else 1
        commit = _Commit(
            version, df.schema.jsonValue(), self._partition_by, folders, tag
        )
        self._save(commit)
        self._own_commits.append(commit)
        self._own_writes.add(write_dir)
        self._remove_own_old_versions()

    def _write_files(self, df: DataFrame, path: str) -> None:
        spark = df.sparkSession
        needs_default = (
            self._partition_by and spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        with session_settings(
            spark,
            {OPEN_FILES_SETTING: str(OPEN_FILES_PER_TASK)} if needs_default else {},
        ):
            df.write.save(
                path, self._file_format, partitionBy=self._partition_by, **self._options
            )

    def _remove_own_old_versions(self) -> None:
        if len(self._own_commits) > RETAINED_VERSIONS:
            self._folder.remove(self._own_commits.popleft().file_name)
            for write_dir in self._own_writes.difference(
                *(commit.writes for commit in self._own_commits)
            ):
                self._folder.remove(write_dir)
                self._own_writes.remove(write_dir)

    def _save(self, commit: _Commit) -> None:
        self._folder.create_text(commit.file_name, json.dumps(asdict(commit)))

    def _last_commit(self) -> _Commit | None:
        name = self._folder.last_name("commit-*.json")
        return _Commit(**json.loads(self._folder.read_text(name))) if name else None

    def _required_commit(self) -> _Commit:
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return commit


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    return StoredTable(df.sparkSession, path).overwrite(df).read()


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a Parquet table that a job has written to ``path``."""
    return StoredTable(spark, path).read()
