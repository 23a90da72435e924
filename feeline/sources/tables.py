"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old data before the new data is durable, and a merge
cannot read from the folder it overwrites. Each write therefore goes to a new subfolder, followed
by a small commit file listing the subfolders that make up the new table version::

    rated_payments/
        commits/00000002.json
        v1-3f9c2a71/month=2024-01-01/part-....parquet
        v2-b04e77d5/month=2024-02-01/part-....parquet

An interrupted write is never committed, so readers do not see it. Data is never deleted; see
``Table.unused_folders``. Concurrent writers are not supported.
"""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feeline.frames import empty_frame, with_session_conf
from feeline.sources.files import Folder
from feeline.sources.scratch import get_shared_folder

# Partition value for rows whose partition expression is null.
NULL_PARTITION_VALUE = "none"

_COMMITS_DIR = "commits"
_MERGED_SUFFIX = "-merged"
# A task that writes fewer partitions than this keeps a file open for each instead of sorting.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "12"}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Partitioning:
    """A partition spec that assigns rows to folders named ``<name>=<value>``.

    ``expression`` must evaluate to a date or an integer with bounded cardinality, such as a month
    or a hash bucket. ``name`` must not be one of the table's columns.
    """

    name: str
    expression: str

    @property
    def label(self) -> str:
        return f"coalesce(CAST({self.expression} AS STRING), '{NULL_PARTITION_VALUE}')"

    def of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``."""
        return {row[0] for row in df.selectExpr(self.label).distinct().collect()}

    def labelled(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.label} AS {self.name}")

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so each small partition goes to one task and large ones are split."""
        return self.labelled(df).hint("rebalance", self.name).drop(self.name)


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    tag: str | None = None
    schema: dict | None = None
    partitioning: Partitioning | None = None
    partition_by_folder: dict[str, str] = field(default_factory=dict)


class Table:
    """A versioned Parquet table. ``partitioning`` is ignored if the table already exists.

    A write may include a ``tag`` identifying a unit of work, such as a micro-batch. A write with
    the same tag as the latest commit is a no-op, which makes retries idempotent.

    Writes shuffle rows by partition unless ``clustered`` indicates that each task already holds
    few partitions. This only affects performance and the number of output files.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._head = self._latest_commit() or _Commit(partitioning=partitioning)

    @property
    def exists(self) -> bool:
        return self._head.version > 0

    @property
    def partitioning(self) -> Partitioning | None:
        return self._head.partitioning

    @property
    def partitions(self) -> set[str]:
        return set(self._head.partition_by_folder.values())

    def is_at(self, tag: str | None) -> bool:
        """Return whether ``tag`` is set and matches the latest commit's tag."""
        return tag is not None and self._head.tag == tag

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the Parquet folder paths for the whole table or the given partitions."""
        return [f"{self.path}/{folder}" for folder in self._holding(partitions)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the committed rows. Later writes do not affect it."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return self._read(self._holding(partitions))

    def replace(
        self, df: DataFrame, tag: str | None = None, clustered: bool = False
    ) -> None:
        self.rewrite(self.partitions, df, tag, clustered)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        self.rewrite((), df, tag)

    def rewrite(
        self,
        partitions: Collection[str],
        df: DataFrame,
        tag: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Drop ``partitions`` and append ``df`` in one commit, leaving other files unchanged."""
        if not self.is_at(tag):
            self._commit(self._holding(partitions), df, tag, clustered=clustered)

    def compact(self, min_folders: int = 2) -> None:
        """Compact each partition that has at least ``min_folders`` uncompacted folders.

        Compacted folders are excluded from later compactions, so each row is copied at most once.
        """
        uncompacted = defaultdict(list)
        for folder, partition in self._head.partition_by_folder.items():
            if _MERGED_SUFFIX not in folder:
                uncompacted[partition].append(folder)
        to_compact = [
            name
            for names in uncompacted.values()
            if len(names) >= min_folders
            for name in names
        ]
        if to_compact:
            self._commit(
                to_compact,
                self._read(to_compact).hint("rebalance"),
                self._head.tag,
                _MERGED_SUFFIX,
            )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders that a retention policy can delete.

        Folders from writes that may still be in progress are excluded.
        """
        active_folders = set(self._head.partition_by_folder)
        active_versions = {folder.split("/")[0] for folder in active_folders}
        candidate_versions = {
            name
            for name in self._folder.names_in(".")
            if (version_match := re.match(r"v(\d+)-", name))
            and int(version_match[1]) <= self._head.version
        }
        partition_folders = {
            f"{version}/{name}"
            for version in active_versions - active_folders
            for name in self._folder.names_in(version)
        }
        unused = (candidate_versions - active_versions) | (
            partition_folders - active_folders
        )
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def _latest_commit(self) -> _Commit | None:
        commit_files = self._folder.names_in(_COMMITS_DIR)
        if not commit_files:
            return None
        metadata = json.loads(
            self._folder.read_text(f"{_COMMITS_DIR}/{commit_files[-1]}")
        )
        partition_spec = metadata.pop("partitioning")
        return _Commit(
            partitioning=Partitioning(**partition_spec) if partition_spec else None,
            **metadata,
        )

    def _holding(self, partitions: Collection[str] | None) -> list[str]:
        return [
            folder
            for folder, partition in self._head.partition_by_folder.items()
            if partitions is None or partition in partitions
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._head.schema)
        if not folders:
            return empty_frame(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _commit(
        self,
        dropped_folders: list[str],
        df: DataFrame,
        tag: str | None,
        suffix: str = "",
        clustered: bool = False,
    ) -> None:
        version = self._head.version + 1
        added_folders = self._write(
            df, f"v{version}-{uuid4().hex[:8]}{suffix}", clustered
        )
        partition_by_folder = self._head.partition_by_folder | added_folders
        for folder in dropped_folders:
            del partition_by_folder[folder]
        commit = _Commit(
            version, tag, df.schema.jsonValue(), self.partitioning, partition_by_folder
        )
        self._folder.create_text(
            f"{_COMMITS_DIR}/{version:08d}.json", json.dumps(asdict(commit))
        )
        self._head = commit
        _log.info(
            "%s: v%d drops %d folders, adds %d",
            self.path,
            version,
            len(dropped_folders),
            len(added_folders),
        )

    def _write(self, df: DataFrame, folder: str, clustered: bool) -> dict[str, str]:
        path = f"{self.path}/{folder}"
        if self.partitioning is None:
            df.write.parquet(path)
            return {folder: "all"}
        partition_col = self.partitioning.name
        labelled_df = self.partitioning.labelled(df)
        if clustered:
            output_df = with_session_conf(labelled_df, _CONCURRENT_WRITER_SETTINGS)
        else:
            # Rebalance to write one file per small partition and split large ones across tasks.
            output_df = labelled_df.hint("rebalance", partition_col)
        output_df.write.partitionBy(partition_col).parquet(path)
        return {
            f"{folder}/{entry}": entry.removeprefix(f"{partition_col}=")
            for entry in self._folder.names_in(folder)
        }


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique run path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/feeline-run-{uuid4().hex}"


def publish_table(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    partitioning: Partitioning | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Overwrite the table ``name`` in the output folder with ``df`` and read it back."""
    spark = df.sparkSession
    table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/{name}", partitioning
    )
    table.replace(df, clustered=clustered)
    return table.read()
