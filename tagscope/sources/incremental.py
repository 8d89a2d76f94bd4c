"""Incremental Parquet tables built from sequentially numbered writes.

Each write goes to its own folder and is committed only once Spark adds the ``_SUCCESS`` marker. As a result,
an interrupted write leaves the previous table readable, retries with the same sequence number are
idempotent, and the cost of a write scales with the changed rows rather than with the table.

A folder named ``<last>-<count>`` covers ``count`` writes ending at sequence number ``last``. A folder superseded
by one with a wider range is retained for in-flight readers, then deleted by the writer that created it.
Folders left by earlier runs are never deleted, only listed by ``superseded_folders``.
"""

import re
import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagscope.sources import storage
from tagscope.sources.workspace import materialize, release_materialized

Transform = Callable[[DataFrame], DataFrame]

MAX_FOLDERS = 32
RETENTION_SECONDS = 3_600
_FOLDER_NAME_PATTERN = re.compile(r"(\d{12})-(\d+)")


class _Folder(NamedTuple):
    last: int
    writes: int

    @property
    def first(self) -> int:
        return self.last - self.writes + 1

    def covers(self, other: "_Folder") -> bool:
        return self != other and self.first <= other.first and other.last <= self.last


class IncrementalTable:
    """A table that accumulates the rows of all its writes. Supports only one writer at a time.

    ``merge`` aggregates rows across writes, for example by summing counts per word. Each write must
    already be in merged form. Without ``merge`` the table is append-only. If its grouping ``keys``
    are given, a large base folder is merged only for keys that appear in later writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.retention_seconds = RETENTION_SECONDS
        self._merge = merge
        # Maps each folder created by this writer to the time it was superseded, or None while it is live.
        self._made: dict[_Folder, float | None] = {}

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result."""
        folders = self._live_folders()
        return self._combine(folders) if len(folders) > 1 else self._scan(folders)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged rows of all writes for the keys in ``keys_df``. Avoids a shuffle if it is small."""
        return self._scan(self._live_folders()).join(
            keys_df.select(*self.keys), self.keys, "left_semi"
        )

    def written(self, seq_no: int) -> DataFrame:
        """Return the rows that ``write`` just stored under ``seq_no``. Consume them before the next ``compact``."""
        return self._scan([_Folder(seq_no, 1)])

    def superseded_folders(self) -> list[str]:
        """Return the paths of superseded folders, which no new reader will use."""
        live_folders = self._live_folders()
        return [
            self._path_of(folder)
            for folder in self._folders()
            if any(live.covers(folder) for live in live_folders)
        ]

    def next_number(self) -> int:
        folders = self._live_folders()
        return folders[-1].last + 1 if folders else 0

    def append(self, df: DataFrame, seq_no: int | None = None) -> bool:
        """Append rows unless ``seq_no``, such as a batch ID, is already committed. Return whether they were written."""
        next_seq_no = self.next_number()
        if seq_no is not None and seq_no < next_seq_no:
            return False
        self.write(df, next_seq_no if seq_no is None else seq_no)
        self.compact()
        return True

    def append_any(self, df: DataFrame) -> None:
        """Append rows, skipping the write if ``df`` is empty."""
        materialized_df = materialize(df)
        if not materialized_df.isEmpty():
            self.append(materialized_df)
        release_materialized(materialized_df)

    def write(self, df: DataFrame, seq_no: int) -> None:
        """Write rows under ``seq_no``, overwriting any earlier attempt."""
        self._store(df, _Folder(seq_no, 1))

    def replace(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``."""
        seq_no = self.next_number()
        self._store(df, _Folder(seq_no, seq_no + 1))

    def compact(self, max_folders: int = MAX_FOLDERS) -> None:
        """Compact the newest folders if the table has more than ``max_folders``.

        The oldest folders are skipped while each is larger than all later ones combined, so small changes
        never trigger a rewrite of a large table.
        """
        folders = self._live_folders()
        if len(folders) <= max_folders:
            return
        sizes = self._sizes(folders)
        while len(folders) > 2 and sizes[0] > sum(sizes[1:]):
            del folders[0], sizes[0]
        self._store(
            self._combine(folders),
            _Folder(folders[-1].last, folders[-1].last - folders[0].first + 1),
        )

    def _sizes(self, folders: Sequence[_Folder]) -> list[int]:
        return [
            storage.get_folder_size(self.spark, self._path_of(folder))["bytes"]
            for folder in folders
        ]

    def _same_key(self, base: DataFrame, deltas: DataFrame) -> list[Column]:
        return [base[key].eqNullSafe(deltas[key]) for key in self.keys]

    def _combine(self, folders: Sequence[_Folder]) -> DataFrame:
        if not self._merge:
            return self._scan(folders)
        # Deltas comparable in size to the base affect most keys anyway, so do a full merge.
        if not self.keys or (sizes := self._sizes(folders))[0] < 4 * sum(sizes[1:]):
            return self._merge(self._scan(folders))
        base = self._scan(folders[:1])
        deltas = self._scan(folders[1:])
        unmatched, matched = (
            base.join(deltas, self._same_key(base, deltas), how)
            for how in ("anti", "semi")
        )
        return unmatched.unionByName(self._merge(matched.union(deltas)))

    def _path_of(self, folder: _Folder) -> str:
        return f"{self.path}/{folder.last:012d}-{folder.writes}"

    def _scan(self, folders: Sequence[_Folder]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._path_of, folders))

    def _store(self, df: DataFrame, folder: _Folder) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self._path_of(folder))
        now = time.monotonic()
        self._made[folder] = None
        for owned_folder, superseded_at in list(self._made.items()):
            if superseded_at is None and folder.covers(owned_folder):
                superseded_at = self._made[owned_folder] = now
            if (
                superseded_at is not None
                and now - superseded_at >= self.retention_seconds
            ):
                storage.remove_owned_folder(self.spark, self._path_of(owned_folder))
                del self._made[owned_folder]

    def _folders(self) -> list[_Folder]:
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                storage.list_child_names(self.spark, self.path),
            ),
        )
        return sorted(_Folder(*map(int, match.groups())) for match in matches)

    def _live_folders(self) -> list[_Folder]:
        """Return the committed folders that have not been superseded, oldest first."""
        live_folders: list[_Folder] = []
        for folder in reversed(self._folders()):
            is_superseded = live_folders and folder.last >= live_folders[-1].first
            if not is_superseded and storage.exists(
                self.spark, f"{self._path_of(folder)}/_SUCCESS"
            ):
                live_folders.append(folder)
        return live_folders[::-1]


class UpsertTable(IncrementalTable):
    """A last-write-wins table: each key keeps the row or rows from the latest write that contains it."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema, keys=keys)

    def _combine(self, folders: Sequence[_Folder]) -> DataFrame:
        """Upsert the delta folders into the base folder. The base is not shuffled as long as the deltas are small."""
        base = self._scan(folders[:1])
        deltas = self._scan(folders[1:])
        unmatched = base.join(deltas, self._same_key(base, deltas), "left_anti")
        return unmatched.unionByName(
            self._latest(deltas) if len(folders) > 2 else deltas
        )

    def _latest(self, deltas: DataFrame) -> DataFrame:
        folder_and_file = F.substring_index("_metadata.file_path", "/", -2)
        sequenced_deltas = deltas.withColumn(
            "_number", F.substring_index(folder_and_file, "-", 1).cast("long")
        )
        recency_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_number"))
        )
        return (
            sequenced_deltas.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_number", "_age")
        )


def load_new_files(
    lines: DataFrame,
    checkpoint_path: str,
    targets: Mapping[IncrementalTable, Transform],
) -> None:
    """Incrementally load unprocessed files, appending the output of each transform to its target table.

    The checkpoint of loaded files is written last and determines the load's sequence number. An interrupted
    load is therefore retried with the same number and overwrites its own partial output.
    """
    checkpoint = IncrementalTable(
        lines.sparkSession, checkpoint_path, "file_path string"
    )
    seq_no = checkpoint.next_number()
    new_files = materialize(
        lines.select("file_path")
        .distinct()
        .join(checkpoint.read(), "file_path", "left_anti")
    )
    if new_files.isEmpty():
        return
    new_lines = lines.join(new_files, "file_path", "left_semi") if seq_no else lines
    for table, transform in targets.items():
        table.write(transform(new_lines), seq_no)
    checkpoint.append(new_files, seq_no)
    for table in targets:
        table.compact()
