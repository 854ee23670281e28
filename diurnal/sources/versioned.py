"""Versioned Parquet tables with atomic updates.

Spark cannot overwrite files that the same query reads, and a plain overwrite that fails partway loses
data. Each update therefore writes only the affected partitions to a new folder, then commits a small
manifest listing the table's current folders. Readers see the previous version until that commit.

The manifest also stores commit markers (`marks`): named integers, such as the last batch ID or iteration,
committed atomically with the data. A restarted job uses them to identify work it has already completed.

A table supports one writer at a time. Files are never deleted; `unused_folders` lists what is safe to remove.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from diurnal.frames import conform_to_schema
from diurnal.scratch import materialize_with_metrics
from diurnal.sources.files import HadoopFolder

CommitMarkers = Mapping[str, int]

_PARTITION_COLUMN = "part"

# Once a partition has this many folders of one generation, they are compacted into one folder of the next generation.
FOLDERS_PER_MERGE = 10


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A versioned Parquet table at `path` with a declared schema.

    `partition_by` is a low-cardinality integer expression, such as a month. Rows that `merge` needs to combine must
    be in the same partition. Writes shuffle rows by partition to produce well-sized files; disable `gather` to skip
    the shuffle when there are few enough partitions for every task to write one file per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
        gather: bool = True,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._partition_by = lit(0) if partition_by is None else partition_by
        self._gather = gather and partition_by is not None
        self._folder = HadoopFolder(spark, path)
        self._known: _Manifest | None = None

    @property
    def exists(self) -> bool:
        return self._manifest().version > 0

    @property
    def marks(self) -> CommitMarkers:
        return self._manifest().marks

    @property
    def partitions(self) -> set[int]:
        return {_parse_partition(folder) for folder in self._manifest().folders}

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Return a snapshot of the given partitions (all by default) that is unaffected by later commits."""
        selected_partitions = self.partitions if partitions is None else set(partitions)
        return self._read(
            folder
            for folder in self._manifest().folders
            if _parse_partition(folder) in selected_partitions
        )

    def overwrite(self, df: DataFrame, markers: CommitMarkers | None = None) -> None:
        """Replace all of the table's rows and commit markers."""
        self._publish(self._write(df), dict(markers or {}))

    def append(self, df: DataFrame, markers: CommitMarkers | None = None) -> None:
        """Append rows to the table.

        Small folders are compacted automatically, so both the folder count and the number of times a row is
        rewritten grow logarithmically with the number of appends.
        """
        self.replace((), df, markers)
        while to_compact := _select_folders_to_compact(self._manifest().folders):
            retained_folders = [
                folder
                for folder in self._manifest().folders
                if folder not in to_compact
            ]
            self._publish(
                retained_folders
                + self._write(
                    self._read(to_compact), _parse_generation(to_compact[0]) + 1
                ),
                dict(self.marks),
            )

    def replace(
        self,
        partitions: Iterable[int],
        df: DataFrame,
        markers: CommitMarkers | None = None,
    ) -> None:
        """Atomically drop the contents of `partitions` and append `df`."""
        dropped_partitions = set(partitions)
        retained_folders = [
            folder
            for folder in self._manifest().folders
            if _parse_partition(folder) not in dropped_partitions
        ]
        self._publish(
            retained_folders + self._write(df), {**self.marks, **(markers or {})}
        )

    def stage(self, changes_df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Materialize `changes_df` and return it with the partitions it affects."""
        staged_df, metrics = materialize_with_metrics(
            changes_df, partitions=collect_set(self._partition_by)
        )
        return staged_df, metrics["partitions"]

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        markers: CommitMarkers | None = None,
    ) -> None:
        """Rewrite the affected partitions as `merge_fn(existing_df, changes_df)`. Other partitions are not read."""
        staged_df, affected_partitions = self.stage(
            conform_to_schema(changes_df, self.schema)
        )
        self.replace(
            affected_partitions,
            merge_fn(self.read(affected_partitions), staged_df),
            markers,
        )

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        markers: CommitMarkers | None = None,
    ) -> None:
        """Insert or replace rows by `keys`. `changes_df` must contain one row per key."""
        self.merge(
            changes_df,
            lambda target, source: target.join(
                source, list(keys), "left_anti"
            ).unionByName(source),
            markers,
        )

    def compact(self) -> None:
        """Compact partitions that span multiple folders, leaving rows and commit markers unchanged."""
        folder_counts = Counter(
            _parse_partition(folder) for folder in self._manifest().folders
        )
        fragmented_partitions = [
            partition for partition, count in folder_counts.items() if count > 1
        ]
        self.replace(fragmented_partitions, self.read(fragmented_partitions))

    def unused_folders(self) -> list[str]:
        """List folders left by earlier versions and failed writes. Delete them only while no job is running."""
        write_dirs = (f"data/{dir_name}" for dir_name in self._folder.names("data"))
        folders = {
            f"{write_dir}/{name}"
            for write_dir in write_dirs
            for name in self._folder.names(write_dir)
        }
        return sorted(
            f"{self._folder.path}/{name}"
            for name in folders - set(self._manifest().folders)
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition. Skipped without AQE, which is needed to split large partitions across tasks."""
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true":
            return df
        return (
            df.withColumn(_PARTITION_COLUMN, self._partition_by)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self._folder.path}/{name}" for name in folders)
        )

    def _write(self, df: DataFrame, generation: int = 0) -> list[str]:
        write_dir = f"data/{uuid.uuid4().hex}-{generation}"
        df = conform_to_schema(df, self.schema)
        output_df = (self.gathered(df) if self._gather else df).withColumn(
            _PARTITION_COLUMN, self._partition_by
        )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._folder.path}/{write_dir}"
        )
        return [f"{write_dir}/{name}" for name in self._folder.names(write_dir)]

    def _publish(self, folders: list[str], markers: dict[str, int]) -> None:
        manifest = _Manifest(self._manifest().version + 1, folders, markers)
        temp_path = f"versions/_{uuid.uuid4().hex}"
        self._folder.write_text(temp_path, json.dumps(asdict(manifest)))
        self._folder.publish(temp_path, _manifest_name(manifest.version))
        self._known = manifest

    def _manifest(self) -> _Manifest:
        if self._known is None or self._folder.exists(
            _manifest_name(self._known.version + 1)
        ):
            manifest_files = self._folder.names("versions")
            manifest_data = (
                json.loads(self._folder.read_text(f"versions/{manifest_files[-1]}"))
                if manifest_files
                else {}
            )
            self._known = _Manifest(**manifest_data)
        return self._known


def _manifest_name(version: int) -> str:
    return f"versions/{version:012d}.json"


def _parse_partition(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _parse_generation(folder: str) -> int:
    """Return the folder's generation: the number of automatic compactions its rows have been through."""
    return int(folder.split("/")[1].partition("-")[2] or 0)


def _select_folders_to_compact(folders: list[str]) -> list[str]:
    """Return the folders due for compaction, limited to the lowest such generation."""
    folder_counts = Counter(
        (_parse_generation(folder), _parse_partition(folder)) for folder in folders
    )
    candidates = [
        folder
        for folder in folders
        if folder_counts[_parse_generation(folder), _parse_partition(folder)]
        >= FOLDERS_PER_MERGE
    ]
    min_generation = min(map(_parse_generation, candidates), default=0)
    return [
        folder for folder in candidates if _parse_generation(folder) == min_generation
    ]
