"""Parquet tables with replace, merge and append operations that tolerate failures and replays."""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spokewise.sources.folder import HadoopFolder
from spokewise.workspace import materialise, release_checkpoints

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
CompactFn = Callable[[DataFrame], DataFrame]

_POINTER_FILE = "_current.json"
_VERSIONS_DIR = "_versions"
_FOLDERS_PER_COMPACTION = 4


class Load(NamedTuple):
    """Identifies a load to apply exactly once. ``position`` tracks progress in multi-part loads."""

    name: str
    position: tuple[int, ...] = ()


class VersionedTable:
    """A Parquet table with atomic commits.

    Spark's ``overwrite`` mode deletes before it writes, so a job that fails in between loses
    data. Here each write goes to a new directory and is committed by swapping a small pointer file.
    The pointer lists the current directories and the position of each applied load, so data and
    load state are always committed together. The directories are hidden from plain Parquet readers,
    which would otherwise read all versions at once. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._versions = HadoopFolder(spark, self._folder / _VERSIONS_DIR)
        self._partition_by = partition_by

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._folder.exists(_POINTER_FILE)

    def applied_loads(self) -> dict[str, tuple[int, ...]]:
        """Return the committed position of each load, in the order they were first applied."""
        return {
            name: tuple(position) for name, position in self._pointer()["loads"].items()
        }

    def holds(self, load: Load | None) -> bool:
        """Return whether ``load`` has been applied at least up to its position."""
        applied = self.applied_loads()
        return (
            load is not None
            and load.name in applied
            and applied[load.name] >= load.position
        )

    def folders(self) -> list[str]:
        """Return the paths of the table's current Parquet directories."""
        return [self._versions / name for name in self._pointer()["folders"]]

    def read(self, layers: slice = slice(None)) -> DataFrame:
        """Read the current table, or a slice of its appended ``layers``, indexed oldest first."""
        if not self.exists():
            raise FileNotFoundError(
                f"no table has been published at {self._folder.path}"
            )
        schema = StructType.fromJson(self._pointer()["schema"])
        reader = self._spark.read.schema(schema).option("basePath", self._versions.path)
        return reader.parquet(*self.folders()[layers]).select(*schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and reset the record of applied loads."""
        self._publish(df.schema, self._write(df), loads={})

    def append(
        self,
        df: DataFrame,
        load: Load | None = None,
        condense: CompactFn = lambda df: df,
    ) -> None:
        """Append ``df`` as a new layer, unless ``load`` has already been applied.

        When several recent layers are of similar size, they are compacted into one using
        ``condense``. This keeps the layer count low, and a row is rewritten only when its layer
        grows by half.
        """
        if self.holds(load):
            return
        layers = self._pointer()["folders"] + self._write(df)
        self._publish(df.schema, layers, self._loads_with(load))
        sizes = [self._versions.size_of(name) for name in layers]
        start = len(layers) - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if len(layers) - start >= _FOLDERS_PER_COMPACTION:
            compacted = self._write(condense(self.read(slice(start, None))))
            self._publish(df.schema, layers[:start] + compacted, self.applied_loads())

    def merge(
        self, changes: DataFrame, merge_fn: MergeFn, load: Load | None = None
    ) -> None:
        """Replace the existing rows with ``merge_fn(existing, changes)``.

        ``changes`` must have the table's columns, and initialises the table if there is none yet.
        For a partitioned table, only the partitions present in ``changes`` are read and rewritten.
        The merge is skipped if ``load`` is given and has already been applied.
        """
        if self.holds(load):
            return
        current_dirs = self._pointer()["folders"]
        if not current_dirs:
            new_dirs = self._write(changes)
        elif self._partition_by is None:
            new_dirs = self._write(merge_fn(self.read(), changes))
        else:
            changes = materialise(changes)
            new_dirs = self._write(merge_fn(self._read_touched(changes), changes))
            release_checkpoints(changes)
        latest_by_partition = {
            _parse_partition(name): name for name in current_dirs + new_dirs
        }
        self._publish(
            changes.schema, list(latest_by_partition.values()), self._loads_with(load)
        )

    def _pointer(self) -> dict:
        if not self.exists():
            return {"folders": [], "loads": {}}
        return json.loads(self._folder.read_text(_POINTER_FILE))

    def _loads_with(self, load: Load | None) -> dict:
        return self.applied_loads() | dict([load] if load else [])

    def _read_touched(self, changes: DataFrame) -> DataFrame:
        partition = col(self._partition_by)
        values = [value for (value,) in changes.select(partition).distinct().collect()]
        return self.read().filter(
            partition.isin(values) | (partition.isNull() & (None in values))
        )

    def _write(self, df: DataFrame) -> list[str]:
        """Write a new version and return its data directories."""
        version = self._versions.new_name("version=v")
        if self._partition_by is None:
            df.write.parquet(self._versions / version)
            return [version]
        df.write.partitionBy(self._partition_by).parquet(self._versions / version)
        return [f"{version}/{name}" for name in self._versions.names_in(version)]

    def _publish(self, schema: StructType, data_dirs: list[str], loads: dict) -> None:
        """Swap the pointer, then delete this run's versions not used by the last two commits."""
        retained_versions = {
            _parse_version(name) for name in self._pointer()["folders"] + data_dirs
        }
        pointer = {"schema": schema.jsonValue(), "folders": data_dirs, "loads": loads}
        self._folder.replace_text(_POINTER_FILE, json.dumps(pointer, indent=1))
        self._versions.discard_own(except_for=retained_versions)


def _parse_version(relative_path: str) -> str:
    return relative_path.partition("/")[0]


def _parse_partition(relative_path: str) -> str:
    return relative_path.partition("/")[2]
