"""Upserts on plain Parquet, for jobs that update their results incrementally."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, struct
from pyspark.sql.types import StructType

from quietshelf import schemas
from quietshelf.operators.ranking import dedup_first
from quietshelf.operators.shaping import stack
from quietshelf.sources.sinks import write_parquet
from quietshelf.sources.tables import empty_table
from quietshelf.storage import filesystem
from quietshelf.storage.scratch import materialize


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as versioned change sets.

    Each write stores only its changes and leaves other versions untouched. A version becomes
    visible once Spark writes its ``_SUCCESS`` marker, so a failed write leaves the table unchanged
    and retrying a version is idempotent. After ``compact_after`` versions, the changes are
    compacted into a snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 20,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._own_folders: dict[str, int] = {}

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._complete("snapshot") + self._complete("changes"), default=-1)

    def read(
        self, version: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        If ``among`` is given, only rows matching its keys are returned. When Spark can broadcast
        ``among``, the stored rows are filtered during the scan without a shuffle.
        """

        def read_versions(
            kind: str, versions: list[int], schema: StructType
        ) -> DataFrame:
            if not versions:
                return empty_table(self.spark, schema)
            folders = [filesystem.escape_glob(self._folder(kind, v)) for v in versions]
            df = self.spark.read.schema(schema).parquet(*folders)
            return df if among is None else df.join(among, self.keys, "semi")

        snapshot, change_versions = self._parts(
            self.version() if version is None else version
        )
        change_schema = schemas.build_schema(
            self.schema, _version=schemas.LONG, _kept=schemas.FLAG
        )
        changes = read_versions("changes", change_versions, change_schema)
        unchanged = read_versions("snapshot", snapshot, self.schema).join(
            changes, self.keys, "anti"
        )
        if len(change_versions) > 1:
            changes = dedup_first(changes, self.keys, [desc("_version")])
        return stack([unchanged, changes.filter("_kept")]).select(self.schema.names)

    def start_from(self, rows: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless the table already exists."""
        if self.version() < 0:
            self._write(rows.select(self.schema.names), "snapshot", 0)

    def upsert(
        self, rows: DataFrame, version: int | None = None, keep: Column | None = None
    ) -> int:
        """Upsert ``rows`` as the given or next version and return the number of rows written.

        Expects one row per key. Rows where ``keep`` is false are tombstones that delete their key.
        """
        version = self.version() + 1 if version is None else version
        _, change_versions = self._parts(version - 1)
        if len(change_versions) >= self.compact_after:
            self._write(self.read(version - 1), "snapshot", version - 1)
        changes = rows.select(
            *self.schema.names,
            lit(version).cast("long").alias("_version"),
            (lit(True) if keep is None else keep).alias("_kept"),
        )
        return self._write(changes, "changes", version)

    def add(self, increments: DataFrame, version: int) -> int:
        """Add ``increments`` (one row per key) to the counters and upsert them as ``version``."""
        counters = [name for name in self.schema.names if name not in self.keys]
        increments = materialize(increments, "increments")
        existing = self.read(version - 1, among=increments)
        previous = existing.select(*self.keys, struct(counters).alias("_before"))
        sums = {
            name: col(name) + coalesce(f"_before.{name}", lit(0)) for name in counters
        }
        return self.upsert(
            increments.join(previous, self.keys, "left").withColumns(sums), version
        )

    def vacuum(self) -> None:
        """Delete versions written by this instance that predate the two latest snapshots.

        The older of the two is retained for in-flight reads. Versions written by other runs are
        left to the storage retention policy.
        """
        min_retained = max(self._complete("snapshot")[:-1], default=-1)
        for folder in [
            folder for folder, v in self._own_folders.items() if v < min_retained
        ]:
            filesystem.remove_own_folder(self.spark, folder)
            del self._own_folders[folder]

    def _write(self, rows: DataFrame, kind: str, version: int) -> int:
        folder = self._folder(kind, version)
        if not filesystem.exists(self.spark, folder):
            self._own_folders[folder] = version
        return write_parquet(rows, folder)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version:010d}"

    def _complete(self, kind: str) -> list[int]:
        markers = filesystem.glob_paths(self.spark, self.path, f"{kind}-*/_SUCCESS")
        return [
            int(marker.split("/")[-2].removeprefix(f"{kind}-")) for marker in markers
        ]

    def _parts(self, version: int) -> tuple[list[int], list[int]]:
        """Return the latest snapshot (if any) and later change versions, up to ``version``."""
        snapshot = [v for v in self._complete("snapshot") if v <= version][-1:]
        snapshot_version = max(snapshot, default=-1)
        change_versions = [
            v for v in self._complete("changes") if snapshot_version < v <= version
        ]
        return snapshot, change_versions
