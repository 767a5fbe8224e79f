"""A merge-on-read Parquet table whose upsert and delete cost scales with the changed rows.

Each commit writes a new numbered folder that becomes visible only once complete, so a failed commit
leaves the table unchanged. Most commits are patches that readers apply to the latest full snapshot.
Concurrent writers are not supported.

Files are sorted by a hash of the first key column. Lookups of a few keys push their hashes down to
the scan for page skipping. Lookups of many keys would touch most pages anyway and use a full scan.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from parcelake.operators.dedupe import get_latest_records
from parcelake.operators.joins import null_safe_join
from parcelake.sources import files

_SLOT = "_slot"
_MAX_PROBED_SLOTS = 256


class _Commit(NamedTuple):
    number: int
    kind: str
    folder: str


class KeyedTable:
    """A table with one row per combination of ``keys``, compared with null-safe equality.

    After ``max_patches`` patches, the next commit compacts them into one to keep reads cheap. It
    writes a new full snapshot instead if they have reached half the size of the previous snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        max_patches: int = 100,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()
        self.keys = list(keys)
        self.max_patches = max_patches
        self._stored_schema = f"{schema}, {_SLOT} int, _commit bigint, _deleted boolean"

    def next_commit(self) -> int:
        """Return the last completed commit number plus one, or 0 for a new table."""
        return max((commit.number + 1 for commit in self._commits()), default=0)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's latest state, or its state ``before`` the given commit number.

        ``only`` restricts the result to matching keys. It must contain at least the first key
        column and is evaluated more than once.
        """
        commits = self._current(before)
        if not commits:
            return self.spark.read.schema(self.schema).parquet()
        snapshot_df, patches_df = self._scan(commits[:1]), self._scan(commits[1:])
        if only is not None:
            join_keys = [key for key in self.keys if key in only.columns]
            hash_filter = self._slots_of(only)
            snapshot_df, patches_df = (
                null_safe_join(
                    df.filter(hash_filter),
                    only.select(*join_keys),
                    join_keys,
                    "left_semi",
                )
                for df in (snapshot_df, patches_df)
            )
        if len(commits) == 1:
            return snapshot_df.select(*self.columns)
        unchanged_df = null_safe_join(
            snapshot_df, patches_df.select(*self.keys), self.keys, "left_anti"
        )
        latest_df = (
            get_latest_records(patches_df, self.keys, ["_commit"])
            if len(commits) > 2
            else patches_df
        )
        return unchanged_df.unionByName(latest_df.filter("NOT _deleted")).select(
            *self.columns
        )

    def commit(
        self, number: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply ``upserts`` and ``deletes``. Each key may appear at most once across both.

        Commit numbers up to the latest one are skipped, so replaying a batch is idempotent.
        """
        commits = self._current()
        if commits and number <= commits[-1].number:
            return
        rows = upserts.select(*self.columns).to(self.schema)
        delete_keys_df = (rows.limit(0) if deletes is None else deletes).select(
            *self.keys
        )
        patch_df = (
            rows.withColumn("_deleted", lit(False))
            .unionByName(
                delete_keys_df.withColumn("_deleted", lit(True)),
                allowMissingColumns=True,
            )
            .withColumn("_commit", lit(number).cast("bigint"))
        )

        def exclude_patched_keys(df: DataFrame) -> DataFrame:
            return null_safe_join(
                df, patch_df.select(*self.keys), self.keys, "left_anti"
            )

        if not commits:
            self._write(number, "full", rows)
        elif len(commits) <= self.max_patches:
            self._write(number, "patch", patch_df)
        elif 2 * self._bytes(commits[1:]) < self._bytes(commits[:1]):
            compacted_df = get_latest_records(
                self._scan(commits[1:]), self.keys, ["_commit"]
            ).drop(_SLOT)
            self._write(
                number,
                "merged",
                exclude_patched_keys(compacted_df).unionByName(patch_df),
            )
        else:
            self._write(number, "full", exclude_patched_keys(self.read()).union(rows))

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the commit number."""
        number = self.next_commit()
        self._write(number, "full", rows.select(*self.columns).to(self.schema))
        return number

    def superseded_folders(self) -> list[str]:
        """Return the obsolete commit folders that a retention job can delete."""
        retained_commits = (
            self._current(before=self.next_commit() - 1) + self._current()
        )
        return [
            commit.folder
            for commit in self._commits()
            if commit not in retained_commits
        ]

    def _commits(self) -> list[_Commit]:
        commits = []
        for folder in files.complete_subfolders(self.spark, self.folder):
            number, kind = folder.rpartition("/")[2].split("-")
            commits.append(_Commit(int(number), kind, folder))
        return commits

    def _current(self, before: int | None = None) -> list[_Commit]:
        """Return the latest full snapshot and any later patches not superseded by compaction."""
        active = []
        for commit in self._commits():
            if before is None or commit.number < before:
                retained = {"full": [], "merged": active[:1], "patch": active}[
                    commit.kind
                ]
                active = [*retained, commit]
        return active

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(
            *(c.folder for c in commits)
        )

    def _bytes(self, commits: list[_Commit]) -> int:
        return sum(files.size(self.spark, commit.folder) for commit in commits)

    def _slot(self) -> Column:
        key_field = self.schema[self.keys[0]]
        return F.hash(col(key_field.name).cast(key_field.dataType))

    def _slots_of(self, keys_df: DataFrame) -> str:
        """Build an OR filter on key hashes, as Parquet statistics cannot prune a long IN list."""
        hashes = keys_df.select(self._slot()).distinct().take(_MAX_PROBED_SLOTS + 1)
        if len(hashes) > _MAX_PROBED_SLOTS:
            return "true"
        return " OR ".join(f"{_SLOT} = {key_hash}" for (key_hash,) in hashes) or "false"

    def _write(self, number: int, kind: str, rows: DataFrame) -> None:
        sorted_df = rows.withColumn(_SLOT, self._slot()).sortWithinPartitions(_SLOT)
        writer = sorted_df.write.mode("overwrite").options(
            **files.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(f"{self.folder}/{number:012d}-{kind}")
