"""A merge-on-read Parquet table that a stream updates once per micro-batch."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.operators.joins import build_key_range_filter, prefilter_by_keys
from hearthbook.sources.storage import Folder

INITIAL_BATCH_ID = -1

_CHANGE_FILE_PATTERN = re.compile(r"changes_(-?\d+)(?:_to_(\d+))?\.parquet")


class LiveTable:
    """A streaming output table that holds the latest row per ``key``, or is append-only if there is no key.

    Parquet files are immutable, so each micro-batch writes only the rows it changes, and reads
    resolve the latest version of each key. A micro-batch replayed after a restart finds its changes
    already written, and can read the table's previous state with ``read(before=batch_id)``.

    Every ``fan_in`` change files covering the same number of micro-batches are compacted into one,
    which keeps read and write amplification logarithmic. Files are sorted by ``looked_up_by`` (the
    first key column by default) to enable data skipping for lookups on that column.
    """

    def __init__(
        self,
        parent: Folder,
        name: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        looked_up_by: str | None = None,
        fan_in: int = 8,
    ) -> None:
        self._folder = Folder(parent.spark, f"{parent.path}/{name}")
        self._schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._key = list(key)
        self._sorted_by = looked_up_by or (self._key or self._schema.names)[0]
        self._fan_in = fan_in

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the table's state just before micro-batch ``before``, or its latest state by default.

        If ``among`` is given, return only rows that match it on the integer column ``looked_up_by``.
        """
        change_files = self._parts(before)
        versions_df = self._versions(change_files)
        if among is not None and change_files:
            versions_df = prefilter_by_keys(
                versions_df.filter(build_key_range_filter(among, self._sorted_by)),
                among.select(self._sorted_by),
            )
        return self._newest(versions_df).filter("_live").select(*self._schema.names)

    def write(
        self,
        batch_id: int,
        df: DataFrame,
        replacing: DataFrame | None = None,
        *,
        live: Column | bool = True,
    ) -> DataFrame:
        """Delete the rows in ``replacing``, upsert ``df``, and return the upserted rows as stored.

        Rows of ``df`` for which ``live`` is false are deleted instead, so one pass can upsert and delete.
        """
        changes_df = self._stamped(df, batch_id, live)
        if replacing is not None:
            changes_df = changes_df.union(
                self._stamped(replacing, batch_id, live=False)
            )
        stored_df = self._folder.write(
            f"changes_{batch_id}", changes_df.sortWithinPartitions(self._sorted_by)
        )
        self._merge_up_to(batch_id)
        return stored_df.filter("_live").select(*self._schema.names)

    def _merge_up_to(self, last_batch_id: int) -> None:
        num_batches = 1
        while (
            last_batch_id >= 0
            and (last_batch_id + 1) % (num_batches * self._fan_in) == 0
        ):
            num_batches *= self._fan_in
        if num_batches > 1:
            first_batch_id = (last_batch_id + 1 - num_batches) or INITIAL_BATCH_ID
            compacted_df = self._newest(
                self._versions(self._parts(last_batch_id + 1, since=first_batch_id))
            )
            # Tombstones are needed only while an older file may still contain the deleted row.
            compacted_df = (
                compacted_df.filter("_live")
                if first_batch_id == INITIAL_BATCH_ID
                else compacted_df
            )
            self._folder.write(
                f"changes_{first_batch_id}_to_{last_batch_id}",
                compacted_df.orderBy(self._sorted_by),
            )

    def _stamped(self, df: DataFrame, batch_id: int, live: Column | bool) -> DataFrame:
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema),
            F.lit(batch_id).cast("bigint").alias("_increment"),
            F.lit(live).alias("_live"),
        )

    def _parts(self, before: int | None, since: int = INITIAL_BATCH_ID) -> list[str]:
        """Return the fewest change files that cover the micro-batch IDs in ``[since, before)``."""
        matches = filter(
            None, map(_CHANGE_FILE_PATTERN.fullmatch, self._folder.entries())
        )
        batch_ranges = [
            (int(match[1]), int(match[2] or match[1]), match[0]) for match in matches
        ]
        change_files = []
        for first_batch_id, last_batch_id, file_name in sorted(
            batch_ranges, key=lambda r: (r[0], -r[1])
        ):
            if first_batch_id >= since and (before is None or last_batch_id < before):
                change_files.append(file_name)
                since = last_batch_id + 1
        return change_files

    def _versions(self, change_files: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self._schema))
            .add("_increment", "long")
            .add("_live", "boolean")
        )
        return self._folder.spark.read.schema(schema).parquet(
            *(f"{self._folder.path}/{file_name}" for file_name in change_files)
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        if not self._key:
            return versions_df
        latest_row = F.max_by(F.struct("*"), F.struct("_increment", "_live"))
        return (
            versions_df.groupBy(*self._key).agg(latest_row.alias("row")).select("row.*")
        )
