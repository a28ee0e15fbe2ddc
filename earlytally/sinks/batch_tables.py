"""Parquet tables updated incrementally in numbered batches, by both batch and streaming jobs.

Each batch has its own folder and is committed once the table's index lists it. A batch depends only on earlier batches,
so an interrupted job leaves the last committed version readable and retrying the batch is idempotent.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earlytally.operators.counting import to_signed_deltas, union_tables, sum_measures
from earlytally.operators.joins import join_null_safe
from earlytally.sinks import files, zones

_BATCH_PREFIX = "batch="


class BatchTable:
    """An append-only table made up of all committed batches."""

    def __init__(
        self, spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = str(folder)
        self._options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            **(options or {}),
        }
        self._index = f"{folder}/_batches.json"
        self._schema: StructType | None = None

    def batches(self, after: int | None = None, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in order. The index stores them as ranges and avoids a directory listing."""
        if files.exists(self.spark, self._index):
            ranges = json.loads(files.read_text(self.spark, self._index))
        else:
            ranges = [(batch_id, batch_id) for batch_id in self._marked_complete()]
        low = -math.inf if after is None else after + 1
        high = math.inf if before is None else before
        return [
            batch_id
            for first, last in ranges
            for batch_id in range(max(first, low), min(last + 1, high))
        ]

    def last_batch(self, before: int | None = None) -> int | None:
        return max(self.batches(before=before), default=None)

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        committed_ids = self.batches()
        if committed_ids and committed_ids[-1] > batch_id:
            raise ValueError(
                f"Cannot write batch {batch_id} of {self.folder}: later batches build on it."
            )
        if committed_ids[-1:] == [batch_id]:
            self._list(committed_ids := committed_ids[:-1])
        df.write.options(**self._options).parquet(
            self._path(batch_id), mode="overwrite"
        )
        self._list([*committed_ids, batch_id])
        self._schema = df.schema

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            raise FileNotFoundError(f"{self.folder} holds no complete batch.")
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        df = reader.parquet(*map(self._path, batch_ids))
        self._schema = df.schema
        return df

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{_BATCH_PREFIX}{batch_id}"

    def _list(self, committed_ids: Sequence[int]) -> None:
        runs = (
            [batch_id for _, batch_id in run]
            for _, run in groupby(
                enumerate(committed_ids), lambda pair: pair[1] - pair[0]
            )
        )
        files.write_text(
            self.spark, self._index, json.dumps([(run[0], run[-1]) for run in runs])
        )

    def _marked_complete(self) -> list[int]:
        """Return the IDs of batches with a `_SUCCESS` marker. Used as a fallback when the table has no index."""
        names = files.list_dir(self.spark, self.folder)
        batch_ids = sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )
        return [
            batch_id
            for batch_id in batch_ids
            if files.exists(self.spark, f"{self._path(batch_id)}/_SUCCESS")
        ]


class KeyedTable:
    """A table with one current row per key, using null-safe key equality.

    Each batch writes only changed rows and reads only the `zones` of its keys. Every `compact_every` batches, the table
    is compacted into a full snapshot that later reads start from.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_every: int = 32,
    ):
        self.keys = list(keys)
        self.compact_every = compact_every
        self.changes = BatchTable(spark, f"{folder}/changes", zones.SMALL_PAGE_OPTIONS)
        self.compacted = BatchTable(
            spark, f"{folder}/compacted", zones.SMALL_PAGE_OPTIONS
        )

    def current(self) -> DataFrame:
        return self._newest(self._versions()).drop("_batch")

    def changed_or(self, batch_id: int, condition: Column) -> DataFrame:
        """Return the current rows that changed in `batch_id` or match `condition`.

        `batch_id` must be the latest batch, and `condition` must reference only immutable columns.
        """
        return self._newest(
            self._versions().filter((F.col("_batch") == batch_id) | condition)
        ).drop("_batch")

    def versions_of(self, df: DataFrame, before: int) -> DataFrame | None:
        """Return row versions for the keys in `df` prior to batch `before`, or None if there is no earlier batch."""
        if not self.changes.batches(before=before):
            return None
        pruned_df = zones.prune_by_zone(self._versions(before), df, self.keys)
        return join_null_safe(
            pruned_df, df.select(*self.keys).distinct(), self.keys, "left_semi"
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows in `df`, which must have unique keys."""
        self.changes.write(
            zones.sort_by_zone(df.withColumn("_batch", F.lit(batch_id)), self.keys),
            batch_id,
        )
        if (batch_id + 1) % self.compact_every == 0:
            previous_dfs = (
                [self._versions(before=batch_id)]
                if self.changes.batches(before=batch_id)
                else []
            )
            snapshot_df = self._newest(
                union_tables([*previous_dfs, self.changes.read([batch_id])])
            )
            self.compacted.write(zones.sort_by_zone(snapshot_df, self.keys), batch_id)

    def merge(self, df: DataFrame, batch_id: int, agg_funcs: Mapping[str, str]) -> None:
        """Merge `df` into the table, aggregating each column with 'min' or 'max' as specified in `agg_funcs`.

        Row order and duplicates do not affect the result. Each stored row records its previous values in
        `was_<name>` columns.
        """
        agg_exprs = [
            f"{func}({column}) AS {column}"
            for name, func in agg_funcs.items()
            for column in (name, f"was_{name}")
        ]
        incoming_df = df.select(*self.keys, *agg_funcs)
        existing_df = self.versions_of(
            incoming_df, before=batch_id
        ) or incoming_df.limit(0)
        existing_df = existing_df.selectExpr(
            *self.keys, *agg_funcs, *(f"{name} AS was_{name}" for name in agg_funcs)
        )
        merged_df = (
            union_tables([incoming_df, existing_df])
            .groupBy(*self.keys)
            .agg(*map(F.expr, agg_exprs))
        )
        self.upsert(
            merged_df.filter(
                " OR ".join(f"{name} IS DISTINCT FROM was_{name}" for name in agg_funcs)
            ),
            batch_id,
        )

    def signed_changes(self, column: str, after: int | None) -> DataFrame:
        """Return changes merged into `column` since batch `after`: new values with `sign` 1, replaced ones with -1."""
        return to_signed_deltas(
            self.changes.read(self.changes.batches(after)),
            column,
            f"was_{column}",
            self.keys,
        )

    def _versions(self, before: int | None = None) -> DataFrame:
        """Return the last compacted snapshot plus later changes. A key may appear more than once."""
        snapshot_id = self.compacted.last_batch(before)
        recent_ids = self.changes.batches(after=snapshot_id, before=before)
        if snapshot_id is None:
            return self.changes.read(recent_ids)
        snapshot_df = self.compacted.read([snapshot_id])
        return (
            union_tables([snapshot_df, self.changes.read(recent_ids)])
            if recent_ids
            else snapshot_df
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_cols = [
            name
            for name in versions_df.drop(zones.ZONE_COLUMN, *self.keys).columns
            if not name.startswith("was_")
        ]
        latest_df = versions_df.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_cols), "_batch").alias("_row")
        )
        return latest_df.select(*self.keys, "_row.*")


class TotalsTable:
    """Running totals by key, updated from signed deltas. The table is an aggregate, so each batch stores it in full."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        measures: Iterable[str] = (),
    ):
        self.keys = list(keys)
        self.measures = list(measures)
        self.versions = BatchTable(spark, folder)

    def current(self, before: int | None = None) -> DataFrame:
        """Return each key with its measures and row count (`rows`). Keys with no remaining rows are omitted."""
        return self.versions.read(self.versions.batches(before=before)[-1:])

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add rows with `sign` 1 to the totals and retract rows with -1."""
        deltas_df = df.selectExpr(
            *self.keys,
            *(f"sign * {name} AS {name}" for name in self.measures),
            "sign AS rows",
        )
        dfs = (
            [deltas_df, self.current(before=batch_id)]
            if self.versions.batches(before=batch_id)
            else [deltas_df]
        )
        totals_df = (
            union_tables(dfs)
            .groupBy(*self.keys)
            .agg(*sum_measures([*self.measures, "rows"]))
        )
        self.versions.write(totals_df.filter("rows > 0"), batch_id)
