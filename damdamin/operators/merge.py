"""Keyed merges into stored tables: keep the newest version of each key.

A stored table is partitioned by ranges of its integer key.  Ids are given out in
order, so a batch of new rows touches the last ranges and those of the few older rows
it updates.  A merge reads only these, picks the newest row per key among the stored
and the incoming rows, and overwrites just those ranges (dynamic partition overwrite);
a large range is written by several tasks.  Rows merged with stored ones are checkpointed
before the write, so the job never reads a folder while overwriting it.
Merging is idempotent: replaying a batch leaves the table unchanged.  It never deletes
a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from damdamin.plans.store import checkpointed, path_exists

RANGE_COL = "key_range"
#: Ids per partition.  Where ids are sparse, choose as many as hold some gigabytes of rows.
IDS_PER_RANGE = 10_000_000


def newest_per_key(rows: DataFrame, key: str, order_key: Column, columns=None) -> DataFrame:
    """One row per key with the requested columns (all by default): the row whose
    ``order_key`` is least.  A field of ``order_key`` that is named like a column holds that
    column's value, so it is carried through the sort and the shuffle once, not twice."""
    cols = [c for c in columns or rows.columns if c != key]
    kind = rows.select(order_key.alias("o")).schema["o"].dataType
    held = set(kind.names) if isinstance(kind, StructType) else set()
    least = F.min(F.struct(order_key.alias("_order"), *[F.col(c) for c in cols if c not in held]))
    return rows.groupBy(key).agg(least.alias("_v")).select(
        key, *[F.col(f"_v._order.{c}" if c in held else f"_v.{c}").alias(c) for c in cols])


def rows_in_reach(spark: SparkSession, table_dir: str, batch: DataFrame, key: str,
                  ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """The stored rows in the ranges that ``batch`` has keys in; no other range is read.
    One number for each such range passes through the driver."""
    key_range = F.floor(F.col(key) / ids_per_range).cast("long")
    touched = [r[0] for r in batch.select(key_range).distinct().collect()]
    return spark.read.parquet(table_dir).where(F.col(RANGE_COL).isin(touched))


def merge_newest(spark: SparkSession, table_dir: str, batch: DataFrame, key: str,
                 order_key, ids_per_range: int = IDS_PER_RANGE, finish=None) -> DataFrame:
    """Merge ``batch`` into the table at ``table_dir`` (created on first use),
    keeping per key the row least by ``order_key`` (a function of a
    DataFrame's columns returning a sortable Column).  Returns the table.  Every merge
    into a table must use the same ``ids_per_range``.  ``finish`` may fill in columns of the
    kept rows before they are written."""
    rows = batch.withColumn(RANGE_COL, F.floor(F.col(key) / ids_per_range).cast("long"))
    exists = path_exists(spark, table_dir)
    if exists:
        stored = rows_in_reach(spark, table_dir, batch, key, ids_per_range)
        rows = stored.unionByName(rows.select(*stored.columns))
    merged = newest_per_key(rows, key, order_key())
    merged = finish(merged) if finish else merged
    merged = checkpointed(merged) if exists else merged
    (merged.hint("rebalance", RANGE_COL).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RANGE_COL).parquet(table_dir))
    return spark.read.parquet(table_dir)
