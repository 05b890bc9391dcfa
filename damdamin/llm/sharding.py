"""Contiguous shards of nearly equal size.

The bytes before each row come from global prefix sums (totals of ranges of the
key, then sums inside a range).  Cutting them at equal targets gives shards that
are contiguous in the key and differ by less than the size of a row or two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from damdamin.llm.ranges import with_ranges, with_running_totals
from damdamin.llm.storage import stored


def balanced_shards(rows: DataFrame, n_shards: int, key: str = "doc_id",
                    size: str = "size") -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (place in the shard, from 0) to every row,
    in ascending order of ``key``; null keys come last, and equal keys are ordered by
    the other columns.  A row lies in the shard that holds its middle byte.  Other columns
    are carried along, so pass only those that are needed."""
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    ranged = stored(with_ranges(rows.select(*names), key)
                    .select(F.struct(*names).alias("row"), "range_no", F.col(key).alias("row_key"),
                            F.col(size).cast("long").alias("row_size"), F.lit(1).alias("one")),
                    "shard-sizes")
    placed = with_running_totals(ranged, [F.col("row_key").asc_nulls_last(), "row"],
                                 {"bytes_before": "row_size", "rows_before": "one"})
    total = ranged.agg(F.sum("row_size")).first()[0] or 1
    middle = F.col("bytes_before") * 2 + F.col("row_size")
    share = F.floor(middle * n_shards / F.lit(2 * total)).cast("int")
    placed = stored(placed.select("row", "rows_before", F.greatest(
        F.lit(0), F.least(share, F.lit(n_shards - 1))).alias("shard")), "shards")
    firsts = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        "row.*", "shard", (F.col("rows_before") - F.col("first_row")).alias("slot"))
