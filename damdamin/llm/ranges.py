"""Order and running totals over a whole table without sorting it in one task.

A table is cut into contiguous ranges of a numeric key.  A running total is the
total of all earlier ranges (one small row per range) plus a running sum inside
the row's own range.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 20_000
MAX_RANGES = 10_000


def with_ranges(df: DataFrame, key: str, rows_per_range: int = ROWS_PER_RANGE,
                name: str = "range_no") -> DataFrame:
    """Add an int column numbering contiguous ranges of ``key`` with about
    ``rows_per_range`` rows each.  Rows with a null key form the last range.
    Reads only the key column of ``df`` to place the cuts."""
    rows = df.select(key).count()
    n = min(MAX_RANGES, max(1, rows // rows_per_range))
    cuts = df.stat.approxQuantile(key, [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    if not cuts:
        return df.withColumn(name, F.lit(0))
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="range_key", outputCol="range_bucket",
                     handleInvalid="keep")
    whole = df.select(F.struct("*").alias("row"), F.col(key).cast("double").alias("range_key"))
    last = F.lit(len(splits) - 1)  # the bucketizer leaves null keys without a bucket
    return cut.transform(whole).select(
        "row.*", F.coalesce(F.col("range_bucket").cast("int"), last).alias(name))


def with_running_totals(df: DataFrame, order: list, totals: dict[str, str],
                        within: tuple[str, ...] = (), range_no: str = "range_no") -> DataFrame:
    """Add, for each ``new: column`` of ``totals``, the sum of ``column`` over
    all rows before the row: by range, then by ``order`` inside the range, and
    separately for each value of the ``within`` columns, which hold no nulls.

    ``df`` is read twice, so it should be a stored table."""
    per_range = df.groupBy(*within, range_no).agg(
        *[F.sum(c).alias(new) for new, c in totals.items()])
    earlier = Window.partitionBy(*within).orderBy(range_no).rowsBetween(
        Window.unboundedPreceding, -1)
    keys = [F.col(c).alias(f"k{i}") for i, c in enumerate((*within, range_no))]
    bases = per_range.select(*keys, *[
        F.coalesce(F.sum(new).over(earlier), F.lit(0)).alias(f"base_{new}") for new in totals])
    inside = Window.partitionBy(*within, range_no).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    running = df.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(new)
                               for new, c in totals.items()])
    same = [F.col(c) == F.col(f"k{i}") for i, c in enumerate((*within, range_no))]
    return running.join(bases, same).select(
        *df.columns, *[(F.col(new) + F.col(f"base_{new}")).alias(new) for new in totals])
