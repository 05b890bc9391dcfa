"""Interleaving of sources in the proportions of given target weights.

Each source is cut into blocks of about the same number of bytes.  As in Pfair
scheduling, the j-th block of a source with weight w may take a slot from time
floor(j / w) on and must have it by ceil((j + 1) / w).  Giving each slot to the released
block with the earliest deadline meets all deadlines, so at any time every source
is less than one block away from its target share.  When a source ends, its slots
stay empty, and the others keep their proportions.

The schedule needs nothing but the weight and the number of blocks of each source.  The driver
works it out slot by slot, holding one block of each source, and writes it to a table that
the documents are joined with.  No row is dropped or repeated.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice
from math import ceil, floor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from damdamin.llm.ranges import MAX_RANGES, ROWS_PER_RANGE, with_running_totals
from damdamin.llm.storage import scratch_path, stored

#: Slots written to the schedule's table at once.
SLOTS_PER_WRITE = 1_000_000


def natural_weights(docs: DataFrame, source: str = "source", exponent: float = 0.7) -> DataFrame:
    """``stream`` and ``weight`` of every source, which flatten the sources' sizes: bytes of
    text to a power below 1."""
    size = F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(1).cast("long"))
    return docs.groupBy(F.coalesce(source, F.lit("")).alias("stream")).agg(
        F.pow(size.cast("double"), F.lit(exponent)).alias("weight"))


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> Iterator[tuple[int, str, int]]:
    """Slot, source and number of every block, in the order of the slots."""
    total = sum(map(Fraction, weights.values()))
    shares = {source: Fraction(weight) / total for source, weight in weights.items()}

    def window(source: str, number: int) -> tuple[int, int, str, int]:
        share = shares[source]
        return floor(number / share), ceil((number + 1) / share), source, number

    waiting, ready, slot = [window(s, 0) for s, n in blocks.items() if n], [], 0
    heapq.heapify(waiting)
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, source, number = heapq.heappop(ready)
        yield slot, source, number
        if number + 1 < blocks[source]:
            heapq.heappush(waiting, window(source, number + 1))
        slot += 1


def mix(docs: DataFrame, weights: DataFrame | dict[str, float], source: str = "source",
        block_bytes: int = 200_000) -> DataFrame:
    """Every row of ``docs`` with its ``stream``, ``mix_slot`` and ``mix_place``: documents sorted by
    slot and place are mixed to the target ``weights`` (by source, or a table of ``stream`` and
    ``weight``; a null source is ``""``).  Sources without a weight get the smallest of the others.

    Within a source, documents come in the order of a hash of id and text, so repeated rows
    stand together.  A document belongs to the block in which it begins; null and empty texts
    count one byte.  The driver takes some microseconds per block, so very large tables want
    larger blocks."""
    spark = docs.sparkSession
    stream = F.coalesce(source, F.lit("")).alias("stream")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("mix_place")
    size = F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(1).cast("long")
    # Ranges of the hash split a source that holds most of the rows.
    n_ranges = min(MAX_RANGES, docs.count() // ROWS_PER_RANGE + 1)
    range_no = F.floor(F.shiftright("mix_place", 32) * n_ranges / F.lit(1 << 31))
    thin = stored(docs.select(stream, place, size.alias("size")).withColumn("range_no", range_no), "mixing-sizes")
    numbered = stored(with_running_totals(thin, ["mix_place"], {"before": "size"}, within=("stream",)).groupBy(
        "stream", "mix_place").agg(F.floor(F.min("before") / block_bytes).alias("number")), "mixing-blocks")
    if isinstance(weights, dict):
        weights = spark.createDataFrame(list(weights.items()), "stream string, weight double")
    sources = (numbered.groupBy("stream").agg((F.max("number") + 1).alias("n")).join(weights, "stream", "left")
               .collect())  # one row per source
    given = [r["weight"] for r in sources if r["weight"] is not None]
    if given and min(given) <= 0:
        raise ValueError("weights must be positive")
    slots = schedule({r["stream"]: min(given, default=1.0) if r["weight"] is None else r["weight"] for r in sources},
                     {r["stream"]: r["n"] for r in sources})
    path, schema = scratch_path(spark, "mixing-slots"), "mix_slot long, stream string, number long"
    spark.createDataFrame([], schema).write.parquet(path)
    while part := list(islice(slots, SLOTS_PER_WRITE)):
        columns = [pa.array(c, kind) for c, kind in zip(zip(*part), (pa.int64(), pa.string(), pa.int64()))]
        spark.createDataFrame(pa.table(columns, names=["mix_slot", "stream", "number"])).write.mode("append").parquet(path)
    placed = numbered.join(spark.read.schema(schema).parquet(path), ["stream", "number"]).drop("number")
    names = [c for c in docs.columns if c not in ("stream", "mix_slot", "mix_place")]
    return docs.select(F.struct(*names).alias("row"), stream, place).join(placed, ["stream", "mix_place"]).select(
        "row.*", "stream", "mix_slot", "mix_place")
