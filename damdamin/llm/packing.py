"""Packing of documents into training sequences of fixed length.

Only lengths matter for how to fill sequences, and there are no more different
lengths than a sequence has tokens.  So the plan is made for the table of
lengths and their counts, however many documents there are, and the documents
then take their places in it by their rank among those of equal length.

The plan is bin completion: the longest length left opens a sequence, and a
branch-and-bound search looks for the filling that wastes least.  Its first
solution is best fit (always the longest piece that fits), which stays unless a better one is found.
A filling is used as often as its lengths last.

Documents in a training order are packed in stretches of that order, each with a
plan of its own, so that the sequences keep to the order.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from damdamin.llm.ranges import ROWS_PER_RANGE, with_running_totals
from damdamin.llm.storage import stored
from damdamin.llm.texts import text_slices
from damdamin.llm.token_files import with_end
from damdamin.llm.tokens import piece_encoder

#: Partial fillings looked at for one sequence before the best so far is taken.
SEARCH_STEPS = 2_000


def completion(counts: dict[int, int], lengths: list[int], room: int,
               steps: int = SEARCH_STEPS) -> list[int]:
    """The pieces that fill ``room`` with the least waste.  ``lengths`` are the keys of
    ``counts`` in ascending order.

    Pieces are chosen in descending order, longest first.  A filling is only
    complete when no piece fits any more (others are dominated), and a branch
    is cut when even its largest possible total wastes no less than the best filling."""
    best, waste = [], room + 1
    chosen: list[int] = []
    taken: Counter[int] = Counter()

    def search(room: int, longest: int) -> None:
        nonlocal best, waste, steps
        i = bisect_right(lengths, min(room, longest)) - 1
        complete = True
        while i >= 0 and waste > 0 and steps > 0:
            length = lengths[i]
            i -= 1
            if taken[length] >= counts[length]:
                continue
            complete = False
            if i < 0 and room - length * (counts[length] - taken[length]) >= waste:
                break  # the shortest length cannot fill enough
            steps -= 1
            chosen.append(length)
            taken[length] += 1
            search(room - length, length)
            taken[length] -= 1
            chosen.pop()
        if complete and room < waste:
            best, waste = chosen.copy(), room

    search(room, room)
    return best


def plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fillings (lengths, longest first) and how often to use each, so that every
    piece has a place."""
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    fillings = []
    while lengths:
        longest = lengths[-1]
        left[longest] -= 1
        filling = [longest, *completion(left, lengths, capacity - longest)]
        left[longest] += 1
        need = Counter(filling)
        times = min(left[length] // n for length, n in need.items())
        fillings.append((filling, times))
        for length, n in need.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
                lengths.remove(length)
    return fillings


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which has a column
    ``length`` from 1 to ``capacity``.  Sequences have no gaps; each is filled as well as a
    bounded search finds, so their number is close to the least possible, not always equal.
    Rows of equal length are interchangeable.  ``pieces`` is read more than once."""
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, sequences, used = [], 0, Counter()
    for filling, times in plan(sizes, capacity):
        offset = 0
        for length in filling:
            places.append((length, used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    # Rank among the rows of the same length; salted, as one length may be
    # that of a third of all rows.
    n_parts = sum(sizes.values()) // ROWS_PER_RANGE + 1
    salted = pieces.select(
        F.struct(*names).alias("row"), F.col("length").alias("piece_length"), F.lit(1).alias("one"),
        F.pmod(F.xxhash64(*names), F.lit(n_parts)).alias("range_no"))
    ranked = with_running_totals(salted, ["row"], {"piece_rank": "one"}, within=("piece_length",))
    schema = pieces.select(*names).schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        # Lengths and ranks as one number each, so that one search finds both.
        keys = known[:, 0] * (1 << 42) + known[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("piece_length", "piece_rank"))
            at = np.searchsorted(keys, length * (1 << 42) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(known[at, 2] + rank - known[at, 1]),
                 pa.array(known[at, 3])], names=[*names, "sequence_id", "offset"])

    return ranked.select("row.*", F.col("piece_length").cast("long").alias("piece_length"),
                         "piece_rank").mapInArrow(place, schema)


def pack_stretch(length: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, given the lengths in order.  Of equal pieces the
    earlier goes first, and sequences are numbered by where their longest piece stands."""
    waiting: dict[int, deque[int]] = {}
    for i, n in enumerate(length.tolist()):
        waiting.setdefault(n, deque()).append(i)
    sequences = [[waiting[n].popleft() for n in filling]
                 for filling, times in plan({n: len(q) for n, q in waiting.items()}, capacity)
                 for _ in range(times)]
    sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    for number, members in enumerate(sorted(sequences)):
        sequence[members] = number
        offset[members] = np.cumsum(length[members]) - length[members]
    return sequence, offset


def pack_in_order(pieces: DataFrame, capacity: int) -> DataFrame:
    """Like ``pack``, but ``sequence_id`` follows the order of the columns ``stretch`` and
    ``position``, which are dropped.  A stretch is packed in one task."""
    names = [c for c in pieces.columns if c not in ("stretch", "position", "sequence_id", "offset")]
    schema = pieces.select("stretch", *names).schema.add("sequence_id", "long").add("offset", "long")

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("position", "ascending"), ("piece", "ascending")])
        sequence, offset = pack_stretch(table.column("length").to_numpy(), capacity)
        return (table.select(["stretch", *names]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    packed = stored(pieces.groupBy("stretch").applyInArrow(place, schema), "packed-stretches")
    sizes = packed.groupBy("stretch").agg((F.max("sequence_id") + 1).alias("n"))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return packed.join(bases, "stretch").select(
        *names, (F.col("sequence_id") + F.col("base")).alias("sequence_id"), "offset")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers): the ids of each text and an end id, cut only
    where a document is longer than ``capacity``.  Null and empty texts are an end id.
    Columns to ``keep`` are repeated for each piece."""
    kept = docs.select(*keep).schema.fields
    schema = StructType([StructField("doc_id", LongType()), StructField("piece", IntegerType()),
                         StructField("start", LongType()), StructField("length", LongType()),
                         StructField("ids", BinaryType()), *kept])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            for first, end, texts in text_slices(batch.column("text")):
                ids, counts = with_end(*encoder.encode(texts), end_id)
                parts = -(-counts // capacity)
                doc = np.repeat(np.arange(first, end), parts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
                start = piece * capacity
                length = np.minimum(counts[doc - first] - start, capacity)
                edges = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                    pa.array(start), pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(doc), [
                        None, pa.py_buffer(edges.tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())]),
                    *[batch.column(c).take(pa.array(doc)) for c in keep]],
                    names=["doc_id", "piece", "start", "length", "ids", *keep])

    return docs.select("doc_id", "text", *keep).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """One row per piece of a document with its place in a training sequence:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``."""
    pieces = token_pieces(docs, tokenizer, capacity, end_id)
    return pack(stored(pieces.select("doc_id", "piece", "start", "length",
                                     F.crc32("ids").alias("ids_crc32")), "pieces"), capacity)


def pack_files_in_order(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                        rows_per_stretch: int = 5_000) -> DataFrame:
    """The same for ``docs`` read from Parquet files that were written in a training order:
    ``sequence_id`` follows the order of the files and of their rows."""
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    # Numbers in file names have five digits or more, so longer names come later.
    stretch = F.concat(F.lpad(F.length(file).cast("string"), 4, "0"), file, F.lpad(
        F.floor(row / rows_per_stretch).cast("string"), 12, "0"))
    placed = docs.select("doc_id", "text", stretch.alias("stretch"), row.alias("position"))
    pieces = token_pieces(placed, tokenizer, capacity, end_id, keep=("stretch", "position"))
    return pack_in_order(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                       "stretch", "position"), capacity)
