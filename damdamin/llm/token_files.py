"""Compressed files of token ids in document order.

A folder holds ``code`` (bits per id, from the counts of all ids) and ``blocks``: Parquet rows
of consecutive documents with their ids as a Huffman bit stream, its
checkpoints, and the number of ids that come before the block.  Files in the order of their
names, and the rows of each, follow the order of the documents.  Blocks are decoded
independently of each other.

Documents are in ascending order of ``doc_id``.  Each document's ids are followed by an end
id.  Null and empty texts have the end id alone.  Rows that repeat a ``doc_id`` are each
written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from damdamin.llm.huffman import Code, code_lengths
from damdamin.llm.ranges import with_ranges
from damdamin.llm.storage import stored
from damdamin.llm.texts import text_slices
from damdamin.llm.tokens import load_tokenizer, piece_encoder

ROWS_PER_RANGE = 2_000
BLOCK_IDS = 1 << 18


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each text followed by ``end_id``."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def _encoded(docs: DataFrame, tokenizer: str, end_id: int, width: str) -> DataFrame:
    """Blocks of ids as plain numbers: ``range_no``, ``start`` inside the range, ``doc_ids``,
    ``counts`` and ``ids``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        range_no, start, held = None, 0, []

        def block() -> pa.RecordBatch:
            nonlocal start, held
            ids, counts = (np.concatenate([h[i] for h in held]) for i in (1, 2))
            row = pa.RecordBatch.from_arrays([
                pa.array([range_no], pa.int32()), pa.array([start], pa.int64()),
                pa.array([[x for h in held for x in h[0]]], pa.list_(pa.int64())),
                pa.array([counts], pa.list_(pa.int64())),
                pa.array([ids.astype(width).tobytes()], pa.binary())],
                names=["range_no", "start", "doc_ids", "counts", "ids"])
            start, held = start + len(ids), []
            return row

        for batch in batches:
            ranges = batch.column("range_no").to_numpy()
            for first, end, texts in text_slices(batch.column("text")):
                ids, counts = with_end(*encoder.encode(texts), end_id)
                ends = np.cumsum(counts)
                cuts = np.flatnonzero(np.diff(ranges[first:end])) + 1
                for a, b in zip([0, *cuts], [*cuts, end - first]):
                    if ranges[first + a] != range_no:
                        if held:
                            yield block()
                        range_no, start = ranges[first + a], 0
                    held.append((batch.column("doc_id").slice(first + a, b - a).to_pylist(),
                                 ids[ends[a] - counts[a]:ends[b - 1]], counts[a:b]))
                    if sum(len(h[1]) for h in held) >= BLOCK_IDS:
                        yield block()
        if held:
            yield block()

    ranged = with_ranges(docs.select("doc_id", "text"), "doc_id", ROWS_PER_RANGE)
    return (ranged.repartition("range_no").sortWithinPartitions("range_no", F.col("doc_id").asc_nulls_last())
            .mapInArrow(encode, "range_no int, start long, doc_ids array<long>, "
                                "counts array<long>, ids binary"))


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode ``text`` with the tokenizer of a ``.json`` file and write the folder
    ``path``, which must not exist."""
    size = max(load_tokenizer(tokenizer).get_vocab_size(), end_id + 1)
    width = "<u2" if size <= 1 << 16 else "<u4"
    blocks = stored(_encoded(docs, tokenizer, end_id, width), "plain-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                total += np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])],
                                         names=["id", "n"])

    # One row per id of the vocabulary, and one per range: both are bounded.
    found = (blocks.select("ids").mapInArrow(count, "id long, n long")
             .groupBy("id").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(size, np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    per_range = (blocks.select("range_no", F.aggregate("counts", F.lit(0).cast("long"),
                                                       lambda a, x: a + x).alias("n"))
                 .groupBy("range_no").agg(F.sum("n").alias("n")).orderBy("range_no").collect())
    ends = np.cumsum([r["n"] for r in per_range])
    before = {r["range_no"]: int(end - r["n"]) for r, end in zip(per_range, ends)}
    lengths = code_lengths(counts)
    spark = docs.sparkSession
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, bits int") \
        .coalesce(1).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast((lengths, before))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, bases = shared.value
        code = Code(bits)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = np.frombuffer(row.column("ids")[0].as_buffer(), width)
                stream, checkpoints = code.encode(ids)
                range_no = row.column("range_no")
                start = row.column("start")[0].as_py() + bases[range_no[0].as_py()]
                yield pa.RecordBatch.from_arrays([
                    range_no, pa.array([start]), row.column("doc_ids"), row.column("counts"),
                    pa.array([checkpoints], pa.list_(pa.int64())), pa.array([stream])],
                    names=["range_no", "start", "doc_ids", "counts", "checkpoints", "stream"])

    # One file per range, numbered as the range, so blocks read file by file are in order.
    (blocks.mapInArrow(compress, "range_no int, start long, doc_ids array<long>, counts array<long>, "
                                 "checkpoints array<long>, stream binary")
     .repartitionById(max(before, default=0) + 1, "range_no").sortWithinPartitions("start")
     .drop("range_no").write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit numbers) of every document in a folder."""
    rows = spark.read.schema("id int, bits int").parquet(f"{path}/code").toArrow()
    lengths = np.zeros(max(rows["id"].to_pylist(), default=0) + 1, np.uint8)
    lengths[rows["id"].to_numpy()] = rows["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                counts = batch.column("counts")[i].values.to_numpy()
                ends = np.cumsum(counts)
                ids = code.decode(batch.column("stream")[i].as_py(),
                                  batch.column("checkpoints")[i].values.to_numpy(), int(ends[-1]))
                raw = pa.py_buffer(ids.astype("<u4").tobytes())
                edges = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_ids")[i].values,
                    pa.array(batch.column("start")[i].as_py() + ends - counts), pa.array(counts),
                    pa.Array.from_buffers(pa.binary(), len(counts), [None, edges, raw])],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (spark.read.schema("start long, doc_ids array<long>, counts array<long>, "
                              "checkpoints array<long>, stream binary").parquet(f"{path}/blocks")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
