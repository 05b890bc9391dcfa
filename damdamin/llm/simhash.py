"""SimHash fingerprints of documents, and search within a Hamming radius.

Every pair of neighbouring words of a text is a term.  Each occurrence of a
term votes with its hash: +1 for a set bit, -1 for a clear one, so a term's
weight is its number of occurrences.  The signs of the sums are the
fingerprint.  Texts that share most of their terms differ in few bits.

Fingerprints are hex strings.  Null and empty texts have the fingerprint of no
votes, all zeros; equal texts always have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from damdamin.llm.texts import mix, shingle_hashes, text_slices

BITS = 128
TERM_WORDS = 2

#: For each byte, its eight bits as the eight bytes of a 64-bit number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1,
                        bitorder="little").view(np.uint64).ravel()


def fingerprints_of(texts: pa.Array) -> pa.Array:
    """The fingerprints of one slice of texts (see :func:`text_slices`)."""
    terms, first = shingle_hashes(texts, TERM_WORDS)
    counts = np.diff(first)
    # Eight counters share a number, so at most 255 votes are added at a time.
    parts = -(-counts // 255)
    part_first = np.concatenate([[0], np.cumsum(parts)])
    starts = np.repeat(first[:-1], parts) + 255 * (
        np.arange(part_first[-1]) - np.repeat(part_first[:-1], parts))
    some = np.flatnonzero(counts)
    bits = np.zeros((len(texts), BITS), dtype=bool)
    if len(some):
        for word in range(BITS // 64):
            hashed = mix(terms, salt=word + 1).view(np.uint8).reshape(-1, 8)
            for byte in range(8):
                votes = np.add.reduceat(_SPREAD[hashed[:, byte]], starts).view(np.uint8)
                total = np.add.reduceat(votes.reshape(-1, 8), part_first[some], axis=0,
                                        dtype=np.int64)
                at = word * 64 + byte * 8
                bits[some, at:at + 8] = 2 * total > counts[some, None]
    packed = np.packbits(bits, axis=1)
    return pa.array([row.tobytes().hex() for row in packed], pa.string())


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each new
    column to the text column it is made from.  All other columns are kept; a
    column that has the name of a new one gives way."""
    texts = list(dict.fromkeys(columns.values()))
    kept = [c for c in docs.columns if c not in texts and c not in columns]
    schema = docs.select(*kept).schema
    for name in columns:
        schema = schema.add(name, "string")

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = {c: pa.concat_arrays([pa.array([], pa.string()),
                                         *[fingerprints_of(t) for _, _, t in
                                           text_slices(batch.column(c))]]) for c in texts}
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [done[c] for c in columns.values()],
                names=[*kept, *columns])

    return docs.select(*kept, *texts).mapInArrow(fingerprint, schema)


def _half(fingerprint: Column, word: int) -> Column:
    """64 bits of a fingerprint as a number."""
    digits = [F.conv(F.substring(fingerprint, 16 * word + 1 + i, 8), 16, 10).cast("long")
              for i in (0, 8)]
    return F.shiftleft(digits[0], 32).bitwiseOR(digits[1])


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(_half(a, w).bitwiseXOR(_half(b, w))) for w in range(BITS // 64)),
               F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine, 0 to 1, between the term counts of two texts.  Two
    random directions at an angle differ in that share of their bits."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (np.pi / BITS)))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3,
                  match: int = 1) -> DataFrame:
    """All pairs (query, fingerprint, distance) of at most ``radius`` differing
    bits, from two tables with one distinct ``fingerprint`` per row.

    The bits are cut into ``radius + match`` blocks.  At most ``radius`` blocks
    can hold a difference, so such a pair agrees on at least ``match`` whole
    blocks.  One table per choice of ``match`` blocks, keyed by their bits,
    therefore finds every pair; a pair is reported by the first table that
    holds it."""
    n = radius + match
    edges = [i * (BITS // 4) // n for i in range(n + 1)]  # in hex digits
    choices = list(combinations(range(n), match))

    def key(column: Column, choice: tuple[int, ...]) -> Column:
        return F.concat(*[F.substring(column, edges[b] + 1, edges[b + 1] - edges[b])
                          for b in choice])

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(i).alias("table_no"), key(F.col(name), c).alias("bits"))
                         for i, c in enumerate(choices)])
        return df.select(name, F.explode(keys).alias("key"))

    left = tables(queries.select(F.col("fingerprint").alias("query")), "query")
    right = tables(fingerprints.select("fingerprint"), "fingerprint")
    q, f = F.col("query"), F.col("fingerprint")
    first = F.coalesce(*[F.when(key(q, c) == key(f, c), F.lit(i)) for i, c in enumerate(choices)])
    return (left.join(right, "key")
            .where((distance(q, f) <= radius) & (F.col("key.table_no") == first))
            .select("query", "fingerprint", distance(q, f).alias("distance")))
