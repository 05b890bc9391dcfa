"""Near-duplicate documents by bottom-k MinHash sketches.

A document is the set of its distinct word shingles, hashed by one function.
Its sketch is the ``SKETCH`` smallest hashes.

1.  Documents with the same set form a class, shown by its smallest id.
2.  Sketch values that several classes hold make inverted lists.  Two sets of
    similarity 0.8 share ``SHARED`` sketch values or more (but for a chance of
    about one in ten million), so they share one of the ``SKETCH - SHARED + 1``
    rarest values of each.  Only those enter the lists, which keeps passages
    that many documents quote out of them.
3.  Each document meets one document of its lists, the most central one.  This joins
    large groups of copies at a cost that grows with their size.
4.  Pairs that share a list but are still in different components meet.  For lists
    of more than ``LONG_LIST`` documents the sketches are too coarse: their documents
    get lists of the rarest values of their full sets, by the sizes of both
    partners, which a document with too many values of its own never enters.
5.  Pairs are estimated on the sketch of their union (steps 3 and 4), and those left are
    confirmed on the full sets.

Null and empty texts, and texts without words, have an empty set and are
linked with nothing.  Rows with a null ``doc_id`` are left out.  Rows that repeat an
id count as one document, and each gets its row in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from damdamin.llm.components import connected_components
from damdamin.llm.storage import stored
from damdamin.llm.texts import mix, shingle_hashes, text_slices

SKETCH = 48
SHARED = 24
LONG_LIST = 50
#: Hash bits per shingle; the rest of a 64-bit number holds the text's place
#: in its slice, so that one sort orders the shingles of all texts.
HASH_BITS = 48
_SLICE_ROWS = 1 << (64 - HASH_BITS)


def _shingle_sets(column: pa.Array, n_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted distinct shingle hashes of the texts, and where each text's begin."""
    for _, _, piece in text_slices(column):
        for at in range(0, len(piece), _SLICE_ROWS):
            texts = piece.slice(at, _SLICE_ROWS)
            hashes, first = shingle_hashes(texts, n_words)
            place = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
            keys = np.sort((place << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]
            edges = np.arange(len(texts), dtype=np.uint64) << np.uint64(HASH_BITS)
            yield (keys & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64), np.append(
                np.searchsorted(keys, edges), len(keys))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int64()))


def sketches(docs: DataFrame, n_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``sketch``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for values, first in _shingle_sets(batch.column("text"), n_words):
                n = np.diff(first)
                keys = np.zeros((len(n), 2), np.uint64)
                some = np.flatnonzero(n)
                if len(some):
                    for i in (0, 1):
                        keys[some, i] = np.add.reduceat(
                            mix(values.astype(np.uint64), salt=i + 1), first[some])
                low = np.arange(len(values)) - np.repeat(first[:-1], n) < SKETCH
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(done, len(n)), pa.array(n, pa.int64()),
                    pa.array([row.tobytes() for row in keys], pa.binary()),
                    _lists(values[low], np.concatenate([[0], np.cumsum(np.minimum(n, SKETCH))]))],
                    names=["doc_id", "n_shingles", "set_key", "sketch"])
                done += len(n)

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def full_sets(docs: DataFrame, n_words: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the whole set of each document."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for values, first in _shingle_sets(batch.column("text"), n_words):
                ids = batch.column("doc_id").slice(done, len(first) - 1)
                yield pa.RecordBatch.from_arrays([ids, _lists(values, first)],
                                                 names=["doc_id", "shingles"])
                done += len(first) - 1

    return docs.select("doc_id", "text").mapInArrow(build, "doc_id long, shingles array<long>")


def rarest_values(sets: DataFrame, shared: Column) -> DataFrame:
    """Inverted lists (``value``, ``doc``, ``n``, ``place``, ``common``) of the ``values`` of each set, as
    far as two sets that share at least ``shared`` of them need.  The rarest value has
    place 1; values of one document only count but are left out, so ``common`` are left."""
    values = sets.select("doc", "n", F.size("values").alias("held"), shared.alias("shared"),
                         F.explode("values").alias("value"))
    common = (values.groupBy("value").agg(F.count(F.lit(1)).alias("n_docs"))
              .where(F.col("n_docs") > 1))
    alone = F.col("held") - F.size("found")
    ordered = (values.join(common, "value").groupBy("doc", "n", "held", "shared")
               .agg(F.array_sort(F.collect_set(F.struct("n_docs", "value"))).alias("found"))
               .withColumn("places", F.col("held") - F.col("shared") + 1 - alone)
               .where(F.col("places") > 0))
    return (ordered.select("doc", "n", F.size("found").alias("common"), alone.alias("alone"),
                           F.posexplode(F.slice("found", F.lit(1), F.col("places").cast("int")))
                           .alias("at", "v"))
            .select("v.value", "doc", "n", "common", (F.col("at") + F.col("alone") + 1).alias("place")))


def _overlap(n: Column, m: Column) -> Column:
    """The least number of values that sets of these sizes share at a similarity of 0.8."""
    return F.ceil((n + m) * 4 / F.lit(9)).cast("long")


def _sizes_allow(n: Column, m: Column) -> Column:
    return (n * 100 >= m * 80) & (m * 100 >= n * 80)


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, n_words: int,
              percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets have a similarity of ``percent`` or more."""
    def side(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.select(F.col(key).alias(name), F.struct("*").alias(f"of_{name}"))

    low = F.array_sort(F.array_union("of_a.sketch", "of_b.sketch"))
    union = F.slice(low, 1, SKETCH)
    both = F.size(F.array_intersect(F.array_intersect("of_a.sketch", "of_b.sketch"), union))
    likely = stored(
        pairs.join(side(classes, "doc", "a"), "a").join(side(classes, "doc", "b"), "b")
        .where(both * SKETCH >= SHARED * F.size(union)).select("a", "b"), "likely-pairs")
    ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(full_sets(docs.join(ids, "doc_id", "left_semi"), n_words), "shingle-sets")
    common = F.size(F.array_intersect("of_a.shingles", "of_b.shingles"))
    total = F.size("of_a.shingles") + F.size("of_b.shingles") - common
    return stored(likely.join(side(sets, "doc_id", "a"), "a").join(side(sets, "doc_id", "b"), "b")
                  .where(common * 100 >= total * percent).select("a", "b"), "links")


def _across(small: DataFrame, large: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs (``a``, ``b``) from ``small`` and ``large`` that meet under a key but are in different
    components (``part``).  The largest component of a key, ``main``, is not joined with itself."""
    main = F.col("part") == F.col("main")
    left = small.select(*keys, F.col("doc").alias("a"), F.col("n").alias("n_a"),
                        F.col("part").alias("part_a"), main.alias("main_a"))
    right = large.select(*keys, F.col("doc").alias("b"), F.col("size").alias("n_b"),
                         F.col("part").alias("part_b"), main.alias("main_b"))
    met = left.where(~F.col("main_a")).join(right, keys).unionByName(
        left.where("main_a").join(right.where(~F.col("main_b")), keys))
    return (met.where((F.col("part_a") != F.col("part_b")) & _sizes_allow(F.col("n_a"), F.col("n_b")))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _with_main(lists: DataFrame) -> DataFrame:
    """The lists that hold several components, with the largest (``main``) and ``length``."""
    parts = lists.groupBy("value", "part").count()
    largest = parts.groupBy("value").agg(
        F.max_by("part", F.struct("count", "part")).alias("main"), F.sum("count").alias("length"),
        F.count(F.lit(1)).alias("parts")).where(F.col("parts") > 1).drop("parts")
    return lists.join(largest, "value")


def _pairs_left(lists: DataFrame, joined: DataFrame, docs: DataFrame, n_words: int) -> DataFrame:
    """Pairs that may be similar and that the components ``joined`` do not connect yet."""
    def placed(rows: DataFrame) -> DataFrame:
        return stored(_with_main(
            rows.join(joined, rows["doc"] == joined["node"], "left")
            .withColumn("part", F.coalesce("component", "doc")).drop("node", "component")),
            "placed-lists")

    split = placed(lists).withColumn("size", F.col("n"))
    short = split.where(F.col("length") <= LONG_LIST)
    crowded = stored(split.where(F.col("length") > LONG_LIST).select("doc").distinct(), "crowded")
    sets = stored(full_sets(docs.join(crowded, docs["doc_id"] == crowded["doc"], "left_semi"),
                            n_words), "crowded-sets")
    n = F.size("shingles").cast("long")
    exact = placed(rarest_values(
        sets.select(F.col("doc_id").alias("doc"), n.alias("n"), F.col("shingles").alias("values")),
        F.ceil(F.col("n") * 4 / F.lit(5)).cast("int")))
    # The larger partner of a pair enters the lists of each smaller size there is.
    small = exact.where(F.col("place") <= F.col("n") - _overlap(F.col("n"), F.col("n")) + 1)
    sizes = small.select("value", "n").distinct()
    large = (exact.withColumnRenamed("n", "size").join(sizes, "value")
             .where((F.col("n") <= F.col("size")) & (
                 F.col("place") <= F.col("size") - _overlap(F.col("n"), F.col("size")) + 1)))
    return _across(short, short, ["value"]).unionByName(
        _across(small, large, ["value", "n"])).distinct()


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id that links lead to, its own
    included) and ``kept`` (whether it is that id), for each document."""
    if percent < 80:
        raise ValueError("the sketches find pairs from a similarity of 80 percent on")
    docs = docs.where(F.col("doc_id").isNotNull())
    found = stored(sketches(docs, n_words), "sketches")
    members = stored(found.where(F.col("n_shingles") > 0).groupBy("set_key", "n_shingles")
                     .agg(F.min("doc_id").alias("doc")), "classes")
    classes = found.join(members.select("doc"), found["doc_id"] == F.col("doc")).select(
        "doc", F.col("n_shingles").alias("n"), "sketch")
    # A set that is its own sketch shares at least 80 % of itself.
    shared = F.least(F.lit(SHARED), F.ceil(F.col("n") * 4 / F.lit(5))).cast("int")
    lists = stored(rarest_values(classes.withColumnRenamed("sketch", "values"), shared),
                   "inverted-lists")

    # One partner each: of the most central documents of its lists, the one met most.
    heads = lists.groupBy("value").agg(F.max_by(
        F.struct("doc", "n"), F.struct("common", -F.col("doc"))).alias("head"))
    partners = (lists.join(heads, "value")
                .where((F.col("doc") != F.col("head.doc"))
                       & _sizes_allow(F.col("n"), F.col("head.n")))
                .groupBy("doc", F.col("head.doc").alias("partner")).count()
                .groupBy("doc").agg(F.max_by("partner", F.struct("count", "partner")).alias("b"))
                .select(F.col("doc").alias("a"), "b"))
    links = confirmed(partners, classes, docs, n_words, percent)
    rest = _pairs_left(lists, connected_components(links), docs, n_words)
    links = links.unionByName(confirmed(rest, classes, docs, n_words, percent))
    joined = stored(connected_components(links), "components")

    class_of = members.join(joined, members["doc"] == joined["node"], "left").select(
        "set_key", "n_shingles", F.coalesce("component", "doc").alias("class_component"))
    component = F.coalesce("class_component", "doc_id")
    return found.join(class_of, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"))
