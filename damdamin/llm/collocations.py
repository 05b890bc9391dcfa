"""Phrases of two or three words that occur together far more often than their parts do.

Counting follows the stripes pattern.  A prefix of one or two words keys a stripe: the
counter of the words that follow it.  Tasks build stripes of the text they hold, and
stripes of one prefix are merged by adding them element by element.  Everything else is
read from them: a phrase's count is an element, a word's count is the total of its stripe
(the end of a piece counts as a follower), and the most frequent longer phrase around a
phrase is a maximum over stripes.

Two passes build them: prefixes of one word first, then prefixes of two, only for runs of
three words in which both pairs are frequent.  The stripe of a very frequent prefix is cut
into parts by the hash of the next word, so that no task has to hold all of it.

A-Z count as a-z.  ``.,;:!?`` and line ends cut a text into pieces, spaces and tabs a
piece into words, and no phrase reaches across pieces.  Languages are counted apart, null
as ``und``.  Null and empty texts add nothing; repeated rows count as often as they occur.
Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from damdamin.llm.storage import stored
from damdamin.llm.texts import mix, ragged_take, span_hashes, text_bytes, text_slices

UNKNOWN_LANGUAGE = "und"
SLICE_BYTES = 16_000_000
#: Words that make up more than this share of a language sample have their stripes cut in parts.
HOT_SHARE = 0.0005
SAMPLE_ROWS = 20_000
PART_BITS = 6
FILTER_BITS = 27

_BREAKS = np.isin(np.arange(256), [*map(ord, ".,;:!?"), 10, 11, 12, 13])
_GAPS = _BREAKS | np.isin(np.arange(256), [9, 32])
_HIGH = np.uint64(0xFFFFFFFF00000000)
_STEP = np.uint64(0xD6E8FEB86659FD93)

STRIPE = "first long, second long, part int, lang string, word string, next array<long>, n array<long>"


class Words:
    """The words of a run of texts: hashes (of word and language), places in the bytes, and
    whether the next word ``follows`` in the same piece."""

    def __init__(self, texts: pa.Array, language_keys: np.ndarray):
        self.data, at = text_bytes(texts)
        solid = ~_GAPS[self.data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(self.data))]
        begins[inner] |= solid[inner]
        ends[inner - 1] |= solid[inner - 1]
        self.begins, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.row = np.searchsorted(at, self.begins, side="right") - 1
        piece = np.cumsum(_BREAKS[self.data], dtype=np.int32)[self.begins]
        self.follows = np.zeros(len(self.begins), bool)
        self.follows[:-1] = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])
        hashes = mix(span_hashes(self.data, self.begins, self.ends) ^ language_keys[self.row])
        self.hashes = np.maximum(hashes, np.uint64(1))  # 0 stands for the end of a piece

    def spelled(self, chosen: np.ndarray) -> pa.Array:
        lengths = (self.ends - self.begins)[chosen]
        letters = ragged_take(self.data, self.begins[chosen], lengths)
        upper = (letters >= ord("A")) & (letters <= ord("Z"))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(chosen), pa.py_buffer(offsets), pa.py_buffer((letters + 32 * upper).astype(np.uint8)))


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([starts, [len(values)]]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _counted(first, second, following, hot: np.ndarray):
    """Stripes from one entry per occurrence: for every stripe the number of its first
    occurrence and its part, where its elements start, and the elements with their counts."""
    prefix = first if second is None else mix(first * _STEP + second)
    second = np.zeros_like(first) if second is None else second
    order = np.argsort((prefix & _HIGH) | (following >> np.uint64(32)))
    prefix, first, second, following = (x[order] for x in (prefix, first, second, following))
    part = np.where(np.isin(prefix, hot), following >> np.uint64(64 - PART_BITS), np.uint64(0))
    elements = _runs(first, second, following)
    counts = np.diff(np.append(elements, len(order)))
    starts = _runs(first[elements], second[elements], part[elements])
    return order[elements[starts]], part[elements[starts]], starts, following[elements], counts


def stripes(docs: DataFrame, hot: np.ndarray, pairs: np.ndarray | None = None) -> DataFrame:
    """Stripes as the tasks find them, for prefixes of one word or, with the filter ``pairs``,
    of two.  ``hot``: hashes of prefixes to cut in parts."""
    shared = docs.sparkSession.sparkContext.broadcast((hot, pairs))  # 16 MB at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, pairs = shared.value
        for batch in batches:
            keys = batch.column("lang_key").to_numpy().view(np.uint64)
            for begin, end, texts in text_slices(batch.column("text"), SLICE_BYTES):
                words = Words(texts, keys[begin:end])
                w, chosen, second = words.hashes, np.arange(len(words.hashes)), None
                if pairs is None:
                    following = np.where(words.follows, np.append(w[1:], np.uint64(0)), np.uint64(0))
                else:
                    frequent = words.follows[:-1] & _in_filter(pairs, w[:-1], w[1:])
                    chosen = np.flatnonzero(frequent[:-1] & frequent[1:])
                    second, following = w[chosen + 1], w[chosen + 2]
                if not len(chosen):
                    continue
                at, part, starts, elements, counts = _counted(w[chosen], second, following, hot)
                at, nothing = chosen[at], pa.nulls(len(at), pa.string())
                one_word = pairs is None
                yield pa.RecordBatch.from_arrays([
                    pa.array(w[at].view(np.int64)),
                    pa.array(np.zeros(len(at), np.int64) if one_word else w[at + 1].view(np.int64)),
                    pa.array(part.astype(np.int32)),
                    batch.column("lang").take(pa.array(begin + words.row[at])) if one_word else nothing,
                    words.spelled(at) if one_word else nothing,
                    _lists(elements, starts), _lists(counts, starts)],
                    names=["first", "second", "part", "lang", "word", "next", "n"])

    return docs.mapInArrow(count, STRIPE)


def merged(found: DataFrame, min_count: int) -> DataFrame:
    """One stripe for each prefix and part: its ``total``, and the elements of at least
    ``min_count`` with their counts."""
    keys = ["first", "second", "part"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # stripes of the last prefix so far, which may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if kept is None else pa.concat_tables([kept, table]).combine_chunks()
            last = _runs(*(table[k].to_numpy() for k in keys))[-1] if len(table) else 0
            if last:
                yield total(table.slice(0, last))
            kept = summed(table.slice(last))
        if kept is not None and len(kept):
            yield total(kept)

    def flat(table: pa.Table):
        stripe = table.combine_chunks()
        following, n = (stripe[c].combine_chunks() for c in ("next", "n"))
        starts = _runs(*(stripe[k].to_numpy() for k in keys))
        number = np.zeros(len(stripe), np.int64)
        number[starts[1:]] = 1
        prefix = np.repeat(np.cumsum(number), following.value_lengths().to_numpy())
        following, n = following.flatten().to_numpy(), n.flatten().to_numpy()
        order = np.lexsort((following, prefix))
        prefix, following, n = prefix[order], following[order], n[order]
        elements = _runs(prefix, following)
        return (stripe.take(pa.array(starts)), prefix[elements], following[elements],
                np.add.reduceat(n, elements))

    def summed(table: pa.Table) -> pa.Table:
        heads, prefix, following, n = flat(table)
        starts = _runs(prefix)
        return pa.table([*(heads[c] for c in heads.column_names[:-2]), _lists(following, starts),
                         _lists(n, starts)], schema=table.schema)

    def total(table: pa.Table) -> pa.RecordBatch:
        heads, prefix, following, n = flat(table)
        totals = np.add.reduceat(n, _runs(prefix))
        often = (n >= min_count) & (following != 0)
        starts = np.searchsorted(prefix[often], np.arange(len(heads)))
        columns = [heads[c].combine_chunks() for c in ("first", "second", "lang", "word")]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(totals), _lists(following[often], starts), _lists(n[often], starts)],
            names=["first", "second", "lang", "word", "total", "next", "n"])

    return found.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        add, "first long, second long, lang string, word string, total long, next array<long>, n array<long>")


def _bit(first, second):
    """The number, from 1, of the bit for a pair; ``_in_filter`` finds the same one."""
    return first.bitwiseXOR(F.shiftrightunsigned(second, 7)).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bits of a fixed number, set for all ``pairs`` and few others."""
    bit = _bit(F.col("first"), F.col("next"))
    rows = pairs.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for r in rows:
        at = (r["block"] - 1) * 4096
        bits[at:at + 4096] = np.frombuffer(r["bits"], np.uint8)
    return bits


def _in_filter(bits: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    at = (first ^ (second >> np.uint64(7))) & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def hot_words(docs: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words of a sample.  They only decide how stripes are cut."""
    rows = docs.count()
    sample = docs if rows <= SAMPLE_ROWS else docs.sample(SAMPLE_ROWS / rows, seed=1)
    counts = stripes(sample, np.zeros(0, np.uint64)).groupBy("first").agg(
        F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, x: a + x)).alias("total"))
    counts = stored(counts, "word-sample")
    words = counts.agg(F.sum("total")).first()[0] or 0
    found = counts.where(F.col("total") > HOT_SHARE * words).select("first").collect()  # 2,000 at most
    return np.array([r["first"] for r in found], np.int64).view(np.uint64)


def _score(a, left, right):
    """The share of both parts' occurrences that the phrase makes up, in whole millionths."""
    exact = [c.cast("decimal(19,0)") for c in (a, left, right)]
    return F.call_function("div", exact[0] * exact[0] * F.lit(1_000_000).cast("decimal(7,0)"),
                           exact[1] * exact[2])


def collocations(docs: DataFrame, min_count: int = 10, subsumed_percent: int = 50) -> DataFrame:
    """All phrases that occur ``min_count`` times and are not part of a longer such phrase that
    has ``subsumed_percent`` of their occurrences: ``lang``, ``phrase``, ``a`` (occurrences),
    ``l`` and ``r`` (those of its two parts, cut where ``score`` is lowest), ``n`` (words of
    the language) and ``score``, from columns ``text`` and ``lang``."""
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")).withColumn(
        "lang_key", F.xxhash64("lang"))
    ones = stored(merged(stripes(docs, hot_words(docs)), min_count), "stripes-of-words")
    words = stored(ones.groupBy("first", "lang", "word").agg(F.sum("total").alias("total"))
                   .select(F.col("first").alias("id"), "lang", "word", "total")
                   .where(F.col("total") >= min_count), "frequent-words")
    sizes = ones.groupBy("lang").agg(F.sum("total").alias("n"))
    pairs = _elements(ones).select("first", "next", "a")
    all_words = ones.agg(F.sum("total")).first()[0] or 0
    hot = pairs.where(F.col("a") > HOT_SHARE * all_words).select("first", "next").collect()  # 2,000 at most
    hot = np.array([tuple(r) for r in hot], np.int64).reshape(-1, 2).view(np.uint64)
    twos = stored(merged(stripes(docs, mix(hot[:, 0] * _STEP + hot[:, 1]), pair_filter(pairs)), min_count),
                  "stripes-of-pairs")
    triples = _elements(twos).select("first", "second", F.col("next").alias("third"), "a")

    longer = triples.select(F.explode(F.array(
        F.struct("first", F.col("second").alias("next"), "a"),
        F.struct(F.col("second").alias("first"), F.col("third").alias("next"), "a"))).alias("x")).select("x.*")
    longer = longer.groupBy("first", "next").agg(F.max("a").alias("longest"))
    kept = (pairs.join(longer, ["first", "next"], "left")
            .where(F.col("longest").isNull() | (100 * F.col("longest") < subsumed_percent * F.col("a"))))

    def word(number: int, column: str) -> DataFrame:
        return words.select(F.col("id").alias(column), F.col("word").alias(f"word{number}"),
                            F.col("total").alias(f"f{number}"), *(["lang"] if number == 1 else []))

    two = kept.join(word(1, "first"), "first").join(word(2, "next"), "next").select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("f1").alias("l"),
        F.col("f2").alias("r"), _score(F.col("a"), F.col("f1"), F.col("f2")).alias("score"))
    heads = pairs.select("first", F.col("next").alias("second"), F.col("a").alias("f12"))
    tails = pairs.select(F.col("first").alias("second"), F.col("next").alias("third"), F.col("a").alias("f23"))
    a, early, late = F.col("a"), (F.col("f1"), F.col("f23")), (F.col("f12"), F.col("f3"))
    cuts = [F.struct(_score(a, *cut).alias("score"), F.lit(k).alias("k"), cut[0].alias("l"), cut[1].alias("r"))
            for k, cut in enumerate((early, late), 1)]
    three = (triples.join(heads, ["first", "second"]).join(tails, ["second", "third"])
             .join(word(1, "first"), "first").join(word(2, "second"), "second").join(word(3, "third"), "third")
             .withColumn("cut", F.least(*cuts))
             .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", "cut.l",
                     "cut.r", "cut.score"))
    return two.unionByName(three).join(F.broadcast(sizes), "lang").select(  # one row per language
        "lang", "phrase", "a", "l", "r", "n", "score")


def _elements(found: DataFrame) -> DataFrame:
    return found.select("first", "second", F.explode(F.arrays_zip("next", "n")).alias("x")).select(
        "first", "second", "x.next", F.col("x.n").alias("a"))


def best_collocations(docs: DataFrame, per_language: int = 2_000, **settings) -> DataFrame:
    """The phrases with the highest scores of each language, with their ``rank``."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return collocations(docs, **settings).withColumn("rank", rank).where(F.col("rank") <= per_language)
