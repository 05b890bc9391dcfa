"""Language identification by multinomial naive Bayes.

Features are runs of one to three characters, letters in lower case and all
else as spaces, hashed into a fixed number of buckets.  Training counts them
per language; scoring adds the log-probabilities of a text's features, for a
whole batch of texts at once, over a matrix that every task receives.  It holds a
quarter of a megabyte for each language.  Long texts are read, and scores added up, in
pieces of bounded size.

A text that is null or has no letter gets the language ``und`` and score 0, and
so does every text when nothing was learned.  Ties go to the language whose
name comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from damdamin.llm.texts import SLICE_BYTES, text_bytes, text_slices

UNDETERMINED = "und"
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
ORDERS = (1, 2, 3)
#: Log-probabilities looked up at once, and languages counted at once by a task.
MAX_CELLS = 4_000_000
COUNTED_LANGUAGES = 64

#: Lower-case letters for the scripts that have case; other letters stay.
_FOLDED = np.array([ord(chr(c).lower()) if len(chr(c).lower()) == 1 and chr(c).isalpha()
                    else ord(" ") for c in range(0x3000)], dtype=np.uint32)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the buckets of all runs of the texts in order, one per
    character, and where each text starts.  Runs that would leave their text
    have the bucket ``BUCKETS``, which stands for nothing."""
    data, at = text_bytes(texts)
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    folded = np.where(chars < len(_FOLDED), _FOLDED[np.minimum(chars, len(_FOLDED) - 1)], chars)
    for order in ORDERS:
        hashed = np.full(len(folded), order, dtype=np.uint32)
        for i in range(order):
            hashed[:len(folded) - i] += folded[i:] * _FACTORS[i]
        hashed = (hashed ^ (hashed >> 15)) * np.uint32(0x2C1B3C6D)
        buckets = (hashed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
        for i in range(1, order):
            buckets[np.maximum(begins[1:] - i, begins[:-1])[np.diff(begins) > 0]] = BUCKETS
        yield buckets, begins


def _bounded_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``_features`` in pieces, should a single text be longer than a slice: each has the runs
    that begin in it, and reads on for those that end in the next."""
    if len(texts) > 1 or len(text_bytes(texts)[0]) <= SLICE_BYTES:
        yield from _features(texts)
        return
    text, more = texts[0].as_py(), max(ORDERS) - 1
    for first in range(0, len(text), SLICE_BYTES):
        piece = text[first:first + SLICE_BYTES + more]
        n = min(SLICE_BYTES, len(piece))
        for buckets, _ in _features(pa.array([piece], pa.large_string())):
            yield buckets[:n], np.array([0, n])


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray  # by language
    log_probability: np.ndarray  # by bucket and language; the last row is 0

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The most probable language (its index) of each text, and how
        probable it is."""
        total = np.tile(self.log_prior, (len(texts), 1))
        step = max(1, MAX_CELLS // len(self.languages))
        for buckets, begins in _bounded_features(texts):
            for low in range(0, len(buckets), step):
                high = min(low + step, len(buckets))
                starts, ends = np.clip(begins[:-1], low, high), np.clip(begins[1:], low, high)
                some = np.flatnonzero(ends > starts)
                total[some] += np.add.reduceat(self.log_probability[buckets[low:high]], starts[some] - low,
                                               axis=0, dtype=np.float64)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        return best, odds[np.arange(len(best)), best] / odds.sum(axis=1)


def train(labelled: DataFrame, max_rows_per_language: int = 4_000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a null are left
    out.  All languages are learned, from at most about ``max_rows_per_language`` rows
    each, chosen by a hash of the text."""
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS + 1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(1.0, max_rows_per_language / sizes[lang]))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    number = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, row in counts.items():
                found = np.flatnonzero(row[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), lang)), pa.array(found), pa.array(row[found])],
                    names=["lang", "bucket", "n"])
            counts.clear()

        for batch in batches:
            langs = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)
            for first, end, texts in text_slices(batch.column("text")):
                for buckets, begins in _bounded_features(texts):
                    of_text = np.repeat(langs[first:end], np.diff(begins))
                    for lang in np.unique(of_text):
                        if lang not in counts and len(counts) == COUNTED_LANGUAGES:
                            yield from counted()
                        row = counts.setdefault(int(lang), np.zeros(BUCKETS + 1, np.int64))
                        row += np.bincount(buckets[of_text == lang], minlength=BUCKETS + 1)
        yield from counted()

    rows = (labelled.where(drawn).select("text", "lang")
            .mapInArrow(count, "lang long, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full((BUCKETS, len(languages)), smoothing)
    counts[rows["bucket"].to_numpy(), rows["lang"].to_numpy()] += rows["n"].to_numpy()
    log_probability = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    log_probability[:-1] = np.log(counts / counts.sum(axis=0))
    prior = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()), log_probability)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` for column ``text``; every
    row and all other columns are kept, except earlier columns of those names."""
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*columns).schema.add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            best = np.full(batch.num_rows, len(known.languages))
            score = np.zeros(batch.num_rows)
            if known.languages:
                for first, end, texts in text_slices(batch.column("text")):
                    best[first:end], score[first:end] = known.score(texts)
            letters = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            best[~letters], score[~letters] = len(known.languages), 0.0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)],
                names=[*columns, "lang_pred", "score"])

    return docs.select(*columns, has_letter(F.col("text")).alias("text_has_letter")).mapInArrow(
        predict, schema)
