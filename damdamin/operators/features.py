"""Term vocabulary and document-term features.

The vocabulary is fitted on training rows only.  Its size is capped
(``size``), which is what bounds everything that later goes to the driver or
is broadcast: the term list for MLlib's ``CountVectorizerModel`` and the idf
vector.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from damdamin.functions.text import explode_items
from damdamin.operators.encoding import NothingToLearn

DEFAULT_MIN_DF = 5
DEFAULT_SIZE = 262144


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary: its table and, for MLlib, the terms in id order
    and their idf values."""
    table: DataFrame
    terms: tuple
    idf: tuple
    n_docs: int

    @property
    def size(self) -> int:
        return len(self.terms)

    def at_least(self, min_df: int) -> Vocabulary:
        """The part of the vocabulary that a higher ``min_df`` gives: terms are in order of
        falling document frequency, so it is the beginning."""
        n = bisect_right(self.idf, _idf(self.n_docs, min_df))
        if not n:
            raise NothingToLearn(f"empty vocabulary: no term reaches min_df {min_df}")
        return Vocabulary(self.table.where(F.col("doc_freq") >= min_df), self.terms[:n],
                          self.idf[:n], self.n_docs)


def _idf(n_docs: int, doc_freq: int) -> float:
    return math.log((n_docs + 1) / (doc_freq + 1))


def document_frequencies(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Per term: number of documents containing it."""
    return (explode_items(docs, [], F.array_distinct(F.col(tokens_col)), "term")
            .groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")))


def fit_vocabulary(train: DataFrame, tokens_col: str = "tokens", min_df: int = DEFAULT_MIN_DF,
                   size: int | None = DEFAULT_SIZE) -> Vocabulary:
    """Terms in at least ``min_df`` training documents, ordered by document
    frequency (desc) then term (code point order), cut at ``size`` (None
    keeps all) and numbered from 0, with ``idf = ln((N + 1) / (doc_freq + 1))``.

    A small histogram of document frequencies gives the cut-off frequency
    first.  Where more terms tie there than fit, they are sorted in ranges and
    fetched range by range until ``size`` is reached, so no task holds them all."""
    docs = train.select(tokens_col)
    n_docs = docs.count()
    df = document_frequencies(docs, tokens_col).filter(F.col("doc_freq") >= min_df)
    df = df.persist()
    try:
        hist = df.groupBy("doc_freq").count().collect()
        above, cutoff = 0, min_df
        for freq, n in sorted(((r[0], r[1]) for r in hist), reverse=True):
            cutoff = freq
            above += n
            if size is not None and above >= size:
                break
        kept = (df.filter(F.col("doc_freq") >= cutoff)
                .orderBy(F.col("doc_freq").desc(), F.col("term").asc()))
        rows = kept.collect() if size is None or above <= size else list(islice(kept.toLocalIterator(), size))
    finally:
        df.unpersist()
    if not rows:
        raise NothingToLearn("empty vocabulary: no term reaches min_df "
                             f"{min_df} in {n_docs} training documents")
    terms = tuple(r["term"] for r in rows)
    idf = tuple(_idf(n_docs, r["doc_freq"]) for r in rows)
    spark = train.sparkSession
    table = spark.createDataFrame(
        [(t, i, int(r["doc_freq"]), w) for i, (t, r, w) in enumerate(zip(terms, rows, idf))],
        "term string, term_id int, doc_freq bigint, idf double")
    return Vocabulary(table, terms, idf, n_docs)


def _vocab_side(vocab: Vocabulary) -> DataFrame:
    t = vocab.table
    return t


def term_counts(docs: DataFrame, vocab: Vocabulary, key: str = "post_id",
                tokens_col: str = "tokens") -> DataFrame:
    """Long table (key, term_id, tf) of in-vocabulary term occurrences."""
    exploded = explode_items(docs, [key], tokens_col, "term")
    return (exploded.join(_vocab_side(vocab).select("term", "term_id"), "term")
            .groupBy(key, "term_id").agg(F.count(F.lit(1)).alias("tf")))


def tfidf_weights(counts: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Adds ``weight = tf * idf`` to a term-count table (no normalisation)."""
    return (counts.join(_vocab_side(vocab).select("term_id", "idf"), "term_id")
            .withColumn("weight", F.col("tf") * F.col("idf")).drop("idf"))


def count_vectorizer(vocab: Vocabulary, input_col: str = "tokens", output_col: str = "features",
                     binary: bool = False):
    """MLlib ``CountVectorizerModel`` over the fitted vocabulary (term ids as
    vector indices)."""
    from pyspark.ml.feature import CountVectorizerModel
    return CountVectorizerModel.from_vocabulary(list(vocab.terms), inputCol=input_col,
                                                outputCol=output_col, binary=binary)


def idf_scaler(vocab: Vocabulary, input_col: str = "features", output_col: str = "tfidf"):
    """MLlib ``ElementwiseProduct`` that turns counts into tf-idf weights."""
    from pyspark.ml.feature import ElementwiseProduct
    from pyspark.ml.linalg import Vectors
    return ElementwiseProduct(scalingVec=Vectors.dense(list(vocab.idf)),
                              inputCol=input_col, outputCol=output_col)

