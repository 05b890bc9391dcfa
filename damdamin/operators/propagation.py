"""Spreads labels from labelled texts to similarly worded ones, also by way of unlabelled
texts in between.

Texts are linked through the words and pairs of words that they share.  In each round a word
takes the mean opinion of the texts that hold it, and a text that of its words, the
one-sided and rare words counting most.  Texts never meet in pairs, so a word in every text
costs one row per text.  Those rows are summed up where the text lies; a text is not moved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from damdamin.functions import text as T
from damdamin.plans.store import checkpointed

#: Up to so many words with their opinions go to every executor; more are joined by shuffling.
BROADCAST_WORDS = 1_000_000


def spread_labels(texts: DataFrame, seeds: DataFrame, labels, min_rounds: int = 3) -> DataFrame:
    """``key``, ``label`` and ``score`` for every row of ``texts`` (key, tokens), whose keys are
    distinct.  Texts in ``seeds`` (key, label) keep that label with score 1.  Rounds go on until
    no further text is reached; texts that no chain of shared words ties to a seed get null."""
    labels = list(labels)
    shares = {r["label"]: r["count"] for r in seeds.groupBy("label").count().collect()}
    if not shares:
        return texts.select("key", F.lit(None).cast("string").alias("label"), F.lit(None).cast("double").alias("score"))
    start = seeds.select("key", *[(F.col("label") == l).cast("double").alias(l) for l in labels])
    words_of = F.transform(F.array_distinct(T.ngrams("tokens", 2)), lambda w: F.xxhash64(w))
    held = texts.select("key", words_of.alias("words")).repartition("key").persist()
    # Each label counts as if it had the same number of seeds.
    boost = {l: 1.0 / n for l, n in shares.items()}
    opinions, reached, rounds = start, 0, 0
    try:
        while True:
            rounds += 1
            words = _word_opinions(held.join(opinions, "key", "left"), labels, boost).persist()
            known = F.broadcast(words) if words.count() <= BROADCAST_WORDS else words
            found = (T.explode_items(held, ["key"], "words", "word").join(known, "word").groupBy("key")
                     .agg(*[F.sum(F.col(l) * F.col("weight")).alias(l) for l in labels]))
            found = _normalised(found, labels).join(seeds.select("key"), "key", "left_anti")
            opinions = checkpointed(start.unionByName(found))
            words.unpersist()
            now = opinions.count()
            if rounds >= min_rounds and now == reached:
                break
            reached = now
    finally:
        held.unpersist()
    best = F.array_min(F.array(*[F.struct((-F.round(l, 9)).alias("order"), F.lit(l).alias("label")) for l in labels]))
    spread = opinions.select("key", best["label"].alias("label"), F.greatest(*labels).alias("score"))
    own = seeds.select("key", F.col("label").alias("own"))
    return texts.select("key").join(spread, "key", "left").join(own, "key", "left").select(
        "key", F.coalesce("own", "label").alias("label"), F.when(F.col("own").isNotNull(), 1.0)
        .otherwise(F.col("score")).alias("score"))


def _word_opinions(held: DataFrame, labels, boost: dict) -> DataFrame:
    """The opinion and weight of each word that more than one text holds, one of them with an opinion."""
    words = (T.explode_items(held, labels, "words", "word").groupBy("word")
             .agg(F.count(F.lit(1)).alias("n_texts"), F.count(labels[0]).alias("n_opinions"),
                  *[(F.sum(l) * boost.get(l, 0.0)).alias(l) for l in labels])
             .where((F.col("n_texts") > 1) & (F.col("n_opinions") > 0)))
    weight = 1 / F.log1p("n_texts") * (F.greatest(*labels) - 1.0 / len(labels) + 0.01)
    return _normalised(words, labels).select("word", *labels, weight.alias("weight"))


def _normalised(rows: DataFrame, labels) -> DataFrame:
    total = reduce(lambda a, b: a + b, map(F.col, labels))
    return rows.select(*[c for c in rows.columns if c not in labels], *[(F.col(l) / total).alias(l) for l in labels])
