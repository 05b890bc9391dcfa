"""How opinion moves: subtotals to drill into, authors changing their minds, shifts for good,
and shares corrected for the model's known errors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from damdamin.operators import analysis as A
from damdamin.operators.change_points import change_points
from damdamin.operators.corpus import clean_lang
from damdamin.operators.labels import VALID_LABELS
from damdamin.operators.timing import with_previous
from damdamin.operators.topics import tag_topics
from damdamin.plans import sentiment as S
from damdamin.plans.corpus_jobs import keywords
from damdamin.plans.insight_jobs import scored_posts
from damdamin.plans.training import split

SIDES = ("platform", "lang", "month")


def sentiment_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and their sentiment for every combination of platform, language, topic and month,
    and every subtotal (null columns).  Posts of several topics count once where topic is null."""
    scored = scored_posts(spark, tables_dir, ["platform", "lang"], keep_tokens=True).select(
        "platform", clean_lang("lang", "unknown").alias("lang"), F.trunc("post_date", "month").alias("month"),
        "predicted", "tokens")
    return subtotals(tag_topics(scored, keywords(spark, tables_dir), also=A.ALL))


def subtotals(tagged: DataFrame) -> DataFrame:
    """The cube over rows of platform, lang, month, topic and predicted, in which topic ``ALL``
    stands for the post as a whole.  Rows are counted before they are added up in groups."""
    counts = tagged.groupBy("topic", *SIDES, "predicted").agg(F.count(F.lit(1)).alias("n"))
    sets = [("topic", *some) for some in chain.from_iterable(combinations(SIDES, k) for k in range(4))]
    total = F.sum("n")
    shares = [(F.sum(F.when(F.col("predicted") == label, F.col("n")).otherwise(0)) / total).alias(f"{short}_share")
              for short, label in zip(("neg", "neu", "pos"), VALID_LABELS)]
    cube = counts.groupingSets([[F.col(c) for c in s] for s in sets], "topic", *SIDES).agg(total.alias("n"), *shares)
    return cube.select("platform", "lang", F.when(F.col("topic") != A.ALL, F.col("topic")).alias("topic"), "month",
                       "n", "neg_share", "neu_share", "pos_share")


def previous_stance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post and topic beside what its author last felt about that topic."""
    scored = scored_posts(spark, tables_dir, ["author_handle"], keep_tokens=True).select(
        "post_id", "author_handle", F.coalesce("created_at", "ingested_at").alias("time"), "predicted", "tokens")
    found = with_previous(tag_topics(scored, keywords(spark, tables_dir)), ("author_handle", "topic"), "time",
                          "post_id", ("post_id", "predicted"))
    return found.select("post_id", "topic", "predicted", F.col("previous.post_id").alias("prev_post_id"),
                        F.col("previous.predicted").alias("prev_predicted"),
                        (F.col("predicted") != F.col("previous.predicted")).alias("changed"))


def opinion_periods(posts: DataFrame) -> DataFrame:
    """Periods of steady opinion per topic, from one row per post and topic: topic, post_date,
    predicted."""
    return change_points(posts.groupBy("topic", F.col("post_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == "negative").alias("n_negative")))


def true_shares(predicted: np.ndarray, rates: np.ndarray, max_rounds: int = 50_000) -> np.ndarray:
    """The shares of actual labels under which each row of ``predicted`` counts is most likely,
    given ``rates[actual, predicted]`` (expectation maximisation)."""
    seen = predicted / predicted.sum(axis=1, keepdims=True)
    shares = np.full(seen.shape, 1 / seen.shape[1])
    for _ in range(max_rounds):
        better = shares * ((seen / (shares @ rates)) @ rates.T)
        done = np.abs(better - shares).max(initial=0) < 1e-12
        shares = better
        if done:
            break
    return shares


def correct_shares(counts: DataFrame, rates: np.ndarray, by) -> DataFrame:
    """Adds up rows of ``by``, predicted and n, and gives for each group and label the predicted
    share and the one corrected for the errors in ``rates``."""
    by, labels = list(by), list(VALID_LABELS)
    wide = counts.groupBy(*by).agg(*[
        F.sum(F.when(F.col("predicted") == label, F.col("n")).otherwise(0)).alias(label) for label in labels])

    def correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            n = rows[labels].to_numpy(float)
            shares = true_shares(n, rates)
            for i, label in enumerate(labels):
                yield rows[by].assign(label=label, n_posts=n.sum(axis=1).astype(int),
                                      predicted_share=n[:, i] / n.sum(axis=1),
                                      corrected_share=np.where(shares[:, i] < 0.001, 0.0, shares[:, i]))

    fields = wide.select(*by).schema.add("label", "string").add("n_posts", "long").add(
        "predicted_share", "double").add("corrected_share", "double")
    return wide.mapInPandas(correct, fields)


def corrected_sentiment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment per topic and month as predicted, and as it probably is, given the errors that
    the model makes on labelled posts it was not trained on."""
    tested = S.sentiment_bundle(spark, tables_dir).model.predict(
        split(S.training_set(spark, tables_dir), "validation", "test"))
    cells = {(r["label"], r["predicted"]): r["count"] for r in tested.groupBy("label", "predicted").count().collect()}
    n = np.array([[cells.get((a, p), 0) + 1 for p in VALID_LABELS] for a in VALID_LABELS], float)
    scored = scored_posts(spark, tables_dir, keep_tokens=True).select(
        F.trunc("post_date", "month").alias("month"), "predicted", "tokens")
    counts = tag_topics(scored, keywords(spark, tables_dir)).groupBy("topic", "month", "predicted").agg(
        F.count(F.lit(1)).alias("n"))
    return correct_shares(counts, n / n.sum(axis=1, keepdims=True), ("topic", "month"))
