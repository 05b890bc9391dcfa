"""How reliable annotators are, learned together with the true labels (expectation
maximisation over each annotator's error rates, after Dawid and Skene)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = "annotator int, actual int, given int, n double"


@dataclass
class Reliability:
    """``rates[annotator, actual, given]`` and the share of each actual label."""
    annotators: np.ndarray
    labels: list[str]
    rates: np.ndarray
    shares: np.ndarray

    def probabilities(self, votes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The annotator and label of every vote, the post it belongs to, and the posts'
        probabilities by label."""
        given = votes.column("labels")
        per_post = given.value_lengths().to_numpy()
        given = given.flatten().to_numpy()
        who = np.searchsorted(self.annotators, votes.column("annotators").flatten().to_numpy())
        post = np.repeat(np.arange(len(per_post)), per_post)
        with np.errstate(divide="ignore"):
            logs = np.log(self.shares) + np.add.reduceat(
                np.log(self.rates[who, :, given]), np.cumsum(per_post) - per_post, axis=0)
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        return who, given, post, odds / odds.sum(axis=1, keepdims=True)


def grouped_votes(votes: DataFrame, labels: list[str]) -> DataFrame:
    """One row per post with its votes: post_id, annotators, labels (their numbers)."""
    number = F.array_position(F.array(*map(F.lit, labels)), F.col("label")).cast("int") - 1
    vote = F.struct("annotator_id", number.alias("label"))
    return (votes.groupBy("post_id").agg(F.sort_array(F.collect_list(vote)).alias("v"))
            .select("post_id", F.col("v.annotator_id").alias("annotators"), F.col("v.label").alias("labels")))


def learn_reliability(grouped: DataFrame, annotators: np.ndarray, labels: list[str], rounds: int = 50,
                      pooled_votes: float = 10.0) -> Reliability:
    """Each round takes the posts' label probabilities from the one before, first their shares
    of votes, and adds up how often each annotator gave which label for which.  Rates lean
    towards those of all annotators together as if these had ``pooled_votes`` more.

    ``grouped`` is read once a round, so it should be stored.  Only sums by annotator and
    labels reach the driver; labelling teams are small."""
    spark, k = grouped.sparkSession, len(labels)
    model, shared = None, None
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def add_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums, posts = np.zeros((len(annotators), k, k)), np.zeros(k)
            for batch in batches:
                if not batch.num_rows:
                    continue
                if shared.value is None:
                    given = batch.column("labels")
                    per_post = given.value_lengths().to_numpy()
                    post, given = np.repeat(np.arange(len(per_post)), per_post), given.flatten().to_numpy()
                    who = np.searchsorted(annotators, batch.column("annotators").flatten().to_numpy())
                    p = np.zeros((len(per_post), k))
                    np.add.at(p, (post, given), 1 / per_post[post])
                else:
                    who, given, post, p = shared.value.probabilities(batch)
                for actual in range(k):
                    np.add.at(sums, (who, actual, given), p[post, actual])
                posts += p.sum(axis=0)
            a, actual, given = np.nonzero(sums)
            total = np.arange(k)  # in the name of annotator -1: posts by actual label
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([x, y]).astype(np.int32)) for x, y in
                 ((a, np.full(k, -1)), (actual, total), (given, total))]
                + [pa.array(np.concatenate([sums[a, actual, given], posts]))],
                names=["annotator", "actual", "given", "n"])

        rows = grouped.mapInArrow(add_up, SUMS).groupBy("annotator", "actual", "given").agg(
            F.sum("n").alias("n")).toPandas()
        n, posts = np.zeros((len(annotators), k, k)), np.zeros(k)
        own = rows[rows.annotator >= 0]
        n[own.annotator, own.actual, own.given] = own.n
        total = rows[rows.annotator < 0]
        posts[total.actual] = total.n
        pooled = n.sum(axis=0)
        usual = pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-300)
        rates = (n + pooled_votes * usual) / (n.sum(axis=2, keepdims=True) + pooled_votes)
        model = Reliability(annotators, labels, rates, posts / posts.sum())
        shared.unpersist()
    return model


def most_probable_labels(grouped: DataFrame, model: Reliability) -> DataFrame:
    """post_id, its most probable label (ties: the first) and that label's probability."""
    shared = grouped.sparkSession.sparkContext.broadcast(model)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.labels, dtype=object)
        for batch in batches:
            if batch.num_rows:
                p = shared.value.probabilities(batch)[3]
                top = np.round(p, 9).argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("post_id"), pa.array(names[top], pa.string()), pa.array(p[np.arange(len(p)), top])],
                    names=["post_id", "label", "probability"])

    return grouped.mapInArrow(best, "post_id long, label string, probability double")
