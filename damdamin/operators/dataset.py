"""Training data: pairing text with labels, content deduplication, a
deterministic split and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from damdamin.functions import text as T

SPLIT_SEED = 42
SPLIT_PERCENTS = (70, 15, 15)
N_FOLDS = 5


def attach_labels(docs: DataFrame, labels: DataFrame, key: str = "post_id",
                  how: str = "inner") -> DataFrame:
    """Pair documents with labels on ``key``; ``how='left_anti'`` returns the
    unlabelled documents.  Neither side is broadcast: labels grow with the
    corpus.  The labels of each partition are hashed, so that the texts need not be sorted."""
    if how == "left_anti":
        return docs.join(labels.select(key), key, "left_anti")
    return docs.join(labels.select(key, "label").hint("shuffle_hash"), key, how)


def with_content(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``tokens`` and ``content`` (tokens joined by single spaces)."""
    return (df.withColumn("tokens", T.tokenize(text_col))
            .withColumn("content", T.content_key("tokens")))


def dedup_corpus(labelled: DataFrame, key: str = "post_id", text_col: str = "text") -> DataFrame:
    """One row per non-empty content: the lowest ``key`` when every copy has
    the same label; contents whose copies disagree are dropped.  Also carries
    the kept row's text and the number of copies.

    Empty contents are dropped after the grouping.  A filter before it would move below the join
    that made ``labelled`` and split the unlabelled texts into words as well.  Words are left out
    of the grouping, which sorts its rows: an array of them takes several times the text's memory."""
    c = with_content(labelled, text_col).drop("tokens")
    per = (c.groupBy("content")
           .agg(F.min(key).alias(key),
                F.min_by(text_col, key).alias(text_col),
                F.min("label").alias("label"),
                F.max("label").alias("max_label"),
                F.count(F.lit(1)).alias("n_copies"),
                F.max(F.col("content") != "").alias("has_words"))
           .filter((F.col("label") == F.col("max_label")) & F.col("has_words"))
           .drop("max_label", "has_words"))
    return per.select(key, text_col, "content", "label", "n_copies")


def split_hash(content, seed: int = SPLIT_SEED):
    """First 8 hex digits of md5('<seed>:' + content) as an integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), content))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def split_dataset(df: DataFrame, percents=SPLIT_PERCENTS, seed: int = SPLIT_SEED,
                  k: int = N_FOLDS, content_col: str = "content") -> DataFrame:
    """Adds ``split`` (train / validation / test) and ``fold`` from a hash of
    the content, so copies stay together and the result does not depend on
    partitioning, row order or reruns."""
    h = split_hash(F.col(content_col), seed)
    train_cut, val_cut = percents[0], percents[0] + percents[1]
    bucket = h % 100
    split = (F.when(bucket < train_cut, "train")
             .when(bucket < val_cut, "validation").otherwise("test"))
    return df.withColumn("split", split).withColumn("fold", ((h / 100).cast("long") % k).cast("int"))


def class_weights(train: DataFrame, label_col: str = "label") -> DataFrame:
    """Per label: n rows and weight N / (K * n), so every class carries equal
    total weight."""
    from pyspark.sql import Window
    per = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy()
    n_total = F.sum("n").over(every)
    k = F.count(F.lit(1)).over(every)
    return per.select(F.col(label_col).alias("label"), "n",
                      (n_total / (k * F.col("n"))).alias("weight"))


def with_class_weights(train: DataFrame, weights: DataFrame, label_col: str = "label") -> DataFrame:
    """Attach each row's class weight; the weight table has one row per label."""
    return train.join(F.broadcast(weights.select(F.col("label").alias(label_col), "weight")),
                      label_col)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two tables with the same columns hold a different number of times, with both
    numbers: n_before, n_after.  Nulls are equal."""
    n = F.count(F.lit(1)).alias("n")
    sides = before.groupBy(*before.columns).agg(n).select("*", F.lit(0).alias("side")).unionByName(
        after.groupBy(*before.columns).agg(n).select("*", F.lit(1).alias("side")))
    return sides.groupBy(*before.columns).agg(*[
        F.sum(F.when(F.col("side") == i, F.col("n")).otherwise(0)).alias(name)
        for i, name in enumerate(("n_before", "n_after"))]).where(F.col("n_before") != F.col("n_after"))
