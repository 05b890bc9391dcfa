"""Bootstrap intervals for macro F1 from one pass over the predictions.

A row's weight in a resample comes from a hash of the resample's number and the row's key: a
Poisson count of mean 1, as if rows had been drawn with replacement.  So no row is drawn
twice or moved, and the same table always gives the same intervals."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draw(resample: Column, key: Column) -> Column:
    """A number from 0 to 1 (exclusive) that a hash gives a row in a resample."""
    text = F.concat(resample.cast("string"), F.lit(":"), key.cast("string")).cast("binary")
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(2.0 ** 32)


def poisson_weight(u: Column) -> Column:
    weight, below = F.lit(0), 0.0
    for k in range(14):  # beyond, u would have to exceed 1 - 2^-32
        below += 1 / math.factorial(k)
        weight = weight + (u >= F.lit(below / math.e)).cast("int")
    return weight


def _macro_f1(predicted: str, labels) -> Column:
    """Mean F1 over ``labels`` from weighted cells; 0 where it is undefined."""
    def total(condition):
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    def f1(label):
        actual, guess = F.col("label") == label, F.col(predicted) == label
        both = total(actual) + total(guess)
        return F.when(both > 0, 2 * total(actual & guess) / both).otherwise(0.0)
    return reduce(lambda a, b: a + b, map(f1, labels)) / len(labels)


def f1_intervals(predictions: DataFrame, models: list[str], labels, baseline: str, resamples: int = 1_000,
                 key: str = "post_id", tail: int = 25) -> DataFrame:
    """For each column of ``models``, which holds its predictions: macro_f1 with the ``tail``-th
    least and greatest value over all resamples (low, high), and the same for its difference
    from the ``baseline`` model within each resample (diff, diff_low, diff_high)."""
    # Resample 0 weighs every row once.  Rows shrink to one per resample and combination of labels.
    number = F.explode(F.sequence(F.lit(0), F.lit(resamples))).alias("resample")
    # The draw is a column of its own, so that a row is hashed once, not at each of the weight's steps.
    weight = F.when(F.col("resample") == 0, 1).otherwise(poisson_weight(F.col("u")))
    cells = (predictions.select(key, "label", *models, number)
             .withColumn("u", draw(F.col("resample"), F.col(key))).groupBy("resample", "label", *models)
             .agg(F.sum(weight).alias("weight")))
    scores = cells.groupBy("resample").agg(*[_macro_f1(m, labels).alias(m) for m in models])
    each = scores.select("resample", F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(m).alias("f1"), (F.col(m) - F.col(baseline)).alias("diff"))
        for m in models])).alias("s")).select("resample", "s.*")

    def drawn(value):
        return F.sort_array(F.collect_list(F.when(F.col("resample") > 0, F.col(value))))

    def real(value):
        return F.max(F.when(F.col("resample") == 0, F.col(value)))
    found = each.groupBy("model").agg(real("f1").alias("macro_f1"), drawn("f1").alias("f1s"),
                                      real("diff").alias("diff"), drawn("diff").alias("diffs"))
    low, high = F.element_at("diffs", tail), F.element_at("diffs", -tail)
    return found.select(
        "model", "macro_f1", F.element_at("f1s", tail).alias("low"), F.element_at("f1s", -tail).alias("high"),
        "diff", low.alias("diff_low"), high.alias("diff_high"),
        ((F.round(low, 6) > 0) | (F.round(high, 6) < 0)).alias("is_different"))
