"""Chart data over (predicted or true) sentiment labels: distributions,
trends, term frequencies and histograms.

Every operator aggregates first (partial aggregation on the map side) and
applies windows only to the aggregated, chart-sized result.  Top-k lists
filter on ``row_number`` per group, never collect groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from damdamin.functions.text import explode_items
from damdamin.plans.store import checkpointed

ALL = "ALL"


def _share(n_col: str, *by):
    return F.col(n_col) / F.sum(n_col).over(Window.partitionBy(*by))


def sentiment_distribution(df: DataFrame, by=("topic",), label_col: str = "predicted",
                           overall: bool = False, key: str = "post_id") -> DataFrame:
    """Count and share of each label per group; ``by=()`` gives the overall
    class balance.  With ``overall`` a group value 'ALL' is added that counts
    every distinct ``key`` once."""
    by = list(by)
    counts = df.groupBy(*by, label_col).agg(F.count(F.lit(1)).alias("n"))
    if overall and by:
        once = df.select(key, label_col).distinct()
        totals = once.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
        counts = counts.unionByName(totals.select(*[F.lit(ALL).alias(c) for c in by],
                                                  label_col, "n"))
    return counts.withColumn("share", _share("n", *by))


def sentiment_trend(df: DataFrame, day_col: str = "post_date", label_col: str = "predicted",
                    days: int = 7, by=()) -> DataFrame:
    """Per (day, label): count, share of that day's posts and a trailing
    count over the last ``days`` calendar days (a range frame on the day
    number, so missing days count as zero)."""
    by = list(by)
    daily = (df.groupBy(*by, F.col(day_col).alias("day"), label_col)
             .agg(F.count(F.lit(1)).alias("n")))
    trailing = (Window.partitionBy(*by, label_col).orderBy(F.unix_date("day"))
                .rangeBetween(-(days - 1), 0))
    return (daily.withColumn("share", _share("n", *by, "day"))
            .withColumn("trailing_n", F.sum("n").over(trailing)))


def reply_counts(scored: DataFrame, labels) -> DataFrame:
    """How many replies with each label answer posts with each label: parent_predicted,
    reply_predicted, n, from one row (post_id, parent_id, predicted) per post.

    Each post counts once under its own id and once under its parent's, so ``scored`` is worked
    out once, not once for posts and again for parents, and the replies to one post are added up
    before they are shuffled."""
    number = F.array_position(F.array(*map(F.lit, labels)), F.col("predicted")).alias("label")
    none = F.lit(None).cast("long")
    marks = explode_items(scored.select("post_id", "parent_id", number), [], F.array(
        F.struct(F.col("post_id").alias("id"), F.col("label").alias("own"), none.alias("reply")),
        F.struct(F.col("parent_id").alias("id"), none.alias("own"), F.col("label").alias("reply"))), "mark")
    posts = (marks.select("mark.*").where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.max("own").alias("own"),
                  *[F.count_if(F.col("reply") == i).alias(f"n_{i}") for i in range(1, len(labels) + 1)])
             .where(F.col("own").isNotNull()))
    sums = posts.groupBy("own").agg(*[F.sum(f"n_{i}").alias(f"n_{i}") for i in range(1, len(labels) + 1)])
    cells = F.array(*[F.struct(F.lit(l).alias("reply_predicted"), F.col(f"n_{i}").alias("n"))
                      for i, l in enumerate(labels, 1)])
    own = F.element_at(F.array(*map(F.lit, labels)), F.col("own").cast("int"))
    return sums.select(own.alias("parent_predicted"), F.explode(cells).alias("cell")).select(
        "parent_predicted", "cell.*").where(F.col("n") > 0)


def top_k_per_group(df: DataFrame, by, order, k: int, spread_col: str | None = None,
                    buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (a list of sort columns), with
    a ``rank`` column.  With ``spread_col`` the ranking runs in two stages:
    first per (group, hash bucket of that column), then per group over the
    at most ``buckets * k`` survivors, so one huge group is never sorted in a
    single task.  Exact: the group's top k are among the buckets' top k."""
    by = list(by)
    if spread_col is not None:
        bucket = F.abs(F.xxhash64(F.col(spread_col))) % buckets
        first = Window.partitionBy(*by, bucket).orderBy(*order)
        df = (df.withColumn("_r", F.row_number().over(first))
              .where(F.col("_r") <= k).drop("_r"))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_terms(df: DataFrame, tokens_col: str = "tokens", by=("predicted",), k: int = 20
              ) -> DataFrame:
    """The ``k`` most frequent terms per group (repeats counted), ties by
    term: group columns, term, n, rank."""
    by = list(by)
    counts = (explode_items(df, by, tokens_col, "term")
              .groupBy(*by, "term").agg(F.count(F.lit(1)).alias("n")))
    return top_k_per_group(counts, by, [F.col("n").desc(), F.col("term")], k, spread_col="term")


def length_histogram(df: DataFrame, n_col: str = "n_tokens", label_col: str = "predicted",
                     width: int = 10) -> DataFrame:
    """Rows per label and length bin [bin_lo, bin_lo + width)."""
    bin_lo = (F.floor(F.coalesce(F.col(n_col), F.lit(0)) / width) * width).cast("int")
    return df.groupBy(label_col, bin_lo.alias("bin_lo")).agg(F.count(F.lit(1)).alias("n"))


def week_start(day_col) -> F.Column:
    """Monday of the ISO week of a date."""
    c = F.col(day_col) if isinstance(day_col, str) else day_col
    return F.date_trunc("week", c).cast("date")


def label_shares_wide(df: DataFrame, by, labels, label_col: str = "predicted",
                      prefix: str = "share_") -> DataFrame:
    """Per group: n and one share column per label, in one aggregation."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg((F.col(label_col) == l).cast("double")).alias(prefix + l) for l in labels])


def log_odds_terms(df: DataFrame, tokens_col: str, label_col: str, neg: str, pos: str,
                   min_count: int = 20, k: int = 25) -> DataFrame:
    """Terms most typical of ``neg`` versus ``pos`` by smoothed log-odds
    ratio, ``k`` from each end."""
    # Kept, as it is read for the totals and for each end: ``df`` may be costly to work out.
    counts = checkpointed(
        explode_items(df.where(F.col(label_col).isin(neg, pos)), [label_col], tokens_col, "term")
        .groupBy("term")
        .agg(F.count_if(F.col(label_col) == neg).alias("c_neg"),
             F.count_if(F.col(label_col) == pos).alias("c_pos")))
    totals = counts.agg(F.sum("c_neg"), F.sum("c_pos"), F.count(F.lit(1))).first()
    t_neg, t_pos, v = (F.lit(x or 0) for x in totals)
    scored = counts.select(
        "term", "c_neg", "c_pos",
        (F.log((F.col("c_neg") + 1) / (t_neg + v)) - F.log((F.col("c_pos") + 1) / (t_pos + v)))
        .alias("log_odds"))
    kept = scored.where(F.col("c_neg") + F.col("c_pos") >= min_count)
    hi = kept.orderBy(F.col("log_odds").desc(), "term").limit(k).withColumn("side", F.lit("negative"))
    lo = kept.orderBy(F.col("log_odds").asc(), "term").limit(k).withColumn("side", F.lit("positive"))
    return hi.unionByName(lo)
