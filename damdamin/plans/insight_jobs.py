"""Chart data and audits over predicted post sentiment.

Every job here scores the current posts in-row with the stored sentiment
bundle (the same model and the same values as the written predictions of
``score_posts_batch``) instead of joining that table back to the posts: a
per-row JVM map is far cheaper at scale than a sort-merge join of two
post-sized tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from damdamin.functions import text as T
from damdamin.functions.time import utc_date
from damdamin.operators import analysis as A
from damdamin.operators import labels as L
from damdamin.operators import topics as TP
from damdamin.operators.threads import thread_roots
from damdamin.operators.versions import post_date
from damdamin.plans import sentiment as S
from damdamin.plans.corpus_jobs import keywords
from damdamin.plans.store import workspace
from damdamin.sources.tables import read_table


def scored_posts(spark: SparkSession, tables_dir: str, columns=(), keep_tokens: bool = False
                 ) -> DataFrame:
    """Current posts with ``predicted``, ``score``, ``post_date`` and the
    requested columns (and the model's ``tokens`` on request)."""
    bundle = S.sentiment_bundle(spark, tables_dir)
    cols = list(dict.fromkeys(["text", "created_at", "ingested_at", *columns]))
    docs = S.current(spark, tables_dir, cols)
    out = bundle.model.predict(docs, keep_tokens=keep_tokens)
    return out.withColumn("post_date", post_date("created_at", "ingested_at"))


def _labels(spark: SparkSession, tables_dir: str):
    return S.sentiment_bundle(spark, tables_dir).model.labels


def _tagged(df: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds ``topic`` (one row per matched topic) from a ``tokens`` column."""
    return TP.tag_topics(df, keywords(spark, tables_dir))


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_posts(spark, tables_dir, keep_tokens=True).select("post_id", "predicted", "tokens")
    # Each post also counts once in the overall group 'ALL'.
    tagged = TP.tag_topics(scored, keywords(spark, tables_dir), also=A.ALL)
    return A.sentiment_distribution(tagged, ("topic",)).select("topic", "predicted", "n", "share")


def topic_sentiment_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each predicted sentiment per topic and platform, to
    see where political discussion is most negative.  Shares sum to 1 within
    each (topic, platform)."""
    scored = scored_posts(spark, tables_dir, ["platform"], keep_tokens=True).select(
        "post_id", "predicted", "tokens", "platform")
    tagged = _tagged(scored, spark, tables_dir)
    return A.sentiment_distribution(tagged, ("topic", "platform")).select(
        "topic", "platform", "predicted", "n", "share")


def sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_posts(spark, tables_dir).select("post_date", "predicted")
    return A.sentiment_trend(scored, "post_date", days=7).select(
        "day", "predicted", "n", "share", "trailing_n")


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_posts(spark, tables_dir, keep_tokens=True)
    docs = scored.select("predicted", T.remove_stopwords("tokens").alias("tokens"))
    return A.top_terms(docs, "tokens", ("predicted",), 20).select("predicted", "term", "n", "rank")


def length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_posts(spark, tables_dir, keep_tokens=True)
    docs = scored.select("predicted", F.size("tokens").alias("n_tokens"))
    return A.length_histogram(docs, "n_tokens", "predicted", 10)


def _kind(col="kind"):
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("unknown"))


def channel_kind_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_posts(spark, tables_dir, ["channel_id"])
    per_channel = scored.groupBy("channel_id", "predicted").agg(F.count(F.lit(1)).alias("c"))
    channels = read_table(spark, tables_dir, "channels").select("channel_id", "kind")
    with_kind = per_channel.join(channels, "channel_id", "left").withColumn("kind", _kind())
    counts = with_kind.groupBy("kind", "predicted").agg(F.sum("c").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("kind")))


def channel_sentiment_ranking(spark: SparkSession, tables_dir: str, min_posts: int = 50,
                              k: int = 20) -> DataFrame:
    scored = scored_posts(spark, tables_dir, ["channel_id"])
    per = (scored.groupBy("channel_id")
           .agg(F.count(F.lit(1)).alias("n_posts"),
                F.avg((F.col("predicted") == "negative").cast("double")).alias("neg_share"))
           .where(F.col("n_posts") >= min_posts))
    top = per.orderBy(F.col("neg_share").desc(), F.col("n_posts").desc(), "channel_id").limit(k)
    channels = read_table(spark, tables_dir, "channels").select("channel_id", "handle")
    ranked = top.join(F.broadcast(channels.join(top.select("channel_id"), "channel_id", "left_semi")),
                      "channel_id", "left")
    order = Window.orderBy(F.col("neg_share").desc(), F.col("n_posts").desc(), "channel_id")
    return ranked.withColumn("rank", F.row_number().over(order)).select(
        "channel_id", "handle", "n_posts", "neg_share", "rank")


def engagement_weighted_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_posts(spark, tables_dir, ["likes", "shares"], keep_tokens=True)
    weight = 1 + F.coalesce("likes", F.lit(0)) + F.coalesce("shares", F.lit(0))
    tagged = _tagged(scored.select("post_id", "predicted", "tokens", weight.cast("long").alias("w")),
                     spark, tables_dir)
    per = tagged.groupBy("topic", "predicted").agg(F.count(F.lit(1)).alias("n_posts"),
                                                   F.sum("w").alias("weight_sum"))
    return per.withColumn("weighted_share",
                          F.col("weight_sum") / F.sum("weight_sum").over(Window.partitionBy("topic")))


def weekly_sentiment_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_posts(spark, tables_dir, keep_tokens=True)
    tagged = _tagged(scored.select("post_id", "predicted", "post_date", "tokens"), spark, tables_dir)
    weekly = (tagged.withColumn("week", A.week_start("post_date"))
              .groupBy("topic", "week")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.avg((F.col("predicted") == "negative").cast("double")).alias("neg_share")))
    w = Window.partitionBy("topic").orderBy("week")
    prev_week, prev_share = F.lag("week").over(w), F.lag("neg_share").over(w)
    prev = F.when(F.date_add(prev_week, 7) == F.col("week"), prev_share)
    return (weekly.withColumn("prev_neg_share", prev)
            .withColumn("change", F.col("neg_share") - F.col("prev_neg_share"))
            .select("topic", "week", "n", "neg_share", "prev_neg_share", "change"))


def topic_sentiment_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Sentiment by topic, with side tables written next to it: the daily
    trend per topic and label, the top 20 terms per label and the token
    length histogram per label."""
    out = out_dir or workspace(spark, "reports", "topic_sentiment", uuid.uuid4().hex)
    scored = (scored_posts(spark, tables_dir, keep_tokens=True)
              .select("post_id", "predicted", "post_date", "tokens").persist())
    try:
        tagged = _tagged(scored.select("post_id", "predicted", "post_date", "tokens"), spark, tables_dir)
        main = A.sentiment_distribution(tagged, ("topic",)).select("topic", "predicted", "n", "share")
        main.write.mode("errorifexists").parquet(f"{out}/by_topic")
        A.sentiment_trend(tagged, "post_date", by=("topic",)).write.mode("errorifexists") \
            .parquet(f"{out}/daily_trend")
        terms = scored.select("predicted", T.remove_stopwords("tokens").alias("tokens"))
        A.top_terms(terms, "tokens", ("predicted",), 20).write.mode("errorifexists") \
            .parquet(f"{out}/top_terms")
        A.length_histogram(scored.select("predicted", F.size("tokens").alias("n_tokens"))) \
            .write.mode("errorifexists").parquet(f"{out}/length_histogram")
    finally:
        scored.unpersist()
    return spark.read.parquet(f"{out}/by_topic")


def distinctive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_posts(spark, tables_dir, keep_tokens=True)
    docs = scored.select("predicted", T.remove_stopwords("tokens").alias("tokens"))
    return A.log_odds_terms(docs, "tokens", "predicted", "negative", "positive", 20, 25).select(
        "term", "c_neg", "c_pos", "log_odds", "side")


def opinion_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split a topic's monthly change in negativity into authors who changed their minds and
    a change of who is posting.

    Each author counts once per topic and month, with the share of their posts predicted
    negative.  Posts are reduced to those shares before any window, so neither a busy author
    nor a large topic meets in one task as posts."""
    scored = scored_posts(spark, tables_dir, ["author_handle"], keep_tokens=True) \
        .where(F.col("author_handle").isNotNull())
    tagged = _tagged(scored.select("post_id", "author_handle", "predicted", "tokens",
                                   F.trunc("post_date", "month").alias("month")), spark, tables_dir)
    authors = tagged.groupBy("topic", "month", "author_handle").agg(
        F.avg((F.col("predicted") == "negative").cast("double")).alias("neg"))

    def month_before(column, *by):
        w = Window.partitionBy(*by).orderBy("month")
        return F.when(F.lag("month").over(w) == F.add_months("month", -1), F.lag(column).over(w))

    shift = F.col("neg") - month_before("neg", "topic", "author_handle")
    months = (authors.withColumn("shift", shift).groupBy("topic", "month")
              .agg(F.count(F.lit(1)).alias("n_authors"), F.count("shift").alias("n_returning"),
                   F.avg("neg").alias("neg_mean"), F.avg("shift").alias("change_returning")))
    return (months.withColumn("change", F.col("neg_mean") - month_before("neg_mean", "topic"))
            .select("topic", "month", "n_authors", "n_returning", "neg_mean", "change",
                    "change_returning", (F.col("change") - F.col("change_returning")).alias("change_mix")))


def author_activity(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    scored = scored_posts(spark, tables_dir, ["author_handle", "channel_id"]) \
        .where(F.col("author_handle").isNotNull())
    per = scored.groupBy("author_handle").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("channel_id").alias("n_channels"),
        F.count_distinct("post_date").alias("n_days"),
        F.avg((F.col("predicted") == "negative").cast("double")).alias("neg_share"))
    top = per.orderBy(F.col("n_posts").desc(), "author_handle").limit(k)
    order = Window.orderBy(F.col("n_posts").desc(), "author_handle")
    return top.withColumn("rank", F.row_number().over(order))


def reply_vs_parent_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_posts(spark, tables_dir, ["parent_id"]).select("post_id", "parent_id", "predicted")
    counts = A.reply_counts(scored, _labels(spark, tables_dir))
    return counts.withColumn("row_share",
                             F.col("n") / F.sum("n").over(Window.partitionBy("parent_predicted")))


def thread_sentiment(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    roots = thread_roots(S.posts(spark, tables_dir)).where(F.col("depth") >= 0)
    scored = scored_posts(spark, tables_dir).select("post_id", "predicted")
    joined = roots.join(scored, "post_id", "left")
    per = joined.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.max("depth").alias("max_depth"),
        F.avg((F.col("predicted") == "negative").cast("double")).alias("neg_share"),
        F.avg((F.col("predicted") == "positive").cast("double")).alias("pos_share"))
    top = per.orderBy(F.col("n_posts").desc(), "root_id").limit(k)
    order = Window.orderBy(F.col("n_posts").desc(), "root_id")
    return top.withColumn("rank", F.row_number().over(order))


def model_monitoring_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle = S.sentiment_bundle(spark, tables_dir)
    labels = bundle.model.labels
    scored = scored_posts(spark, tables_dir, keep_tokens=True).persist()
    try:
        mix = A.label_shares_wide(scored, ["post_date"], labels).withColumnRenamed("n", "n_posts")
        vocab = bundle.vocabulary.select(F.col("term").alias("tok"), F.lit(1).alias("known"))
        toks = T.explode_items(scored, ["post_date"], "tokens", "tok")
        oov = (toks.join(F.broadcast(vocab), "tok", "left")
               .groupBy("post_date")
               .agg(F.count(F.lit(1)).alias("n_tok"), F.count("known").alias("n_known")))
        out = mix.join(oov, "post_date", "left").withColumn(
            "oov_share", F.when(F.coalesce("n_tok", F.lit(0)) > 0,
                                (F.col("n_tok") - F.col("n_known")) / F.col("n_tok")).otherwise(0.0))
        result = out.select("post_date", "n_posts", *[f"share_{l}" for l in labels], "oov_share")
        result = result.persist()
        result.count()
    finally:
        scored.unpersist()
    return result


def prediction_drift(spark: SparkSession, tables_dir: str, limit: float = 0.15) -> DataFrame:
    preds = S.post_predictions(spark, tables_dir)
    train = S.training_set(spark, tables_dir).where(F.col("split") == "train")
    train_mix = {r["label"]: r["share"] for r in
                 A.sentiment_distribution(train, (), "label").collect()}
    labels = sorted(set(train_mix) | set(_labels(spark, tables_dir)))
    weekly = A.label_shares_wide(preds.withColumn("week", A.week_start("post_date")), ["week"], labels)
    tvd = sum(F.abs(F.col("share_" + l) - F.lit(train_mix.get(l, 0.0))) for l in labels) * 0.5
    return weekly.select("week", F.col("n").alias("n_posts"), tvd.alias("tvd"),
                         (tvd > limit).alias("drifted"))


def annotation_queue(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Per topic, the unlabelled current posts the model is least sure of."""
    scored = scored_posts(spark, tables_dir, keep_tokens=True).where(F.size("tokens") > 0)
    any_annotation = S.annotations(spark, tables_dir).select("post_id")
    pool = scored.join(any_annotation, "post_id", "left_anti").select("post_id", "score", "tokens")
    tagged = _tagged(pool, spark, tables_dir)
    return A.top_k_per_group(tagged, ["topic"], [F.col("score"), F.col("post_id")], k,
                             spread_col="post_id").select("topic", "post_id", "score", "rank")


def stratified_label_sample(spark: SparkSession, tables_dir: str, per_stratum: int = 50,
                            seed: int = 7) -> DataFrame:
    """A reproducible sample of unlabelled posts per (topic, predicted): the
    posts with the smallest md5 of '<seed>:<post_id>'."""
    scored = scored_posts(spark, tables_dir, keep_tokens=True)
    # Tagged first: the search for labels then moves topics, not the words of every post.
    tagged = L.unlabelled_posts(_tagged(scored.select("post_id", "predicted", "tokens"), spark, tables_dir),
                                S.annotations(spark, tables_dir))
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("post_id").cast("string")))
    return A.top_k_per_group(tagged.withColumn("h", h), ["topic", "predicted"], [F.col("h")],
                             per_stratum, spread_col="post_id").select("topic", "predicted", "post_id")


def emerging_terms(spark: SparkSession, tables_dir: str, min_posts: int = 20, k: int = 10
                   ) -> DataFrame:
    docs = S.current(spark, tables_dir, ["text", "created_at", "ingested_at"])
    week = A.week_start(utc_date(F.coalesce("created_at", "ingested_at")))
    terms = T.explode_items(docs, [week.alias("week")],
                            F.array_distinct(T.remove_stopwords(T.tokenize("text"))), "term")
    counts = terms.groupBy("week", "term").agg(F.count(F.lit(1)).alias("n_posts")).persist()
    prev = counts.select(F.date_add("week", 7).alias("week"), "term", F.col("n_posts").alias("prev"))
    grown = (counts.where(F.col("n_posts") >= min_posts).join(prev, ["week", "term"], "left")
             .withColumn("growth", (F.col("n_posts") + 1) / (F.coalesce("prev", F.lit(0)) + 1)))
    return A.top_k_per_group(grown, ["week"], [F.col("growth").desc(), F.col("term")], k,
                             spread_col="term").select("week", "term", "n_posts", "growth", "rank")
