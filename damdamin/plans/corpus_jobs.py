"""Jobs over the raw post tables: versions, text preparation, data quality,
topics, threads and approximate statistics.  Each takes the session and the
folder holding the input tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from damdamin.functions import text as T
from damdamin.functions.time import utc_date
from damdamin.operators import corpus as C
from damdamin.operators import topics as TP
from damdamin.operators import versions as V
from damdamin.operators.threads import thread_roots as resolve_threads
from damdamin.plans.sentiment import current, posts
from damdamin.sources.tables import read_table


def keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_keywords")


def post_topics(spark: SparkSession, tables_dir: str, columns=()) -> DataFrame:
    """(post_id, topic, *columns) for every current post."""
    docs = current(spark, tables_dir, ["text", *columns]).withColumn("tokens", T.tokenize("text"))
    return TP.tag_topics(docs, keywords(spark, tables_dir)).select("post_id", "topic", *columns)


def latest_post_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.latest_post_versions(posts(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current(spark, tables_dir, ["text"]).select("post_id", T.normalize("text").alias("norm_text"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (current(spark, tables_dir, ["text"])
            .select("post_id", T.tokenize("text").alias("tokens"))
            .withColumn("n_tokens", F.size("tokens").cast("int")))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current(spark, tables_dir, ["text"]).select(
        "post_id", T.remove_stopwords(T.tokenize("text")).alias("tokens"))


def ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current(spark, tables_dir, ["text"]).select(
        "post_id", T.ngrams(T.remove_stopwords(T.tokenize("text")), 2).alias("terms"))


def filter_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = current(spark, tables_dir, ["lang", "text"])
    return C.filter_corpus(docs, min_chars=10, langs=("tl", "taglish")).select("post_id", "lang", "text")


def lang_mix_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.lang_mix(current(spark, tables_dir, ["platform", "lang"]), "platform").select(
        "platform", "lang", "n", "share")


def exact_duplicate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.exact_duplicate_posts(posts(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.late_arrivals(posts(spark, tables_dir).select("created_at", "ingested_at"))


def hashtag_daily_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = current(spark, tables_dir, ["text", "created_at", "ingested_at"])
    docs = docs.withColumn("day", V.post_date("created_at", "ingested_at"))
    return C.hashtag_daily_top(docs, "day", "text", 5).select("day", "hashtag", "n_posts", "rank")


def copypasta_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = current(spark, tables_dir, ["text", "author_handle", "channel_id", "created_at"])
    return C.copypasta_campaigns(docs, 5).select(
        "content", "n_posts", "n_authors", "n_channels", "first_post_id")


def tag_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_topics(spark, tables_dir)


def topic_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_cooccurrence(post_topics(spark, tables_dir))


def thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_threads(posts(spark, tables_dir))


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = post_topics(spark, tables_dir, ("author_handle", "created_at", "ingested_at"))
    month = F.trunc(utc_date(F.coalesce("created_at", "ingested_at")), "month")
    return (C.approx_distinct(tagged.withColumn("month", month), ["topic", "month"], "author_handle")
            .withColumnRenamed("approx_distinct", "approx_authors"))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = current(spark, tables_dir, ["platform", "text"]).where(F.col("text").isNotNull())
    return C.approx_quantiles(docs.withColumn("length", T.code_points("text")), "platform", "length")


def approx_heavy_hitter_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = posts(spark, tables_dir).select(T.tokenize("text").alias("tokens"))
    return C.heavy_hitter_terms(docs, "tokens", 0.001)
