"""Scraped posts arrive re-scraped and edited: these operators reduce them to
one current row per post and report on the raw stream's quality.

The current version of a post is its row with the greatest ``ingested_at``;
ties go to the greatest ``edited_at`` and then to the smallest values of
``TIE_COLUMNS``, in their order, null being lowest everywhere.  It is computed with one ``groupBy(post_id)`` and
the least sort key, so a post scraped millions of times is reduced on
the map side (partial aggregation) before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from damdamin.functions.time import utc_date
from damdamin.operators.merge import newest_per_key

POST_COLUMNS = ("post_id", "channel_id", "parent_id", "author_handle", "platform", "lang",
                "text", "created_at", "edited_at", "ingested_at", "likes", "shares")


TIE_COLUMNS = ("text", "channel_id", "parent_id", "author_handle", "platform", "lang",
               "created_at", "likes", "shares")


def version_order_key(columns=POST_COLUMNS, of: str = "") -> Column:
    """A struct whose minimum is the newest version (see module docstring), for rows
    with the given columns; ``of`` is put before their names."""
    ingested, edited = F.col(of + "ingested_at"), F.col(of + "edited_at")
    return F.struct(
        (-F.unix_micros(ingested)).alias("ingest_desc"),
        edited.isNull().alias("unedited"),
        (-F.unix_micros(edited)).alias("edit_desc"),
        *[F.col(of + c).alias(c) for c in TIE_COLUMNS if c in columns],
    )


def current_posts(posts: DataFrame, columns=None) -> DataFrame:
    """One row per post_id: the current version, with the requested columns
    (all post columns by default).  Ask only for the columns you need: they
    are what the aggregation carries through the shuffle."""
    return newest_per_key(posts, "post_id", version_order_key(), columns)


def latest_post_versions(posts: DataFrame) -> DataFrame:
    """Current row of each post plus ``n_versions`` (distinct text/edited_at
    pairs, null counting as a value) and ``first_seen`` (first ingest time).

    Two aggregations: the first collapses exact copies per version (partial
    aggregation keeps a hot post cheap), the second reduces versions per post.
    """
    cols = [c for c in POST_COLUMNS if c != "post_id"]
    per_version = (posts.groupBy("post_id", "text", "edited_at")
                   .agg(F.min_by(F.struct(*[F.col(c) for c in cols]),
                                 version_order_key()).alias("v"),
                        F.min("ingested_at").alias("first_seen")))
    per_post = (per_version.groupBy("post_id")
                .agg(F.min_by("v", version_order_key(of="v."))
                     .alias("v"),
                     F.count(F.lit(1)).alias("n_versions"),
                     F.min("first_seen").alias("first_seen")))
    return per_post.select("post_id", *[F.col("v." + c).alias(c) for c in cols],
                           "n_versions", "first_seen")


def post_date(created="created_at", ingested="ingested_at", guard_skew=False) -> Column:
    """UTC posting day: created_at, or ingested_at when created_at is null
    (or, with ``guard_skew``, later than ingested_at)."""
    c, i = F.col(created), F.col(ingested)
    when = F.coalesce(c, i)
    if guard_skew:
        when = F.when(c.isNull() | (c > i), i).otherwise(c)
    return utc_date(when)


def exact_duplicate_posts(posts: DataFrame) -> DataFrame:
    """Post ids whose rows repeat another row in every column (nulls equal)."""
    per_row = posts.groupBy(*posts.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (per_row.groupBy("post_id")
            .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))
            .filter(F.col("n_extra") > 0))


def late_arrivals(posts: DataFrame, late_seconds: int = 86400) -> DataFrame:
    """Per UTC ingest day: rows, rows without posting time, late rows (delay
    over ``late_seconds``), clock-skewed rows (negative delay), largest delay
    in whole seconds.  Delays are compared exactly, in microseconds."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    return (posts.select(utc_date("ingested_at").alias("day"), delay_us.alias("delay_us"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("delay_us").isNull()).alias("n_no_time"),
                 F.count_if(F.col("delay_us") > late_seconds * 1_000_000).alias("n_late"),
                 F.count_if(F.col("delay_us") < 0).alias("n_skewed"),
                 F.max("delay_us").alias("max_delay_us"))
            .withColumn("max_delay_s", F.expr("max_delay_us div 1000000"))
            .drop("max_delay_us"))
