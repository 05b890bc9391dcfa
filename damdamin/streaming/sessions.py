"""Each author's bursts of activity, followed live from the stream of scraped posts.

Posts reach the stream in the order of ``ingested_at``, at most ``MAX_DELAY`` after they were
written; others are set aside with the reason.  So once a post of some time has been read, no
post written more than that delay earlier can still come, and sessions that ended before are
written out and forgotten.  State and progress lie in the checkpoint, so a stopped job goes on
where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DELAY = "48 hours"
#: Spark joins sessions that touch, but posts exactly six hours apart belong to two.
GAP = "5 hours 59 minutes 59.999999 seconds"


def set_aside_reason() -> Column:
    """Why a row takes no part in sessions; null if it does."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    return (F.when(F.col("author_handle").isNull(), "no author").when(F.col("created_at").isNull(), "no time")
            .when(delay < 0, "written after it was scraped").when(delay > 48 * 3600 * 1_000_000, "scraped too late"))


def set_aside(posts: DataFrame) -> DataFrame:
    return posts.withColumn("reason", set_aside_reason()).where(F.col("reason").isNotNull())


def author_sessions(posts: DataFrame) -> DataFrame:
    """Streaming sessions: an author's posts as long as each is less than six hours after the one
    before.  A session is written once, when no late post can change it any more."""
    window = F.session_window("created_at", GAP)
    return (posts.where(set_aside_reason().isNull()).withWatermark("created_at", MAX_DELAY)
            .groupBy(window.alias("window"), "author_handle")
            .agg(F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
                 F.collect_set("post_id").alias("posts"), F.collect_set("channel_id").alias("channels"))
            .select("author_handle", "session_start", "session_end", F.size("posts").cast("long").alias("n_posts"),
                    F.size("channels").cast("long").alias("n_channels")))
