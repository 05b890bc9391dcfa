"""Chart data of daily sentiment per topic, kept up to date as posts arrive.

    <folder>/posts/   the current version of every post so far, with its label, day and topics
    <folder>/chart/   posts per day, topic and label, partitioned by day

A batch changes only the days that its new and edited posts enter or leave.  The chart is
written before the posts: if a run stops in between, the same batch still counts as new and
writes the same days again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from damdamin.operators.merge import merge_newest, rows_in_reach
from damdamin.operators.topics import topics_column
from damdamin.operators.versions import POST_COLUMNS, current_posts, post_date, version_order_key
from damdamin.plans.store import checkpointed, path_exists


def topic_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The stored chart: post_date, topic, predicted, n, share."""
    # Days that lost all their posts are stored as a row without a topic.
    return spark.read.parquet(f"{folder}/chart").where(F.col("n") > 0).select(
        "post_date", "topic", "predicted", "n", "share")


def refresh_topic_trend(spark: SparkSession, folder: str, batch: DataFrame, model, by_topic: dict
                        ) -> DataFrame:
    """Take in a batch of scraped posts and return the chart; repeating a batch changes nothing."""
    posts = f"{folder}/posts"
    scored = checkpointed(model.predict(current_posts(batch.select(*POST_COLUMNS)), keep_tokens=True)
                          .withColumn("topics", topics_column("tokens", by_topic))
                          .withColumn("post_date", post_date())
                          .select(*POST_COLUMNS, "predicted", "post_date", "topics"))
    if path_exists(spark, posts):
        stored = spark.read.parquet(posts)
        before = rows_in_reach(spark, posts, scored, "post_id").join(
            scored.select("post_id"), "post_id", "left_semi").select(
            "post_id", version_order_key().alias("kept"), F.col("post_date").alias("left_date"))
        fresh = checkpointed(scored.join(before, "post_id", "left")
                             .where(F.col("kept").isNull() | (version_order_key() < F.col("kept")))
                             .drop("kept"))
    else:  # every post is new
        stored, fresh = scored.limit(0), scored.withColumn("left_date", F.lit(None).cast("date"))
    if fresh.isEmpty():
        return topic_trend(spark, folder)
    days = fresh.select(F.explode(F.array("post_date", "left_date")).alias("post_date")) \
        .where(F.col("post_date").isNotNull()).distinct()
    arrived = fresh.drop("left_date")
    columns = ("post_id", "post_date", "predicted", "topics")
    others = (stored.select(*columns).join(F.broadcast(days), "post_date", "left_semi")
              .join(fresh.select("post_id"), "post_id", "left_anti"))
    counts = (others.select(*columns).unionByName(arrived.select(*columns))
              .select("post_date", "predicted", F.explode("topics").alias("topic"))
              .groupBy("post_date", "topic", "predicted").agg(F.count(F.lit(1)).alias("n")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("post_date", "topic"))
    chart = days.join(counts.withColumn("share", share), "post_date", "left").fillna(0, ["n"])
    (chart.hint("rebalance", "post_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("post_date").parquet(f"{folder}/chart"))
    merge_newest(spark, posts, arrived, "post_id", version_order_key)
    return topic_trend(spark, folder)
