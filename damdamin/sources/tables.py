"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (never inference) keeps column types stable
across files and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "posts": (
        "post_id bigint, channel_id bigint, parent_id bigint, author_handle string, "
        "platform string, lang string, text string, created_at timestamp, "
        "edited_at timestamp, ingested_at timestamp, likes int, shares int"),
    "annotations": (
        "annotation_id bigint, post_id bigint, annotator_id bigint, label string, "
        "confidence int, labelled_at timestamp, batch string"),
    "reviews": (
        "review_id bigint, business_id bigint, reviewer_handle string, rating int, "
        "title string, body string, lang string, source string, created_at timestamp, "
        "helpful_votes int"),
    "businesses": (
        "business_id bigint, name string, category string, province string, "
        "size_class string, registered_on date, owner_handle string"),
    "channels": (
        "channel_id bigint, platform string, handle string, display_name string, kind string, "
        "followers bigint, verified boolean, created_at timestamp"),
    "topic_keywords": (
        "keyword_id bigint, topic string, keyword string, added_on date"),
}

BYTES_PER_TASK = 500_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table from ``<tables_dir>/<name>.parquet`` with its declared
    schema.

    A table of several megabytes in few splits (one large row group) is spread over more
    tasks, so that text work before the first shuffle does not run in one.  Small tables,
    and tables that already have about as many splits as cores, are left as read."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(tables_dir, name))
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    tasks = min(spark.sparkContext.defaultParallelism, size // BYTES_PER_TASK)
    if tasks >= 4 * df.rdd.getNumPartitions():
        df = df.repartition(tasks)
    return df
