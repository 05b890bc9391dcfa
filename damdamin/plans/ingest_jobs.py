"""Jobs that load the raw post table into the clean, day-partitioned posts
table and merge later scrapes into stored tables of current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from damdamin.operators.merge import merge_newest
from damdamin.operators.versions import POST_COLUMNS, version_order_key
from damdamin.plans.store import lasting_path, path_key
from damdamin.sources import ingest as I
from damdamin.sources.tables import table_path


def ingest_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the posts table, quarantine bad rows (with a reason) and write
    the clean table partitioned by post_date under ``out_dir``."""
    out = out_dir or lasting_path(spark, "ingest", "posts", path_key(tables_dir))
    clean = I.ingest_posts(spark, table_path(tables_dir, "posts"), f"{out}/clean",
                           f"{out}/quarantine")
    return clean.select(*POST_COLUMNS, "post_date")


def upsert_current_posts(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Merge scraped post rows into a stored table of current posts (one row
    per post_id, the newest version wins); returns the merged table."""
    merged = merge_newest(spark, table_dir, batch.select(*POST_COLUMNS), "post_id",
                          version_order_key)
    return merged.select(*POST_COLUMNS)


PREDICTION_COLUMNS = ("post_id", "ingested_at", "edited_at", "text", "predicted", "score")


def upsert_post_predictions(spark: SparkSession, table_dir: str, batch: DataFrame, model
                            ) -> DataFrame:
    """Merge the posts in ``batch`` into a predictions table keyed by post_id; a stored prediction
    is replaced only by one of a newer version.  Returns post_id, ingested_at, predicted,
    score.  Rows are scored once merged, and only those without a prediction, so neither
    superseded versions nor repeated batches are scored."""
    def order_key():  # of equal versions, the scored one is kept
        return version_order_key(PREDICTION_COLUMNS).withField("unscored", F.col("predicted").isNull())

    def score_new(merged: DataFrame) -> DataFrame:
        kept = merged.withColumnsRenamed({c: f"kept_{c}" for c in ("text", "predicted", "score")})
        scored = model.predict(kept.withColumn("text", F.when(F.col("kept_predicted").isNull(), F.col("kept_text"))))
        return (scored.withColumn("text", F.col("kept_text"))
                .withColumns({c: F.coalesce(f"kept_{c}", c) for c in ("predicted", "score")})
                .select(*merged.columns))

    unscored = batch.select("post_id", "ingested_at", "edited_at", "text",
                            F.lit(None).cast("string").alias("predicted"),
                            F.lit(None).cast("double").alias("score"))
    merged = merge_newest(spark, table_dir, unscored, "post_id", order_key, finish=score_new)
    return merged.select("post_id", "ingested_at", "predicted", "score")
