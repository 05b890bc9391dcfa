"""The sentiment workflow over the social-post tables, as reusable steps.

    posts ──> current versions ─┐
    annotations ──> agreed labels ─┴─> training set (written) ──> naive Bayes bundle (written)
                                                                      │
    current versions ─────────────────────────────────────> predictions (written, by post_date)

Each written step is kept in the warehouse folder, keyed by its input files and
settings, so later jobs and sessions load the stored table or bundle instead of
recomputing it, and every downstream job reads a short
lineage.  ``score_posts`` and the analysis jobs never retrain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from damdamin.operators import dataset as D
from damdamin.operators import labels as L
from damdamin.operators.versions import current_posts, post_date
from damdamin.plans.bundle import Bundle, load_bundle
from damdamin.plans.store import input_key, lasting_path, stored_once
from damdamin.plans.training import train_and_store
from damdamin.sources.tables import read_table

TRAINING_INPUTS = ("posts", "annotations")


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "annotations")


def current(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Current version of every post, with the requested columns; worked out and written
    once per input, so that jobs do not sort all posts again."""
    folder = result_folder(spark, tables_dir, "current_posts", ("posts",))
    stored = spark.read.parquet(stored_once(spark, folder, "_SUCCESS", lambda path: current_posts(
        posts(spark, tables_dir)).write.parquet(path)))
    return stored.select("post_id", *[c for c in columns or stored.columns if c != "post_id"])


def build_training_set(current_docs: DataFrame, agreed: DataFrame,
                       percents=D.SPLIT_PERCENTS, seed: int = D.SPLIT_SEED,
                       k: int = D.N_FOLDS) -> DataFrame:
    """Labelled, content-deduplicated posts with their split and fold:
    post_id, text, content, label, split, fold."""
    labelled = D.attach_labels(current_docs.select("post_id", "text"), agreed)
    dedup = D.dedup_corpus(labelled)
    return D.split_dataset(dedup, percents, seed, k).select(
        "post_id", "text", "content", "label", "split", "fold")


def result_folder(spark: SparkSession, tables_dir: str, name: str, inputs, *settings) -> str:
    """Where a result made from the tables ``inputs`` is kept; each run that makes it writes a
    folder of its own in there."""
    return lasting_path(spark, name, input_key(spark, tables_dir, inputs, *settings))


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written training set of the post tables (built once per input)."""
    folder = result_folder(spark, tables_dir, "training_set", TRAINING_INPUTS)
    return spark.read.parquet(stored_once(spark, folder, "_SUCCESS", lambda path: build_training_set(
        current(spark, tables_dir, ["text"]), L.resolve_labels(annotations(spark, tables_dir)))
        .write.parquet(path)))


def sentiment_bundle(spark: SparkSession, tables_dir: str) -> Bundle:
    """The stored naive Bayes bundle of the post tables, trained on first use."""
    folder = result_folder(spark, tables_dir, "train_sentiment_model", TRAINING_INPUTS)
    return load_bundle(spark, stored_once(spark, folder, "manifest", lambda path: train_and_store(
        training_set(spark, tables_dir), path)))


def score_posts(bundle: Bundle, docs: DataFrame) -> DataFrame:
    """Predicted label and its probability for every current post, with its
    posting day.  Null, blank or symbol-only text is scored by the prior."""
    scored = bundle.model.predict(docs.select("post_id", "text", "created_at", "ingested_at"))
    return scored.select("post_id", "predicted", "score",
                         post_date("created_at", "ingested_at").alias("post_date"))


def post_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written predictions table (post_id, predicted, score, post_date),
    partitioned by post_date; scored once per input and bundle."""
    bundle = sentiment_bundle(spark, tables_dir)
    folder = result_folder(spark, tables_dir, "predictions", TRAINING_INPUTS, bundle.path)
    docs = current(spark, tables_dir, ["text", "created_at", "ingested_at"])
    # Rebalanced on the partition column: adaptive execution gathers each day's
    # rows into few files and splits days that are large.
    return spark.read.parquet(stored_once(spark, folder, "_SUCCESS", lambda path: score_posts(
        bundle, docs).hint("rebalance", "post_date").write.partitionBy("post_date").parquet(path)))
