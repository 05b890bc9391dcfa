"""Model bundles: one directory per trained model holding everything needed
to reuse, audit and reproduce it.

Layout::

    <path>/model/             MLlib PipelineModel (text rules, features, classifier)
    <path>/encoder/           label, label_id
    <path>/vocabulary/        term, term_id, doc_freq, idf
    <path>/training_data/     the rows the model was trained on
    <path>/confusion_matrix/  actual, predicted, n, row_share on the test split
    <path>/manifest/          settings, labels and part row counts; written last

All parts are written with Spark's writers, so any cluster file system works.
The manifest is written last: a bundle whose writing was interrupted has no
manifest and refuses to load.  Saving onto an existing path fails.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from damdamin.operators.encoding import LabelEncoder
from damdamin.operators.models import SentimentModel
from damdamin.plans.store import path_exists

TABLE_PARTS = ("encoder", "vocabulary", "training_data", "confusion_matrix")


@dataclass
class Bundle:
    path: str
    model: SentimentModel
    encoder: DataFrame
    vocabulary: DataFrame
    training_data: DataFrame
    confusion_matrix: DataFrame
    manifest: dict


def save_bundle(model: SentimentModel, training_data: DataFrame, confusion: DataFrame,
                path: str) -> DataFrame:
    """Write a bundle and return (artifact, n_rows) for its table parts."""
    spark = training_data.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"bundle path already exists: {path}")
    if model.vocabulary is None:
        raise ValueError("model has no vocabulary table to store")
    model.pipeline.write().save(f"{path}/model")
    tables = {
        "encoder": model.encoder.to_df(spark),
        "vocabulary": model.vocabulary.table,
        "training_data": training_data,
        "confusion_matrix": confusion,
    }
    counts = {}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
        counts[name] = spark.read.parquet(f"{path}/{name}").count()
    manifest = {
        "family": model.family,
        "labels": list(model.labels),
        "settings": model.settings,
        "parts": counts,
        "stored_at": datetime.now(timezone.utc).isoformat(),
    }
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string") \
        .coalesce(1).write.mode("errorifexists").json(f"{path}/manifest")
    return spark.createDataFrame(list(counts.items()), "artifact string, n_rows bigint")


def read_manifest(spark: SparkSession, path: str) -> dict:
    if not path_exists(spark, f"{path}/manifest"):
        raise FileNotFoundError(f"not a complete bundle (no manifest): {path}")
    row = spark.read.schema("manifest string").json(f"{path}/manifest").first()
    if row is None:
        raise FileNotFoundError(f"empty manifest in bundle: {path}")
    return json.loads(row["manifest"])


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Restore a bundle; fails when the manifest is missing."""
    manifest = read_manifest(spark, path)
    encoder = LabelEncoder(tuple(manifest["labels"]))
    pipeline = PipelineModel.load(f"{path}/model")
    model = SentimentModel(manifest["family"], pipeline, encoder, None, manifest["settings"])
    parts = {name: spark.read.parquet(f"{path}/{name}") for name in TABLE_PARTS}
    return Bundle(path, model, parts["encoder"], parts["vocabulary"], parts["training_data"],
                  parts["confusion_matrix"], manifest)
