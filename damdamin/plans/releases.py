"""Successive versions of the sentiment model, of which one serves.

    <folder>/models/<version>/   the version's bundle
    <folder>/releases/           one row per version: its scores and whether it was promoted

The serving version is the one promoted last.  It is read from the stored rows, so every
later session finds the same one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from damdamin.operators import evaluation as E
from damdamin.operators.encoding import NothingToLearn
from damdamin.operators.labels import VALID_LABELS
from damdamin.plans.bundle import Bundle, load_bundle
from damdamin.plans.store import checkpointed, path_exists, stored_once
from damdamin.plans.training import split, train_and_store

SCHEMA = ("version int, n_train bigint, val_macro_f1 double, test_macro_f1 double, "
          "promoted boolean")


def releases(spark: SparkSession, folder: str) -> DataFrame:
    """Every version released so far."""
    if not path_exists(spark, f"{folder}/releases"):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(f"{folder}/releases")


def model_of(spark: SparkSession, folder: str, version: int, build=None) -> Bundle:
    """The bundle of a version; ``build(path)`` makes it if there is none yet."""
    return load_bundle(spark, stored_once(spark, f"{folder}/models/{version}", "manifest", build))


def serving(spark: SparkSession, folder: str):
    """The release row of the serving version, or None before any was promoted."""
    return releases(spark, folder).where("promoted").orderBy(F.desc("version")).first()


def release(spark: SparkSession, folder: str, version: int, train: DataFrame, held_out: DataFrame
            ) -> None:
    """Train, store and measure a new version on the validation and test rows ``held_out``; it
    serves from now on if its validation score, at 6 decimals, beats the serving version's.

    A version without two labels or a frequent term is recorded without scores.  Releasing a
    version again changes nothing."""
    if releases(spark, folder).where(F.col("version") == version).count():
        return
    # Kept, as fitting reads the rows many times.
    train, f1 = checkpointed(train), {}
    try:
        model = model_of(spark, folder, version, lambda path: train_and_store(
            train.unionByName(held_out), path)).model
        f1 = {r["split"]: r["macro_f1"] for r in E.grouped_metrics(
            model.predict(split(held_out, "validation", "test")), ("split",), VALID_LABELS).collect()}
    except NothingToLearn:
        pass
    before, score = serving(spark, folder), f1.get("validation")
    better = score is not None and (
        before is None or round(score, 6) > round(before["val_macro_f1"], 6))
    row = (version, train.count(), score, f1.get("test"), better)
    spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/releases")
