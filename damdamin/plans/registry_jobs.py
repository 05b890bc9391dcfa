"""Reports over the model bundles kept from session to session."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from damdamin.operators import evaluation as E
from damdamin.plans import sentiment as S
from damdamin.plans.bundle import load_bundle
from damdamin.plans.model_jobs import FAMILY_GRIDS, model_family_path
from damdamin.plans.review_jobs import review_bundle
from damdamin.plans.store import all_completed


def model_registry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per complete bundle stored for these tables, by any session: its job, family,
    version (1 for the oldest), settings, training rows and scores on its test split."""
    S.sentiment_bundle(spark, tables_dir)
    review_bundle(spark, tables_dir)
    model_family_path(spark, tables_dir)
    rows = []
    for job, inputs, parts in (("train_sentiment_model", S.TRAINING_INPUTS, [""]),
                               ("train_review_model", ("reviews",), [""]),
                               ("train_model_family", S.TRAINING_INPUTS,
                                [f"{family}/" for family in FAMILY_GRIDS])):
        folder = S.result_folder(spark, tables_dir, job, inputs)
        for part in parts:
            for path in all_completed(spark, folder, f"{part}manifest"):
                bundle = load_bundle(spark, f"{path}/{part}".rstrip("/"))
                kept = bundle.manifest
                score = {(r["scope"], r["metric"]): r["value"] for r in E.evaluate(
                    bundle.confusion_matrix).where(F.col("scope") != "label").collect()}
                rows.append((job, kept["family"], json.dumps(kept["settings"], sort_keys=True),
                             kept["parts"]["training_data"], score["macro", "f1"],
                             score["overall", "accuracy"],
                             datetime.fromisoformat(kept["stored_at"])))
    table = spark.createDataFrame(rows, "job string, family string, settings string, "
                                  "n_train bigint, macro_f1 double, accuracy double, "
                                  "stored_at timestamp")
    age = Window.partitionBy("job", "family").orderBy("stored_at", "settings")
    return table.select("job", "family", F.row_number().over(age).alias("version"), "settings",
                        "n_train", "macro_f1", "accuracy", "stored_at")
