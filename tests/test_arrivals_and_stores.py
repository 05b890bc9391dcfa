"""Late files, malformed records, many labels, and results kept between runs."""

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from damdamin.operators.evaluation import confusion_matrix
from damdamin.operators.versions import latest_post_versions
from damdamin.plans import ingest_jobs, label_jobs
from damdamin.plans import sentiment as S
from damdamin.plans.registry_jobs import model_registry_report
from damdamin.plans.store import stored_once
from damdamin.sources.corpus import read_corpus
from damdamin.sources.tables import read_table
from table_checks import tables_root


@pytest.fixture
def tables(tmp_path):
    """A private copy of the smallest tables, so that a test can change them."""
    for name in ("posts", "annotations", "reviews"):
        shutil.copyfile(f"{tables_root()}/sf0.001/{name}.parquet", f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("fmt,text", [("csv", "post_id,text\n1,a\nnone,b\n"),
                                      ("json", '{"post_id": 1, "text": "a"}\n{"post_id": "x", "text": "b"}\n')])
def test_a_malformed_record_fails_every_query(spark, scratch_dir, fmt, text):
    with open(f"{scratch_dir}/rows.{fmt}", "w") as f:
        f.write(text)
    rows = read_corpus(spark, f"{scratch_dir}/rows.{fmt}", fmt, "post_id bigint, text string")
    for query in (rows, rows.select("text")):
        with pytest.raises(Exception, match="MALFORMED"):
            query.count()


def test_every_label_gets_its_cells(spark):
    pred = spark.range(1_050).select(F.col("id").cast("string").alias("label"),
                                     F.lit("7").alias("predicted"))
    assert confusion_matrix(pred, ["7"]).select("actual").distinct().count() == 1_050


def test_current_versions_do_not_depend_on_row_order(spark):
    row = {c: None for c in ("parent_id", "author_handle", "lang", "text", "edited_at", "created_at")}
    rows = [row | {"post_id": 1, "channel_id": c, "platform": "forum", "likes": likes, "shares": 0}
            for c, likes in ((2, 1), (1, 5), (1, None), (1, 3))]
    schema = ("post_id long, channel_id long, parent_id long, author_handle string, platform string, "
              "lang string, text string, created_at timestamp, edited_at timestamp, likes int, shares int")
    for order in (rows, rows[::-1]):
        posts = spark.createDataFrame(order, schema).withColumn(
            "ingested_at", F.lit("2024-01-01").cast("timestamp"))
        found = latest_post_versions(posts).first()
        assert (found["channel_id"], found["likes"]) == (1, None)


def test_a_rerun_replaces_its_table_and_no_other(spark, tables, tmp_path_factory):
    first = ingest_jobs.ingest_posts(spark, tables)
    n = first.count()
    assert ingest_jobs.ingest_posts(spark, tables).inputFiles()[0].split("post_date")[0] == \
        first.inputFiles()[0].split("post_date")[0]
    assert ingest_jobs.ingest_posts(spark, tables).count() == n
    other = str(tmp_path_factory.mktemp("other"))
    shutil.copyfile(f"{tables}/annotations.parquet", f"{other}/annotations.parquet")
    kept = label_jobs.ingest_annotations(spark, tables)
    label_jobs.ingest_annotations(spark, other)
    assert kept.count() > 0


def test_new_rows_change_the_training_set(spark, tables):
    before = S.training_set(spark, tables)
    assert S.training_set(spark, tables).inputFiles() == before.inputFiles()
    shutil.copyfile(f"{tables_root()}/sf0.01/annotations.parquet", f"{tables}/annotations.parquet")
    assert S.training_set(spark, tables).inputFiles() != before.inputFiles()


def test_an_interrupted_run_is_made_up_for_once(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/results/0-interrupted")
    runs = []

    def build(path):
        runs.append(path)
        spark.range(3).write.parquet(path)
    made = {stored_once(spark, f"{scratch_dir}/results", "_SUCCESS", build).split("/")[-1]
            for _ in range(3)}
    assert len(runs) == len(made) == 1


def test_registry_lists_each_bundle_and_keeps_earlier_versions(spark, tables):
    first = model_registry_report(spark, tables).collect()
    assert sorted((r["job"], r["family"], r["version"]) for r in first) == [
        ("train_model_family", "linear_svm", 1), ("train_model_family", "logistic_regression", 1),
        ("train_model_family", "naive_bayes", 1), ("train_review_model", "naive_bayes", 1),
        ("train_sentiment_model", "naive_bayes", 1)]
    folder = S.result_folder(spark, tables, "train_sentiment_model", S.TRAINING_INPUTS)
    S.train_and_store(S.training_set(spark, tables), f"{folder}/retrained")
    again = model_registry_report(spark, tables).collect()
    assert len(again) == 6 and set(first) < set(again)
