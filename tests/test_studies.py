"""Model studies, releases, and tables kept up to date, on small rows made up for the tests and
on the smallest tables."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, spark_rows, tables_root

from damdamin.functions.text import where_worked_out
from damdamin.operators import evaluation as E
from damdamin.operators import merge
from damdamin.operators.merge import RANGE_COL, merge_newest, rows_in_reach
from damdamin.operators.subwords import learn_subwords
from damdamin.operators.topics import tag_topics, topic_arrays
from damdamin.operators.versions import current_posts
from damdamin.plans import insight_jobs as insight
from damdamin.plans import releases, review_jobs, study_jobs
from damdamin.plans import sentiment as S
from damdamin.plans.bundle import load_bundle
from damdamin.plans.corpus_jobs import keywords
from damdamin.plans.ingest_jobs import upsert_post_predictions
from damdamin.plans.topic_trend import refresh_topic_trend
from damdamin.plans.training import split, train_and_store, with_words


@pytest.fixture(scope="module")
def tables():
    return f"{tables_root()}/sf0.001"


def training_rows(spark, n, wrong=()):
    """``n`` made-up posts of plain good or bad words; the labels of those in ``wrong`` are swapped."""
    rows = []
    for i in range(n):
        good = i % 2 == 0
        label = "positive" if good != (i in wrong) else "negative"
        text = f"{'maganda masarap' if good else 'pangit bulok'} tindahan"
        rows.append((i, text, text, label, ("train", "train", "train", "validation", "test")[i // 2 % 5],
                     i // 2 % 5))
    return spark.createDataFrame(rows, "post_id long, text string, content string, label string, "
                                 "split string, fold int")


def test_grouped_metrics(spark):
    pred = spark.createDataFrame(
        [("a", "x", "x"), ("a", "x", "y"), ("a", "y", "y"), ("b", "x", "z"), ("b", None, "x")],
        "g string, label string, predicted string")
    seen = {r["g"]: (r["n"], r["accuracy"], r["macro_f1"]) for r in
            E.grouped_metrics(pred, ["g"]).collect()}
    assert seen == {"a": (3, pytest.approx(2 / 3), pytest.approx(2 / 3)), "b": (1, 0.0, 0.0)}
    fixed = E.grouped_metrics(pred, ["g"], ("x", "y", "z")).where("g = 'a'").first()
    assert fixed["macro_f1"] == pytest.approx(4 / 9)


def test_subword_model_reads_unseen_forms(spark, scratch_dir):
    """Made-up posts whose held-out words share only their root with the train words."""
    rows = []
    for i in range(80):
        root, label = (("ganda", "positive"), ("bulok", "negative"))[i % 2]
        part = ("train", "train", "train", "validation", "test")[i // 2 % 5]
        text = f"{'na' if part == 'train' else 'pinaka'}{root}"
        rows.append((i, text, text, label, part, i // 2 % 5))
    training = spark.createDataFrame(rows, training_rows(spark, 1).schema)
    train_and_store(training, f"{scratch_dir}/words")
    joins = learn_subwords(training.where("split = 'train'").select(F.col("content").alias("token")), 8)
    study_jobs.compare_subwords(training, load_bundle(spark, f"{scratch_dir}/words"),
                                [j[:2] for j in joins], f"{scratch_dir}/study")
    found = {r["model"]: r for r in spark.read.parquet(f"{scratch_dir}/study/result").collect()}
    assert found["subwords"]["test_macro_f1"] == pytest.approx(2 / 3)  # no row is neutral
    assert found["words"]["test_macro_f1"] < 0.4
    assert found["subwords"]["is_best"] and not found["words"]["is_best"]
    bundle = load_bundle(spark, f"{scratch_dir}/study/subwords")
    assert [tuple(j) for j in bundle.model.settings["joins"]] == [j[:2] for j in joins]
    assert bundle.model.predict(training.where("split = 'test'")).where("predicted = label").count() == 16


def test_wrong_labels_are_found(spark):
    found = study_jobs.find_suspect_labels(training_rows(spark, 60, wrong={7, 20})).collect()
    assert sorted((r["post_id"], r["label"], r["suggested"]) for r in found) == [
        (7, "positive", "negative"), (20, "negative", "positive")]
    assert all(r["p_suggested"] > r["p_label"] for r in found)


def test_contents_of_labelled_posts_are_not_unlabelled(spark):
    current = spark.createDataFrame([(1, "Ang ganda"), (2, "ang ganda!"), (3, "Bulok"), (4, "bulok"),
                                     (5, None), (6, "?")], "post_id long, text string")
    labels = spark.createDataFrame([(1, 2, 1, "Positive", datetime(2024, 1, 1)),
                                    (2, 3, 1, "unsure", datetime(2024, 1, 1))],
                                   "annotation_id long, post_id long, annotator_id long, label string, "
                                   "labelled_at timestamp")
    rows = study_jobs.unlabelled_contents(current, labels).collect()
    assert [(r["post_id"], r["text"]) for r in rows] == [(3, "Bulok")]


def test_only_a_better_version_serves(spark, scratch_dir):
    rows = training_rows(spark, 60)
    held_out = split(rows, "validation", "test")
    train = split(rows, "train")
    turned = train.withColumn("label", F.when(F.col("label") == "positive", "negative").otherwise("positive"))
    for version, data in enumerate((train.where("label = 'positive'"), turned, train, turned, train), start=1):
        releases.release(spark, scratch_dir, version, data, held_out)
    releases.release(spark, scratch_dir, 3, turned, held_out)
    kept = releases.releases(spark, scratch_dir).orderBy("version").collect()
    assert [r["promoted"] for r in kept] == [False, True, True, False, False]
    assert kept[0]["val_macro_f1"] is None and kept[0]["n_train"] == 18
    assert releases.serving(spark, scratch_dir)["version"] == 3
    assert releases.model_of(spark, scratch_dir, 4).manifest["parts"]["training_data"] == 36


def test_only_labelled_texts_are_split_into_words(spark):
    posts = spark.createDataFrame([(1, "maganda"), (2, "!!"), (3, "pangit")], "post_id long, text string")
    labels = spark.createDataFrame([(1, "positive"), (2, "negative")], "post_id long, label string")
    rows = S.build_training_set(posts, labels)
    plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Filter" in line and "regexp" in line]
    assert [(r.post_id, r.content) for r in rows.collect()] == [(1, "maganda")]


def test_slices_add_up_to_the_test_rows(spark, tables):
    rows = study_jobs.evaluate_by_slice(spark, tables).collect()
    n = split(S.training_set(spark, tables), "test").count()
    for name in ("lang", "platform", "negation", "all"):
        assert sum(r["n"] for r in rows if r["slice"] == name) == n


def test_trend_kept_up_to_date_equals_one_of_all_posts(spark, tables, scratch_dir):
    model = S.sentiment_bundle(spark, tables).model
    topics = keywords(spark, tables)
    posts = S.posts(spark, tables)
    late = F.col("ingested_at") >= F.lit("2024-07-01").cast("timestamp")
    for batch in (posts.where(late), posts.where(~late), posts.where(late)):
        chart = refresh_topic_trend(spark, scratch_dir, batch, model, topic_arrays(topics))
    scored = insight.scored_posts(spark, tables, keep_tokens=True)
    expected = tag_topics(scored, topics).groupBy("post_date", "topic", "predicted").agg(
        F.count(F.lit(1)).alias("n"))
    columns = ["post_date", "topic", "predicted", "n"]
    assert_same_rows(spark_rows(chart), spark_rows(expected), columns)

    def written():
        return {d: os.listdir(f"{scratch_dir}/chart/{d}") for d in os.listdir(f"{scratch_dir}/chart")
                if d.startswith("post_date=")}
    before = written()
    # One post moves to a day of its own: only its old and its new day are written.
    moved = S.current(spark, tables).where("created_at is not null").limit(1) \
        .withColumn("created_at", F.lit("2030-01-01").cast("timestamp")) \
        .withColumn("ingested_at", F.lit("2030-01-02").cast("timestamp"))
    refresh_topic_trend(spark, scratch_dir, moved, model, topic_arrays(topics))
    after = written()
    assert len([d for d in after if after[d] != before.get(d)]) == 2


def test_a_small_merge_rewrites_few_partitions(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    merge_newest(spark, table, spark.range(1000).withColumn("age", F.lit(5)), "id", lambda: F.col("age"), 100)
    before = {d: os.listdir(f"{table}/{d}") for d in os.listdir(table) if RANGE_COL in d}
    batch = spark.createDataFrame([(250, 1), (251, 9)], "id long, age int")
    plan = rows_in_reach(spark, table, batch, "id", 100)._jdf.queryExecution().toString()
    assert f"PartitionFilters: [isnotnull({RANGE_COL}" in plan
    merged = merge_newest(spark, table, batch, "id", lambda: F.col("age"), 100)
    assert {r["id"]: r["age"] for r in merged.where("id in (250, 251)").collect()} == {250: 1, 251: 5}
    assert merged.count() == 1000
    assert [d for d in before if os.listdir(f"{table}/{d}") != before[d]] == [f"{RANGE_COL}=2"]


def test_only_new_versions_are_scored(spark, scratch_dir):
    class Labeller:
        """A made-up model that gives every text the same label."""
        def __init__(self, label):
            self.label = label

        def predict(self, rows):
            return rows.withColumn("predicted", F.lit(self.label)).withColumn("score", F.lit(1.0))

    def batch(*rows):
        return spark.createDataFrame([(i, datetime(2024, 1, day), None, text) for i, day, text in rows],
                                     "post_id long, ingested_at timestamp, edited_at timestamp, text string")
    table = f"{scratch_dir}/predictions"
    upsert_post_predictions(spark, table, batch((1, 1, "a"), (2, 1, "b"), (3, 2, None)), Labeller("early"))
    merged = upsert_post_predictions(spark, table, batch((1, 1, "a"), (2, 2, "c"), (3, 1, "d"), (4, 1, None)),
                                     Labeller("afterwards"))
    assert {r["post_id"]: r["predicted"] for r in merged.collect()} == {
        1: "early", 2: "afterwards", 3: "early", 4: "afterwards"}
    assert {r["text"] for r in spark.read.parquet(table).collect()} == {"a", "c", None}


def plan_of(rows, kind="optimizedPlan"):
    return getattr(rows._jdf.queryExecution(), kind)().toString()


def test_posts_are_split_into_words_once_for_spreading(spark, scratch_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(study_jobs, "checkpointed", lambda rows: plans.append(plan_of(rows)) or rows.checkpoint())
    training = training_rows(spark, 40)
    study_jobs.label_by_wording(training.select("post_id", "text"), training, f"{scratch_dir}/spread")
    assert plans[0].count("regexp_extract_all") == 1


def test_sure_posts_are_scored_once(spark, tables):
    model = S.sentiment_bundle(spark, tables).model
    scored = model.predict(S.current(spark, tables, ["text"]))
    sure = where_worked_out(scored, F.round("score", 6) >= 0.9)
    assert plan_of(sure).count("regexp_extract_all") == 1
    assert_same_rows(spark_rows(sure), spark_rows(scored.where(F.round("score", 6) >= 0.9)), sure.columns)


def test_training_rows_are_not_split_into_words_again(spark, tables):
    model, rows = S.sentiment_bundle(spark, tables).model, S.training_set(spark, tables)
    known = model.predict(with_words(rows))
    assert "regexp" not in plan_of(known)
    assert_same_rows(spark_rows(known), spark_rows(model.predict(rows)), known.columns)


def test_review_training_rows_are_stored(spark, tables):
    stored = review_jobs.review_training_set(spark, tables)
    assert "regexp" not in plan_of(stored) and "Aggregate" not in plan_of(stored)
    fresh = review_jobs.build_review_training_set(review_jobs.review_weak_labels(spark, tables))
    assert_same_rows(spark_rows(stored), spark_rows(fresh), stored.columns)


def test_versions_carry_each_text_once(spark, tables):
    newest = current_posts(S.posts(spark, tables))
    aggregate = next(line for line in plan_of(newest).splitlines() if "Aggregate" in line)
    assert aggregate.count("text#") == 1


def test_a_first_merge_writes_its_rows_once(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(merge, "checkpointed", lambda rows: pytest.fail("rows were written before the table"))
    rows = spark.createDataFrame([(1, 5), (1, 4), (2, 5)], "id long, age int")
    table = merge_newest(spark, f"{scratch_dir}/table", rows, "id", lambda: F.col("age"), 100)
    assert {(r["id"], r["age"]) for r in table.collect()} == {(1, 4), (2, 5)}
