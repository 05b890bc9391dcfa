"""Jobs whose values are approximate or not fixed, checked against exact
brute-force results or against the laws their results must obey, on the
sf0.01 tables."""

import math

import duckdb
import pytest
from table_checks import tables_root
from pyspark.sql import functions as F

from damdamin.functions import text as T
from damdamin.plans import corpus_jobs as corpus
from damdamin.plans import model_jobs as models
from damdamin.plans.sentiment import current, posts


@pytest.fixture(scope="module")
def tables():
    return f"{tables_root()}/sf0.01"


def test_approximate_distinct_authors_within_five_percent(spark, tables):
    approx = {(r.topic, r.month): r.approx_authors
              for r in corpus.approx_distinct_authors(spark, tables).collect()}
    tagged = corpus.post_topics(spark, tables, ("author_handle", "created_at", "ingested_at"))
    month = F.trunc(F.to_date(F.coalesce("created_at", "ingested_at")), "month")
    exact = {(r.topic, r.month): r.n for r in tagged.groupBy("topic", month.alias("month"))
             .agg(F.count_distinct("author_handle").alias("n")).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_length_quantiles_within_one_percent_rank(spark, tables):
    got = {r.platform: r for r in corpus.approx_length_quantiles(spark, tables).collect()}
    docs = current(spark, tables, ["platform", "text"]).where(F.col("text").isNotNull())
    lengths = {}
    for r in docs.select("platform", F.char_length("text").alias("n")).collect():
        lengths.setdefault(r.platform, []).append(r.n)
    for platform, values in lengths.items():
        values.sort()
        n = len(values)
        row = got[platform]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (platform, q)


def test_heavy_hitters_bounds(spark, tables):
    got = {r.term: r.approx_count for r in corpus.approx_heavy_hitter_terms(spark, tables).collect()}
    toks = posts(spark, tables).select(F.explode(T.tokenize("text")).alias("t"))
    exact = {r.t: r["count"] for r in toks.groupBy("t").count().collect()}
    total = sum(exact.values())
    for term, n in exact.items():
        if n >= 0.001 * total:
            assert term in got
        if n < 0.0005 * total:
            assert term not in got
    for term, c in got.items():
        assert abs(c - exact[term]) <= 0.0001 * total


def _macro_f1(rows):
    labels = sorted({r.label for r in rows} | {r.predicted for r in rows})
    f1s = []
    for lab in labels:
        tp = sum(1 for r in rows if r.label == lab and r.predicted == lab)
        p = sum(1 for r in rows if r.predicted == lab)
        a = sum(1 for r in rows if r.label == lab)
        f1s.append(2 * tp / (p + a) if p + a else 0.0)
    return sum(f1s) / len(f1s)


@pytest.mark.parametrize("job", [models.train_logistic_regression, models.train_linear_svm])
def test_learned_models_beat_majority(spark, tables, job):
    from damdamin.plans.sentiment import training_set
    pred = job(spark, tables)
    truth = training_set(spark, tables).select("post_id", "label")
    rows = pred.join(truth, "post_id").collect()
    test_n = training_set(spark, tables).where("split = 'test'").count()
    assert len(rows) == test_n
    train = training_set(spark, tables).where("split = 'train'")
    top = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]

    class Row:
        def __init__(self, label, predicted):
            self.label, self.predicted = label, predicted

    base = _macro_f1([Row(r.label, top) for r in rows])
    assert _macro_f1(rows) > base
    if job is models.train_logistic_regression:
        assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_model_family_table(spark, tables):
    rows = {r.model: r for r in models.train_model_family(spark, tables).collect()}
    assert set(rows) == {"naive_bayes", "logistic_regression", "linear_svm", "majority_baseline"}
    base = rows["majority_baseline"].macro_f1
    for name in ("naive_bayes", "logistic_regression", "linear_svm"):
        assert rows[name].macro_f1 > base
    ordered = sorted(rows.values(), key=lambda r: -r.macro_f1)
    assert [r.rank for r in ordered] == sorted(r.rank for r in ordered)


def test_model_disagreement_laws(spark, tables):
    rows = models.model_disagreement(spark, tables).collect()
    batch = {r.post_id: r.predicted for r in models.score_posts_batch(spark, tables).collect()}
    for r in rows:
        assert r.nb_predicted != r.lr_predicted
        assert r.nb_predicted == batch[r.post_id]
        assert 0.0 <= r.nb_score <= 1.0 and 0.0 <= r.lr_score <= 1.0


def test_validation_and_cross_validation_tables(spark, tables):
    settings = models.validate_settings(spark, tables).collect()
    assert [r.setting for r in settings] == [
        "min_df=1,alpha=0.5", "min_df=1,alpha=1.0", "min_df=2,alpha=0.5",
        "min_df=2,alpha=1.0", "min_df=5,alpha=0.5", "min_df=5,alpha=1.0"] or \
        sorted(r.setting for r in settings) == sorted([
            "min_df=1,alpha=0.5", "min_df=1,alpha=1.0", "min_df=2,alpha=0.5",
            "min_df=2,alpha=1.0", "min_df=5,alpha=0.5", "min_df=5,alpha=1.0"])
    assert sum(r.is_best for r in settings) == 1
    best = max(r.macro_f1 for r in settings)
    assert [r for r in settings if r.is_best][0].macro_f1 == best
    folds = {r.fold: r for r in models.cross_validate(spark, tables).collect()}
    assert set(folds) == {-1, 0, 1, 2, 3, 4}
    assert folds[-1].n_rows == sum(folds[f].n_rows for f in range(5))
    assert folds[-1].macro_f1 == pytest.approx(sum(folds[f].macro_f1 for f in range(5)) / 5)
