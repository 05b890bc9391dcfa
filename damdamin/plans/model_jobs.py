"""Jobs that train, store, reload, test, validate and compare sentiment
models on the post training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from damdamin.functions import text as T
from damdamin.operators import dataset as D
from damdamin.operators import evaluation as E
from damdamin.operators import models as M
from damdamin.operators.encoding import fit_label_encoder
from damdamin.operators.features import fit_vocabulary, term_counts
from damdamin.plans import sentiment as S
from damdamin.plans.bundle import load_bundle, save_bundle
from damdamin.plans.store import stored_once
from damdamin.plans.training import fit_model, split, train_and_store, with_tokens, with_words


def family_bundle(spark: SparkSession, tables_dir: str, family: str, **settings):
    """A stored bundle of one family with fixed settings, trained on first use."""
    folder = S.result_folder(spark, tables_dir, f"fixed_{family}", S.TRAINING_INPUTS,
                             sorted(settings.items()))
    return load_bundle(spark, stored_once(spark, folder, "manifest", lambda path: train_and_store(
        S.training_set(spark, tables_dir), path, family=family, **settings)))


# -- naive Bayes and the stored sentiment bundle ------------------------------

def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = S.training_set(spark, tables_dir)
    train = with_tokens(split(training, "train"))
    encoder = fit_label_encoder(train)
    vocab = fit_vocabulary(train, "tokens", 5)
    counts = term_counts(train, vocab)
    return M.naive_bayes_table(counts, train, encoder, vocab, 1.0)


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle = S.sentiment_bundle(spark, tables_dir)
    rows = S.posts(spark, tables_dir).select("post_id", "ingested_at", "text")
    out = bundle.model.predict(rows, keep_probabilities=True)
    return out.select("post_id", "ingested_at", "predicted", "score",
                      *[f"p_{l}" for l in bundle.model.labels])


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of the sentiment bundle, trained and stored on first use."""
    return S.sentiment_bundle(spark, tables_dir).confusion_matrix


def save_bundle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each table part of the stored sentiment bundle."""
    parts = S.sentiment_bundle(spark, tables_dir).manifest["parts"]
    return spark.createDataFrame(list(parts.items()), "artifact string, n_rows bigint")


def load_bundle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_bundle(spark, S.sentiment_bundle(spark, tables_dir).path).encoder.select(
        "label", "label_id")


def test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle = S.sentiment_bundle(spark, tables_dir)
    return bundle.model.predict(split(S.training_set(spark, tables_dir), "test"),
                                keep_probabilities=True)


def reload_bundle_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle = load_bundle(spark, S.sentiment_bundle(spark, tables_dir).path)
    test = split(S.training_set(spark, tables_dir), "test")
    return bundle.model.predict(test).select("post_id", "label", "predicted", "score")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle = S.sentiment_bundle(spark, tables_dir)
    return E.confusion_matrix(test_predictions(spark, tables_dir), bundle.model.labels)


def evaluate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.evaluate(confusion_matrix(spark, tables_dir))


def score_posts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.post_predictions(spark, tables_dir).select("post_id", "predicted", "score", "post_date")


def calibration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.calibration_report(test_predictions(spark, tables_dir)).select(
        "bin", "n", "mean_score", "accuracy", "ece")


def threshold_tuning_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle = S.sentiment_bundle(spark, tables_dir)
    val = bundle.model.predict(split(S.training_set(spark, tables_dir), "validation"),
                               keep_probabilities=True)
    return E.threshold_table(val, "negative", "p_negative").select(
        "threshold", "precision", "recall", "f1", "is_best")


# -- validation and comparison -------------------------------------------------

NB_GRID = [(m, a) for m in (1, 2, 5) for a in (0.5, 1.0)]


def _macro_row(pred: DataFrame, labels, **kw) -> DataFrame:
    return E.summary_metrics(pred, labels, **kw)


def validate_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes over the (min_df, alpha) grid, fitted on train rows and
    scored on validation rows only.  Words are counted once for the whole grid."""
    training = S.training_set(spark, tables_dir)
    train = split(training, "train").persist()
    val = split(training, "validation").persist()
    try:
        rows, vocab = [], fit_vocabulary(with_tokens(train), "tokens", min(m for m, _ in NB_GRID))
        for order, (min_df, alpha) in enumerate(NB_GRID):
            model = fit_model(train, M.NB, min_df=min_df, alpha=alpha, vocab=vocab)
            pred = model.predict(val)
            axes = E.axis_labels(pred, model.labels)
            rows.append(_macro_row(pred, axes).select(
                F.lit(f"min_df={min_df},alpha={alpha}").alias("setting"),
                F.lit(order).alias("order"), "macro_f1"))
        table = rows[0]
        for r in rows[1:]:
            table = table.unionByName(r)
        table = table.persist()
        table.count()
    finally:
        train.unpersist()
        val.unpersist()
    best = Window.orderBy(F.col("macro_f1").desc(), F.col("order"))
    return table.withColumn("is_best", F.row_number().over(best) == 1).select(
        "setting", "macro_f1", "is_best")


def cross_validate(spark: SparkSession, tables_dir: str, k: int = D.N_FOLDS) -> DataFrame:
    """k-fold estimate over train and validation rows: each fold scored by a
    model (encoder and vocabulary refitted) trained on the other folds."""
    rows_all = split(S.training_set(spark, tables_dir), "train", "validation").persist()
    try:
        per_fold = []
        for f in range(k):
            model = fit_model(rows_all.where(F.col("fold") != f))
            pred = model.predict(rows_all.where(F.col("fold") == f))
            axes = E.axis_labels(pred, model.labels)
            per_fold.append(E.summary_metrics(pred, axes, only_seen=True)
                            .select(F.lit(f).alias("fold"), F.col("n").alias("n_rows"), "macro_f1"))
        table = per_fold[0]
        for r in per_fold[1:]:
            table = table.unionByName(r)
        table = table.persist()
        table.count()
    finally:
        rows_all.unpersist()
    total = table.agg(F.lit(-1).alias("fold"), F.sum("n_rows").alias("n_rows"),
                      F.avg("macro_f1").alias("macro_f1"))
    return table.unionByName(total).select(F.col("fold").cast("int"), "n_rows", "macro_f1")


def majority_label(train: DataFrame) -> str:
    """Most frequent training label, ties to the alphabetically first."""
    return (train.groupBy("label").count()
            .orderBy(F.col("count").desc(), F.col("label")).first()["label"])


def _ranked(table: DataFrame) -> DataFrame:
    return table.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("macro_f1").desc())))


def compared_predictions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], tuple]:
    """The test rows with a column of predictions for each compared model; the columns' names,
    and the labels."""
    training = S.training_set(spark, tables_dir)
    train, test = split(training, "train"), split(training, "test")
    counts_model = S.sentiment_bundle(spark, tables_dir).model
    tests = test.select("post_id", "text", "label", F.lit(majority_label(train)).alias("majority_baseline"))
    for name, model in (("naive_bayes_counts", counts_model),
                        ("naive_bayes_binary", fit_model(train, M.NB, binary=True))):
        tests = model.predict(tests).drop("score").withColumnRenamed("predicted", name)
    return tests, ["naive_bayes_counts", "naive_bayes_binary", "majority_baseline"], counts_model.labels


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes on counts, on binary counts and the majority baseline,
    ranked by macro F1 on the test split."""
    tests, names, labels = compared_predictions(spark, tables_dir)
    rows = [E.summary_metrics(tests, labels, pred_col=name).select(
        F.lit(name).alias("model"), "macro_f1", "accuracy") for name in names]
    return _ranked(rows[0].unionByName(rows[1]).unionByName(rows[2]))


def train_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle = family_bundle(spark, tables_dir, M.LR, reg=0.01, max_iter=50, weighted=True)
    test = split(S.training_set(spark, tables_dir), "test")
    return bundle.model.predict(test).select("post_id", "predicted", "score")


def train_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle = family_bundle(spark, tables_dir, M.SVM, reg=0.01, max_iter=50)
    test = split(S.training_set(spark, tables_dir), "test")
    return bundle.model.predict(test).select("post_id", "predicted", "score")


FAMILY_GRIDS = {
    M.NB: [{"min_df": m, "alpha": a} for m, a in NB_GRID],
    M.LR: [{"reg": r, "weighted": True} for r in (0.01, 0.1)],
    M.SVM: [{"reg": r} for r in (0.01, 0.1)],
}


def model_family_path(spark: SparkSession, tables_dir: str) -> str:
    """The folder with the tuned bundle of each family and their comparison, made on
    first use."""
    folder = S.result_folder(spark, tables_dir, "train_model_family", S.TRAINING_INPUTS)
    return stored_once(spark, folder, "comparison/_SUCCESS",
                       lambda path: tune_families(S.training_set(spark, tables_dir), path))


def train_model_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{model_family_path(spark, tables_dir)}/comparison")


def tune_families(training: DataFrame, out: str) -> None:
    """Tune each family on the validation split, then score every tuned model
    and the majority baseline on the test split; store one bundle per family
    and the comparison table."""
    train = split(training, "train").persist()
    val = split(training, "validation").persist()
    test = split(training, "test")
    results = []
    try:
        vocab = fit_vocabulary(with_tokens(train), "tokens", min(m for m, _ in NB_GRID))
        for family, grid in FAMILY_GRIDS.items():
            best, best_f1 = None, None
            for settings in grid:
                model = fit_model(train, family, vocab=vocab, **settings)
                f1 = E.summary_metrics(model.predict(with_words(val)), E.axis_labels(val, model.labels)) \
                    .first()["macro_f1"]
                if best_f1 is None or f1 > best_f1:
                    best, best_f1 = model, f1
            pred = best.predict(with_words(test))
            cells = E.confusion_matrix(pred, best.labels)
            save_bundle(best, train, cells, f"{out}/{family}")
            results.append(E.summary_metrics(pred, best.labels)
                           .select(F.lit(family).alias("model"), "macro_f1", "accuracy"))
        base = test.withColumn("predicted", F.lit(majority_label(train)))
        labels = fit_label_encoder(train).labels
        results.append(E.summary_metrics(base, labels)
                       .select(F.lit("majority_baseline").alias("model"), "macro_f1", "accuracy"))
        table = results[0]
        for r in results[1:]:
            table = table.unionByName(r)
        _ranked(table).write.mode("errorifexists").parquet(f"{out}/comparison")
    finally:
        train.unpersist()
        val.unpersist()


def model_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts on which the stored naive Bayes model and the tuned logistic
    regression disagree."""
    nb = S.sentiment_bundle(spark, tables_dir).model
    lr = load_bundle(spark, f"{model_family_path(spark, tables_dir)}/{M.LR}").model
    docs = S.current(spark, tables_dir, ["text"])
    nb_pred = nb.predict(docs).select("post_id", "text", F.col("predicted").alias("nb_predicted"),
                                      F.col("score").alias("nb_score"))
    both = lr.predict(nb_pred).select("post_id", "nb_predicted", F.col("predicted").alias("lr_predicted"),
                                      "nb_score", F.col("score").alias("lr_score"))
    return T.where_worked_out(both, F.col("nb_predicted") != F.col("lr_predicted"))
