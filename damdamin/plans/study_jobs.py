"""Studies of how to get better sentiment models: per topic, from posts and reviews together,
from unlabelled posts; where the model fails, and which labels look wrong.

Studies that train models keep their bundles and their result table in one folder per
input, and the table is written last, so that a finished study is read back, not repeated.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from damdamin.functions import text as T
from damdamin.operators import dataset as D
from damdamin.operators import evaluation as E
from damdamin.operators import labels as L
from damdamin.operators.corpus import clean_lang
from damdamin.operators.encoding import NothingToLearn
from damdamin.operators.features import fit_vocabulary
from damdamin.operators.propagation import spread_labels as spread
from damdamin.operators.resampling import f1_intervals
from damdamin.operators.topics import topic_arrays, topics_column
from damdamin.plans import sentiment as S
from damdamin.plans.bundle import Bundle, load_bundle, save_bundle
from damdamin.plans.corpus_jobs import keywords
from damdamin.plans.label_jobs import learn_subwords
from damdamin.plans.model_jobs import compared_predictions, test_predictions
from damdamin.plans.review_jobs import review_bundle, review_training_set
from damdamin.plans.store import checkpointed, stored_once
from damdamin.plans.training import fit_model, split, train_and_store, with_tokens, with_words

#: Words that turn a statement around.
NEGATIONS = ("hindi", "di", "wala", "walang", "huwag")

RESULT = "result/_SUCCESS"


def _topics(spark: SparkSession, tables_dir: str):
    """The topics of a row with ``content``, as an array column."""
    return topics_column(T.content_tokens("content"), topic_arrays(keywords(spark, tables_dir)))


def evaluate_by_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test results of the sentiment model by language, platform, topic and negation."""
    about = S.current(spark, tables_dir, ["lang", "platform"])
    tests = test_predictions(spark, tables_dir).join(about, "post_id")

    def part(name, value):
        return F.struct(F.lit(name).alias("slice"), value.alias("value"))

    negated = F.arrays_overlap(T.content_tokens("content"), F.array(*map(F.lit, NEGATIONS)))
    parts = F.concat(
        F.array(part("lang", clean_lang("lang", "unknown")), part("platform", F.col("platform")),
                part("negation", F.when(negated, "yes").otherwise("no")), part("all", F.lit("all"))),
        F.transform(_topics(spark, tables_dir), lambda t: part("topic", t)))
    rows = tests.select("label", "predicted", F.explode(parts).alias("part")).select(
        "part.*", "label", "predicted")
    return E.grouped_metrics(rows, ("slice", "value"))


def train_topic_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model of its own for each topic beside the general model, on the topic's test rows."""
    general = S.sentiment_bundle(spark, tables_dir).model
    rows = S.training_set(spark, tables_dir).withColumn("topic", F.explode(_topics(spark, tables_dir)))
    folder = S.result_folder(spark, tables_dir, "train_topic_models",
                             (*S.TRAINING_INPUTS, "topic_keywords"))
    path = stored_once(spark, folder, RESULT, lambda out: compare_topic_models(rows, general, out))
    return spark.read.parquet(f"{path}/result")


def compare_topic_models(rows: DataFrame, general, out: str) -> None:
    """Train and store one bundle per topic of ``rows``; topics come from a curated list, so
    they are few.  Scores are null without test rows, and a topic's own also where its train
    rows have nothing to learn from."""
    rows = rows.persist()
    try:
        sizes = rows.groupBy("topic").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                          F.count_if(F.col("split") == "test").alias("n_test"))
        tests = split(rows, "test")
        predicted = general.predict(tests).select("topic", "label", "predicted", F.lit("general").alias("by"))
        for r in sizes.select("topic").collect():
            own = rows.where(F.col("topic") == r["topic"])
            try:
                model = train_and_store(own, f"{out}/{quote(r['topic'], safe='')}")[0]
            except NothingToLearn:
                continue
            predicted = predicted.unionByName(model.predict(split(own, "test")).select(
                "topic", "label", "predicted", F.lit("topic").alias("by")))
        scores = (E.grouped_metrics(predicted, ("topic", "by"), L.VALID_LABELS)
                  .groupBy("topic").pivot("by", ["topic", "general"]).agg(F.first("macro_f1"))
                  .toDF("topic", "topic_macro_f1", "general_macro_f1"))
        sizes.join(scores, "topic", "left").write.parquet(f"{out}/result")
    finally:
        rows.unpersist()


def train_shared_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model of posts and reviews together against the two separate models, each on the
    test rows of both."""
    sets = S.training_set(spark, tables_dir).withColumn("test_set", F.lit("posts")).unionByName(
        review_training_set(spark, tables_dir).withColumn("test_set", F.lit("reviews")))
    folder = S.result_folder(spark, tables_dir, "train_shared_model", (*S.TRAINING_INPUTS, "reviews"))
    shared = load_bundle(spark, stored_once(spark, folder, "manifest",
                                            lambda path: train_and_store(sets, path)))
    tests = checkpointed(split(sets, "test"))
    table = None
    for name, bundle in (("posts", S.sentiment_bundle(spark, tables_dir)),
                         ("reviews", review_bundle(spark, tables_dir)), ("shared", shared)):
        n_train = F.lit(bundle.manifest["parts"]["training_data"]).cast("long")
        scores = E.grouped_metrics(bundle.model.predict(tests), ("test_set",), L.VALID_LABELS).select(
            F.lit(name).alias("model"), "test_set", n_train.alias("n_train"),
            F.col("n").alias("n_test"), "accuracy", "macro_f1")
        table = scores if table is None else table.unionByName(scores)
    return table


def unlabelled_contents(current: DataFrame, annotations: DataFrame) -> DataFrame:
    """The lowest post_id of each content that no labelled post has: post_id, text, content."""
    valid, _ = L.split_valid_annotations(annotations)
    labelled = valid.select("post_id", F.lit(1).alias("labelled")).distinct()
    return (D.with_content(current).where(F.col("content") != "").join(labelled, "post_id", "left")
            .groupBy("content").agg(F.min_by("text", "post_id").alias("text"),
                                    F.min("post_id").alias("post_id"), F.count("labelled").alias("n"))
            .where(F.col("n") == 0).select("post_id", "text", "content"))


def self_train_model(spark: SparkSession, tables_dir: str, rounds: int = 3, min_score: float = 0.95
                     ) -> DataFrame:
    """Results of rounds of training on posts that the model before was sure about."""
    folder = S.result_folder(spark, tables_dir, "self_train_model", S.TRAINING_INPUTS, rounds, min_score)
    pool = unlabelled_contents(S.current(spark, tables_dir, ["text"]), S.annotations(spark, tables_dir))
    first = S.sentiment_bundle(spark, tables_dir).model
    path = stored_once(spark, folder, RESULT, lambda out: self_train(
        S.training_set(spark, tables_dir), pool, first, rounds, min_score, out))
    return spark.read.parquet(f"{path}/result")


def self_train(training: DataFrame, pool: DataFrame, model, rounds: int, min_score: float,
               out: str) -> None:
    """Each round labels the whole pool with the model before and trains on the original train
    rows and the sure ones.  The round best on validation rows is stored as ``<out>/best``."""
    spark = training.sparkSession
    pool.write.parquet(f"{out}/pool")
    pool = spark.read.parquet(f"{out}/pool")
    train = split(training, "train").select("post_id", "text", "content", "label")
    held_out = split(training, "validation", "test")
    table, best = [], None
    for number in range(rounds + 1):
        data, n_added = train, 0
        if number:
            sure = T.where_worked_out(model.predict(with_words(pool)), F.round("score", 6) >= min_score)
            sure.select("post_id", "text", "content", F.col("predicted").alias("label")) \
                .write.parquet(f"{out}/added/{number}")
            added = spark.read.parquet(f"{out}/added/{number}")
            data, n_added = train.unionByName(added), added.count()
            model = fit_model(data)
        pred = model.predict(with_words(held_out))
        f1 = {r["split"]: r["macro_f1"] for r in
              E.grouped_metrics(pred, ("split",), L.VALID_LABELS).collect()}
        table.append((number, n_added, f1.get("validation"), f1.get("test")))
        if best is None or round(f1.get("validation", 0.0), 6) > best[0]:
            best = round(f1.get("validation", 0.0), 6), number, model, data, pred
    _, number, model, data, pred = best
    if model.vocabulary is None:  # a model loaded from a bundle; the same rows give the same one
        model = fit_model(data)
    save_bundle(model, data, E.confusion_matrix(split(pred, "test"), model.labels), f"{out}/best")
    spark.createDataFrame([(*row, row[0] == number) for row in table],
                          "round int, n_added bigint, val_macro_f1 double, test_macro_f1 double, "
                          "is_best boolean").coalesce(1).write.parquet(f"{out}/result")


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled posts that models trained without them would label otherwise."""
    return find_suspect_labels(S.training_set(spark, tables_dir))


def find_suspect_labels(rows: DataFrame, k: int = D.N_FOLDS) -> DataFrame:
    """Each fold is judged by a model of the other folds.  A label is possible for a post if its
    probability reaches the mean that posts with that label get; the likeliest possible label is
    suggested where it differs from the post's own."""
    labels = sorted(r["label"] for r in rows.select("label").distinct().collect())
    judged = None
    for fold in range(k):
        model = fit_model(rows.where(F.col("fold") != fold))
        pred = model.predict(rows.where(F.col("fold") == fold), keep_probabilities=True)
        part = pred.select("post_id", "label", *[
            (F.col(f"p_{l}") if l in model.labels else F.lit(0.0)).alias(f"p_{l}") for l in labels])
        judged = part if judged is None else judged.unionByName(part)
    judged = checkpointed(judged)
    usual = judged.agg(*[F.avg(F.when(F.col("label") == l, F.col(f"p_{l}"))).alias(l)
                         for l in labels]).first()
    # The least struct is the greatest probability, ties to the first label.
    possible = [F.when(F.round(f"p_{l}", 6) >= F.round(F.lit(usual[l]), 6),
                       F.struct((-F.round(f"p_{l}", 6)).alias("order"), F.lit(l).alias("label"),
                                F.col(f"p_{l}").alias("p"))) for l in labels]
    own = F.coalesce(*[F.when(F.col("label") == l, F.col(f"p_{l}")) for l in labels])
    return (judged.withColumn("best", F.array_min(F.array(*possible)))
            .where(F.col("best.label") != F.col("label"))
            .select("post_id", "label", F.col("best.label").alias("suggested"), own.alias("p_label"),
                    F.col("best.p").alias("p_suggested")))


def model_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each compared model's macro F1, and its lead over naive Bayes on counts, may be
    luck of this test split."""
    tests, names, labels = compared_predictions(spark, tables_dir)
    return f1_intervals(checkpointed(tests.drop("text")), names, labels, "naive_bayes_counts")


CURVE_PERCENTS = (10, 20, 40, 60, 80, 100)


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test results of models trained on growing parts of the train rows."""
    folder = S.result_folder(spark, tables_dir, "learning_curve", S.TRAINING_INPUTS, CURVE_PERCENTS)
    path = stored_once(spark, folder, RESULT, lambda out: measure_learning(
        S.training_set(spark, tables_dir), CURVE_PERCENTS, out))
    return spark.read.parquet(f"{path}/result")


def measure_learning(training: DataFrame, percents, out: str) -> None:
    """The part of a row comes from a hash of its content, so each part holds the smaller ones.
    Scores are null where the part has nothing to learn from."""
    key = F.md5(F.concat(F.lit("7:"), "content").cast("binary"))
    part = F.conv(F.substring(key, 1, 8), 16, 10).cast("long") % 100
    train, test = split(training, "train").withColumn("part", part).persist(), split(training, "test")
    rows = []
    try:
        for percent in percents:
            own = train.where(F.col("part") < percent)
            try:
                model = fit_model(own)
                scores = E.summary_metrics(model.predict(with_words(test)), L.VALID_LABELS).first()
                found = model.vocabulary.size, scores["accuracy"], scores["macro_f1"]
            except NothingToLearn:
                found = _vocabulary_size(own), None, None
            rows.append((percent, own.count(), *found))
    finally:
        train.unpersist()
    training.sparkSession.createDataFrame(
        rows, "percent int, n_train long, n_terms long, accuracy double, macro_f1 double").coalesce(1).write.parquet(
        f"{out}/result")


def _vocabulary_size(train: DataFrame) -> int:
    try:
        return fit_vocabulary(with_tokens(train)).size
    except NothingToLearn:
        return 0


def train_subword_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the sentiment model gets better when it reads pieces of words, as affixes scatter
    one meaning over many words.  The subword model's bundle is stored beside the result; its
    settings hold the joins."""
    folder = S.result_folder(spark, tables_dir, "train_subword_model", S.TRAINING_INPUTS)
    path = stored_once(spark, folder, RESULT, lambda out: compare_subwords(
        S.training_set(spark, tables_dir), S.sentiment_bundle(spark, tables_dir),
        [(r["left_piece"], r["right_piece"]) for r in learn_subwords(spark, tables_dir).orderBy("step").collect()],
        out))
    return spark.read.parquet(f"{path}/result")


def compare_subwords(training: DataFrame, words: Bundle, joins: list[tuple[str, str]], out: str) -> None:
    """Train and store the subword model and write both models' macro F1; the validation rows
    decide which is best, a tie going to words."""
    pieces = train_and_store(training, f"{out}/subwords", joins=joins)[0]
    held_out, rows = split(training, "validation", "test"), []
    for name, model, n_terms in (("words", words.model, words.vocabulary.count()),
                                 ("subwords", pieces, pieces.vocabulary.size)):
        f1 = {r["split"]: r["macro_f1"] for r in
              E.grouped_metrics(model.predict(with_words(held_out)), ("split",), L.VALID_LABELS).collect()}
        rows.append((name, n_terms, f1.get("validation", 0.0), f1.get("test", 0.0)))
    best = max(rows, key=lambda r: round(r[2], 6))[0]  # the first of equals
    training.sparkSession.createDataFrame(
        [(*r, r[0] == best) for r in rows],
        "model string, n_terms long, val_macro_f1 double, test_macro_f1 double, is_best boolean").coalesce(1) \
        .write.parquet(f"{out}/result")


def spread_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A label for every post with content, spread from the train rows along shared wording.  The
    macro F1 on validation and test rows is stored beside the result, as ``report``."""
    folder = S.result_folder(spark, tables_dir, "spread_labels", S.TRAINING_INPUTS)
    path = stored_once(spark, folder, RESULT, lambda out: label_by_wording(
        S.current(spark, tables_dir, ["text"]), S.training_set(spark, tables_dir), out))
    return spark.read.parquet(f"{path}/result")


def label_by_wording(current: DataFrame, training: DataFrame, out: str) -> None:
    key = F.xxhash64("content").alias("key")
    # Filtered only once written: a filter before would split every text into words again.
    posts = checkpointed(D.with_content(current).select("post_id", "content")).where(F.col("content") != "") \
        .select("post_id", "content", key)
    texts = posts.groupBy("key").agg(F.min("content").alias("content")).select(
        "key", T.content_tokens("content").alias("tokens"))
    seeds = split(training, "train").select(key, "label")
    found = checkpointed(spread(texts, seeds, L.VALID_LABELS))
    held_out = split(training, "validation", "test").select("split", "label", key).join(
        found.select("key", F.col("label").alias("predicted")), "key", "left")
    E.grouped_metrics(held_out.fillna("none", ["predicted"]), ("split",), L.VALID_LABELS).coalesce(1).write.parquet(
        f"{out}/report")
    posts.select("post_id", "key").join(found, "key").select("post_id", "label", "score").write.parquet(f"{out}/result")
