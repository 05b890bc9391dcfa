"""Jobs over the annotation table and the training data built from it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from damdamin.functions import text as T
from damdamin.operators import annotators as AN
from damdamin.operators import dataset as D
from damdamin.operators import labels as L
from damdamin.operators.encoding import fit_label_encoder as fit_encoder
from damdamin.operators.features import fit_vocabulary as fit_vocab
from damdamin.operators.features import term_counts, tfidf_weights
from damdamin.operators.subwords import learn_subwords as learn_joins
from damdamin.plans.sentiment import TRAINING_INPUTS, annotations, current, result_folder, training_set
from damdamin.plans.store import lasting_path, path_key, stored_once


def ingest_annotations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean annotations (one row per annotation_id, normalised valid label)
    written to ``<out_dir>/clean``; invalid labels, raw, to
    ``<out_dir>/quarantine``."""
    out = out_dir or lasting_path(spark, "ingest", "annotations", path_key(tables_dir))
    valid, invalid = L.split_valid_annotations(annotations(spark, tables_dir))
    invalid.write.mode("overwrite").parquet(f"{out}/quarantine")
    valid.select("annotation_id", "post_id", "annotator_id", "label", "confidence",
                 "labelled_at", "batch").write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def resolve_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.resolve_labels(annotations(spark, tables_dir))


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.annotator_agreement(annotations(spark, tables_dir))


def annotator_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.annotator_confusion(annotations(spark, tables_dir))


def label_quality_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelling batch: invalid-label share and annotator agreement, to
    catch bad export batches early."""
    return L.batch_label_quality(annotations(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    conflicts = L.label_conflicts(annotations(spark, tables_dir))
    return conflicts.join(current(spark, tables_dir, ["text"]), "post_id", "left").select(
        "post_id", "labels", "n_annotators", "text")


def unlabelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.unlabelled_posts(current(spark, tables_dir, ["text"]),
                              annotations(spark, tables_dir)).select("post_id", "text")


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.attach_labels(current(spark, tables_dir, ["text"]),
                           L.resolve_labels(annotations(spark, tables_dir))).select(
        "post_id", "text", "label")


def dedup_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dedup_corpus(attach_labels(spark, tables_dir)).select(
        "post_id", "content", "label", "n_copies")


def split_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_set(spark, tables_dir).select("post_id", "split", "fold")


def build_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_set(spark, tables_dir).select("post_id", "text", "content", "label", "split")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.class_weights(training_set(spark, tables_dir).where(F.col("split") == "train"))


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (training_set(spark, tables_dir).where(F.col("split") == "train")
            .withColumn("tokens", T.content_tokens("content")))


def fit_label_encoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_encoder(train_rows(spark, tables_dir)).to_df(spark)


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoder = fit_encoder(train_rows(spark, tables_dir))
    rows = training_set(spark, tables_dir).select("post_id", "label")
    return encoder.encode(rows, unknown="keep")


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoder = fit_encoder(train_rows(spark, tables_dir))
    return encoder.decode(encode_labels(spark, tables_dir)).select("post_id", "label_id", "decoded")


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_vocab(train_rows(spark, tables_dir), "tokens", 5).table


def vectorize_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = fit_vocab(train_rows(spark, tables_dir), "tokens", 5)
    docs = training_set(spark, tables_dir).withColumn("tokens", T.content_tokens("content"))
    return term_counts(docs, vocab)


def vectorize_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = fit_vocab(train_rows(spark, tables_dir), "tokens", 5)
    docs = training_set(spark, tables_dir).withColumn("tokens", T.content_tokens("content"))
    return tfidf_weights(term_counts(docs, vocab), vocab).select("post_id", "term_id", "tf", "weight")


def annotator_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each annotator gives which label for which.  Each post's most probable label,
    in the light of that, is stored beside the result, as ``labels``."""
    folder = result_folder(spark, tables_dir, "annotator_reliability", ("annotations",))
    path = stored_once(spark, folder, "rates/_SUCCESS", lambda out: weigh_annotators(
        L.annotator_labels(annotations(spark, tables_dir)), out))
    return spark.read.parquet(f"{path}/rates")


def weigh_annotators(votes: DataFrame, out: str) -> None:
    """Learn from votes (post_id, annotator_id, label); write ``labels`` and then ``rates``."""
    spark = votes.sparkSession
    votes.write.parquet(f"{out}/votes")
    votes = spark.read.parquet(f"{out}/votes")
    sizes = {r["annotator_id"]: r["count"] for r in votes.groupBy("annotator_id").count().collect()}
    labels = sorted(r["label"] for r in votes.select("label").distinct().collect())
    ids, rows = np.array(sorted(sizes), np.int64), []
    AN.grouped_votes(votes, labels).write.parquet(f"{out}/posts")
    grouped = spark.read.parquet(f"{out}/posts")
    if sizes:
        model = AN.learn_reliability(grouped, ids, labels)
        AN.most_probable_labels(grouped, model).write.parquet(f"{out}/labels")
        rows = [(int(a), actual, given, float(model.rates[i, j, k]), sizes[a]) for i, a in enumerate(ids)
                for j, actual in enumerate(labels) for k, given in enumerate(labels)]
    spark.createDataFrame(rows, "annotator_id long, actual string, given string, rate double, n_votes long") \
        .coalesce(1).write.parquet(f"{out}/rates")


def learn_subwords(spark: SparkSession, tables_dir: str, steps: int = 300) -> DataFrame:
    """The joins that build frequent pieces of words, such as affixes, from letters."""
    folder = result_folder(spark, tables_dir, "learn_subwords", TRAINING_INPUTS, steps)

    def learn(out):
        joins = learn_joins(T.explode_items(train_rows(spark, tables_dir), [], "tokens", "token"), steps)
        spark.createDataFrame([(i, *join) for i, join in enumerate(joins, 1)],
                              "step int, left_piece string, right_piece string, n long").coalesce(1).write.parquet(out)
    return spark.read.parquet(stored_once(spark, folder, "_SUCCESS", learn))
