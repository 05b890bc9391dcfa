"""Jobs over SME reviews: ingestion, weak labels from star ratings, scoring
with the post sentiment model, per-business and regional summaries, and a
review-trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from damdamin.functions.time import utc_date
from damdamin.operators import dataset as D
from damdamin.plans import sentiment as S
from damdamin.plans.bundle import load_bundle
from damdamin.plans.store import lasting_path, path_key, stored_once
from damdamin.plans.training import train_and_store
from damdamin.sources.tables import read_table

REVIEW_COLUMNS = ("review_id", "business_id", "reviewer_handle", "rating", "title", "body",
                  "lang", "source", "created_at", "helpful_votes")


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with export copies removed (rows sharing a review_id are copies)."""
    return read_table(spark, tables_dir, "reviews").dropDuplicates(["review_id"])


def _valid_rating(col="rating"):
    return F.col(col).between(1, 5)


def ingest_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean reviews to ``<out_dir>/clean``; impossible ratings (outside 1 to 5)
    to ``<out_dir>/quarantine``.  Null ratings and bodies are allowed."""
    out = out_dir or lasting_path(spark, "ingest", "reviews", path_key(tables_dir))
    r = reviews(spark, tables_dir)
    bad = F.col("rating").isNotNull() & ~_valid_rating()
    r.where(bad).write.mode("overwrite").parquet(f"{out}/quarantine")
    r.where(~bad).select(*REVIEW_COLUMNS).write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def weak_label(rating="rating"):
    """Sentiment implied by stars: 1-2 negative, 3 neutral, 4-5 positive."""
    r = F.col(rating)
    return (F.when(r.isin(1, 2), "negative").when(r == 3, "neutral")
            .when(r.isin(4, 5), "positive"))


def review_weak_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = reviews(spark, tables_dir)
    has_body = F.col("body").isNotNull() & (F.trim(F.regexp_replace("body", r"\s", " ")) != "")
    return (r.where(_valid_rating() & has_body)
            .select("review_id", "business_id", "body", "rating", weak_label().alias("label")))


def scored_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct review scored by the post sentiment bundle on its title
    and body joined by a space."""
    model = S.sentiment_bundle(spark, tables_dir).model
    r = reviews(spark, tables_dir).select(
        "review_id", "business_id", "rating", "created_at",
        F.concat_ws(" ", "title", "body").alias("text"))
    return model.predict(r).drop("text")


def score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_reviews(spark, tables_dir).select("review_id", "business_id", "predicted", "score")


def _per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review counts, valid-rating sums and label counts per business."""
    s = scored_reviews(spark, tables_dir)
    valid = _valid_rating()
    return s.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.when(valid, F.col("rating"))).alias("rating_sum"),
        F.count(F.when(valid, F.col("rating"))).alias("rating_n"),
        F.count_if(F.col("predicted") == "negative").alias("n_neg"),
        F.count_if(F.col("predicted") == "positive").alias("n_pos"))


def business_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    per = _per_business(spark, tables_dir)
    biz = read_table(spark, tables_dir, "businesses").select("business_id", F.trim("name").alias("name"))
    return per.join(biz, "business_id", "left").select(
        "business_id", "name", "n_reviews",
        (F.col("rating_sum") / F.when(F.col("rating_n") > 0, F.col("rating_n"))).alias("mean_rating"),
        (F.col("n_neg") / F.col("n_reviews")).alias("neg_share"),
        (F.col("n_pos") / F.col("n_reviews")).alias("pos_share"))


def _place(col):
    c = F.lower(F.trim(F.col(col)))
    return F.coalesce(c, F.lit("unknown"))


def province_category_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    per = _per_business(spark, tables_dir)
    biz = read_table(spark, tables_dir, "businesses").select("business_id", "province", "category")
    province = _place("province")
    province = F.when(province == "ncr", "metro manila").otherwise(province)
    joined = per.join(biz, "business_id", "left").select(
        province.alias("province"), _place("category").alias("category"),
        "n_reviews", "rating_sum", "rating_n", "n_neg")
    agg = joined.groupBy("province", "category").agg(
        F.sum("n_reviews").alias("n_reviews"), F.sum("rating_sum").alias("rs"),
        F.sum("rating_n").alias("rn"), F.sum("n_neg").alias("nn"))
    return agg.select("province", "category", "n_reviews",
                      (F.col("rs") / F.when(F.col("rn") > 0, F.col("rn"))).alias("mean_rating"),
                      (F.col("nn") / F.col("n_reviews")).alias("neg_share"))


def _region(biz: DataFrame) -> DataFrame:
    province = _place("province")
    province = F.when(province == "ncr", "metro manila").otherwise(province)
    return biz.select("business_id", province.alias("province"), _place("category").alias("category"))


def business_review_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month of review, business category and province: review
    count, mean valid star rating and shares of predicted negative and
    positive sentiment, as trend chart data.

    Reviews are first reduced to one row per (business, month), so the join
    with the business table carries counts, not reviews."""
    s = scored_reviews(spark, tables_dir).withColumn(
        "month", F.trunc(utc_date("created_at"), "month"))
    valid = _valid_rating()
    per = s.groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.when(valid, F.col("rating"))).alias("rating_sum"),
        F.count(F.when(valid, F.col("rating"))).alias("rating_n"),
        F.count_if(F.col("predicted") == "negative").alias("n_neg"),
        F.count_if(F.col("predicted") == "positive").alias("n_pos"))
    biz = _region(read_table(spark, tables_dir, "businesses"))
    # A review of a business missing from the business table counts as unknown.
    joined = per.join(biz, "business_id", "left").fillna("unknown", ["province", "category"])
    agg = joined.groupBy("month", "province", "category").agg(
        F.sum("n_reviews").alias("n_reviews"), F.sum("rating_sum").alias("rs"),
        F.sum("rating_n").alias("rn"), F.sum("n_neg").alias("nn"), F.sum("n_pos").alias("np"))
    return agg.select("month", "province", "category", "n_reviews",
                      (F.col("rs") / F.when(F.col("rn") > 0, F.col("rn"))).alias("mean_rating"),
                      (F.col("nn") / F.col("n_reviews")).alias("neg_share"),
                      (F.col("np") / F.col("n_reviews")).alias("pos_share"))


def rating_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = scored_reviews(spark, tables_dir)
    rating = F.when(_valid_rating(), F.col("rating")).cast("int")
    counts = s.groupBy(rating.alias("rating"), "predicted").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("row_share", F.col("n") / F.sum("n").over(Window.partitionBy("rating")))


def review_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly labelled reviews, deduplicated by body content and split; written once per input,
    as training reads them many times."""
    folder = S.result_folder(spark, tables_dir, "review_training_set", ("reviews",))
    return spark.read.parquet(stored_once(spark, folder, "_SUCCESS", lambda path: build_review_training_set(
        review_weak_labels(spark, tables_dir)).write.parquet(path)))


def build_review_training_set(labelled: DataFrame) -> DataFrame:
    dedup = D.dedup_corpus(labelled, key="review_id", text_col="body")
    return D.split_dataset(dedup).select(F.col("review_id").alias("post_id"),
                                         F.col("body").alias("text"), "content", "label", "split",
                                         "fold")


def review_bundle(spark: SparkSession, tables_dir: str):
    """The stored naive Bayes bundle of the reviews, trained on first use."""
    folder = S.result_folder(spark, tables_dir, "train_review_model", ("reviews",))
    return load_bundle(spark, stored_once(spark, folder, "manifest", lambda path: train_and_store(
        review_training_set(spark, tables_dir), path)))


def train_review_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_bundle(spark, tables_dir).confusion_matrix
