"""Unsupervised views of the posts: k-means clusters of tf-idf content and
latent topics (LDA) of term counts, both trained distributed by MLlib.

MLlib keeps the centroids and the topic-term matrix on the driver.  Centroids are over a fitted
``Vocabulary``, whose size is capped.  Topics are over a fixed number of hashed terms, so every
term takes part however many there are.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from damdamin.functions.text import explode_items
from damdamin.operators.features import Vocabulary, count_vectorizer, idf_scaler
from damdamin.plans.store import checkpointed


def _counts(docs: DataFrame, vocab: Vocabulary, tokens_col: str) -> DataFrame:
    return count_vectorizer(vocab, tokens_col, "_counts").transform(docs)


def documents_with_weight(docs: DataFrame, vocab: Vocabulary, key: str = "post_id",
                          tokens_col: str = "tokens") -> DataFrame:
    """Keys of documents holding at least one vocabulary term of non-zero
    idf, i.e. with a non-zero tf-idf vector."""
    weighted = vocab.table.where(F.col("idf") > 0).select("term")
    words = explode_items(docs, [key], F.array_distinct(F.col(tokens_col)), "term")
    return words.join(F.broadcast(weighted), "term").select(key).distinct()


def kmeans_clusters(docs: DataFrame, vocab: Vocabulary, k: int = 10, key: str = "post_id",
                    tokens_col: str = "tokens", seed: int = 7, max_iter: int = 30
                    ) -> DataFrame:
    """(key, cluster) for every document with a non-zero tf-idf vector, by
    k-means under cosine distance on L2-normalised tf-idf (spherical
    k-means): each document goes to the centroid of highest cosine."""
    docs = checkpointed(docs.select(key, tokens_col))  # read by each step below
    nonzero = docs.join(documents_with_weight(docs, vocab, key, tokens_col), key, "left_semi")
    feats = idf_scaler(vocab, "_counts", "_tfidf").transform(_counts(nonzero, vocab, tokens_col))
    unit = Normalizer(p=2.0, inputCol="_tfidf", outputCol="_unit").transform(feats) \
        .select(key, "_unit")
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_unit",
                   predictionCol="cluster", distanceMeasure="cosine").fit(unit)
    return model.transform(unit).select(key, F.col("cluster").cast("int"))


def _feature(term, n_features: int):
    """The feature of a term, as the text of a number below ``n_features``."""
    return F.pmod(F.xxhash64(term), F.lit(n_features)).cast("string")


def hashed_counts(docs: DataFrame, n_features: int, key: str = "post_id", tokens_col: str = "tokens") -> DataFrame:
    """Counts of all terms of each document, by feature: key, ``_counts``."""
    counter = CountVectorizerModel.from_vocabulary([str(i) for i in range(n_features)], inputCol="_features",
                                                   outputCol="_counts")
    features = F.transform(tokens_col, lambda t: _feature(t, n_features))
    return counter.transform(docs.select(key, features.alias("_features"))).select(key, "_counts")


def lda_topics(docs: DataFrame, k: int = 10, key: str = "post_id", tokens_col: str = "tokens", seed: int = 7,
               max_iter: int = 20, n_words: int = 10, n_features: int = 1 << 16):
    """Fit LDA (online variational Bayes) on counts of hashed terms.  Returns
    (topic words: topic, rank, term, weight; document mixes: key, topic,
    weight, topic_mix) where ``topic`` in the mixes is the document's
    dominant topic.  A feature is named by its most frequent term."""
    # Kept, as each iteration reads the counts again.
    docs = checkpointed(docs.select(key, tokens_col))
    used = checkpointed(hashed_counts(docs, n_features, key, tokens_col))
    model = LDA(k=k, seed=seed, maxIter=max_iter, optimizer="online", featuresCol="_counts",
                topicDistributionCol="_mix").fit(used)
    top = (model.describeTopics(n_words)
           .select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")))
           .select("topic", (F.col("pos") + 1).cast("int").alias("rank"),
                   F.col("col.termIndices").cast("string").alias("feature"), F.col("col.termWeights").alias("weight")))
    features = F.broadcast(top.select("feature").distinct())  # k * n_words rows at most
    names = (explode_items(docs, [], tokens_col, "term")
             .withColumn("feature", _feature("term", n_features))
             .join(features, "feature").groupBy("feature", "term").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("feature").agg(F.min_by("term", F.struct(-F.col("n"), "term")).alias("term")))
    words = top.join(names, "feature").select("topic", "rank", "term", "weight")
    mix = vector_to_array(F.col("_mix"))
    # Documents without a term get an all-zero mix and are left out.
    mixes = model.transform(used).select(
        key, (F.array_position(mix, F.array_max(mix)) - 1).cast("int").alias("topic"),
        F.array_max(mix).alias("weight"), mix.alias("topic_mix")).where(F.col("weight") > 0)
    return words, mixes
