"""Sentiment classifiers built as MLlib pipelines.

Every fitted model is a ``PipelineModel`` whose first stage is a
``SQLTransformer`` that applies this library's text rules to raw text, so a
stored model scores new text with exactly its own preprocessing.  Scoring is
a per-row JVM map: the vocabulary and coefficients (bounded by the vocabulary
size times the number of classes) are shipped to the executors by MLlib, and
the corpus is never shuffled.

Three families are trained distributed on sparse term vectors:

* multinomial naive Bayes (MLlib smooths the prior as well as the
  likelihoods), on counts or binary counts;
* softmax logistic regression on tf-idf, optionally class-weighted;
* linear SVM on tf-idf, one binary ``LinearSVC`` per class.  The binary
  models are applied directly as pipeline stages rather than through
  ``OneVsRestModel``, whose scoring runs Python per row.

Predictions are decided on probabilities rounded to 6 decimals, ties going
to the lowest label id (the alphabetically first label).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from damdamin.functions import text as T
from damdamin.operators.encoding import LabelEncoder
from damdamin.operators.features import Vocabulary, count_vectorizer, idf_scaler

TOKENS = "_tokens"
FEATURES = "_features"
TFIDF = "_tfidf"
NB = "naive_bayes"
LR = "logistic_regression"
SVM = "linear_svm"


def text_stage(text_col: str = "text") -> SQLTransformer:
    """Raw text column -> token array, as a storable pipeline stage."""
    return SQLTransformer(statement=f"SELECT *, {T.tokens_sql(text_col)} AS {TOKENS} FROM __THIS__")


def transformed(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` through a pipeline that begins with the text stage.  Rows that bring their words in
    ``TOKENS`` keep them: finding the words takes most of the time of scoring."""
    return PipelineModel(pipeline.stages[1:]).transform(df) if TOKENS in df.columns else pipeline.transform(df)


@dataclass
class SentimentModel:
    """A fitted pipeline with its encoder, vocabulary and settings."""
    family: str
    pipeline: PipelineModel
    encoder: LabelEncoder
    vocabulary: Vocabulary | None
    settings: dict = field(default_factory=dict)

    @property
    def labels(self):
        return self.encoder.labels

    def scores(self, df: DataFrame, keep_tokens: bool = False) -> DataFrame:
        """Adds ``_scores``: one raw score per label id (probabilities, or
        margins for the SVM); with ``keep_tokens`` also the model's
        ``tokens``."""
        out = transformed(self.pipeline, df)
        if keep_tokens:
            out = out.withColumn("tokens", F.col(TOKENS))
        if self.family == SVM:
            margins = [vector_to_array(F.col(f"_raw_{i}"))[1] for i in range(self.encoder.k)]
            out = out.withColumn("_scores", F.array(*margins))
        else:
            out = out.withColumn("_scores", vector_to_array(F.col("_probability")))
        internal = [c for c in out.columns if c.startswith("_") and c != "_scores"]
        return out.drop(*internal)

    def predict(self, df: DataFrame, keep_probabilities: bool = False,
                keep_tokens: bool = False) -> DataFrame:
        """Adds ``predicted`` (label) and ``score`` (its probability, or its
        margin for the SVM); optionally ``p_<label>`` per class.  One row out
        per row in; null or blank text is scored by the prior (or the bias)."""
        out = self.scores(df, keep_tokens)
        s = F.col("_scores")
        rounded = F.transform(s, lambda p: F.round(p, 6))
        idx = F.array_position(rounded, F.array_max(rounded)).cast("int")
        out = (out.withColumn("_idx", idx)
               .withColumn("predicted", F.element_at(F.array(*[F.lit(l) for l in self.labels]),
                                                     F.col("_idx")))
               .withColumn("score", F.element_at(s, F.col("_idx"))))
        if keep_probabilities:
            for i, l in enumerate(self.labels):
                out = out.withColumn(f"p_{l}", s[i])
        return out.drop("_scores", "_idx")


def _labelled(train: DataFrame, encoder: LabelEncoder, label_col: str) -> DataFrame:
    return encoder.encode(train, label_col, "_label_id", unknown="skip") \
        .withColumn("_label", F.col("_label_id").cast("double"))


def fit_naive_bayes(train: DataFrame, encoder: LabelEncoder, vocab: Vocabulary,
                    alpha: float = 1.0, binary: bool = False, text_col: str = "text",
                    label_col: str = "label", weight_col: str | None = None,
                    token_stages: tuple = ()) -> SentimentModel:
    """Multinomial naive Bayes on term counts (or 0/1 presence with
    ``binary``).  ``token_stages`` rewrite the tokens before they are counted.  MLlib's estimates: prior (n_c + a) / (N + K a) and
    likelihood (count + a) / (class tokens + a |V|)."""
    prep = PipelineModel(stages=[text_stage(text_col), *token_stages,
                                 count_vectorizer(vocab, TOKENS, FEATURES, binary=binary)])
    data = _labelled(transformed(prep, train), encoder, label_col)
    nb = NaiveBayes(featuresCol=FEATURES, labelCol="_label", smoothing=alpha,
                    modelType="multinomial", predictionCol="_prediction",
                    probabilityCol="_probability", rawPredictionCol="_raw")
    if weight_col:
        nb.setWeightCol(weight_col)
    model = nb.fit(data)
    pipeline = PipelineModel(stages=prep.stages + [model])
    return SentimentModel(NB, pipeline, encoder, vocab,
                          {"alpha": alpha, "binary": binary, "features": "counts"})


def fit_logistic_regression(train: DataFrame, encoder: LabelEncoder, vocab: Vocabulary,
                            reg: float = 0.01, max_iter: int = 50, text_col: str = "text",
                            label_col: str = "label", weight_col: str | None = None
                            ) -> SentimentModel:
    """Softmax regression (L2, ``reg``) on tf-idf features."""
    prep = PipelineModel(stages=[text_stage(text_col), count_vectorizer(vocab, TOKENS, FEATURES),
                                 idf_scaler(vocab, FEATURES, TFIDF)])
    data = _labelled(transformed(prep, train), encoder, label_col)
    lr = LogisticRegression(featuresCol=TFIDF, labelCol="_label", regParam=reg,
                            maxIter=max_iter, family="multinomial", elasticNetParam=0.0,
                            predictionCol="_prediction", probabilityCol="_probability",
                            rawPredictionCol="_raw")
    if weight_col:
        lr.setWeightCol(weight_col)
    model = lr.fit(data)
    return SentimentModel(LR, PipelineModel(stages=prep.stages + [model]), encoder, vocab,
                          {"reg": reg, "max_iter": max_iter, "features": "tfidf",
                           "weighted": bool(weight_col)})


def fit_linear_svm(train: DataFrame, encoder: LabelEncoder, vocab: Vocabulary,
                   reg: float = 0.01, max_iter: int = 50, text_col: str = "text",
                   label_col: str = "label", weight_col: str | None = None) -> SentimentModel:
    """One binary linear SVM per class (one versus rest) on tf-idf features;
    the class with the largest margin wins."""
    prep = PipelineModel(stages=[text_stage(text_col), count_vectorizer(vocab, TOKENS, FEATURES),
                                 idf_scaler(vocab, FEATURES, TFIDF)])
    data = _labelled(transformed(prep, train), encoder, label_col).persist()
    try:
        stages = []
        for i in range(encoder.k):
            binary = data.withColumn("_bin", (F.col("_label_id") == i).cast("double"))
            svc = LinearSVC(featuresCol=TFIDF, labelCol="_bin", regParam=reg, maxIter=max_iter,
                            predictionCol=f"_pred_{i}", rawPredictionCol=f"_raw_{i}")
            if weight_col:
                svc.setWeightCol(weight_col)
            stages.append(svc.fit(binary))
    finally:
        data.unpersist()
    return SentimentModel(SVM, PipelineModel(stages=prep.stages + stages), encoder, vocab,
                          {"reg": reg, "max_iter": max_iter, "features": "tfidf",
                           "weighted": bool(weight_col)})


FITTERS = {NB: fit_naive_bayes, LR: fit_logistic_regression, SVM: fit_linear_svm}


def naive_bayes_table(counts: DataFrame, labels: DataFrame, encoder: LabelEncoder,
                      vocab: Vocabulary, alpha: float = 1.0, key: str = "post_id") -> DataFrame:
    """The naive Bayes parameters as a long table (label, term, log_prior,
    log_likelihood), for every encoder label and vocabulary term, computed
    by distributed aggregation of a (key, term_id, tf) count table and a
    (key, label) table of training documents."""
    docs = labels.select(key, "label").filter(F.col("label").isin(*encoder.labels))
    class_docs = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    per_term = (counts.join(docs, key)
                .groupBy("label", "term_id").agg(F.sum("tf").alias("count_ct")))
    class_tokens = per_term.groupBy("label").agg(F.sum("count_ct").alias("tokens_c"))
    k, v = encoder.k, vocab.size
    grid = vocab.table.select("term", "term_id",
                              F.explode(F.array(*[F.lit(l) for l in encoder.labels])).alias("label"))
    n_total = F.sum("n_c").over(Window.partitionBy())
    priors = class_docs.select("label", (F.log((F.col("n_c") + alpha) / (n_total + k * alpha)))
                               .alias("log_prior"))
    stats = F.broadcast(priors.join(class_tokens, "label", "left").fillna(0, ["tokens_c"]))
    return (grid.join(per_term, ["label", "term_id"], "left").fillna(0, ["count_ct"])
            .join(stats, "label")
            .select("label", "term", "log_prior",
                    F.log((F.col("count_ct") + alpha) / (F.col("tokens_c") + alpha * v))
                    .alias("log_likelihood")))
