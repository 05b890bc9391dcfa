"""Fitting a sentiment model of any family, testing it and storing its bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from damdamin.functions import text as T
from damdamin.operators import dataset as D
from damdamin.operators import evaluation as E
from damdamin.operators import models as M
from damdamin.operators.encoding import fit_label_encoder
from damdamin.operators.features import Vocabulary, fit_vocabulary
from damdamin.operators.subwords import pieces_stage
from damdamin.plans.bundle import save_bundle


def split(df: DataFrame, *names) -> DataFrame:
    return df.where(F.col("split").isin(*names))


def with_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", T.content_tokens("content"))


def with_words(df: DataFrame) -> DataFrame:
    """Rows of a training set with their words, taken from ``content``, for a model to read."""
    return df.withColumn(M.TOKENS, T.content_tokens("content"))


def fit_model(train: DataFrame, family: str = M.NB, min_df: int = 5, alpha: float = 1.0,
              reg: float = 0.01, max_iter: int = 50, binary: bool = False,
              weighted: bool = False, vocab: Vocabulary | None = None,
              joins: list[tuple[str, str]] | None = None) -> M.SentimentModel:
    """Fit encoder, vocabulary and one model family on training rows that
    carry ``text``, ``content`` and ``label``.

    ``vocab`` is a vocabulary of the same rows with ``min_df`` or less, if there is one already.
    With ``joins``, naive Bayes reads the pieces of words that these joins make."""
    if joins is not None and family != M.NB:
        raise ValueError("only naive Bayes reads pieces of words")
    encoder = fit_label_encoder(train)
    if vocab is None:
        words = with_tokens(train)
        vocab = fit_vocabulary(words if joins is None else pieces_stage(joins, "tokens").transform(words),
                               "tokens", min_df)
    vocab = vocab.at_least(min_df)
    weight_col, train = None, with_words(train)
    if weighted:
        train = D.with_class_weights(train, D.class_weights(train))
        weight_col = "weight"
    if family == M.NB:
        model = M.fit_naive_bayes(train, encoder, vocab, alpha, binary=binary, weight_col=weight_col,
                                  token_stages=() if joins is None else (pieces_stage(joins, M.TOKENS),))
    elif family == M.LR:
        model = M.fit_logistic_regression(train, encoder, vocab, reg, max_iter, weight_col=weight_col)
    elif family == M.SVM:
        model = M.fit_linear_svm(train, encoder, vocab, reg, max_iter, weight_col=weight_col)
    else:
        raise ValueError(f"unknown model family {family!r}")
    model.settings.update({"min_df": min_df} | ({} if joins is None else {"joins": joins}))
    return model


def train_and_store(training: DataFrame, bundle_path: str, **settings) -> tuple:
    """Fit on the train split, test on the test split, store the bundle;
    returns (model, confusion cells, part counts)."""
    train = split(training, "train")
    model = fit_model(train, **settings)
    pred = model.predict(with_words(split(training, "test")))
    cells = E.confusion_matrix(pred, model.labels)
    counts = save_bundle(model, train, cells, bundle_path)
    return model, training.sparkSession.read.parquet(f"{bundle_path}/confusion_matrix"), counts
