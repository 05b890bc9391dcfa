"""Similarity search on small tables built here, checked against brute force
computed in plain Python."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from damdamin.operators import exploration as X
from damdamin.operators import features


def _weights(docs):
    return [(d, t, float(w)) for d, vec in docs.items() for t, w in vec.items()]


def _brute_top_k(query, reference, k):
    out = {}
    for q, qv in query.items():
        qn = math.sqrt(sum(w * w for w in qv.values()))
        scored = []
        for r, rv in reference.items():
            rn = math.sqrt(sum(w * w for w in rv.values()))
            if qn == 0 or rn == 0:
                continue
            dot = sum(w * rv.get(t, 0.0) for t, w in qv.items())
            if dot > 0:
                scored.append((round(dot / (qn * rn), 9), r, dot / (qn * rn)))
        scored.sort(key=lambda x: (-x[0], x[1]))
        for rank, (_, r, c) in enumerate(scored[:k], start=1):
            out[(q, rank)] = (r, c)
    return out


def test_every_term_counts_in_topics_of_fixed_size(spark):
    n = features.DEFAULT_SIZE + 50
    words = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: i.cast("string"))
    counts = X.hashed_counts(spark.range(1).select(F.col("id").alias("post_id"), words.alias("tokens")), 1 << 10)
    vector = counts.first()["_counts"]
    assert vector.size == 1 << 10 and vector.values.sum() == n


def test_topics_are_named_by_their_words(spark):
    docs = spark.createDataFrame([(i, (["ganda", "linis"] if i % 2 else ["utang", "buwis"]) * 5) for i in range(60)],
                                 "post_id long, tokens array<string>")
    words, mixes = X.lda_topics(docs, k=2, n_words=2, n_features=256)
    named = [(r["topic"], r["rank"], r["term"]) for r in words.collect()]
    assert {r[:2] for r in named} == {(0, 1), (0, 2), (1, 1), (1, 2)}
    assert {r[2] for r in named} <= {"ganda", "linis", "utang", "buwis"}
    assert sorted(r["post_id"] for r in mixes.collect()) == list(range(60))
