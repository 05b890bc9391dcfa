"""Unit tests on small hand-written Tagalog inputs: text rules, training
data, naive Bayes, metrics, topics and edge cases.  The sentences are made
up for the tests and have not been reviewed by a native speaker."""

import math

import pytest
from pyspark.sql import functions as F

from damdamin.functions import text as T
from damdamin.operators import analysis as A
from damdamin.operators import dataset as D
from damdamin.operators import evaluation as E
from damdamin.operators import topics as TP
from damdamin.operators.encoding import NothingToLearn, fit_label_encoder
from damdamin.operators.features import fit_vocabulary, term_counts, tfidf_weights
from damdamin.operators.models import fit_naive_bayes

RAW_TEXTS = [
    (1, "Ang GANDAAAAA!!! https://example.com/a @juan #Halalan2022", ["ang", "gandaaa", "halalan2022"]),
    (2, "Mag-aaral ako’y taga-Parañaque", ["mag-aaral", "ako'y", "taga-parañaque"]),
    (3, "10000 piso, araw-araw", ["10000", "piso", "araw-araw"]),
    (4, "maaari", ["maaari"]),
    (5, "email ana@example.com", ["email"]),
    (6, "!!! ❤️", []),
    (7, None, []),
    (8, "  Grabeeeee   ang\tpila\n\nsa   MRT  ", ["grabeee", "ang", "pila", "sa", "mrt"]),
]

TRAIN = [
    (1, "maganda ang serbisyo", "positive"),
    (2, "maganda ang produkto", "positive"),
    (3, "pangit ang serbisyo", "negative"),
    (4, "hindi maganda ang pamamahala", "negative"),
    (5, "bukas ang halalan", "neutral"),
]


@pytest.fixture(scope="module")
def train_df(spark):
    return spark.createDataFrame(TRAIN, "post_id long, text string, label string")


def test_tokens_keep_tagalog_words_and_drop_noise(spark):
    df = spark.createDataFrame([(i, t) for i, t, _ in RAW_TEXTS], "post_id long, text string")
    got = {r.post_id: r.tokens for r in df.select("post_id", T.tokenize("text").alias("tokens")).collect()}
    for i, _, expected in RAW_TEXTS:
        assert got[i] == expected, i


def test_normalize_is_idempotent_and_keeps_null(spark):
    df = spark.createDataFrame([(i, t) for i, t, _ in RAW_TEXTS], "post_id long, text string")
    once = df.select("post_id", T.normalize("text").alias("n"))
    twice = once.select("post_id", T.normalize("n").alias("n2"), "n")
    for r in twice.collect():
        assert r.n == r.n2
    assert once.where("post_id = 7").first().n is None


def test_stopwords_keep_negators_and_bigrams(spark):
    df = spark.createDataFrame([(1, "hindi maganda ang serbisyo ang")], "post_id long, text string")
    toks = T.remove_stopwords(T.tokenize("text"))
    r = df.select(toks.alias("t"), T.ngrams(toks, 2).alias("g")).first()
    assert r.t == ["hindi", "maganda", "serbisyo"]
    assert r.g == ["hindi", "maganda", "serbisyo", "hindi maganda", "maganda serbisyo"]


def test_tokens_are_worked_out_once_for_their_ngrams(spark):
    # Each uuid() differs, so pairs only fit the words if those were worked out once.
    words = F.array(F.expr("uuid()"), F.expr("uuid()"))
    found = spark.range(20).select(T.ngrams(words, 2).alias("g")).collect()
    assert all(r.g[2] == f"{r.g[0]} {r.g[1]}" for r in found)


def test_ngrams_of_short_lists(spark):
    df = spark.createDataFrame([([],), (["isa"],), (["a", "a", "a"],)], "t array<string>")
    got = [r.g for r in df.select(T.ngrams("t", 3).alias("g")).collect()]
    assert got == [[], ["isa"], ["a", "a", "a", "a a", "a a", "a a a"]]


def test_split_hash_is_stable(spark, train_df):
    withc = D.with_content(train_df)
    got = {r.post_id: r.h for r in withc.select("post_id", (D.split_hash(F.col("content")) % 100)
                                                 .alias("h")).collect()}
    assert got == {1: 91, 2: 14, 3: 79, 4: 79, 5: 46}


def test_split_is_independent_of_partitioning(spark, train_df):
    a = D.split_dataset(D.with_content(train_df)).select("post_id", "split", "fold")
    b = D.split_dataset(D.with_content(train_df.repartition(3))).select("post_id", "split", "fold")
    assert sorted(a.collect()) == sorted(b.collect())


def test_encoder_weights_and_vocabulary(spark, train_df):
    enc = fit_label_encoder(train_df)
    assert enc.labels == ("negative", "neutral", "positive")
    w = {r.label: r.weight for r in D.class_weights(train_df).collect()}
    assert w["negative"] == pytest.approx(5 / 6) and w["neutral"] == pytest.approx(5 / 3)
    vocab = fit_vocabulary(train_df.withColumn("tokens", T.tokenize("text")), "tokens", 1)
    assert vocab.size == 9
    assert vocab.terms[:3] == ("ang", "maganda", "serbisyo")
    assert vocab.idf[0] == pytest.approx(0.0)
    assert vocab.idf[1] == pytest.approx(0.405465, abs=1e-6)
    assert vocab.idf[2] == pytest.approx(0.693147, abs=1e-6)


def test_naive_bayes_probabilities(spark, train_df):
    enc = fit_label_encoder(train_df)
    vocab = fit_vocabulary(train_df.withColumn("tokens", T.tokenize("text")), "tokens", 1)
    model = fit_naive_bayes(train_df, enc, vocab, 1.0)
    probe = spark.createDataFrame(
        [(1, "maganda produkto"), (2, "pangit pamamahala"), (3, "bukas halalan"),
         (4, "hindi maganda"), (5, "zzz"), (6, None)], "post_id long, text string")
    out = {r.post_id: r for r in model.predict(probe, keep_probabilities=True).collect()}
    expected = {
        1: (0.199763, 0.118378, 0.681859, "positive"),
        2: (0.632615, 0.187441, 0.179944, "negative"),
        3: (0.145380, 0.689210, 0.165410, "neutral"),
        4: (0.465196, 0.137836, 0.396968, "negative"),
        5: (0.375000, 0.250000, 0.375000, "negative"),
        6: (0.375000, 0.250000, 0.375000, "negative"),
    }
    for i, (pn, pu, pp, label) in expected.items():
        r = out[i]
        assert (r.p_negative, r.p_neutral, r.p_positive) == pytest.approx((pn, pu, pp), abs=1e-6)
        assert r.predicted == label, i


def test_counts_and_tfidf_long_tables(spark, train_df):
    docs = train_df.withColumn("tokens", T.tokenize("text"))
    vocab = fit_vocabulary(docs, "tokens", 1)
    counts = term_counts(docs, vocab)
    assert counts.agg(F.sum("tf")).first()[0] == sum(len(t.split()) for _, t, _ in TRAIN)
    weights = {(r.post_id, r.term_id): r.weight for r in tfidf_weights(counts, vocab).collect()}
    assert weights[(1, 0)] == pytest.approx(0.0)
    assert weights[(1, 2)] == pytest.approx(math.log(6 / 3))


PREDICTIONS = ([("negative", "negative")] * 3 + [("negative", "positive")]
               + [("neutral", "negative"), ("neutral", "positive")]
               + [("positive", "negative")] + [("positive", "positive")] * 3)


def test_confusion_matrix_and_metrics(spark):
    pred = spark.createDataFrame([(i, a, p) for i, (a, p) in enumerate(PREDICTIONS)]
                                 + [(99, None, "positive")],
                                 "post_id long, label string, predicted string")
    cells = E.confusion_matrix(pred, ("negative", "neutral", "positive"))
    got = {(r.actual, r.predicted): (r.n, r.row_share) for r in cells.collect()}
    assert len(got) == 9
    assert got[("neutral", "neutral")] == (0, 0.0)
    assert sum(n for n, _ in got.values()) == 10
    m = {(r.scope, r.label, r.metric): r.value for r in E.evaluate(cells).collect()}
    assert m[("overall", None, "accuracy")] == pytest.approx(0.6)
    assert m[("macro", None, "f1")] == pytest.approx(0.444444, abs=1e-6)
    assert m[("weighted", None, "f1")] == pytest.approx(0.533333, abs=1e-6)
    assert m[("label", "neutral", "precision")] == 0.0


def test_unseen_label_joins_the_axes(spark):
    pred = spark.createDataFrame([(1, "mixed", "negative"), (2, "negative", "negative")],
                                 "post_id long, label string, predicted string")
    cells = E.confusion_matrix(pred, ("negative", "positive"))
    assert {r.actual for r in cells.collect()} == {"mixed", "negative", "positive"}


def test_topics_and_trailing_counts(spark, train_df):
    kw = spark.createDataFrame([("business", "serbisyo"), ("business", " Produkto "),
                                ("politics", "pamamahala"), ("politics", "halalan"),
                                ("politics", "serbisyo"), ("politics", "serbisyo")],
                               "topic string, keyword string")
    docs = train_df.withColumn("tokens", T.tokenize("text"))
    tagged = TP.tag_topics(docs, kw)
    by = {}
    for r in tagged.collect():
        by.setdefault(r.topic, set()).add(r.post_id)
    assert by == {"business": {1, 2, 3}, "politics": {1, 3, 4, 5}}
    dist = {(r.topic, r.label): r.share for r in
            A.sentiment_distribution(tagged, ("topic",), label_col="label").collect()}
    assert dist[("business", "positive")] == pytest.approx(2 / 3)
    assert dist[("politics", "negative")] == pytest.approx(0.5)
    days = {1: "2024-01-01", 2: "2024-01-07", 3: "2024-01-01", 4: "2024-01-08", 5: "2024-01-08"}
    dated = train_df.withColumn("post_date", F.to_date(
        F.element_at(F.create_map(*[x for k, v in days.items() for x in (F.lit(k), F.lit(v))]),
                     F.col("post_id"))))
    trend = {(str(r.day), r.label): r.trailing_n for r in
             A.sentiment_trend(dated, "post_date", label_col="label", days=7).collect()}
    assert trend[("2024-01-07", "positive")] == 2
    assert trend[("2024-01-08", "negative")] == 1


def test_no_keyword_gives_other(spark):
    kw = spark.createDataFrame([("politics", "halalan")], "topic string, keyword string")
    docs = spark.createDataFrame([(1, "wala dito"), (2, None)], "post_id long, text string") \
        .withColumn("tokens", T.tokenize("text"))
    assert {(r.post_id, r.topic) for r in TP.tag_topics(docs, kw).collect()} == \
        {(1, "other"), (2, "other")}


def test_tag_topics_adds_one_overall_row_per_document(spark):
    kw = spark.createDataFrame([("politics", "halalan"), ("business", "tindahan"),
                                ("politics", "senado")], "topic string, keyword string")
    rows = [(1, "halalan sa senado"), (2, "tindahan at halalan"), (3, "wala"), (4, None)]
    docs = spark.createDataFrame(rows, "post_id long, text string") \
        .withColumn("tokens", T.tokenize("text"))
    got = sorted((r.post_id, r.topic) for r in TP.tag_topics(docs, kw, also="ALL").collect())
    assert got == [(1, "ALL"), (1, "politics"), (2, "ALL"), (2, "business"), (2, "politics"),
                   (3, "ALL"), (3, "other"), (4, "ALL"), (4, "other")]


def test_dedup_keeps_lowest_id_and_drops_conflicts(spark):
    rows = [(5, "Maganda!", "positive"), (2, "maganda", "positive"),
            (3, "pangit", "negative"), (4, "PANGIT", "positive"), (6, "   ", "neutral")]
    df = spark.createDataFrame(rows, "post_id long, text string, label string")
    got = {r.content: (r.post_id, r.n_copies) for r in D.dedup_corpus(df).collect()}
    assert got == {"maganda": (2, 2)}


def test_labelled_texts_are_grouped_without_their_words(spark):
    docs = spark.createDataFrame([(1, "Maganda!"), (2, "maganda"), (3, "..."), (4, "pangit")], "post_id long, text string")
    labels = spark.createDataFrame([(i, "positive") for i in (1, 2, 3)], "post_id long, label string")
    found = D.dedup_corpus(D.attach_labels(docs, labels))
    plan = found._jdf.queryExecution()
    assert "tokens" not in plan.optimizedPlan().toString()
    assert "ShuffledHashJoin" in plan.executedPlan().toString()
    assert [(r.post_id, r.n_copies) for r in found.collect()] == [(1, 2)]


def test_filter_corpus_drops_blank_and_short(spark):
    from damdamin.operators.corpus import filter_corpus
    rows = [(1, " TL ", "sapat na haba ito"), (2, "tl", "   "), (3, "tl", None),
            (4, None, "sapat na haba ito"), (5, "en", "sapat na haba ito"), (6, "taglish", "maikli")]
    df = spark.createDataFrame(rows, "post_id long, lang string, text string")
    kept = [r.post_id for r in filter_corpus(df, 10, ("tl", "taglish")).collect()]
    assert kept == [1]


def test_encoder_errors_and_policies(spark, train_df):
    enc = fit_label_encoder(train_df)
    df = spark.createDataFrame([(1, "positive"), (2, "mixed")], "post_id long, label string")
    assert enc.encode(df, unknown="skip").count() == 1
    kept = {r.post_id: r.label_id for r in enc.encode(df, unknown="keep").collect()}
    assert kept == {1: 2, 2: 3}
    assert enc.decode(enc.encode(df, unknown="keep")).where("post_id = 2").first().decoded is None
    with pytest.raises(Exception):
        enc.encode(df).collect()
    with pytest.raises(ValueError):
        fit_label_encoder(train_df.where("label = 'positive'"))


def test_empty_vocabulary_is_an_error(spark, train_df):
    with pytest.raises(ValueError):
        fit_vocabulary(train_df.withColumn("tokens", T.tokenize("text")), "tokens", 50)


def test_vocabulary_of_many_equal_terms(spark):
    words = [f"w{i:03}" for i in range(200)]
    docs = spark.createDataFrame([(words,), (words + ["z"],), (["z", "a"],), (["z"],), (["a"],), (["b"],)],
                                 "tokens array<string>")
    vocab = fit_vocabulary(docs, "tokens", 1, size=120)
    assert vocab.terms == ("z", "a", *words[:118])
    whole = fit_vocabulary(docs, "tokens", 1)
    for min_df in (1, 2, 3):
        part, own = whole.at_least(min_df), fit_vocabulary(docs, "tokens", min_df)
        assert (part.terms, part.idf) == (own.terms, own.idf)
        assert sorted(part.table.collect()) == sorted(own.table.collect())
    with pytest.raises(NothingToLearn):
        whole.at_least(4)
