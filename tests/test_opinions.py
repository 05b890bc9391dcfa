"""Opinion over time, annotators, resampling and subwords against plain versions, on rows made up
for the tests."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from damdamin.operators import annotators as AN
from damdamin.operators import propagation
from damdamin.operators.analysis import log_odds_terms, reply_counts
from damdamin.operators.change_points import best_periods
from damdamin.operators.dataset import row_changes
from damdamin.operators.propagation import spread_labels
from damdamin.operators.resampling import f1_intervals
from damdamin.operators.subwords import learn_subwords, pieces_stage
from damdamin.operators.topics import topics_column
from damdamin.plans.label_jobs import weigh_annotators
from damdamin.plans.opinion_jobs import correct_shares, subtotals, true_shares

LABELS = ("negative", "neutral", "positive")
START = datetime(2024, 3, 1, 23, 50, tzinfo=timezone.utc)


def made_up_votes(rng, n_posts, accuracies):
    truth = [rng.choice(LABELS) for _ in range(n_posts)]
    votes = [(post, a, label if rng.random() < accuracies[a] else rng.choice(LABELS))
             for post, label in enumerate(truth) for a in rng.sample(range(len(accuracies)), 5)]
    return truth, votes


def test_reliable_annotators_are_told_from_careless_ones(spark, scratch_dir):
    accuracies = [0.95, 0.9, 0.9] + [0.1] * 9
    truth, votes = made_up_votes(random.Random(1), 1_500, accuracies)
    weigh_annotators(spark.createDataFrame(votes, "post_id long, annotator_id long, label string"), scratch_dir)
    rates = {(r["annotator_id"], r["actual"], r["given"]): r["rate"]
             for r in spark.read.parquet(f"{scratch_dir}/rates").collect()}
    for a, accuracy in enumerate(accuracies):
        assert np.mean([rates[a, l, l] for l in LABELS]) == pytest.approx(accuracy + (1 - accuracy) / 3, abs=0.1)
        assert all(sum(rates[a, c, l] for l in LABELS) == pytest.approx(1) for c in LABELS)
    found = {r["post_id"]: r["label"] for r in spark.read.parquet(f"{scratch_dir}/labels").collect()}
    counts = defaultdict(Counter)
    for post, _, label in votes:
        counts[post][label] += 1
    majority = sum(min(c, key=lambda l: (-c[l], l)) == truth[post] for post, c in counts.items())
    assert sum(found[post] == label for post, label in enumerate(truth)) > majority + 100


def test_reliability_equals_the_plain_rounds(spark):
    _, votes = made_up_votes(random.Random(2), 40, [0.9, 0.5, 0.7, 0.8, 0.6, 0.9])
    votes = [v for v in votes if v[2] != "neutral" or v[0] % 3]
    by_post = defaultdict(list)
    for post, a, label in votes:
        by_post[post].append((a, LABELS.index(label)))
    p = {post: np.bincount([l for _, l in v], minlength=3) / len(v) for post, v in by_post.items()}
    for _ in range(4):
        n = np.zeros((6, 3, 3))
        for post, v in by_post.items():
            for a, given in v:
                n[a, :, given] += p[post]
        pooled = n.sum(axis=0)
        rates = (n + 10 * pooled / pooled.sum(axis=1, keepdims=True)) / (n.sum(axis=2, keepdims=True) + 10)
        mean = sum(p.values()) / len(p)
        odds = {post: mean * np.prod([rates[a, :, given] for a, given in v], axis=0) for post, v in by_post.items()}
        p = {post: o / o.sum() for post, o in odds.items()}
    grouped = AN.grouped_votes(spark.createDataFrame(votes, "post_id long, annotator_id long, label string"), LABELS)
    model = AN.learn_reliability(grouped, np.arange(6), list(LABELS), rounds=4)
    assert np.allclose(model.rates, rates)
    for r in AN.most_probable_labels(grouped, model).collect():
        assert r["probability"] == pytest.approx(p[r["post_id"]].max())


def test_tokens_are_worked_out_once_for_their_topics(spark):
    # A word that changes each time it is worked out can have both topics or none.
    coin = F.array(F.when(F.expr("rand() < 0.5"), "a").otherwise("b"))
    topics = spark.range(200).select(topics_column(coin, {"x": ["a"], "y": ["b"]}).alias("t")).collect()
    assert {tuple(r.t) for r in topics} == {("x",), ("y",)}


def test_periods_are_the_best_of_all_cuts():
    rng = random.Random(5)

    def cost(n, k):
        return -sum(x * math.log(x / n) for x in (k, n - k) if x)
    for _ in range(60):
        days = [(n, rng.randint(0, n)) for n in (rng.randint(1, 9) for _ in range(rng.randint(1, 8)))]
        penalty = 2 * math.log(sum(n for n, _ in days)) * rng.choice([0.2, 1])
        options = []
        for r in range(len(days)):
            for cuts in combinations(range(1, len(days)), r):
                parts = list(zip((0, *cuts), (*cuts, len(days))))
                total = sum(cost(*map(sum, zip(*days[a:b]))) + penalty for a, b in parts)
                options.append((round(total, 7), len(parts), parts))
        assert best_periods(*map(np.array, zip(*days)), penalty) == min(options)[2]


def test_a_lasting_shift_is_found():
    n = np.full(200, 20)
    assert best_periods(n, np.where(np.arange(200) < 90, 4, 12), 2 * np.log(n.sum())) == [(0, 90), (90, 200)]


def test_subtotals_tell_nulls_from_totals(spark):
    tagged = spark.createDataFrame(
        [("ALL", "x", "tl", "m", "negative"), ("p", "x", "tl", "m", "negative"), ("q", "x", "tl", "m", "negative"),
         ("ALL", "y", "tl", "m", "neutral"), ("p", "y", "tl", "m", "neutral")],
        "topic string, platform string, lang string, month string, predicted string")
    rows = {(r["platform"], r["lang"], r["topic"], r["month"]): (r["n"], r["neg_share"]) for r in subtotals(tagged).collect()}
    assert rows[None, None, None, None] == (2, 0.5) and rows[None, None, "p", None] == (2, 0.5)
    assert rows["x", None, "q", None] == (1, 1.0) and rows["y", "tl", None, "m"] == (1, 0.0)
    assert len(rows) == 12 + 12 + 8


def test_corrected_shares_undo_known_errors(spark):
    rates = np.array([[0.8, 0.1, 0.1], [0.2, 0.7, 0.1], [0.1, 0.2, 0.7]])
    truth = np.array([[0.5, 0.3, 0.2], [1.0, 0.0, 0.0], [0.0, 0.4, 0.6]])
    assert np.allclose(true_shares(truth @ rates * 1_000, rates), truth, atol=1e-3)
    counts = spark.createDataFrame([("p", "negative", 8), ("p", "neutral", 1), ("p", "positive", 1)],
                                   "topic string, predicted string, n long")
    rows = {r["label"]: r for r in correct_shares(counts, rates, ("topic",)).collect()}
    assert [rows[l]["predicted_share"] for l in LABELS] == [0.8, 0.1, 0.1]
    assert [round(rows[l]["corrected_share"], 3) for l in LABELS] == [1.0, 0.0, 0.0]


def test_intervals_equal_weighted_scores(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice("ab"), rng.choice("ab"), "a") for i in range(60)]

    def f1(weights, column):
        found = []
        for l in "ab":
            hit = sum(w for w, r in zip(weights, rows) if r[1] == r[column] == l)
            total = sum(w * ((r[1] == l) + (r[column] == l)) for w, r in zip(weights, rows))
            found.append(2 * hit / total if total else 0.0)
        return sum(found) / 2

    def weight(r, i):
        u, below, k = int(hashlib.md5(f"{r}:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32, 0.0, 0
        while u >= (below := below + 1 / math.factorial(k)) / math.e:
            k += 1
        return k
    draws = [[weight(r, i) for i, *_ in rows] for r in range(1, 41)]
    found = {r["model"]: r for r in f1_intervals(spark.createDataFrame(
        rows, "post_id long, label string, m string, base string"), ["m", "base"], ("a", "b"), "base", 40, tail=3).collect()}
    scores = sorted(f1(w, 2) for w in draws)
    diffs = sorted(f1(w, 2) - f1(w, 3) for w in draws)
    m = found["m"]
    assert [m[c] for c in ("macro_f1", "low", "high", "diff_low", "diff_high")] == pytest.approx(
        [f1([1] * 60, 2), scores[2], scores[-3], diffs[2], diffs[-3]])
    assert (found["base"]["diff"], found["base"]["is_different"]) == (0.0, False)


def test_subwords_equal_plain_merging(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice(["ma", "ka", "an", "a", "aa", "nag", "ñ", "-", "b", "ba"]) for _ in range(rng.randint(1, 5)))
             for _ in range(150)]
    tokens = rng.choices(words, k=900)
    split, expected = [list(t) for t in tokens], []
    while len(expected) < 60:
        pairs = Counter(p for t in split for p in zip(t, t[1:]))
        (left, right), n = min(pairs.items(), key=lambda x: (-x[1], x[0]), default=((None, None), 0))
        if n < 2:
            break
        expected.append((left, right, n))
        for t in split:
            i = 0
            while i < len(t) - 1:
                if (t[i], t[i + 1]) == (left, right):
                    t[i:i + 2] = [left + right]
                i += 1
    assert learn_subwords(spark.createDataFrame([(t,) for t in tokens], "token string"), 60) == expected
    rows = spark.createDataFrame([(1, tokens), (2, []), (3, ["can't", "𝒳"])], "id int, tokens array<string>")
    cut = {r["id"]: r["tokens"] for r in pieces_stage([e[:2] for e in expected], "tokens").transform(rows).collect()}
    assert cut[1] == [piece for t in split for piece in t] and cut[2] == []
    assert "".join(cut[3]) == "can't𝒳" and cut[3][-1] == "𝒳"
    plain = pieces_stage([("n", "'"), ("n'", "t")], "tokens").transform(rows.where("id = 3")).first()
    assert plain["tokens"] == ["c", "a", "n't", "𝒳"]


def test_labels_spread_through_unlabelled_texts(spark):
    texts = {1: "ganda sarap", 2: "sarap linis", 3: "linis bango", 4: "pangit bulok", 5: "bulok dumi", 6: "walang katulad"}
    found = {r["key"]: (r["label"], r["score"]) for r in spread_labels(
        spark.createDataFrame([(k, t.split()) for k, t in texts.items()], "key long, tokens array<string>"),
        spark.createDataFrame([(1, "positive"), (4, "negative")], "key long, label string"), LABELS).collect()}
    assert found[1] == ("positive", 1.0) and found[4] == ("negative", 1.0) and found[6] == (None, None)
    assert [found[k][0] for k in (2, 3, 5)] == ["positive", "positive", "negative"]


def test_changes_count_repeated_rows(spark):
    schema = "content string, label string"
    before = spark.createDataFrame([("a", "x")] * 3 + [("b", "x"), (None, "y")], schema)
    after = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), (None, "y"), (None, "y")], schema)
    assert {tuple(r) for r in row_changes(before, after).collect()} == {("a", "x", 3, 1), ("a", "y", 0, 1), (None, "y", 1, 2)}
    assert row_changes(before, before).count() == 0


def test_terms_are_counted_once_for_both_ends(spark):
    docs = spark.createDataFrame([("negative", ["pangit", "bulok"]), ("positive", ["ganda"])] * 3,
                                 "label string, tokens array<string>")
    found = log_odds_terms(docs, "tokens", "label", "negative", "positive", 1, 1)
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r["side"], r["term"]) for r in found.collect()} == {("negative", "bulok"), ("positive", "ganda")}


def test_rows_are_hashed_once_per_resample(spark):
    rows = spark.createDataFrame([(1, "a", "a"), (2, "b", "a")], "post_id long, label string, m string")
    plan = f1_intervals(rows, ["m"], ("a", "b"), "m", 30, tail=1)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") == 1


def test_labels_spread_the_same_with_more_words_than_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(propagation, "BROADCAST_WORDS", 0)
    test_labels_spread_through_unlabelled_texts(spark)


def test_replies_are_counted_with_posts_scored_once(spark):
    rng = random.Random(5)
    posts = {i: (rng.choice([None, 1, 2, rng.randrange(60)]), rng.choice(LABELS)) for i in range(50)}
    rows = spark.createDataFrame([(i, *p) for i, p in posts.items()] + [(None, 1, "neutral"), (99, None, "neutral")],
                                 "post_id long, parent_id long, predicted string")
    found = reply_counts(rows, LABELS)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    expected = Counter((posts[parent][1], label) for parent, label in [*posts.values(), (1, "neutral")] if parent in posts)
    assert {(r["parent_predicted"], r["reply_predicted"]): r["n"] for r in found.collect()} == expected
