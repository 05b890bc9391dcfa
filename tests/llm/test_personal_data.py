"""Personal data: the rules against plain patterns, the added spans on texts held out.

All addresses and numbers here are made up for the tests.
"""

import random
import re

import pytest

from damdamin.llm.personal_data import KINDS, candidates, rule_spans, train, variants, with_personal_data, written

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+",
            "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
ODD = ["@", ".", "-", "+", " ", "a", "1", "25", "4111", "1111", "(", ")", "a@b.c", ".1", "é", "\n", "🙂"]


def holds(kind, span):
    digits = [int(c) for c in span if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in span.split("."))
    if kind == "card":
        sums = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(sums) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_rules_equal_the_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice(ODD) for _ in range(rng.randint(0, 25)))
        expected = [(kind, *m.span()) for kind in KINDS for m in re.finditer(PATTERNS[kind], text)
                    if holds(kind, m.group())]
        assert rule_spans(text) == sorted(expected, key=lambda s: s[1])


def card(rng):
    digits = [4, *(rng.randrange(10) for _ in range(14))]
    return "".join(map(str, digits + [next(d for d in range(10) if holds("card", "".join(map(str, [*digits, d]))))]))


def made_up(rng, kind):
    return {"email": lambda: f"{rng.choice(['ana', 'jo.cruz', 'x9'])}{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
            "ip": lambda: ".".join(str(rng.randrange(10, 255)) for _ in range(4)), "card": lambda: card(rng),
            "phone": lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"}[kind]()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    words = ["tawag", "sa", "ang", "order", "note", "salamat"]
    rows = [(f"{' '.join(rng.choices(words, k=4))} {made_up(rng, kind)} {rng.choice(words)}",)
            for _ in range(60) for kind in KINDS]
    return train(spark.createDataFrame(rows, "text string"))


def test_other_forms_are_found_and_similar_things_are_not(model):
    rng, right = random.Random(5), []
    for _ in range(40):
        for kind in KINDS:
            good, bad = variants(kind, made_up(rng, kind))
            for text in good + bad:
                found = model.best_segments(candidates(f"ito ang {text} para sa iyo"))
                right.append(found == ([(kind, 8, 8 + len(text))] if text in good else []))
    assert sum(right) >= 0.95 * len(right)
    assert not model.best_segments(candidates("Noong 2024-05-01, 10:30, nagbayad ng 1,299,000.00 para sa 3 x 4."))


def test_every_row_keeps_its_rule_spans(spark, model):
    texts = [None, "", "walang laman", "a@b.com" * 3, "tawag (917) 555-1234, ip 10.0.0.1", "1 " * 3_000] * 2
    docs = spark.createDataFrame([(t, "clash", i) for i, t in enumerate(texts)], "text string, spans string, id int")
    rows = with_personal_data(docs, model).withColumn("listed", written("spans")).orderBy("id").collect()
    assert [r["text"] for r in rows] == texts
    for r in rows:
        rules, spans = ([tuple(s) for s in r[c]] for c in ("rule_spans", "spans"))
        assert rules == rule_spans(r["text"] or "") and set(rules) <= set(spans)
        assert r["listed"] == ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
    assert rows[4]["listed"] == "phone:6:20,ip:25:33"


def test_nothing_is_added_after_learning_from_an_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert not train(docs).best_segments(candidates("tawag (917) 555-1234"))
    assert with_personal_data(docs, train(docs)).count() == 0
