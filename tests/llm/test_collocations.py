"""Collocations against plain counting."""

import random
import re
from collections import Counter

import pytest

from damdamin.llm import collocations as C

SCHEMA = "text string, lang string, word string, n int"


def counted(rows, min_count, top):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase of every piece."""
    times, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            times.update((lang, *found[i:i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    often = {p: a for p, a in times.items() if len(p) > 2 and a >= min_count}
    longest = Counter()
    for (lang, *p), a in often.items():
        if len(p) == 3:
            for part in ((lang, *p[:2]), (lang, *p[1:])):
                longest[part] = max(longest[part], a)
    phrases = []
    for (lang, *p), a in often.items():
        if longest[lang, *p] and 100 * longest[lang, *p] >= 50 * a:
            continue
        cuts = [(times[lang, *p[:k]], times[lang, *p[k:]]) for k in range(1, len(p))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        phrases.append((lang, score, a, " ".join(p), left, right))
    return sorted((lang, rank, phrase, a, left, right, words[lang], score)
                  for own in words for rank, (lang, score, a, phrase, left, right) in enumerate(
                      sorted((p for p in phrases if p[0] == own), key=lambda p: (-p[1], -p[2], p[3].encode()))[:top], 1))


@pytest.mark.parametrize("hot_share,slice_bytes", [(C.HOT_SHARE, C.SLICE_BYTES), (0.05, 300)])
def test_phrases_equal_plain_counts(spark, monkeypatch, hot_share, slice_bytes):
    monkeypatch.setattr(C, "HOT_SHARE", hot_share)
    monkeypatch.setattr(C, "SLICE_BYTES", slice_bytes)
    rng = random.Random(2)
    choices = ["ang", "Ng", "mga", "bata", "araw", "São", "paulo", "x,", "y.", "z\n", "the the", "\t", "  ", "é!"]
    rows = [(" ".join(rng.choices(choices, range(14, 0, -1), k=rng.randint(1, 60))), rng.choice(["tl", "en", None]))
            for _ in range(150)]
    rows += [(None, "tl"), ("", "xx"), ("...", None), ("Magandang umaga po " * 400, "tl")] + [("isa dalawa", "en")] * 30
    docs = spark.createDataFrame([(*r, "clash", 3) for r in rows], SCHEMA)
    found = C.best_collocations(docs, per_language=40, min_count=10).collect()
    assert sorted((r["lang"], r["rank"], r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"])
                  for r in found) == counted(rows, 10, 40)


def test_no_documents_have_no_phrases(spark):
    assert C.best_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
