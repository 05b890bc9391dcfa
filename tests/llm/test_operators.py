"""Each operator against a plain version on small made-up rows, odd ones included."""

import os
import random
import zlib
from collections import Counter
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from damdamin.llm import language_id, line_dedup, sharding, token_files
from damdamin.llm.components import connected_components
from damdamin.llm.huffman import Code, code_lengths
from damdamin.llm.language_id import train, with_language
from damdamin.llm.line_dedup import remove_boilerplate
from damdamin.llm.mixing import mix, natural_weights, schedule
from damdamin.llm.near_duplicates import near_duplicates
from damdamin.llm.packing import pack_documents, pack_files_in_order, plan
from damdamin.llm.ranges import with_ranges
from damdamin.llm.sharding import balanced_shards
from damdamin.llm.simhash import BITS, fingerprints_of, with_fingerprints, within_radius
from damdamin.llm.texts import text_slices
from damdamin.llm.token_counts import count_long_text, with_token_counts
from damdamin.llm.token_files import read_token_files, write_token_files
from damdamin.llm.tokens import load_tokenizer
from damdamin.llm.vector_search import head_and_tail, sufficient, top_k

WORDS = [a + b for a in ("ba", "ko", "mi", "ta", "lu", "se", "ra", "ni") for b in
         ("", "ng", "la", "tok", "han", "sip", "mo", "yo")]
ODD_TEXTS = [None, "", " ", "\n\n", "a", "...", "a  b", "x.\ny", "été ñ 字 🙂", "x<|endoftext|>y",
             "word " * 30_000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, range_no int"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts, sources=("s",)):
    """Rows with a column whose name the operators also use inside."""
    return spark.createDataFrame(
        [(i, t, "xx", sources[i % len(sources)], None, 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_documents(spark):
    rng = random.Random(5)
    return documents(spark, ODD_TEXTS + [prose(rng, rng.randint(1, 300)) for _ in range(60)]
                     + [prose(random.Random(1), 50)] * 20)


def test_equal_texts_have_equal_fingerprints_and_edits_change_few_bits(spark, odd_documents):
    rows = with_fingerprints(odd_documents, {"print": "text"}).collect()
    by_text = {r["doc_id"]: r["print"] for r in rows}
    assert by_text[0] == by_text[1] == "0" * (BITS // 4)
    assert len({r["print"] for r in rows if r["doc_id"] >= 71}) == 1
    text = prose(random.Random(2), 400)
    near, far = fingerprints_of(next(text_slices(pa.array(
        [text, text.replace("bang", "sang", 2), prose(random.Random(3), 400)])))[2])[1:].to_pylist()
    own = fingerprints_of(next(text_slices(pa.array([text])))[2])[0].as_py()

    def apart(a, b):
        return (int(a, 16) ^ int(b, 16)).bit_count()
    assert apart(own, near) < 20 < 45 < apart(own, far)


@pytest.mark.parametrize("radius,match", [(3, 1), (4, 2)])
def test_block_tables_find_every_fingerprint_in_the_radius(spark, radius, match):
    rng = random.Random(radius)
    prints = [rng.getrandbits(BITS) for _ in range(20)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(BITS), k)) for p in prints for k in (1, 3, 4, 5)]
    table = spark.createDataFrame([(f"{p:032x}",) for p in set(prints)], "fingerprint string")
    found = {(r["query"], r["fingerprint"]): r["distance"]
             for r in within_radius(table, table, radius, match).collect()}
    assert found == {(f"{a:032x}", f"{b:032x}"): (a ^ b).bit_count() for a in prints for b in prints
                     if (a ^ b).bit_count() <= radius}


def test_language_model_is_accurate_on_texts_it_has_not_seen(spark):
    rng = random.Random(0)
    letters = {"aa": "abcdeio", "bb": "nrstuvw", "cc": "ñéßçüöä"}
    rows = [(i, "".join(rng.choice(letters[lang] + " ") for _ in range(80)), lang)
            for i, lang in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame(rows + [(200, None, "aa"), (201, "12 !", "bb"), (202, "abc", None)],
                                 "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in with_language(docs, train(docs.where("doc_id < 60"))).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (200, 201)] == [("und", 0.0)] * 2
    assert found[202]["lang_pred"] == "aa"
    nothing = with_language(docs, train(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_all_of_300_languages_are_learned(spark):
    rng = random.Random(1)
    letters = [chr(0x4E00 + i) for i in range(900)]
    rows = [("".join(rng.choice(letters[3 * i:3 * i + 3]) for _ in range(30)), f"l{i:03}") for i in range(300) for _ in range(3)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert all(r["lang"] == r["lang_pred"] for r in with_language(docs, train(docs)).collect())


def test_long_texts_are_scored_in_pieces(spark, monkeypatch):
    rng = random.Random(2)
    docs = spark.createDataFrame([(prose(rng, 40), rng.choice("ab")) for _ in range(40)], "text string, lang string")
    model = train(docs)
    texts = pa.array([prose(rng, 900) + "é字", "", prose(rng, 7), prose(rng, 800)], pa.large_string())
    whole = [language_id.LanguageModel.score(model, texts.slice(i, 1))[1][0] for i in range(4)]
    monkeypatch.setattr(language_id, "SLICE_BYTES", 100)
    monkeypatch.setattr(language_id, "MAX_CELLS", 60)
    assert np.allclose([model.score(texts.slice(i, 1))[1][0] for i in range(4)], whole)
    assert np.allclose(model.score(texts)[1], whole)


def test_documents_without_any_language_label_are_kept(spark):
    docs = spark.createDataFrame([(1, "abc", None), (2, "12 !", None), (3, None, None), (4, "字", None)],
                                 "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_lines_of_many_sites_go_and_copied_documents_stay(spark):
    rng = random.Random(4)
    sites = [f"site{i}" for i in range(12)]
    texts = [f"{prose(rng, 9)}\nAll rights reserved.\n{prose(rng, 9)}\n" for _ in range(36)]
    texts += ["\n".join(prose(random.Random(i), 8) for i in range(5))] * 24 + [None, ""]
    rows = {r["doc_id"]: r for r in remove_boilerplate(documents(spark, texts, sites)).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["text"] == (text.replace("All rights reserved.\n", "") if text else text)
        assert rows[i]["n_removed"] == (i < 36) and rows[i]["range_no"] == 7


def test_boilerplate_goes_wherever_it_stands_and_edited_copies_stay(spark):
    rng = random.Random(6)
    sites = [f"site{i}" for i in range(12)]
    block = "Home | News | Contact\nTerms of use\nAll prices include tax"

    def own():
        return "\n".join(prose(rng, 20) for _ in range(3))
    shapes = ["Welcome to our site\n{}", "{}\nAll rights reserved.", "{}\n\nShare this page\n\n{}",
              "{}\n" + block + "\n{}"]
    cases = [(shape.format(a, b), shape.format(a, b).replace(shape.replace("{}", "").strip("\n"), ""), n)
             for shape, n in zip(shapes, (1, 1, 1, 3)) for _ in sites for a, b in [(own(), own())]]
    article = [prose(rng, 12) for _ in range(30)]
    for _ in range(60):  # each copy with three lines of its own
        copy = article.copy()
        for i in rng.sample(range(30), 3):
            copy[i] = prose(rng, 12)
        cases.append(("\n".join(copy), "\n".join(copy), 0))
    docs = documents(spark, [text for text, _, _ in cases], sites)
    rows = {r["doc_id"]: r for r in remove_boilerplate(docs).collect()}
    for i, (_, kept, n) in enumerate(cases):
        assert rows[i]["n_removed"] == n
        assert rows[i]["text"].split() == kept.split()


@pytest.mark.parametrize("near", [0.1, 10.0])
def test_boilerplate_goes_from_short_pages_at_every_length(spark, monkeypatch, near):
    monkeypatch.setattr(line_dedup.boilerplate_lines, "__defaults__", (near,))  # 10: all are counted exactly
    rng = random.Random(8)
    footer = [prose(rng, 20) for _ in range(3)]
    sites, texts = [f"site{i}" for i in range(12)], []
    for own in (1, 10, 20, 30, 100):
        texts += ["\n".join([prose(rng, own) + f" {own}", *footer]) for _ in range(60)]
    texts += [prose(rng, 30) + "\nsite note"] * 9 + ["\n".join(["a b c", "only on nine sites"]) + f"\n{i}" for i in range(9)]
    docs = documents(spark, texts, sites)
    rows = {r["doc_id"]: r for r in remove_boilerplate(docs).collect()}
    assert [rows[i]["n_removed"] for i in range(300)] == [3] * 300
    assert not any(rows[i]["n_removed"] for i in range(300, len(texts)))


def brute_force_components(texts, n, percent=80):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        runs = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        sets.append(set(runs) or ({tuple(words)} if words else set()))
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return part, [len(s) for s in sets]


def test_near_duplicates_equal_brute_force_in_large_and_small_groups(spark):
    rng = random.Random(7)
    texts = ODD_TEXTS[:-1] + [prose(rng, rng.randint(1, 200)) for _ in range(30)]
    for size, copies in ((150, 200), (90, 40), (6, 10)):
        base = prose(rng, size).split()
        for _ in range(copies):
            words = base.copy()
            for _ in range(rng.randint(0, 9 if size > 10 else 2)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words[:len(words) - rng.choice((0, 0, 0, 4))]))
    rng.shuffle(texts)
    part, sizes = brute_force_components(texts, 4)
    rows = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts), n_words=4).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == part
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == sizes
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(5, 5)]
    random.Random(1).shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == (
        {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(200, 240))})


def test_token_counts_equal_the_tokenizer(odd_documents, tokenizer):
    whole = load_tokenizer(tokenizer)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    for r in with_token_counts(odd_documents, tokenizer, chunk=2_000, overlap=40).collect():
        text = texts[r["doc_id"]]
        assert r["n_tokens"] == len(whole.encode(text, add_special_tokens=False).ids)
        assert r["n_bytes"] == len(text.encode())


def test_chunks_are_spliced_where_words_end(tokenizer):
    whole, rng = load_tokenizer(tokenizer), random.Random(3)
    for _ in range(60):
        text = "".join(rng.choice(["a", "b ", "  ", "\n", "<|endoftext|>", "é", "'s", " 12", "."])
                       for _ in range(rng.randint(0, 900)))
        chunk, overlap = rng.choice((30, 100)), rng.choice((5, 40))
        assert count_long_text(whole, text, chunk, overlap) == len(
            whole.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("n", [0, 1, 2, 127, 128, 129, 50_000])
def test_huffman_round_trip(n):
    ids = np.minimum((np.random.default_rng(n).pareto(0.7, n) * 20).astype(int), 50_000)
    code = Code(code_lengths(np.bincount(ids, minlength=50_001)))
    stream, checkpoints = code.encode(ids)
    assert code.max_bits <= 18 and (code.decode(stream, checkpoints, n) == ids).all()


def test_token_files_hold_all_ids_in_order(spark, odd_documents, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "ROWS_PER_RANGE", 9)
    write_token_files(odd_documents, tokenizer, f"{tmp_path}/ids")
    starts = [x for f in sorted((tmp_path / "ids/blocks").glob("*.parquet"))
              for x in pq.read_table(f, columns=["start"])["start"].to_pylist()]
    assert starts == sorted(starts) and len(starts) > 5
    rows = {r["doc_id"]: r for r in read_token_files(spark, f"{tmp_path}/ids").collect()}
    start = 0
    for r in odd_documents.orderBy("doc_id").collect():
        ids = load_tokenizer(tokenizer).encode(r["text"] or "", add_special_tokens=False).ids + [0]
        row = rows.pop(r["doc_id"])
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert not rows


def test_token_files_keep_documents_without_an_id_last(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "ROWS_PER_RANGE", 9)
    docs = spark.createDataFrame([(i if i % 4 else None, "ang ganda") for i in range(60)], "doc_id long, text string")
    write_token_files(docs, tokenizer, f"{tmp_path}/ids")
    rows = sorted(read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [i for i in range(60) if i % 4] + [None] * 15


def test_packing_leaves_no_gap_and_cuts_only_long_documents(spark, odd_documents, tokenizer):
    rows = pack_documents(odd_documents, tokenizer, capacity=256).collect()
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for r in odd_documents.collect():
        ids = np.array(load_tokenizer(tokenizer).encode(r["text"] or "", add_special_tokens=False).ids
                       + [0], "<u4")
        assert sorted(documents[r["doc_id"]]) == [
            (i, 256 * i, len(ids[256 * i:256 * i + 256]), zlib.crc32(ids[256 * i:256 * i + 256].tobytes()))
            for i in range(-(-len(ids) // 256))]


def test_sequences_follow_the_mix_of_sources(spark, tokenizer, scratch_dir):
    rng = random.Random(9)
    docs = documents(spark, [prose(rng, rng.randint(5, 60)) for _ in range(1_200)], ["a", "a", "b"])
    mixed = mix(docs, {"a": 1.0, "b": 3.0}, block_bytes=2_000).orderBy("mix_slot", "mix_place")
    mixed.write.parquet(f"{scratch_dir}/mixed")
    rows = pack_files_in_order(spark.read.parquet(f"{scratch_dir}/mixed"), tokenizer, capacity=256,
                               rows_per_stretch=50).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1_200))
    n = max(r["sequence_id"] for r in rows) + 1
    assert {r["sequence_id"] for r in rows} == set(range(n))
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 256
    # Source b has a third of the tokens and three quarters of the weight, so it ends after 4/9.
    for share in (0.1, 0.2, 0.4):
        tokens = Counter()
        for r in rows:
            if r["sequence_id"] < share * n:
                tokens[r["doc_id"] % 3 == 2] += r["length"]
        assert abs(tokens[True] / tokens.total() - 0.75) < 0.08


def test_plan_fills_sequences_that_best_fit_does_not():
    fillings = plan({6: 2, 5: 2, 3: 4, 2: 2}, 10)
    assert sum(times for _, times in fillings) == 4  # 38 of 40 places
    assert all(sum(lengths) <= 10 for lengths, _ in fillings)


@pytest.mark.parametrize("weights", [
    {"a": 5.0, "b": 3.3, "c": 0.01, "d": 1.0}, {"large": 100.0} | {f"s{i}": 1.0 for i in range(199)}])
def test_every_source_stays_within_a_block_of_its_share(weights):
    total = sum(map(Fraction, weights.values()))
    shares = {s: Fraction(w) / total for s, w in weights.items()}
    done = dict.fromkeys(weights, 0)
    blocks = {s: int(5_000 * w) + 2 for s, w in shares.items()}
    for t, (slot, source, number) in enumerate(islice(schedule(weights, blocks), 5_000), 1):
        assert (slot, number) == (t - 1, done[source])
        done[source] += 1
        assert all(abs(done[s] - t * w) < 1 for s, w in shares.items())


def test_ten_thousand_small_sources_each_keep_their_share():
    weights = {"large": 5_000.0} | {f"s{i}": 1.0 + i % 3 for i in range(10_000)}
    total = Fraction(sum(weights.values()))
    done, blocks = dict.fromkeys(weights, 0), dict.fromkeys(weights, 3) | {"large": 20_000}
    for t, (slot, source, _) in enumerate(schedule(weights, blocks), 1):
        done[source] += 1
        assert slot == t - 1 and -1 < done[source] - t * Fraction(weights[source]) / total < 1
        if t % 10_000 == 0:
            assert all(abs(n - t * Fraction(weights[s]) / total) < 1 for s, n in done.items())
        if t == 30_000:
            break


def test_equal_sources_get_equal_shares(spark):
    sources = ["large"] * 30 + [f"s{i}" for i in range(30)]
    docs = documents(spark, ["x" * 99] * 60 * 40, sources)
    rows = mix(docs, natural_weights(docs), block_bytes=500).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(60 * 40))
    # Small sources have 4,000 bytes each, the large one 120,000: it gets 30 ** 0.7 times their share.
    lasts = 8 * (30 + 30 ** 0.7)
    early = Counter(r["source"] for r in rows if r["mix_slot"] < lasts / 2)
    assert all(abs(early[f"s{i}"] - 20) <= 6 for i in range(30))
    assert abs(sum(early[f"s{i}"] for i in range(30)) - 600) < 60
    assert abs(early["large"] - 20 * 30 ** 0.7) <= 10


def test_mixing_keeps_every_row_in_one_slot_per_source(spark, odd_documents):
    rows = mix(odd_documents.withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.lit("a"))),
               {"a": 1.0, "": 2.0}, block_bytes=500).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(odd_documents.count()))
    streams = {}
    for r in rows:
        streams.setdefault(r["mix_slot"], set()).add(r["stream"])
    assert all(len(s) == 1 for s in streams.values())
    assert mix(odd_documents.limit(0), {}).count() == 0


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(8)
    rows = [(i * 3, rng.randint(1, 100)) for i in range(3_000)]
    rng.shuffle(rows)
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, size long"), 7).collect()
    found.sort(key=lambda r: r["doc_id"])
    assert [r["shard"] for r in found] == sorted(r["shard"] for r in found)
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 200
    for s in range(7):
        slots = [r["slot"] for r in found if r["shard"] == s]
        assert slots == list(range(len(slots)))


def test_shards_equal_plain_cuts_with_null_equal_and_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(sharding, "with_ranges", lambda df, key: with_ranges(df, key, 40))
    rng = random.Random(9)
    rows = [(rng.choice([None, *range(90)]), rng.choice([0, 1, 8, 50, 3_000])) for _ in range(400)] + [(5, 8)] * 60
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, size long"), 6)
    expected, before, slots = [], 0, Counter()
    for key, size in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])):
        shard = min(5, (2 * before + size) * 6 // (2 * sum(r[1] for r in rows)))
        expected.append((key, size, shard, slots[shard]))
        slots[shard] += 1
        before += size
    assert Counter(map(tuple, found.select("doc_id", "size", "shard", "slot").collect())) == Counter(expected)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (400, 6))  # small numbers give many ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "id long, vector array<long>")
    found = {}
    for r in top_k(table.where("id % 20 = 0"), table, 15, query_block=7).collect():
        found.setdefault(r["query"], []).append((r["rank"], r["id"], r["score"]))
    assert set(found) == set(range(0, 400, 20))
    for query, rows in found.items():
        best = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[query]) if i != query)[:15]
        assert sorted(rows) == [(k, i, -s) for k, (s, i) in enumerate(best, 1)]
    few = table.where("id < 5")
    assert top_k(few, few, 15).count() == 20
    assert top_k(few.where("id < 0"), few, 15).count() == top_k(few, few.where("id < 0"), 15).count() == 0


def test_vector_search_with_large_numbers_and_repeated_vectors(spark):
    big = 2**29 + 1  # products pass the range in which floating-point numbers are exact
    rows = [[big, 1], [big, 1], [big, 0], [1, 1], [-big, 3], []]
    table = spark.createDataFrame(list(enumerate(rows)), "id long, vector array<long>")
    found = top_k(table.where("id = 0"), table, 3).orderBy("rank").collect()
    assert [(r["id"], r["score"]) for r in found] == [(1, big * big + 1), (2, big * big), (3, big + 1)]


def test_vector_search_cutoff_spares_tail_scores():
    """Vectors near one of 50 centres, as embeddings are."""
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 20, (50, 64))
    vectors = np.floor(centres[rng.integers(0, 50, 3000)] + rng.normal(0, 4, (3000, 64))).astype(np.int64)
    queries, rows = head_and_tail(vectors[:100]), head_and_tail(vectors)
    scores = vectors[:100] @ vectors.T
    cutoff = np.sort(scores, axis=1)[:, -20]
    enough = sufficient(queries, rows, queries.head @ rows.head.T, cutoff)
    assert enough[scores >= cutoff[:, None]].all()
    assert enough.mean() < 0.1
