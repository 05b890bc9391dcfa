"""Frequent pieces of words, learned by joining the most frequent pair of neighbours again
and again (byte-pair encoding, over code points).

The table of distinct words and their counts stays distributed.  A pass counts the pairs of
all words and joins as many of the most frequent ones as cannot influence each other, so
there are fewer passes than joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from damdamin.plans.store import checkpointed

#: Pairs that a pass looks at, and joins after which the words are written with them made.
TOP_PAIRS = 50
JOINS_PER_CHECKPOINT = 40


def split_words(tokens: DataFrame, column: str = "token") -> DataFrame:
    """Distinct words with their counts; each code point between ``<`` and ``>``, which words do
    not hold."""
    pieces = F.regexp_replace(column, "(?s)(.)", "<$1>")
    return tokens.groupBy(column).agg(F.count(F.lit(1)).alias("n")).select(pieces.alias("pieces"), "n")


def join_pieces(text: str, joins: list[tuple[str, str]]) -> str:
    for left, right in joins:
        text = text.replace(f"<{left}><{right}>", f"<{left}{right}>")
    return text


def pair_counts(words: DataFrame, joins: list[tuple[str, str]]) -> DataFrame:
    """Occurrences of each pair of neighbouring pieces once ``joins`` are made."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = join_pieces("\n".join(batch.column("pieces").to_pylist()), joins)
            pieces = pc.split_pattern(pc.utf8_slice_codeunits(pa.array(text.split("\n")), 1, -1), "><")
            lengths = pieces.value_lengths().to_numpy()
            coded = pieces.flatten().dictionary_encode()
            ids, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary
            weight = np.repeat(batch.column("n").to_numpy(), lengths)
            inner = np.ones(len(ids), bool)
            inner[np.cumsum(lengths) - 1] = False  # the last piece of a word
            first = np.flatnonzero(inner)
            pairs, place = np.unique(ids[first] * len(names) + ids[first + 1], return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, place, weight[first])
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(pairs // len(names))), names.take(pa.array(pairs % len(names))), pa.array(total)],
                names=["left_piece", "right_piece", "n"])

    return words.mapInArrow(count, "left_piece string, right_piece string, n long").groupBy(
        "left_piece", "right_piece").agg(F.sum("n").alias("n"))


def independent(top: list[tuple[str, str, int]], made: set[str]) -> Iterator[tuple[str, str, int]]:
    """The first pairs of ``top`` (most frequent first) that are next in turn whatever the joins
    before them change.  A join changes only pairs with one of its pieces, and no new pair is
    more frequent than the one it comes from."""
    used: set[str] = set()
    for i, (left, right, n) in enumerate(top):
        tied = [{a, b} for a, b, m in top[i + 1:] if m == n]
        if i and ({left, right} & used or any(t & used for t in tied) or n == top[-1][2]):
            return
        yield left, right, n
        if left + right in made:  # the same piece from other parts: its pairs may grow
            return
        used |= {left, right}
        made.add(left + right)


def learn_subwords(tokens: DataFrame, steps: int = 300, column: str = "token") -> list[tuple[str, str, int]]:
    """Up to ``steps`` joins (left piece, right piece, occurrences) in the order they are made;
    ends early when no pair occurs twice.  Ties: the smallest left piece, then right piece."""
    words, open_joins, learned, made = checkpointed(split_words(tokens, column)), [], [], set()
    while len(learned) < steps:
        top = (pair_counts(words, open_joins).where(F.col("n") > 1)
               .orderBy(F.desc("n"), "left_piece", "right_piece").limit(TOP_PAIRS).collect())
        found = list(independent([tuple(r) for r in top], made))[:steps - len(learned)]
        if not found:
            break
        learned += found
        open_joins += [f[:2] for f in found]
        if len(open_joins) >= JOINS_PER_CHECKPOINT:
            joined = F.col("pieces")
            for left, right in open_joins:
                joined = F.replace(joined, F.lit(f"<{left}><{right}>"), F.lit(f"<{left}{right}>"))
            words, open_joins = checkpointed(words.select(joined.alias("pieces"), "n")), []
    return learned


def pieces_stage(joins: list[tuple[str, str]], column: str) -> SQLTransformer:
    """A storable pipeline stage that puts the pieces of tokens in place of the tokens in an
    array column.  Each token is cut into code points, then ``joins`` are made in their order,
    none across tokens.  An empty array stays empty."""
    def quoted(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    cut = f"regexp_replace(array_join(`{column}`, ' '), '([^ ])', '<$1>')"
    pairs = ", ".join(quoted(f"<{left}><{right}>") for left, right in joins)
    joined = (f"aggregate(array({pairs}), {cut}, (done, pair) -> replace(done, pair, replace(pair, '><', '')))"
              if joins else cut)
    return SQLTransformer(statement=f"SELECT * EXCEPT (`{column}`), regexp_extract_all({joined}, '<([^>]+)>', 1) "
                                    f"AS `{column}` FROM __THIS__")
