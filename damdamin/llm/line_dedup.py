"""Removal of boilerplate lines that many sites share.

A line is boilerplate when it stands on at least ``min_sites`` distinct sites.  Every line has
a HyperLogLog sketch of its sites, merged by aggregation, so a line on every page leaves each
task as one small sketch.  The estimate decides where it is well above or below the
threshold; only for lines near it are distinct sites counted exactly.

A document that was copied from site to site counts once, for one of its sites, so its own
lines are spared.  Equal texts are copies.  So are texts of at least ``COPY_WORDS`` words of
which ``COPIED`` or more is also in the same earlier text: long documents that were edited a
little.  Of short pages, the shared part may well be boilerplate, so they count as copies only
if they are equal.  What long texts have in common is told by sketches: the ``SKETCH_SIZE``
lowest hashes of their runs of three words.  Everything is DataFrame operations.

Null and empty texts stay as they are.  Blank lines are never boilerplate.  A null site
counts as one site.  Repeated rows are copies; each is kept, with the same lines cut.  A text
that is all boilerplate becomes empty; no row is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from damdamin.llm.storage import stored

SKETCH_SIZE = 32
#: Texts that share 80 % of their runs have about 89 % of their sketches in common.
COPIED = 2 / 3
COPY_WORDS = 200

#: Registers of a site sketch as a power of two, for errors of about 1.6 %, and the share of the
#: threshold within which an estimate is checked.
SITE_BITS = 12
NEAR = 0.1
#: Parts that the occurrences of each line are dealt to when they meet the boilerplate lines.
LINE_PARTS = 32


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def text_sites(texts: DataFrame) -> DataFrame:
    """``text_key`` of every distinct text and the one ``site`` that it counts for, which
    copies have in common, from rows of ``text_key``, ``site`` (hashes) and ``sketch``."""
    # Of several sites, any one may stand for a text, but not the same for all texts.
    site = F.min(F.col("site").bitwiseXOR(F.col("text_key"))).bitwiseXOR(F.col("text_key"))
    distinct = stored(texts.groupBy("text_key", "sketch").agg(site.alias("site")), "distinct-texts")
    hashes = distinct.select("text_key", F.explode("sketch").alias("hash"))
    first = (hashes.groupBy("hash").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last"))
             .where(F.col("first") < F.col("last")).select("hash", "first"))
    named = hashes.join(first, "hash").groupBy("text_key", "first").agg(F.count(F.lit(1)).alias("n"))
    copies = (distinct.select("text_key", F.size("sketch").alias("size")).join(named, "text_key")
              .where((F.col("n") >= COPIED * F.col("size")) & (F.col("first") != F.col("text_key")))
              .select("text_key", "first"))
    originals = distinct.select(F.col("text_key").alias("first"), F.col("site").alias("first_site"))
    return (distinct.select("text_key", "site")
            .join(copies.join(originals, "first").select("text_key", "first_site"), "text_key", "left")
            .select("text_key", F.coalesce("first_site", "site").alias("site")))


def _part(key: str) -> Column:
    return F.pmod(key, F.lit(LINE_PARTS)).alias("part")


def in_parts(lines: DataFrame) -> DataFrame:
    """Each line once for every part, to join occurrences with by line and part."""
    return lines.withColumn("part", F.explode(F.array(*[F.lit(i).cast("long") for i in range(LINE_PARTS)])))


def boilerplate_lines(lines: DataFrame, min_sites: int, near: float = NEAR) -> DataFrame:
    """``line`` (hash) of every boilerplate line, from one row of ``line``, ``text_key`` and
    ``site`` per occurrence."""
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SITE_BITS)).alias("sites"))
    estimates = stored(sketches.select("line", F.hll_sketch_estimate("sites").alias("n_sites"))
                       .where(F.col("n_sites") >= (1 - near) * min_sites), "line-sites")
    clear = F.col("n_sites") > (1 + near) * min_sites
    checked = (lines.select("line", "site", _part("text_key"))
               .join(in_parts(estimates.where(~clear).select("line")), ["line", "part"])
               .select("line", "site").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n_sites"))
               .where(F.col("n_sites") >= min_sites))
    return estimates.where(clear).select("line").unionByName(checked.select("line"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """Every row of ``docs`` with boilerplate lines cut from ``text``, and two
    columns more: ``n_lines`` it had and ``n_removed`` (0 for null texts)."""
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    text_key = F.xxhash64("text")
    hashes = F.transform(_lines(F.col("text")), lambda x: F.when(F.trim(x) != "", F.xxhash64(x)))
    runs = F.transform("words", lambda x, i: F.xxhash64(
        x, F.get("words", i + 1), F.get("words", i + 2)))
    sketch = F.when(F.size("words") >= COPY_WORDS, F.array_distinct(F.slice(F.sort_array(runs), 1, SKETCH_SIZE)))
    texts = stored(
        docs.where(F.col("text").isNotNull())
        .select(text_key.alias("text_key"), F.xxhash64(site).alias("site"), hashes.alias("hashes"),
                F.split("text", r"\s+").alias("words"))
        .select("text_key", "site", "hashes", F.coalesce(sketch, F.array().cast("array<long>")).alias("sketch")),
        "line-hashes")
    # Copies of a text have the same lines, so one row of each is enough.
    distinct = texts.groupBy("text_key").agg(F.first("hashes").alias("hashes"))
    lines = stored(distinct.join(text_sites(texts), "text_key"), "lines-by-site").select(
        "text_key", "site", F.posexplode("hashes").alias("at", "line")).where(F.col("line").isNotNull())
    boilerplate = in_parts(boilerplate_lines(lines.select("line", "text_key", "site"), min_sites))
    cut = stored(lines.select("text_key", "at", "line", _part("text_key")).join(boilerplate, ["line", "part"])
                 .groupBy("text_key").agg(F.collect_list("at").alias("cut")), "cut-lines")
    whole = docs.select(F.struct(*names).alias("doc"), text_key.alias("text_key"))
    # Cut lines grow with the table, so they are merged at every size, never broadcast.
    joined = whole.join(cut.hint("merge"), "text_key", "left").withColumn("text", F.col("doc.text"))
    kept = F.filter(_lines(F.col("text")), lambda _, i: ~F.array_contains("cut", i))
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in names],
        F.coalesce(F.size(_lines(F.col("text"))), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("cut"), F.lit(0)).alias("n_removed"))
