"""Repair of the structure of chat transcripts: turns that are blank, repeated, cut off,
missing or given to the wrong speaker.

Each turn has one fault at most, the first that holds: ``blank`` (nothing but white
space), ``duplicate`` (role and text stood earlier in the conversation), ``truncated``
(does not end in ``.``, ``!`` or ``?``).  ``turn_alignment`` then finds the cheapest edits
that give a well-formed conversation.

Turns are put in order by turn number (null first), role and text, and numbered by sorting
the whole table in ranges, so a very long conversation spreads over many tasks.  Only one
letter for the role and one for the fault of each turn come together to be aligned; texts
are joined to their edits afterwards.

Null roles and texts count as empty.  Repeated rows are duplicates.  Other columns are left
out.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from damdamin.llm.storage import stored
from damdamin.llm.turn_alignment import LETTERS, repair

WHITE_SPACE = " \t\n\x0b\x0c\r"
CHUNK_BITS = 8
LEGAL = {"su", "ua", "au"}

PLAN = ("conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "edits array<struct<first: long, codes: string>>")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the order of the whole table; those of a
    conversation follow each other, with gaps only between partitions."""
    order = ["conv_id", "turn", "role"]
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
                  .withColumn("place", F.monotonically_increasing_id()), "turns")


def turn_faults(numbered: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, and a letter each for ``role`` and ``fault``."""
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    rows = numbered.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"),
                           F.xxhash64("role", "text").alias("copy"), end.alias("end"))
    copies = (rows.groupBy("conv_id", "copy").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).drop("n"))
    fault = (F.when(F.col("end") == "", "b").when(F.col("place") > F.col("first"), "d")
             .when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return rows.join(copies, ["conv_id", "copy"], "left").select(
        "conv_id", "place", role.alias("role"), fault.alias("fault"))


def repair_plans(numbered: DataFrame) -> DataFrame:
    """For each conversation the number of turns with each fault, of neighbouring turns whose
    roles may not follow each other (``illegal``), the ``cost`` and ``audit`` of the repair, and
    the ``edits`` of runs of turns by the place of their first."""
    def letters(name):
        return F.array_join(F.transform("turns", lambda t: t[name]), "").alias(f"{name}s")

    chunks = (turn_faults(numbered).groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "role", "fault"))).alias("turns"))
              .select("conv_id", F.struct(F.col("turns")[0]["place"].alias("first"), letters("role"),
                                          letters("fault")).alias("chunk")))
    chats = chunks.groupBy("conv_id").agg(F.array_sort(F.collect_list("chunk")).alias("chunks"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for chat in batch.to_pylist():
                roles = "".join(c["roles"] for c in chat["chunks"])
                faults = "".join(c["faults"] for c in chat["chunks"])
                cost, edits = repair(roles, faults)
                row = {"conv_id": chat["conv_id"], "blank": faults.count("b"), "duplicate": faults.count("d"),
                       "truncated": faults.count("t"), "cost": cost,
                       "illegal": sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])),
                       "audit": "".join(edits).translate(LETTERS), "edits": []}
                done = 0
                for c in chat["chunks"]:
                    n = len(c["roles"])
                    row["edits"].append({"first": c["first"], "codes": " ".join(edits[done:done + n])})
                    done += n
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    longs = ("blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in longs], ("audit", pa.string()),
                        ("edits", pa.list_(pa.struct([("first", pa.int64()), ("codes", pa.string())])))])
    return stored(chats.mapInArrow(plan, PLAN), "repair-plans")


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the repair: ``conv_id``, ``place`` and ``line`` to order them by, ``role``
    and ``text``."""
    chunk = F.shiftright("place", CHUNK_BITS)
    edits = plans.select("conv_id", F.explode("edits").alias("e")).select(
        "conv_id", "e.*", F.shiftright("e.first", CHUNK_BITS).alias("chunk"))
    code = F.get(F.split("codes", " "), (F.col("place") - F.col("first")).cast("int"))
    role = (F.when(F.col("edit").isin("U", "u"), "user").when(F.col("edit").isin("A", "a"), "assistant")
            .otherwise(F.col("role")))
    text = F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text"))
    return (numbered.withColumn("chunk", chunk).join(edits, ["conv_id", "chunk"])
            .select("conv_id", "place", "role", "text", F.posexplode(F.split(code, "")).alias("line", "edit"))
            .where(~F.col("edit").isin("d", ""))
            .select("conv_id", "place", "line", role.alias("role"), text.alias("text")))


def transcript_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, read one after the other, so that a
    long conversation is never held whole."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            found = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if sha is None or conv != current:
                    if sha:
                        found.append((current, sha.hexdigest()))
                    current, sha = conv, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            yield rows(found)
        if sha:
            yield rows([(current, sha.hexdigest())])

    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                           pa.array([f[1] for f in found], pa.string())],
                                          names=["conv_id", "sha256"])

    order = ["conv_id", "place", "line"]
    return (turns.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text")
            .mapInArrow(digest, "conv_id long, sha256 string"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): numbers
    missing between its turns (``gaps``), its faults, the cost and audit of its repair, and the
    hash of the repaired transcript."""
    numbered = numbered_turns(turns)
    plans = repair_plans(numbered)
    gap = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = numbered.groupBy("conv_id").agg(F.coalesce(gap, F.lit(0)).cast("long").alias("gaps"))
    hashes = transcript_hashes(repaired_turns(numbered, plans))
    return gaps.join(plans.drop("edits"), "conv_id").join(hashes, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
