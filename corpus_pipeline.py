"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is written as
Parquet and read again, so a lost executor or a stopped run costs one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from damdamin.llm.jobs import documents, tokenizer_file
from damdamin.llm.language_id import UNDETERMINED, has_letter, train, with_language
from damdamin.llm.line_dedup import remove_boilerplate
from damdamin.llm.mixing import mix, natural_weights
from damdamin.llm.near_duplicates import near_duplicates
from damdamin.llm.packing import pack_files_in_order
from damdamin.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; correct the others' ``lang``.
    Without any labels to learn from, all documents with letters stay as they are."""
    model = train(docs)
    if not model.languages:
        return docs.where(has_letter(F.col("text")))
    found = with_language(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that many sites share out of the texts; every document stays."""
    return remove_boilerplate(docs).withColumn("n_chars", F.char_length("text")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    copies = near_duplicates(docs, n_words=5, percent=80).where(~F.col("kept"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def order_by_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order that mixes sources at flattened weights."""
    mixed = mix(docs, natural_weights(docs))
    return mixed.orderBy("mix_slot", "mix_place", "doc_id").select(docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048, in the order of the mix, which is
    that of the files and their rows."""
    return pack_files_in_order(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", cut_boilerplate),
    ("near copies", drop_near_copies),
    ("mix", order_by_mix),
    ("pack", pack_for_training),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
