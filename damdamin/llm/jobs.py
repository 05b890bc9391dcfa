"""The subpackage's operators applied to whole tables with production settings.

Each job takes the session and the folder with ``documents.parquet`` and
``embeddings.parquet``, and returns one table.  Jobs that need a tokenizer also take the
folder of tokenizer files, by default that of the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from damdamin.llm.collocations import best_collocations
from damdamin.llm.language_id import train, with_language
from damdamin.llm.line_dedup import remove_boilerplate
from damdamin.llm.mixing import mix, natural_weights
from damdamin.llm.near_duplicates import near_duplicates
from damdamin.llm.packing import pack_documents
from damdamin.llm.personal_data import KINDS, with_personal_data, written
from damdamin.llm.personal_data import train as train_spans
from damdamin.llm.sharding import balanced_shards
from damdamin.llm.storage import scratch_path, stored
from damdamin.llm.token_counts import with_token_counts
from damdamin.llm.token_files import read_token_files, write_token_files
from damdamin.llm.vector_search import top_k

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TOKEN_LIMIT = 512


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them: ``held_out`` marks
    the quarter whose labels were not used, to measure accuracy on."""
    docs = documents(spark, tables_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = train(docs.where(~F.col("held_out")))
    return with_language(docs.select("doc_id", "text", "held_out"), model).drop("text")


def remove_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that sites of all kinds repeat."""
    return remove_boilerplate(documents(spark, tables_dir)).select(
        "doc_id", "source", "text", "n_lines", "n_removed")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their runs of four words."""
    return near_duplicates(documents(spark, tables_dir), n_words=4, percent=80)


def count_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 512 tokens."""
    return with_token_counts(documents(spark, tables_dir).select("doc_id", "text"),
                             tokenizer_file("byte_bpe_50k.json", tokenizers)).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def index_token_files(spark: SparkSession, tables_dir: str,
                      tokenizers: str | None = None) -> DataFrame:
    """Write all documents as compressed token files and read them back: where each
    document starts, its length and a checksum of its ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json", tokenizers),
                      path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, tables_dir: str,
                   tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack_documents(documents(spark, tables_dir),
                          tokenizer_file("word_bpe_49k.json", tokenizers), capacity=2048)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training order in which large sources weigh less than their size."""
    docs = documents(spark, tables_dir)
    return mix(docs, natural_weights(docs)).select("doc_id", "stream", "mix_slot", "mix_place")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 contiguous shards of nearly equal bytes: text plus a header of 8 each."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"))
    return balanced_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner products, on
    components in whole 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    usable = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vectors = stored(
        spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
        .where(F.col("vec_id").isNotNull() & usable)
        .select(F.col("vec_id").alias("id"), whole.alias("vector")), "vectors")
    return top_k(vectors.where(F.col("id") % 20 == 0), vectors, k=20).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language."""
    return best_collocations(documents(spark, tables_dir)).select(
        "lang", F.col("rank").cast("int"), "phrase", "a", "l", "r", "n", "score")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: the rules' spans are counted by kind and
    hashed, and all spans are listed."""
    docs = documents(spark, tables_dir)
    found = with_personal_data(docs.select("doc_id", "text"), train_spans(docs)).drop("text")

    def count(kind):
        return F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written("rule_spans").cast("binary"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
