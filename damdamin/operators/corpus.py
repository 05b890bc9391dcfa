"""Corpus-level operators over posts: filtering, language mix, hashtags,
coordinated copies and approximate statistics."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from damdamin.functions import text as T
from damdamin.operators.analysis import top_k_per_group

# Relative standard deviation for HyperLogLog++ distinct counts: 1% keeps
# every group well inside a 5% error budget.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def clean_lang(col="lang", null_as: str | None = None):
    c = F.lower(F.trim(F.col(col)))
    return F.coalesce(c, F.lit(null_as)) if null_as is not None else c


def filter_corpus(df: DataFrame, min_chars: int = 1, langs=None, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """Keep rows whose text is not null and, with surrounding white space
    removed, has at least ``min_chars`` code points; with ``langs``, keep only
    those language codes (compared trimmed and lowercased; null dropped)."""
    stripped = F.regexp_replace(F.col(text_col), r"^\s+|\s+$", "")
    cond = F.col(text_col).isNotNull() & (F.char_length(stripped) >= min_chars)
    if langs:
        cond = cond & clean_lang(lang_col).isin(*[l.strip().lower() for l in langs])
    return df.where(cond)


def lang_mix(df: DataFrame, by: str = "platform", lang_col: str = "lang") -> DataFrame:
    """Per group and cleaned language tag (null as 'unknown'): n and share."""
    from damdamin.operators.analysis import sentiment_distribution
    tagged = df.select(by, clean_lang(lang_col, "unknown").alias("lang"))
    return sentiment_distribution(tagged, by=(by,), label_col="lang")


def hashtag_daily_top(df: DataFrame, day_col: str = "day", text_col: str = "text", k: int = 5
                      ) -> DataFrame:
    """Per day the ``k`` hashtags used by the most posts (once per post),
    ties by hashtag: day, hashtag, n_posts, rank."""
    tags = T.explode_items(df, [day_col], T.hashtags(text_col), "hashtag")
    counts = tags.groupBy(day_col, "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    return top_k_per_group(counts, [day_col], [F.col("n_posts").desc(), F.col("hashtag")], k,
                           spread_col="hashtag")


def copypasta_campaigns(df: DataFrame, min_authors: int = 5) -> DataFrame:
    """Identical contents posted under at least ``min_authors`` distinct
    handles: content, n_posts, n_authors, n_channels and the earliest post
    (least created_at, nulls last, then lowest post_id)."""
    with_content = (df.withColumn("content", T.content_key(T.tokenize("text")))
                    .where(F.col("content") != ""))
    first = F.min_by("post_id", F.struct(F.col("created_at").isNull(), "created_at", "post_id"))
    per = (with_content.groupBy("content")
           .agg(F.count(F.lit(1)).alias("n_posts"),
                F.count_distinct("author_handle").alias("n_authors"),
                F.count_distinct("channel_id").alias("n_channels"),
                first.alias("first_post_id")))
    return per.where(F.col("n_authors") >= min_authors)


def approx_distinct(df: DataFrame, by, col: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ distinct count of ``col`` per group (nulls ignored)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("double")
                               .alias("approx_distinct"))


def approx_quantiles(df: DataFrame, by: str, value_col: str, qs=(0.5, 0.9, 0.99),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quantiles (observed values) per group."""
    q = F.percentile_approx(value_col, list(qs), accuracy)
    return (df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(by, "n", *[F.col("q")[i].cast("int").alias(f"p{int(round(x * 100))}")
                               for i, x in enumerate(qs)]))


def heavy_hitter_terms(df: DataFrame, tokens_col: str = "tokens", support: float = 0.001
                       ) -> DataFrame:
    """Terms making up at least ``support`` of all tokens, with their counts.

    Counts are aggregated map-side before the shuffle, so the exchange
    carries one row per distinct term per partition; the total comes from a
    one-row aggregate."""
    counts = (T.explode_items(df, [], tokens_col, "term")
              .groupBy("term").agg(F.count(F.lit(1)).alias("n"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.where(F.col("n") >= F.lit(support * total))
            .select("term", F.col("n").cast("double").alias("approx_count")))
