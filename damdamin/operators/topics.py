"""Topic assignment by whole-token keyword matches.

The keyword list is curated by hand, so it is collected and matched inside each row
with ``arrays_overlap``, one test per topic: no join and no shuffle.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from damdamin.functions import text as T

OTHER = "other"


def clean_keywords(keywords: DataFrame) -> DataFrame:
    """Distinct (topic, keyword) pairs with keywords trimmed and lowercased."""
    return (keywords.select(F.col("topic"), F.lower(F.trim("keyword")).alias("keyword"))
            .where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
            .distinct())


def topic_arrays(keywords: DataFrame) -> dict:
    """{topic: [keywords]}"""
    rows = clean_keywords(keywords).collect()
    by_topic = defaultdict(list)
    for r in rows:
        by_topic[r["topic"]].append(r["keyword"])
    return {t: sorted(ws) for t, ws in sorted(by_topic.items())}


def topics_column(tokens, by_topic: dict):
    """Array of the topics whose keywords occur among ``tokens``, or
    ['other'] when none does."""
    def matched(t):
        hits = [F.when(F.arrays_overlap(t, F.array(*[F.lit(w) for w in ws])), F.lit(topic))
                for topic, ws in by_topic.items()]
        return F.array_distinct(F.filter(F.array(*hits), lambda x: x.isNotNull())) if hits \
            else F.array().cast("array<string>")

    return T.worked_out_once(T.worked_out_once(tokens, matched), lambda found: F.when(
        F.size(found) > 0, found).otherwise(F.array(F.lit(OTHER))))


def tag_topics(docs: DataFrame, keywords: DataFrame, key: str = "post_id",
               tokens_col: str = "tokens", also: str | None = None) -> DataFrame:
    """One row per (key, topic) matched, and (key, 'other') for rows with no
    match; other columns of ``docs`` are carried along.  With ``also``, every
    row of ``docs`` yields one more row with that topic (an overall group),
    from the same pass over ``docs``."""
    topics = topics_column(tokens_col, topic_arrays(keywords))
    if also is not None:
        topics = F.concat(topics, F.array(F.lit(also)))
    return T.explode_items(docs, [c for c in docs.columns if c != tokens_col], topics, "topic")


def topic_cooccurrence(tagged: DataFrame, key: str = "post_id") -> DataFrame:
    """Pairs of distinct topics (topic_a < topic_b) sharing posts: n_posts and
    Jaccard = n_posts / posts having either.  Pairs are formed within one
    post's own topic list, which is bounded by the number of topics."""
    t = tagged.where(F.col("topic") != OTHER).select(key, "topic").distinct()
    per_post = t.groupBy(key).agg(F.array_sort(F.collect_set("topic")).alias("ts"))
    pairs = per_post.select(F.explode(F.expr(
        "flatten(transform(ts, (a, i) -> transform(slice(ts, i + 2, size(ts)), "
        "b -> named_struct('topic_a', a, 'topic_b', b))))")).alias("p")).select("p.*")
    both = pairs.groupBy("topic_a", "topic_b").agg(F.count(F.lit(1)).alias("n_posts"))
    sizes = t.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    sa = F.broadcast(sizes.select(F.col("topic").alias("topic_a"), F.col("n").alias("n_a")))
    sb = F.broadcast(sizes.select(F.col("topic").alias("topic_b"), F.col("n").alias("n_b")))
    return (both.join(sa, "topic_a").join(sb, "topic_b")
            .select("topic_a", "topic_b", "n_posts",
                    (F.col("n_posts") / (F.col("n_a") + F.col("n_b") - F.col("n_posts")))
                    .alias("jaccard")))
