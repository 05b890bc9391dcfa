"""Reply threads: the root and depth of every post, to any depth.

Parent links are followed by pointer doubling: each round joins the
unfinished rows with the table itself on (ancestor = post), doubling the
length of chain each row has covered, so a chain of depth d needs about
log2(d) rounds.  Each round writes only its unfinished rows to the session's checkpoint
folder, which cuts the lineage and survives lost executors.  Chains that are
still open once the covered length exceeds the number of posts must run into
a cycle: their members and descendants get a null root and depth -1.  A hot
ancestor (a thread holding much of the table) is a skewed join key, which
adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parent_links(posts: DataFrame) -> DataFrame:
    """One row per distinct post_id with its least non-null parent (or null)."""
    return posts.select("post_id", "parent_id").groupBy("post_id").agg(
        F.min("parent_id").alias("parent_id"))


def thread_roots(posts: DataFrame, max_rounds: int = 64) -> DataFrame:
    """post_id, root_id, depth, orphan.  A chain ends at a post without
    parent (that post is the root) or at a parent id missing from the posts
    (that id is the root and ``orphan`` is true)."""
    links = parent_links(posts).persist()
    n_posts = links.count()
    known = links.select(F.col("post_id").alias("anc"), F.lit(True).alias("_known"))
    state = (links.join(known, links.parent_id == known.anc, "left")
             .select("post_id",
                     F.coalesce("parent_id", "post_id").alias("anc"),
                     F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("long").alias("depth"),
                     (F.col("parent_id").isNull() | F.col("_known").isNull()).alias("done"),
                     (F.col("parent_id").isNotNull() & F.col("_known").isNull()).alias("orphan")))
    state = state.checkpoint()
    links.unpersist()
    finished, unfinished = state.where("done"), state.where("not done")
    covered = 1
    for _ in range(max_rounds):
        if covered > n_posts or unfinished.isEmpty():
            break
        step = finished.unionByName(unfinished).select(
            F.col("post_id").alias("anc"), F.col("anc").alias("next_anc"), F.col("depth").alias("add"),
            F.col("done").alias("next_done"), F.col("orphan").alias("next_orphan"))
        advanced = unfinished.join(step, "anc").select(
            "post_id", F.col("next_anc").alias("anc"), (F.col("depth") + F.col("add")).alias("depth"),
            F.col("next_done").alias("done"), F.col("next_orphan").alias("orphan")).checkpoint()
        finished, unfinished = finished.unionByName(advanced.where("done")), advanced.where("not done")
        covered *= 2
    state = finished.unionByName(unfinished)
    in_cycle = ~F.col("done")
    return state.select("post_id",
                        F.when(in_cycle, F.lit(None).cast("long")).otherwise(F.col("anc"))
                        .alias("root_id"),
                        F.when(in_cycle, F.lit(-1)).otherwise(F.col("depth")).cast("int")
                        .alias("depth"),
                        F.when(in_cycle, F.lit(False)).otherwise(F.col("orphan")).alias("orphan"))
