"""Human sentiment annotations: cleaning, agreement and label resolution.

Annotation exports repeat rows, vary the label's case and padding, contain
invalid labels and relabels.  Everything here is grouping on keys; pairs of
annotators are never materialised: agreement statistics are derived from
per-(post, label) counts, so a post labelled by thousands of annotators costs
the same as one labelled by two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sentiment classes the labelling guide allows.
VALID_LABELS = ("negative", "neutral", "positive")


def normalized_label(col="label"):
    return F.lower(F.trim(F.col(col)))


def distinct_annotations(annotations: DataFrame) -> DataFrame:
    """One row per annotation_id (rows sharing an id are export copies)."""
    return annotations.dropDuplicates(["annotation_id"])


def split_valid_annotations(annotations: DataFrame):
    """(valid, invalid): valid rows carry the trimmed lowercase label; invalid
    rows (any other label, null included) keep the raw label."""
    a = distinct_annotations(annotations)
    ok = normalized_label().isin(*VALID_LABELS)
    valid = a.filter(ok).withColumn("label", normalized_label())
    invalid = a.filter(~F.coalesce(ok, F.lit(False)))
    return valid, invalid


def annotator_labels(annotations: DataFrame) -> DataFrame:
    """The label each annotator finally gave each post: the valid row with the
    latest labelled_at (tie: greatest annotation_id)."""
    valid, _ = split_valid_annotations(annotations)
    return (valid.groupBy("post_id", "annotator_id")
            .agg(F.max_by("label", F.struct("labelled_at", "annotation_id")).alias("label")))


def label_counts(annotations: DataFrame) -> DataFrame:
    """Per (post_id, label): annotators choosing it (``c``); per post the
    annotator total ``n``."""
    per = annotator_labels(annotations).groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("c"))
    totals = per.groupBy("post_id").agg(F.sum("c").alias("n"))
    return per.join(totals, "post_id")


def _ranked_labels(annotations: DataFrame) -> DataFrame:
    """Per post: its label counts sorted by count desc, label asc (at most one
    entry per valid label, so the array is bounded)."""
    per = annotator_labels(annotations).groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("c"))
    return (per.groupBy("post_id")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("c")).alias("neg_c"), "label")))
                 .alias("ranked"),
                 F.sum("c").alias("n_annotators")))


def resolve_labels(annotations: DataFrame) -> DataFrame:
    """One agreed label per post: the label chosen by more annotators than any
    other; ties for first give no row."""
    r = _ranked_labels(annotations)
    top = F.col("ranked")[0]
    second = F.col("ranked")[1]
    unique_top = (F.size("ranked") == 1) | (second["neg_c"] != top["neg_c"])
    return (r.filter(unique_top)
            .select("post_id", top["label"].alias("label"), "n_annotators",
                    (-top["neg_c"]).cast("long").alias("n_agree"))
            .withColumn("agreement", F.col("n_agree") / F.col("n_annotators")))


def label_conflicts(annotations: DataFrame) -> DataFrame:
    """Posts whose top label count is shared by two or more labels:
    post_id, the tied labels sorted, annotator count."""
    r = _ranked_labels(annotations)
    top_n = F.col("ranked")[0]["neg_c"]
    tied = F.filter("ranked", lambda x: x["neg_c"] == top_n)
    return (r.select("post_id", F.sort_array(F.transform(tied, lambda x: x["label"])).alias("labels"),
                     "n_annotators")
            .filter(F.size("labels") >= 2))


def annotator_agreement(annotations: DataFrame) -> DataFrame:
    """Per annotator: posts shared with others, comparisons as first member of
    an ordered pair, and the share of those with equal labels.

    An annotator of a post with ``n`` annotators, ``c`` of whom chose the same
    label, takes part in ``n - 1`` comparisons of which ``c - 1`` agree."""
    al = annotator_labels(annotations)
    counts = label_counts(annotations)
    joined = (al.join(counts, ["post_id", "label"])
              .filter(F.col("n") >= 2))
    return (joined.groupBy("annotator_id")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.sum(F.col("n") - 1).alias("n_pairs"),
                 F.sum(F.col("c") - 1).alias("n_agree"))
            .select("annotator_id", "n_posts", "n_pairs",
                    (F.col("n_agree") / F.col("n_pairs")).alias("agree_rate")))


def annotator_confusion(annotations: DataFrame, labels=VALID_LABELS) -> DataFrame:
    """Label-by-label counts over ordered pairs of distinct annotators of one
    post, with share and Cohen-style kappa (chance agreement from the label
    shares among all pair members).

    Per post the cell (a, b) receives c_a * c_b pairs, or c_a * (c_a - 1) when
    a = b, so the pairs themselves are never built."""
    counts = label_counts(annotations)
    per_post = (counts.groupBy("post_id")
                .agg(*[F.sum(F.when(F.col("label") == l, F.col("c")).otherwise(0)).alias("c_" + l)
                       for l in labels]))
    cells = []
    for a in labels:
        for b in labels:
            ca, cb = F.col("c_" + a), F.col("c_" + b)
            n = ca * (ca - 1) if a == b else ca * cb
            cells.append(F.struct(F.lit(a).alias("label_a"), F.lit(b).alias("label_b"),
                                  n.alias("n")))
    obs = (per_post.select(F.explode(F.array(*cells)).alias("cell"))
           .select("cell.*")
           .groupBy("label_a", "label_b").agg(F.sum("n").cast("long").alias("n")))
    grid = obs.sparkSession.createDataFrame(
        [(a, b) for a in labels for b in labels], "label_a string, label_b string")
    full = grid.join(F.broadcast(obs), ["label_a", "label_b"], "left").fillna(0, ["n"])
    total = F.sum("n").over(_all())
    agree = F.sum(F.when(F.col("label_a") == F.col("label_b"), F.col("n")).otherwise(0)).over(_all())
    share_a = F.sum("n").over(_all().partitionBy("label_a")) / total
    with_shares = full.select("label_a", "label_b", "n",
                              (F.col("n") / total).alias("share"),
                              (agree / total).alias("p_o"),
                              share_a.alias("share_a"))
    # Pairs are ordered and symmetric, so a label's share among all pair
    # members equals its share as first member.
    p_e = F.sum(F.when(F.col("label_a") == F.col("label_b"),
                       F.col("share_a") * F.col("share_a")).otherwise(0.0)).over(_all())
    return with_shares.select(
        "label_a", "label_b", "n", "share",
        ((F.col("p_o") - p_e) / (1 - p_e)).alias("kappa"))


def _all():
    from pyspark.sql import Window
    return Window.partitionBy()


def batch_label_quality(annotations: DataFrame) -> DataFrame:
    """Per labelling batch: distinct rows, invalid labels (null included) and
    their share, and agreement of the batch's final labels.

    An annotator's final label of a post (see ``annotator_labels``) belongs to
    the batch of its row.  With ``n`` annotators on the post, ``c`` of whom
    chose the same label, it makes ``n - 1`` comparisons of which ``c - 1``
    agree; ``agree_rate`` is null for a batch without comparisons."""
    a = distinct_annotations(annotations)
    ok = F.coalesce(normalized_label().isin(*VALID_LABELS), F.lit(False))
    rows = a.groupBy("batch").agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.count_if(~ok).alias("n_invalid"))
    final = (a.filter(ok).withColumn("label", normalized_label())
             .groupBy("post_id", "annotator_id")
             .agg(F.max_by(F.struct("label", "batch"), F.struct("labelled_at", "annotation_id"))
                  .alias("f"))
             .select("post_id", "f.label", "f.batch"))
    per = final.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("c"))
    totals = per.groupBy("post_id").agg(F.sum("c").alias("n"))
    compared = (final.join(per, ["post_id", "label"]).join(totals, "post_id")
                .filter(F.col("n") >= 2)
                .groupBy("batch").agg(F.sum(F.col("n") - 1).alias("n_pairs"),
                                      F.sum(F.col("c") - 1).alias("n_agree")))
    out = rows.join(compared, "batch", "left").fillna(0, ["n_pairs", "n_agree"])
    return out.select(
        "batch", "n_rows", "n_invalid", (F.col("n_invalid") / F.col("n_rows")).alias("invalid_share"),
        F.col("n_pairs").cast("long").alias("n_pairs"),
        (F.col("n_agree") / F.when(F.col("n_pairs") > 0, F.col("n_pairs"))).alias("agree_rate"))


def unlabelled_posts(current: DataFrame, annotations: DataFrame) -> DataFrame:
    """Current posts without any validly labelled annotation row."""
    valid, _ = split_valid_annotations(annotations)
    return current.join(valid.select("post_id"), "post_id", "left_anti")
