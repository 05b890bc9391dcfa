"""Testing and validation of classifiers: confusion matrices, per-label and
averaged precision/recall/F1, calibration and threshold tuning.

Predictions are reduced in one distributed aggregation to at most K x K
cells (or one row of 3K counters); everything after that works on tables of
that bounded size.  A zero denominator gives 0.0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def _safe_div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def axis_labels(pred: DataFrame, labels, actual_col: str = "label") -> list:
    """Encoder labels plus any other non-null actual label seen."""
    seen = [r[0] for r in pred.select(actual_col).where(F.col(actual_col).isNotNull())
            .distinct().collect()]
    return sorted(set(labels) | set(seen))


def confusion_matrix(pred: DataFrame, labels, actual_col: str = "label",
                     pred_col: str = "predicted") -> DataFrame:
    """Every (actual, predicted) cell over the axis labels, zeros included,
    with ``row_share = n / rows with that actual label``.  Rows with a null
    actual label are left out."""
    spark: SparkSession = pred.sparkSession
    axes = axis_labels(pred, labels, actual_col)
    cells = (pred.where(F.col(actual_col).isNotNull())
             .groupBy(F.col(actual_col).alias("actual"), F.col(pred_col).alias("predicted"))
             .agg(F.count(F.lit(1)).alias("n")))
    grid = (spark.createDataFrame([(axes,)], "axes array<string>")
            .select("axes", F.explode("axes").alias("actual"))
            .select("actual", F.explode("axes").alias("predicted")))
    full = grid.join(F.broadcast(cells), ["actual", "predicted"], "left").fillna(0, ["n"])
    row_total = F.sum("n").over(Window.partitionBy("actual"))
    return full.select("actual", "predicted", F.col("n").cast("long").alias("n"),
                       _safe_div(F.col("n"), row_total).alias("row_share"))


def evaluate(cells: DataFrame) -> DataFrame:
    """(scope, label, metric, value) rows from confusion cells: per-label
    precision, recall and f1; their macro and actual-count-weighted means;
    overall accuracy."""
    actual = cells.groupBy(F.col("actual").alias("label")).agg(F.sum("n").alias("n_actual"))
    predicted = cells.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("n_pred"))
    correct = cells.where(F.col("actual") == F.col("predicted")) \
        .select(F.col("actual").alias("label"), F.col("n").alias("tp"))
    per = (actual.join(predicted, "label", "full").join(correct, "label", "full")
           .fillna(0, ["n_actual", "n_pred", "tp"]))
    p = _safe_div(F.col("tp"), F.col("n_pred"))
    r = _safe_div(F.col("tp"), F.col("n_actual"))
    per = per.select("label", "n_actual", "tp", p.alias("precision"), r.alias("recall"))
    per = per.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall"))).persist()
    metrics = ("precision", "recall", "f1")
    label_rows = per.select(F.lit("label").alias("scope"), "label",
                            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                         F.col(m).alias("value"))
                                                for m in metrics])).alias("mv")) \
        .select("scope", "label", "mv.metric", "mv.value")
    total = F.sum("n_actual")
    summary = per.agg(*[F.avg(m).alias("macro_" + m) for m in metrics],
                      *[_safe_div(F.sum(F.col(m) * F.col("n_actual")), total).alias("weighted_" + m)
                        for m in metrics],
                      _safe_div(F.sum("tp"), total).alias("accuracy"))
    rows = [F.struct(F.lit(s).alias("scope"), F.lit(m).alias("metric"),
                     F.col(f"{s}_{m}").alias("value")) for s in ("macro", "weighted") for m in metrics]
    rows.append(F.struct(F.lit("overall").alias("scope"), F.lit("accuracy").alias("metric"),
                         F.col("accuracy").alias("value")))
    avg_rows = summary.select(F.explode(F.array(*rows)).alias("r")) \
        .select("r.scope", F.lit(None).cast("string").alias("label"), "r.metric", "r.value")
    return label_rows.unionByName(avg_rows)


def summary_metrics(pred: DataFrame, labels, actual_col: str = "label",
                    pred_col: str = "predicted", only_seen: bool = False) -> DataFrame:
    """One row: n, accuracy and macro F1 over ``labels`` (mean per-label F1),
    in a single aggregation pass over the predictions.  With ``only_seen``
    the mean covers only labels occurring as actual or predicted value."""
    a, p = F.col(actual_col), F.col(pred_col)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(a == p).alias("correct")]
    for i, l in enumerate(labels):
        aggs += [F.count_if((a == l) & (p == l)).alias(f"tp{i}"),
                 F.count_if(p == l).alias(f"np{i}"),
                 F.count_if(a == l).alias(f"na{i}")]
    row = pred.where(a.isNotNull()).agg(*aggs)
    f1s = []
    for i in range(len(labels)):
        prec = _safe_div(F.col(f"tp{i}"), F.col(f"np{i}"))
        rec = _safe_div(F.col(f"tp{i}"), F.col(f"na{i}"))
        f1s.append(_safe_div(2 * prec * rec, prec + rec))
    if only_seen and labels:
        seen = [((F.col(f"na{i}") + F.col(f"np{i}")) > 0).cast("double") for i in range(len(labels))]
        total = reduce(lambda x, y: x + y, [f * w for f, w in zip(f1s, seen)])
        macro = _safe_div(total, reduce(lambda x, y: x + y, seen))
    else:
        macro = reduce(lambda x, y: x + y, f1s) / len(labels) if labels else F.lit(0.0)
    return row.select("n", _safe_div(F.col("correct"), F.col("n")).alias("accuracy"),
                      macro.alias("macro_f1"))


def grouped_metrics(pred: DataFrame, by, labels=None, actual_col: str = "label",
                    pred_col: str = "predicted") -> DataFrame:
    """Per group: n, accuracy and macro F1, which is the mean F1 over ``labels`` or, without
    them, over the actual labels of the group.  Rows are counted into (group, actual,
    predicted) cells first."""
    by = list(by)
    cells = (pred.where(F.col(actual_col).isNotNull())
             .groupBy(*by, F.col(actual_col).alias("_a"), F.col(pred_col).alias("_p"))
             .agg(F.count(F.lit(1)).alias("_n")))
    none, n = F.lit(0).cast("long"), F.col("_n")
    hit = F.when(F.col("_a") == F.col("_p"), n).otherwise(none)
    sides = F.array(
        F.struct(F.col("_a").alias("l"), n.alias("actual"), none.alias("predicted"), hit.alias("hit")),
        F.struct(F.col("_p").alias("l"), none.alias("actual"), n.alias("predicted"), none.alias("hit")))
    per = (cells.select(*by, F.explode(sides).alias("_s")).groupBy(*by, F.col("_s.l").alias("_l"))
           .agg(*[F.sum(f"_s.{c}").alias(f"_{c}") for c in ("actual", "predicted", "hit")]))
    f1 = 2 * F.col("_hit") / (F.col("_actual") + F.col("_predicted"))
    macro = F.avg(F.when(F.col("_actual") > 0, f1)) if labels is None else \
        F.sum(F.when(F.col("_l").isin(*labels), f1).otherwise(0.0)) / len(labels)
    return per.groupBy(*by).agg(F.sum("_actual").alias("n"),
                                (F.sum("_hit") / F.sum("_actual")).alias("accuracy"),
                                macro.alias("macro_f1"))


def calibration_report(pred: DataFrame, actual_col: str = "label", pred_col: str = "predicted",
                       score_col: str = "score") -> DataFrame:
    """Reliability table: per probability bin of width 0.1 (score 1.0 in the
    last bin) the count, mean score and accuracy, plus the expected
    calibration error on every row."""
    s = F.col(score_col)
    b = F.least(F.floor(s * 10), F.lit(9)) / 10
    bins = (pred.where(F.col(actual_col).isNotNull())
            .groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(s).alias("mean_score"),
                 F.avg((F.col(actual_col) == F.col(pred_col)).cast("double")).alias("accuracy")))
    every = Window.partitionBy()
    gap = F.col("n") / F.sum("n").over(every) * F.abs(F.col("accuracy") - F.col("mean_score"))
    return bins.withColumn("ece", F.sum(gap).over(every))


def threshold_table(scored: DataFrame, positive_label: str, p_col: str,
                    actual_col: str = "label", thresholds=None) -> DataFrame:
    """Precision, recall and F1 of flagging rows with ``p >= threshold`` for
    each threshold (default 0.05 .. 0.95), and the best threshold (ties to the
    lowest).  All thresholds are counted in one pass."""
    if thresholds is None:
        thresholds = [round(0.05 * i, 2) for i in range(1, 20)]
    p, pos = F.col(p_col), F.col(actual_col) == positive_label
    aggs = [F.count_if(pos).alias("n_pos")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(p >= t).alias(f"f{i}"), F.count_if((p >= t) & pos).alias(f"t{i}")]
    row = scored.agg(*aggs)
    per = [F.struct(F.lit(float(t)).alias("threshold"),
                    _safe_div(F.col(f"t{i}"), F.col(f"f{i}")).alias("precision"),
                    _safe_div(F.col(f"t{i}"), F.col("n_pos")).alias("recall"))
           for i, t in enumerate(thresholds)]
    out = row.select(F.explode(F.array(*per)).alias("r")).select("r.*")
    out = out.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall")))
    best = Window.orderBy(F.col("f1").desc(), F.col("threshold").asc())
    return out.withColumn("is_best", F.row_number().over(best) == 1)
