"""Exact evaluation metrics as distributed aggregates.

AUC is the Mann-Whitney statistic: scores are first aggregated to
``(score, positives, negatives)`` and the negatives below each score come
from :func:`~cohortlens.operators.ordering.running_totals`, so no task sorts
the full table.  Ties count one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.ordering import (BUCKET, bucket_totals, exact_quantiles, range_buckets,
                                           running_totals)


def score_counts(df: DataFrame, label: str, score: str,
                 by: list[str] | None = None) -> DataFrame:
    """``by..., score, pos, neg`` per distinct non-null score."""
    by = list(by or [])
    y = F.col(label).cast("long")
    return (df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
            .select(*by, F.col(score).cast("double").alias("score"), y.alias("y"))
            .groupBy(*by, "score").agg(F.sum("y").alias("pos"),
                                        F.sum(F.lit(1) - F.col("y")).alias("neg")))


def roc_auc(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """``by..., n, positives, auc``; auc NULL when a class is absent."""
    by = list(by or [])
    counts = score_counts(df, label, score, by)
    ranked = running_totals(counts, ["score"], ["neg"], by)
    below = F.col("cum_neg") - F.col("neg")
    contrib = F.col("pos").cast("double") * (below + 0.5 * F.col("neg"))
    agg = ranked.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                  F.sum(contrib).alias("_u"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("_u") / F.col("P").cast("double") / F.col("N"))
    return agg.select(*by, (F.col("P") + F.col("N")).cast("long").alias("n"),
                      F.col("P").cast("long").alias("positives"), auc.alias("auc"))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """``point, threshold, fpr, tpr``, from (NULL, 0, 0) over descending scores.

    A point between two others is dropped when its steps in both counts equal
    those of the next point; the highest and the lowest score stay.  The counts
    per score are ranged once: a point's next lower score is the row before it
    in its range, or the last row of the range below.
    """
    tagged = range_buckets(score_counts(df, label, score), ["score"])
    step = F.struct("neg", "pos")
    last = tagged.groupBy(BUCKET).agg(F.max_by(step, "score").alias("_last"))
    below = last.select(BUCKET, F.lag("_last").over(Window.orderBy(BUCKET)).alias("_below"))
    inside = Window.partitionBy(BUCKET).orderBy("score")
    ends = tagged.agg(F.max("score").alias("_highest"), F.sum("neg").alias("N"), F.sum("pos").alias("P"))
    totals = bucket_totals(tagged, ["score"], ["neg", "pos"]).withColumn("_lower", F.lag(step).over(inside))
    lower = F.coalesce("_lower", "_below")
    points = totals.join(below, BUCKET).crossJoin(F.broadcast(ends)).withColumn(
        "one", F.when(lower.isNull() | (F.col("score") == F.col("_highest")) | (lower != step), 1).otherwise(0)) \
        .select(BUCKET, "score", "neg", "pos", "cum_neg", "cum_pos", "N", "P", "one").checkpoint()
    numbered = bucket_totals(points, ["score"], ["one"]).where("one = 1")

    def rate(total: str, name: str) -> Column:
        # Totals ascend, so rows at or above a score are all but those below it.
        reached = F.col(total) - F.col(f"cum_{name}") + F.col(name)
        return F.when(F.col(total) > 0, reached / F.col(total)).otherwise(F.lit(0.0))

    curve = numbered.select((F.col("grp_one") - F.col("cum_one") + 2).cast("int").alias("point"),
                            F.col("score").alias("threshold"), rate("N", "neg").alias("fpr"), rate("P", "pos").alias("tpr"))
    origin = ends.where(F.col("_highest").isNotNull()).select(
        F.lit(1).alias("point"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per-class precision, recall, F1, specificity, support; accuracy; averages.

    Rows ``'0'``, ``'1'``, ``'accuracy'``, ``'macro avg'``, ``'weighted avg'``.
    A ratio with a zero denominator is 0.
    """
    y, p = F.col(label).cast("int"), F.col(pred).cast("int")
    cm = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                F.count_if((y == 0) & (p == 1)).alias("fp"),
                F.count_if((y == 0) & (p == 0)).alias("tn"),
                F.count_if((y == 1) & (p == 0)).alias("fn"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    prec1, rec1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    prec0, rec0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1 = _ratio(2 * prec1 * rec1, prec1 + rec1)
    f1_0 = _ratio(2 * prec0 * rec0, prec0 + rec0)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    acc = _ratio(tp + tn, total)

    def wavg(a, b):
        return _ratio(a * s0 + b * s1, total)

    rows = [
        ("0", prec0, rec0, f1_0, rec1, s0),
        ("1", prec1, rec1, f1_1, rec0, s1),
        ("accuracy", acc, acc, acc, F.lit(None).cast("double"), total),
        ("macro avg", (prec0 + prec1) / 2, (rec0 + rec1) / 2, (f1_0 + f1_1) / 2,
         (rec1 + rec0) / 2, total),
        ("weighted avg", wavg(prec0, prec1), wavg(rec0, rec1), wavg(f1_0, f1_1),
         wavg(rec1, rec0), total),
    ]
    arr = F.array(*[F.struct(F.lit(n).alias("label"), a.alias("precision"), b.alias("recall"),
                             c.alias("f1"), d.alias("specificity"),
                             e.cast("long").alias("support")) for n, a, b, c, d, e in rows])
    return cm.select(F.explode(arr).alias("r")).select("r.*")


def auc_disparity(group_auc: DataFrame, group: str = "group") -> DataFrame:
    """Adds best/worst group (ties by name), their gap and a band to every row."""
    scored = group_auc.where(F.col("auc").isNotNull())
    summary = scored.agg(
        F.min(F.struct((-F.col("auc")).alias("k"), F.col(group).alias("g"))).alias("_best"),
        F.min(F.struct(F.col("auc").alias("k"), F.col(group).alias("g"))).alias("_worst"))
    gap = -F.col("_best.k") - F.col("_worst.k")
    band = (F.when(gap.isNull(), F.lit(None)).when(gap < 0.05, "low")
            .when(gap < 0.15, "moderate").otherwise("high"))
    facts = summary.select(F.col("_best.g").alias("best_group"),
                           F.col("_worst.g").alias("worst_group"),
                           gap.alias("gap"), band.alias("band"))
    return group_auc.crossJoin(F.broadcast(facts))


def group_parity(df: DataFrame, label: str, score: str, attributes: list[str], threshold: float = 0.5) -> DataFrame:
    """Selection and false-positive rates per group of each attribute, with their gaps.

    ``disparate_impact`` compares a group's selection rate with the attribute's
    highest; the gaps are the highest minus the lowest rate.  Rows without a
    group are left out of that attribute.
    """
    groups = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group")) for a in attributes]))
    flagged, living = F.col(score) >= threshold, F.col(label) == 0
    counts = df.select(label, score, groups.alias("_g")).where("_g.group is not null").groupBy("_g").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(living).alias("living"), F.count_if(flagged).alias("_flagged"),
        F.count_if(flagged & living).alias("_false"))
    rates = counts.select("_g.*", "n", "living", (F.col("_flagged") / F.col("n")).alias("selection_rate"),
                          F.when(F.col("living") > 0, F.col("_false") / F.col("living")).alias("false_positive_rate"))
    whole = Window.partitionBy("attribute")

    def gap(rate: str) -> Column:
        return F.max(rate).over(whole) - F.min(rate).over(whole)

    highest = F.max("selection_rate").over(whole)
    return rates.select("*", F.when(highest > 0, F.col("selection_rate") / highest).alias("disparate_impact"),
                        gap("selection_rate").alias("parity_gap"), gap("false_positive_rate").alias("fpr_gap"))


def calibration_bins(df: DataFrame, label: str, score: str, bins: int = 10) -> DataFrame:
    """Predicted against observed rate in equal-count bins of the score.

    Bin edges are the exact ``i / bins`` quantiles of the score (one row,
    broadcast); a row's bin is one plus the number of edges below its score.
    Returns ``bin, rows, mean_predicted, observed_rate, min_score, max_score``.
    """
    probs = [i / bins for i in range(1, bins)]
    edges = exact_quantiles(df, [score], probs).select(
        F.array(*[F.col(f"q_{i}") for i in range(len(probs))]).alias("_edges"))
    x = F.col(score)
    b = F.lit(1) + F.size(F.filter("_edges", lambda e: e < x))
    binned = df.where(x.isNotNull()).crossJoin(F.broadcast(edges)).select(
        b.cast("int").alias("bin"), x.alias("_s"), F.col(label).alias("_y"))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("_s").alias("mean_predicted"),
        F.avg("_y").alias("observed_rate"), F.min("_s").alias("min_score"),
        F.max("_s").alias("max_score"))


def auc_intervals(df: DataFrame, label: str, score: str, by: list[str]) -> DataFrame:
    """``by..., n, positives, auc, error, low, high``: AUC with a 95 % interval per group.

    The error comes from placement values: for each positive the share of
    negatives scored lower, for each negative the share of positives scored
    higher, ties counting one half.  Their variances, over the size of each class,
    add up to that of the AUC.  With fewer than two rows of a class, error and
    interval are null.
    """
    ranked = running_totals(score_counts(df, label, score, by), ["score"], ["pos", "neg"], by)
    placed = ranked.select(
        *by, "pos", "neg", "grp_pos", "grp_neg",
        ((F.col("cum_neg") - F.col("neg") / 2) / F.nullif("grp_neg", F.lit(0))).alias("below"),
        ((F.col("grp_pos") - F.col("cum_pos") + F.col("pos") / 2) / F.nullif("grp_pos", F.lit(0))).alias("above"))
    auc = placed.groupBy(*by).agg((F.sum(F.col("pos") * F.col("below")) / F.nullif(F.sum("pos"), F.lit(0))).alias("auc"))

    def part(count: str, value: str) -> Column:
        # Both kinds of placement values have the AUC as their mean.
        squares = F.sum(F.col(count) * F.pow(F.col(value) - F.col("auc"), F.lit(2)))
        total = F.max(f"grp_{count}")
        return F.when(total > 1, squares / (total - 1) / total)

    groups = placed.join(auc, by).groupBy(*by, "auc").agg(
        F.max(F.col("grp_pos") + F.col("grp_neg")).cast("long").alias("n"), F.max("grp_pos").cast("long").alias("positives"),
        F.sqrt(part("pos", "below") + part("neg", "above")).alias("error"))
    margin = F.col("error") * 1.96
    return groups.select(*by, "n", "positives", "auc", "error",
                         F.when(margin.isNotNull(), F.greatest(F.col("auc") - margin, F.lit(0.0))).alias("low"),
                         F.when(margin.isNotNull(), F.least(F.col("auc") + margin, F.lit(1.0))).alias("high"))
