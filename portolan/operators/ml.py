"""Outcome model: split, class weights, forest, scoring and exact metrics.

Split. Each row gets a seeded 64-bit hash of its key; within each label the
rows with the smallest hashes form the test set, exactly
``round_half_up(test_size * class size)`` of them. The cut is found without a
global sort: rows are counted per (label, hash prefix), a running sum over
those few thousand counts finds the prefix holding the cut, and only the rows
of that one prefix are ranked. The result depends only on the keys and seed.

Metrics. ROC AUC counts ties half and uses no binning: rows are collapsed to
one row per distinct score, and running class counts over the score order are
computed in value buckets (bucket offsets from a small per-bucket table,
running sums within a bucket), so no single task sorts all scores.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.session import materialize

HONEST_FEATURES = ("region", "primary_sector", "lending_instrument", "commitment_usd")
LEAKY_FEATURES = HONEST_FEATURES + ("approval_year", "planned_duration_days", "has_approval_date", "has_closing_date")
FEATURE_SETS = {"leaky": LEAKY_FEATURES, "honest": HONEST_FEATURES}
CATEGORICAL = ("region", "primary_sector", "lending_instrument")
SCREENED_FEATURES = ("commitment_usd", "approval_year", "planned_duration_days", "has_approval_date", "has_closing_date")
MAX_PLAUSIBLE_AUC = 0.95

FOREST_DEFAULTS = {"n_trees": 200, "max_depth": 10, "seed": 42}


# ------------------------------------------------------------------ split


def _half_up_count(test_size: float, n: Column) -> Column:
    frac = Fraction(test_size).limit_denominator(10**6)
    num, den = frac.numerator, frac.denominator
    return F.floor((n * F.lit(2 * num) + F.lit(den)) / F.lit(2 * den)).cast("long")


def stratified_split(df: DataFrame, key: str = "project_id", label: str = "label",
                     test_size: float = 0.2, seed: int = 42, prefix_bits: int = 12) -> DataFrame:
    """Adds ``is_test``: an exact, seeded, layout-independent per-class hold-out."""
    h = F.xxhash64(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - prefix_bits))
    counts = keyed.groupBy(label, "_b").agg(F.count("*").alias("_n"))
    running = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        counts.withColumn("_cum", F.sum("_n").over(running))
        .withColumn("_ntest", _half_up_count(test_size, F.sum("_n").over(Window.partitionBy(label))))
        .withColumn("_before", F.col("_cum") - F.col("_n"))
        .where((F.col("_before") < F.col("_ntest")) & (F.col("_cum") >= F.col("_ntest")))
        .select(label, F.col("_b").alias("_cut"), (F.col("_ntest") - F.col("_before")).alias("_need"))
    )
    # One row per label value: a bounded broadcast.
    tagged = keyed.join(F.broadcast(cuts), label, "left")
    settled = tagged.where(F.col("_cut").isNull() | (F.col("_b") != F.col("_cut"))).withColumn(
        "is_test", F.coalesce(F.col("_b") < F.col("_cut"), F.lit(False))
    )
    edge = tagged.where(F.col("_b") == F.col("_cut"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_h", key))
    edge = edge.withColumn("is_test", rank <= F.col("_need"))
    return settled.unionByName(edge).drop("_h", "_b", "_cut", "_need")


def class_weights(split: DataFrame, label: str = "label", n_classes: int = 2) -> DataFrame:
    """Balanced weights N / (classes * n) from the training rows."""
    counts = split.where(~F.col("is_test")).groupBy(label).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, "n", (total / (F.lit(n_classes) * F.col("n"))).cast("double").alias("weight"))


# ------------------------------------------------------------------ forest


def _pipeline(features: tuple[str, ...], params: dict, weight_col: str | None) -> Pipeline:
    cats = [c for c in features if c in CATEGORICAL]
    nums = [c for c in features if c not in CATEGORICAL]
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in cats
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in cats], outputCols=[f"{c}__vec" for c in cats],
        dropLast=True,  # the last index is the one for unseen categories
    )
    assembler = VectorAssembler(inputCols=[f"{c}__vec" for c in cats] + list(nums), outputCol="features",
                                handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=params["n_trees"], maxDepth=params["max_depth"],
        seed=params["seed"], featureSubsetStrategy="sqrt", **({"weightCol": weight_col} if weight_col else {}),
    )
    return Pipeline(stages=[*indexers, encoder, assembler, forest])


def train_forest(train: DataFrame, features: tuple[str, ...] = HONEST_FEATURES, **params) -> PipelineModel:
    """Weighted random forest: one indicator per training category plus numerics.

    Class weights come from the training rows (one row per class, broadcast).
    Categories unseen in training encode as all zeros.
    """
    p = {**FOREST_DEFAULTS, **params}
    weights = class_weights(train.withColumn("is_test", F.lit(False))).select("label", "weight")
    weighted = train.join(F.broadcast(weights), "label")
    return _pipeline(tuple(features), p, "weight").fit(weighted)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``p_closed`` (probability of label 1) and ``prediction`` (p > 0.5)."""
    out = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    keep = [c for c in df.columns]
    return out.select(*keep, p.alias("p_closed")).withColumn("prediction", (F.col("p_closed") > 0.5).cast("int"))


def feature_names(model: PipelineModel, features: tuple[str, ...] = HONEST_FEATURES) -> list[str]:
    """Expanded feature names in vector order: ``<column>_<category>`` then numerics."""
    indexers = {m.getInputCol(): m for m in model.stages if hasattr(m, "labels") and hasattr(m, "getInputCol")}
    names = []
    for c in features:
        if c in CATEGORICAL:
            names.extend(f"{c}_{label}" for label in indexers[c].labels)
    names.extend(c for c in features if c not in CATEGORICAL)
    return names


def feature_importance(model: PipelineModel, features: tuple[str, ...] = HONEST_FEATURES, n: int = 15) -> list[tuple]:
    """The n largest impurity importances (sum to 1 over all), ties by name."""
    imp = model.stages[-1].featureImportances.toArray()
    names = feature_names(model, features)
    ranked = sorted(zip(names, (float(x) for x in imp)), key=lambda t: (-t[1], t[0]))[:n]
    return [(i + 1, name, value) for i, (name, value) in enumerate(ranked)]


def fingerprint(df: DataFrame, *extra: str) -> str:
    """Content fingerprint of a table (row count and order-free hash sum)."""
    row = df.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return hashlib.sha1(f"{row['n']}:{row['h']}:{':'.join(extra)}".encode()).hexdigest()[:16]


# ------------------------------------------------------------------ metrics


def _score_counts(df: DataFrame, label: str, score_col: str, parts: list[str]) -> DataFrame:
    """One row per distinct score (per partition) with class counts below it."""
    d = df.groupBy(*parts, F.col(score_col).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    # Buckets hold about equally many distinct scores, however the scores are spread.
    cuts = d.groupBy(*parts).agg(F.percentile_approx("_s", [i / 256 for i in range(1, 256)]).alias("_cuts"))
    d = d.join(cuts, parts) if parts else d.crossJoin(F.broadcast(cuts))
    d = d.withColumn("_bk", F.size(F.filter("_cuts", lambda c: c < F.col("_s")))).drop("_cuts")
    per_bucket = d.groupBy(*parts, "_bk").agg(F.sum("_pos").alias("_bpos"), F.sum("_neg").alias("_bneg"))
    before = Window.partitionBy(*parts).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *parts, "_bk",
        F.coalesce(F.sum("_bpos").over(before), F.lit(0)).alias("_pos_off"),
        F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_neg_off"),
    )
    inside = Window.partitionBy(*parts, "_bk").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    return d.join(per_bucket, [*parts, "_bk"]).select(
        *parts, "_s", "_pos", "_neg",
        (F.col("_pos_off") + F.coalesce(F.sum("_pos").over(inside), F.lit(0))).alias("_pos_below"),
        (F.col("_neg_off") + F.coalesce(F.sum("_neg").over(inside), F.lit(0))).alias("_neg_below"),
    )


def ranking_metrics(df: DataFrame, label: str = "label", score_col: str = "score",
                    parts: list[str] | None = None) -> DataFrame:
    """ROC AUC (ties half) and average precision per partition; null if a class is absent."""
    parts = parts or []
    df = df.where(F.col(score_col).isNotNull())
    c = _score_counts(df, label, score_col, parts)
    big = "decimal(38,0)"
    totals = df.groupBy(*parts).agg(F.count_if(F.col(label) == 1).alias("_P"), F.count_if(F.col(label) == 0).alias("_N"))
    c = c.join(totals, parts) if parts else c.crossJoin(F.broadcast(totals))
    tp = F.col("_P") - F.col("_pos_below")
    fp = F.col("_N") - F.col("_neg_below")
    agg = c.groupBy(*parts).agg(
        F.first("_P").alias("n_pos"),
        F.first("_N").alias("n_neg"),
        F.sum((F.col("_pos") * (F.col("_neg_below") * 2 + F.col("_neg"))).cast(big)).alias("_u2"),
        F.sum(F.col("_pos") / F.col("_P") * tp / (tp + fp)).alias("_ap"),
    )
    has_both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        *parts, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
        F.when(has_both, F.col("_u2").cast("double") / (F.col("n_pos") * F.col("n_neg") * 2.0)).alias("roc_auc"),
        F.when(has_both, F.col("_ap")).alias("pr_auc"),
    )


def roc_auc(df: DataFrame, label: str = "label", score_col: str = "score") -> DataFrame:
    return ranking_metrics(df, label, score_col).select("n_pos", "n_neg", "roc_auc")


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def confusion_cells(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with n, tp, fp, tn, fn."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count("*").alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows, one per (label, prediction) pair, zeros included."""
    cells = confusion_cells(df, label, prediction)
    return cells.select(F.expr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (label, prediction, n)"
    )).select(F.col("label").cast("int"), F.col("prediction").cast("int"), F.col("n").cast("long"))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction",
                          names: tuple[str, str] = ("Dropped", "Closed")) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    c = confusion_cells(df, label, prediction)
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n"))
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1 = _safe_div(2 * p1 * r1, p1 + r1)
    f0 = _safe_div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    stats = c.select(
        p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"),
        _safe_div(tp + tn, n).alias("acc"), n.alias("n"),
    )
    def row(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("name"), precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    p0, r0, f0, s0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    p1, r1, f1, s1 = F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")
    total = F.col("n")
    rows = F.array(
        row(names[0], p0, r0, f0, s0),
        row(names[1], p1, r1, f1, s1),
        row("accuracy", none, none, F.col("acc"), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", _safe_div(p0 * s0 + p1 * s1, total), _safe_div(r0 * s0 + r1 * s1, total),
            _safe_div(f0 * s0 + f1 * s1, total), total),
    )
    return stats.select(F.inline(rows)).select(
        "name", F.col("precision").cast("double"), F.col("recall").cast("double"),
        F.col("f1").cast("double"), F.col("support").cast("long"),
    )


def classification_metrics(df: DataFrame, label: str = "label", score_col: str = "score",
                           prediction: str = "prediction") -> DataFrame:
    """One row: confusion cells, accuracy, precision, recall, F1, log loss, ROC AUC, PR AUC (3 dp)."""
    eps = 1e-15
    p = F.least(F.greatest(F.col(score_col).cast("double"), F.lit(eps)), F.lit(1 - eps))
    loss = df.agg(F.avg(F.when(F.col(label) == 1, -F.ln(p)).otherwise(-F.ln(1 - p))).alias("log_loss"))
    cells = confusion_cells(df, label, prediction)
    ranks = ranking_metrics(df, label, score_col).select("roc_auc", "pr_auc")
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n"))
    precision, recall = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    # Three single-row aggregates side by side.
    one = cells.crossJoin(loss).crossJoin(ranks)
    return one.select(
        "n", "tp", "fp", "tn", "fn",
        F.round(_safe_div(tp + tn, n), 3).alias("accuracy"),
        F.round(precision, 3).alias("precision"),
        F.round(recall, 3).alias("recall"),
        F.round(_safe_div(2 * precision * recall, precision + recall), 3).alias("f1"),
        F.round("log_loss", 3).alias("log_loss"),
        F.round("roc_auc", 3).alias("roc_auc"),
        F.round("pr_auc", 3).alias("pr_auc"),
    )


def f1_of_positive(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with the F1 of class 1 (0/0 gives 0)."""
    c = confusion_cells(df, label, prediction)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision, recall = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    return c.select(_safe_div(2 * precision * recall, precision + recall).alias("f1"))


def leakage_screen(features: DataFrame, columns: tuple[str, ...] = SCREENED_FEATURES,
                   max_auc: float = MAX_PLAUSIBLE_AUC) -> DataFrame:
    """Single-feature AUC per numeric column; flags near-perfect separation."""
    long = features.select(
        "label", F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns
        ])).alias("f")
    ).select("label", "f.feature", "f.value")
    m = ranking_metrics(long, "label", "value", parts=["feature"])
    names = features.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("feature"))
    out = names.join(m, "feature", "left")
    sep = F.greatest(F.col("roc_auc"), 1 - F.col("roc_auc"))
    return out.select(
        "feature", F.col("roc_auc").alias("auc"), sep.alias("separation"),
        F.coalesce(sep > max_auc, F.lit(False)).alias("flagged"),
    )


def _numbered(df: DataFrame, part: str, order: str) -> DataFrame:
    """``df`` with ``number``, each row's place from 0 within its ``part`` by ``order``, without sorting a part in one task."""
    placed = materialize(df.repartitionByRange(part, order).sortWithinPartitions(part, order).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    spans = placed.groupBy(part, "_task").agg(F.min("_at").alias("_lowest"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(part).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))  # a row per task
    starts = spans.select(part, "_task", "_lowest", F.coalesce(before, F.lit(0)).alias("_before"))
    return placed.join(starts, [part, "_task"]).withColumn("number", F.col("_before") + F.col("_at") - F.col("_lowest")).drop(
        "_at", "_task", "_lowest", "_before")


def text_leakage_screen(rows: DataFrame, key: str, columns: tuple[str, ...], folds: int = 5, max_auc: float = MAX_PLAUSIBLE_AUC) -> DataFrame:
    """``leakage_screen`` for text columns, each value scored by how often it goes with label 1.

    A row's score comes from the other folds only, so a column of ids doesn't give itself away. Rows are dealt into folds by
    their place within their label, in the order of ``key``.
    """
    numbered = _numbered(rows.select("label", *dict.fromkeys((key, *columns))), "label", key)
    value = [F.struct(F.lit(c).alias("feature"), F.concat(F.lit("="), F.col(c)).alias("value")) for c in columns]
    long = materialize(numbered.select("label", (F.col("number") % folds).alias("fold"), F.explode(F.array(*value)).alias("f")).select(
        "label", "fold", "f.feature", F.coalesce("f.value", F.lit("")).alias("value")))
    cells = long.groupBy("feature", "value", "fold").agg(F.count("*").alias("n"), F.sum("label").alias("closed"))
    others = Window.partitionBy("feature", "value")  # at most a row for each fold
    n, closed = (F.sum(c).over(others) - F.col(c) for c in ("n", "closed"))
    overall = numbered.agg(F.avg("label").alias("overall"))
    scores = cells.crossJoin(F.broadcast(overall)).select("feature", "value", "fold", F.when(n > 0, closed / n).otherwise(F.col("overall")).alias("score"))
    m = ranking_metrics(long.join(scores, ["feature", "value", "fold"]), "label", "score", parts=["feature"])
    counted = cells.select("feature", "value").distinct().groupBy("feature").agg(F.count("*").alias("n_values"))
    names = rows.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("feature"))
    separation = F.greatest(F.col("roc_auc"), 1 - F.col("roc_auc"))
    return names.join(counted, "feature", "left").join(m, "feature", "left").select(
        "feature", F.coalesce("n_values", F.lit(0)).alias("n_values"), F.col("roc_auc").alias("auc"), separation.alias("separation"),
        F.coalesce(separation > max_auc, F.lit(False)).alias("flagged"))


def calibrated(tested: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``p_closed``, the chance that scores like ``p_raw`` turned out to have on ``tested`` rows (label, p_raw).

    Isotonic regression: the best fit that never falls as the score rises. Scores between tested ones lie on the straight line between
    them. Without tested rows nothing is known.
    """
    if tested.isEmpty():
        return rows.withColumn("p_closed", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="p_raw", labelCol="_label", predictionCol="p_closed").fit(
        tested.select("p_raw", F.col("label").cast("double").alias("_label")))
    return model.transform(rows)


def feature_effects(model, table: DataFrame, rows: DataFrame, categories: tuple[str, ...], amount: str) -> DataFrame:
    """Per row and feature, the change in ``p_closed`` that its value makes against the feature's baseline.

    Baselines come from ``table``: the most frequent value of each category (ties: the first), the lower median of ``amount``.
    """
    counts = table.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in categories])).alias("f")).groupBy("f").count()
    typical = {r["feature"]: r["value"] for r in counts.groupBy("f.feature").agg(
        F.min_by("f.value", F.struct(-F.col("count"), F.col("f.value"))).alias("value")).collect()}
    typical[amount] = table.agg(F.expr(f"percentile_disc(0.5) within group (order by {amount})")).first()[0]
    features = [*categories, amount]

    def replaced(feature: str | None) -> Column:
        values = [F.lit(typical.get(c)).cast(rows.schema[c].dataType).alias(c) if c == feature else F.col(c) for c in features]
        same = F.col(feature) == F.lit(typical.get(feature)) if feature else F.lit(False)
        return F.struct(F.lit(feature).cast("string").alias("feature"), same.alias("at_baseline"), *values)

    scored = score(model, rows.select("project_id", F.inline(F.array(*map(replaced, [None, *features])))))
    own = Window.partitionBy("project_id")
    found = scored.withColumn("p_own", F.max(F.when(F.col("feature").isNull(), F.col("p_closed"))).over(own)).where("feature is not null")
    found = found.withColumn("effect", F.col("p_own") - F.col("p_closed"))
    return found.select(
        "project_id", "feature", "at_baseline", F.col("p_own").alias("p_closed"), F.col("p_closed").alias("p_baseline"), "effect",
        F.row_number().over(own.orderBy("effect", "feature")).alias("rank"))
