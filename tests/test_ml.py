"""Split exactness and layout independence; exact AUC against the pairwise definition."""

from __future__ import annotations

import itertools
import random

from portolan.operators import ml


def test_split_is_exact_and_layout_independent(spark):
    rows = [(f"P{i:05d}", 1 if i % 7 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "project_id string, label int")
    a = {r["project_id"]: r["is_test"] for r in ml.stratified_split(df.repartition(1)).collect()}
    b = {r["project_id"]: r["is_test"] for r in ml.stratified_split(df.repartition(7)).collect()}
    assert a == b
    for label in (0, 1):
        size = sum(1 for _, y in rows if y == label)
        assert sum(a[p] for p, y in rows if y == label) == int(size * 0.2 + 0.5)
    only_ones = spark.createDataFrame([r for r in rows if r[1] == 1], "project_id string, label int")
    c = {r["project_id"]: r["is_test"] for r in ml.stratified_split(only_ones).collect()}
    assert all(c[p] == a[p] for p in c)


def pairwise_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_exact(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = ml.roc_auc(df).first()
    assert abs(got["roc_auc"] - pairwise_auc(rows)) < 1e-12
    perfect = spark.createDataFrame([(1, 0.9), (1, 0.8), (0, 0.1)], "label int, score double")
    assert ml.roc_auc(perfect).first()["roc_auc"] == 1.0
    constant = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.5)], "label int, score double")
    assert ml.roc_auc(constant).first()["roc_auc"] == 0.5
    one_class = spark.createDataFrame([(1, 0.5), (1, 0.7)], "label int, score double")
    assert ml.roc_auc(one_class).first()["roc_auc"] is None


def test_confusion_and_report(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "label int, prediction int")
    cells = {(r["label"], r["prediction"]): r["n"] for r in ml.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    report = {r["name"]: r for r in ml.classification_report(df).collect()}
    assert report["Closed"]["precision"] == 1.0 and report["Closed"]["recall"] == 0.5
    assert report["accuracy"]["f1"] == 0.75 and report["accuracy"]["precision"] is None
