"""Outcome-model jobs: split, weights, training, leakage checks, scoring, metrics.

Fitted models are saved under the checkpoint root, keyed by a content
fingerprint of the feature rows plus the feature set and forest parameters;
scoring jobs load the saved model, and a refit over identical inputs reuses
it. Run records (parameters and metrics) go to a runs folder with one entry
per (run, inputs), so re-running a training job replaces its own record
instead of appending a copy.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.numeric import money
from portolan.operators import ml, projects
from portolan.operators.projects import CATEGORY_COLUMNS, UNKNOWN
from portolan.plans import project_jobs
from portolan.session import materialize, state_path
from portolan.sources.tables import path_exists, pipeline_tables, write_text_file

# Hypothetical projects used to sanity-check the honest model's opinions:
# (scenario_id, region, primary_sector, lending_instrument, commitment_usd).
WHAT_IF_SCENARIOS = (
    (1, "Eastern and Southern Africa", "Rural and Inter-Urban Roads", "Investment Project Financing", 150e6),
    (2, "Latin America and Caribbean", "Central Government (Central Agencies)", "Development Policy Lending", 5e6),
    (3, "Western and Central Africa", "Other Transportation", "Investment Project Financing", 500e6),
    (4, "Europe and Central Asia", "Banking Institutions", "Development Policy Lending", 20e6),
    (5, "South Asia", "Social Protection", "Investment Project Financing", 80e6),
)

RUN_SCHEMA = T.StructType([
    T.StructField("run_name", T.StringType()),
    T.StructField("run_key", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
])


# Saved models already loaded in this process, by path (a path names one
# immutable model: it is keyed by the training rows and parameters).
_LOADED: dict[str, PipelineModel] = {}


class ModelRun:
    """One trained feature set: model, split and held-out metrics."""

    def __init__(self, spark: SparkSession, root: str, feature_set: str = "honest",
                 table: DataFrame | None = None, **params):
        """``table`` (materialized feature rows) may be shared by several runs
        over the same inputs, and so may ``split``; otherwise they are built here."""
        self.spark = spark
        self.root = root
        self.feature_set = feature_set
        self.features = ml.FEATURE_SETS[feature_set]
        self.params = {**ml.FOREST_DEFAULTS, **params}
        self.table = table if table is not None else materialize(project_jobs.features(spark, root))
        self._split: DataFrame | None = None
        self.key = ml.fingerprint(self.table, f"{feature_set}, unseen as zeros", json.dumps(self.params, sort_keys=True))
        self.model_path = state_path(spark, "models", self.key)
        self._model: PipelineModel | None = None
        self._scored: DataFrame | None = None

    @property
    def split(self) -> DataFrame:
        """The hold-out split, built on first use (scoring a saved model needs none)."""
        if self._split is None:
            self._split = materialize(ml.stratified_split(self.table))
        return self._split

    @split.setter
    def split(self, split: DataFrame) -> None:
        self._split = split

    @property
    def model(self) -> PipelineModel:
        if self._model is None:
            cached = _LOADED.get(self.model_path)
            if cached is not None:
                self._model = cached
            elif path_exists(self.spark, f"{self.model_path}.saved"):
                self._model = PipelineModel.load(self.model_path)
            else:
                train = self.split.where(~F.col("is_test"))
                model = ml.train_forest(train, self.features, **self.params)
                model.write().overwrite().save(self.model_path)
                write_text_file(self.spark, f"{self.model_path}.saved", self.key)  # only a whole model is loaded later
                self._model = model
            _LOADED[self.model_path] = self._model
        return self._model

    def scored_test(self) -> DataFrame:
        if self._scored is None:
            self._scored = materialize(ml.score(self.model, self.split.where(F.col("is_test"))))
        return self._scored

    def metrics(self) -> DataFrame:
        """n_train, n_test, roc_auc and f1 of class 1 on the hold-out (3 dp)."""
        sizes = self.split.agg(
            F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test")
        )
        scored = self.scored_test()
        auc = ml.roc_auc(scored, "label", "p_closed").select("roc_auc")
        f1 = ml.f1_of_positive(scored)
        # Three single-row aggregates side by side.
        return sizes.crossJoin(auc).crossJoin(f1).select(
            "n_train", "n_test", F.round("roc_auc", 3).alias("roc_auc"), F.round("f1", 3).alias("f1")
        )

    def record(self, run_name: str, metrics_row) -> None:
        """Write this run's parameters and metrics as its entry in the runs folder."""
        params = {"feature_set": self.feature_set, "features": ",".join(self.features),
                  **{k: str(v) for k, v in self.params.items()}}
        metrics = {k: float(metrics_row[k]) for k in ("n_train", "n_test", "roc_auc", "f1")
                   if metrics_row[k] is not None}
        row = self.spark.createDataFrame([(run_name, self.key, params, metrics)], RUN_SCHEMA)
        row.write.mode("overwrite").parquet(self._record_path(run_name))

    def recorded(self, run_name: str) -> bool:
        """Whether the runs folder holds this run's whole entry under that name."""
        return path_exists(self.spark, f"{self._record_path(run_name)}/_SUCCESS")

    def _record_path(self, run_name: str) -> str:
        return f"{runs_root(self.spark, self.root)}/{run_name}-{self.key}"


def runs_root(spark: SparkSession, root: str) -> str:
    return state_path(spark, "runs", root)


def read_runs(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    runs = spark.read.schema(RUN_SCHEMA).parquet(f"{runs_root(spark, root)}/*")
    return runs if keys is None else runs.where(F.col("run_key").isin(*keys))


def _forest_params(params: dict | None) -> dict:
    return dict(params or {})


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable exact 80/20 per-class hold-out of the feature rows."""
    return ml.stratified_split(project_jobs.features(spark, root)).select("project_id", "label", "is_test")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return ml.class_weights(ml.stratified_split(project_jobs.features(spark, root)))


def train_outcome_model(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Train (or reuse) the honest forest, evaluate on the hold-out, record the run."""
    run = ModelRun(spark, root, "honest", **_forest_params(params))
    metrics = materialize(run.metrics())
    row = metrics.first()
    run.record("honest", row)
    pipeline_tables(spark, root).write(run.scored_test(), "ml.scored_test")
    return metrics.select(F.lit("honest").alias("run_name"), "*")


def _ablation_runs(spark: SparkSession, root: str, params: dict | None) -> dict[str, ModelRun]:
    """The runs of the leakage ablation by name; all share their feature rows. Nothing is trained yet."""
    table = materialize(project_jobs.features(spark, root))
    return {name: ModelRun(spark, root, name, table=table, **_forest_params(params)) for name in ("leaky", "honest")}


def _evaluate(runs: dict[str, ModelRun]) -> DataFrame:
    """Train the runs on one split, record them and return their metrics."""
    split = next(iter(runs.values())).split
    parts = []
    for name, run in runs.items():
        run.split = split
        metrics = materialize(run.metrics())
        run.record(name, metrics.first())
        parts.append(metrics.select(F.lit(name).alias("feature_set"), "*"))
    return reduce(DataFrame.unionByName, parts)


def leakage_ablation(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Leaky eight-feature and honest four-feature forests on one split; flags AUC > 0.95."""
    return _evaluate(_ablation_runs(spark, root, params)).withColumn("flagged", F.col("roc_auc") > ml.MAX_PLAUSIBLE_AUC)


def compare_runs_table(runs: DataFrame, max_auc: float = ml.MAX_PLAUSIBLE_AUC) -> DataFrame:
    """Runs side by side; the champion is the best unflagged AUC, ties by name."""
    from pyspark.sql import Window

    flat = runs.select(
        "run_name",
        F.col("metrics")["roc_auc"].alias("roc_auc"),
        F.col("metrics")["f1"].alias("f1"),
        F.col("params")["n_trees"].cast("int").alias("n_trees"),
        F.col("params")["max_depth"].cast("int").alias("max_depth"),
    ).withColumn("flagged", F.coalesce(F.col("roc_auc") > max_auc, F.lit(False)))
    w = Window.orderBy(F.col("flagged").asc(), F.col("roc_auc").desc_nulls_last(), F.col("run_name").asc())
    return flat.withColumn("_r", F.row_number().over(w)).select(
        "run_name", "roc_auc", "f1", "n_trees", "max_depth", "flagged",
        ((F.col("_r") == 1) & ~F.col("flagged")).alias("is_champion"),
    )


def compare_runs(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Compare the runs the leakage ablation recorded and pick the champion.

    Only runs that have no record for these feature rows and parameters are trained.
    """
    runs = _ablation_runs(spark, root, params)
    missing = {name: run for name, run in runs.items() if not run.recorded(name)}
    if missing:
        _evaluate(missing)
    recorded = read_runs(spark, root, [run.key for run in runs.values()])
    return compare_runs_table(recorded.where(F.col("run_name").isin(*runs)))


def leakage_screen(spark: SparkSession, root: str) -> DataFrame:
    return ml.leakage_screen(project_jobs.features(spark, root))


def feature_importance(spark: SparkSession, root: str, n: int = 15, params: dict | None = None) -> DataFrame:
    run = ModelRun(spark, root, "honest", **_forest_params(params))
    rows = ml.feature_importance(run.model, run.features, n)
    schema = "rank int, feature string, importance double"
    return spark.createDataFrame(rows, schema)


def _fill_categories(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) if c in CATEGORY_COLUMNS else F.col(c) for c in df.columns]
    )


def score_projects_batch(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Score Active and Pipeline projects with the saved honest model."""
    return _scored_open_projects(spark, root, params).select("project_id", "prediction", "p_closed")


def _open_projects(spark: SparkSession, root: str, params: dict | None) -> tuple[ModelRun, DataFrame]:
    """The honest model's run and the open projects that it can score."""
    silver = materialize(project_jobs.silver(spark, root))
    run = ModelRun(spark, root, "honest", table=materialize(projects.build_features(silver)), **_forest_params(params))
    open_projects = silver.where(
        F.col("status").isin("Active", "Pipeline") & F.col("commitment_usd").isNotNull()
    ).select("project_id", *CATEGORY_COLUMNS, "commitment_usd")
    return run, _fill_categories(open_projects)


def _scored_open_projects(spark: SparkSession, root: str, params: dict | None) -> DataFrame:
    run, open_projects = _open_projects(spark, root, params)
    return ml.score(run.model, open_projects)


def calibrate_project_scores(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Real chances of closing for open projects, read off how the honest model's scores turned out on the test rows."""
    run, open_projects = _open_projects(spark, root, params)
    tested = run.scored_test().select("project_id", F.col("label").cast("int").alias("label"), F.col("p_closed").alias("p_raw"))
    unknown = ml.score(run.model, open_projects).select("project_id", F.lit(None).cast("int").alias("label"), F.col("p_closed").alias("p_raw"))
    return ml.calibrated(tested, tested.unionByName(unknown))


def explain_project_scores(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """How far each feature moves an open project's chance of closing away from that of a typical project."""
    run, open_projects = _open_projects(spark, root, params)
    return ml.feature_effects(run.model, run.table, open_projects, CATEGORY_COLUMNS, "commitment_usd")


def text_leakage_screen(spark: SparkSession, root: str) -> DataFrame:
    """Text columns of silver that give the outcome away."""
    silver = materialize(project_jobs.silver(spark, root))
    labels = projects.build_features(silver).select("project_id", "label")
    return ml.text_leakage_screen(silver.join(labels, "project_id"), "project_id", (
        "project_id", "project_name", "country", "region", "primary_sector", "lending_instrument", "status"))


def portfolio_at_risk(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Open commitments per region and sector, and how much of them the honest model expects to be dropped."""
    usd = F.col("commitment_usd")
    return _scored_open_projects(spark, root, params).groupBy("region", "primary_sector").agg(
        F.count("*").alias("n_projects"),
        F.sum(money(usd)).cast("double").alias("total_commitment_usd"),
        F.count_if(F.col("prediction") == 0).alias("n_predicted_dropped"),
        F.sum(usd * (1 - F.col("p_closed"))).alias("expected_dropped_usd"),
    )


def scored_test_metrics(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Metric summary of the honest model on the held-out rows."""
    run = ModelRun(spark, root, "honest", **_forest_params(params))
    return ml.classification_metrics(run.scored_test(), "label", "p_closed", "prediction")


def what_if_scores(spark: SparkSession, root: str, scenarios=WHAT_IF_SCENARIOS, params: dict | None = None) -> DataFrame:
    """Probability of completion for hypothetical projects, to 3 decimals."""
    run = ModelRun(spark, root, "honest", **_forest_params(params))
    table = spark.createDataFrame(
        list(scenarios),
        "scenario_id int, region string, primary_sector string, lending_instrument string, commitment_usd double",
    )
    return ml.score(run.model, table).select("scenario_id", F.round("p_closed", 3).alias("p_success"))
