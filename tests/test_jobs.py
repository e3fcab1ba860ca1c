"""Laws that hold between jobs over the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portolan.backends.models import HashingEmbedder
from portolan.operators import answers, audit
from portolan.plans import answer_jobs, document_jobs, model_jobs, project_jobs, refresh
from portolan.sources.tables import read_input
from portolan.streaming import jobs as streams


def test_silver_counts_and_features(spark, sf001):
    silver = project_jobs.build_silver_projects(spark, sf001)
    n = silver.count()
    assert silver.select("project_id").distinct().count() == n
    assert project_jobs.status_counts(spark, sf001).agg(F.sum("n")).first()[0] == n
    labels = {r["label"] for r in project_jobs.build_project_features(spark, sf001).select("label").distinct().collect()}
    assert labels == {0, 1}
    funnel = {(r["stage"], r["class"]): r["n"] for r in project_jobs.filter_funnel(spark, sf001).collect()}
    assert len(funnel) == 8 and funnel[("saved", "0")] > 0


def test_upsert_equals_rebuild(spark, sf001):
    merged = refresh.upsert_silver_projects(spark, sf001)
    rebuilt = project_jobs.build_silver_projects(spark, sf001)
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0
    again = refresh.upsert_silver_projects(spark, sf001)
    assert again.exceptAll(rebuilt).count() == 0


def test_document_partition_and_chunk_sums(spark, sf001):
    manifest = document_jobs.report_listing_manifest(spark, sf001).count()
    got = document_jobs.ingest_report_documents(spark, sf001).count()
    missing = document_jobs.missing_report_files(spark, sf001).count()
    assert got + missing == manifest
    total = document_jobs.chunk_counts(spark, sf001).agg(F.sum("n_chunks")).first()[0]
    assert total == document_jobs.chunk_reports(spark, sf001).count()


def test_refresh_embeds_only_what_changed(spark, sf001):
    embedder = HashingEmbedder("embed-large-v1", 1024)
    chunks = document_jobs.chunks(spark, sf001)
    stored = read_input(spark, sf001, "chunk_embeddings")
    first = answers.refresh_embeddings(chunks, stored, embedder).checkpoint()
    assert first.count() == chunks.count()
    plan = answer_jobs.embedding_refresh_plan(spark, sf001).agg(F.sum("n_to_embed")).first()[0]
    assert first.where(F.col("status") == "embedded").count() == plan
    second = answers.refresh_embeddings(chunks, first, embedder)
    assert second.where(F.col("status") == "embedded").count() == 0


def test_streams_match_batch_and_restart(spark, sf001):
    windows = streams.stream_endpoint_token_windows(spark, sf001)
    usage = read_input(spark, sf001, "endpoint_usage")
    assert windows.agg(F.sum("requests")).first()[0] == usage.count()
    again = streams.stream_endpoint_token_windows(spark, sf001)
    assert again.agg(F.sum("requests")).first()[0] == usage.count()
    dedup = streams.stream_audit_dedup(spark, sf001)
    audit = read_input(spark, sf001, "access_audit")
    assert dedup.count() == audit.select("event_id").distinct().count()
    assert streams.stream_audit_dedup(spark, sf001).count() == dedup.count()
    hits = streams.stream_question_retrieval(spark, sf001)
    batch = document_jobs.question_topk_chunks(spark, sf001)
    assert hits.exceptAll(batch).count() == 0 and batch.exceptAll(hits).count() == 0


def test_questions_that_arrive_later_are_answered_once(spark, sf0001, tmp_path):
    root, questions = str(tmp_path), read_input(spark, sf0001, "questions")
    read_input(spark, sf0001, "chunk_embeddings").write.parquet(f"{root}/chunk_embeddings.parquet")
    questions.where("question_id % 2 = 0").write.parquet(f"{root}/questions.parquet")
    first = streams.stream_question_retrieval(spark, root).collect()
    assert first and all(r["question_id"] % 2 == 0 for r in first)
    questions.write.mode("append").parquet(f"{root}/questions.parquet")  # the even ones a second time
    hits = sorted(streams.stream_question_retrieval(spark, root).collect())
    expected = sorted(document_jobs.question_topk_chunks(spark, sf0001).collect())
    assert [r[:4] for r in hits] == [r[:4] for r in expected]
    assert [r["score"] for r in hits] == pytest.approx([r["score"] for r in expected], abs=1e-12)  # sums of other batches round differently


def test_model_laws(spark, sf001, monkeypatch):
    params = {"n_trees": 20, "max_depth": 6}
    ablation = {r["feature_set"]: r for r in model_jobs.leakage_ablation(spark, sf001, params).collect()}
    assert ablation["leaky"]["roc_auc"] >= 0.99 and ablation["leaky"]["flagged"]
    assert not ablation["honest"]["flagged"]
    with monkeypatch.context() as recorded:
        recorded.delattr(model_jobs.ModelRun, "metrics")  # recorded runs are compared without evaluating them again
        runs = {r["run_name"]: r for r in model_jobs.compare_runs(spark, sf001, params).collect()}
    assert runs["honest"]["is_champion"] and not runs["leaky"]["is_champion"]
    scores = model_jobs.score_projects_batch(spark, sf001, params)
    assert scores.where((F.col("p_closed") < 0) | (F.col("p_closed") > 1)).count() == 0
    importance = model_jobs.feature_importance(spark, sf001, params=params).collect()
    assert len(importance) <= 15 and sum(r["importance"] for r in importance) <= 1 + 1e-9


def test_hybrid_report_answers_every_sector(spark, sf001):
    """The model is made up and fails for one sector."""

    def model(prompts):
        if "reported in Education projects?" in prompts[0]:
            raise ValueError("no reply")
        return ["yes"] * len(prompts)

    report = {r["primary_sector"]: r for r in answer_jobs.hybrid_sector_report(spark, sf001, model).collect()}
    feats = project_jobs.build_project_features(spark, sf001)
    assert set(report) == {r[0] for r in feats.select("primary_sector").distinct().collect()}
    assert all((r["answer"] is None) == (r["error"] is not None) for r in report.values())
    assert all(r["answer"] == "yes" and r["sources"] for s, r in report.items() if s != "Education")
    assert "Education" not in report or report["Education"]["error"] == "ValueError: no reply"
    one = project_jobs.sector_completion(spark, sf001).orderBy("rank").drop("rank").collect()
    assert [tuple(r) for r in report["Social Protection"]["regions"]] == [tuple(r) for r in one]


def test_every_question_gets_a_vector_and_an_answer(spark, sf0001):
    asked = answer_jobs.embed_questions(spark, sf0001)
    assert asked.where("embedding is null or size(embedding) != 1024").count() == 0
    assert {r[0] for r in asked.select("question_id").collect()} == {
        r["question_id"] for r in answer_jobs.rag_answer_questions(spark, sf0001).collect() if r["answer"]}


def test_weekly_refresh_resumes_and_follows_its_inputs(spark, sf001, tmp_path):
    root, out, params = str(tmp_path / "in"), str(tmp_path / "out"), {"n_trees": 5, "max_depth": 3}
    for name in ("report_files", "chunk_embeddings", "questions", "model_replies"):
        read_input(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    api = read_input(spark, sf001, "api_pages")
    half = F.expr("endpoint = 'documents' or page_offset % 400 = 0")
    api.where(half).write.parquet(f"{root}/api_pages.parquet")

    def run():
        rows = refresh.weekly_refresh(spark, root, out, model_params=params).collect()
        return {r["table_name"]: r["n_rows"] for r in rows}, {r["status"] for r in rows}

    first, status = run()
    assert status == {"ran"} and first["docs.embedding_refresh_counts"] == 1
    assert run() == (first, {"resumed"})
    api.where(~half).write.mode("append").parquet(f"{root}/api_pages.parquet")
    second, status = run()
    assert status == {"ran"} and second["silver.projects"] > first["silver.projects"]
    wh = refresh.Warehouse(spark, out)
    rebuilt = project_jobs.silver(spark, root)
    assert wh.read("silver.projects").exceptAll(rebuilt).count() == 0 and second["silver.projects"] == rebuilt.count()
    counts = wh.read("docs.embedding_refresh_counts").first()
    assert counts["n_embedded"] == 0 and counts["n_kept"] == second["docs.icr_chunks"]  # the last run's vectors are kept


def test_late_copies_of_an_event_are_dropped(spark, tmp_path):
    """Made-up events: a copy arrives in a later file, 90 days of newer events after the first."""
    folder = f"{tmp_path}/access_audit.parquet"
    columns = "event_id string, event_time timestamp, event_date date, user_identity struct<email string>, service_name string, action_name string, status_code int"

    def add(*events):
        rows = spark.createDataFrame(events, "event_id string, day string")
        rows.selectExpr("event_id", "cast(day as timestamp) event_time", "cast(day as date) event_date", "struct('a@b.example' email) user_identity",
                        "'s' service_name", "'x' action_name", "200 status_code").to(spark.createDataFrame([], columns).schema).coalesce(1).write.mode(
                            "append").parquet(folder)
        return sorted(r["event_id"] for r in streams.stream_audit_dedup(spark, str(tmp_path)).collect())

    assert add(("a", "2026-01-01"), ("a", "2026-01-01"), ("b", "2026-04-01")) == ["a", "b"]
    assert add(("a", "2026-01-01"), ("c", "2026-01-01")) == ["a", "b", "c"]


def test_history_counts_a_change_and_its_return_as_versions(spark):
    from portolan.operators import projects

    def record(day, offset, status, amount="5"):
        return dict.fromkeys(projects.SILVER_SOURCES) | {"project_id": "P1", "fetched_at": day, "page_offset": offset, "status": status, "totalamt": amount}

    schema = ", ".join(f"{c} {'bigint' if c == 'page_offset' else 'string'}" for c in projects.SILVER_SOURCES)
    rows = [record("2026-01-01", 0, "Active"), record("2026-01-02", 0, "Active", "5.0"), record("2026-01-03", 0, None),
            record("2026-01-03", 200, "Active")]
    bronze = spark.createDataFrame([tuple(r.values()) for r in rows], schema).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    found = projects.project_history(bronze).orderBy("version").collect()
    assert [(r["version"], r["status"], r["is_current"]) for r in found] == [(1, "Active", False), (2, None, False), (3, "Active", True)]
    assert found[0]["valid_to"] == found[1]["valid_from"] and found[2]["valid_to"] is None


def test_upsert_merges_pages_that_arrive_later(spark, sf001, tmp_path):
    api = read_input(spark, sf001, "api_pages")
    table_root = str(tmp_path / "silver")
    half = refresh.upsert_silver(spark, api.where("page_offset % 400 = 0"), table_root).count()
    merged = refresh.upsert_silver(spark, api, table_root)
    rebuilt = project_jobs.build_silver_projects(spark, sf001)
    assert half < merged.count()
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0


def test_judged_answers_are_the_returned_ones(spark, sf0001):
    """The model and the judge are made up: no two answers are equal, and the judge repeats what it read."""
    import json
    import uuid

    from portolan.plans import answer_jobs

    def judge(prompts):
        return [json.dumps({"relevance": 3, "correctness": 3, "rationale": p.split("Answer to grade: ")[1].strip()}) for p in prompts]

    rows = answer_jobs.evaluate_rag_answers(spark, sf0001, lambda prompts: [uuid.uuid4().hex for _ in prompts], judge).collect()
    answered = [r for r in rows if r["answer"]]
    assert answered and all(r["answer"] == r["rationale"] for r in answered)


def test_importance_names_match_the_vector(spark):
    from portolan.operators import ml

    rows = [(i, f"region {i % 3}", "x", 2000 + i % 9, float(i), int(i > 60)) for i in range(120)]
    train = spark.createDataFrame(rows, "project_id int, regionname string, sector string, approval_year int, commitment_usd double, label int")
    for c in ml.HONEST_FEATURES:
        if c not in train.columns:
            train = train.withColumn(c, F.lit("x") if c in ml.CATEGORICAL else F.lit(1.0))
    model = ml.train_forest(train, n_trees=5)
    assert len(ml.feature_names(model)) == len(model.stages[-1].featureImportances.toArray())
    found = ml.feature_importance(model)
    assert found[0][1] == "commitment_usd"
    assert abs(sum(r[2] for r in found) - 1) < 1e-9


def test_history_positions_run_on_over_days(spark):
    days = [("2026-05-03 10:00:00", 4), ("2026-05-01 09:00:00", 1), ("2026-05-03 10:00:00", 3), (None, 0), ("2026-05-01 23:59:59", 2), ("2026-06-09 00:00:00", 5)]
    history = spark.createDataFrame([("bronze.projects_raw", v, at) for at, v in days], "table_name string, version long, at string").select(
        "table_name", "version", F.to_timestamp("at").alias("timestamp"),
        *[F.lit("x").alias(c) for c in ("operation", "userName", "operationParameters", "operationMetrics")])
    for found in (audit.layer_history(history), audit.table_history_report(history)):
        assert [(r["position"], r["version"]) for r in found.orderBy("position").collect()] == [(i + 1, 5 - i) for i in range(6)]
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "row_number() windowspecdefinition(_day" in plan  # no task numbers all rows
