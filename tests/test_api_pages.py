"""The paged-scan replay: retries, dead pages, the three-dead stop, empty pages, totals."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from portolan.operators import projects
from portolan.sources import api_pages

SCHEMA = ("fetch_id long, endpoint string, page_offset long, attempt int, fetched_at timestamp, "
          "http_status int, error string, body string")


def page(offset, ids, total=1000):
    # Made-up API page for the test.
    return json.dumps({"total": total, "rows": 200, "os": offset,
                       "projects": {i: {"id": i, "status": "Closed", "totalamt": "1,000"} for i in ids}})


def t(sec):
    return dt.datetime(2026, 1, 1, 0, 0, sec)


def log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_retry_then_success_and_copies(spark):
    rows = [
        (1, "projects", 0, 1, t(0), 500, "HTTP 500", None),
        (2, "projects", 0, 2, t(1), 200, None, page(0, ["P1", "P2"])),
        (2, "projects", 0, 2, t(1), 200, None, page(0, ["P1", "P2"])),  # logged twice
        (3, "projects", 200, 1, t(2), 200, None, page(200, ["P3"])),
    ]
    status = {r["page_offset"]: r for r in api_pages.page_fetch_status(log(spark, rows)).collect()}
    assert status[0]["attempts"] == 2 and status[0]["failures"] == 1 and status[0]["kept"]
    assert status[0]["records"] == 2
    bronze = projects.ingest_bronze(log(spark, rows))
    assert sorted(r["project_id"] for r in bronze.collect()) == ["P1", "P2", "P3"]


def test_records_and_total_are_those_of_the_latest_success(spark):
    rows = [(1, "projects", 0, 1, t(0), 200, None, page(0, ["P1", "P2"], total="0")),
            (2, "projects", 0, 2, t(5), 200, None, page(0, ["P3"], total=" 900 ")),
            (3, "projects", 0, 3, t(9), 500, "HTTP 500", None),
            (4, "projects", 200, 1, t(6), 200, None, "no JSON"),
            (5, "documents", 0, 1, t(7), 200, None, json.dumps({"total": 2, "documents": {"D1": {}, "D2": {}}}))]
    status = {(r["endpoint"], r["page_offset"]): (r["kept"], r["records"]) for r in api_pages.page_fetch_status(log(spark, rows)).collect()}
    assert status == {("projects", 0): (True, 1), ("projects", 200): (False, 0), ("documents", 0): (True, 2)}
    assert [r["project_id"] for r in projects.ingest_bronze(log(spark, rows)).collect()] == ["P3"]


def test_dead_page_skipped_three_dead_stop(spark):
    rows = [(1, "projects", 0, 1, t(0), 200, None, page(0, ["P1"]))]
    rows += [(2, "projects", 200, 1, t(1), None, "timeout", None)]          # one dead page: skipped
    rows += [(3, "projects", 400, 1, t(2), 200, None, page(400, ["P5"]))]
    rows += [(10 + i, "projects", 600 + 200 * i, 1, t(3 + i), 503, "HTTP 503", None) for i in range(3)]
    rows += [(20, "projects", 1200, 1, t(9), 200, None, page(1200, ["P9"]))]  # after three dead: cut off
    ids = sorted(r["project_id"] for r in projects.ingest_bronze(log(spark, rows)).collect())
    assert ids == ["P1", "P5"]


def test_empty_page_and_total_stop(spark):
    rows = [(1, "projects", 0, 1, t(0), 200, None, page(0, ["P1"], total="300")),
            (2, "projects", 200, 1, t(1), 200, None, page(200, ["P2"], total="300")),
            (3, "projects", 400, 1, t(2), 200, None, page(400, ["P3"], total="300"))]
    ids = sorted(r["project_id"] for r in projects.ingest_bronze(log(spark, rows)).collect())
    assert ids == ["P1", "P2"]  # offset 400 is not below the text total 300
    rows = [(1, "projects", 0, 1, t(0), 200, None, page(0, ["P1"])),
            (2, "projects", 200, 1, t(1), 200, None, page(200, [])),
            (3, "projects", 400, 1, t(2), 200, None, page(400, ["P3"]))]
    ids = sorted(r["project_id"] for r in projects.ingest_bronze(log(spark, rows)).collect())
    assert ids == ["P1"]
    capped = projects.ingest_bronze(log(spark, rows[:1] + rows[2:]), max_offset=200)
    assert sorted(r["project_id"] for r in capped.collect()) == ["P1"]


def test_silver_latest_fetch_wins(spark):
    stale = json.dumps({"total": 1000, "projects": {"P1": {"status": "Active", "totalamt": "NaN"}}})
    fresh = json.dumps({"total": 1000, "projects": {"P1": {"status": "Closed", "totalamt": "2,000",
                                                           "closingdate": "2/30/2019 12:00:00 AM"}}})
    rows = [(1, "projects", 0, 1, t(0), 200, None, stale), (2, "projects", 200, 1, t(5), 200, None, fresh)]
    bronze = projects.ingest_bronze(log(spark, rows))
    silver = projects.build_silver(bronze).collect()
    assert len(silver) == 1 and silver[0]["status"] == "Closed" and silver[0]["commitment_usd"] == 2000.0
    issues = projects.silver_parse_issues(bronze).collect()
    assert [(r["field"], r["raw_value"]) for r in issues] == [("closingdate", "2/30/2019 12:00:00 AM")]


@pytest.mark.parametrize("seed", [3, 7, 22])
def test_dead_runs_across_offset_ranges(spark, monkeypatch, seed):
    import random

    # Ranges of three offsets, so dead runs cross range edges (seed 7: two ranges,
    # 22: three, 3: no stop); some offsets are never logged.
    monkeypatch.setattr(api_pages, "OFFSET_RANGE", 600)
    rnd = random.Random(seed)
    offsets = sorted(rnd.sample(range(0, 200 * 120, 200), 80))
    rows = []
    for i, off in enumerate(offsets):
        ok = rnd.random() < 0.7
        rows.append((i, "projects", off, 1, t(i % 60), 200 if ok else 503, None if ok else "HTTP 503",
                     page(off, [f"P{off}"], total=10 ** 6) if ok else None))
    got = {r["page_offset"]: r["kept"] for r in api_pages.page_fetch_status(log(spark, rows)).collect()}
    # Brute force: walk the logged offsets in order and stop at the third dead one in a row.
    expected, run, stopped = {}, 0, False
    for _, _, off, _, _, status, _, _ in rows:
        run = run + 1 if status != 200 else 0
        stopped = stopped or run >= 3
        expected[off] = status == 200 and not stopped
    assert got == expected
