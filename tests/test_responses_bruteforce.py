"""Response jobs on the stored responses, checked against a plain-Python reading of the same bodies."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stratus import jobs, schemas
from tests.compare import norm
from tests.conftest import tables_dir

RAW_COLUMNS = set(schemas.names(schemas.RAW_WEATHER_FIELDS))
ENVELOPE = ["latitude", "longitude", "resolvedAddress", "address", "timezone", "tzoffset", "queryCost"]


def _load(scale):
    return pq.read_table(os.path.join(tables_dir(scale), "weather_responses.parquet")).to_pylist()


def _outcome(row):
    if row["status_code"] != 200:
        return "http_error", None
    try:
        doc = json.loads(row["body"]) if row["body"] is not None else None
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict) or not isinstance(doc.get("days"), list):
        return "malformed", None
    return "ok", doc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


def test_outcomes(spark, scale):
    want = {}
    for r in _load(scale):
        outcome, doc = _outcome(r)
        st = doc.get("stations") if doc else None
        want[r["response_id"]] = (outcome, len(doc["days"]) if doc else None,
                                  (len(st) if isinstance(st, dict) else 0) if doc else None)
    got = {r["response_id"]: (r["outcome"], r["day_count"], r["station_count"])
           for r in jobs.parse_weather_responses(spark, tables_dir(scale)).collect()}
    assert got == want


def test_schema_drift(spark, scale):
    counts = Counter()
    for r in _load(scale):
        outcome, doc = _outcome(r)
        if outcome != "ok":
            continue
        top = set(doc)
        day = {k for d in doc["days"] if isinstance(d, dict) for k in d}
        for k in top:
            if k not in RAW_COLUMNS and k != "days":
                counts[("top", k, "added")] += 1
        for k in day:
            if k not in RAW_COLUMNS:
                counts[("day", k, "added")] += 1
            if k in ENVELOPE:
                counts[("day", k, "clash")] += 1
    got = {(r["level"], r["field_name"], r["change"]): r["responses"]
           for r in jobs.payload_schema_drift(spark, tables_dir(scale)).collect()}
    assert got == dict(counts)


def test_flattened_days(spark, scale):
    rows = _load(scale)
    stamp = {}
    for r in rows:
        ms = int(r["requested_at"].timestamp() * 1000)
        stamp[r["run_id"]] = max(stamp.get(r["run_id"], ms), ms)
    want = Counter()
    for r in rows:
        outcome, doc = _outcome(r)
        if outcome != "ok":
            continue
        for d in doc["days"]:
            want[(r["response_id"], d.get("datetime"), norm(float(d["tempmax"]) if d.get("tempmax") is not None
                                                             else None), doc.get("address"),
                  norm(float(doc["tzoffset"]) if doc.get("tzoffset") is not None else None), stamp[r["run_id"]])] += 1
    got = Counter((r["response_id"], r["datetime"].isoformat() if r["datetime"] else None, norm(r["tempmax"]),
                   r["address"], norm(r["tzoffset"]), r["extraction_date"])
                  for r in jobs.flatten_weather_days(spark, tables_dir(scale)).collect())
    assert got == want


def test_station_rows(spark, scale):
    want = Counter()
    for r in _load(scale):
        outcome, doc = _outcome(r)
        if outcome != "ok" or not isinstance(doc.get("stations"), dict):
            continue
        for st in doc["stations"].values():
            for d in doc["days"]:
                want[(r["response_id"], st.get("id"), d.get("datetime"), r["address"])] += 1
    got = Counter((r["response_id"], r["id"], r["datetime"].isoformat() if r["datetime"] else None, r["city"])
                  for r in jobs.flatten_station_snapshots(spark, tables_dir(scale)).collect())
    assert got == want


def test_run_outcomes(spark, scale):
    per_run = {}
    for r in _load(scale):
        outcome, _ = _outcome(r)
        c = per_run.setdefault(r["run_id"], {"n": 0, "ok": 0, "addresses": set()})
        c["n"] += 1
        c["ok"] += outcome == "ok"
        c["addresses"].add(r["address"])
    got = {r["run_id"]: r for r in jobs.run_outcomes(spark, tables_dir(scale)).collect()}
    for run_id, c in per_run.items():
        g = got[run_id]
        assert (g["responses"], g["ok"], g["addresses"]) == (c["n"], c["ok"], len(c["addresses"]))
        assert g["landable"] == (c["ok"] == c["n"])
    assert all(g["responses"] == 0 and not g["landable"] for k, g in got.items() if k not in per_run)


def test_reload_equals_rows_of_current_batches(spark, scale):
    runs = {r["run_id"]: r for r in pq.read_table(os.path.join(tables_dir(scale), "extraction_runs.parquet")).to_pylist()}
    status = {}
    for r in _load(scale):
        status.setdefault(r["run_id"], []).append(_outcome(r)[0] == "ok")
    landed = [rid for rid, oks in status.items() if all(oks)]
    summary = {r["run_id"]: r for r in jobs.land_extraction_batch(spark, tables_dir(scale)).collect()}
    assert {rid for rid, r in summary.items() if r["landed"]} == set(landed)
    current = {}
    for rid in landed:
        key = summary[rid]["batch_id"]
        best = current.get(key)
        if best is None or (runs[rid]["logical_date"], rid) > (runs[best]["logical_date"], best):
            current[key] = rid
    keep = set(current.values())
    assert {rid for rid, r in summary.items() if r["superseded"]} == set(landed) - keep
    flat = jobs.flatten_weather_days(spark, tables_dir(scale))
    ids = [r["response_id"] for r in _load(scale) if r["run_id"] in keep]
    want = Counter(tuple(norm(v) for v in r) for r in flat.where(flat.response_id.isin(ids)).drop("response_id").collect())
    got = Counter(tuple(norm(v) for v in r) for r in jobs.load_raw_weather(spark, tables_dir(scale)).collect())
    assert got == want
