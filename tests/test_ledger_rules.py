"""Ledger transformations on hand-made request rows (all names and values are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sendlist.jobs.manifests import manifest_entries, recorded_manifests
from sendlist.plans import ledger as L
from sendlist.plans import manifests as M
from sendlist.schemas import CHANNEL_RUNS, REQUESTS, USERS


def requests_df(spark, rows):
    names = REQUESTS.fieldNames()
    base = {"request_type": "Mailing", "client_name": "Client", "criteria_type": "age", "comp_type": "greater", "channel": "GREEN",
            "criteria_value": "50", "overall_status": "completed", "created_by": 1, "output_dir": "/out"}
    data = []
    for i, r in enumerate(rows, start=1):
        row = {**base, "id": i, "request_name": f"request {i}", "request_uuid": f"{i:032x}", **r}
        data.append(tuple(row.get(n) for n in names))
    return spark.createDataFrame(data, REQUESTS)


def errors(spark, rows):
    return [r.error for r in L.validate_requests(requests_df(spark, rows)).orderBy("id").collect()]


def test_validation_rules_in_order(spark):
    rows = [
        {},
        {"request_name": "  "},
        {"request_name": "Request 1 "},
        {"request_type": "Promo"},
        {"criteria_type": "income"},
        {"comp_type": "include"},
        {"channel": " , "},
        {"channel": "GREEN,PURPLE"},
        {"criteria_value": "50+"},
        {"criteria_type": "state", "comp_type": "exclude", "criteria_value": ","},
        {"criteria_type": "zips", "comp_type": "include", "criteria_value": None, "zip_file_path": ""},
        {"request_type": "Doordash", "criteria_type": "age", "comp_type": "less", "channel": "PURPLE", "zip_file_path": "/z.csv"},
        {"request_type": "Doordash", "criteria_type": "state", "zip_file_path": None},
        {"criteria_type": " AGE ", "comp_type": "LESS", "criteria_value": " 65 "},
        {"criteria_type": "state", "comp_type": "include", "criteria_value": "ca, tx"},
    ]
    assert errors(spark, rows) == [
        None, "name_required", "name_taken", "bad_type", "bad_criteria", "bad_comparison", "no_channel",
        "bad_channel", "bad_value", "bad_value", "no_zip_file", None, "no_zip_file", None, None,
    ]


def test_normalize(spark):
    rows = [
        {"request_name": "  Spring  ", "client_name": " Acme ", "criteria_type": " State ", "comp_type": " Include ",
         "channel": "green, blue,GREEN,,", "criteria_value": " ca, tx ,,ca"},
        {"request_type": "Doordash", "client_name": "Other", "criteria_type": "age", "comp_type": "greater", "channel": "BLUE", "criteria_value": "40"},
        {"criteria_value": " 50 "},
    ]
    got = L.normalize_requests(requests_df(spark, rows)).orderBy("id").collect()
    assert tuple(got[0])[1:] == ("Spring", "Acme", "state", "include", "GREEN,BLUE", "CA,TX,CA")
    assert tuple(got[1])[1:] == ("request 2", "Doordash", "zips", "include", "ALL", None)
    assert tuple(got[2])[1:] == ("request 3", "Client", "age", "greater", "GREEN", "50")


def test_intake_registers_valid_requests_only(spark):
    rows = [{"channel": "ALL,GREEN"}, {"request_type": "Promo"}, {"request_type": "Doordash", "channel": "ALL", "zip_file_path": "/z.csv"}]
    registered, quarantined = L.register_requests(requests_df(spark, rows))
    got = {(r.id, r.channel): r.initial_status for r in registered.collect()}
    assert got[(1, "GREEN")] is None and got[(1, "ORANGE")] is None and got[(1, "APPTNESS")] == "NOT_SELECTED"
    assert all(got[(3, c)] is None for c in ("GREEN", "BLUE", "ARCAMAX", "ORANGE", "APPTNESS"))
    assert not any(k[0] == 2 for k in got)
    assert [(r.id, r.error) for r in quarantined.collect()] == [(2, "bad_type")]


def test_output_names(spark):
    rows = [{"request_name": "Fall/Winter 2026 ☃", "client_name": "Acme & Co", "channel": "BLUE,ORANGE"}]
    got = L.output_names(requests_df(spark, rows), dt.date(2026, 6, 1)).orderBy("channel").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("BLUE", "Acme___Co_Mailing_BLUE_20260601.csv", "Mailing/20260601/Fall_Winter_2026__/BLUE_FINAL", "Mailing/20260601/Fall_Winter_2026__/BLUE_COMPLETE"),
        ("ORANGE", "Acme___Co_Mailing_ORANGE_20260601.csv", "Mailing/20260601/Fall_Winter_2026__/ORANGE_FINAL", "Mailing/20260601/Fall_Winter_2026__/ORANGE_COMPLETE"),
    ]


def test_overall_status(spark):
    sel = {c: "NOT_SELECTED" for c in ("green_status", "blue_status", "arcamax_status", "orange_status", "apptness_status")}
    rows = [
        {**sel, "green_status": "Completed", "blue_status": "Failed"},
        {**sel, "green_status": "Completed", "blue_status": "No Data Retrieved"},
        {**sel, "green_status": "Completed", "blue_status": None},
        {**sel, "green_status": "loading"},
        {**sel},
    ]
    got = [r.status for r in L.overall_status(requests_df(spark, rows)).orderBy("id").collect()]
    assert got == ["failed", "completed", "inprogress", "inprogress", "completed"]


def test_empty_ledger_dashboard(spark):
    empty = requests_df(spark, []).withColumn("username", F.lit("x"))
    assert [tuple(r) for r in L.dashboard_totals(empty).collect()] == [(0, 0, 0, 0)]
    assert [tuple(r) for r in L.dashboard_report(empty).collect()] == [("all", "all", 0, 0, 0, 0)]
    assert [tuple(r) for r in L.status_percentages(empty).collect()] == [(0, 0)]
    charts = {r.chart: (r.labels, r.values) for r in L.chart_series(L.requests_by_type(empty), L.requests_by_criteria(empty), L.requests_by_channel(empty)).collect()}
    assert charts == {c: (["No data"], [0]) for c in ("type", "criteria", "channel")}


def test_chart_series_sorted_by_code_point(spark):
    rows = [{"channel": "b"}, {"channel": "B"}, {"channel": "a"}, {"channel": "B"}]
    scoped = requests_df(spark, rows).withColumn("username", F.lit("x"))
    charts = {r.chart: (r.labels, r.values) for r in L.chart_series(L.requests_by_type(scoped), L.requests_by_criteria(scoped), L.requests_by_channel(scoped)).collect()}
    assert charts["channel"] == (["B", "a", "b"], [2, 1, 1])
    assert charts["type"] == (["Mailing"], [4])


def test_scope(spark):
    users = spark.createDataFrame([(1, "Admin", dt.datetime(2025, 1, 1)), (2, "kim", dt.datetime(2025, 1, 1))], USERS)
    reqs = requests_df(spark, [{"created_by": 1}, {"created_by": 2}, {"created_by": 3}])
    owned = L.requests_with_owner(reqs, users)
    assert L.scope_requests(owned, "ADMIN").count() == 2
    assert [r.id for r in L.scope_requests(owned, "Kim").collect()] == [2]
    assert L.scope_requests(owned, None).count() == 0


def test_current_status_last_write_wins_per_attribute(spark):
    updates = spark.createDataFrame(
        [(1, "GREEN", 1, "Queued", None, None, None, None), (1, "GREEN", 2, None, "f.csv", None, None, None),
         (1, "GREEN", 3, "Completed", None, "/p", 10, None), (1, "GREEN", 0, "Started", "old.csv", "/old", 5, 99)],
        CHANNEL_RUNS,
    )
    row = L.current_status(updates).first()
    assert (row.status, row.filename, row.path, row.row_count, row.size_bytes, row.last_seq) == ("Completed", "f.csv", "/p", 10, 99, 3)


def test_reconcile_never_overwrites_not_selected(spark):
    reqs = requests_df(spark, [{"blue_status": "NOT_SELECTED", "green_status": None, "orange_status": "Queued"}])
    entries = spark.createDataFrame(
        [(1, 0, "x_BLUE.csv", "BLUE", "/b", 5), (1, 1, "first_GREEN.csv", None, "/g1", 7), (1, 2, "second_GREEN.csv", "", None, 8),
         (1, 3, "merged.csv", "", "/m", 1)],
        "id long, position int, filename string, channel string, path string, row_count long",
    )
    got = {r.channel: (r.status, r.row_count, r.path) for r in M.reconcile_manifest(reqs, entries).collect()}
    assert got["BLUE"] == ("NOT_SELECTED", None, None)
    assert got["GREEN"] == ("Completed", 8, "/out/GREEN_FINAL")
    assert got["ORANGE"] == ("Queued", None, None)


def test_manifest_round_trip_preserves_text(spark):
    reqs = requests_df(spark, [{"green_filename": 'q"uote\\back ünï.csv', "green_filepath": "/p/ü", "green_filesize": 3}, {}])
    decoded = M.decode_manifests(M.encode_manifests(reqs)).collect()
    assert [(r.id, r.filename, r.channel, r.path, r.row_count) for r in decoded] == [(1, 'q"uote\\back ünï.csv', "GREEN", "/p/ü", 3)]
    bad = spark.createDataFrame([(1, None), (2, ""), (3, "not json"), (4, "[]")], "id long, jsondata string")
    assert M.decode_manifests(bad).count() == 0


def test_upsert_keeps_first_creation_time(spark):
    schema = "requestid string, requestname string, filespath string, jsondata string, created_at timestamp_ntz, updated_at timestamp_ntz"
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    old = spark.createDataFrame([("1", "a", "/a", "[1]", t0, t0), ("2", "b", "/b", "[2]", t0, t0)], schema)
    new = spark.createDataFrame([("2", "b2", "/b2", "[22]", t1, t1), ("3", "c", "/c", "[3]", t1, t1)], schema)
    got = {r.requestid: tuple(r)[1:] for r in M.upsert_manifests(old, new).collect()}
    assert got == {"1": ("a", "/a", "[1]", t0, t0), "2": ("b2", "/b2", "[22]", t0, t1), "3": ("c", "/c", "[3]", t1, t1)}


@pytest.mark.parametrize("probe,taken", [("  REQUEST 1  ", True), ("request 2", True), ("nope", False)])
def test_name_probe(spark, probe, taken):
    reqs = requests_df(spark, [{}, {}])
    probes = spark.createDataFrame([(probe,)], "probe string")
    assert L.request_name_taken(probes, reqs).first().taken is taken


def test_manifest_summary_lines(spark):
    entries = spark.createDataFrame(
        [(1, 0, "a_GREEN.csv", "GREEN", "/p", 1536), (1, 1, "merged.csv", None, "/m", None)],
        "id long, position int, filename string, channel string, path string, row_count long",
    )
    lines = sorted(r.line for r in M.manifest_summary(entries).collect())
    assert lines == ["[GREEN] a_GREEN.csv - rows: 1,536, size: 1.5 KB", "merged.csv - rows: 0, size: 0 B"]


def test_search_filters_combine(spark):
    rows = [
        {"request_name": "Spring promo", "client_name": "Northwind", "overall_status": "failed", "channel": "GREEN,BLUE"},
        {"request_name": "Summer", "client_name": "Northwind", "overall_status": "completed", "green_status": "Failed", "channel": "ORANGE"},
        {"request_name": "Fall", "client_name": "Acme", "overall_status": "failed", "channel": "blue"},
    ]
    reqs = requests_df(spark, rows)
    def ids(df):
        return sorted(r.id for r in df.collect())

    assert ids(L.search_requests(reqs, text="northwind", status="FAIL")) == [1, 2]
    assert ids(L.search_requests(reqs, channel="blue")) == [1, 3]
    assert ids(L.search_requests(reqs, request_type="mailing", criteria="AGE")) == [1, 2, 3]
    assert ids(L.search_requests(reqs)) == [1, 2, 3]


def test_ownership_probe(spark):
    users = spark.createDataFrame([(1, "Kim", dt.datetime(2025, 1, 1)), (2, "lee", dt.datetime(2025, 1, 1))], USERS)
    owned = L.requests_with_owner(requests_df(spark, [{"created_by": 1}, {"created_by": 2}]), users)
    probes = spark.createDataFrame([(1, "kim"), (1, "lee"), (3, "kim"), (1, "kim")], "request_id long, username string")
    got = {(r.request_id, r.username): r.owned for r in L.request_owned_by(probes, owned).collect()}
    assert got == {(1, "kim"): True, (1, "lee"): False, (3, "kim"): False}


def test_overall_from_runs_matches_wide_rule(spark):
    rows = [
        {"green_status": "Completed", "blue_status": "Failed", "arcamax_status": "NOT_SELECTED", "orange_status": "NOT_SELECTED", "apptness_status": "NOT_SELECTED"},
        {"green_status": "Completed", "blue_status": "No Data Retrieved", "arcamax_status": "NOT_SELECTED", "orange_status": "NOT_SELECTED", "apptness_status": "NOT_SELECTED"},
        {"green_status": None, "blue_status": "Completed", "arcamax_status": "NOT_SELECTED", "orange_status": "NOT_SELECTED", "apptness_status": "NOT_SELECTED"},
    ]
    reqs = requests_df(spark, rows)
    long = L.channel_long(reqs, ("status",)).withColumnRenamed("id", "request_id")
    wide = {r.id: r.status for r in L.overall_status(reqs).collect()}
    assert {r.request_id: r.status for r in L.overall_from_runs(long).collect()} == wide


def test_manifest_files_round_trip(spark, scratch):
    import os

    reqs = requests_df(spark, [{"green_filename": "g.csv", "green_filepath": "/g", "green_filesize": 4}, {}])
    folder = os.path.join(scratch, "manifests")
    M.write_manifests(M.encode_manifests(reqs), folder)
    (day,) = (name for name in os.listdir(folder) if name.startswith("day="))
    with open(os.path.join(folder, day, "part-broken.json"), "w") as fh:
        fh.write("{not json\n")  # made up: a damaged manifest line
    rows = [(r.request_id, r.filename, r.channel, r.path, r.row_count) for r in M.read_manifests(spark, folder).collect()]
    assert rows == [(1, "g.csv", "GREEN", "/g", 4)]


def test_one_manifest_table_for_all_requests(spark, scratch):
    import os

    reqs = requests_df(spark, [{"green_filename": f"g{i}.csv", "green_filepath": "/g", "green_filesize": 4} for i in range(40)])
    for hour in (3, 1, 2):
        M.write_manifests(M.encode_manifests(reqs), scratch, written_at=F.lit(dt.datetime(2026, 6, 1, hour)))
    assert [name for name in os.listdir(scratch) if name.startswith("day=")] == ["day=2026-06-01"]
    assert len([name for name in os.listdir(os.path.join(scratch, "day=2026-06-01")) if name.endswith(".json")]) == 3
    newest = M.latest_manifest(spark, scratch).collect()
    assert len(newest) == 40 and {r.modified_at for r in newest} == {dt.datetime(2026, 6, 1, 3)}


def test_entries_of_a_second_run_keep_the_first_creation_time(spark, sf_odd):
    first = sorted(map(tuple, manifest_entries(spark, sf_odd).collect()), key=repr)
    created = {r.request_id: r.created_at for r in recorded_manifests(spark, sf_odd).current().collect()}
    assert sorted(map(tuple, manifest_entries(spark, sf_odd).collect()), key=repr) == first
    again = recorded_manifests(spark, sf_odd).current().collect()
    assert {r.request_id: r.created_at for r in again} == created and all(r.updated_at > r.created_at for r in again)


def test_snapshot_plus_newer_appends_equals_full_derivation(spark, scratch):
    import os

    from sendlist.sources.ledger import LedgerStore

    store = LedgerStore(spark, os.path.join(scratch, "ledger"))
    store.record_channels([{"request_id": 1, "channel": "GREEN", "status": "Queued"}, {"request_id": 1, "channel": "BLUE", "status": "Queued"}])
    store.record_channel(1, "GREEN", status="Completed", path="/g", row_count=5)
    assert L.snapshot_channel_status(store)
    store.record_channel(1, "BLUE", status="Failed")
    store.record_channel(1, "GREEN", size_bytes=77)
    full = sorted(map(tuple, L.current_status(store.channel_runs()).drop("last_seq").collect()))
    fast = sorted(map(tuple, L.current_channel_status(store).drop("last_seq").collect()))
    assert fast == full
    assert ("GREEN" in {r[1] for r in fast}) and any(r[6] == 77 for r in fast)
