"""Inventory of criteria, suppressed mailings and live run status against SQL, single requests and arrival orders."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from sendlist.functions.dates import age_limits, cutoff_date
from sendlist.jobs import reports
from sendlist.operators.criteria import Criterion
from sendlist.operators.lists import distinct_email_accounts, distinct_emails, without_suppressed
from sendlist.plans.channels import channel_complete
from sendlist.schemas import CHANNEL_UPDATES
from sendlist.sources.ledger import LedgerStore
from sendlist.sources.tables import Tables, table_stream
from sendlist.streaming.runs import LiveRuns, record_timed_out, run_status
from tests.test_streaming import write_files

AS_OF = dt.date(2026, 6, 1)


def test_age_limits_agree_with_every_cutoff(spark):
    born = [AS_OF - dt.timedelta(days=d) for d in (-400, -1, 0, 1, *range(6570, 6580), *range(18260, 18266), 36160, 40000)]
    limits = age_limits(F.col("born"), AS_OF)
    for row in spark.createDataFrame([(b,) for b in born], "born date").select("born", limits[0].alias("older"), limits[1].alias("younger")).collect():
        for n in range(18, 100):
            assert (row.born <= cutoff_date(n, AS_OF)) == (row.older >= n)
            assert (row.born >= cutoff_date(n, AS_OF)) == (row.younger <= n)


def test_inventory_repeats_the_counts_of_single_requests(spark, sf_odd):
    tables = Tables(spark, sf_odd)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in reports.audience_inventory(spark, sf_odd).collect()}
    criteria = {
        ("age", "greater", "50"): Criterion.age_at_least(50), ("age", "less", "30"): Criterion.age_below(30),
        ("age", "greater", "99"): Criterion.age_at_least(99), ("state", "include", "CA"): Criterion.state_in("CA"),
    }
    for key, criterion in criteria.items():
        for name in ("GREEN", "BLUE", "ARCAMAX", "ORANGE"):
            extract = channel_complete(tables, name, criterion).persist()
            final = distinct_email_accounts(extract) if name == "ORANGE" else distinct_emails(extract)
            assert found.get((*key, name), (0, 0)) == (extract.count(), final.count())
            extract.unpersist()


def test_suppression_crosses_channels_and_spellings(spark):
    # Made-up addresses.
    lists = spark.createDataFrame([("GREEN", " Ann@x.test"), ("BLUE", "bob@x.test"), ("BLUE", "Bob@x.test "), ("BLUE", None), ("ARCAMAX", "cy@x.test")], "channel string, email string")
    gone = spark.createDataFrame([("ann@X.test ",), ("CY@x.test",), ("cy@x.test",), (None,)], "email string")
    assert {tuple(r) for r in without_suppressed(lists, gone).collect()} == {("BLUE", "bob@x.test"), ("BLUE", "Bob@x.test ")}
    assert without_suppressed(lists, gone.limit(0)).count() == 4


def test_live_status_in_any_order_and_after_a_restart(spark, sf_odd, scratch):
    table = Tables(spark, sf_odd).channel_updates
    whole = LiveRuns(spark, f"{scratch}/whole")
    whole.start(table_stream(spark, f"{sf_odd}/channel_updates.parquet", CHANNEL_UPDATES)).awaitTermination()
    want = {tuple(r) for r in run_status(whole.states()).collect()}
    rows = [tuple(r) for r in table.collect()]
    random.Random(5).shuffle(rows)
    source, live = os.path.join(scratch, "updates"), LiveRuns(spark, f"{scratch}/live")
    half = len(rows) // 2
    for start, part in ((0, rows[:half]), (2, rows[half:])):
        for i in range(2):
            chunk = part[i::2]
            write_files(spark, chunk, source, start + i, 1, CHANNEL_UPDATES)
        live.start(table_stream(spark, source, CHANNEL_UPDATES, 1)).awaitTermination()
    assert {tuple(r) for r in run_status(live.states()).collect()} == want


def test_timed_out_runs_are_recorded_once(spark, scratch):
    start = dt.datetime(2026, 1, 1)
    # Made-up updates: run 1 hangs, run 2 ended, run 3 began a second too late to have timed out.
    rows = [
        (1, 7, 1, "GREEN", "Started", None, None, start),
        (2, 7, 2, "GREEN", "Completed", None, None, start),
        (3, 8, 1, "BLUE", "Started", None, None, start + dt.timedelta(seconds=1)),
        (4, 9, 1, "BLUE", "No Data Retrieved", None, None, start + dt.timedelta(seconds=7_200)),
    ]
    write_files(spark, rows, f"{scratch}/updates", 0, 1, CHANNEL_UPDATES)
    live, ledger = LiveRuns(spark, f"{scratch}/live"), LedgerStore(spark, f"{scratch}/ledger")
    live.start(table_stream(spark, f"{scratch}/updates", CHANNEL_UPDATES)).awaitTermination()
    runs = run_status(live.states())
    assert {(r.request_id, r.run_no): (r.status, r.timed_out) for r in runs.collect()} == {
        (7, 1): ("failed", True), (7, 2): ("completed", False), (8, 1): ("inprogress", False), (9, 1): ("completed", False)
    }
    for _ in range(2):
        record_timed_out(runs, ledger)
    assert [(r.request_id, r.overall_status, r.error) for r in ledger.request_runs().collect()] == [(7, "failed", "run 1 timed out")]
