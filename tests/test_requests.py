"""Whole request runs against SQL statements of their summaries, and run behaviour."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from sendlist.sources.ledger import LedgerStore
from sendlist.sources.tables import Tables


@pytest.fixture()
def roots(spark, scratch):
    spark.conf.set("spark.sendlist.outputRoot", os.path.join(scratch, "out"))
    spark.conf.set("spark.sendlist.ledgerRoot", os.path.join(scratch, "ledger"))
    yield os.path.join(scratch, "out"), os.path.join(scratch, "ledger")
    spark.conf.unset("spark.sendlist.outputRoot")
    spark.conf.unset("spark.sendlist.ledgerRoot")


def test_intake_quarantines_stores_specs_and_appends_to_ledger(spark, sf_odd, roots):
    from sendlist.jobs.ledger import request_intake
    from sendlist.plans.ledger import validate_requests

    _, ledger_root = roots
    registered = request_intake(spark, sf_odd)
    errors = validate_requests(Tables(spark, sf_odd).requests)
    valid = errors.filter("error IS NULL").count()
    assert registered.count() == 5 * valid
    (run,) = glob.glob(os.path.join(ledger_root, "intake", "run-*"))
    assert spark.read.parquet(os.path.join(run, "quarantine")).count() == errors.filter("error IS NOT NULL").count()
    assert spark.read.parquet(os.path.join(run, "specs")).count() == valid
    store = LedgerStore(spark, ledger_root)
    assert store.channel_runs().count() == 5 * valid
    assert store.request_runs().filter("overall_status = 'inprogress'").count() == valid
