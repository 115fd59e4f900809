"""Edge cases of criteria, joins and lists on small hand-made tables.

All e-mails, hashes and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from sendlist.operators.criteria import Criterion
from sendlist.operators.latest import latest_matching
from sendlist.operators.lists import combined_emails, hashed_emails, mailing_lists, suppression_list
from sendlist.operators.zips import EmptyZipList, ZipList, zip_exclude, zip_include
from sendlist.plans.channels import profile_audience, subscriber_audience, transaction_audience
from sendlist.schemas import TRANSACTIONS

AS_OF = dt.date(2026, 6, 1)


def md5(s: str) -> str:
    return hashlib.md5(s.encode()).hexdigest()


def bag(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture()
def people(spark):
    profiles = spark.createDataFrame(
        [("a@x.test", md5("a@x.test")), ("b@x.test", md5("b@x.test")), ("c@x.test", md5("c@x.test")), (None, md5("n"))],
        "email string, md5hash string",
    )
    demo = spark.createDataFrame(
        [(md5("a@x.test"), 49, "CA", "00501"), (md5("b@x.test"), 50, "ca", "501"), (md5("c@x.test"), None, None, None), (md5("n"), 60, "TX", "00501")],
        "email_md5 string, age int, state string, zip string",
    )
    return profiles, demo


def test_age_boundary(spark, people):
    profiles, demo = people
    greater = profile_audience(profiles, demo, Criterion.age_at_least(50, AS_OF))
    less = profile_audience(profiles, demo, Criterion.age_below(50, AS_OF))
    assert bag(greater, "email", "condition_field") == [("b@x.test", "50"), (None, "60")]
    assert bag(less, "email", "condition_field") == [("a@x.test", "49")]


def test_state_exclude_keeps_unnormalised_states(spark, people):
    profiles, demo = people
    got = profile_audience(profiles, demo, Criterion.state_not_in("CA"))
    assert bag(got, "email", "condition_field") == [("b@x.test", "ca"), (None, "TX")]


def test_birthday_boundary(spark):
    subs = spark.createDataFrame(
        [("p@x.test", "1976-05-31", "CA", "1"), ("q@x.test", "1976-06-01", "CA", "1"), ("r@x.test", "1976-06-02", "CA", "1"), ("s@x.test", "unknown", "CA", "1")],
        "email string, birthday string, state string, zip string",
    )
    greater = subscriber_audience(subs, Criterion.age_at_least(50, AS_OF))
    less = subscriber_audience(subs, Criterion.age_below(50, AS_OF))
    assert [e for e, in bag(greater, "email")] == ["p@x.test", "q@x.test"]
    assert [e for e, in bag(less, "email")] == ["q@x.test", "r@x.test"]


def _zip_rows(spark):
    return spark.createDataFrame([("00501",), ("501",), (None,)], "zip string")


def test_zip_include_ignores_repeated_entries(spark):
    zips = ZipList.load(spark.createDataFrame([("00501",), ("00501",)], "zip_code string"))
    assert bag(zip_include(_zip_rows(spark), "zip", zips), "zip") == [("00501",)]


def test_zip_exclude_drops_nulls(spark):
    zips = ZipList.load(spark.createDataFrame([("00501",)], "zip_code string"))
    assert bag(zip_exclude(_zip_rows(spark), "zip", zips), "zip") == [("501",)]


def test_zip_exclude_with_null_in_list_keeps_nothing(spark):
    raw = spark.createDataFrame([("00501",)], "zip_code string")
    zips = ZipList(raw, 1, has_null=True)
    assert zip_exclude(_zip_rows(spark), "zip", zips).count() == 0


def test_empty_zip_list_is_an_error(spark):
    raw = spark.createDataFrame([("zip_code_too_long!",), ("   ",), ("",), (None,)], "zip_code string")
    with pytest.raises(EmptyZipList):
        ZipList.load(raw)


def test_zip_list_keeps_entries_exactly(spark):
    raw = spark.createDataFrame(
        [(" 02139 ",), ("501",), ("02139-0000",), ("zip_code",), ("123456789012",), ("",), (" ",), (None,), ("501",)], "zip_code string"
    )
    zips = ZipList.load(raw)
    assert sorted(r.zip_code for r in zips.df.collect()) == [" 02139 ", "02139-0000", "501", "zip_code"]


def _txn(spark, rows):
    return spark.createDataFrame(rows, TRANSACTIONS)


T1, T2 = dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 2, 10)


def test_latest_matching_person_who_moved(spark):
    txn = _txn(spark, [(1, "m@x.test", None, "CA", "1", T1), (1, "m@x.test", None, "TX", "1", T2)])
    got = latest_matching(txn, lambda df: df.filter(F.col("state") == "CA"))
    assert bag(got, "state", "created_at") == [("CA", T1)]


def test_latest_matching_keeps_tied_rows(spark):
    txn = _txn(
        spark,
        [(1, "m@x.test", None, "CA", "1", T1), (2, "m@x.test", None, "TX", "1", T1), (2, "m@x.test", None, "TX", "1", T1), (3, None, None, "CA", "1", T2), (3, "m@x.test", None, "CA", "1", None)],
    )
    got = latest_matching(txn, lambda df: df.filter(F.col("state") == "CA"))
    assert bag(got, "state") == [("CA",), ("TX",), ("TX",)]


def test_transaction_audience_multiplies_by_lists_and_accounts(spark):
    born = dt.date(1960, 1, 1)
    txn = _txn(spark, [(7, "o@x.test", born, "CA", "1", T1), (8, "u@x.test", born, "CA", "1", T1), (9, "v@x.test", born, "CA", "1", T1)])
    feeds = spark.createDataFrame([(7, "Acct A"), (7, " Acct B"), (8, None)], "feedid long, account_name string")
    profiles = spark.createDataFrame([("o@x.test",), ("o@x.test",), ("u@x.test",), ("v@x.test",)], "email_address string")
    responders = spark.createDataFrame([("o@x.test",), ("o@x.test",), ("o@x.test",), ("u@x.test",)], "email string")
    got = transaction_audience(txn, feeds, profiles, responders, Criterion.age_at_least(50, AS_OF))
    rows = bag(got, "email", "account_name", "condition_field")
    assert rows.count(("o@x.test", "Acct A", "1960-01-01")) == 6
    assert rows.count(("o@x.test", " Acct B", "1960-01-01")) == 6
    assert rows.count(("u@x.test", None, "1960-01-01")) == 1
    assert len(rows) == 13


def test_two_accounts_give_one_suppression_row_and_two_mailing_rows(spark):
    pairs = spark.createDataFrame([("e@x.test", "A"), ("e@x.test", "B"), ("e@x.test", " A "), (None, "A"), ("f@x.test", None), ("g@x.test", " ")], "email string, account_name string")
    assert bag(suppression_list(pairs), "email") == [("e@x.test",), ("f@x.test",), ("g@x.test",)]
    assert bag(mailing_lists(pairs), "account_name", "email") == [("A", "e@x.test"), ("B", "e@x.test")]


def test_merged_list_keeps_case_and_hash_list_folds_it(spark):
    rows = spark.createDataFrame([("a@example.com",), (" a@example.com",), ("A@example.com",), (None,)], "email string")
    assert bag(combined_emails([rows]), "email") == [("A@example.com",), ("a@example.com",)]
    assert bag(hashed_emails(rows), "md5hash") == [(md5("a@example.com"),)]


def test_merged_list_of_no_channels_is_none():
    assert combined_emails([]) is None


def test_request_audience_unions_channels(spark, sf_small):
    from sendlist.plans.channels import channel_complete, request_audience
    from sendlist.sources.tables import Tables

    tables = Tables(spark, sf_small)
    criterion = Criterion.age_at_least(50, AS_OF)
    audience = request_audience(tables, criterion, ("GREEN", "ORANGE"))
    assert audience.columns == ["channel", "email", "condition_field", "account_name"]
    counts = {r.channel: r["count"] for r in audience.groupBy("channel").count().collect()}
    assert counts == {n: channel_complete(tables, n, criterion).count() for n in ("GREEN", "ORANGE")}
