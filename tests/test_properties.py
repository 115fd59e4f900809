"""Properties: complementary criteria partition the rows, FINAL is distinct COMPLETE,
results ignore partition counts, and latest-matching equals a brute-force answer."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sendlist.jobs import audiences as A
from sendlist.jobs import ledger as J
from sendlist.operators.criteria import Criterion
from sendlist.operators.latest import latest_matching
from sendlist.operators.lists import distinct_emails
from sendlist.operators.zips import ZipList
from sendlist.plans.channels import channel_complete
from sendlist.schemas import TRANSACTIONS
from sendlist.sources.tables import Tables


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("channel", ["GREEN", "BLUE", "ARCAMAX", "APPTNESS"])
def test_zip_include_and_exclude_partition_non_null_zips(spark, sf_odd, channel):
    tables = Tables(spark, sf_odd)
    zips = ZipList.load(tables.zip_list)
    inc = bag(channel_complete(tables, channel, Criterion.zip_in(zips)))
    exc = bag(channel_complete(tables, channel, Criterion.zip_not_in(zips)))
    listed = {r.zip_code for r in zips.df.collect()}
    assert all(z in listed for (_, z) in inc) and not any(z in listed for (_, z) in exc)
    if channel in ("GREEN", "BLUE"):
        profile = "profile_green" if channel == "GREEN" else "profile_blue"
        joined = tables.get(profile).join(tables.demographics, F.col("md5hash") == F.col("email_md5"))
        everything = bag(joined.filter(F.col("zip").isNotNull()).select("email", F.col("zip").alias("c")))
    else:
        source = tables.subscribers if channel == "ARCAMAX" else tables.app_users
        everything = bag(source.filter(F.col("zip").isNotNull()).select("email", "zip"))
    assert inc + exc == everything


@pytest.mark.parametrize("channel", ["GREEN", "BLUE"])
def test_age_comparisons_partition_non_null_ages(spark, sf_odd, channel):
    tables = Tables(spark, sf_odd)
    greater = bag(channel_complete(tables, channel, Criterion.age_at_least(40)))
    less = bag(channel_complete(tables, channel, Criterion.age_below(40)))
    profile = "profile_green" if channel == "GREEN" else "profile_blue"
    joined = tables.get(profile).join(tables.demographics, F.col("md5hash") == F.col("email_md5"))
    assert greater + less == bag(joined.filter(F.col("age").isNotNull()).select("email", F.col("age").cast("string")))


@pytest.mark.parametrize("channel", ["GREEN", "ARCAMAX"])
def test_final_is_distinct_complete(spark, sf_odd, channel):
    complete = channel_complete(Tables(spark, sf_odd), channel, Criterion.state_not_in("CA", "TX"))
    assert set(bag(distinct_emails(complete))) == {(e,) for (e, _) in bag(complete)}
    assert all(n == 1 for n in bag(distinct_emails(complete)).values())


@pytest.mark.parametrize("job", [A.orange_age_complete, A.orange_zip_exclude_complete, J.dashboard_report, J.validate_requests])
def test_results_ignore_partition_count(spark, sf_odd, job):
    seen = []
    for n in ("1", "7", "31"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        seen.append(bag(job(spark, sf_odd)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert seen[0] == seen[1] == seen[2]


# Made-up transaction rows: a few e-mails and instants so that ties and repeats are common.
EMAILS = st.sampled_from(["a@x.test", "b@x.test", "B@x.test", " a@x.test", None])
TIMES = st.sampled_from([dt.datetime(2026, 1, d, 9) for d in (1, 2, 3)] + [None])
DOBS = st.sampled_from([dt.date(1950, 1, 1), dt.date(1990, 1, 1), None])
ROWS = st.lists(st.tuples(st.integers(0, 3), EMAILS, DOBS, st.sampled_from(["CA", "TX", None]), st.just("1"), TIMES), max_size=25)
CUTOFF = dt.date(1976, 6, 1)


def brute_force(rows):
    keep = []
    for r in rows:
        email, ts = r[1], r[5]
        if email is None or ts is None:
            continue
        times = [s[5] for s in rows if s[1] == email and s[5] is not None and s[2] is not None and s[2] <= CUTOFF]
        if times and ts == max(times):
            keep.append(r)
    return Counter(keep)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_latest_matching_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, TRANSACTIONS)
    got = latest_matching(df, lambda d: d.filter(F.col("dob") <= F.lit(CUTOFF)))
    assert bag(got) == brute_force(rows)


FEEDS = st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["Acct A", " Acct A", "Acct B", None])), max_size=6)
MEMBERS = st.lists(st.sampled_from(["a@x.test", "b@x.test", "B@x.test", " a@x.test"]), max_size=6)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, feeds=FEEDS, profiles=MEMBERS, responders=MEMBERS)
def test_transaction_audience_equals_nested_joins(spark, rows, feeds, profiles, responders):
    from sendlist.plans.channels import transaction_audience

    got = transaction_audience(
        spark.createDataFrame(rows, TRANSACTIONS),
        spark.createDataFrame(feeds, "feedid long, account_name string"),
        spark.createDataFrame([(p,) for p in profiles], "email_address string"),
        spark.createDataFrame([(r,) for r in responders], "email string"),
        Criterion.age_at_least(50, dt.date(2026, 6, 1)),
    )
    want = Counter()
    for r, n in brute_force(rows).items():
        for feedid, account in feeds:
            if feedid != r[0]:
                continue
            copies = n * profiles.count(r[1]) * responders.count(r[1])
            if copies:
                dob = r[2].isoformat() if r[2] is not None else None
                want[(r[1], dob, account)] += copies
    assert bag(got) == want


TOKENS = st.sampled_from(["ALL", "GREEN", "BLUE", "ARCAMAX", "ORANGE", "APPTNESS", "PURPLE", "green", " blue ", "", " "])
CHANNEL_TEXT = st.lists(TOKENS, min_size=0, max_size=6).map(",".join)
TYPES = st.sampled_from(["Suppression", "Mailing", "Doordash", " Doordash "])


def resolve_by_hand(text: str, request_type: str) -> list[str]:
    items = []
    for part in text.split(","):
        item = part.strip(" ").upper()
        if item and item not in items:
            items.append(item)
    merged = request_type.strip(" ") == "Doordash"
    if "ALL" in items:
        return ["GREEN", "BLUE", "ARCAMAX", "ORANGE"] + (["APPTNESS"] if merged else [])
    return [i for i in items if i in ("GREEN", "BLUE", "ARCAMAX", "ORANGE") or (i == "APPTNESS" and merged)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(CHANNEL_TEXT, TYPES), min_size=1, max_size=20))
def test_channel_resolution_matches_the_rules(spark, rows):
    from sendlist.functions.channels import resolve_channels

    df = spark.createDataFrame(rows, "c string, t string")
    got = [r.r for r in df.select(resolve_channels(F.col("c"), F.col("t")).alias("r")).collect()]
    assert got == [resolve_by_hand(c, t) for c, t in rows]


# Made-up addresses mixing letters whose lower case is tricky.
ADDRESSES = st.text(alphabet=st.sampled_from(list("aZ@. ΣσİıẞßÄäÉ")), max_size=10)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(emails=st.lists(ADDRESSES, min_size=1, max_size=15))
def test_hashes_match_python_lower_case(spark, emails):
    import hashlib

    from sendlist.operators.lists import hashed_emails

    df = spark.createDataFrame([(e,) for e in emails], "email string")
    got = {r.md5hash for r in hashed_emails(df).collect()}
    assert got == {hashlib.md5(e.strip(" ").lower().encode()).hexdigest() for e in emails}
