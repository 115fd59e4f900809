"""Channel extracts for fixed, commonly run criteria.

Each job takes ``(spark, data_dir)`` and returns the lazy extract; nothing is
collected. COMPLETE extracts are bags (``email``, ``condition_field``); FINAL
lists hold one row per distinct e-mail value. The ``*_SQL`` constants state
each result in plain SQL over the same tables, for cross-checking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.functions.dates import parse_birthday
from sendlist.operators.criteria import Criterion
from sendlist.operators.latest import latest_matching
from sendlist.operators.lists import distinct_emails
from sendlist.operators.zips import ZipList
from sendlist.plans.channels import channel_complete
from sendlist.sources.tables import Tables

# Ages in these reports refer to this day.
AS_OF = dt.date(2026, 6, 1)
# State codes of the state reports.
STATES = ("CA", "TX")

PROFILE_JOIN = "FROM {profile} p JOIN demographics d ON p.md5hash = d.email_md5"
CLEAN_ZIPS_SQL = (
    "SELECT DISTINCT zip_code FROM zip_list "
    "WHERE zip_code IS NOT NULL AND trim(zip_code) <> '' AND length(zip_code) <= 10"
)
BIRTH_DATE_SQL = (
    "CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(birthday, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match(birthday, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN CAST(try_strptime(birthday, '%m/%d/%Y') AS DATE) END"
)


def uploaded_zip_list(tables: Tables) -> ZipList:
    """The data folder's uploaded ZIP list, cleaned, cached and size-checked (empty is an error)."""
    return ZipList.load(tables.zip_list)


def green_age_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """GREEN extract for age 50 and over, with the matched age."""
    return channel_complete(Tables(spark, data_dir), "GREEN", Criterion.age_at_least(50, AS_OF))


GREEN_AGE_COMPLETE_SQL = (
    f"SELECT p.email, CAST(d.age AS VARCHAR) AS condition_field {PROFILE_JOIN.format(profile='profile_green')} "
    "WHERE d.age >= 50"
)


def green_age_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct GREEN e-mails for age 50 and over."""
    return distinct_emails(green_age_complete(spark, data_dir))


GREEN_AGE_FINAL_SQL = f"SELECT DISTINCT email FROM ({GREEN_AGE_COMPLETE_SQL})"


def blue_age_less_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """BLUE extract for age below 30."""
    return channel_complete(Tables(spark, data_dir), "BLUE", Criterion.age_below(30, AS_OF))


BLUE_AGE_LESS_COMPLETE_SQL = (
    f"SELECT p.email, CAST(d.age AS VARCHAR) AS condition_field {PROFILE_JOIN.format(profile='profile_blue')} "
    "WHERE d.age < 30"
)


def green_state_include_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """GREEN extract for stored states CA or TX."""
    return channel_complete(Tables(spark, data_dir), "GREEN", Criterion.state_in(*STATES))


GREEN_STATE_INCLUDE_COMPLETE_SQL = (
    f"SELECT p.email, d.state AS condition_field {PROFILE_JOIN.format(profile='profile_green')} "
    "WHERE d.state IN ('CA', 'TX')"
)


def blue_state_exclude_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct BLUE e-mails whose stored state is neither CA nor TX."""
    return distinct_emails(channel_complete(Tables(spark, data_dir), "BLUE", Criterion.state_not_in(*STATES)))


BLUE_STATE_EXCLUDE_FINAL_SQL = (
    f"SELECT DISTINCT p.email {PROFILE_JOIN.format(profile='profile_blue')} WHERE d.state NOT IN ('CA', 'TX')"
)


def green_zip_include_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """GREEN extract for stored ZIPs in the uploaded list."""
    tables = Tables(spark, data_dir)
    return channel_complete(tables, "GREEN", Criterion.zip_in(uploaded_zip_list(tables)))


GREEN_ZIP_INCLUDE_COMPLETE_SQL = (
    f"SELECT p.email, d.zip AS condition_field {PROFILE_JOIN.format(profile='profile_green')} "
    f"WHERE d.zip IN ({CLEAN_ZIPS_SQL})"
)


def blue_zip_exclude_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """BLUE extract for stored ZIPs not in the uploaded list."""
    tables = Tables(spark, data_dir)
    return channel_complete(tables, "BLUE", Criterion.zip_not_in(uploaded_zip_list(tables)))


BLUE_ZIP_EXCLUDE_COMPLETE_SQL = (
    f"SELECT p.email, d.zip AS condition_field {PROFILE_JOIN.format(profile='profile_blue')} "
    f"WHERE d.zip NOT IN ({CLEAN_ZIPS_SQL})"
)


def subscriber_age_greater_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARCAMAX extract for people 50 and over by birthday text."""
    return channel_complete(Tables(spark, data_dir), "ARCAMAX", Criterion.age_at_least(50, AS_OF))


SUBSCRIBER_AGE_GREATER_COMPLETE_SQL = (
    f"SELECT email, birthday AS condition_field FROM subscribers WHERE {BIRTH_DATE_SQL} <= DATE '1976-06-01'"
)


def subscriber_age_less_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ARCAMAX e-mails for people younger than 30 by birthday text."""
    return distinct_emails(channel_complete(Tables(spark, data_dir), "ARCAMAX", Criterion.age_below(30, AS_OF)))


SUBSCRIBER_AGE_LESS_FINAL_SQL = (
    f"SELECT DISTINCT email FROM subscribers WHERE {BIRTH_DATE_SQL} >= DATE '1996-06-01'"
)


def subscriber_state_exclude_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARCAMAX extract for stored states other than CA and TX."""
    return channel_complete(Tables(spark, data_dir), "ARCAMAX", Criterion.state_not_in(*STATES))


SUBSCRIBER_STATE_EXCLUDE_COMPLETE_SQL = (
    "SELECT email, state AS condition_field FROM subscribers WHERE state NOT IN ('CA', 'TX')"
)


def subscriber_zip_include_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ARCAMAX e-mails whose stored ZIP is in the uploaded list."""
    tables = Tables(spark, data_dir)
    return distinct_emails(channel_complete(tables, "ARCAMAX", Criterion.zip_in(uploaded_zip_list(tables))))


SUBSCRIBER_ZIP_INCLUDE_FINAL_SQL = f"SELECT DISTINCT email FROM subscribers WHERE zip IN ({CLEAN_ZIPS_SQL})"


def app_zip_include_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """APPTNESS extract for stored ZIPs in the uploaded list."""
    tables = Tables(spark, data_dir)
    return channel_complete(tables, "APPTNESS", Criterion.zip_in(uploaded_zip_list(tables)))


APP_ZIP_INCLUDE_COMPLETE_SQL = (
    f"SELECT email, zip AS condition_field FROM app_users WHERE zip IN ({CLEAN_ZIPS_SQL})"
)


def app_zip_exclude_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """APPTNESS extract for stored ZIPs not in the uploaded list."""
    tables = Tables(spark, data_dir)
    return channel_complete(tables, "APPTNESS", Criterion.zip_not_in(uploaded_zip_list(tables)))


APP_ZIP_EXCLUDE_COMPLETE_SQL = (
    f"SELECT email, zip AS condition_field FROM app_users WHERE zip NOT IN ({CLEAN_ZIPS_SQL})"
)


def subscriber_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every newsletter row with its birthday text parsed to a date (NULL when invalid)."""
    subs = Tables(spark, data_dir).subscribers
    return subs.select("email", "birthday", parse_birthday(F.col("birthday")).alias("birth_date"))


SUBSCRIBER_BIRTHDAYS_SQL = f"SELECT email, birthday, {BIRTH_DATE_SQL} AS birth_date FROM subscribers"


def zip_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded ZIP list as the set of codes requests compare against; empty is an error."""
    return uploaded_zip_list(Tables(spark, data_dir)).df


ZIP_LIST_CLEAN_SQL = CLEAN_ZIPS_SQL


def _orange_by_dob(n_greater: int) -> Criterion:
    return Criterion.age_at_least(n_greater, AS_OF)


def orange_latest_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows at each e-mail's latest transaction with a birth date on or before the age-50 cutoff."""
    criterion = _orange_by_dob(50)
    txn = Tables(spark, data_dir).transactions
    return latest_matching(txn, lambda df: df.filter(criterion.birth_date_predicate(F.col("dob"))))


def latest_matching_sql(predicate: str) -> str:
    return (
        "WITH m AS (SELECT email_address, max(created_at) AS latest_at FROM transactions "
        f"WHERE email_address IS NOT NULL AND created_at IS NOT NULL AND ({predicate}) GROUP BY email_address) "
        "SELECT t.* FROM transactions t JOIN m "
        "ON t.email_address = m.email_address AND t.created_at = m.latest_at"
    )


def transaction_extract_sql(predicate: str, condition: str) -> str:
    return (
        f"WITH l AS ({latest_matching_sql(predicate)}) "
        f"SELECT l.email_address AS email, {condition} AS condition_field, f.account_name "
        "FROM l JOIN feed_accounts f ON l.feed_id = f.feedid "
        "JOIN email_profiles p ON l.email_address = p.email_address "
        "JOIN responders r ON l.email_address = r.email"
    )


ORANGE_LATEST_MATCHING_SQL = latest_matching_sql("dob <= DATE '1976-06-01'")


def orange_age_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """ORANGE extract for age 50 and over by date of birth."""
    return channel_complete(Tables(spark, data_dir), "ORANGE", _orange_by_dob(50))


ORANGE_AGE_COMPLETE_SQL = transaction_extract_sql("dob <= DATE '1976-06-01'", "strftime(l.dob, '%Y-%m-%d')")


def orange_state_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """ORANGE extract at each person's latest CA transaction."""
    return channel_complete(Tables(spark, data_dir), "ORANGE", Criterion.state_in("CA"))


ORANGE_STATE_COMPLETE_SQL = transaction_extract_sql("state = 'CA'", "l.state")


def orange_zip_exclude_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """ORANGE extract at each person's latest transaction with a ZIP outside the uploaded list."""
    tables = Tables(spark, data_dir)
    return channel_complete(tables, "ORANGE", Criterion.zip_not_in(uploaded_zip_list(tables)))


ORANGE_ZIP_EXCLUDE_COMPLETE_SQL = transaction_extract_sql(
    f"zip IS NOT NULL AND zip NOT IN ({CLEAN_ZIPS_SQL})", "l.zip"
)

