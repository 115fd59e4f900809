"""Deduplicated lists and list statistics built from channel extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.jobs.audiences import (
    AS_OF,
    CLEAN_ZIPS_SQL,
    ORANGE_AGE_COMPLETE_SQL,
    PROFILE_JOIN,
    transaction_extract_sql,
    uploaded_zip_list,
)
from sendlist.operators.criteria import Criterion
from sendlist.operators.lists import (
    account_counts,
    combined_emails as merge_emails,
    distinct_email_accounts,
    hashed_emails,
    list_accounts,
    valid_accounts,
)
from sendlist.plans.channels import channel_complete
from sendlist.sources.tables import Tables

# Relative standard deviation of the HyperLogLog++ sketches behind audience
# size estimates: 1.5% gives 2^13 registers (about 1.15% standard error), so a
# 5% error budget is more than four standard errors.
ESTIMATE_RSD = 0.015


def _orange_age_50(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_complete(Tables(spark, data_dir), "ORANGE", Criterion.age_at_least(50, AS_OF))


def orange_final_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (email, account_name) pairs of the ORANGE age-50 extract."""
    return distinct_email_accounts(_orange_age_50(spark, data_dir))


ORANGE_FINAL_PAIRS_SQL = f"SELECT DISTINCT email, account_name FROM ({ORANGE_AGE_COMPLETE_SQL})"


def orange_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct e-mails per cleaned sending account in the ORANGE age-50 audience, ranked."""
    return account_counts(orange_final_pairs(spark, data_dir)).select("account_name", "emails", "rank")


ORANGE_ACCOUNT_COUNTS_SQL = (
    "SELECT account_name, count(DISTINCT email) AS emails, "
    "CAST(row_number() OVER (ORDER BY count(DISTINCT email) DESC, account_name) AS INTEGER) AS rank "
    f"FROM (SELECT trim(account_name) AS account_name, email FROM ({ORANGE_FINAL_PAIRS_SQL}) "
    "WHERE email IS NOT NULL) WHERE account_name IS NOT NULL AND account_name <> '' GROUP BY account_name"
)


def audience_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned account names present in the ORANGE age-50 audience."""
    return list_accounts(orange_final_pairs(spark, data_dir))


AUDIENCE_ACCOUNTS_SQL = (
    f"SELECT DISTINCT trim(account_name) AS account_name FROM ({ORANGE_FINAL_PAIRS_SQL}) "
    "WHERE trim(account_name) <> ''"
)


def clean_feed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed-to-account map without unusable names, names trimmed."""
    return valid_accounts(Tables(spark, data_dir).feed_accounts.select("feedid", "account_name"))


CLEAN_FEED_ACCOUNTS_SQL = (
    "SELECT feedid, trim(account_name) AS account_name FROM feed_accounts "
    "WHERE trim(account_name) <> '' AND upper(trim(account_name)) <> 'ACCOUNT_NAME'"
)


def _zip_include_channels(tables: Tables, names: tuple[str, ...]) -> dict[str, DataFrame]:
    criterion = Criterion.zip_in(uploaded_zip_list(tables))
    return {name: channel_complete(tables, name, criterion) for name in names}


MERGED_CHANNELS = ("GREEN", "BLUE", "ARCAMAX", "APPTNESS")


def combined_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged list of trimmed e-mails over the four person channels of a ZIP include request."""
    extracts = _zip_include_channels(Tables(spark, data_dir), MERGED_CHANNELS)
    return merge_emails(extracts.values())


_ZIP_IN = f"IN ({CLEAN_ZIPS_SQL})"
ZIP_CHANNEL_EMAILS_SQL = {
    "GREEN": f"SELECT p.email {PROFILE_JOIN.format(profile='profile_green')} WHERE d.zip {_ZIP_IN}",
    "BLUE": f"SELECT p.email {PROFILE_JOIN.format(profile='profile_blue')} WHERE d.zip {_ZIP_IN}",
    "ARCAMAX": f"SELECT email FROM subscribers WHERE zip {_ZIP_IN}",
    "APPTNESS": f"SELECT email FROM app_users WHERE zip {_ZIP_IN}",
}
COMBINED_EMAILS_SQL = (
    "SELECT DISTINCT trim(email) AS email FROM ("
    + " UNION ALL ".join(ZIP_CHANNEL_EMAILS_SQL[c] for c in MERGED_CHANNELS)
    + ") WHERE email IS NOT NULL"
)


def hashed_subscriber_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct MD5 hashes of normalised newsletter e-mails in the uploaded ZIP list."""
    extracts = _zip_include_channels(Tables(spark, data_dir), ("ARCAMAX",))
    return hashed_emails(extracts["ARCAMAX"])


HASHED_SUBSCRIBER_EMAILS_SQL = (
    f"SELECT DISTINCT md5(lower(trim(email))) AS md5hash FROM subscribers WHERE zip {_ZIP_IN} AND email IS NOT NULL"
)

OVERLAP_CHANNELS = ("GREEN", "BLUE", "ARCAMAX", "ORANGE")


def channel_overlap(extracts: dict[str, DataFrame]) -> DataFrame:
    """One row: summed channel rows, distinct non-NULL e-mails, and e-mails in two or more channels.

    Aggregates in two steps - per (email, channel), then per email - so a
    heavy e-mail is combined map-side instead of gathered in one task.
    """
    tagged = reduce(
        DataFrame.unionByName,
        [df.select("email", F.lit(name).alias("channel")) for name, df in extracts.items()],
    )
    per_channel = tagged.groupBy("email", "channel").agg(F.count(F.lit(1)).alias("n"))
    per_email = per_channel.groupBy("email").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("channels"))
    return per_email.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count("email").cast("long").alias("distinct_emails"),
        F.count_if(F.col("email").isNotNull() & (F.col("channels") >= 2)).cast("long").alias("shared_emails"),
    )


def zip_request_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed channel counts versus distinct e-mails for a ZIP include request over four channels."""
    return channel_overlap(_zip_include_channels(Tables(spark, data_dir), OVERLAP_CHANNELS))


_ORANGE_ZIP_IN_SQL = transaction_extract_sql(f"zip {_ZIP_IN}", "l.zip")
ZIP_REQUEST_OVERLAP_SQL = (
    "WITH t AS ("
    f"SELECT email, 'GREEN' AS ch FROM ({ZIP_CHANNEL_EMAILS_SQL['GREEN']}) "
    f"UNION ALL SELECT email, 'BLUE' FROM ({ZIP_CHANNEL_EMAILS_SQL['BLUE']}) "
    f"UNION ALL SELECT email, 'ARCAMAX' FROM ({ZIP_CHANNEL_EMAILS_SQL['ARCAMAX']}) "
    f"UNION ALL SELECT email, 'ORANGE' FROM ({_ORANGE_ZIP_IN_SQL})) "
    "SELECT (SELECT count(*) FROM t) AS total_rows, "
    "(SELECT count(DISTINCT email) FROM t) AS distinct_emails, "
    "(SELECT count(*) FROM (SELECT email FROM t WHERE email IS NOT NULL GROUP BY email "
    "HAVING count(DISTINCT ch) >= 2)) AS shared_emails"
)


def approx_audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated FINAL size per channel for age 50 and over, from HyperLogLog++ sketches.

    Each estimate is one aggregation pass with map-side sketches, so no
    distinct shuffle is needed; a NULL e-mail counts as one value, like in
    the FINAL list, because the sketch runs over a struct of the key columns.
    """
    tables = Tables(spark, data_dir)
    criterion = Criterion.age_at_least(50, AS_OF)
    parts = []
    for name in OVERLAP_CHANNELS:
        extract = channel_complete(tables, name, criterion)
        key = F.struct("email", "account_name") if name == "ORANGE" else F.struct("email")
        parts.append(
            extract.agg(F.approx_count_distinct(key, ESTIMATE_RSD).cast("double").alias("estimate")).select(
                F.lit(name).alias("channel"), "estimate"
            )
        )
    return reduce(DataFrame.unionByName, parts)
