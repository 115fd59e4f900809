"""Deduplicated deliverables built from a channel's row-level extract.

E-mails are compared exactly (no trimming, no case folding) unless a function
says otherwise. A NULL e-mail is one distinct value in a FINAL list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendlist.functions.text import email_md5, trim_email

HEADER_ACCOUNT_NAME = "ACCOUNT_NAME"


def distinct_emails(complete: DataFrame) -> DataFrame:
    """FINAL list of a person channel: one row per distinct e-mail value."""
    return complete.select("email").distinct()


def distinct_email_accounts(complete: DataFrame) -> DataFrame:
    """FINAL list of the transaction channel: distinct (email, account_name) pairs."""
    return complete.select("email", "account_name").distinct()


def clean_account(c) -> F.Column:
    return F.trim(c)


def valid_accounts(df: DataFrame, column: str = "account_name") -> DataFrame:
    """Rows with a usable account: trimmed name not NULL, not empty, not a leaked header; name trimmed."""
    trimmed = clean_account(F.col(column))
    return df.withColumn(column, trimmed).filter(
        F.col(column).isNotNull() & (F.col(column) != F.lit("")) & (F.upper(F.col(column)) != F.lit(HEADER_ACCOUNT_NAME))
    )


def suppression_list(complete: DataFrame) -> DataFrame:
    """One row per distinct non-NULL e-mail across all accounts."""
    return complete.filter(F.col("email").isNotNull()).select("email").distinct()


def mailing_lists(complete: DataFrame) -> DataFrame:
    """(account_name, email): distinct non-NULL e-mails per trimmed, non-empty account."""
    trimmed = complete.select(clean_account(F.col("account_name")).alias("account_name"), "email")
    return trimmed.filter(
        F.col("account_name").isNotNull() & (F.col("account_name") != F.lit("")) & F.col("email").isNotNull()
    ).distinct()


def without_suppressed(lists: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Rows of ``lists`` whose ``email`` is on no suppression list.

    Addresses are equal if they are so without outer spaces and in lower case.
    NULL e-mails drop out of the lists and suppress nobody.
    """
    address = F.lower(F.trim("email"))
    gone = suppressed.select(address.alias("_gone")).distinct()
    known = lists.filter(F.col("email").isNotNull())
    return known.join(gone, address == F.col("_gone"), "left_anti")


def account_counts(pairs: DataFrame) -> DataFrame:
    """(account_name, emails, rank): distinct e-mails per cleaned account, ranked by count.

    Rank 1 is the largest count; ties go to the smaller name, so ranks have no gaps.
    The ranking runs over one row per account, a set bounded by the account map.
    """
    counts = mailing_lists(pairs).groupBy("account_name").agg(F.count(F.lit(1)).alias("emails"))
    order = Window.orderBy(F.desc("emails"), F.asc("account_name"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def list_accounts(pairs: DataFrame) -> DataFrame:
    """Distinct cleaned account names present in an extract."""
    trimmed = pairs.select(clean_account(F.col("account_name")).alias("account_name"))
    return trimmed.filter(F.col("account_name").isNotNull() & (F.col("account_name") != F.lit(""))).distinct()


def combined_emails(audiences: Iterable[DataFrame]) -> DataFrame | None:
    """Union of trimmed non-NULL e-mails over channel extracts, deduplicated once; None if no input."""
    parts = [a.filter(F.col("email").isNotNull()).select(trim_email(F.col("email")).alias("email")) for a in audiences]
    if not parts:
        return None
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged.distinct()


def hashed_emails(audience: DataFrame) -> DataFrame:
    """Distinct MD5 hashes of the trimmed, lower-cased non-NULL e-mails."""
    return audience.filter(F.col("email").isNotNull()).select(email_md5(F.col("email")).alias("md5hash")).distinct()
