"""How many people every single criterion value would reach, for all values in one pass.

A row that an age request selects is also selected by every lower (or higher)
threshold, so it stands for a span of thresholds instead of one row for each:
``first`` to ``last``. States and ZIP codes are spans of one. Counts are taken
per span and spread over their thresholds at the end, when only a few thousand
rows are left.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendlist.functions.dates import age_limits, parse_birthday
from sendlist.operators.criteria import AGE, GREATER, INCLUDE, LESS, STATE, ZIPS
from sendlist.operators.sizing import bounded_count, maybe_broadcast
from sendlist.operators.zips import usable_zip
from sendlist.plans.channels import CHANNEL_SPECS, FEED_MAP_BROADCAST_ROWS, PROFILE, membership_counts
from sendlist.sources.tables import Tables

FIRST_AGE, LAST_AGE = 18, 99
CRITERION = ("criteria_type", "comp_type", "value")
SPAN = (*CRITERION, "first", "last")
TRAIT = ("criteria_type", "value", "at_least", "below")


def requestable_state(state: Column) -> Column:
    """True for state codes that a request can name: upper case, without comma or outer spaces, not empty."""
    return (state != "") & ~state.contains(",") & (F.upper(F.trim(state)) == state)


def _traits(at_least: Column, below: Column, state: Column, zip_code: Column) -> Column:
    """What requests can select a row by: ``at_least`` is the highest age that it reaches, ``below`` the lowest that it stays under."""

    def trait(kind: str, value: Column, *ages: Column) -> Column:
        parts = F.lit(kind), value.cast("string"), *[age.cast("int") for age in ages]
        return F.struct(*[part.alias(name) for part, name in zip(parts, TRAIT)])

    none = F.lit(None)
    candidates = [
        ((at_least >= FIRST_AGE) | (below <= LAST_AGE), trait(AGE, none, at_least, below)),
        (requestable_state(state), trait(STATE, state, none, none)),
        (usable_zip(zip_code), trait(ZIPS, zip_code, none, none)),
    ]
    return F.filter(F.array(*[F.when(condition, entry) for condition, entry in candidates]), lambda entry: entry.isNotNull())


def with_spans(traits: DataFrame) -> DataFrame:
    """Replace each trait by the spans of the criteria that select it: two for an age, one for a state or ZIP code."""

    def span(comparison: str, first: Column, last: Column) -> Column:
        return F.struct(F.lit(comparison).alias("comp_type"), first.cast("int").alias("first"), last.cast("int").alias("last"))

    older = span(GREATER, F.lit(FIRST_AGE), F.least("at_least", F.lit(LAST_AGE)))
    younger = span(LESS, F.greatest("below", F.lit(FIRST_AGE)), F.lit(LAST_AGE))
    included = span(INCLUDE, F.lit(0), F.lit(0))
    spans = F.when(F.col("criteria_type") == AGE, F.array(older, younger)).otherwise(F.array(included))
    return traits.select("*", F.inline(spans)).drop("at_least", "below").filter(F.col("first") <= F.col("last"))


def people_traits(tables: Tables, as_of: dt.date) -> DataFrame:
    """``channel, email`` and every trait of the rows of the profile and newsletter channels."""
    profiles = [
        tables.get(spec.profile_table).select(F.lit(name).alias("channel"), "email", "md5hash")
        for name, spec in CHANNEL_SPECS.items()
        if spec.shape == PROFILE
    ]
    age = F.col("age")
    matched = reduce(DataFrame.unionByName, profiles).join(tables.demographics, F.col("md5hash") == F.col("email_md5"))
    limits = age_limits(parse_birthday(F.col("birthday")), as_of)
    subscribers = tables.subscribers.select(F.lit("ARCAMAX").alias("channel"), "email", F.inline(_traits(*limits, F.col("state"), F.col("zip"))))
    return matched.select("channel", "email", F.inline(_traits(age, age + 1, F.col("state"), F.col("zip")))).unionByName(subscribers)


def people_counts(traits: DataFrame) -> DataFrame:
    """``channel``, span, ``complete_rows, final_rows`` of the channels that deliver one row per selected person row.

    Rows are counted per trait, and e-mails by the widest ages of their rows,
    which hold every threshold at which the e-mail is on the FINAL list. Both
    groupings share one shuffle, in which each e-mail has one row per value.
    """
    per_trait, per_email = ["channel", *TRAIT], ["channel", "criteria_type", "value", "email"]
    grouped = traits.groupingSets([per_trait, per_email], *per_trait, "email").agg(
        F.grouping("email").alias("all_emails"), F.count("*").alias("rows"), F.max("at_least").alias("oldest"), F.min("below").alias("youngest")
    )
    rows = F.when(F.col("all_emails") == 1, F.col("rows")).otherwise(0)
    counts = grouped.groupBy("channel", "criteria_type", "value", F.col("oldest").alias("at_least"), F.col("youngest").alias("below")).agg(
        F.sum(rows).alias("complete_rows"), F.sum(1 - F.col("all_emails")).alias("final_rows")
    )
    return with_spans(counts).select("channel", *SPAN, "complete_rows", "final_rows")


def latest_spans(transactions: DataFrame, members: DataFrame, as_of: dt.date) -> DataFrame:
    """``members`` with ``latest_at`` and the span of thresholds whose latest matching transaction is at that time.

    The latest time at a threshold is the latest of all spans that hold it:
    a running maximum from the widest span inwards. An e-mail has at most one
    span per age, however many transactions it has.
    """
    traits = _traits(*age_limits(F.col("dob"), as_of), F.col("state"), F.col("zip"))
    keyed = transactions.filter("email_address IS NOT NULL AND created_at IS NOT NULL")
    latest = keyed.select("email_address", "created_at", F.inline(traits)).groupBy("email_address", *TRAIT).agg(F.max("created_at").alias("at"))
    times = with_spans(latest.join(members, "email_address")).groupBy(*members.columns, *SPAN).agg(F.max("at").alias("at"))
    inwards = Window.partitionBy("email_address", *CRITERION).orderBy(F.desc(F.col("last") - F.col("first")))
    # What the next narrower span holds belongs to that span.
    return times.select(
        *members.columns,
        *CRITERION,
        F.when(F.col("comp_type") == GREATER, F.coalesce(F.lead("last").over(inwards) + 1, "first")).otherwise(F.col("first")).alias("first"),
        F.when(F.col("comp_type") == LESS, F.coalesce(F.lead("first").over(inwards) - 1, "last")).otherwise(F.col("last")).alias("last"),
        F.max("at").over(inwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("latest_at"),
    )


def transaction_counts(tables: Tables, as_of: dt.date) -> DataFrame:
    """``channel``, span, ``complete_rows, final_rows`` of the transaction channel."""
    latest = latest_spans(tables.transactions, membership_counts(tables.email_profiles, tables.responders), as_of)
    rows = tables.transactions.select(F.col("email_address").alias("email"), "created_at", "feed_id")
    at_latest = rows.join(latest, (F.col("email") == F.col("email_address")) & (F.col("created_at") == F.col("latest_at")))
    feeds = tables.feed_accounts.select("feedid", "account_name")
    feeds = maybe_broadcast(feeds, bounded_count(feeds, FEED_MAP_BROADCAST_ROWS), FEED_MAP_BROADCAST_ROWS)
    copies = F.sum(F.col("n_profiles") * F.col("n_responses")).alias("rows")
    pairs = at_latest.join(feeds, F.col("feed_id") == F.col("feedid")).groupBy(*SPAN, "email", "account_name").agg(copies)
    counts = pairs.groupBy(*SPAN).agg(F.sum("rows").alias("complete_rows"), F.count("*").alias("final_rows"))
    return counts.withColumn("channel", F.lit("ORANGE"))


def criterion_inventory(tables: Tables, as_of: dt.date) -> DataFrame:
    """``criteria_type, comp_type, criteria_value, channel, complete_rows, final_rows`` for every value that reaches someone."""
    counts = people_counts(people_traits(tables, as_of)).unionByName(transaction_counts(tables, as_of))
    each = counts.withColumn("threshold", F.explode(F.sequence("first", "last")))
    value = F.coalesce("value", F.col("threshold").cast("string")).alias("criteria_value")
    return each.groupBy("criteria_type", "comp_type", value, "channel").agg(
        F.sum("complete_rows").alias("complete_rows"), F.sum("final_rows").alias("final_rows")
    )
