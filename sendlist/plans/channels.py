"""Channel audiences: each channel's row-level COMPLETE extract for a criterion.

A channel is a declaration of where its people live and which column answers
each kind of criterion; four source shapes cover the five channels:

* ``profile`` (GREEN, BLUE): a profile table joined to the shared
  demographics on the stored hash (``md5hash = email_md5``, exact; every
  matching pair is a row, so repeats on either side multiply);
* ``subscriber`` (ARCAMAX): the newsletter list, with ages from birthday text;
* ``app`` (APPTNESS): app sign-ups, ZIP criteria only;
* ``transaction`` (ORANGE): the transaction feed at each person's latest
  matching transaction, mapped to sending accounts and kept only for people on
  both membership lists.

Every extract has ``email`` (as stored) and ``condition_field`` (the matched
value as text); the transaction channel adds ``account_name``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlist.functions.dates import parse_birthday
from sendlist.operators.criteria import AGE, STATE, ZIPS, Criterion, CriterionError
from sendlist.operators.latest import last_match_time
from sendlist.operators.sizing import bounded_count, maybe_broadcast
from sendlist.sources.tables import Tables

PROFILE, SUBSCRIBER, APP, TRANSACTION = "profile", "subscriber", "app", "transaction"

# Feed-to-account maps above this many rows are joined by shuffle, not broadcast.
FEED_MAP_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Channel:
    name: str
    shape: str
    profile_table: str | None = None

    @property
    def keyed_by_account(self) -> bool:
        return self.shape == TRANSACTION


CHANNEL_SPECS: dict[str, Channel] = {
    "GREEN": Channel("GREEN", PROFILE, "profile_green"),
    "BLUE": Channel("BLUE", PROFILE, "profile_blue"),
    "ARCAMAX": Channel("ARCAMAX", SUBSCRIBER),
    "ORANGE": Channel("ORANGE", TRANSACTION),
    "APPTNESS": Channel("APPTNESS", APP),
}


def channel(name: str) -> Channel:
    try:
        return CHANNEL_SPECS[name]
    except KeyError:
        raise CriterionError(f"unknown channel {name!r}") from None


def _condition(criterion: Criterion, *, age: Column, state: Column, zip_code: Column) -> Column:
    value = {AGE: age, STATE: state, ZIPS: zip_code}[criterion.kind]
    return value.cast("string").alias("condition_field")


def profile_audience(profiles: DataFrame, demographics: DataFrame, criterion: Criterion) -> DataFrame:
    """Profile rows joined to their demographics and filtered by the criterion."""
    demo = demographics.select("email_md5", "age", "state", "zip")
    demo = criterion.select_rows(demo, age="age", state="state", zip_code="zip")
    joined = profiles.select("email", "md5hash").join(demo, F.col("md5hash") == F.col("email_md5"), "inner")
    return joined.select(
        "email", _condition(criterion, age=F.col("age"), state=F.col("state"), zip_code=F.col("zip"))
    )


def profile_pairs(profiles: DataFrame, demographics: DataFrame) -> DataFrame:
    """(email, age, state, zip): every profile x demographics pair, before any criterion.

    Staged once, it serves every request over the same profile source: a
    criterion only filters demographic columns, so filtering the pairs equals
    filtering demographics before the join, multiplicities included.
    """
    demo = demographics.select("email_md5", "age", "state", "zip")
    joined = profiles.select("email", "md5hash").join(demo, F.col("md5hash") == F.col("email_md5"), "inner")
    return joined.select("email", "age", "state", "zip")


def pairs_audience(pairs: DataFrame, criterion: Criterion) -> DataFrame:
    """A profile channel's extract from already joined (email, age, state, zip) pairs."""
    rows = criterion.select_rows(pairs, age="age", state="state", zip_code="zip")
    return rows.select("email", _condition(criterion, age=F.col("age"), state=F.col("state"), zip_code=F.col("zip")))


def subscriber_audience(subscribers: DataFrame, criterion: Criterion) -> DataFrame:
    """Newsletter rows meeting the criterion; ages come from the birthday text."""
    rows = criterion.select_rows(
        subscribers, birth_date=parse_birthday(F.col("birthday")), state="state", zip_code="zip"
    )
    return rows.select(
        "email", _condition(criterion, age=F.col("birthday"), state=F.col("state"), zip_code=F.col("zip"))
    )


def app_audience(app_users: DataFrame, criterion: Criterion) -> DataFrame:
    """App sign-ups meeting a ZIP criterion."""
    if criterion.kind != ZIPS:
        raise CriterionError("the app channel supports ZIP criteria only")
    rows = criterion.select_rows(app_users, zip_code="zip")
    return rows.select("email", F.col("zip").alias("condition_field"))


def membership_counts(email_profiles: DataFrame, responders: DataFrame) -> DataFrame:
    """(email_address, n_profiles, n_responses) for e-mails on both membership lists.

    Two grouped counts joined on the e-mail they are both partitioned by; it
    does not depend on the criterion, so a batch of requests can stage it once.
    """
    profile_counts = email_profiles.groupBy("email_address").agg(F.count(F.lit(1)).alias("n_profiles"))
    responder_counts = responders.groupBy(F.col("email").alias("email_address")).agg(
        F.count(F.lit(1)).alias("n_responses")
    )
    return profile_counts.join(responder_counts, "email_address", "inner")


def transaction_audience(
    transactions: DataFrame,
    feed_accounts: DataFrame,
    email_profiles: DataFrame,
    responders: DataFrame,
    criterion: Criterion,
    feed_broadcast_rows: int = FEED_MAP_BROADCAST_ROWS,
    members: DataFrame | None = None,
) -> DataFrame:
    """Rows at each person's latest matching transaction, per sending account.

    Equivalent to joining the latest rows to the feed map, the profile list and
    the responder list (each matching entry multiplies rows), but the two
    membership lists are first reduced to one count per e-mail and joined to the
    per-e-mail latest times, which are already partitioned by e-mail. The row
    multiplicity is restored at the end by repeating each row
    ``profiles x responses`` times, so the large row set is shuffled once.
    ``members`` may hold precomputed :func:`membership_counts`.
    """
    txn = transactions.select("feed_id", "email_address", "dob", "state", "zip", "created_at")
    latest = last_match_time(
        txn,
        lambda df: criterion.select_rows(df, birth_date=F.col("dob"), state="state", zip_code="zip"),
    )
    counts = members if members is not None else membership_counts(email_profiles, responders)
    latest_members = latest.join(counts, "email_address", "inner")

    keyed = txn.filter(F.col("email_address").isNotNull() & F.col("created_at").isNotNull())
    at_latest = keyed.join(
        latest_members.withColumnRenamed("email_address", "_member_email"),
        (F.col("email_address") == F.col("_member_email")) & (F.col("created_at") == F.col("latest_at")),
        "inner",
    )
    feeds = feed_accounts.select("feedid", "account_name")
    feeds = maybe_broadcast(feeds, bounded_count(feeds, feed_broadcast_rows), feed_broadcast_rows)
    with_account = at_latest.join(feeds, F.col("feed_id") == F.col("feedid"), "inner")
    copies = (F.col("n_profiles") * F.col("n_responses")).cast("int")
    repeated = with_account.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
    return repeated.select(
        F.col("email_address").alias("email"),
        _condition(
            criterion,
            age=F.date_format(F.col("dob"), "yyyy-MM-dd"),
            state=F.col("state"),
            zip_code=F.col("zip"),
        ),
        "account_name",
    )


def channel_complete(
    tables: Tables, name: str, criterion: Criterion, shared_pairs: dict[str, DataFrame] | None = None
) -> DataFrame:
    """The COMPLETE extract of one channel for a criterion.

    ``shared_pairs`` maps profile channels to staged :func:`profile_pairs`
    tables shared by several requests; those channels filter the staged pairs
    instead of joining again. Under the key ``"members"`` it may hold staged
    :func:`membership_counts` for the transaction channel.
    """
    spec = channel(name)
    shared_pairs = shared_pairs or {}
    if spec.shape == PROFILE and name in shared_pairs:
        return pairs_audience(shared_pairs[name], criterion)
    if spec.shape == PROFILE:
        return profile_audience(tables.get(spec.profile_table), tables.demographics, criterion)
    if spec.shape == SUBSCRIBER:
        return subscriber_audience(tables.subscribers, criterion)
    if spec.shape == APP:
        return app_audience(tables.app_users, criterion)
    return transaction_audience(
        tables.transactions,
        tables.feed_accounts,
        tables.email_profiles,
        tables.responders,
        criterion,
        members=shared_pairs.get("members"),
    )


def request_audience(tables: Tables, criterion: Criterion, channels: tuple[str, ...]) -> DataFrame:
    """Every channel's COMPLETE extract as one lazy DataFrame: (channel, email, condition_field, account_name).

    ``account_name`` is NULL outside the transaction channel. The union adds
    no shuffle; each branch keeps its own plan.
    """
    parts = []
    for name in channels:
        extract = channel_complete(tables, name, criterion)
        if not channel(name).keyed_by_account:
            extract = extract.withColumn("account_name", F.lit(None).cast("string"))
        parts.append(extract.select(F.lit(name).alias("channel"), "email", "condition_field", "account_name"))
    if not parts:
        raise CriterionError("a request needs at least one channel")
    audience = parts[0]
    for part in parts[1:]:
        audience = audience.unionByName(part)
    return audience
