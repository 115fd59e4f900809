"""Transformations of the request ledger.

The ledger keeps one wide row per request with six columns per channel
(``green_status`` ... ``apptness_filesize``). Most views need one row per
request and channel: :func:`channel_long` produces that with a generator over
each row (no shuffle). Dashboard statistics are grouped aggregates with
map-side combining; the only global orderings run over bounded sets (the
newest ``k`` requests, the labels of one chart).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendlist.functions.channels import (
    MERGED_REQUEST_TYPE,
    SUBMITTABLE_CHANNELS,
    channel_from_file,
    channel_items,
    resolve_channels,
)
from sendlist.functions.display import count_text, format_size, percent, timestamp_text
from sendlist.functions.text import comma_items, digits_only, safe_name
from sendlist.operators.sizing import bounded_count, maybe_broadcast
from sendlist.schemas import CHANNEL_FIELDS, CHANNEL_RUNS, CHANNELS
from sendlist.sources.ledger import day_folder, next_seq

NOT_SELECTED = "NOT_SELECTED"
COMPLETED_STATUS, NO_DATA_STATUS, FAILED_STATUS = "Completed", "No Data Retrieved", "Failed"
PENDING = "Pending"
QUEUED = "Queued"
# The columns that specify a request; the others hold what its runs recorded.
SPECIFICATION = (
    "id", "request_name", "request_type", "client_name", "criteria_type", "comp_type", "channel", "criteria_value", "zip_file_path",
)
OVERALL = ("completed", "failed", "inprogress")
# Operators who see every request.
PRIVILEGED_USERS = ("admin", "ops_lead")
REQUEST_TYPES = ("Suppression", "Mailing", "Doordash")
CRITERIA_TYPES = ("age", "state", "zips")


def channel_long(requests: DataFrame, fields: tuple[str, ...] = tuple(f for f, _ in CHANNEL_FIELDS), keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per request and channel: ``keep`` columns, ``channel`` and the channel's ``fields``."""
    entries = [
        F.struct(F.lit(c).alias("channel"), *[F.col(f"{c.lower()}_{f}").alias(f) for f in fields]) for c in CHANNELS
    ]
    return requests.select(*keep, F.inline(F.array(*entries)))


def selected(status: Column) -> Column:
    """A channel is selected unless its status is NOT_SELECTED (a NULL status counts as selected)."""
    return status.isNull() | (status != F.lit(NOT_SELECTED))


def case_key(c: Column) -> Column:
    """Case-insensitive comparison key of a trimmed name (upper then lower, so 'ß' meets 'SS')."""
    return F.lower(F.upper(F.trim(c)))


# -- ownership and scope ------------------------------------------------------


# Operator tables up to this many rows are broadcast to the request scan.
OWNER_BROADCAST_ROWS = 1_000_000


def requests_with_owner(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests that have an owner, with the owner's name (inner join on created_by = id).

    The operator table is broadcast once its row count is known to be within
    a limit; a larger one is shuffle-joined.
    """
    owners = users.select(F.col("id").alias("_owner_id"), "username")
    owners = maybe_broadcast(owners, bounded_count(owners, OWNER_BROADCAST_ROWS), OWNER_BROADCAST_ROWS)
    return requests.join(owners, requests["created_by"] == owners["_owner_id"], "inner").drop("_owner_id")


def scope_requests(owned: DataFrame, user: str | None, privileged: tuple[str, ...] = PRIVILEGED_USERS) -> DataFrame:
    """Requests an operator may see: all for privileged names, their own otherwise, none without a user."""
    if user is None:
        return owned.filter(F.lit(False))
    if user.lower() in {p.lower() for p in privileged}:
        return owned
    return owned.filter(F.lower(F.col("username")) == F.lit(user.lower()))


def search_requests(
    requests: DataFrame,
    text: str = "",
    status: str = "",
    request_type: str = "",
    criteria: str = "",
    channel: str = "",
) -> DataFrame:
    """Requests passing every non-empty test of the request list's search (tests are ANDed).

    ``text``, ``request_type`` and ``criteria`` are case-insensitive
    substrings of the joined name, client, type, criteria and status;
    ``status`` also matches any channel status; ``channel`` matches the raw
    channel string. Empty tests always pass.
    """
    hay = F.lower(
        F.concat_ws(
            " ",
            *[F.coalesce(F.col(c), F.lit("")) for c in ("request_name", "client_name", "request_type", "criteria_type", "overall_status")],
        )
    )
    cond = F.lit(True)
    for word in (text, request_type, criteria):
        if word:
            cond = cond & hay.contains(word.lower())
    if status:
        needle = F.lit(status.lower())
        hit = F.lit(False)
        for c in ["overall_status", *[f"{ch.lower()}_status" for ch in CHANNELS]]:
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        cond = cond & hit
    if channel:
        cond = cond & F.coalesce(F.lower(F.col("channel")).contains(channel.lower()), F.lit(False))
    return requests.filter(cond)


def request_owned_by(probes: DataFrame, owned: DataFrame) -> DataFrame:
    """(request_id, username, owned) per distinct probe: does this operator own this request.

    ``owned`` is :func:`requests_with_owner`; names compare in lower case.
    """
    pairs = owned.select(F.col("id").alias("request_id"), F.lower(F.col("username")).alias("_user")).distinct()
    marked = pairs.withColumn("_hit", F.lit(True))
    keyed = probes.select("request_id", "username").distinct().withColumn("_user", F.lower(F.col("username")))
    joined = keyed.join(marked, ["request_id", "_user"], "left")
    return joined.select("request_id", "username", F.coalesce(F.col("_hit"), F.lit(False)).alias("owned"))


# -- request specifications ---------------------------------------------------


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Canonical request specification: trimmed fields, lower-case criteria, channel list text.

    Merged (Doordash) requests are forced to client Doordash, criteria zips,
    comparison include and channels ALL. Criteria values: age trimmed, states
    as upper-cased non-empty items joined by commas, ZIP requests none.
    """
    merged = F.trim(F.col("request_type")) == F.lit(MERGED_REQUEST_TYPE)
    criteria = F.when(merged, F.lit("zips")).otherwise(F.lower(F.trim(F.col("criteria_type"))))
    value = (
        F.when(criteria == F.lit("age"), F.trim(F.col("criteria_value")))
        .when(criteria == F.lit("state"), F.array_join(comma_items(F.col("criteria_value")), ","))
        .otherwise(F.lit(None).cast("string"))
    )
    return requests.select(
        "id",
        F.trim(F.col("request_name")).alias("request_name"),
        F.when(merged, F.lit(MERGED_REQUEST_TYPE)).otherwise(F.trim(F.col("client_name"))).alias("client_name"),
        criteria.alias("criteria_type"),
        F.when(merged, F.lit("include")).otherwise(F.lower(F.trim(F.col("comp_type")))).alias("comp_type"),
        F.when(merged, F.lit("ALL")).otherwise(F.array_join(channel_items(F.col("channel")), ",")).alias("channel"),
        value.alias("criteria_value"),
    )


def first_name_owner(requests: DataFrame) -> DataFrame:
    """(name key, smallest id holding it): one row per case-insensitive trimmed name."""
    return requests.groupBy(case_key(F.col("request_name")).alias("_name_key")).agg(F.min("id").alias("_first_id"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """(id, error): the first submission rule each request breaks, NULL when it is valid.

    Rules in order: name_required, name_taken (a smaller id holds the same
    trimmed name ignoring case), bad_type, bad_criteria, then - after merged
    requests become zips/include/ALL - bad_comparison, no_channel, bad_channel,
    bad_value and no_zip_file.
    """
    name = F.trim(F.col("request_name"))
    rtype = F.trim(F.col("request_type"))
    merged = rtype == F.lit(MERGED_REQUEST_TYPE)
    criteria_raw = F.lower(F.trim(F.col("criteria_type")))
    criteria = F.when(merged, F.lit("zips")).otherwise(criteria_raw)
    comp = F.when(merged, F.lit("include")).otherwise(F.lower(F.trim(F.col("comp_type"))))
    items = F.when(merged, F.array(F.lit("ALL"))).otherwise(channel_items(F.col("channel")))
    value = F.trim(F.col("criteria_value"))
    owners = first_name_owner(requests)
    keyed = requests.withColumn("_name_key", case_key(F.col("request_name")))
    joined = keyed.join(owners, "_name_key", "left")
    fits = F.when(criteria == F.lit("age"), comp.isin("greater", "less")).otherwise(comp.isin("include", "exclude"))
    unknown_channel = F.exists(items, lambda x: ~x.isin(*SUBMITTABLE_CHANNELS))
    bad_value = (
        F.when(criteria == F.lit("age"), ~digits_only(value))
        .when(criteria == F.lit("state"), F.size(comma_items(F.col("criteria_value"))) == 0)
        .otherwise(F.lit(False))
    )
    zip_path = F.trim(F.col("zip_file_path"))
    no_zip = (criteria == F.lit("zips")) & (zip_path.isNull() | (zip_path == F.lit("")))
    error = (
        F.when(name.isNull() | (name == F.lit("")), F.lit("name_required"))
        .when(F.col("_first_id") < F.col("id"), F.lit("name_taken"))
        .when(rtype.isNull() | ~rtype.isin(*REQUEST_TYPES), F.lit("bad_type"))
        .when(criteria_raw.isNull() | ~criteria_raw.isin(*CRITERIA_TYPES), F.lit("bad_criteria"))
        .when(~F.coalesce(fits, F.lit(False)), F.lit("bad_comparison"))
        .when(F.size(items) == 0, F.lit("no_channel"))
        .when(unknown_channel, F.lit("bad_channel"))
        .when(bad_value, F.lit("bad_value"))
        .when(no_zip, F.lit("no_zip_file"))
    )
    return joined.select("id", error.alias("error"))


def request_states(requests: DataFrame) -> DataFrame:
    """(id, states) for state requests: upper-cased non-empty items, order and repeats kept."""
    return requests.filter(F.col("criteria_type") == F.lit("state")).select(
        "id", comma_items(F.col("criteria_value")).alias("states")
    )


def request_channels(requests: DataFrame) -> DataFrame:
    """(id, channels): the channels each request's flow runs."""
    return requests.select("id", resolve_channels(F.col("channel"), F.col("request_type")).alias("channels"))


def dob_cutoffs(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """(id, n, cutoff) for age requests whose trimmed value is one to three ASCII digits."""
    from sendlist.functions.dates import dob_cutoff

    value = F.trim(F.col("criteria_value"))
    ok = (F.col("criteria_type") == F.lit("age")) & value.rlike(r"^[0-9]{1,3}\z")
    n = value.cast("int")
    return requests.filter(ok).select("id", n.alias("n"), dob_cutoff(n, F.lit(as_of)).alias("cutoff"))


def initial_channel_rows(valid: DataFrame) -> DataFrame:
    """(id, channel, initial_status, overall_status): five rows per request about to be registered.

    ``initial_status`` is NULL for the channels the request runs and
    NOT_SELECTED for the others; ``overall_status`` is 'inprogress'.
    """
    runs = resolve_channels(F.col("channel"), F.col("request_type"))
    entries = [
        F.struct(
            F.lit(c).alias("channel"),
            F.when(F.array_contains(runs, F.lit(c)), F.lit(None).cast("string")).otherwise(F.lit(NOT_SELECTED)).alias("initial_status"),
        )
        for c in CHANNELS
    ]
    return valid.select("id", F.inline(F.array(*entries))).withColumn("overall_status", F.lit("inprogress"))


def register_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into (registered channel rows, quarantined requests with their first error)."""
    checked = requests.join(validate_requests(requests), "id", "inner")
    quarantined = checked.filter(F.col("error").isNotNull()).select("id", "request_name", "error")
    return initial_channel_rows(checked.filter(F.col("error").isNull())), quarantined


def output_names(requests: DataFrame, run_date: dt.date) -> DataFrame:
    """(id, channel, file_name, final_path, complete_path) per request and resolved channel."""
    d = F.lit(run_date.strftime("%Y%m%d"))
    per_channel = requests.select(
        "id",
        "client_name",
        "request_type",
        "request_name",
        F.explode(resolve_channels(F.col("channel"), F.col("request_type"))).alias("channel"),
    )
    folder = F.concat(F.col("request_type"), F.lit("/"), d, F.lit("/"), safe_name(F.col("request_name")), F.lit("/"), F.col("channel"))
    return per_channel.select(
        "id",
        "channel",
        F.concat(
            safe_name(F.col("client_name")), F.lit("_"), F.col("request_type"), F.lit("_"), F.col("channel"), F.lit("_"), d, F.lit(".csv")
        ).alias("file_name"),
        F.concat(folder, F.lit("_FINAL")).alias("final_path"),
        F.concat(folder, F.lit("_COMPLETE")).alias("complete_path"),
    )


# -- statuses -----------------------------------------------------------------

STATUS_ATTRIBUTES = ("status", "filename", "path", "row_count", "size_bytes")
# A run opens each channel with one of these; what earlier runs recorded for it no longer holds.
RUN_OPENINGS = (QUEUED, NOT_SELECTED)


def current_status(
    updates: DataFrame,
    keys: tuple[str, ...] = ("request_id", "channel"),
    attributes: tuple[str, ...] = STATUS_ATTRIBUTES,
    order: str = "seq",
    openings: tuple[str, ...] = (),
) -> DataFrame:
    """Current state per key from an append-only update log: last write wins per attribute.

    An update whose status is one of ``openings`` starts a new run, and
    attributes set before the latest one are forgotten.

    An update that leaves an attribute NULL does not erase it; the attribute
    takes its value from the latest update that set it. One grouped
    aggregation with map-side partial aggregation, so a request with many
    updates is combined before the shuffle.
    """
    latest = [F.max(F.when(F.col(a).isNotNull(), F.struct(F.col(order).alias("at"), F.col(a).alias("value")))).alias(a) for a in attributes]
    opened = F.max(F.when(F.col("status").isin(*openings), F.col(order))) if openings else F.lit(None)
    state = updates.groupBy(*keys).agg(*latest, F.max(order).alias("last_seq"), opened.alias("opened"))
    current = [F.when(F.col("opened").isNull() | (F.col(f"{a}.at") >= F.col("opened")), F.col(f"{a}.value")).alias(a) for a in attributes]
    return state.select(*keys, *current, "last_seq")



def channel_status_rows(requests: DataFrame) -> DataFrame:
    """(id, channel, status) for each selected channel; a missing status shows as Pending."""
    long = channel_long(requests, ("status",))
    return long.filter(selected(F.col("status"))).select(
        "id", "channel", F.coalesce(F.col("status"), F.lit(PENDING)).alias("status")
    )


def _since_snapshot(store) -> tuple[DataFrame, list[str]]:
    """The newest snapshot's rows with all appends that it does not cover, and the names of the appends of its open days.

    Appends are told apart by folder, not by time: one that began before the
    snapshot and ended after it still counts, if it took less than a day.
    """
    snaps = [int(path.split("/")[-2].removeprefix("snap-")) for path in store.committed(store.snapshot_path, "snap-*/status")]
    if not snaps:
        names = store.committed_appends()
        return store.channel_runs(names), names
    folder = f"{store.snapshot_path}/snap-{max(snaps)}"
    names = store.committed_appends(day_folder(max(snaps), 1))
    covered = {r["name"] for r in store.spark.read.schema("name string").parquet(f"{folder}/covered").collect()}
    base = store.spark.read.schema(CHANNEL_RUNS).parquet(f"{folder}/status")
    return base.unionByName(store.channel_runs([n for n in names if n not in covered])), names


def snapshot_channel_status(store) -> str:
    """Write the current channel status of ``store`` as a snapshot and return its folder.

    It builds on the snapshot before and reads only newer appends. It names the
    appends of its own day and the day before that it covers; those of earlier
    days are covered as a whole. Appends stay in place.
    """
    updates, names = _since_snapshot(store)
    if not names and not store.committed(store.snapshot_path, "snap-*/status"):
        return ""
    seq = next_seq()
    folder = f"{store.snapshot_path}/snap-{seq}"
    open_days = [(name,) for name in names if name >= day_folder(seq, 1)]
    store.spark.createDataFrame(open_days, "name string").write.parquet(f"{folder}/covered")
    current_status(updates, openings=RUN_OPENINGS).withColumnRenamed("last_seq", "seq").write.parquet(f"{folder}/status")
    return folder


def current_channel_status(store) -> DataFrame:
    """Current channel status from the newest complete snapshot and the appends that it does not cover."""
    return current_status(_since_snapshot(store)[0], openings=RUN_OPENINGS)


def overall_from_runs(current: DataFrame) -> DataFrame:
    """(request_id, status) from current channel statuses in long form (see :func:`current_status`).

    Same rule as :func:`overall_status`: any failed channel fails the
    request, an unfinished selected channel keeps it in progress, no data is
    not a failure. One grouped aggregation per request.
    """
    chosen = current.filter(selected(F.col("status")))
    return chosen.groupBy("request_id").agg(
        F.when(F.bool_or(F.coalesce(F.col("status") == F.lit(FAILED_STATUS), F.lit(False))), F.lit("failed"))
        .when(
            F.bool_or(F.col("status").isNull() | ~F.coalesce(F.col("status").isin(COMPLETED_STATUS, NO_DATA_STATUS), F.lit(False))),
            F.lit("inprogress"),
        )
        .otherwise(F.lit("completed"))
        .alias("status")
    )


def artifact_status(requests: DataFrame) -> DataFrame:
    """(id, artifact, status) for the merged e-mail and hash lists of merged requests."""
    merged = requests.filter(F.col("request_type") == F.lit(MERGED_REQUEST_TYPE))
    long = merged.select(
        "id",
        "overall_status",
        F.inline(
            F.array(
                F.struct(F.lit("email").alias("artifact"), F.col("merged_email_ftp").alias("path"), F.col("merged_email_filecount").alias("n")),
                F.struct(F.lit("md5hash").alias("artifact"), F.col("merged_md5hash_ftp").alias("path"), F.col("merged_md5hash_filecount").alias("n")),
            )
        ),
    )
    status = (
        F.when(F.col("path").isNotNull() | F.col("n").isNotNull(), F.lit("completed"))
        .when(F.col("overall_status").isin("failed", "inprogress"), F.col("overall_status"))
        .otherwise(F.lit("pending"))
    )
    return long.select("id", "artifact", status.alias("status"))


def overall_status(requests: DataFrame) -> DataFrame:
    """(id, status) recomputed from channel statuses: any failed channel fails the request.

    No data is not a failure; a request with no selected channel is completed.
    """
    statuses = F.array(*[F.col(f"{c.lower()}_status") for c in CHANNELS])
    chosen = F.filter(statuses, lambda s: s.isNull() | (s != F.lit(NOT_SELECTED)))
    failed = F.exists(chosen, lambda s: F.coalesce(s == F.lit(FAILED_STATUS), F.lit(False)))
    open_ = F.exists(chosen, lambda s: s.isNull() | ~F.coalesce(s.isin(COMPLETED_STATUS, NO_DATA_STATUS), F.lit(False)))
    status = F.when(failed, F.lit("failed")).when(open_, F.lit("inprogress")).otherwise(F.lit("completed"))
    return requests.select("id", status.alias("status"))


def request_view(requests: DataFrame) -> DataFrame:
    """Display form: missing status, delivery folder and count text as '', times as text."""
    cols = [
        "id",
        timestamp_text(F.col("created_at")).alias("created_text"),
        timestamp_text(F.col("started_at")).alias("started_text"),
        timestamp_text(F.col("finished_at")).alias("finished_text"),
    ]
    for c in CHANNELS:
        for f in ("status", "ftp", "filecount"):
            name = f"{c.lower()}_{f}"
            cols.append(F.coalesce(F.col(name), F.lit("")).alias(name))
    return requests.select(*cols)


def formatted_sizes(requests: DataFrame) -> DataFrame:
    """(id, channel, size_text) for each selected channel's recorded size number."""
    long = channel_long(requests, ("status", "filesize"))
    return long.filter(selected(F.col("status"))).select("id", "channel", format_size(F.col("filesize")).alias("size_text"))


def files_by_channel(requests: DataFrame) -> DataFrame:
    """(id, channel, filename, filepath, filecount, filesize, status) for channels with a recorded file."""
    long = channel_long(requests, ("status", "filename", "filepath", "filecount", "filesize"))
    return long.filter(F.col("filename").isNotNull())


def file_channels(requests: DataFrame) -> DataFrame:
    """(id, channel, file_channel): the channel a recorded file name points to."""
    return files_by_channel(requests).select("id", "channel", channel_from_file(F.col("filename")).alias("file_channel"))


def enrich_manifest(requests: DataFrame) -> DataFrame:
    """(id, channel, filename, row_count): reported count unless missing or zero, else the size column."""
    files = files_by_channel(requests)
    reported = count_text(F.col("filecount"))
    row_count = F.when(reported.isNull() | (reported == 0), F.col("filesize")).otherwise(reported)
    return files.select("id", "channel", "filename", row_count.cast("long").alias("row_count"))


def request_totals(requests: DataFrame) -> DataFrame:
    """(id, total, channels_done): summed sizes over finished channels (overlap counts per channel)."""
    done = [F.col(f"{c.lower()}_status").isin(COMPLETED_STATUS, NO_DATA_STATUS) for c in CHANNELS]
    sizes = [F.when(F.coalesce(d, F.lit(False)), F.col(f"{c.lower()}_filesize")) for d, c in zip(done, CHANNELS)]
    any_size = F.lit(False)
    total = F.lit(0).cast("long")
    for s in sizes:
        any_size = any_size | s.isNotNull()
        total = total + F.coalesce(s, F.lit(0).cast("long"))
    n_done = sum((F.coalesce(d, F.lit(False)).cast("int") for d in done), F.lit(0))
    return requests.select(
        "id", F.when(any_size, total).alias("total"), n_done.cast("int").alias("channels_done")
    )


def requests_by_uuid(requests: DataFrame, keys: DataFrame, key_col: str = "request_uuid") -> DataFrame:
    """Requests whose identifier equals a key ignoring case (a semi join, so repeated keys never duplicate)."""
    wanted = keys.select(F.lower(F.col(key_col)).alias("_key"))
    return requests.join(wanted, F.lower(requests["request_uuid"]) == wanted["_key"], "left_semi")


def request_name_taken(probes: DataFrame, requests: DataFrame, probe_col: str = "probe") -> DataFrame:
    """(probe, taken) per distinct probe: is the trimmed name already used, ignoring case."""
    names = requests.select(case_key(F.col("request_name")).alias("_name_key")).distinct()
    distinct_probes = probes.select(F.col(probe_col).alias("probe")).distinct()
    marked = names.withColumn("_hit", F.lit(True))
    joined = distinct_probes.join(marked, case_key(distinct_probes["probe"]) == marked["_name_key"], "left")
    return joined.select("probe", F.coalesce(F.col("_hit"), F.lit(False)).alias("taken"))


# -- dashboard ----------------------------------------------------------------


def _status_counts() -> list[Column]:
    return [F.count_if(F.col("overall_status") == F.lit(s)).cast("long").alias(s) for s in OVERALL]


def dashboard_totals(scoped: DataFrame) -> DataFrame:
    """One row: total, completed, failed, inprogress (zeros on an empty ledger)."""
    return scoped.agg(F.count(F.lit(1)).cast("long").alias("total"), *_status_counts())


def requests_by_type(scoped: DataFrame) -> DataFrame:
    return scoped.groupBy("request_type").agg(
        F.count_if(F.col("overall_status") == F.lit("completed")).cast("long").alias("completed"),
        F.count_if(F.col("overall_status") == F.lit("failed")).cast("long").alias("failed"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def requests_by_criteria(scoped: DataFrame) -> DataFrame:
    return scoped.groupBy("criteria_type").agg(F.count(F.lit(1)).cast("long").alias("requests"))


def requests_by_channel(scoped: DataFrame) -> DataFrame:
    """Requests per raw channel string, compared exactly."""
    return scoped.groupBy("channel").agg(F.count(F.lit(1)).cast("long").alias("requests"))


def status_percentages(scoped: DataFrame) -> DataFrame:
    totals = dashboard_totals(scoped)
    return totals.select(
        percent(F.col("completed"), F.col("total")).alias("completed_pct"),
        percent(F.col("failed"), F.col("total")).alias("failed_pct"),
    )


def dashboard_report(scoped: DataFrame) -> DataFrame:
    """(section, label, requests, completed, failed, inprogress) for all, type, criteria and channel.

    The three breakdowns come from one grouping-sets aggregation (one scan,
    one shuffle); the 'all' row is a global aggregate so it exists even on an
    empty ledger.
    """
    counts = [F.count(F.lit(1)).cast("long").alias("requests"), *_status_counts()]
    overall = scoped.agg(*counts).select(F.lit("all").alias("section"), F.lit("all").alias("label"), "requests", *OVERALL)
    grouped = scoped.groupingSets(
        [["request_type"], ["criteria_type"], ["channel"]], "request_type", "criteria_type", "channel"
    ).agg(*counts, F.grouping_id().alias("_gid"))
    # grouping_id bits, high to low: request_type, criteria_type, channel (1 = rolled up).
    section = F.when(F.col("_gid") == 3, F.lit("type")).when(F.col("_gid") == 5, F.lit("criteria")).otherwise(F.lit("channel"))
    label = F.when(F.col("_gid") == 3, F.col("request_type")).when(F.col("_gid") == 5, F.col("criteria_type")).otherwise(F.col("channel"))
    breakdown = grouped.select(section.alias("section"), label.alias("label"), "requests", *OVERALL)
    return overall.unionByName(breakdown)


def chart_series(by_type: DataFrame, by_criteria: DataFrame, by_channel: DataFrame) -> DataFrame:
    """(chart, labels, values): labels ascending by code point, values aligned; empty charts show 'No data'."""
    points = (
        by_type.select(F.lit("type").alias("chart"), F.col("request_type").alias("label"), F.col("total").alias("value"))
        .unionByName(by_criteria.select(F.lit("criteria").alias("chart"), F.col("criteria_type").alias("label"), F.col("requests").alias("value")))
        .unionByName(by_channel.select(F.lit("channel").alias("chart"), F.col("channel").alias("label"), F.col("requests").alias("value")))
    )
    series = points.groupBy("chart").agg(F.sort_array(F.collect_list(F.struct("label", "value"))).alias("_pts"))
    charts = points.sparkSession.createDataFrame([("type",), ("criteria",), ("channel",)], "chart string")
    joined = charts.join(series, "chart", "left")
    empty = F.col("_pts").isNull() | (F.size(F.col("_pts")) == 0)
    return joined.select(
        "chart",
        F.when(empty, F.array(F.lit("No data"))).otherwise(F.transform(F.col("_pts"), lambda p: p["label"])).alias("labels"),
        F.when(empty, F.array(F.lit(0).cast("long"))).otherwise(F.transform(F.col("_pts"), lambda p: p["value"].cast("long"))).alias("values"),
    )


def recent_requests(scoped: DataFrame, k: int) -> DataFrame:
    """The ``k`` newest requests by id with their list position (1 = newest).

    ``limit`` after ``orderBy`` plans as a top-k (TakeOrderedAndProject), and
    the position window then runs over at most ``k`` rows.
    """
    top = scoped.orderBy(F.desc("id")).limit(k)
    return top.select(
        "id",
        F.row_number().over(Window.orderBy(F.desc("id"))).cast("int").alias("position"),
        "request_name",
        "username",
        "overall_status",
    )
