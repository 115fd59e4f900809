"""Named reports over the request ledger: specifications, statuses and the dashboard.

The dashboard reports run for the privileged operator ``admin`` (every
request is visible); the list views use the parameters their callers pass in
production. The ``*_SQL`` constants state each result in plain SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.jobs.locations import ledger_store
from sendlist.plans import ledger as P
from sendlist.schemas import CHANNELS
from sendlist.sources.ledger import next_seq
from sendlist.sources.tables import Tables

AS_OF = dt.date(2026, 6, 1)
DASHBOARD_USER = "admin"
DASHBOARD_ROWS = 200

OWNED_SQL = "SELECT r.*, u.username FROM requests r JOIN users u ON r.created_by = u.id"


def _scoped(spark: SparkSession, data_dir: str, user: str | None = DASHBOARD_USER) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.scope_requests(P.requests_with_owner(t.requests, t.users), user)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).requests


def _channel_union_sql(fields: str, where: str = "TRUE") -> str:
    parts = []
    for c in CHANNELS:
        cols = ", ".join(f"{c.lower()}_{f} AS {f}" for f in fields.split(","))
        parts.append(f"SELECT id, '{c}' AS channel, {cols} FROM requests")
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE {where}"


# -- ownership, scope and search ---------------------------------------------


def requests_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with its owner's name; requests without an owner are left out."""
    t = Tables(spark, data_dir)
    return P.requests_with_owner(t.requests, t.users).select("id", "created_by", "username")


REQUESTS_WITH_OWNER_SQL = f"SELECT id, created_by, username FROM ({OWNED_SQL})"

VISIBLE_USER = "kalo.ven"


def visible_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the operator kalo.ven may see."""
    return _scoped(spark, data_dir, VISIBLE_USER).select("id", "request_name", "username")


VISIBLE_REQUESTS_SQL = (
    f"SELECT id, request_name, username FROM ({OWNED_SQL}) "
    f"WHERE lower('{VISIBLE_USER}') IN ('admin', 'ops_lead') OR lower(username) = lower('{VISIBLE_USER}')"
)

SEARCH_TEXT, SEARCH_STATUS = "NORTHWIND", "fail"


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests matching the free text NORTHWIND and the status word 'fail'."""
    return P.search_requests(_requests(spark, data_dir), SEARCH_TEXT, SEARCH_STATUS).select("id")


_STATUS_COLS = ["overall_status", *[f"{c.lower()}_status" for c in CHANNELS]]
SEARCH_REQUESTS_SQL = (
    "SELECT id FROM requests WHERE contains(lower(concat_ws(' ', coalesce(request_name, ''), coalesce(client_name, ''), "
    "coalesce(request_type, ''), coalesce(criteria_type, ''), coalesce(overall_status, ''))), lower('NORTHWIND')) AND ("
    + " OR ".join(f"coalesce(contains(lower({c}), 'fail'), false)" for c in _STATUS_COLS)
    + ")"
)


# -- specifications -----------------------------------------------------------


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first submission rule each request breaks (NULL when valid)."""
    return P.validate_requests(_requests(spark, data_dir))


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical specification of every request."""
    return P.normalize_requests(_requests(spark, data_dir))


def request_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised state codes of each state request."""
    return P.request_states(_requests(spark, data_dir))


REQUEST_STATES_SQL = (
    "SELECT id, coalesce(list_filter(list_transform(string_split(coalesce(criteria_value, ''), ','), "
    "lambda x: upper(trim(x))), lambda x: x <> ''), []) AS states FROM requests WHERE criteria_type = 'state'"
)


def request_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channels each request's flow runs."""
    return P.request_channels(_requests(spark, data_dir))


def request_output_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery file names and folders per request and channel, for a run on 2026-06-01."""
    return P.output_names(_requests(spark, data_dir), AS_OF)


def dob_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth-date cutoff of each age request on 2026-06-01."""
    return P.dob_cutoffs(_requests(spark, data_dir), AS_OF)


DOB_CUTOFFS_SQL = (
    "SELECT id, CAST(trim(criteria_value) AS INTEGER) AS n, "
    "CAST(DATE '2026-06-01' - CAST(floor(365.25 * CAST(trim(criteria_value) AS INTEGER)) AS INTEGER) AS DATE) AS cutoff "
    "FROM requests WHERE criteria_type = 'age' AND regexp_full_match(trim(criteria_value), '[0-9]{1,3}')"
)


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, normalise and register every request; returns the registered channel rows.

    Validation runs once and is staged; from it the intake writes the
    quarantined requests with their first error, the normalised
    specifications of the valid ones and their initial channel rows, then
    appends those rows and an 'inprogress' record per request to the ledger.
    """
    requests = _requests(spark, data_dir)
    store = ledger_store(spark)
    folder = f"{store.root}/intake/run-{next_seq()}"
    requests.select(*P.SPECIFICATION).join(P.validate_requests(requests), "id").write.parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    valid = checked.filter(F.col("error").isNull())
    checked.filter(F.col("error").isNotNull()).select("id", "request_name", "error").write.parquet(f"{folder}/quarantine")
    P.normalize_requests(valid).write.parquet(f"{folder}/specs")
    P.initial_channel_rows(valid).write.parquet(f"{folder}/registered")
    registered = spark.read.parquet(f"{folder}/registered")
    store.append_channels(registered.select(F.col("id").alias("request_id"), "channel", F.coalesce("initial_status", F.lit(P.QUEUED)).alias("status")))
    store.append_requests(valid.select(F.col("id").alias("request_id"), F.lit("inprogress").alias("overall_status")))
    return registered


# -- statuses -----------------------------------------------------------------


def channel_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status row per selected channel of each request."""
    return P.channel_status_rows(_requests(spark, data_dir))


CHANNEL_STATUS_ROWS_SQL = (
    f"SELECT id, channel, coalesce(status, 'Pending') AS status FROM ({_channel_union_sql('status')}) "
    "WHERE status IS NULL OR status <> 'NOT_SELECTED'"
)


def artifact_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of the merged e-mail and hash lists of each merged request."""
    return P.artifact_status(_requests(spark, data_dir))


ARTIFACT_STATUS_SQL = (
    "SELECT id, artifact, CASE WHEN path IS NOT NULL OR n IS NOT NULL THEN 'completed' "
    "WHEN overall_status IN ('failed', 'inprogress') THEN overall_status ELSE 'pending' END AS status FROM ("
    "SELECT id, overall_status, 'email' AS artifact, merged_email_ftp AS path, merged_email_filecount AS n "
    "FROM requests WHERE request_type = 'Doordash' UNION ALL "
    "SELECT id, overall_status, 'md5hash', merged_md5hash_ftp, merged_md5hash_filecount "
    "FROM requests WHERE request_type = 'Doordash')"
)


def overall_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall status recomputed from channel statuses."""
    return P.overall_status(_requests(spark, data_dir))


OVERALL_REQUEST_STATUS_SQL = (
    "SELECT r.id, CASE WHEN bool_or(coalesce(status = 'Failed', false)) THEN 'failed' "
    "WHEN bool_or(c.id IS NOT NULL AND (status IS NULL OR status NOT IN ('Completed', 'No Data Retrieved'))) "
    "THEN 'inprogress' "
    "ELSE 'completed' END AS status FROM requests r LEFT JOIN "
    f"({_channel_union_sql('status')}) c ON c.id = r.id AND (c.status IS NULL OR c.status <> 'NOT_SELECTED') "
    "GROUP BY r.id"
)


def request_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display form of every request."""
    return P.request_view(_requests(spark, data_dir))


REQUEST_VIEW_SQL = (
    "SELECT id, coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), '') AS created_text, "
    "coalesce(strftime(started_at, '%Y-%m-%d %H:%M:%S'), '') AS started_text, "
    "coalesce(strftime(finished_at, '%Y-%m-%d %H:%M:%S'), '') AS finished_text, "
    + ", ".join(
        f"coalesce({c.lower()}_{f}, '') AS {c.lower()}_{f}" for c in CHANNELS for f in ("status", "ftp", "filecount")
    )
    + " FROM requests"
)


def formatted_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size text of each selected channel's recorded size number."""
    return P.formatted_sizes(_requests(spark, data_dir))


FORMATTED_SIZES_SQL = (
    "SELECT id, channel, CASE WHEN filesize IS NULL OR filesize = 0 THEN '0 B' "
    "WHEN filesize < 1024 THEN CAST(filesize AS VARCHAR) || ' B' "
    "WHEN filesize < 1048576 THEN printf('%.1f KB', filesize / 1024.0) "
    "WHEN filesize < 1073741824 THEN printf('%.1f MB', filesize / 1048576.0) "
    "ELSE printf('%.1f GB', filesize / 1073741824.0) END AS size_text "
    f"FROM ({_channel_union_sql('status,filesize')}) WHERE status IS NULL OR status <> 'NOT_SELECTED'"
)


def channel_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel named by each recorded delivery file."""
    return P.file_channels(_requests(spark, data_dir))


CHANNEL_FROM_FILE_SQL = (
    "SELECT id, channel, CASE " + " ".join(f"WHEN contains(upper(filename), '{c}') THEN '{c}'" for c in CHANNELS)
    + f" END AS file_channel FROM ({_channel_union_sql('filename')}) WHERE filename IS NOT NULL"
)


def request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed row counts of each request's finished channels."""
    return P.request_totals(_requests(spark, data_dir))


REQUEST_TOTALS_SQL = (
    "SELECT r.id, sum(c.filesize) AS total, CAST(count(c.id) AS INTEGER) AS channels_done FROM requests r "
    f"LEFT JOIN ({_channel_union_sql('status,filesize')}) c "
    "ON c.id = r.id AND c.status IN ('Completed', 'No Data Retrieved') GROUP BY r.id"
)


def enrich_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every recorded delivery file."""
    return P.enrich_manifest(_requests(spark, data_dir))


ENRICH_MANIFEST_SQL = (
    "SELECT id, channel, filename, CASE WHEN rep IS NULL OR rep = 0 THEN filesize ELSE rep END AS row_count FROM ("
    "SELECT *, CASE WHEN regexp_full_match(replace(filecount, ',', ''), '[0-9]+') "
    "THEN TRY_CAST(replace(filecount, ',', '') AS BIGINT) END AS rep "
    f"FROM ({_channel_union_sql('filename,filecount,filesize')}) WHERE filename IS NOT NULL)"
)


# -- dashboard ----------------------------------------------------------------


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dashboard_totals(_scoped(spark, data_dir))


DASHBOARD_TOTALS_SQL = (
    "SELECT count(*) AS total, count_if(overall_status = 'completed') AS completed, "
    "count_if(overall_status = 'failed') AS failed, count_if(overall_status = 'inprogress') AS inprogress "
    f"FROM ({OWNED_SQL})"
)


def requests_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.requests_by_type(_scoped(spark, data_dir))


REQUESTS_BY_TYPE_SQL = (
    "SELECT request_type, count_if(overall_status = 'completed') AS completed, "
    f"count_if(overall_status = 'failed') AS failed, count(*) AS total FROM ({OWNED_SQL}) GROUP BY request_type"
)


def requests_by_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.requests_by_criteria(_scoped(spark, data_dir))


REQUESTS_BY_CRITERIA_SQL = f"SELECT criteria_type, count(*) AS requests FROM ({OWNED_SQL}) GROUP BY criteria_type"


def requests_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.requests_by_channel(_scoped(spark, data_dir))


REQUESTS_BY_CHANNEL_SQL = f"SELECT channel, count(*) AS requests FROM ({OWNED_SQL}) GROUP BY channel"


def status_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.status_percentages(_scoped(spark, data_dir))


STATUS_PERCENTAGES_SQL = (
    "SELECT CAST(coalesce(round_even(100.0 * count_if(overall_status = 'completed') / nullif(count(*), 0), 0), 0) AS INTEGER) "
    "AS completed_pct, CAST(coalesce(round_even(100.0 * count_if(overall_status = 'failed') / nullif(count(*), 0), 0), 0) "
    f"AS INTEGER) AS failed_pct FROM ({OWNED_SQL})"
)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    scoped = _scoped(spark, data_dir)
    return P.chart_series(P.requests_by_type(scoped), P.requests_by_criteria(scoped), P.requests_by_channel(scoped))


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and breakdowns by type, criteria and raw channel string."""
    return P.dashboard_report(_scoped(spark, data_dir))


_COUNTS_SQL = (
    "count(*) AS requests, count_if(overall_status = 'completed') AS completed, "
    "count_if(overall_status = 'failed') AS failed, count_if(overall_status = 'inprogress') AS inprogress"
)
DASHBOARD_REPORT_SQL = (
    f"SELECT 'all' AS section, 'all' AS label, {_COUNTS_SQL} FROM ({OWNED_SQL}) UNION ALL "
    f"SELECT 'type', request_type, {_COUNTS_SQL} FROM ({OWNED_SQL}) GROUP BY request_type UNION ALL "
    f"SELECT 'criteria', criteria_type, {_COUNTS_SQL} FROM ({OWNED_SQL}) GROUP BY criteria_type UNION ALL "
    f"SELECT 'channel', channel, {_COUNTS_SQL} FROM ({OWNED_SQL}) GROUP BY channel"
)


def recent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 newest requests as the dashboard lists them."""
    return P.recent_requests(_scoped(spark, data_dir), DASHBOARD_ROWS)


RECENT_REQUESTS_SQL = (
    "SELECT id, CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS position, request_name, username, "
    f"overall_status FROM ({OWNED_SQL}) ORDER BY id DESC LIMIT {DASHBOARD_ROWS}"
)


def request_lookup(spark: SparkSession, data_dir: str, request_uuid: str) -> DataFrame:
    """The request with this identifier (compared ignoring case)."""
    requests = _requests(spark, data_dir)
    keys = spark.createDataFrame([(request_uuid,)], "request_uuid string")
    return P.requests_by_uuid(requests, keys).select("id", "request_name", "overall_status", "criteria_type", "channel")



# -- SQL statements of the specification reports ----------------------------------

_ITEMS_SQL = (
    "list_filter(list_transform(string_split(coalesce({col}, ''), ','), lambda x: upper(trim(x))), lambda x: x <> '')"
)
_CHANNEL_ITEMS_SQL = (
    "SELECT *, list_filter(raw_items, lambda x, i: list_position(raw_items, x) = i) AS items "
    f"FROM (SELECT *, {_ITEMS_SQL.format(col='channel')} AS raw_items, "
    f"{_ITEMS_SQL.format(col='criteria_value')} AS state_items, trim(request_type) = 'Doordash' AS merged FROM requests)"
)

REQUEST_CHANNELS_SQL = (
    "SELECT id, CASE WHEN list_contains(items, 'ALL') THEN CASE WHEN merged "
    "THEN ['GREEN', 'BLUE', 'ARCAMAX', 'ORANGE', 'APPTNESS'] ELSE ['GREEN', 'BLUE', 'ARCAMAX', 'ORANGE'] END "
    "ELSE list_filter(items, lambda x: x IN ('GREEN', 'BLUE', 'ARCAMAX', 'ORANGE') OR (x = 'APPTNESS' AND merged)) "
    f"END AS channels FROM ({_CHANNEL_ITEMS_SQL})"
)

NORMALIZE_REQUESTS_SQL = (
    "SELECT id, trim(request_name) AS request_name, CASE WHEN merged THEN 'Doordash' ELSE trim(client_name) END "
    "AS client_name, ct AS criteria_type, CASE WHEN merged THEN 'include' ELSE lower(trim(comp_type)) END AS comp_type, "
    "CASE WHEN merged THEN 'ALL' ELSE array_to_string(items, ',') END AS channel, "
    "CASE WHEN ct = 'age' THEN trim(criteria_value) WHEN ct = 'state' THEN array_to_string(state_items, ',') END "
    "AS criteria_value FROM (SELECT *, CASE WHEN merged THEN 'zips' ELSE lower(trim(criteria_type)) END AS ct "
    f"FROM ({_CHANNEL_ITEMS_SQL}))"
)

VALIDATE_REQUESTS_SQL = (
    "WITH f AS (SELECT lower(upper(trim(request_name))) AS k, min(id) AS first_id FROM requests GROUP BY 1), "
    "b AS (SELECT q.*, f.first_id, trim(q.request_name) AS nm, trim(q.request_type) AS rt, "
    "lower(trim(q.criteria_type)) AS ct0, CASE WHEN merged THEN 'zips' ELSE lower(trim(q.criteria_type)) END AS ct, "
    "CASE WHEN merged THEN 'include' ELSE lower(trim(q.comp_type)) END AS cp, "
    "CASE WHEN merged THEN ['ALL'] ELSE items END AS chs "
    f"FROM ({_CHANNEL_ITEMS_SQL}) q LEFT JOIN f ON lower(upper(trim(q.request_name))) = f.k) "
    "SELECT id, CASE WHEN nm IS NULL OR nm = '' THEN 'name_required' WHEN first_id < id THEN 'name_taken' "
    "WHEN rt IS NULL OR rt NOT IN ('Suppression', 'Mailing', 'Doordash') THEN 'bad_type' "
    "WHEN ct0 IS NULL OR ct0 NOT IN ('age', 'state', 'zips') THEN 'bad_criteria' "
    "WHEN NOT coalesce(CASE WHEN ct = 'age' THEN cp IN ('greater', 'less') ELSE cp IN ('include', 'exclude') END, false) "
    "THEN 'bad_comparison' WHEN len(chs) = 0 THEN 'no_channel' "
    "WHEN len(list_filter(chs, lambda x: x NOT IN ('ALL', 'GREEN', 'BLUE', 'ORANGE', 'ARCAMAX', 'APPTNESS'))) > 0 "
    "THEN 'bad_channel' WHEN CASE WHEN ct = 'age' THEN NOT coalesce(regexp_full_match(trim(criteria_value), '[0-9]+'), false) "
    "WHEN ct = 'state' THEN len(state_items) = 0 ELSE false END THEN 'bad_value' "
    "WHEN ct = 'zips' AND (zip_file_path IS NULL OR trim(zip_file_path) = '') THEN 'no_zip_file' END AS error FROM b"
)

_SAFE_SQL = "regexp_replace({col}, '[^\\p{{L}}\\p{{N}}_-]', '_', 'g')"
REQUEST_OUTPUT_NAMES_SQL = (
    "SELECT id, ch AS channel, "
    f"{_SAFE_SQL.format(col='client_name')} || '_' || request_type || '_' || ch || '_20260601.csv' AS file_name, "
    f"request_type || '/20260601/' || {_SAFE_SQL.format(col='request_name')} || '/' || ch || '_FINAL' AS final_path, "
    f"request_type || '/20260601/' || {_SAFE_SQL.format(col='request_name')} || '/' || ch || '_COMPLETE' AS complete_path "
    f"FROM (SELECT r.*, unnest(c.channels) AS ch FROM requests r JOIN ({REQUEST_CHANNELS_SQL}) c ON c.id = r.id)"
)

REQUEST_INTAKE_SQL = (
    f"SELECT v.id, k.ch AS channel, CASE WHEN list_contains(c.channels, k.ch) THEN NULL ELSE 'NOT_SELECTED' END "
    f"AS initial_status, 'inprogress' AS overall_status FROM ({VALIDATE_REQUESTS_SQL}) v "
    f"JOIN ({REQUEST_CHANNELS_SQL}) c ON c.id = v.id "
    "CROSS JOIN (VALUES ('GREEN'), ('BLUE'), ('ARCAMAX'), ('ORANGE'), ('APPTNESS')) k(ch) WHERE v.error IS NULL"
)


def _chart_sql(chart: str, label: str, value: str) -> str:
    return (
        f"SELECT '{chart}' AS chart, coalesce(list(label ORDER BY label), ['No data']) AS labels, "
        f"coalesce(list(value ORDER BY label), [0]) AS \"values\" FROM (SELECT {label} AS label, {value} AS value "
        f"FROM ({OWNED_SQL}) GROUP BY {label})"
    )


CHART_SERIES_SQL = " UNION ALL ".join(
    [
        _chart_sql("type", "request_type", "count(*)"),
        _chart_sql("criteria", "criteria_type", "count(*)"),
        _chart_sql("channel", "channel", "count(*)"),
    ]
)
