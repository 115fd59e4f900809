"""Planning reports: where audiences overlap, and how long request runs take."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendlist.functions.text import trim_email
from sendlist.jobs.audiences import AS_OF, BIRTH_DATE_SQL, CLEAN_ZIPS_SQL, PROFILE_JOIN, transaction_extract_sql, uploaded_zip_list
from sendlist.operators.criteria import Criterion
from sendlist.operators.lists import mailing_lists
from sendlist.plans.channels import channel_complete
from sendlist.plans.inventory import criterion_inventory
from sendlist.schemas import CHANNELS
from sendlist.sources.tables import Tables

# Accuracy of the percentile sketches (relative rank error about 1 / accuracy).
PERCENTILE_ACCURACY = 10_000


def channel_mix(extracts: dict[str, DataFrame]) -> DataFrame:
    """(channels, emails): distinct trimmed e-mails per combination of channels they appear in.

    Each e-mail collects the set of its channels (at most one entry per
    channel, combined map-side), so no e-mail's rows are gathered in one task;
    the combination is named by its channels in the fixed channel order,
    joined with '+'.
    """
    order = {name: i for i, name in enumerate(CHANNELS)}
    tagged = reduce(
        DataFrame.unionByName,
        [
            df.filter(F.col("email").isNotNull()).select(
                trim_email(F.col("email")).alias("email"),
                F.struct(F.lit(order[name]).alias("pos"), F.lit(name).alias("name")).alias("channel"),
            )
            for name, df in extracts.items()
        ],
    )
    per_email = tagged.groupBy("email").agg(F.sort_array(F.collect_set("channel")).alias("set"))
    label = F.array_join(F.transform(F.col("set"), lambda c: c["name"]), "+")
    return per_email.groupBy(label.alias("channels")).agg(F.count(F.lit(1)).cast("long").alias("emails"))


def audience_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For a merged ZIP include request over all five channels: e-mails per combination of channels."""
    tables = Tables(spark, data_dir)
    criterion = Criterion.zip_in(uploaded_zip_list(tables))
    return channel_mix({name: channel_complete(tables, name, criterion) for name in CHANNELS})


_ZIP_IN = f"IN ({CLEAN_ZIPS_SQL})"
AUDIENCE_CHANNEL_MIX_SQL = (
    "WITH t AS ("
    f"SELECT p.email, 1 AS pos, 'GREEN' AS ch {PROFILE_JOIN.format(profile='profile_green')} WHERE d.zip {_ZIP_IN} "
    f"UNION ALL SELECT p.email, 2, 'BLUE' {PROFILE_JOIN.format(profile='profile_blue')} WHERE d.zip {_ZIP_IN} "
    f"UNION ALL SELECT email, 3, 'ARCAMAX' FROM subscribers WHERE zip {_ZIP_IN} "
    f"UNION ALL SELECT email, 4, 'ORANGE' FROM ({transaction_extract_sql(f'zip {_ZIP_IN}', 'l.zip')}) "
    f"UNION ALL SELECT email, 5, 'APPTNESS' FROM app_users WHERE zip {_ZIP_IN}), "
    "e AS (SELECT trim(email) AS email, string_agg(ch, '+' ORDER BY pos) AS channels "
    "FROM (SELECT DISTINCT trim(email) AS email, pos, ch FROM t WHERE email IS NOT NULL) GROUP BY 1) "
    "SELECT channels, count(*) AS emails FROM e GROUP BY channels"
)


def request_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_type, overall_status, requests, median_seconds, p90_seconds) over requests that ran.

    Durations are finished minus started time; quantiles come from bounded
    percentile sketches, so a large group never has to be held whole.
    """
    requests = Tables(spark, data_dir).requests
    ran = requests.filter(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / 1e6
    quantiles = F.percentile_approx(seconds, [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        ran.groupBy("request_type", "overall_status")
        .agg(F.count(F.lit(1)).cast("long").alias("requests"), quantiles.alias("_q"))
        .select(
            "request_type",
            "overall_status",
            "requests",
            F.col("_q")[0].cast("double").alias("median_seconds"),
            F.col("_q")[1].cast("double").alias("p90_seconds"),
        )
    )


def request_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, run_no, channel, step, status, entered_at, seconds): the statuses each run went through.

    Neighbouring updates of equal status are one stay, so a retried write adds
    nothing. ``seconds`` lasts until the next status and is NULL for the last.
    Both windows share one shuffle; a window holds one channel of one run.
    """
    updates = Tables(spark, data_dir).channel_updates.filter(F.col("status").isNotNull())
    order = Window.partitionBy("request_id", "run_no", "channel").orderBy("updated_at", "update_id")
    stays = updates.withColumn("_before", F.lag("status").over(order)).filter(~F.col("_before").eqNullSafe(F.col("status")))
    left_at = F.lead("updated_at").over(order)
    return stays.select(
        "request_id",
        "run_no",
        "channel",
        F.row_number().over(order).cast("int").alias("step"),
        "status",
        F.col("updated_at").alias("entered_at"),
        (F.timestamp_diff("MICROSECOND", F.col("updated_at"), left_at) / 1e6).alias("seconds"),
    )


_RUN_ORDER = "(PARTITION BY request_id, run_no, channel ORDER BY updated_at, update_id)"
REQUEST_RUN_HISTORY_SQL = (
    f"SELECT request_id, run_no, channel, CAST(row_number() OVER {_RUN_ORDER} AS INTEGER) AS step, status, "
    f"updated_at AS entered_at, (epoch_us(lead(updated_at) OVER {_RUN_ORDER}) - epoch_us(updated_at)) / 1e6 AS seconds "
    f"FROM (SELECT *, lag(status) OVER {_RUN_ORDER} AS before FROM channel_updates WHERE status IS NOT NULL) "
    "WHERE before IS DISTINCT FROM status"
)


def account_spread(pairs: DataFrame) -> DataFrame:
    """(accounts, emails): how many e-mails sit under exactly that many cleaned sending accounts.

    ``pairs`` holds (email, account_name); names are trimmed and empty or
    NULL names and NULL e-mails drop out. Counting distinct accounts per
    e-mail runs as two grouped aggregations (per pair, then per e-mail), both
    combined map-side.
    """
    per_email = mailing_lists(pairs).groupBy("email").agg(F.count(F.lit(1)).alias("accounts"))
    return per_email.groupBy(F.col("accounts").cast("int").alias("accounts")).agg(
        F.count(F.lit(1)).cast("long").alias("emails")
    )


def transaction_account_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the transaction audience aged 50 and over: e-mails per number of sending accounts they sit under."""
    tables = Tables(spark, data_dir)
    return account_spread(channel_complete(tables, "ORANGE", Criterion.age_at_least(50)))


TRANSACTION_ACCOUNT_SPREAD_SQL = (
    "SELECT CAST(accounts AS INTEGER) AS accounts, count(*) AS emails FROM ("
    "SELECT email, count(DISTINCT trim(account_name)) AS accounts FROM ("
    + transaction_extract_sql("dob <= DATE '1976-06-01'", "strftime(l.dob, '%Y-%m-%d')")
    + ") WHERE email IS NOT NULL AND trim(account_name) <> '' GROUP BY email) GROUP BY accounts"
)


def audience_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows and list entries a request for each single age, state or ZIP code would deliver per channel.

    Lets operators size a request without running it; all values are counted in one pass.
    """
    return criterion_inventory(Tables(spark, data_dir), AS_OF)


_TRAITS_SQL = (
    "SELECT *, 'age' AS t, 'greater' AS c, CAST(n AS VARCHAR) AS v FROM x, ages WHERE age >= n OR born <= cutoff "
    "UNION ALL SELECT *, 'age', 'less', CAST(n AS VARCHAR) FROM x, ages WHERE age < n OR born >= cutoff "
    "UNION ALL SELECT *, NULL, NULL, 'state', 'include', state FROM x WHERE state <> '' AND state NOT LIKE '%,%' AND upper(trim(state)) = state "
    "UNION ALL SELECT *, NULL, NULL, 'zips', 'include', zip FROM x WHERE trim(zip) <> '' AND length(zip) <= 10"
)
AUDIENCE_INVENTORY_SQL = (
    "WITH ages AS (SELECT n, DATE '2026-06-01' - CAST(floor(n * 365.25) AS INTEGER) AS cutoff FROM range(18, 100) r(n)), people AS ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS channel, p.email, d.age, CAST(NULL AS DATE) AS born, d.state, d.zip {PROFILE_JOIN.format(profile=table)}"
        for name, table in (("GREEN", "profile_green"), ("BLUE", "profile_blue"))
    )
    + f" UNION ALL SELECT 'ARCAMAX', email, NULL, {BIRTH_DATE_SQL}, state, zip FROM subscribers), "
    f"chosen AS ({_TRAITS_SQL.replace('FROM x', 'FROM people')}), "
    "feed AS (SELECT email_address, created_at, CAST(NULL AS INTEGER) AS age, dob AS born, state, zip FROM transactions "
    "WHERE email_address IS NOT NULL AND created_at IS NOT NULL), "
    "latest AS (SELECT email_address, t, c, v, max(created_at) AS at FROM "
    f"({_TRAITS_SQL.replace('FROM x', 'FROM feed')}) GROUP BY ALL), "
    "orange AS (SELECT t, c, v, l.email_address AS email, f.account_name FROM latest l "
    "JOIN transactions x ON x.email_address = l.email_address AND x.created_at = l.at JOIN feed_accounts f ON x.feed_id = f.feedid "
    "JOIN email_profiles p ON l.email_address = p.email_address JOIN responders r ON l.email_address = r.email) "
    "SELECT t AS criteria_type, c AS comp_type, v AS criteria_value, channel, count(*) AS complete_rows, "
    "count(DISTINCT {'email': email}) AS final_rows FROM chosen GROUP BY ALL "
    "UNION ALL SELECT t, c, v, 'ORANGE', count(*), count(DISTINCT {'email': email, 'account': account_name}) FROM orange GROUP BY ALL"
)
