"""Column expressions on hand-made values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sendlist.functions.channels import channel_from_file, resolve_channels
from sendlist.functions.dates import cutoff_date, dob_cutoff, parse_birthday
from sendlist.functions.display import count_text, format_size, percent, timestamp_text
from sendlist.functions.text import comma_items, email_md5, safe_name

AS_OF = dt.date(2026, 6, 1)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_cutoffs_use_365_25_day_years():
    assert cutoff_date(18, AS_OF) == dt.date(2008, 6, 1)
    assert cutoff_date(50, AS_OF) == dt.date(1976, 6, 1)
    assert cutoff_date(55, AS_OF) == dt.date(1971, 6, 2)


def test_cutoff_column_matches_python_value(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1, 18, 30, 50, 55, 99, 120, 999)], "n int")
    got = {r.n: r.c for r in df.select("n", dob_cutoff(F.col("n"), F.lit(AS_OF)).alias("c")).collect()}
    assert got == {n: cutoff_date(n, AS_OF) for n in got}


def test_birthday_shapes(spark):
    cases = {
        "1976-06-01": dt.date(1976, 6, 1),
        "06/01/1976": dt.date(1976, 6, 1),
        "unknown": None,
        "": None,
        "N/A": None,
        "0000-00-00": None,
        "1987-02-30": None,
        "19870412": None,
        "12/31/99": None,
        "1975-6-3": None,
        "  1990-01-01": None,
        "1990-01-01 ": None,
        "2/28/1987": None,
        None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "b string").select("b", parse_birthday(F.col("b")).alias("d")).collect()
    assert {r.b: r.d for r in rows} == cases


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (0, 0), (5, 0), (1, 3)], "p long, t long")
    got = [r.x for r in df.select(percent(F.col("p"), F.col("t")).alias("x")).collect()]
    assert got == [12, 38, 0, 0, 33]


def test_format_size(spark):
    values = [None, 0, 512, 1023, 1024, 1536, 2097152, 1073741824, 5 * 1024**4, 1280, 1792, 21760, 1310720, 1835008]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r.s for r in df.select(format_size(F.col("v")).alias("s")).collect()]
    assert got == [
        "0 B", "0 B", "512 B", "1023 B", "1.0 KB", "1.5 KB", "2.0 MB", "1.0 GB", "5120.0 GB",
        # exact halves round to even
        "1.2 KB", "1.8 KB", "21.2 KB", "1.2 MB", "1.8 MB",
    ]


def test_safe_name_keeps_unicode_letters_and_digits(spark):
    assert one(spark, safe_name, "Acme Co. 2026/Q1", "string") == "Acme_Co__2026_Q1"
    assert one(spark, safe_name, "Café-Ω_١٢", "string") == "Café-Ω_١٢"
    assert one(spark, safe_name, "a'b\"c|d", "string") == "a_b_c_d"


def test_comma_items(spark):
    assert one(spark, comma_items, " ca, tx ,,CA", "string") == ["CA", "TX", "CA"]
    assert one(spark, comma_items, ",", "string") == []
    assert one(spark, comma_items, None, "string") == []


def test_resolve_channels(spark):
    rows = [
        ("ALL", "Suppression", ["GREEN", "BLUE", "ARCAMAX", "ORANGE"]),
        ("ALL", "Doordash", ["GREEN", "BLUE", "ARCAMAX", "ORANGE", "APPTNESS"]),
        ("ALL,GREEN", "Mailing", ["GREEN", "BLUE", "ARCAMAX", "ORANGE"]),
        ("green, blue", "Mailing", ["GREEN", "BLUE"]),
        (" ORANGE", "Mailing", ["ORANGE"]),
        ("GREEN,GREEN", "Mailing", ["GREEN"]),
        ("BLUE,,ARCAMAX", "Mailing", ["BLUE", "ARCAMAX"]),
        ("APPTNESS", "Mailing", []),
        ("APPTNESS,BLUE", "Doordash", ["APPTNESS", "BLUE"]),
        ("PURPLE", "Mailing", []),
        ("", "Mailing", []),
        ("ORANGE,BLUE,GREEN", "Mailing", ["ORANGE", "BLUE", "GREEN"]),
    ]
    df = spark.createDataFrame(rows, "c string, t string, want array<string>")
    for r in df.select("want", resolve_channels(F.col("c"), F.col("t")).alias("got")).collect():
        assert r.got == r.want


def test_channel_from_file(spark):
    assert one(spark, channel_from_file, "Bluefin_Mailing_ARCAMAX_20260601.csv", "string") == "BLUE"
    assert one(spark, channel_from_file, "x_orange_y.csv", "string") == "ORANGE"
    assert one(spark, channel_from_file, "merged.csv", "string") is None


def test_count_text(spark):
    assert one(spark, count_text, "1,234", "string") == 1234
    assert one(spark, count_text, "0", "string") == 0
    assert one(spark, count_text, "", "string") is None
    assert one(spark, count_text, "12a", "string") is None
    assert one(spark, count_text, None, "string") is None


def test_email_md5_normalises_case_and_spaces(spark):
    import hashlib

    assert one(spark, email_md5, "  A@Example.COM ", "string") == hashlib.md5(b"a@example.com").hexdigest()
    assert one(spark, email_md5, "", "string") == hashlib.md5(b"").hexdigest()


def test_timestamp_text(spark):
    ts = dt.datetime(2026, 1, 2, 3, 4, 5, 678000)
    assert one(spark, timestamp_text, ts, "timestamp_ntz") == "2026-01-02 03:04:05"
    assert one(spark, timestamp_text, None, "timestamp_ntz") == ""
