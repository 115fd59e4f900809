"""The incremental latest-matching table equals the batch answer for any arrival order and across restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

from pyspark.sql import functions as F

from sendlist.operators.latest import latest_matching
from sendlist.schemas import TRANSACTIONS
from sendlist.sources.tables import read_table
from sendlist.streaming.latest import LatestMatchingTable, transaction_stream

CUTOFF = dt.date(1976, 6, 1)


def predicate():
    return F.col("dob") <= F.lit(CUTOFF)


def batch_answer(df):
    return sorted(map(tuple, latest_matching(df, lambda d: d.filter(predicate())).collect()), key=repr)


def write_files(spark, rows, folder, start, n_files, schema=TRANSACTIONS):
    """Write rows in the given order as n_files parquet files named so they arrive in that order."""
    size = max(1, -(-len(rows) // n_files))
    os.makedirs(folder, exist_ok=True)
    for i in range(n_files):
        chunk = rows[i * size : (i + 1) * size]
        if chunk:
            staging = os.path.join(folder + "-staging", f"{start + i:04d}")
            spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(staging)
            (part,) = glob.glob(os.path.join(staging, "part-*.parquet"))
            os.replace(part, os.path.join(folder, f"part{start + i:04d}.parquet"))


def run_stream(spark, source, folder):
    table = LatestMatchingTable(spark, folder, predicate())
    for query in table.start(transaction_stream(spark, source, max_files_per_trigger=1)):
        query.awaitTermination()
    return table


def test_late_tie_arrives_after_non_matching_row(spark, scratch):
    t = dt.datetime(2026, 1, 1, 9)
    # Made-up rows: a non-matching row, then later in arrival a matching row at the same instant.
    rows = [
        (1, "tie@x.test", dt.date(2000, 1, 1), "TX", "1", t),
        (2, "tie@x.test", dt.date(1950, 1, 1), "CA", "1", t),
        (3, "tie@x.test", dt.date(1950, 1, 1), "CA", "1", t - dt.timedelta(days=1)),
    ]
    source = os.path.join(scratch, "src")
    write_files(spark, rows, source, 0, 3)
    table = run_stream(spark, source, os.path.join(scratch, "state"))
    got = sorted(map(tuple, table.result().collect()), key=repr)
    assert got == batch_answer(spark.createDataFrame(rows, TRANSACTIONS))
    assert len(got) == 2


def test_shuffled_arrival_and_restart_match_batch(spark, sf_odd, scratch):
    rows = [tuple(r) for r in read_table(spark, sf_odd, "transactions").collect()]
    random.Random(7).shuffle(rows)
    half = len(rows) // 2
    source = os.path.join(scratch, "src")
    state = os.path.join(scratch, "state")
    write_files(spark, rows[:half], source, 0, 3)
    first = run_stream(spark, source, state)
    assert sorted(map(tuple, first.result().collect()), key=repr) == batch_answer(spark.createDataFrame(rows[:half], TRANSACTIONS))
    write_files(spark, rows[half:], source, 3, 3)
    second = run_stream(spark, source, state)
    assert sorted(map(tuple, second.result().collect()), key=repr) == batch_answer(spark.createDataFrame(rows, TRANSACTIONS))


def test_single_file_and_folder_are_read(spark, sf_small, scratch):
    rows = read_table(spark, sf_small, "transactions")
    rows.coalesce(1).write.parquet(os.path.join(scratch, "folder"))
    (file,) = glob.glob(os.path.join(scratch, "folder", "part-*.parquet"))
    want = batch_answer(rows)
    for i, source in enumerate((file, os.path.join(scratch, "folder"))):
        table = run_stream(spark, source, os.path.join(scratch, f"state-{i}"))
        assert sorted(map(tuple, table.result().collect()), key=repr) == want


def test_nothing_matches(spark, sf_small, scratch):
    source = os.path.join(scratch, "src")
    read_table(spark, sf_small, "transactions").filter("dob > DATE '2000-01-01'").write.parquet(source)
    assert run_stream(spark, source, os.path.join(scratch, "state")).result().count() == 0
