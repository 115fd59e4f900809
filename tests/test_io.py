"""Delivery files, list cleanup, file manifests, ZIP uploads and the ledger store."""

from __future__ import annotations

import glob
import gzip
import os
from concurrent.futures import ThreadPoolExecutor
from hypothesis import strategies as st
from sendlist.sources.ledger import LedgerStore
from sendlist.sources.zip_upload import read_zip_upload

# Made-up extract rows covering quotes, pipes, spaces, line breaks, non-ASCII text, '' and NULL.
ODD_ROWS = [
    ("a@x.test", "50"),
    (None, "1"),
    ("", "2"),
    (" pad ", "3"),
    ('q"uo|te', "4"),
    ("multi\nline", "5"),
    ("ünï@x.test", "6"),
    (None, None),
    ("email", "condition_field"),
    ("\\N", ""),
]
SCHEMA = "email string, condition_field string"


def test_zip_upload(spark, scratch):
    path = os.path.join(scratch, "zips.csv")
    with open(path, "w") as fh:
        fh.write('zip_code\n02139\n"00501"\n 501 \n1,2\n\n')
    got = sorted(r.zip_code for r in read_zip_upload(spark, path).collect() if r.zip_code is not None)
    assert got == [" 501 ", "00501", "02139"]
    split = sorted(r.zip_code for r in read_zip_upload(spark, path, split_commas=True).collect())
    assert "1" in split and "2" in split


def test_ledger_store_concurrent_appends(spark, scratch):
    store = LedgerStore(spark, os.path.join(scratch, "ledger"))

    def append(i):
        store.record_channel(1, f"C{i}", status="Completed", row_count=i)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append, range(8)))
    store.record_request(1, "completed", total_rows=28)
    assert store.channel_runs().count() == 8
    assert store.request_runs().first().total_rows == 28


def test_shuffle_partitions_grow_with_input(spark, sf_small):
    from sendlist.session import size_shuffle_partitions
    from sendlist.sources.tables import table_path

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_shuffle_partitions(spark, [table_path(sf_small, "transactions")]) == int(before)
        assert size_shuffle_partitions(spark, [table_path(sf_small, "transactions")], target_bytes=1024) > int(before)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


# Made-up values: arbitrary text with the characters the format must protect.
TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab |"\\\n\r\tüñ€,;') + ["é", "中"]), max_size=8),
)


def test_shuffle_partitions_are_capped(spark, sf_small):
    from sendlist.session import size_shuffle_partitions
    from sendlist.sources.tables import table_path

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = size_shuffle_partitions(spark, [table_path(sf_small, "transactions")], target_bytes=1, max_partitions=40)
        assert got == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
