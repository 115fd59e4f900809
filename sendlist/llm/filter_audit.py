"""How quality filters overlap, for every order in which they could run.

The documents that fail a filter form a posting list: their identifiers in
ascending order. A table holds the lists of all filters side by side, by part
of the corpus and range of identifiers, so texts are read once and audits read
identifiers only. Within a range, unions and differences of the lists are
merged by galloping: the shorter list leaps through the longer one by binary
search. As ranges share no document, sizes add up.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.llm.byte_words import TextBytes, byte_class, text_groups
from sendlist.llm.tables import load, stage

# The filters, and when a document fails them.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "more than 3 in 100 characters are capitals from A to Z",
    "D": "a character of #$%&*|",
    "E": "the same text as a document with a smaller identifier",
}
NAMES = "".join(FILTERS)
LEAST_WORDS = 200
LEAST_DISTINCT = 50
MOST_CAPITALS = 3
SPACE = byte_class((0x09, 0x0D), (0x20, 0x20))
CAPITALS = byte_class((0x41, 0x5A))
SYMBOLS = byte_class(*((b, b) for b in b"#$%&*|"))
# Bytes that start a character.
CHARACTERS = byte_class((0x00, 0x7F), (0xC0, 0xFF))
# Documents whose lists stand in one row.
RANGE_ROWS = 100_000
LISTS = [*NAMES, "good", "toxic"]


def text_failures(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id, part, fails, digest``: bit ``i`` of ``fails`` is set where the text fails filter ``i`` of A to D.

    Null texts are empty ones and a null part is the empty one. Rows without
    identifier are left out, as no list could name them.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch.column("text")):
                body = TextBytes(texts)
                hashes, owner = body.words(~SPACE)
                words = np.bincount(owner, minlength=len(texts))
                order = np.lexsort((hashes, owner))
                new = np.ones(len(order), dtype=bool)
                new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
                distinct = np.bincount(owner[order][new], minlength=len(texts))
                failures = [
                    words < LEAST_WORDS,
                    100 * distinct < LEAST_DISTINCT * words,
                    100 * body.count(CAPITALS) > MOST_CAPITALS * body.count(CHARACTERS),
                    body.count(SYMBOLS) > 0,
                ]
                fails = sum(f.astype(np.int32) << i for i, f in enumerate(failures))
                raw = memoryview(body.data)
                digests = [xxhash.xxh3_128_digest(raw[a:b]) for a, b in itertools.pairwise(body.bounds.tolist())]
                own = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([own.column("id"), own.column("part"), pa.array(fails), pa.array(digests, pa.binary())], names=["id", "part", "fails", "digest"])

    rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).alias("text"))
    return rows.filter("id IS NOT NULL").mapInArrow(judge, "id bigint, part string, fails int, digest binary")


def posting_lists(judged: DataFrame, labels: DataFrame, id_col: str = "doc_id", good_col: str = "quality", toxic_col: str = "toxic") -> DataFrame:
    """The failing identifiers of every filter, by part and range: ``part, documents`` and a list per filter.

    The lists ``good`` and ``toxic`` hold the documents with such a label.
    Lists are 64-bit integers in ascending order. Rows that repeat an
    identifier within a part are one document, which fails what any of them fails.
    """
    # A document is a later copy unless it is the first of its text; the join is by document, so no text gathers its copies.
    firsts = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(
        F.coalesce(F.bool_or(F.col(good_col) == 1), F.lit(False)).alias("good"), F.coalesce(F.bool_or(F.col(toxic_col) == 1), F.lit(False)).alias("toxic")
    )
    copy = F.when(F.col("first").isNull(), 1 << NAMES.index("E")).otherwise(0)
    bits = [F.when(F.col(c), 1 << LISTS.index(c)).otherwise(0) for c in ("good", "toxic")]
    flagged = judged.join(firsts, ["id", "digest"], "left").join(known, "id", "left").select("part", "id", (F.col("fails") + copy + bits[0] + bits[1]).alias("flags"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column("part").dictionary_encode()
            parts, ids, flags = coded.indices.to_numpy(), batch.column("id").to_numpy(), batch.column("flags").to_numpy()
            for number, part in enumerate(coded.dictionary.to_pylist()):
                own = parts == number
                lists = [np.unique(ids[own & (flags >> i & 1 == 1)]) for i in range(len(LISTS))]
                columns = [pa.array([part]), pa.array([len(np.unique(ids[own]))]), *(pa.array([x.astype("<i8").tobytes()], pa.binary()) for x in lists)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "documents", *LISTS])

    schema = f"part string, documents bigint, {', '.join(f'`{name}` binary' for name in LISTS)}"
    return flagged.repartitionByRange("part", "id").sortWithinPartitions("part", "id").mapInArrow(_in_ranges(collect), schema)


def _in_ranges(collect):
    """Feed ``collect`` sorted rows in batches of about ``RANGE_ROWS`` that never part rows of one identifier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges() -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                held.append(batch)
                if sum(b.num_rows for b in held) >= RANGE_ROWS:
                    whole = pa.concat_batches(held)
                    ids = whole.column("id").to_numpy()
                    cut = int(np.flatnonzero(ids != ids[-1])[-1]) + 1 if (ids != ids[-1]).any() else 0
                    if cut:
                        yield whole.slice(0, cut)
                    held = [whole.slice(cut)]
            if any(b.num_rows for b in held):
                yield pa.concat_batches(held)

        yield from collect(ranges())

    return run


def difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The identifiers of ``left`` that ``right`` lacks; the shorter list leaps through the longer."""
    if not len(left) or not len(right):
        return left
    if len(left) <= len(right):
        at = np.minimum(np.searchsorted(right, left), len(right) - 1)
        return left[right[at] != left]
    at = np.minimum(np.searchsorted(left, right), len(left) - 1)
    kept = np.ones(len(left), dtype=bool)
    kept[at[left[at] == right]] = False
    return left[kept]


def union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Both ascending lists as one, each identifier once."""
    new = difference(right, left)
    return np.insert(left, np.searchsorted(left, new), new)


COUNTS = ["documents", "earlier", "fails", "removed", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every filter and every set of filters that ran before it, what it still removes in a range."""
    n = len(NAMES)
    every = (1 << n) - 1
    for batch in batches:
        for row in batch.to_pylist():
            lists = {name: np.frombuffer(row[name], "<i8") for name in LISTS}
            before = {0: np.zeros(0, dtype=np.int64)}
            for ran in range(1, every):
                last = ran.bit_length() - 1
                before[ran] = union(before[ran ^ 1 << last], lists[NAMES[last]])
            out = []
            for i, name in enumerate(NAMES):
                sets = [ran for ran in before if not ran >> i & 1]
                removed = {ran: difference(lists[name], before[ran]) for ran in sets}
                # As many orders have the same filters before this one as there are orders of those before and of those after.
                orders = {ran: math.factorial(ran.bit_count()) * math.factorial(n - 1 - ran.bit_count()) for ran in sets}
                shapley = sum(orders[ran] * len(removed[ran]) for ran in sets)
                for ran in sets:
                    lost = [len(removed[ran]) - len(difference(removed[ran], lists[label])) for label in ("good", "toxic")]
                    out.append((row["part"], name, ran, row["documents"], len(before[ran]), len(lists[name]), len(removed[ran]), len(removed[every ^ 1 << i]), *lost, shapley))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["part", "filter", "ran", *COUNTS])


def audit_orders(lists: DataFrame) -> DataFrame:
    """A row per part, order of the filters and step, from their posting lists.

    ``kept`` counts the documents left after the step, ``removed`` those that
    its filter takes out there, ``redundant`` those that fail it but were gone
    before, ``unique_fails`` those that fail nothing else, ``good_lost`` and
    ``toxic_lost`` the removed ones with such a label; ``shapley`` adds up what
    the filter removes over all orders. Parts without failures have rows of
    zeros; an empty corpus has no rows.
    """
    counts = lists.mapInArrow(_count_overlaps, f"part string, filter string, ran bigint, {', '.join(f'{c} bigint' for c in COUNTS)}")
    totals = counts.groupBy("part", "filter", "ran").agg(*[F.sum(c).alias(c) for c in COUNTS])
    steps = [
        ("".join(order), step + 1, order[step], sum(1 << NAMES.index(f) for f in order[:step]))
        for order in itertools.permutations(NAMES)
        for step in range(len(NAMES))
    ]
    orders = F.broadcast(lists.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, ran bigint"))
    return totals.join(orders, ["filter", "ran"]).select(
        "part", "filter_order", "step",
        (F.col("documents") - F.col("earlier") - F.col("removed")).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost", "shapley",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all filter orders over all documents, by language."""
    judged = stage(text_failures(load(spark, data_dir, "documents")), "filter-failures")
    return audit_orders(stage(posting_lists(judged, load(spark, data_dir, "labels")), "posting-lists"))
