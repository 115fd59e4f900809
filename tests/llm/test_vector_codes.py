"""Vector codes against brute force in Python integers, on vectors made up here."""

from __future__ import annotations

import collections
import hashlib
import math

import numpy as np
import pytest

from sendlist.llm import vector_codes


def _codes(rows: list[tuple], parts: int = 16, entries: int = 64) -> dict:
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in sorted(rows, key=lambda r: r[0]) if v and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def assign(p: int) -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v[p], e)), k) for k, e in enumerate(books[p])) for v in cut]

    for _ in range(2):
        for p in range(parts):
            members = collections.defaultdict(list)
            for v, (_, k) in zip(cut, assign(p)):
                members[k].append(v[p])
            for k, own in members.items():
                books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    last = list(zip(*(assign(p) for p in range(parts))))
    errors = [sum(d for d, _ in row) for row in last]
    labels = collections.Counter()
    for (_, _, label), error in zip(kept, errors):
        labels[label] += error
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in row), e, labels[label], digest) for (i, _, label), row, e in zip(kept, last, errors)}


@pytest.mark.parametrize(("scale", "broadcast"), [(0.3, True), (9_000.0, False)])
def test_codes_equal_brute_force(spark, scratch, monkeypatch, scale, broadcast):
    if not broadcast:
        monkeypatch.setattr(vector_codes, "BROADCAST_LABELS", 2)
    rng = np.random.default_rng(6)
    rows = [(i + 3, v.tolist(), int(i % 5) if i % 7 else None) for i, v in enumerate(rng.normal(size=(300, 32)) * scale)]
    rows += [(i + 400, rows[5][1], 1) for i in range(40)]
    rows += [(0, None, 1), (1, [float("nan")] * 32, 1), (2, [None] * 32, 1), (500, [float("inf")] * 32, 2)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    found = vector_codes.vector_codes(spark, scratch).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == _codes(rows)


def test_products_are_exact_beyond_doubles():
    rng = np.random.default_rng(2)
    left, right = (rng.integers(-(1 << 30), 1 << 30, (9, 5)) for _ in range(2))
    want = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in right] for x in left]
    assert vector_codes.exact_product(left, right).tolist() == want


def test_few_odd_and_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    rows = spark.createDataFrame([(1, [0.5] * 16, None), (2, [0.25] * 16, None), (3, [1.0] * 8, 1), (None, [0.5] * 16, 1), (4, [], 1)], schema)
    coded = vector_codes.encode_vectors(rows, vector_codes.fit_codebooks(rows)).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in coded) == [(1, "00" * 16, 0), (2, "01" * 16, 0)]
    empty = spark.createDataFrame([], schema)
    assert vector_codes.with_label_error(vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty))).count() == 0
