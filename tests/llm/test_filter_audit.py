"""The filter audit against sets of documents in Python, on texts made up here."""

from __future__ import annotations

import collections
import itertools
import random
import re

import numpy as np
import pytest

from sendlist.llm import filter_audit


def _audit(docs: list[tuple], labels: list[tuple]) -> dict:
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    texts = {i: text or "" for i, text, _ in docs}
    fails = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other == text and j < i for j, other in texts.items()),
        }
    parts = collections.defaultdict(set)
    for i, _, part in docs:
        parts[part or ""].add(i)
    out = {}
    for part, ids in parts.items():
        steps, shapley = {}, collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if fails[i][name]}
                removed = failing & left
                left -= removed
                shapley[name] += len(removed)
                alone = sum(sum(fails[i].values()) == 1 for i in failing)
                steps["".join(order), step] = (len(left), len(removed), len(failing - removed), alone, len(removed & good), len(removed & toxic))
        out |= {(part, order, step): (*counts, shapley[order[step - 1]]) for (order, step), counts in steps.items()}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_brute_force(spark, scratch, monkeypatch, small):
    if small:  # many short ranges
        monkeypatch.setattr(filter_audit, "RANGE_ROWS", 7)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé日", k=rng.randint(1, 6))) for _ in range(500)] + ["Ab", "$", "x|y", "A\x0bB"]
    docs = [(3 * i, rng.choice(" \t\n") .join(rng.choices(words[: rng.choice([20, 480, 504])], k=rng.choice([5, 199, 200, 260]))), rng.choice(["en", "de", None, ""])) for i in range(90)]
    docs += [(1000 + i, docs[i][1], "en") for i in range(0, 40, 2)] + [(2000, None, "fr"), (2001, "", "fr"), (2002, "  ", "fr")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, _, _ in docs if rng.random() < 0.6] + [(9999, 1, 1)]
    spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, lang string, fails int").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = filter_audit.filter_interactions(spark, scratch).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _audit(docs, labels)


def test_list_merges():
    rng = np.random.default_rng(3)
    for sizes in [(0, 5), (5, 0), (50, 3), (3, 50), (40, 40)]:
        left, right = (np.unique(rng.integers(0, 60, n)) for n in sizes)
        assert filter_audit.union(left, right).tolist() == sorted({*left.tolist(), *right.tolist()})
        assert filter_audit.difference(left, right).tolist() == sorted({*left.tolist()} - {*right.tolist()})


def test_empty_tables_and_missing_identifiers(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for rows, parts in (([], 0), ([(None, "a", "en")], 0), ([(1, None, None), (1, None, None)], 1)):
        judged = filter_audit.text_failures(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
        found = filter_audit.audit_orders(filter_audit.posting_lists(judged, labels)).collect()
        assert len(found) == 600 * parts and all(r.kept + r.removed <= 1 for r in found)
