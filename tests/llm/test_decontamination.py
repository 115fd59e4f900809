"""Benchmark passages against brute force, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sendlist.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(8)
    words = ["the", "The", "a", "é", "日本", "x1", "Ünï", *("".join(rng.choices("abcde", k=4)) for _ in range(60))]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(10, 30)))) for i in range(12)]
    items += [(12, "only-three, words"), (13, None), (14, ""), (15, "..."), (16, items[3][1]), (10, "a second text of item ten " * 2)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(30)]
    for i, item in items[:12]:
        part = item.split()[: rng.randint(8, 30)]
        texts += [f"{texts[i]} {'; '.join(part).upper()} {texts[i + 1]}", " ".join(part[:5]), " ".join(part[5:])]
    texts += [None, "", "...", "ONLY three words only-three words", "the " * 3000, (items[0][1] + " ") * 3]
    return list(enumerate(texts)), items


def _found(texts: list[tuple], items: list[tuple]) -> dict:
    windows: dict[tuple, set[str]] = {}
    for i, item in items:
        words = _words(item)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(i))
    out = {}
    for i, text in texts:
        words, names = _words(text), set()
        hit = [False] * len(words)
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k : k + size])):
                    names |= found
                    hit[k : k + size] = [True] * size
        out[i] = (len(words), sum(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), any(hit))
    return out


@pytest.mark.parametrize("small", [False, True])
def test_passages_equal_brute_force(spark, scratch, monkeypatch, small):
    if small:  # several files of items
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    texts, items = _tables()
    spark.createDataFrame([(*t, "x") for t in texts], "doc_id bigint, text string, item string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = decontamination.contaminated_documents(spark, scratch).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == _found(texts, items)
    assert len(found) == len(texts)


def test_proximity(spark):
    item = "one two three four five six seven eight nine ten"
    texts = [
        (1, item),
        (2, item.replace("five", "five or more")),
        (3, item.replace("five", "five and more or less")),
        (4, item.replace("two three", "three two")),
        (5, "x " + item.replace("two", "two x").replace("nine", "x nine") + " x"),
        (6, item.removesuffix(" ten")),
    ]
    index = decontamination.build_index(spark.createDataFrame(texts, "doc_id bigint, text string"))
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = {r.doc_id: (r.items, r.near_items, [tuple(s) for s in r.spans]) for r in decontamination.find_passages(index, items).collect()}
    assert found == {1: (["7"], [], [(0, 10)]), 2: ([], ["7"], []), 3: ([], [], []), 4: ([], [], []), 5: ([], ["7"], []), 6: ([], [], [])}


def test_empty_tables(spark):
    texts, items = (spark.createDataFrame([], f"{i} bigint, text string") for i in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert decontamination.find_passages(decontamination.build_index(texts), items).count() == 0
    assert [tuple(r) for r in decontamination.find_passages(decontamination.build_index(one), items).collect()] == [(1, 2, [], [], [])]
