"""The corpus operators against brute force, public libraries and exact round trips, on small rows made up here."""

from __future__ import annotations

import base64
import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sendlist.llm import byte_bpe, components, embeddings, exact_dedup, licenses, packing, repeats, shingles, token_files, toxicity, warc
from sendlist.llm.words import SPLIT_PATTERN

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, id int"


def _texts() -> list[tuple[int, str | None]]:
    """Invented texts with copies, near copies, shared passages, nulls, empties and a long one."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)] + ["Ünïcödé", "日本語", "🙂"]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(40)]
    texts += [texts[3], texts[3].replace(" ", "\n\t "), texts[5] + " end", None, "", " ", None, "x" * 70, "x" * 300, " ".join(rng.choices(words, k=4000))]
    texts += [f"{texts[i][:200]} {texts[7]} {texts[i + 1][:60]}" for i in range(10, 14)]
    texts += ["it's  two  spaces\r\n and <|endoftext|> 12 34!", "a b  c\x1c d\x85 e  "]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "r", 1) for i, t in _texts()], SCHEMA).repartition(3).cache()


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_exact_copies(docs):
    groups = collections.defaultdict(list)
    for i, text in _texts():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = sorted((i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert _rows(exact_dedup.mark_copies(docs)) == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {min(g) for g in groups.values()}


def test_repeated_and_missing_identifiers_keep_one_copy(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id bigint, text string")
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in exact_dedup.mark_copies(rows).collect()) == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]


def test_near_copies(docs):
    sets = {}
    for i, text in _texts():
        w = re.findall(r"\w+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] | sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8]
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    count = collections.Counter(i for pair in links for i in pair)
    assert _rows(shingles.near_groups(docs)) == sorted((i, root[i], count[i]) for i in sets)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingles, "BLOCK_TEXTS", 4)
    words = [f"w{i}" for i in range(100)]
    texts = [(i, " ".join([*words[: 50 + i], f"other{i}", *words[50 + i :]])) for i in range(15)]
    found = _rows(shingles.near_groups(spark.createDataFrame(texts, "doc_id bigint, text string")))
    assert found == [(i, 0, 14) for i in range(15)]


def test_repeated_passages(docs):
    seen, want = set(), []
    for i, text in _texts():
        body = (text or "").encode()
        own = [body[k : k + 50] for k in range(len(body) - 49)]
        hit = np.zeros(len(body) + 1, dtype=bool)
        for k, window in enumerate(own):
            if window in seen:
                hit[k : k + 50] = True
        seen.update(own)
        want.append((i, bytes(b for b, h in zip(body, hit) if not h), int((np.diff(np.append(False, hit).astype(int)) == 1).sum())))
    found = repeats.find_repeats(docs).select("doc_id", "rest", F.size("spans"))
    assert sorted((a, bytes(b), c) for a, b, c in found.collect()) == want


def test_cuts_inside_characters_keep_the_rest(spark):
    rows = spark.createDataFrame([(1, "é" * 30 + "a" * 60), (2, "ũ" + "é" * 29 + "a" * 60 + " tail")], "doc_id bigint, text string")
    assert [r.text for r in repeats.remove_repeats(rows).orderBy("doc_id").collect()][1] == " tail"


def test_byte_bpe_matches_tiktoken(spark, docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in file)}
    known = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    shared = byte_bpe.load_ranks(spark, path)
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, shared), shared).collect()
    texts = dict(_texts())
    assert len(found) == len(texts)
    for r in found:
        assert list(r.token_ids) == known.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_token_files_round_trip(spark, docs, scratch):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    index = token_files.write_tokens(docs, scratch, token_files.load_tokenizer(spark, path))
    known, at = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in token_files.read_tokens(index, scratch).collect()}
    for i, text in _texts():
        want = [*known.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (at, want)
        at += len(want)


def test_archive_round_trip(spark, scratch):
    rows = [(1, "http://a\r\nb", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "\r\n\r\nWARC/1.1\r\n"), (None, "u", "z")]
    index = warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), scratch)
    found = {r.record_id: r for r in warc.read_archive(index, scratch).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)
    }
    assert bytes(found[5].payload) == rows[4][2].encode() and found[1].payload_digest == found[2].payload_digest
    assert warc.read_record(index, scratch, 2).endswith("<p>é</p>\r\n\r\n".encode())


def test_licenses(spark):
    mit = f"{licenses.LICENSE_SENTENCES['mit-grant']}\n\n{licenses.LICENSE_SENTENCES['mit-notice']}"
    texts = [(1, "Title\nReleased under the MIT License.\nMore"), (2, mit.replace(", ", ",\n")), (3, "no licence here"), (4, None), (5, ""), (6, "SPDX-License-Identifier: Apache-2.0")]
    found = dict((r.doc_id, r.licenses) for r in licenses.scan_licenses(spark.createDataFrame(texts, "doc_id bigint, text string")).collect())
    assert found == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["Apache-2.0"]}


def test_licenses_in_any_layout(spark):
    known = licenses.LICENSE_SENTENCES
    mit = f"The MIT License\n\nCopyright (c) 2020 A. Holder\n\n{known['mit-grant']}\n\n{known['mit-notice']}"
    names = "Neither the name of Example Inc. nor the names of its contributors may " + known["bsd-names"]
    bsd = f"{known['bsd-grant']}\n1. {known['bsd-source']}\n2. {known['bsd-binary']}\n"
    header = "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    texts = {
        mit.replace("\n\n", " "): ["MIT"],
        mit.replace("\n\n", "\n"): ["MIT"],
        "# " + mit.replace(", ", ",\n").replace("\n", "\n# "): ["MIT"],
        "// " + mit.replace("\n", "\n// "): ["MIT"],
        mit.replace(" ", "\n\n"): ["MIT"],
        bsd: ["BSD-2-Clause"],
        f"{bsd}3. {names}": ["BSD-3-Clause"],
        "/*\n * " + f"{bsd}3. {names}".replace("\n", "\n * "): ["BSD-3-Clause"],
        header.format(";", "General Public License", ";", "2"): ["GPL-2.0"],
        header.format(":", "General Public License", ",", "3"): ["GPL-3.0"],
        header.format(";", "General Public License", ";", "3"): ["GPL-3.0"],
        header.format(";", "Lesser General Public License", ";", "2.1"): ["LGPL-2.1"],
        header.format(":", "Lesser General Public License", ",", "3"): ["LGPL-3.0"],
        header.format(":", "Affero General Public License", ",", "3"): ["AGPL-3.0"],
        "-" * 50_000 + "." * 50_000 + " Released under the MIT License.": ["MIT"],
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r.licenses for r in sorted(found)] == list(texts.values())
    alone = licenses.scan_licenses(spark.createDataFrame(list(known.items()), "doc_id string, text string")).collect()
    assert all(r.sentences == [r.doc_id] for r in alone)


def test_license_notices(spark):
    texts = {
        "This data set is available under CC BY 4.0.": ["CC-BY-4.0"],
        "This data set is available\n# under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under the MIT License or the Apache License 2.0": ["Apache-2.0", "MIT"],
        "Released under MIT, ISC and Apache-2.0.": ["Apache-2.0", "ISC", "MIT"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "Released under the MIT License. ISC is something else.": ["MIT"],
        "Released under the Apache License 2.0 by people at MIT.": ["Apache-2.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "Licensed under the GNU General Public License v3": ["GPL-3.0"],
        "License: MIT": ["MIT"],
        "name: example\nlicense: GPL-3.0-or-later\nversion: 2": ["GPL-3.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This program is made available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Licensed under CC BY-NC-SA 4.0 or the GNU LGPL version 2.1": ["CC-BY-NC-SA-4.0", "LGPL-2.1"],
        "This file is not licensed under the MIT License.": [],
        "It is no longer released under the MIT License.": [],
        "We never talked about a license with MIT.": [],
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r.licenses for r in sorted(found)] == list(texts.values())


def test_packing_pads_least_and_keeps_the_budget(docs):
    rng = random.Random(5)
    lengths = np.array(sorted(rng.sample(range(1, 60), 12)))
    counts = np.array([rng.randint(1, 50) for _ in lengths])
    cost = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    best = min(cost((*some, lengths[-1])) for some in itertools.combinations(lengths[:-1], 3))
    assert cost(packing.best_bounds(lengths, counts, 4)) == best
    rows = packing.pack(docs, packing.word_count(F.col("text")), batch_tokens=200).collect()
    assert len(rows) == len(_texts()) and len({(r.batch_id, r.slot) for r in rows}) == len(rows)
    for _, batch in itertools.groupby(sorted(rows, key=lambda r: r.batch_id), key=lambda r: r.batch_id):
        batch = list(batch)
        assert len(batch) == 1 or sum(r.bucket_length for r in batch) <= 200
        assert all(r.n_tokens <= r.bucket_length for r in batch)


def test_packing_counts_tokens(spark, docs, scratch):
    with open(f"{TOKENIZERS}/byte_bpe_50k.tiktoken", "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in file)}
    public = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {i: len(public.encode_ordinary(t or "")) for i, t in _texts()}
    docs.write.parquet(f"{scratch}/documents.parquet")
    for rows in (packing.packed_documents(spark, scratch), corpus_pipeline.pack_batches(spark, docs, scratch)):
        assert {r.doc_id: r.n_tokens for r in rows.collect()} == want


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(size=(60, 16)), 12, axis=0)
    vectors = centres + rng.normal(size=centres.shape) * 0.12
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.near_groups(rows).collect()}
    assert sum(found[i].n_links for i in range(len(vectors))) >= 0.98 * exact.sum()
    assert all(found[i].n_links <= n for i, n in enumerate(exact))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


@pytest.mark.parametrize("noise", [0, 1e-12])
def test_large_groups_of_equal_vectors_link_completely(spark, noise):
    rng = np.random.default_rng(4)
    same = np.repeat(rng.normal(size=(1, 16)), 1200, axis=0) + rng.normal(size=(1200, 16)) * noise
    vectors = np.concatenate([same, same[:1] + 0.01, -same[:1]])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {tuple(r) for r in embeddings.near_groups(rows).collect()}
    assert found == {*((i, 1200, 0, i == 0) for i in range(1201)), (1201, 0, 1201, True)}


def test_repeated_identifiers_and_other_lengths(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    found = embeddings.near_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.component_id or 0, r.n_links) for r in found) == [(0, 0, 0), (1, 1, 1), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 3, 0)]


def test_rare_links_are_audited(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 16))
    vectors[1::60] = vectors[::60] + rng.normal(size=(50, 16)) * 0.01
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    unit = embeddings.stage(embeddings._unit_vectors(rows, "vec_id", "embedding"), "unit")
    assert embeddings._audited_links(unit, 0.95).select("id").distinct().count() >= 100
    assert sum(r.n_links for r in embeddings.near_groups(rows).collect()) >= 98


def test_components(spark):
    edges = [(i + 1, i) for i in range(20)] + [(30, 31), (31, 32), (40, 40)]
    found = dict(components.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(21)}, **{i: 30 for i in (30, 31, 32)}}


def test_toxicity_reaches_inflected_words():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    clean = [" ".join(rng.choices(words, k=40)) for _ in range(150)]
    toxic = [" ".join([*rng.choices(words, k=38), "zorgulant" + rng.choice(["", "s", "ish"])]) for _ in range(150)]  # a made-up insult
    table, bias = toxicity.train(clean + toxic, [0] * 150 + [1] * 150, [1.0] * 300)
    scores = toxicity.Scorer(table.tobytes(), bias).score(pa.array([clean[0] + " zorgulanty zorgulant", clean[1], "", None]))
    assert scores[0] > 0.7 > 0.5 > scores[1] and scores[2] == scores[3]


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0
    assert shingles.near_groups(empty).count() == repeats.remove_repeats(empty).count() == 0
    assert packing.pack(empty, F.lit(1)).count() == licenses.scan_licenses(empty).count() == 0
    assert embeddings.near_groups(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
    assert warc.write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), scratch).count() == 0


def test_pipeline(spark, sf_small):
    rows = corpus_pipeline.run(spark, sf_small)
    assert {"doc_id", "text", "batch_id"} <= set(rows.columns)
    assert 0 < rows.count() < spark.read.parquet(f"{sf_small}/documents.parquet").count()
