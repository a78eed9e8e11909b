"""Operators on documents against plain Python versions, on odd rows and on empty tables."""

import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from chatsift.llm.components import connected_components
from chatsift.llm.decontamination import find_passages, is_contaminated
from chatsift.llm.fm_index import FMIndex
from chatsift.llm.licences import SENTENCES, find_licences, known_sentences, licences_of, sentence_names
from chatsift.llm.packing import ids_checksum, pack_documents
from chatsift.llm.quality import learn_quality, score_quality
from chatsift.llm.resharding import block_moves, cheapest_flow, reshard_table, text_bytes
from chatsift.llm.simhash import linked_in_tiles, near_duplicate_groups
from tests.llm.odd_rows import ROWS, SENTENCE, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def small_letters(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", small_letters(text))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    while True:
        new = {n: min(label[m] for m in nodes if m == n or linked(n, m)) for n in nodes}
        if new == label:
            return label
        label = new


def test_near_duplicates_match_all_pairs(spark):
    got = {(r[0], r[1], r[2]) for r in near_duplicate_groups(documents(spark)).collect()}
    prints = {i: fingerprint(t) for i, t, _ in ROWS}
    group = smallest_reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert got == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}
    assert near_duplicate_groups(documents(spark)).count() == len(ROWS)
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_tiles_connect_what_is_near():
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 150, dtype=np.uint64)
    near = seeds ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64))
    left, right = np.unique(np.concatenate([seeds, near[:50]])), np.unique(near)
    a, b = linked_in_tiles(left, right, 4)
    roots = dict(zip(a.tolist(), b.tolist()))
    group = lambda x: roots.get(x, x)
    assert all(group(s) == group(n) for s, n in zip(seeds.tolist(), near.tolist()))
    assert len({group(s) for s in seeds.tolist()}) == 150


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(2, 5, 400), 0)
    index = FMIndex(text, 5)
    phrases = np.array([[a, b, c] for a in (2, 3, 4) for b in (2, 3, 4) for c in (2, 3, 4)])
    for phrase, low, high in zip(phrases, *index.ranges(phrases)):
        expected = [i for i in range(398) if (text[i : i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_passages(spark, block_bytes):
    items = [(1, SENTENCE), (1, SENTENCE), (2, "One TWO"), (3, None), (4, "..."), (None, "end é"), (5, SENTENCE.replace("quick", "slow"))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small_letters(t))
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 12)) if own else ():
            windows.setdefault(tuple(own[k : k + 13]), set()).add(item)
    expected = []
    for doc, text, _ in ROWS:
        own, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        expected.append((doc, len(own), len(hit), sorted(str(i) for i in found if i is not None), bool(hit) and 20 * len(hit) >= len(own)))
    found = find_passages(documents(spark), benchmark, block_bytes=block_bytes).withColumn("bad", is_contaminated())
    rows = found.collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"], r["bad"]) for r in rows) == sorted(expected)
    assert all(sum(s["end"] - s["start"] for s in r["spans"]) == r["n_hit"] for r in rows)
    assert find_passages(documents(spark, []), benchmark).count() == 0
    assert find_passages(documents(spark), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_packing_is_whole_and_mixed(spark):
    docs = documents(spark)
    packed = ids_checksum(pack_documents(docs, TOKENIZER, window=256, quantum=32)).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {i: t for i, t, _ in ROWS}
    copies = {i: sum(r[0] == i for r in ROWS) for i in texts}
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = [r for r in packed if r["doc_id"] == doc]
        assert sum(r["length"] for r in own) == copies[doc] * len(ids)
        for r in own:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert (r["doc_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(part.tobytes()))
    filled = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert sorted(filled) == list(range(len(filled)))
    assert all(n == 256 for s, n in filled.items() if s < len(filled) - 1)
    assert pack_documents(documents(spark, []), TOKENIZER).count() == 0


def test_packing_keeps_target_proportions(spark):
    rows = [(i, "good words here " * 40, "ab"[i % 2]) for i in range(200)]
    packed = pack_documents(documents(spark, rows), TOKENIZER, window=512, quantum=64, weights={"a": 3, "b": 1}).collect()
    early = [r for r in packed if r["sequence_id"] < 15]  # before the queue of a ends
    share = sum(r["length"] for r in early if r["source"] == "a") / sum(r["length"] for r in early)
    assert abs(share - 0.75) < 0.02


def test_quality_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet"))
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    model = learn_quality(docs, labels.where("pmod(crc32(cast(doc_id as string)), 5) != 0"))
    held_out = docs.join(labels.where("pmod(crc32(cast(doc_id as string)), 5) = 0"), "doc_id")
    rows = score_quality(held_out, model).select("score", "quality").toPandas()
    rank, good = rows["score"].rank(), rows["quality"] == 1
    area = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.98
    assert (rows["score"][good] >= 0.3).mean() > 0.98


def test_quality_of_odd_rows(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(1, 1), (6, 0), (6, 0), (2, None), (99, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = score_quality(docs, learn_quality(docs, known)).collect()
        assert len(rows) == len(ROWS) and all(0 <= r["score"] <= 1 for r in rows)
    assert score_quality(documents(spark, []), learn_quality(documents(spark, []), labels)).count() == 0


def test_few_labels_among_many_documents_all_count(spark):
    text = lambda i: f"A calm sentence about topic {i} follows another one." if i % 2 else f"BUY {i} $$$ NOW!!! {i} $$$"
    docs = documents(spark, [(i, text(i), None) for i in range(6000)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    rows = score_quality(docs, learn_quality(docs, labels, most_rows=300)).select("doc_id", "score").collect()
    assert min(r["score"] for r in rows if r["doc_id"] % 2) > 0.5 > max(r["score"] for r in rows if r["doc_id"] % 2 == 0)


def test_cheapest_flow_moves_no_more_than_the_surplus():
    supply, wanted = [50, 10, 0, 40], [25, 25, 25, 25]
    flow = cheapest_flow(supply, wanted, [[int(i != j) for j in range(4)] for i in range(4)])
    assert [sum(f) for f in flow] == supply and [sum(c) for c in zip(*flow)] == wanted
    assert sum(flow[i][j] for i in range(4) for j in range(4) if i != j) == 40


def test_cheapest_flow_takes_back_a_dear_choice():
    assert cheapest_flow([1, 1], [1, 1], [[1, 2], [1, 9]]) == [[0, 1], [1, 0]]


def test_even_shards_stay_as_they_are():
    assert block_moves({(s, b): 10 for s in range(3) for b in range(5)}, 3) == {}


def test_resharding_keeps_every_row(spark, scratch_dir):
    rows = ROWS + [(i, "x" * (i % 50), "a") for i in range(20, 900)]
    documents(spark, rows).repartition(5).write.parquet(f"{scratch_dir}/docs")
    got = reshard_table(spark, f"{scratch_dir}/docs", 4).withColumn("size", text_bytes()).collect()
    assert sorted((r["doc_id"], r["text"] or "", r["text"] is None) for r in got) == sorted((i, t or "", t is None) for i, t, _ in rows)
    for shard in range(4):
        own = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    documents(spark, []).write.parquet(f"{scratch_dir}/none")
    assert reshard_table(spark, f"{scratch_dir}/none", 4).count() == 0


def test_licences(spark):
    mit = "\n".join(["MIT License", "", "Copyright (c) 2020 A. Person", SENTENCES["mit-grant"].replace(", to any", ",\nto any"), "", SENTENCES["mit-condition"]])
    bsd = [SENTENCES[f"bsd-{k}"] for k in ("grant", "source", "binary", "endorsement")]
    rows = [
        (1, f"Some words\n{mit}\nMore words", None), (2, f"{bsd[0]}\n1. {bsd[1]}\n2. {bsd[2]}\n3. {bsd[3]}", None), (3, "\n".join(bsd[:3]), None),
        (4, "Text.\nLicensed under CC BY-NC 4.0.\nlicensed under the apache license, version 2.0.", None), (5, bsd[1], None), (6, None, None),
        (7, "", None), (8, "This is permission to write about a license.", None),
    ]
    got = {r["doc_id"]: r["licences"] for r in find_licences(documents(spark, rows)).collect()}
    assert got == {1: ["MIT"], 2: ["BSD-3-Clause"], 3: ["BSD-2-Clause"], 4: ["Apache-2.0", "CC-BY-NC-4.0"], 5: [], 6: [], 7: [], 8: []}
    assert find_licences(documents(spark, [])).count() == 0


@pytest.mark.parametrize("licence, text", [
    ("GPL-3.0", "    This program is free software: you can redistribute it and/or modify\n    it under the terms of the GNU General Public License as published by\n"
                "    the Free Software Foundation, either version 3 of the License, or\n    (at your option) any later version.\n"),
    ("GPL-2.0", " * Foo is free software; you can redistribute it and/or\n * modify it under the terms of the GNU General Public License\n"
                " * as published by the Free Software Foundation; either version 2\n * of the License, or (at your option) any later version.\n"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License version 2 as\n"
                "published by the Free Software Foundation.\n"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
                 "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.\n"),
    ("AGPL-3.0", "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n\n Copyright (C) 2007"),
    ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007"),
    ("Apache-2.0", "                                 Apache License\n                           Version 2.0, January 2004\n    http://www.apache.org/licenses/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions\n"),
    ("CC-BY-4.0", "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of this license, visit x"),
    ("CC-BY-NC-ND-3.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License."),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License\n"),
])
def test_published_notices_and_titles(licence, text):
    assert licences_of(sentence_names(f"Some words.\n{text}")) == [licence]


def test_no_two_licence_sentences_are_the_same():
    assert len(known_sentences()[0]) == len(SENTENCES)
