"""Inputs as other tools and other tables give them: any column names, ordinary archives, many sources, labels of one kind."""

import gzip
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chatsift.llm.html_text import main_text
from chatsift.llm.licences import licences_of, sentence_names
from chatsift.llm.packing import pack_documents
from chatsift.llm.quality import learn_quality, score_quality
from chatsift.llm.resharding import reshard_table
from chatsift.llm.warc import digest_of, read_archives
from tests.llm.odd_rows import SENTENCE, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARAGRAPH = f"<p>{SENTENCE}, and so on for a good while.</p>"


def test_resharding_keeps_columns_of_any_name(spark, scratch_dir):
    rng = random.Random(7)
    rows = [(i, "x" * rng.randint(0, 900) if i % 50 else None, i, i, i, i, i, i) for i in range(4000)] + [(4000, "y" * 20_000, 1, 2, 3, 4, 5, 6), (7, "twice", 1, 2, 3, 4, 5, 6)]
    table = spark.createDataFrame(rows, "doc_id long, text string, file int, row int, first int, to int, block int, `a.b` int")
    table.repartition(5).write.parquet(f"{scratch_dir}/t")
    got = reshard_table(spark, f"{scratch_dir}/t", 4)
    assert got.columns == [*table.columns, "old_shard", "shard", "slot"]
    assert sorted(map(repr, got.select([f"`{c}`" for c in table.columns]).collect())) == sorted(map(repr, table.collect()))
    sizes = [r["size"] for r in got.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size")).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 0.02 * sum(sizes)


def test_archives_of_other_tools(spark, scratch_dir):
    page, http = b"<p>hello</p>", b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    records = [  # a made-up crawl: a description of the file, a request, pages with and without digests, metadata
        ("warcinfo", "application/warc-fields", b"software: x\r\n\r\nmore\r\n", None), ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", None),
        ("response", "application/http; msgtype=response", http + page, None), ("response", "application/http;msgtype=response", http + page, f"sha1:{digest_of(page)}"),
        ("response", "application/http", http + page, "md5:abc"), ("response", "application/http", http[:-2] + b"Transfer-Encoding: chunked\r\n\r\n" + page, "sha1:" + "A" * 32),
        ("metadata", "text/plain", b"a: b", None), ("response", "text/dns", b"20240101\r\n\r\na.b", None)]
    data = b""
    for k, (kind, content, block, digest) in enumerate(records):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{k}>\r\nContent-Type: {content}\r\n" + (f"WARC-Payload-Digest: {digest}\r\n" if digest else "")
        data += gzip.compress(f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
    with open(f"{scratch_dir}/a.warc.gz", "wb") as out:
        out.write(data)
    files = spark.createDataFrame([(f"{scratch_dir}/a.warc.gz", len(data))], "path string, bytes long")
    got = {r["record_id"]: r for r in read_archives(spark, files, range_bytes=200).collect()}
    payloads = [bytes(got[f"<urn:{k}>"]["payload"]) for k in range(len(records))]
    assert payloads == [records[0][2], b"", page, page, page, page, b"a: b", records[7][2]]
    with open(f"{scratch_dir}/b.warc.gz", "wb") as out:
        out.write(gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"))
    with pytest.raises(Exception, match="does not match its digest"):
        read_archives(spark, spark.createDataFrame([(f"{scratch_dir}/b.warc.gz", 150)], "path string, bytes long")).collect()


@pytest.mark.parametrize("weighted", [False, True])
def test_proportions_hold_for_more_sources_than_queues(spark, weighted):
    sources = 1500
    rows = [(4 * s + k, "one two three four five six seven eight nine ten " * 3, f"s{s}") for s in range(sources) for k in range(4)]
    weights = {f"s{s}": 3 if s % 2 else 1 for s in range(sources)} if weighted else None
    packed = pack_documents(documents(spark, rows), TOKENIZER, weights=weights).select("doc_id", "source", "sequence_id", "offset", "length", "doc_tokens").collect()
    assert sum(r["length"] for r in packed) == sum({r["doc_id"]: r["doc_tokens"] for r in packed}.values())
    assert len({(r["sequence_id"], r["offset"]) for r in packed}) == len(packed)
    size, total = packed[0]["doc_tokens"], sum(r["length"] for r in packed)
    until, sent = 0.4 * total, {f"s{s}": 0 for s in range(sources)}
    for r in packed:
        if 2048 * r["sequence_id"] + r["offset"] < until:
            sent[r["source"]] += r["length"]
    for source, tokens in sent.items():  # within a document or a quantum of its share
        share = until * (weights[source] / sum(weights.values()) if weighted else 1 / sources)
        assert abs(tokens - min(share, 4 * size)) <= max(size, 128) + 1


def test_spam_is_found_with_good_labels_only(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    good = [" ".join(rng.choices(words, k=rng.randint(30, 300))).capitalize() + "." for _ in range(600)]
    spam = ["BUY!!! " * rng.randint(10, 60) + " ".join(rng.choices(words[:20], k=rng.randint(5, 50))) for _ in range(600)]
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(good + spam)])
    labels = spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert sum(scores[i] < 0.3 for i in range(600, 1200)) > 500 and sum(scores[i] >= 0.3 for i in range(600)) > 480


@pytest.mark.parametrize("licence, text", [
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
     "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
     "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
     "and/or other materials provided with the distribution.\n3. Neither the name of Foo Inc. nor the names of its\ncontributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission."),
    ("MIT", "# SPDX-License-Identifier: MIT"), ("GPL-3.0", "// SPDX-License-Identifier: GPL-3.0-or-later"), ("MIT", "MIT License\n\nCopyright (c) 2020 A"),
    ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details."),
    ("MIT", "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details."),
    ("CC0-1.0", "CC0 1.0 Universal\n\nStatement of Purpose"), ("CC0-1.0", "To the extent possible under law, Jane Doe has waived all copyright and related or neighboring rights to this work."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"), ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
])
def test_usual_licence_statements(licence, text):
    assert licences_of(sentence_names(f"Some words.\n{text}\nMore words.")) == [licence]


@pytest.mark.parametrize("outer", ['div class="site has-sidebar"', 'div class="layout-no-sidebar"', 'div id="search-enabled"', "form", 'form class="x"'])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_articles_stay_within_any_outer_container(outer, inner):
    page = f"<body><nav>Menu</nav><{outer}><{inner}><h1>Title</h1>{PARAGRAPH * 3}</{inner}></{outer.split()[0]}><footer>End</footer></body>"
    assert main_text(page).startswith("Title\n\nthe quick") and main_text(page).count("the quick") == 3


def test_marked_words_in_a_sentence_stay_and_comments_go():
    page = f"""<article><p>We <span class="share">share</span> things.</p><p><a class="share">Share this</a></p>{PARAGRAPH}<form><label>Name</label></form></article>
    <div id="comments"><article class="comment">{PARAGRAPH}</article></div><div class="site-footer"><p>Imprint</p></div>"""
    assert main_text(page) == f"We share things.\n\n{PARAGRAPH[3:-4]}"


def test_pipeline_stages_take_odd_rows(spark, tiny):
    for docs in (documents(spark), documents(spark, [])):
        for name, stage in corpus_pipeline.STAGES:
            left = stage(spark, docs, tiny)
            rows = left.count()
            assert (rows == 0) == (docs.isEmpty()), name
            if name != "packing":
                assert left.columns == docs.columns and rows <= docs.count()
