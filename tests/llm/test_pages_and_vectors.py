"""Operators on web pages and vectors against plain Python versions, on odd rows and on empty tables."""

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chatsift.llm.html_text import extract_main_text, main_text
from chatsift.llm.url_filters import address_of, judge_urls, resolved
from chatsift.llm.vector_search import nearest_by_product
from chatsift.llm.warc import MAGIC, archive_pages, own_records, parsed, read_archives, record, write_archives
from tests.llm.odd_rows import SENTENCE, documents

PAGES = "page_id long, url string, html string, text int, verdict int, first int"


def pages(spark, rows):
    """Pages with extra columns whose names clash with those that operators add; made up for the tests."""
    return spark.createDataFrame([(*r, 0, 0, 0) for r in rows], PAGES)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    sound = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(700, 8)).round(1))]
    sound += [(1000 + i, sound[5][1]) for i in range(40)]  # ties
    odd = [(2000, None), (2100, []), (2200, [None] * 8), (2300, [float("nan")] * 8), (2400, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(sound + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = sorted(map(tuple, nearest_by_product(table, F.col("vec_id") % 50 == 0, block_rows=200).collect()))
    ids, scaled = np.array([i for i, _ in sound]), np.floor(np.array([v for _, v in sound]) * 1024)
    expected = []
    for k in np.flatnonzero(ids % 50 == 0):
        products = scaled @ scaled[k]
        order = [j for j in np.lexsort((ids, -products)) if j != k][:10]
        expected += [(int(ids[k]), n + 1, int(ids[j]), int(products[j])) for n, j in enumerate(order)]
    assert got == sorted(expected)
    assert nearest_by_product(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    rows = [(1, "http://a.b/é\r\nx", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://a.b/2", None), (4, "http://a.b/3", ""),
            (5, "http://a.b/4", "WARC/1.0\r\n\r\n" + "é" * 70_000), (9, "http://a.b/5", "<p>same</p>")]
    got = {r["page_id"]: r for r in archive_pages(pages(spark, rows)).collect()}
    payloads = {i: (h or "").encode() for i, _, h in rows}
    last = {p: max(i for i, q in payloads.items() if q == p) for p in payloads.values()}
    for page, payload in payloads.items():
        first = last[payload]
        row = got[page]
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == page else ("revisit", first))
        assert row["payload_bytes"] == len(payload) and row["payload"] == (payload if first == page else None)
    files = write_archives(pages(spark, rows), f"{scratch_dir}/warc")
    assert read_archives(spark, files, range_bytes=100).count() == len(rows)
    assert archive_pages(pages(spark, [])).count() == 0


@pytest.mark.parametrize("step", [1, 7, 100, 5000])
def test_each_record_belongs_to_one_range(step):
    noise = np.random.default_rng(2).integers(0, 256, 3000, dtype=np.uint8).tobytes() + MAGIC
    data = b"".join(record(i, f"http://x/{i}", noise * (i % 3), None, "2020-01-01T00:00:00Z") for i in range(12))
    found = [parsed(r)["record_id"] for a in range(0, len(data), step) for r in own_records(io.BytesIO(data), len(data), a, a + step)] if step > 1 else [
        parsed(r)["record_id"] for a in (0, 1, 2) for r in own_records(io.BytesIO(data), len(data), a, a + 1 if a < 2 else len(data))]
    assert found == [f"<urn:page:{i}>" for i in range(12)]


def test_blocks_reach_aliases_but_not_allowed_addresses(spark):
    rules = [("block", "bad.org", "/"), ("allow", "good.com", "/"), ("block", "good.com", "/x/")]
    canonical = '<link href="{}" rel=canonical>'
    rows = [
        (1, "http://Bad.org/a", ""), (2, "https://alias.net/1", canonical.format("http://bad.org/a")), (3, "http://good.com/1?utm_source=q", ""),
        (4, "http://far.net/#top", ""), (5, "http://free.net/", None), (6, None, ""), (7, "no address", ""), (8, "http://good.com/x/1", ""),
        (9, "http://bad.organic/", '<meta content="0; url=http://free.net/2" http-equiv="refresh">'), (9, "http://sub.bad.org", ""), (10, "https://far.net/", ""),
    ]
    moved = spark.createDataFrame([("http://far.net/", "https://alias.net/1"), ("http://good.com/1", "http://far.net/"), (None, "http://bad.org/")], "url string, target string")
    got = sorted((r["page_id"], r["host"], r["rule"] or "", r["verdict"]) for r in judge_urls(pages(spark, rows), rules, moved).collect())
    assert got == sorted([
        (1, "bad.org", "bad.org/", "block"), (2, "alias.net", "", "block"), (3, "good.com", "good.com/", "allow"), (4, "far.net", "", "block"),
        (5, "free.net", "", "allow"), (6, "", "", "allow"), (7, "", "", "allow"), (8, "good.com", "good.com/x/", "block"),
        (9, "bad.organic", "", "allow"), (9, "sub.bad.org", "", "allow"), (10, "far.net", "", "block"),
    ])
    assert judge_urls(pages(spark, []), rules).count() == 0


def test_blocks_reach_pages_with_relative_links(spark):
    rows = [
        (1, "http://a.com/old", '<meta http-equiv=refresh content="0; url=/en/x">'), (2, "http://b.com/old", '<link rel=canonical href="//a.com/en/y">'),
        (3, "http://c.com/", '<link rel="canonical" href="http://a.com/q?x=1&amp;y=2">'), (4, "http://a.com/q?x=1&y=2", '<link rel=canonical href="en/z">'),
        (5, "http://a.com/fr/x", '<link rel=canonical href="y">'),
    ]
    moved = spark.createDataFrame([("http://a.com/moved/", "../en/x")], "url string, target string")
    got = judge_urls(pages(spark, [*rows, (6, "http://a.com/moved/", None)]), [("block", "a.com", "/en/")], moved).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "block"}


def test_targets_resolve_as_in_browsers(spark):
    base = "http://a.b/c/d?q=1"
    targets = ["g", "./g", "g/", "/g", "//g/h", "?y", "#s", "../g", "../../../g", "..", "g?y=../x", "/g?next=http://x/", "https://x/y", "mailto:a@b"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in targets], "t string").select(resolved(F.col("t"), F.lit(base))).collect()]
    assert got == ["http://a.b/c/g", "http://a.b/c/g", "http://a.b/c/g/", "http://a.b/g", "http://g/h", "http://a.b/c/d?y", base, "http://a.b/g",
                   "http://a.b/g", "http://a.b/", "http://a.b/c/g?y=../x", "http://a.b/g?next=http://x/", "https://x/y", None]


def test_address_drops_tracking_only(spark):
    urls = ["http://A.b/C?utm_source=x&page=2&ref=y#z", "https://a.b/C?page=2", "a.b", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(address_of(F.col("url"))).collect()]
    assert got == ["a.b/C?page=2", "a.b/C?page=2", None, None]


def test_main_text_leaves_out_what_stands_beside():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header><nav><ul><li>One<li>Two</ul></nav>
    <div class="cookie-notice">We use cookies, a long and wordy notice about all the things that we do with them every day.</div>
    <article><header><h1>A &amp; B</h1></header><p><b>First   line<br>goes on.<p>Short.</p><script>var a = "<p>no</p>";</script>
    <p>A longer paragraph with enough words to look like an article, and then some more.</p><aside>Beside</aside>
    <form><label>Name</label></form></article><section id="comments"><p>I disagree with all of this, at some length, as readers do.</p></section>
    <footer>&copy; me</footer></body>"""
    assert main_text(page) == (
        "A & B\n\nFirst line goes on.\n\nShort.\n\nA longer paragraph with enough words to look like an article, and then some more.")
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == ""


def test_link_lists_are_no_content():
    links = "".join(f"<a href=/{i}><i>go</i></a> " for i in range(30))
    text = "A page without any of the newer elements still has long lines of text with few tags in them. " * 4
    assert main_text(f"<body><div>{links}</div><div><p>{text}</p><p>End.</p></div><div>{links}</div>") == f"{text.strip()}\n\nEnd."


def test_articles_stay_whole_whatever_containers_they_hold():
    long, short = "Long paragraphs hold many words for each of their few tags. " * 5, "Short <b>one</b> <i>here</i>."
    page = f"""<body><div><a href=/>Home</a> <a href=/a>All</a></div><main><h1>Title</h1><article><h2>Heading</h2><div><p>{long}</p></div>
    <section><p>{short}</p></section><table><tr><td>Cell</td><td>7</td></tr></table></article></main><article><div>{short}</div></article></body>"""
    assert main_text(page).split("\n\n") == [
        "Title", "Heading", long.strip(), "Short one here.", "Cell", "7", "Short one here."]
    assert main_text(f"<article><table><tr><td>Cell<td>7</table></article><div>{long}</div>").startswith("Cell\n\n7")


def test_nearly_even_sections_all_stay():
    assert main_text(f"<html><body><div><p>{'a' * 200}</p></div><div><p>{'b' * 190}</p></div>") == f"{'a' * 200}\n\n{'b' * 190}"


def test_pages_without_html(spark):
    got = extract_main_text(pages(spark, [(1, None, None), (2, None, "<p>é x</p>"), (2, None, "<p>é x</p>")])).collect()
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in got) == [(1, "", 0), (2, "é x", 3), (2, "é x", 3)]
    assert extract_main_text(pages(spark, [])).count() == 0


def test_pipeline_passes_documents_on(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, tiny)
        assert after.schema == docs.schema
        assert 0 < after.count() <= left.count()
        left = after
    packed = corpus_pipeline.STAGES[-1][1](spark, left, tiny)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in left.select("doc_id").collect()}


def test_one_row_of_each_group_stays(spark, tiny):
    other, third = "Nothing here is like the rest of them at all.", "Rain fell on seven quiet towns by the sea last week."
    rows = [(7, SENTENCE, "a"), (7, SENTENCE, "a"), (None, SENTENCE, "a"), (9, SENTENCE, "b"), (9, other, "b"), (None, third, "c"), (None, third, "c")]
    left = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), tiny)
    assert sorted((r["text"], r["doc_id"]) for r in left.collect()) == sorted([(SENTENCE, 7), (other, 9), (third, None)])
