"""Filter audits, text rules and hard negatives against plain Python versions, on odd rows and on empty tables."""

import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatsift.llm.filter_audit import audit_filters
from chatsift.llm.hard_negatives import exact_products, mine_hard_negatives
from chatsift.llm.text_rules import judge_texts, with_base_counts
from tests.llm.odd_rows import SENTENCE, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Texts with few and many words, repetition, capitals, symbols and copies; made up for the tests."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n ", "é" * 3, "  x", SENTENCE, SENTENCE, "A B C " * 80, "a | b " * 150, "Same\nSame\n\n\nsame\n Same\nSame", "to be " * 9000]
    for n in (7, 8, 9, 16, 17, 50, 199, 200, 201, 400, 2000):
        texts += [" ".join(rng.choices(words, k=n)), "\n".join(rng.choices(words[:5], k=n)), " ".join(rng.sample(words * 8, n)).upper()]
        run = " ".join(rng.choices(words, k=n))
        texts += [f"{run} and {run}", f"{run}  {run[: n * 2]}\n{run}", f"{run} $ # < >"]
    return texts + texts[10:25]


def failures(rows):
    """The filters that each (id, text) fails, by loops over all rows."""
    failed = []
    for i, text in rows:
        t = text or ""
        words = WORD.findall(t)
        own = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
               "D": bool(re.search(r"[#$%&*|]", t)), "E": i is not None and any(j is not None and j < i and (u or "") == t for j, u in rows)}
        failed.append({name for name, fails in own.items() if fails})
    return failed


def test_audit_matches_filters_run_one_by_one(spark):
    rows = [(i, t) for i, t in enumerate(made_up_texts())] + [(None, SENTENCE), (3, "é" * 3), (5, "another text")]
    parts = [("a", "b", None)[k % 3] for k in range(len(rows))]
    docs = documents(spark, [(i, t, p) for (i, t), p in zip(rows, parts)])
    said = [(i, i % 2, i % 3 == 0) for i in range(0, 70, 2)] + [(4, 1, 0), (4, None, None), (1000, 1, 1)]
    labels = spark.createDataFrame([(i, q, None if x is None else int(x)) for i, q, x in said], "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in said if q == 1}, {i for i, _, x in said if x}
    failed, expected, shares = failures(rows), [], {}
    for part in ("a", "b", ""):
        own = [(i, f) for (i, _), f, p in zip(rows, failed, parts) if (p or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                fails = [f for _, f in own if name in f]
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                expected.append((part, "".join(order), step, len(left), len(gone), len(fails) - len(gone), sum(len(f) == 1 for f in fails),
                                 sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)))
    got = [tuple(r) for r in audit_filters(docs, labels).collect()]
    assert sorted(r[:9] for r in got) == sorted(expected)
    assert all(r[9] == shares[r[0], r[1][r[2] - 1]] for r in got)
    assert audit_filters(docs.limit(0), labels).count() == 0


def base_counts(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    number = {}
    for run in runs:
        number[run] = number.get(run, 0) + 1
    repeated = {i + k for i, run in enumerate(runs) if number[run] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), n < 20 or 100 * len(repeated) > 30 * n)


def test_base_counts_match_plain_loops(spark):
    rows = list(enumerate(made_up_texts()))
    got = with_base_counts(documents(spark, [(i, t, "a") for i, t in rows]).drop("n_words")).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in got} == {i: base_counts(t) for i, t in rows}


def test_texts_unlike_their_language_are_left_out(spark):
    rng = random.Random(4)
    common, rare = "the of and to in is that it was for on are with as his they at be this from".split(), [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    prose = lambda n: " ".join(rng.choice(common if rng.random() < 0.3 else rare) for _ in range(n)).capitalize() + "."
    strange = {1000: " | ".join(rng.choices(rare, k=300)), 1001: prose(300).upper(), 1002: prose(300).replace(" ", "%$ "), 1003: None, 1004: "Short."}
    rows = [(i, prose(rng.randint(40, 600)), "en" if i % 2 else None) for i in range(200)] + [(i, t, "en") for i, t in strange.items()]
    rows += [(2000 + i, strange[1001], "en") for i in range(60)]  # a third of the language are copies of one odd text
    docs = documents(spark, rows).withColumnRenamed("source", "lang")
    kept = {r["doc_id"] for r in judge_texts(docs).where("kept").collect()}
    assert kept == set(range(200))
    assert judge_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size, largest", [(1, 10**6), (8, 3), (64, 300), (700, 10_000), (4096, 90_000)])
def test_products_are_exact(size, largest):
    rng = np.random.default_rng(size)
    left, right = rng.integers(-largest, largest + 1, (20, size)), rng.integers(-largest, largest + 1, (30, size))
    left[0] = right[0] = largest
    right[1] = -largest
    assert (exact_products(left, right) == left @ right.T).all()


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(3, 6))
    rows = [(i, int(i % 4), [float(x) for x in (centres[i % 3] + rng.normal(size=6) / 2).round(1)]) for i in range(600)]
    rows += [(1000 + i, i % 5, rows[7][2]) for i in range(60)]  # ties
    odd = [(2000, 1, None), (2050, None, [1.0] * 6), (2100, 1, [None] * 6), (2150, 2, [float("nan")] * 6), (None, 1, [1.0] * 6), (2200, 77, [1.0] * 6), (2250, 1, [2.0] * 3)]
    table = spark.createDataFrame([(i, v, y) for i, y, v in rows + odd], "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    got = sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 50 == 0, block_rows=200).collect()))
    ids, labels, parts = (np.array(x) for x in zip(*rows, (2200, 77, [1.0] * 6)))
    parts = np.floor(parts * 256).astype(np.int64)
    expected = []
    for a in np.flatnonzero(ids % 50 == 0):
        scores = parts @ parts[a]
        order = [j for j in np.lexsort((ids, -scores)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            hard = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            expected += [(int(ids[a]), int(ids[p]), n, int(ids[j]), int(scores[p]), int(scores[j])) for n, j in enumerate(hard, 1)]
    assert got == sorted(expected) and len(got) > 50
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    twice = mine_hard_negatives(table.where("vec_id < 300").union(table.where("vec_id < 300")), F.col("vec_id") % 50 == 0)
    assert twice.groupBy("anchor_id", "positive_id").count().where("count > 6").count() == 0
