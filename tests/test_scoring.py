import math
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chatsift.functions.text import tokenize
from chatsift.jobs.lexicon_jobs import lexicon_for
from chatsift.operators.scoring import score_messages, token_valences, tokenize_messages
from tests import brute_force
from tests.lexicon_fixture import LEXICON, PHRASES


def _phrases(spark):
    return spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(PHRASES)], "id int, message string")


def test_full_method_matches_hand_worked_phrases(spark):
    rows = score_messages(_phrases(spark), LEXICON, "message", "full").orderBy("id").collect()
    for row, (text, pos, neg) in zip(rows, PHRASES):
        assert row.positivity == pytest.approx(pos, abs=1e-6), text
        assert row.negativity == pytest.approx(neg, abs=1e-6), text


def test_basic_method_ignores_context(spark):
    rows = {r.message: r for r in score_messages(_phrases(spark), LEXICON, "message", "basic").collect()}
    # "not" and "very" add nothing without context rules: good = 2 -> P = 3 over 3 + Z.
    assert rows["this is not good"].positivity == pytest.approx(0.5)
    assert rows["this is very good"].positivity == pytest.approx(0.5)
    assert rows["this is good!!"].positivity == pytest.approx(0.6)
    assert rows["thanks :)"].positivity == pytest.approx(1.0)
    assert rows[""].positivity == 0.0 and rows[""].negativity == 0.0


def test_null_and_token_free_text_score_zero(spark):
    df = spark.createDataFrame([(1, None), (2, "a b ! ?"), (3, "   ")], "id int, message string")
    for method in ("basic", "full"):
        for r in score_messages(df, LEXICON, "message", method).collect():
            assert (r.positivity, r.negativity) == (0.0, 0.0)


def test_tokenizer_edges(spark):
    # Emoticons survive, one-letter pieces go, other white space does not split.
    text = "I :) a!  good!!!  x ,, hello​world\tOK\x0bfine"
    got = spark.range(1).select(tokenize(F.lit(text)).alias("t")).first().t
    assert got == brute_force.tokens(text)
    assert ":)" in got and "I" not in got and "hello​world" in got


def test_long_punctuation_takes_no_longer_than_other_text(spark):
    hostile = "a" + "!" * 100_000 + "b good"  # made up
    start = time.monotonic()
    row = score_messages(spark.createDataFrame([(hostile,)], "message string"), LEXICON, "message", "full").first()
    assert row.positivity > 0 and time.monotonic() - start < 10


def test_tokens_and_scores_match_brute_force_on_stored_rows(spark, tiny, odd):
    for base in (tiny, odd):
        lexicon = lexicon_for(spark, base)
        degree = set(lexicon.boosters) | set(lexicon.dampeners)
        msgs = spark.read.parquet(f"{base}/documents.parquet").select(F.col("doc_id").alias("id"), F.col("text").alias("message"))
        feed = spark.read.parquet(f"{base}/indexed_docs.parquet").select(F.col("doc_id").alias("id"), "message")
        for df in (msgs, feed):
            df = df.withColumn("id", F.col("id").cast("string"))
            rows = score_messages(df, lexicon, "message", "basic").collect()
            for r in rows:
                pos, neg = brute_force.basic_scores(r.message, lexicon.valences, degree)
                assert r.positivity == pytest.approx(pos, abs=1e-6), r.message
                assert r.negativity == pytest.approx(neg, abs=1e-6), r.message


def test_token_rows_keep_order_and_valences(spark):
    df = spark.createDataFrame([("k1", "it is kind of good"), ("k2", None)], "k string, message string")
    toks = tokenize_messages(df, ["k"]).orderBy("pos").collect()
    assert [t.token for t in toks] == ["it", "is", "kind", "of", "good"]
    vals = token_valences(df, ["k"], LEXICON).orderBy("pos").collect()
    assert [v.valence for v in vals] == [0.0, 0.0, 0.0, 0.0, 2.0]


def test_scores_are_bounded_and_partitioning_free(spark, tiny):
    lexicon = lexicon_for(spark, tiny)
    docs = spark.read.parquet(f"{tiny}/indexed_docs.parquet").select("doc_id", "message")
    one = {r.doc_id: (r.positivity, r.negativity) for r in score_messages(docs.coalesce(1), lexicon, "message", "full").collect()}
    many = {r.doc_id: (r.positivity, r.negativity) for r in score_messages(docs.repartition(7), lexicon, "message", "full").collect()}
    assert one == many
    for pos, neg in one.values():
        assert 0.0 <= pos <= 1.0 and 0.0 <= neg <= 1.0 and pos + neg <= 1.001
        assert not math.isnan(pos)


def test_capitals_apply_only_with_mixed_case(spark):
    df = spark.createDataFrame([("GOOD day",), ("GOOD DAY",)], "message string")
    rows = {r.message: r.positivity for r in score_messages(df, LEXICON, "message", "full").collect()}
    assert rows["GOOD day"] > rows["GOOD DAY"]


def test_full_method_matches_token_loop_on_stored_rows(spark, tiny, odd):
    for base in (tiny, odd):
        lexicon = lexicon_for(spark, base)
        docs = spark.read.parquet(f"{base}/indexed_docs.parquet").select("doc_id", "message")
        for r in score_messages(docs, lexicon, "message", "full").collect():
            pos, neg = brute_force.full_scores(r.message, lexicon)
            assert r.positivity == pytest.approx(pos, abs=1e-6), r.message
            assert r.negativity == pytest.approx(neg, abs=1e-6), r.message


def test_explained_tokens_match_token_loop(spark, tiny, odd):
    for base in (tiny, odd):
        lexicon = lexicon_for(spark, base)
        docs = spark.read.parquet(f"{base}/indexed_docs.parquet").select("doc_id", "message")
        found = {}
        for r in token_valences(docs, ["doc_id"], lexicon, method="full").collect():
            found.setdefault(r.doc_id, {})[r.pos] = (r.token, r.valence)
        for doc_id, message in docs.collect():
            expected = list(zip(brute_force.tokens(message), brute_force.full_valences(message, lexicon)))
            rows = [found.get(doc_id, {}).get(k) for k in range(len(expected))]
            assert len(found.get(doc_id, {})) == len(expected)
            assert [t for t, _ in rows] == [t for t, _ in expected], message
            assert [v for _, v in rows] == pytest.approx([v for _, v in expected]), message


def test_one_word_idiom_and_unlisted_never(spark):
    lexicon = replace(LEXICON, negators=frozenset({"not"}), idioms={"good": -1.0})
    texts = ["good day", "never so happy", "not happy"]
    rows = token_valences(spark.createDataFrame([(t,) for t in texts], "message string"), ["message"], lexicon, method="full").collect()
    found = {(r.message, r.token): r.valence for r in rows}
    assert found["good day", "good"] == -1.0
    assert found["never so happy", "happy"] == pytest.approx(2.5 + 0.293)
    assert found["not happy", "happy"] == pytest.approx(2.5 * -0.74)


def test_full_method_matches_token_loop_on_fixture_phrases():
    for text, pos, neg in PHRASES:
        assert brute_force.full_scores(text, LEXICON) == (pytest.approx(pos, abs=1e-6), pytest.approx(neg, abs=1e-6))


def test_scoring_builds_no_row_of_neighbours_for_each_token(spark):
    for method in ("basic", "full"):
        plan = score_messages(_phrases(spark), LEXICON, "message", method)._jdf.queryExecution().optimizedPlan().toString()
        assert "arrays_zip" not in plan, method


def test_costly_steps_run_only_where_they_can_change_something(spark):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    pieces = plan(_phrases(spark).select(tokenize(F.col("message"))))
    assert "RLIKE" in pieces.upper() and pieces.upper().index("RLIKE") < pieces.index("trim(")  # punctuation is looked for before it is cut off
    context = plan(score_messages(_phrases(spark), LEXICON, "message", "full"))
    assert "modifiers, CASE WHEN" in context  # no row of modifiers for words without any before them


def test_explained_valences_are_zero_but_for_the_words_that_count(spark):
    # Made-up words, many enough to lie in all of the small maps, some beyond ASCII.
    words = {f"w{i}é" if i % 3 == 0 else f"w{i}": (i % 80 - 40) / 10 for i in range(3000)}
    text = " ".join(["the", *words, "end"])
    df = spark.createDataFrame([(1, text), (2, "the end")], "id int, message string")
    for method in ("basic", "full"):
        rows = token_valences(df, ["id"], replace(LEXICON, valences=words), method=method).where("id = 1 or valence = 0").collect()
        assert {r.token: r.valence for r in rows if r.id == 1} == pytest.approx({"the": 0.0, **words, "end": 0.0})
        assert sorted((r.pos, r.token) for r in rows if r.id == 2) == [(0, "the"), (1, "end")]


def test_basic_scoring_keeps_the_word_list_out_of_the_plan(spark):
    plan = score_messages(_phrases(spark), LEXICON, "message", "basic")._jdf.queryExecution().optimizedPlan().toString()
    assert not [word for word in LEXICON.valences if word in plan.split("LocalRelation")[0].split("LogicalRDD")[0]]
