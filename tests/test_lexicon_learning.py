import pytest
from pyspark.sql import functions as F

from chatsift.jobs.lexicon_jobs import learn_lexicon
from chatsift.operators.lexicon import lexicon_entries
from chatsift.operators.lexicon_learning import latest_batches, learn_valences, score_correlation
from chatsift.sources.tables import read_index_documents, read_rules_table
from tests import brute_force

DOCS = "doc_id string, message string, positivity float, negativity float, timestamp timestamp"
RULES = "phrase string, kind string, valence double"


def test_learned_words_score_held_out_messages(spark, odd, data_root):
    for base in (odd, str(data_root / "sf0.01")):
        learned = learn_lexicon(spark, base)
        assert lexicon_entries(learned).count() == learned.count() == learned.select("token").distinct().count()
        docs, valences = read_index_documents(spark, base), {r.token: r.valence for r in learned.collect()}
        degree = {r.phrase for r in read_rules_table(spark, base).where("kind in ('booster', 'dampener')").collect()}
        held_out = docs.where(latest_batches(docs)).toPandas()
        scores = [brute_force.basic_scores(m, valences, degree) for m in held_out.message]
        held_out["new"] = [p - n for p, n in scores]
        stored = held_out.positivity.astype(float) - held_out.negativity.astype(float)
        correlation = held_out.new.corr(stored)
        assert len(held_out) >= 200 and correlation > 0.7
        assert score_correlation(docs.where(latest_batches(docs)), learned) == pytest.approx(correlation, abs=0.01)


def test_held_out_messages_teach_nothing(spark, odd):
    docs = read_index_documents(spark, odd)
    latest = latest_batches(docs)
    other = docs.withColumn("message", F.when(latest, F.lit("made up")).otherwise(F.col("message")))
    learned = [learn_valences(d.where(~latest), read_rules_table(spark, odd)).orderBy("token").collect() for d in (docs, other)]
    assert learned[0] == learned[1] and learned[0]


def test_clear_words_are_learned_and_modifiers_left_out(spark):
    rows = [(str(k), text, p, n, None) for k, (text, p, n) in enumerate(6 * [("very good day", 0.6, 0.0), ("very BAD day!", 0.0, 0.7), (None, 0.0, 0.0)])]
    rules = spark.createDataFrame([("very", "booster", None)], RULES)
    learned = {r.token: r.valence for r in learn_valences(spark.createDataFrame(rows, DOCS), rules).collect()}
    assert learned == {"good": pytest.approx(0.2), "bad": pytest.approx(-0.4)}


def test_no_documents_teach_no_words(spark):
    docs, rules = spark.createDataFrame([], DOCS), spark.createDataFrame([], RULES)
    assert docs.where(latest_batches(docs)).count() == learn_valences(docs, rules).count() == 0
