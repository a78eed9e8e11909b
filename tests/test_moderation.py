import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chatsift.functions.sentiment import with_full_scores
from chatsift.operators import moderation as mod
from tests.lexicon_fixture import LEXICON

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
T1 = dt.datetime(2024, 1, 1, 0, 0, 15)

# Scored rows: (id, batch, platform, userId, groupId, positivity, negativity).
ROWS = [
    ("1", T0, "telegram", "u1", "g1", 0.0, 0.75),
    ("2", T0, "telegram", "u1", "g1", 0.0, 0.5),
    ("3", T0, "telegram", "u1", "g2", 0.5, 0.0),
    ("4", T0, "telegram", "u2", "g1", 0.5, 0.25),
    ("5", T0, "telegram", "u3", "g1", 0.25, 0.25),
    ("6", T0, "telegram", None, "g1", 0.0, 1.0),
    ("7", T0, "telegram", "u4", "g1", 0.0, 0.75),
    ("8", T0, "webchat", "u4", "g9", 0.25, 0.0),
    ("9", T0, None, "u5", None, 0.0, 0.5),
    ("10", T0, "telegram", "u6", "g1", 0.1, 0.3),
    ("11", T0, "telegram", "u6", "g1", 0.2, 0.0),
    ("12", T1, "telegram", "u1", "g1", 0.25, 0.0),
]


def _scored(spark):
    return spark.createDataFrame(
        ROWS,
        "doc_id string, batch_ts timestamp, platform string, userId string, groupId string, "
        "positivity float, negativity float",
    )


def test_decisions_and_actions(spark):
    scored = _scored(spark)
    decisions = mod.message_user_sentiment(scored)
    assert decisions.count() == 11
    actions = mod.moderate(scored)
    ids = sorted(r.doc_id for r in actions.collect())
    assert ids == sorted(["1", "2", "3", "7", "8", "9", "10", "11"])
    assert {r.message for r in actions.collect()} == {"ban"}
    assert mod.distinct_ban_actions(actions).count() == 6
    row9 = actions.where("doc_id = '9'").first()
    assert row9.platform is None and row9.groupId is None and row9.userId == "u5"


def test_means_are_per_batch_and_null_users_separate(spark):
    scored = _scored(spark)
    pos = {(r.batch_ts, r.userId): r.avg_positivity for r in mod.user_avg_positivity(scored).collect()}
    assert (T0, None) in pos and pos[(T1, "u1")] == 0.25
    assert mod.user_sentiment(scored).where(F.col("userId").isNull()).count() == 0
    flagged = {(r.batch_ts, r.userId): r.n_messages for r in mod.flagged_users(scored).collect()}
    assert flagged == {(T0, "u1"): 3, (T0, "u4"): 2, (T0, "u5"): 1, (T0, "u6"): 2}


def test_platform_scoped_users(spark):
    scored = _scored(spark)
    decisions = mod.message_user_sentiment(scored, key=["platform", "userId"])
    actions = mod.ban_actions(mod.flag_negative_users(decisions))
    ids = sorted(r.doc_id for r in actions.collect())
    # u4 on telegram alone is negative; u5 has no platform; u4 on webchat is positive.
    assert ids == sorted(["1", "2", "3", "7", "10", "11"])


def test_join_form_equals_window_form(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/indexed_docs.parquet").withColumn("batch_ts", F.col("timestamp"))
    joined = mod.message_user_sentiment(docs)
    w = Window.partitionBy("batch_ts", "userId")
    windowed = docs.where(F.col("userId").isNotNull()).select(
        "doc_id", "batch_ts", "userId",
        F.avg(F.col("negativity").cast("double")).over(w).alias("avg_negativity"),
        F.avg(F.col("positivity").cast("double")).over(w).alias("avg_positivity"),
        "platform", "groupId",
    )
    a = {r.doc_id: r for r in joined.collect()}
    b = {r.doc_id: r for r in windowed.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert abs(a[k].avg_negativity - b[k].avg_negativity) < 1e-12
        assert abs(a[k].avg_positivity - b[k].avg_positivity) < 1e-12


def test_actions_equal_messages_of_flagged_users(spark, odd):
    docs = spark.read.parquet(f"{odd}/indexed_docs.parquet").withColumn("batch_ts", F.col("timestamp"))
    flagged = mod.flagged_users(docs)
    expected = flagged.agg(F.sum("n_messages")).first()[0] or 0
    assert mod.moderate(docs).count() == expected


def test_messages_of_a_hot_user_are_split_over_tasks(spark, scratch_dir):
    spark.range(60_000).selectExpr(
        "id as doc_id", "timestamp'2026-06-01' as batch_ts", "if(id % 10 = 0, cast(id as string), 'hot') as userId", "'web' as platform", "uuid() as groupId",
        "cast(0.1 as float) as positivity", "cast(0.2 as float) as negativity").write.parquet(f"{scratch_dir}/scored")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        decisions = mod.message_user_sentiment(spark.read.parquet(f"{scratch_dir}/scored"))
        assert len(decisions.collect()) == 60_000
        assert "skew=true" in decisions._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_margin_with_the_best_agreement(spark):
    rng = random.Random(6)
    texts = [(lang, rng.randint(0, 1), rng.randint(0, 60) / 1000, rng.randint(0, 90) / 1000) for lang in ("en", None) for _ in range(60)]
    texts += [("de", 0, 0.0, 0.5), ("fr", 1, 0.5, 0.0), ("es", 1, 0.0, 1.0), ("es", 0, 0.0, 0.999)]

    def counts(lang, m):
        own = [(t, round(1000 * n) - round(1000 * p) > m) for name, t, p, n in texts if name == lang]
        hit, wrong, missed = (sum(x == y for x in own) for y in ((1, True), (0, True), (1, False)))
        return 2 * hit / (2 * hit + wrong + missed), -m, hit, wrong, missed

    got = {r.lang: tuple(r)[1:] for r in mod.tune_ban_margin(spark.createDataFrame(texts, "lang string, toxic int, positivity float, negativity float")).collect()}
    for lang in ("en", None, "fr", "es"):
        f1, m, *rest = max(counts(lang, m) for m in range(1001))
        assert got.pop(lang) == (sum(t[0] == lang for t in texts), -m, f1, counts(lang, 0)[0], *rest)
    assert got == {"de": (1, *[None] * 6)}


def test_words_behind_wrong_bans(spark):
    score = lambda rows: with_full_scores(spark.createDataFrame(rows, "lang string, toxic int, text string"), "text", LEXICON, keep_token_arrays=True)
    rows = [("en", 0, "Bad bad day"), ("en", 0, "bad but great great love"), ("en", 1, "BAD"), ("en", 1, "hate"), (None, 0, "it is not great"), ("en", 0, None)]
    assert sorted(map(tuple, mod.misleading_words(score(rows)).collect()), key=str) == sorted([("en", "bad", 1, 1), (None, "great", 1, 0)], key=str)


def test_trends_of_chats(spark):
    table = lambda rows: spark.createDataFrame([(g, float(p), float(n)) for g, p, n in rows], "groupId string, positivity float, negativity float")
    before, now = table([("a", 0, 1), ("a", 1, 0), ("b", 0, 1)]), table([("a", 0, 1), ("a", 0, 1), ("a", 0, 0), ("c", 1, 1)])
    assert sorted(map(tuple, mod.chat_trends(before, now).collect())) == [("a", 2, 3, 0.5, 2 / 3, 2 / 3 - 0.5), ("b", 1, 0, 1.0, None, None), ("c", 0, 1, None, 0.0, None)]
