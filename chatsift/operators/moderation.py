"""Per-batch user sentiment and ban decisions.

The input is a table of scored messages with a batch column (``scope``), a
user key and routing fields. Averages cover one batch only; nothing is
remembered across batches, so a user can be banned again in the next one.

Plan shape: the means are an aggregate on (batch, user) with partial
aggregation before the shuffle, so a hot user or a hot chat costs one partial
row per task, not one task holding all its rows. The means are joined back to
each message's routing fields on (batch, user); rows without a user id are
removed before any shuffle (they are never banned and would form one large
null group). The means are written first. So Spark knows their size and broadcasts them
when they are small, and otherwise can split the messages of a hot user over
several tasks, which it does not do when both sides come from one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsift.schemas import ROUTING_FIELDS
from chatsift.session import written

BAN = "ban"


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _known(key: list[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def user_avg_positivity(scored: DataFrame, scope: str | Sequence[str] = "batch_ts", key="userId") -> DataFrame:
    """Mean positivity per user and batch; documents with a null user form one group."""
    groups = _as_list(scope) + _as_list(key)
    return scored.groupBy(*groups).agg(F.avg(F.col("positivity").cast("double")).alias("avg_positivity"))


def user_avg_negativity(scored: DataFrame, scope: str | Sequence[str] = "batch_ts", key="userId") -> DataFrame:
    """Mean negativity per user and batch; documents with a null user form one group."""
    groups = _as_list(scope) + _as_list(key)
    return scored.groupBy(*groups).agg(F.avg(F.col("negativity").cast("double")).alias("avg_negativity"))


def user_means(scored: DataFrame, scope: str | Sequence[str] = "batch_ts", key="userId") -> DataFrame:
    """Both means and the message count per (batch, user) for users with an id.

    The scores are FLOATs widened to double and never rounded before the
    comparison that flags a user.
    """
    key = _as_list(key)
    groups = _as_list(scope) + key
    return (
        scored.where(_known(key))
        .groupBy(*groups)
        .agg(
            F.avg(F.col("negativity").cast("double")).alias("avg_negativity"),
            F.avg(F.col("positivity").cast("double")).alias("avg_positivity"),
            F.count(F.lit(1)).alias("n_messages"),
        )
    )


def user_sentiment(scored: DataFrame, scope: str | Sequence[str] = "batch_ts", key="userId") -> DataFrame:
    """Both mean scores side by side per (batch, user), for users with an id."""
    groups = _as_list(scope) + _as_list(key)
    return user_means(scored, scope, key).select(*groups, "avg_negativity", "avg_positivity")


def project_routing(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Routing fields of each message (platform, userId, groupId); repeats kept."""
    return scored.select(*keep, *ROUTING_FIELDS)


def message_user_sentiment(
    scored: DataFrame,
    scope: str | Sequence[str] = "batch_ts",
    ids: Sequence[str] = ("doc_id",),
    key="userId",
) -> DataFrame:
    """Decision rows: each message of a known user with that user's batch means.

    Columns: ids, scope, key, avg_negativity, avg_positivity, then the routing
    fields that are not part of the key.
    """
    scope, key = _as_list(scope), _as_list(key)
    routing = [c for c in ROUTING_FIELDS if c not in key]
    means = written(scored.sparkSession, user_means(scored, scope, key).drop("n_messages"), "user-means")
    messages = scored.where(_known(key)).select(*ids, *scope, *key, *routing)
    joined = messages.join(means, scope + key, "inner")
    return joined.select(*ids, *scope, *key, "avg_negativity", "avg_positivity", *routing)


def negative_on_balance() -> Column:
    """The ban rule: mean positivity strictly below mean negativity; ties pass."""
    return F.col("avg_positivity") < F.col("avg_negativity")


def flag_negative_users(decisions: DataFrame) -> DataFrame:
    """Decision rows of users flagged in their batch; all their messages stay."""
    return decisions.where(negative_on_balance())


def flag_log_line() -> Column:
    """The operator's log line for a flagged row, naming the user. Monitoring reads this text."""
    return F.concat(F.lit("User "), F.col("userId"), F.lit(": La negativita' supera la positivita'"))


def flag_log_lines(flagged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One log line per flagged decision row."""
    return flagged.select(*keep, flag_log_line().alias("value"))


def ban_actions(flagged: DataFrame, ids: Sequence[str] = ("doc_id",), scope: str | Sequence[str] = "batch_ts") -> DataFrame:
    """One ``ban`` action per flagged decision row, routed to the message's chat."""
    return flagged.select(
        *ids, *_as_list(scope), "platform", "userId", F.lit(BAN).alias("message"), "groupId"
    )


def moderate(
    scored: DataFrame,
    scope: str | Sequence[str] = "batch_ts",
    ids: Sequence[str] = ("doc_id",),
    key="userId",
) -> DataFrame:
    """Scored messages to ban actions: decision rows, the rule, the action shape."""
    decisions = message_user_sentiment(scored, scope, ids, key)
    return ban_actions(flag_negative_users(decisions), ids, scope)


def distinct_ban_actions(actions: DataFrame, scope: str | Sequence[str] = "batch_ts") -> DataFrame:
    """Actions with repeats removed within each batch (nulls equal to nulls)."""
    return actions.select(*_as_list(scope), "platform", "userId", "message", "groupId").distinct()


def flagged_users(scored: DataFrame, scope: str | Sequence[str] = "batch_ts", key="userId") -> DataFrame:
    """Each user flagged in a batch, once, with both means and the message count."""
    groups = _as_list(scope) + _as_list(key)
    return (
        user_means(scored, scope, key)
        .where(negative_on_balance())
        .select(*groups, "avg_positivity", "avg_negativity", "n_messages")
    )


def review_bans(scored: DataFrame, scope: str = "batch_ts") -> DataFrame:
    """Compares the ban rule on stored scores (old_positivity, old_negativity) with that on new ones.

    One row per (batch, user) that either flags: upheld (both), lifted (stored only) or added (new only).
    """
    mean = lambda name: F.avg(F.col(name).cast("double"))
    means = scored.where(_known(["userId"])).groupBy(scope, "userId").agg(
        F.count("*").alias("n_messages"), (mean("old_positivity") < mean("old_negativity")).alias("stood"),
        mean("positivity").alias("new_positivity"), mean("negativity").alias("new_negativity"))
    stands = F.col("new_positivity") < F.col("new_negativity")
    verdict = F.when(F.col("stood") & stands, "upheld").when(F.col("stood"), "lifted").when(stands, "added")
    return means.select(scope, "userId", verdict.alias("verdict"), "n_messages", "new_positivity", "new_negativity").where("verdict is not null")


def ban_rule_accuracy(scored: DataFrame) -> DataFrame:
    """Per lang, how the ban rule does on texts labelled toxic (1) or harmless (0), each as a user's only message."""
    banned = F.col("positivity") < F.col("negativity")
    number = lambda which: F.count(F.when(which, 1))
    counts = scored.groupBy("lang").agg(
        F.count("*").alias("n_documents"), number(banned & (F.col("toxic") == 1)).alias("true_bans"),
        number(banned & (F.col("toxic") == 0)).alias("false_bans"), number(~banned & (F.col("toxic") == 1)).alias("missed"))
    return counts.withColumn("precision", F.try_divide("true_bans", F.col("true_bans") + F.col("false_bans"))).withColumn(
        "recall", F.try_divide("true_bans", F.col("true_bans") + F.col("missed")))


def misleading_words(scored: DataFrame) -> DataFrame:
    """Per lang, the words that pushed harmless texts over the ban rule, and how many texts of either kind they did so for.

    ``scored`` holds lang, toxic (0 or 1), both scores, and tokens and valences as full scoring leaves them.
    """
    hostile = F.filter(F.arrays_zip(F.col("tokens").alias("token"), F.col("valences").alias("valence")), lambda t: t["valence"] < 0)
    words = F.array_distinct(F.transform(hostile, lambda t: F.lower(t["token"])))
    # Conditions come after the words, as Spark would otherwise score the texts again to test them first.
    blamed = scored.select("lang", "toxic", F.when(F.col("positivity") < F.col("negativity"), words).alias("words"))
    blamed = blamed.select("lang", "toxic", F.explode_outer("words").alias("word")).where("word is not null")
    return blamed.groupBy("lang", "word").agg(
        F.count_if(F.col("toxic") == 0).alias("false_bans"), F.count_if(F.col("toxic") == 1).alias("true_bans")).where("false_bans > 0")


def tune_ban_margin(scored: DataFrame) -> DataFrame:
    """Per lang, the margin (thousandths) by which negativity should exceed positivity for bans to agree best with the labels.

    Only counts by lang and difference of the scores are compared, at most a thousand for each lang: results change only at margins that some
    text reaches. ``f1`` is the harmonic mean of precision and recall; the smallest of equally good margins is taken.
    """
    thousandths = lambda name: F.round(F.col(name).cast("double") * 1000).cast("int")
    counts = scored.groupBy("lang", F.greatest(F.lit(0), thousandths("negativity") - thousandths("positivity")).alias("margin")).agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("harmless"))
    none = counts.select("lang", F.lit(0).alias("margin"), F.lit(0).cast("long").alias("toxic"), F.lit(0).cast("long").alias("harmless"))
    counts = counts.unionByName(none.distinct()).groupBy("lang", "margin").agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
    whole = Window.partitionBy("lang")
    above = whole.orderBy(F.desc("margin")).rowsBetween(Window.unboundedPreceding, -1)
    outcome = counts.select(
        "lang", "margin", F.sum(F.col("toxic") + F.col("harmless")).over(whole).alias("n_documents"), F.sum("toxic").over(whole).alias("all_toxic"),
        F.coalesce(F.sum("toxic").over(above), F.lit(0)).alias("true_bans"), F.coalesce(F.sum("harmless").over(above), F.lit(0)).alias("false_bans"))
    outcome = outcome.withColumn("missed", F.col("all_toxic") - F.col("true_bans")).withColumn(
        "f1", 2 * F.col("true_bans") / F.nullif(2 * F.col("true_bans") + F.col("false_bans") + F.col("missed"), F.lit(0)))
    best = F.struct("f1", -F.col("margin"), "margin", "true_bans", "false_bans", "missed")
    tuned = outcome.groupBy("lang").agg(
        F.first("n_documents").alias("n_documents"), F.max(F.when(F.col("all_toxic") > 0, best)).alias("best"),
        F.max(F.when((F.col("margin") == 0) & (F.col("all_toxic") > 0), F.col("f1"))).alias("f1_now"))
    return tuned.select("lang", "n_documents", "best.margin", "best.f1", "f1_now", "best.true_bans", "best.false_bans", "best.missed")


def chat_trends(before: DataFrame, now: DataFrame) -> DataFrame:
    """Per groupId, the share of hostile messages in two tables of scored messages, and how it changed."""
    both = before.withColumn("new", F.lit(False)).unionByName(now.withColumn("new", F.lit(True)))
    hostile, new = F.col("positivity") < F.col("negativity"), F.col("new")
    share = lambda which: F.try_divide(F.count_if(which & hostile), F.count_if(which))
    return both.groupBy("groupId").agg(
        F.count_if(~new).alias("n_before"), F.count_if(new).alias("n_now"), share(~new).alias("hostile_before"), share(new).alias("hostile_now")
    ).withColumn("change", F.col("hostile_now") - F.col("hostile_before"))


def repeat_offenders(scored: DataFrame, scope: str = "batch_start") -> DataFrame:
    """Users banned in at least two batches, and how widely.

    Everything follows from one row per (batch, user), so a hot user costs no more
    than their batches.
    """
    per_batch = (
        scored.where(_known(["userId"])).groupBy(scope, "userId").agg(
            F.avg(F.col("negativity").cast("double")).alias("avg_negativity"),
            F.avg(F.col("positivity").cast("double")).alias("avg_positivity"),
            F.count("*").alias("n"), F.collect_set("groupId").alias("groups"))
    )
    banned = lambda value: F.when(negative_on_balance(), value)
    users = per_batch.groupBy("userId").agg(
        F.count(banned(F.lit(1))).alias("n_batches"), F.count("*").alias("n_active"), F.sum(banned(F.col("n"))).alias("n_actions"),
        F.size(F.array_distinct(F.flatten(F.collect_set(banned(F.col("groups")))))).cast("bigint").alias("n_groups"),
        F.min(banned(F.col(scope))).alias("first_ban"), F.max(banned(F.col(scope))).alias("last_ban"))
    return users.where("n_batches >= 2")


def feed_user_sentiment(scored: DataFrame, scope: str = "batch_start") -> DataFrame:
    """Per arrival batch and user: both means and the message count."""
    return user_means(scored, scope, "userId").select(
        scope, "userId", "avg_positivity", "avg_negativity", "n_messages"
    )
