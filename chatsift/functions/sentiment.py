"""Lexicon-based sentiment scoring as Spark column expressions.

Scores are computed per message inside the row, with array functions over the
message's tokens, so scoring never shuffles message text. The word lists are a
small, fixed-size dimension (a few thousand entries) that is validated and
bounded on load, then embedded in the plan as a hash-set membership test plus a
lookup in one of many small maps for hits.

Most tokens have no valence, and no rule gives them one. So the rules run only for tokens that have,
and in messages without such a token not at all.

Per-token lambdas read message-level values and neighbour tokens from columns. Each such column is
named at least twice there: Catalyst would inline one that is named once into the lambda body, and evaluate it again
for every token.

Two scorers share the tokens and base valences:

* ``basic``: valences from the lexicon alone (no context rules). Where only the scores are wanted, a short loop over
  each message's words works them out in batches of messages, at a fraction of the cost of array functions;
* ``full``: adds capitals, boosters and dampeners, negation, idioms,
  ``kind of``/``least``, contrast after ``but`` and punctuation emphasis.

Both end with ``positivity = P / (P + N + Z)`` and ``negativity = N / (P + N + Z)``
rounded half up to three decimals and stored as FLOAT.
"""

from __future__ import annotations

import json
import logging
import math
import re
import uuid
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsift.functions.text import (
    ASCII_WHITE_SPACE,
    PUNCTUATION,
    count_char,
    is_all_capitals,
    tokenize,
)

log = logging.getLogger(__name__)

# Constants of the rule-based method (per published VADER constants).
BOOSTER_STEP = 0.293  # booster adds, dampener subtracts, in the direction of the valence
CAPITALS_STEP = 0.733  # all-capitals emphasis
NEGATION_FACTOR = -0.74  # a negator flips and damps the valence
DISTANCE_SCALE = (1.0, 0.95, 0.9)  # weight of a modifier 1, 2 and 3 tokens back
NEVER_SO_FACTOR = {2: 1.5, 3: 1.25}  # "never so good" strengthens instead of negating
NEVER_SO_WORDS = ("so", "this")
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MANY = 0.96
LEAST_EXCEPTIONS = ("at", "very")
KIND_OF_HEADS = ("kind", "sort")

VALENCE_MAPS = 256


@dataclass(frozen=True)
class Lexicon:
    """Validated word lists, loaded once per run and shared by all scoring."""

    valences: dict[str, float]
    boosters: frozenset[str] = frozenset()
    dampeners: frozenset[str] = frozenset()
    negators: frozenset[str] = frozenset()
    idioms: dict[str, float] = field(default_factory=dict)

    @property
    def idiom_lengths(self) -> list[int]:
        return sorted({len(p.split(" ")) for p in self.idioms}, reverse=True)

    # -- token-level arrays -------------------------------------------------

    def lexicon_values(self, lows_name: str) -> Column:
        """Lexicon valence of each lower-cased token of the array column ``lows_name``,
        null when absent.

        Written as one SQL expression so the plan gets a hash-set membership test
        (``IN`` over literals), and a map lookup only for hits. Spark searches a map entry by
        entry, so the words are dealt over many small maps by their checksum.
        """
        if not self.valences:
            return F.expr(f"transform(`{lows_name}`, w -> CAST(NULL AS DOUBLE))")
        tokens = sorted(self.valences)
        members = ", ".join(_sql_string(t) for t in tokens)
        maps: list[dict[str, float]] = [{} for _ in range(VALENCE_MAPS)]
        for t in tokens:
            maps[zlib.crc32(t.encode()) % VALENCE_MAPS][t] = float(self.valences[t])
        table = _sql_string(json.dumps(maps, ensure_ascii=False))
        return F.expr(
            f"transform(`{lows_name}`, w -> CASE WHEN w IN ({members}) THEN try_element_at("
            f"get(from_json({table}, 'array<map<string,double>>'), CAST(crc32(CAST(w AS BINARY)) % {VALENCE_MAPS} AS INT)), w) END)"
        )

    def negates(self, low: Column) -> Column:
        """Whether a lower-cased token negates: a listed negator or any ``n't`` form."""
        return _member(low, self.negators) | (F.instr(low, "n't") > 0)

    def modifies(self, low: Column) -> Column:
        """Whether a lower-cased token can change the valence of a later one: it boosts, dampens or negates."""
        return _member(low, self.boosters | self.dampeners | self.negators) | (F.instr(low, "n't") > 0)


def _sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _member(w: Column, words: frozenset[str]) -> Column:
    if not words:
        return F.lit(False)
    return w.isin(sorted(words))


def _sign(x: Column) -> Column:
    return F.signum(x)


def _ratio(part: Column, total: Column) -> Column:
    """part / total rounded half up to 3 decimals, as FLOAT; 0 when total is 0."""
    raw = F.when(total > 0, part / total).otherwise(F.lit(0.0))
    return (F.floor(raw * 1000 + 0.5) / 1000).cast("float")


class _Scratch:
    """Unique helper column names, dropped when scoring ends."""

    def __init__(self) -> None:
        self.prefix = f"_cs{uuid.uuid4().hex[:8]}_"
        self.names: list[str] = []

    def __call__(self, name: str) -> str:
        full = self.prefix + name
        self.names.append(full)
        return full


def _token_columns(df: DataFrame, text: Column, lexicon: Lexicon, s: _Scratch) -> DataFrame:
    """Adds tokens, their lower-case forms, their lexicon valences and whether any of these is not 0."""
    df = df.withColumn(s("toks"), F.coalesce(tokenize(text), F.array().cast("array<string>")))
    toks = F.col(s.prefix + "toks")
    df = df.withColumn(s("n"), F.size(toks))
    df = df.withColumn(s("lows"), F.transform(toks, lambda t: F.lower(t)))
    df = df.withColumn(s("lexv"), lexicon.lexicon_values(s.prefix + "lows"))
    return df.withColumn(s("any"), F.exists(F.col(s.prefix + "lexv"), lambda v: v.isNotNull() & (v != 0)))


@dataclass(frozen=True)
class _Place:
    """The token at position ``i`` of a message, inside a lambda over its tokens, and its neighbours."""

    prefix: str
    i: Column

    def _at(self, name: str, offset: int) -> Column:
        return F.get(F.col(self.prefix + name), self.i + offset if offset else self.i)

    def tok(self, offset: int = 0) -> Column:
        """The token so many places later, or earlier if negative; null beyond either end."""
        return self._at("toks", offset)

    def low(self, offset: int = 0) -> Column:
        return self._at("lows", offset)

    def lexv(self, offset: int = 0) -> Column:
        return self._at("lexv", offset)


def _base_valence(v: Column, z: _Place, lexicon: Lexicon) -> Column:
    """Step 2: lexicon valence ``v``, 0 for unknown words, degree words and ``kind`` of ``kind of``."""
    return (
        F.when(v.isNull(), F.lit(0.0))
        .when(_member(z.low(), lexicon.boosters | lexicon.dampeners), F.lit(0.0))
        .when((z.low() == "kind") & (z.low(1) == "of"), F.lit(0.0))
        .otherwise(v)
    )


def _with_sums(df: DataFrame, s: _Scratch) -> DataFrame:
    """Adds struct(P, N, Z) over the final token valences ``vals`` (step 8)."""
    df = df.withColumn(s("felt"), F.filter(F.col(s.prefix + "vals"), lambda v: v != 0))
    felt = F.col(s.prefix + "felt")
    both = F.aggregate(
        felt,
        F.struct(F.lit(0.0).alias("P"), F.lit(0.0).alias("N")),
        lambda acc, v: F.struct(
            (acc["P"] + F.when(v > 0, v + 1).otherwise(F.lit(0.0))).alias("P"),
            (acc["N"] + F.when(v < 0, 1 - v).otherwise(F.lit(0.0))).alias("N"),
        ),
    )
    df = df.withColumn(s("both"), both)
    both = F.col(s.prefix + "both")
    return df.withColumn(
        s("sums"), F.struct(both["P"].alias("P"), both["N"].alias("N"), (F.col(s.prefix + "n") - F.size(felt)).alias("Z")))


def _finish(df: DataFrame, sums_col: str, s: _Scratch, positivity: str, negativity: str, keep_token_arrays: bool) -> DataFrame:
    """Adds both scores, which are 0 without a valenced token, and drops the helper columns."""
    sums, known = F.col(sums_col), F.col(s.prefix + "any")
    total = sums["P"] + sums["N"] + sums["Z"]
    for score, part in ((positivity, "P"), (negativity, "N")):
        df = df.withColumn(score, F.when(known, _ratio(sums[part], total)).otherwise(F.lit(0.0).cast("float")))
    if keep_token_arrays:
        changed = F.transform(F.col(s.prefix + "vals"), lambda v: F.when(v != 0, v).otherwise(F.lit(0.0)))
        none = F.array_repeat(F.lit(0.0), F.col(s.prefix + "n"))
        df = df.withColumn("tokens", F.col(s.prefix + "toks")).withColumn("valences", F.coalesce(changed, none))
    return df.drop(*s.names)


def _basic_scorer(lexicon: Lexicon) -> Callable[[Column], Column]:
    """A function of a text column that gives struct(positivity, negativity) from lexicon valences alone."""
    degree_words = lexicon.boosters | lexicon.dampeners
    valences = {w: v for w, v in lexicon.valences.items() if v != 0 and w not in degree_words}
    white_space, punctuation = re.compile(ASCII_WHITE_SPACE), PUNCTUATION

    def scores_of(text: str | None) -> tuple[float, float]:
        pieces = [piece for piece in white_space.split(text or "") if len(piece) >= 2]
        words = [(bare if len(bare := piece.strip(punctuation)) >= 2 else piece).lower() for piece in pieces]
        positive = negative = 0.0
        neutral = len(words)
        for i, word in enumerate(words):
            if word not in valences or (word == "kind" and words[i + 1:i + 2] == ["of"]):
                continue
            valence = valences[word]
            neutral -= 1
            if valence > 0:
                positive += valence + 1
            else:
                negative += 1 - valence
        total = positive + negative + neutral
        if neutral == total:  # no word counts, or there is none
            return 0.0, 0.0
        return math.floor(positive / total * 1000 + 0.5) / 1000, math.floor(negative / total * 1000 + 0.5) / 1000

    @F.arrow_udf("positivity float, negativity float")
    def score(texts: pa.Array) -> pa.Array:
        scores = [scores_of(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([s[k] for s in scores], pa.float32()) for k in (0, 1)], names=["positivity", "negativity"])

    return score


def with_basic_scores(
    df: DataFrame,
    text: Column | str,
    lexicon: Lexicon,
    positivity: str = "positivity",
    negativity: str = "negativity",
    keep_token_arrays: bool = False,
) -> DataFrame:
    """Adds FLOAT ``positivity``/``negativity`` from lexicon valences alone.

    With ``keep_token_arrays`` the helper columns ``tokens`` and ``valences``
    (base valences per token) are kept as well.
    """
    text = F.col(text) if isinstance(text, str) else text
    s = _Scratch()
    if not keep_token_arrays:
        df = df.withColumn(s("scores"), _basic_scorer(lexicon)(text))
        scores = F.col(s.prefix + "scores")
        return df.withColumn(positivity, scores["positivity"]).withColumn(negativity, scores["negativity"]).drop(*s.names)
    df = _token_columns(df, text, lexicon, s)
    lexv = F.when(F.col(s.prefix + "any"), F.col(s.prefix + "lexv"))
    df = df.withColumn(s("vals"), F.transform(lexv, lambda v, i: _base_valence(v, _Place(s.prefix, i), lexicon)))
    return _finish(_with_sums(df, s), s.prefix + "sums", s, positivity, negativity, keep_token_arrays)


def _modifier(z: _Place, d: int, capdiff: Column, lexicon: Lexicon) -> tuple[Column, Column]:
    """Additive step and multiplier of the modifier ``d`` tokens back (steps 4 and 5).

    A modifier that is itself a lexicon word has no effect.
    """
    low = z.low(-d)
    active = low.isNotNull() & z.lexv(-d).isNull()
    loud = F.when(capdiff & is_all_capitals(z.tok(-d)), F.lit(CAPITALS_STEP)).otherwise(F.lit(0.0))
    step = (
        F.when(active & _member(low, lexicon.boosters), (loud + BOOSTER_STEP) * DISTANCE_SCALE[d - 1])
        .when(active & _member(low, lexicon.dampeners), (loud - BOOSTER_STEP) * DISTANCE_SCALE[d - 1])
        .otherwise(F.lit(0.0))
    )
    negates = active & lexicon.negates(low)
    if d == 1:
        mult = F.when(negates, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
    else:
        never_so = (low == "never") & z.low(1 - d).isin(*NEVER_SO_WORDS)
        mult = (
            F.when(negates & never_so, F.lit(NEVER_SO_FACTOR[d])).when(negates, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
        )
    return step, mult


def _idiom_value(z: _Place, lexicon: Lexicon) -> Column:
    """Valence of a listed idiom covering the token: longest first, then earliest start."""
    if not lexicon.idioms:
        return F.lit(None).cast("double")
    table = F.create_map(*[x for p in sorted(lexicon.idioms) for x in (F.lit(p), F.lit(float(lexicon.idioms[p])))])

    candidates = []
    for size in lexicon.idiom_lengths:
        for k in range(size - 1, -1, -1):  # token is the k-th word; larger k starts earlier
            words = [z.low(j - k) for j in range(size)]
            present = words[0].isNotNull()
            for w in words[1:]:
                present = present & w.isNotNull()
            candidates.append(F.when(present, F.try_element_at(table, F.concat_ws(" ", *words))))
    words = frozenset(w for p in lexicon.idioms for w in p.split(" "))
    return F.when(_member(z.low(), words), F.coalesce(*candidates))


def with_full_scores(
    df: DataFrame,
    text: Column | str,
    lexicon: Lexicon,
    positivity: str = "positivity",
    negativity: str = "negativity",
    keep_token_arrays: bool = False,
) -> DataFrame:
    """Adds FLOAT ``positivity``/``negativity`` from the full rule-based method.

    With ``keep_token_arrays`` the helper columns ``tokens`` and ``valences``
    (valences per token after all context rules) are kept as well.
    """
    text = F.col(text) if isinstance(text, str) else text
    s = _Scratch()
    df = _token_columns(df, text, lexicon, s)
    p = s.prefix
    toks = F.col(p + "toks")
    loud = F.exists(toks, is_all_capitals) & F.exists(toks, lambda t: ~is_all_capitals(t))
    df = df.withColumn(s("capdiff"), F.when(F.col(p + "any"), loud))
    df = df.withColumn(s("but_at"), F.array_position(F.col(p + "lows"), "but"))
    capdiff, but_at = F.col(p + "capdiff"), F.col(p + "but_at")

    # Pass 1: constants of each valenced token that do not depend on the evolving valence; null for all other tokens.
    def constants(lexv: Column, i: Column) -> Column:
        z = _Place(p, i)
        fields = [
            _base_valence(lexv, z, lexicon).alias("v0"),
            F.when(capdiff & is_all_capitals(z.tok()), F.lit(CAPITALS_STEP)).otherwise(F.lit(0.0)).alias("capb"),
        ]
        modifiers, nearby = [], F.lit(False)
        for d in (1, 2, 3):
            step, mult = _modifier(z, d, capdiff, lexicon)
            modifiers += [step.alias(f"s{d}"), mult.alias(f"m{d}")]
            nearby = nearby | lexicon.modifies(z.low(-d))
        fields += [
            F.when(nearby, F.struct(*modifiers)).alias("modifiers"),
            (z.low(-2).isin(*KIND_OF_HEADS) & (z.low(-1) == "of")).alias("kindof"),
            ((z.low(-1) == "least") & (z.low(-2).isNull() | ~z.low(-2).isin(*LEAST_EXCEPTIONS))).alias("least"),
            F.when(but_at == 0, F.lit(1.0))
            .when(i + 1 < but_at, F.lit(BEFORE_BUT_FACTOR))
            .when(i + 1 > but_at, F.lit(AFTER_BUT_FACTOR))
            .otherwise(F.lit(1.0))
            .alias("contrast"),
            _idiom_value(z, lexicon).alias("idiom"),
        ]
        return F.when(lexv != 0, F.struct(*fields))

    df = df.withColumn(s("c"), F.transform(F.when(F.col(p + "any"), F.col(p + "lexv")), constants))

    # Pass 2: capitals, then modifiers 1, 2 and 3 back, then idioms (steps 3-6).
    def emphasis(c: Column) -> Column:
        v = c["v0"]
        v = loud = v + _sign(v) * c["capb"]
        for d in (1, 2, 3):
            v = (v + _sign(v) * c["modifiers"][f"s{d}"]) * c["modifiers"][f"m{d}"]
        v = F.coalesce(F.when(c["v0"] != 0, c["idiom"]), F.when(c["modifiers"].isNull(), loud).otherwise(v))
        return F.when(c.isNotNull(), F.struct(
            v.alias("v"), c["kindof"].alias("kindof"), c["least"].alias("least"), c["contrast"].alias("contrast")
        ))

    df = df.withColumn(s("e"), F.transform(F.col(p + "c"), emphasis))

    # Pass 3: "kind of", "least" and contrast (steps 6 and 7).
    def context(e: Column) -> Column:
        v = e["v"]
        v = v - _sign(v) * F.when(e["kindof"], F.lit(BOOSTER_STEP)).otherwise(F.lit(0.0))
        v = v * F.when(e["least"], F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
        return F.when(e.isNotNull(), v * e["contrast"]).otherwise(F.lit(0.0))

    df = df.withColumn(s("vals"), F.transform(F.col(p + "e"), context))
    df = _with_sums(df, s)

    # Step 9: punctuation emphasis goes to the larger of P and N.
    bangs = F.least(count_char(text, "!"), F.lit(EXCLAMATION_MAX)) * EXCLAMATION_STEP
    qmarks = count_char(text, "?")
    questions = F.when(qmarks > 3, F.lit(QUESTION_MANY)).when(qmarks > 1, qmarks * QUESTION_STEP).otherwise(F.lit(0.0))
    df = df.withColumn(s("punct"), bangs + questions)
    sums, punct = F.col(p + "sums"), F.col(p + "punct")
    df = df.withColumn(
        s("adj"),
        F.struct(
            (sums["P"] + F.when(sums["P"] > sums["N"], punct).otherwise(F.lit(0.0))).alias("P"),
            (sums["N"] + F.when(sums["N"] > sums["P"], punct).otherwise(F.lit(0.0))).alias("N"),
            sums["Z"].alias("Z"),
        ),
    )
    return _finish(df, p + "adj", s, positivity, negativity, keep_token_arrays)
