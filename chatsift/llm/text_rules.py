"""Quality rules for texts: few words, repetition, and characters or common words unlike those of the text's language.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsift.session import written

WORD_GAP = r"[\x20\x09-\x0D]+"
# Upper-case letters, digits and common punctuation, each as what it leaves out.
CLASSES = [r"[^\p{Lu}]+", r"[^\p{Nd}]+", r"""[^.,;:!?'"()\-]+"""]
COMMON_WORDS = 20
TRACKED_WORDS = 10_000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_run_words(words: Column) -> Column:
    """How many words lie in runs of 8 words that occur at least twice (runs are compared by 64-bit hashes)."""
    size = 8

    def joined(hashes: Column, apart: int) -> Column:
        """Hashes of runs of twice the length: of each run and the one that follows it."""
        return bound(hashes, lambda h: F.zip_with(h, F.slice(h, apart + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    def covered(runs: Column) -> Column:
        """Words within the runs that have an equal neighbour in the sorted array ``runs`` of (hash, place)."""
        alike = lambda run, i: (F.get(runs, i - 1)["hash"] == run["hash"]) | (F.get(runs, i + 1)["hash"] == run["hash"])
        places = F.array_sort(F.transform(F.filter(runs, lambda run, i: F.coalesce(alike(run, i), F.lit(False))), lambda run: run["place"]))
        lengths = lambda p: F.transform(p, lambda place, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - place, F.lit(size))))
        return bound(places, lambda p: F.aggregate(lengths(p), F.lit(0), lambda a, b: a + b))

    def count(runs: Column) -> Column:
        placed = F.transform(runs, lambda run, i: F.struct(run.alias("hash"), i.alias("place")))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), bound(F.sort_array(placed), covered)).otherwise(0)

    eights = joined(joined(joined(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    whole = F.slice(eights, F.lit(1), F.size(words) - size + 1)  # the last few lack words
    return F.when(F.size(words) > size, bound(whole, count)).otherwise(0)


def with_base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (longs) and base_failed; a null text has no words.

    A text fails with under 20 words, or if over 30 % of its words lie in repeated runs of 8.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumn("_words", F.filter(F.split(whole, WORD_GAP), lambda w: w != "")).withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(whole, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_run_words(F.col("_words")).cast("long"),
    }).drop("_words")
    return counted.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def normalised(shares: Column) -> Column:
    """The array divided by its sum."""
    return bound(F.aggregate(shares, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(shares, lambda x: F.coalesce(F.try_divide(x, total), F.lit(0.0))))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares that each sum to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2))


def common_words(docs: DataFrame) -> DataFrame:
    """The most common words of each lang, found in one pass over all texts with a sketch of bounded size."""
    words = docs.select("lang", F.explode(letter_runs(F.col("text"))).alias("word"))
    most = F.call_function("approx_top_k", F.col("word"), F.lit(COMMON_WORDS), F.lit(TRACKED_WORDS))
    return words.groupBy("lang").agg(F.array_sort(F.transform(most, lambda w: w["item"])).alias("common"))


def letter_runs(text: Column) -> Column:
    """Runs of letters in lower case: words without the signs around or within them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def with_histograms(docs: DataFrame) -> DataFrame:
    """Adds n_letter_runs and the shares of character classes (characters) and of the lang's ``common`` words (words).

    The classes are upper-case letters, other letters, digits, common punctuation and other visible characters, of which there are word_chars in all.
    """
    counted = docs.withColumns({
        "_runs": letter_runs(F.col("text")), "_seen": F.array(*[F.length(F.regexp_replace("text", others, "")) for others in CLASSES])})

    def classes(letters: Column) -> Column:
        upper, digits, marks = (F.get("_seen", F.lit(i)) for i in range(3))
        numbers = upper, letters - upper, digits, marks, F.col("word_chars") - letters - digits - marks
        return F.array(*[F.greatest(F.lit(0.0), F.coalesce(F.try_divide(n, "word_chars"), F.lit(0.0))) for n in numbers])

    def words(runs: Column) -> Column:
        number = lambda hits: F.transform("common", lambda c: F.size(F.filter(hits, lambda w: w == c)))
        # A copy of the list is searched faster than the one in the row.
        known = bound(F.transform("common", lambda c: c), lambda common: F.filter(runs, lambda w: F.array_contains(common, w)))
        hits = bound(known, number)
        return F.transform(hits, lambda n: F.coalesce(F.try_divide(n, F.size(runs)), F.lit(0.0)))

    return counted.withColumns({
        "n_letter_runs": F.size("_runs"), "characters": bound(F.length(F.array_join("_runs", "")), classes), "words": bound(F.col("_runs"), words),
    }).drop("_runs", "_seen")


def language_references(measured: DataFrame, least_words: int, least_characters: int) -> DataFrame:
    """The typical shares of each lang: medians over its texts that are long enough.

    Medians, as a text copied many times would bend a mean. A lang without such texts gets zeros.
    """

    def medians(column: str, long_enough: Column, n: int) -> Column:
        middle = lambda i: F.percentile_approx(F.when(long_enough, F.get(column, F.lit(i))), 0.5)
        return F.array(*[F.coalesce(middle(i), F.lit(0.0)) for i in range(n)])

    return measured.groupBy("lang").agg(
        medians("characters", F.col("word_chars") >= least_characters, 5).alias("usual_characters"),
        medians("words", F.col("n_letter_runs") >= least_words, COMMON_WORDS).alias("usual_words"))


def with_rest(shares: Column) -> Column:
    """Shares of some words, and that of all others."""
    return bound(shares, lambda x: F.concat(x, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(x, F.lit(0.0), lambda a, b: a + b)))))


def allowed_distance(base: float, spread: float, size: str) -> Column:
    """How far a histogram over so many characters or words may be from what is usual: chance alone moves short ones farther."""
    return base + spread / F.sqrt(size)


def judge_texts(
    docs: DataFrame, id_column: str = "doc_id", lang_column: str = "lang", most_distance: float = 0.15,
    character_spread: float = 2.0, word_spread: float = 1.5, least_characters: int = 250, least_words: int = 50,
) -> DataFrame:
    """Which texts read like texts of their language?

    A text is kept if it passes the base rules (see ``with_base_counts``) and two histograms are near enough to what is usual in its
    language, by Jensen-Shannon distance: that of character classes, for texts of at least ``least_characters`` visible characters, and that
    of the language's most common words, for texts of at least ``least_words`` words. Over n characters or words, ``most_distance`` + spread / sqrt(n)
    is allowed. What is usual is learned from all of ``docs``.

    Returns the id, the counts and base_failed of ``with_base_counts``, character_distance and word_distance (null where the text is
    too short for them) and kept. Null and empty texts have no words and fail; a null language is one of its own; repeated rows are each
    judged; texts of any length are read whole; an empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_column), F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    common = written(spark, common_words(own), "common-words")  # a row for each language
    joined = own.join(common, "lang", "left").withColumn("common", F.coalesce("common", F.array().cast("array<string>")))
    measured = written(spark, with_histograms(with_base_counts(joined)).drop("text", "common"), "histograms")
    usual = written(spark, language_references(measured, least_words, least_characters), "usual-histograms")
    compared = measured.join(usual, "lang").withColumns({
        "character_distance": F.when(F.col("word_chars") >= least_characters, distance(normalised(F.col("characters")), normalised(F.col("usual_characters")))),
        "word_distance": F.when(F.col("n_letter_runs") >= least_words, distance(
            with_rest(F.col("words")), with_rest(F.slice("usual_words", F.lit(1), F.size("words"))))),
    })
    near = lambda name, spread, size: F.coalesce(F.col(name) <= allowed_distance(most_distance, spread, size), F.lit(True))
    typical = near("character_distance", character_spread, "word_chars") & near("word_distance", word_spread, "n_letter_runs")
    return compared.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "character_distance", "word_distance",
        (~F.col("base_failed") & typical).alias("kept"))
