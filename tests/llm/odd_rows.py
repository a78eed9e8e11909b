"""Small tables with the oddities that real corpora have; all texts are made up for the tests."""

SENTENCE = "the quick brown fox jumps over the lazy dog while seven calm owls watch from an old oak tree near the river bank tonight"

DOCUMENTS = "doc_id long, text string, source string, score string, n_words string, start string, shard string"
ROWS = [
    (1, SENTENCE, "a"), (2, SENTENCE.upper(), "a"), (3, None, "b"), (4, "", "b"), (5, "  \n\t ", None), (6, "one two", "c"),
    (7, f"Intro words. {SENTENCE}! And an end, é ÀÉ Straße.", "a"), (7, f"Intro words. {SENTENCE}! And an end, é ÀÉ Straße.", "a"),
    (8, "word " * 30_000, "b"), (9, "zebra stripes " + SENTENCE.replace("seven", "eight"), None), (10, "one two", "c"),
]


def documents(spark, rows=None):
    """The rows with extra columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, s, "x", "x", "x", "x") for i, t, s in (ROWS if rows is None else rows)], DOCUMENTS)
