"""Property tests: random texts through the Spark expressions and the plain-Python versions."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chatsift.operators.scoring import score_messages
from tests import brute_force
from tests.lexicon_fixture import LEXICON

WORDS = sorted(LEXICON.valences) + ["very", "not", "kind", "of", "but", "GOOD", "Bad", "a", "xyz", "n't", "isn't"]
PIECES = st.one_of(
    st.sampled_from(WORDS),
    st.text(alphabet=st.sampled_from(list("ab!?.,:;()'\"-_*") + ["é", "😂", " ", "​", "　"]), max_size=6),
)
SEPARATORS = st.sampled_from([" ", "  ", "\t", "\n", "\r", "\x0b", "\x0c", " \n "])


@st.composite
def texts(draw):
    parts = draw(st.lists(PIECES, max_size=12))
    out = ""
    for p in parts:
        out += draw(SEPARATORS) + p
    return out + draw(st.sampled_from(["", "!", "!!!", "??", "????"]))


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts(), min_size=200, max_size=200))
def test_basic_scores_match_brute_force(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "id int, message string")
    degree = set(LEXICON.boosters) | set(LEXICON.dampeners)
    for r in score_messages(df, LEXICON, "message", "basic").collect():
        pos, neg = brute_force.basic_scores(r.message, LEXICON.valences, degree)
        assert (r.positivity, r.negativity) == (pytest.approx(pos, abs=1e-6), pytest.approx(neg, abs=1e-6)), repr(r.message)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts(), min_size=200, max_size=200))
def test_full_scores_are_bounded(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "id int, message string")
    for r in score_messages(df, LEXICON, "message", "full").collect():
        assert 0.0 <= r.positivity <= 1.0 and 0.0 <= r.negativity <= 1.0
        assert r.positivity + r.negativity <= 1.001
