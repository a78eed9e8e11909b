"""A small invented lexicon for the tests. The valences are made up for the
tests and do not come from any published word list."""

from chatsift.functions.sentiment import Lexicon

VALENCES = {
    "great": 3.0, "love": 3.0,
    "happy": 2.5,
    "good": 2.0, ":)": 2.0,
    "thanks": 1.5, "haha": 1.5,
    "idiot": -2.0, ":(": -2.0, "trash": -2.0, "clown": -2.0, "scum": -2.0, "worthless": -2.0,
    "moron": -2.0, "pathetic": -2.0, "loser": -2.0, "disgusting": -2.0,
    "bad": -2.5, "stupid": -2.5,
    "awful": -3.0, "hate": -3.0,
}

LEXICON = Lexicon(
    valences=VALENCES,
    boosters=frozenset({"very", "so", "really"}),
    dampeners=frozenset({"slightly", "barely"}),
    negators=frozenset({"not", "never"}),
    idioms={"good riddance": -2.0},
)

# Hand-worked phrases: (text, positivity, negativity) under the full method.
PHRASES = [
    ("this is good", 0.600, 0.000),
    ("this is bad", 0.000, 0.636),
    ("see you at noon", 0.000, 0.000),
    ("this is very good", 0.523, 0.000),
    ("this is not good", 0.000, 0.453),
    ("this is GOOD", 0.651, 0.000),
    ("THIS IS GOOD", 0.600, 0.000),
    ("this is good!!", 0.642, 0.000),
    ("good idea but awful timing", 0.190, 0.524),
    ("I hate you stupid idiot", 0.000, 0.913),
    ("thanks :)", 1.000, 0.000),
    ("this is slightly bad", 0.000, 0.517),
    ("is it bad??", 0.000, 0.659),
    ("love and hate", 0.444, 0.444),
    ("", 0.000, 0.000),
    ("it isn't bad", 0.588, 0.000),
    ("the least happy day", 0.000, 0.487),
    ("it is kind of good", 0.404, 0.000),
    ("never so happy", 0.722, 0.000),
    ("well good riddance", 0.000, 0.600),
]
