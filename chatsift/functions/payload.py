"""Parsing raw topic payloads into chat messages.

A payload is JSON text: one message object, or an array of them. It is parsed
once with a declared schema (no inference), so a record's fate never depends on
its neighbours. Fields are taken by exact name; numbers, booleans, objects and
arrays in a field come back as their JSON text.

Each record gets one of three states:

* ``blank``: null, empty or white-space-only payload, or an empty array;
* ``rejected``: anything else that is not an object or an array of objects
  (cut short, invalid, a bare scalar or null, an array holding a non-object);
* ``decoded``: one or more messages.

Of two JSON values back to back only the first counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsift.schemas import MESSAGE_FIELDS, PAYLOAD

BLANK = "blank"
REJECTED = "rejected"
DECODED = "decoded"

# JSON white space: space, tab, line feed, carriage return.
_BLANK_TEXT = r"\A[ \t\n\r]*\z"

# A message field whose value is a number with a fraction or an exponent.
_FRACTION = rf"""("(?:{'|'.join(MESSAGE_FIELDS)})"[ \t\n\r]*:[ \t\n\r]*)(-?\d+(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+))(?![\w.+-])"""

# What all such numbers have in common. Most payloads lack it, and it is found much faster.
_MAYBE_FRACTION = r":[ \t\n\r]*-?\d+[.eE]"


def parse_payload(payload: Column) -> Column:
    """``array<struct<platform,userId,message,groupId>>``; null when not decodable.

    Parsing rewrites numbers with a fraction or an exponent (``1.10`` as ``1.1``). In the few payloads that have one in a message field,
    fields that are such numbers come from a second parse, in which they are quoted. Objects and arrays keep theirs from the first.
    """
    parse = lambda text: F.from_json(text, PAYLOAD, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    pick = lambda own, quoted: F.when(own.rlike(r"\A[{\[]"), own).otherwise(quoted)
    both = F.zip_with(parse(payload), parse(F.regexp_replace(payload, _FRACTION, '$1"$2"')), lambda own, quoted: F.when(
        own.isNotNull(), F.struct(*[pick(own[f], quoted[f]).alias(f) for f in MESSAGE_FIELDS])))
    return F.when(payload.rlike(_MAYBE_FRACTION) & payload.rlike(_FRACTION), both).otherwise(parse(payload))


def payload_state(payload: Column, parsed: Column) -> Column:
    """``blank``, ``rejected`` or ``decoded`` for a payload and its parse.

    Decoded payloads, nearly all, are told by naming the parse once, as a filter on the state parses anew wherever it is named.
    """
    whole = F.array_min(F.transform(parsed, lambda m: m.isNotNull()))  # null without messages
    return (
        F.when(payload.isNull() | payload.rlike(_BLANK_TEXT), F.lit(BLANK))
        .when(whole, F.lit(DECODED))
        .when(parsed.isNull() | (F.size(parsed) > 0), F.lit(REJECTED))
        .otherwise(F.lit(BLANK))
    )
