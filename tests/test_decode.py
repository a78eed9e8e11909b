import json

from pyspark.sql import functions as F

from chatsift.functions import payload
from chatsift.operators import decode
from chatsift.schemas import MESSAGE_FIELDS
from chatsift.sources.tables import read_feed

CASES = [
    ('{"userId":"1","message":"a","x":1}', [(None, "1", "a", None)]),
    ('{"userId":42,"groupId":-100,"message":"a"}', [(None, "42", "a", "-100")]),
    ('{"userid":"1","message":"a"}', [(None, None, "a", None)]),
    ('[{"userId":"1","message":"a"},{"userId":"2","message":"b"}]', [(None, "1", "a", None), (None, "2", "b", None)]),
    ('{"userId":"1"}{"userId":"2"}', [(None, "1", None, None)]),
    ("{}", [(None, None, None, None)]),
    (' \n{"platform":"web","userId":"a\\u00e9"}\t', [("web", "aé", None, None)]),
]
BLANK = ["[]", "", "   ", "\n\t", None]
REJECTED = ['{"userId":"1","mess', "7", "null", "true", '"hello"', "12.5", '[{"userId":"1"},2]', "[null]", "{'userId':'1'}", '{"userId":NaN}', "\u2028", "{} \u2028"[3:]]


def _records(spark, payloads):
    rows = [(0, i, None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, record_key string, payload string")
    return df.withColumn("broker_ts", F.current_timestamp())


def test_decoding_cases(spark):
    payloads = [p for p, _ in CASES]
    msgs = decode.decode_json_messages(_records(spark, payloads)).collect()
    got = {}
    for m in msgs:
        got.setdefault(m.kafka_offset, []).append((m.item, tuple(m[f] for f in MESSAGE_FIELDS)))
    for i, (_, expected) in enumerate(CASES):
        assert [v for _, v in sorted(got[i])] == expected, payloads[i]


def test_nested_message_kept_as_json_text(spark):
    msgs = decode.decode_json_messages(_records(spark, ['{"userId":"1","message":{"text":"hi","entities":[1]}}'])).collect()
    assert json.loads(msgs[0].message) == {"text": "hi", "entities": [1]}


def test_numbers_keep_their_text(spark):
    payloads = [
        '{"userId":1.10,"groupId": -1e3,"message":"cost: 1.10"}', '[{"userId":1.0},{"userId":12345678901234567890,"groupId":-0.50E+2}]',
        '{"userId":2.50,"message":{"userId":1.10,"text":"\\"userId\\":1.10"}}', '{"message":"{\\"userId\\":1.10}","groupId":1.10}', '[{"userId":1.10},null]',
    ]
    got = sorted((m.kafka_offset, m.item, m.userId, m.groupId) for m in decode.decode_json_messages(_records(spark, payloads)).collect())
    assert got == [(0, 0, "1.10", "-1e3"), (1, 0, "1.0", None), (1, 1, "12345678901234567890", "-0.50E+2"), (2, 0, "2.50", None), (3, 0, None, "1.10")]
    texts = {m.kafka_offset: m.message for m in decode.decode_json_messages(_records(spark, payloads)).where("item = 0").collect()}
    assert texts[0] == "cost: 1.10" and json.loads(texts[2]) == {"userId": 1.1, "text": '"userId":1.10'} and texts[3] == '{"userId":1.10}'


def test_blank_and_rejected_payloads(spark):
    records = _records(spark, BLANK + REJECTED)
    states = {r.kafka_offset: r.payload_state for r in decode.classify_records(records).collect()}
    assert [states[i] for i in range(len(BLANK))] == ["blank"] * len(BLANK)
    assert [states[len(BLANK) + i] for i in range(len(REJECTED))] == ["rejected"] * len(REJECTED)
    rejected = decode.rejected_payloads(decode.classify_records(records)).collect()
    assert sorted(r.rejected_payload for r in rejected) == sorted(REJECTED)
    assert decode.decode_json_messages(records).count() == 0


def _python_decode(payload):
    """Brute-force decoding with the standard json module."""
    if payload is None or payload.strip(" \t\n\r") == "":
        return "blank", []
    try:
        value, _ = json.JSONDecoder().raw_decode(payload.lstrip(" \t\n\r"))
    except ValueError:
        return "rejected", []
    items = value if isinstance(value, list) else [value]
    if isinstance(value, list) and not value:
        return "blank", []
    if not all(isinstance(x, dict) for x in items):
        return "rejected", []

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False) if isinstance(v, (dict, list)) else json.dumps(v)

    return "decoded", [tuple(text(x.get(f)) for f in MESSAGE_FIELDS) for x in items]


def test_decoding_matches_python_json_on_stored_feeds(spark, tiny, odd):
    for base in (tiny, odd):
        records = decode.dedupe_feed_records(read_feed(spark, base))
        classified = decode.classify_records(records).select("kafka_partition", "kafka_offset", "payload", "payload_state")
        msgs = decode.decode_json_messages(records).collect()
        by_key = {}
        for m in msgs:
            by_key.setdefault((m.kafka_partition, m.kafka_offset), []).append((m.item, tuple(m[f] for f in MESSAGE_FIELDS)))
        for r in classified.collect():
            state, expected = _python_decode(r.payload)
            assert r.payload_state == state, r.payload
            got = [v for _, v in sorted(by_key.get((r.kafka_partition, r.kafka_offset), []))]
            assert len(got) == len(expected)
            for g, e in zip(got, expected):
                for gv, ev in zip(g, e):
                    if ev is not None and ev[:1] in "{[":
                        assert json.loads(gv) == json.loads(ev)
                    else:
                        assert gv == ev, (r.payload, g, e)


def test_archive_repeats_removed_once(spark, odd):
    feed = read_feed(spark, odd)
    deduped = decode.dedupe_feed_records(feed)
    assert deduped.count() == feed.select("kafka_partition", "kafka_offset").distinct().count()
    assert deduped.count() == deduped.distinct().count()
    # Records that do not come from files are de-duplicated by a shuffle; both agree.
    shuffled = decode.dedupe_feed_records(spark.createDataFrame(feed.collect(), feed.schema))
    assert sorted(shuffled.collect()) == sorted(deduped.collect())


def test_removing_repeats_moves_no_payload(spark, odd):
    deduped = decode.dedupe_feed_records(read_feed(spark, odd))
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_every_record_is_blank_rejected_or_decoded(spark, odd):
    records = decode.dedupe_feed_records(read_feed(spark, odd))
    classified = decode.classify_records(records)
    total = classified.count()
    by_state = {r.payload_state: r["count"] for r in classified.groupBy("payload_state").count().collect()}
    assert sum(by_state.values()) == total
    decoded_keys = decode.decode_json_messages(records).select("kafka_partition", "kafka_offset").distinct().count()
    assert decoded_keys == by_state["decoded"]


def test_payloads_are_not_parsed_again_to_choose_records(spark):
    records = _records(spark, [p for p, _ in CASES] + BLANK + REJECTED)
    plan = decode.decode_json_messages(records)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_fractions_are_looked_for_only_where_a_number_may_have_one(spark):
    # Made-up payloads: the quick test must let through each number that the thorough one finds.
    numbers = ["1.10", "-0.50", "1e5", "2E-3", "1.5e+7", " \t-7.0"]
    rows = spark.createDataFrame([('{"userId":%s}' % n,) for n in numbers], "payload string")
    text = F.col("payload")
    assert rows.where(text.rlike(payload._FRACTION) & text.rlike(payload._MAYBE_FRACTION)).count() == len(numbers)
    plan = rows.select(payload.parse_payload(text))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index(r"-?\d+[.eE]") < plan.index("(?:platform|")
