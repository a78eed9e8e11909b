import datetime as dt
import json

from pyspark.sql import functions as F

from chatsift.functions.encode import action_json, scored_json


def test_action_json_writes_nulls(spark):
    df = spark.createDataFrame([("telegram", "u1", "g1"), (None, "u5", None)], "platform string, userId string, groupId string")
    out = [r.j for r in df.select(action_json(F.col("platform"), F.col("userId"), F.lit("ban"), F.col("groupId")).alias("j")).collect()]
    assert out == [
        '{"platform":"telegram","userId":"u1","message":"ban","groupId":"g1"}',
        '{"platform":null,"userId":"u5","message":"ban","groupId":null}',
    ]


def test_scored_json_omits_nulls_and_cuts_to_milliseconds(spark):
    clock = dt.datetime(2024, 1, 1, 0, 0, 15, 123456)
    df = spark.createDataFrame(
        [(None, "u5", "x", None, 0.0, 0.5, clock), ("p", "u", "é \"q\"", "g", 0.1, 0.0, clock)],
        "platform string, userId string, message string, groupId string, positivity float, negativity float, ts timestamp",
    )
    cols = [F.col(c) for c in ["platform", "userId", "message", "groupId", "positivity", "negativity", "ts"]]
    out = [r.j for r in df.select(scored_json(*cols).alias("j")).collect()]
    assert out[0] == '{"userId":"u5","message":"x","positivity":0.0,"negativity":0.5,"timestamp":"2024-01-01T00:00:15.123Z"}'
    doc = json.loads(out[1])
    assert list(doc) == ["platform", "userId", "message", "groupId", "positivity", "negativity", "timestamp"]
    assert doc["message"] == 'é "q"' and "é" in out[1] and '"positivity":0.1,' in out[1]
