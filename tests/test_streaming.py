"""The live job and the replay: whole windows, reruns, and what the sinks hold."""

import datetime as dt
import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from chatsift.functions.sentiment import Lexicon
from chatsift.jobs.lexicon_jobs import lexicon_for
from chatsift.plans.replay import (
    LINE_SCHEMA, ReplayOutputs, replay_actions, replay_documents, replay_lines, replay_log, replay_rejected, run_replay,
)
from chatsift.session import written
from chatsift.sinks.actions import read_actions, write_actions
from chatsift.sinks.folders import read_lines, write_lines_by_batch
from chatsift.sinks.search_index import read_documents, write_documents
from chatsift.sinks.targets import Folder
from chatsift.sources.stream import file_message_stream
from chatsift.sources.tables import read_feed
from chatsift.streaming import ban_watch, moderation, windows
from chatsift.streaming.moderation import (
    StreamOutputs, decision_delays, moderation_handler, start_moderation_stream, stream_actions, stream_decisions, stream_documents,
)
from tests.lexicon_fixture import LEXICON


FEED = "kafka_partition int, kafka_offset bigint, record_key string, payload string, broker_ts timestamp"
START = dt.datetime(2026, 6, 1)
GOOD, BAD = "great love happy", "this is bad"


def message(offset, seconds, text, user="1", partition=0):
    """A made-up record that arrives so many seconds after the start."""
    return (partition, offset, None, json.dumps({"platform": "web", "userId": user, "message": text, "groupId": "9"}), START + dt.timedelta(seconds=seconds))


def blank(offset, seconds):
    """A made-up record without a message, as later traffic that closes windows."""
    return (9, offset, None, "", START + dt.timedelta(seconds=seconds))


def arrive(spark, src, rows):
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(src)


def stream(spark, src, lexicon, outputs, checkpoint, **options):
    source = file_message_stream(spark, src, max_files_per_trigger=1)
    start_moderation_stream(source, lexicon, outputs, checkpoint, available_now=True, **options).awaitTermination()


def replay(spark, rows, lexicon, outputs):
    run_replay(spark, spark.createDataFrame(rows, FEED), lexicon, outputs)
    return sorted(replay_actions(spark, outputs).collect())


def same_documents(spark, outputs, replayed):
    drop = lambda df: sorted(df.drop("timestamp").collect())
    return drop(stream_documents(spark, outputs)) == drop(replay_documents(spark, replayed))


def test_a_message_is_decided_although_nobody_writes_afterwards(spark, scratch_dir):
    src, outputs, seconds = f"{scratch_dir}/in", StreamOutputs(f"{scratch_dir}/out"), 5
    sent = dt.datetime.now(dt.timezone.utc)
    row = message(1, 0, BAD)
    arrive(spark, src, [(*row[:4], sent)])
    query = start_moderation_stream(
        file_message_stream(spark, src), LEXICON, outputs, f"{scratch_dir}/ckpt", trigger_seconds=seconds, seconds=seconds, settle=3)
    try:
        for _ in range(60):
            if query.awaitTermination(1) or stream_actions(spark, outputs).count():
                break
    finally:
        query.stop()
    delay = decision_delays(spark, outputs).first()
    assert (delay.n_messages, delay.n_actions) == (1, 1)
    written = delay.written_at.astimezone(dt.timezone.utc) - delay.received_at.astimezone(dt.timezone.utc)
    assert dt.timedelta(0) <= written <= dt.timedelta(seconds=2 * seconds + 10)  # two intervals, and time for a slow machine to write


def test_a_window_is_decided_whole_across_a_stop(spark, scratch_dir):
    rows = [message(1, 1, GOOD), message(2, 10, BAD), message(3, 20, BAD), message(3, 20, BAD), message(4, 31, BAD, "2")]
    src, outputs = f"{scratch_dir}/in", StreamOutputs(f"{scratch_dir}/out")
    arrive(spark, src, rows[:1])
    stream(spark, src, LEXICON, outputs, f"{scratch_dir}/ckpt")
    assert stream_actions(spark, outputs).count() == stream_documents(spark, outputs).count() == 0
    arrive(spark, src, rows[1:3])  # the job was stopped amid the first window
    arrive(spark, src, rows[2:])
    stream(spark, src, LEXICON, outputs, f"{scratch_dir}/ckpt")
    stream(spark, src, LEXICON, outputs, f"{scratch_dir}/ckpt")  # nothing arrives, so the clock closes the last windows
    replayed = ReplayOutputs(f"{scratch_dir}/replay")
    expected = replay(spark, rows, LEXICON, replayed)
    assert [r.kafka_offset for r in expected] == [3, 4]
    assert sorted(stream_actions(spark, outputs).collect()) == expected
    assert same_documents(spark, outputs, replayed)
    decisions = {r.kafka_offset: r.log_line for r in stream_decisions(spark, outputs).collect()}
    line = "User {}: La negativita' supera la positivita'"
    assert decisions == {1: None, 2: None, 3: line.format(1), 4: line.format(2)}
    assert sorted(r.value for r in spark.read.text(f"{outputs.root}/flag_log").collect()) == [line.format(1), line.format(2)]


def test_few_messages_are_written_in_one_file(spark, scratch_dir):
    src, outputs = f"{scratch_dir}/in", StreamOutputs(f"{scratch_dir}/out")
    arrive(spark, src, [message(k, 1, BAD, str(k)) for k in range(200)] + [blank(1, 3600)])
    stream(spark, src, LEXICON, outputs, f"{scratch_dir}/ckpt")
    for table in ("decisions", "actions", "documents"):
        assert len(list(Path(outputs.root).glob(f"{table}/epoch=*/part-*"))) == 1, table


def test_results_are_what_the_sinks_hold(spark, scratch_dir):
    src, outputs, replayed = f"{scratch_dir}/in", StreamOutputs(f"{scratch_dir}/out"), ReplayOutputs(f"{scratch_dir}/replay")
    rows = [message(1, 1, BAD), message(2, 2, BAD, "2"), blank(1, 3600)]
    arrive(spark, src, rows)
    stream(spark, src, LEXICON, outputs, f"{scratch_dir}/ckpt")
    replay(spark, rows, LEXICON, replayed)
    for root, actions, documents in [(outputs.root, lambda: stream_actions(spark, outputs), lambda: stream_documents(spark, outputs)),
                                     (replayed.root, lambda: replay_actions(spark, replayed), lambda: replay_documents(spark, replayed))]:
        for sink, result in (("actions", actions), ("documents", documents)):
            assert {r.kafka_offset for r in result().collect()} == {1, 2}
            held = spark.read.parquet(f"{root}/{sink}")
            folder = next(Path(f"{root}/{sink}").iterdir())
            left = [tuple(r) for r in held.select("batch_start", "kafka_partition", "kafka_offset", "item", "value").where("kafka_offset = 2").collect()]
            spark.createDataFrame(left, LINE_SCHEMA).write.mode("overwrite").parquet(str(folder))  # as if one line had got lost
            assert {r.kafka_offset for r in result().collect()} == {2}


def test_a_late_record_has_its_window_decided_again(spark, scratch_dir):
    rows = [message(1, 1, BAD), message(2, 2, BAD, "2"), blank(1, 3600), message(1, 3, GOOD, partition=1), message(2, 4, BAD, "3", 1), message(3, 40, BAD, "4", 1)]
    src, outputs = f"{scratch_dir}/in", StreamOutputs(f"{scratch_dir}/out")
    for part in (rows[:3], rows[3:5], rows[5:], []):
        if part:
            arrive(spark, src, part)
        stream(spark, src, LEXICON, outputs, f"{scratch_dir}/ckpt")
    replayed = ReplayOutputs(f"{scratch_dir}/replay")
    expected = replay(spark, rows, LEXICON, replayed)
    assert sorted(r.userId for r in expected) == ["2", "3", "4"]
    assert sorted(stream_actions(spark, outputs).collect()) == expected
    assert same_documents(spark, outputs, replayed)
    sent = [json.loads(r["value"])["userId"] for r in spark.read.parquet(f"{outputs.root}/actions").collect()]
    assert sorted(sent) == ["1", "2", "3", "4"]  # the first decision had banned user 1


def test_late_records_find_their_window_in_merged_folders(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(windows, "MERGED_TOGETHER", 2)
    root = f"{scratch_dir}/out"
    arrivals = [[message(1, 1, GOOD)], [message(2, 100, GOOD)], [message(3, 200, GOOD)], [message(4, 300, GOOD)], [message(1, 5, BAD, partition=1), message(5, 400, GOOD)]]
    found = []
    for epoch, rows in enumerate(arrivals):
        arrived = spark.createDataFrame(rows, FEED).toDF("partition", "offset", "key", "value", "timestamp")
        records = windows.windows_to_decide(arrived, epoch, root)
        again = windows.windows_to_decide(arrived, epoch, root, now=2**60)  # a micro-batch that is done again keeps its windows
        assert (records is None) == (again is None) and (records is None or sorted(map(repr, records.collect())) == sorted(map(repr, again.collect())))
        found.append(records and sorted((r["partition"], r["offset"]) for r in records.collect()))
    assert found == [None, [(0, 1)], [(0, 2)], [(0, 3)], [(0, 1), (0, 4), (1, 1)]]
    assert {r["offset"]: r["decided"] for r in records.where("partition = 0").collect()} == {1: True, 4: False}
    assert len(list(Path(f"{root}/merged").iterdir())) == 2


def still_written(messages, actions):
    """Messages after an earlier window's ban, by comparing each message with each ban."""
    found = []
    for m in messages:
        who = (m.platform, m.userId, m.groupId)
        bans = {a.batch_start for a in actions if (a.platform, a.userId, a.groupId) == who and a.batch_start < m.batch_start}
        if bans and None not in who:
            found.append((m.kafka_partition, m.kafka_offset, m.item, m.batch_start, *who, min(bans), len(bans)))
    return sorted(found)


def test_messages_after_a_ban_are_found_across_restarts_and_late_records(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ban_watch, "MERGED_TOGETHER", 2)
    elsewhere = lambda row, **changes: (*row[:3], json.dumps(json.loads(row[3]) | changes), row[4])
    arrivals = [
        [message(1, 1, BAD), message(2, 2, BAD, "2"), message(3, 3, GOOD, "3"), elsewhere(message(4, 4, BAD, "4"), groupId=None), blank(1, 60)],
        [message(5, 100, GOOD), message(6, 101, BAD, "2"), message(7, 102, GOOD, "3"), elsewhere(message(9, 104, GOOD, "4"), groupId=None), blank(2, 160)],
        [message(10, 200, GOOD), message(11, 201, GOOD, "2"), message(11, 201, GOOD, "2"), message(12, 202, GOOD, " 2"),
         elsewhere(message(8, 203, GOOD, "2"), groupId="8"), blank(3, 260)],
        [message(1, 5, GOOD, partition=1), message(2, 6, BAD, "3", 1), message(3, 7, BAD, "3", 1)],  # late: lifts the ban of user 1, bans user 3
        [message(13, 300, GOOD), message(14, 301, GOOD, "2"), message(15, 302, GOOD, "3")],
        [],
    ]
    src, outputs = f"{scratch_dir}/in", StreamOutputs(f"{scratch_dir}/out", watch_bans=True)
    found = []
    for rows in arrivals:
        if rows:
            arrive(spark, src, rows)
        stream(spark, src, LEXICON, outputs, f"{scratch_dir}/ckpt")
        found.append(sorted(map(tuple, ban_watch.ignored_bans(spark, outputs.root).collect())))
    assert [r[1] for r in found[1]] == [5, 6]  # user 1 counts until the late record has come
    replayed = ReplayOutputs(f"{scratch_dir}/replay")
    replay(spark, [r for rows in arrivals for r in rows], LEXICON, replayed)
    expected = still_written(replay_documents(spark, replayed).collect(), replay_actions(spark, replayed).collect())
    assert {r[1]: r[-1] for r in expected} == {6: 1, 7: 1, 11: 2, 14: 2, 15: 1}
    assert found[-1] == expected


def test_an_ordinary_micro_batch_reads_no_older_folders(spark, scratch_dir):
    root = f"{scratch_dir}/out"
    for epoch in range(4):
        arrived = spark.createDataFrame([message(epoch, 100 * epoch, GOOD)], FEED).toDF("partition", "offset", "key", "value", "timestamp")
        records = windows.windows_to_decide(arrived, epoch, root)
    read = {Path(f).parent.name for f in records.inputFiles()}
    assert read == {"epoch=2", "epoch=3"}  # the closing window's records, and this micro-batch's windows


def test_documents_after_a_crash(spark, scratch_dir):
    src, outputs = f"{scratch_dir}/in", StreamOutputs(f"{scratch_dir}/out")
    arrive(spark, src, [message(1, 1, BAD), message(2, 2, GOOD, "2"), blank(1, 3600)])

    def crash(batch, epoch):  # made-up failure after all of a micro-batch's outputs are written
        moderation_handler(LEXICON, outputs)(batch, epoch)
        raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException):
        stream(spark, src, LEXICON, outputs, f"{scratch_dir}/ckpt", handler=crash)
    stream(spark, src, LEXICON, outputs, f"{scratch_dir}/ckpt")
    assert stream_documents(spark, outputs).count() == 2
    assert stream_actions(spark, outputs).count() == spark.read.parquet(f"{outputs.root}/actions").count() == 1


def test_preview_shows_scores_and_decisions(spark, scratch_dir, capsys):
    src, outputs = f"{scratch_dir}/in", StreamOutputs(f"{scratch_dir}/out")
    arrive(spark, src, [message(1, 1, BAD), blank(1, 3600)])
    stream(spark, src, LEXICON, outputs, f"{scratch_dir}/ckpt", preview=True)
    shown = capsys.readouterr().out
    assert "positivity" in shown and "avg_negativity" in shown


def test_rerun_of_one_batch_leaves_the_others(spark, tiny, scratch_dir):
    lexicon, feed, outputs = lexicon_for(spark, tiny), read_feed(spark, tiny), ReplayOutputs(f"{scratch_dir}/replay")
    state = lambda: [
        sorted(map(repr, df.collect())) for df in (
            replay_actions(spark, outputs), replay_documents(spark, outputs).drop("timestamp"), replay_rejected(spark, outputs), replay_log(spark, outputs),
            replay_lines(spark, outputs, "actions"), replay_lines(spark, outputs, "documents").select("batch_start", F.regexp_replace("value", '"timestamp".*', "")))
    ]
    run_replay(spark, feed, lexicon, outputs)
    before = state()
    assert all(before)
    batch = replay_actions(spark, outputs).first().batch_start
    one = feed.where((F.col("broker_ts") >= F.lit(batch)) & (F.col("broker_ts") < F.lit(batch + dt.timedelta(seconds=15))))
    run_replay(spark, one, lexicon, outputs)
    assert state() == before
    friendly = Lexicon({"great": 3.0})  # flags nobody
    run_replay(spark, one, friendly, outputs)
    left = replay_actions(spark, outputs)
    assert left.count() == sum("batch_start" in r for r in before[0]) - sum(repr(batch) in r for r in before[0])
    run_replay(spark, feed, friendly, outputs)
    assert replay_actions(spark, outputs).count() == replay_lines(spark, outputs, "actions").count() == replay_log(spark, outputs).count() == 0
    assert len(state()[1]) == len(before[1])


def test_sinks_without_rows_read_as_empty(spark, scratch_dir):
    none = spark.createDataFrame([], "batch_start timestamp, value string, document string")
    write_actions(none.select("batch_start", "value"), Folder(f"{scratch_dir}/a"), "batch_start")
    write_documents(none.select("batch_start", "document"), Folder(f"{scratch_dir}/d"), "batch_start")
    assert read_actions(spark, Folder(f"{scratch_dir}/a")).count() == 0
    assert read_documents(spark, Folder(f"{scratch_dir}/d")).count() == 0
    assert replay_actions(spark, ReplayOutputs(f"{scratch_dir}/never")).count() == 0


def test_a_big_batch_is_written_as_several_files(spark, scratch_dir):
    big, small = START, START + dt.timedelta(seconds=15)
    rows = spark.createDataFrame([(i, big if i < 900 else small, f"line {i}") for i in range(920)], "id int, batch_start timestamp, value string")
    write_lines_by_batch(F.col("value"), rows, "batch_start", f"{scratch_dir}/out", rows_per_file=100)
    files = {p.name: len(list(p.glob("part-*"))) for p in Path(f"{scratch_dir}/out").glob("batch_us=*")}
    assert sorted(files.values())[0] == 1 and sorted(files.values())[1] > 1
    lines = read_lines(spark, f"{scratch_dir}/out").groupBy("batch_start").count().collect()
    assert {r.batch_start: r["count"] for r in lines} == {big: 900, small: 20}


def test_writing_by_batch_works_rows_out_once(spark, scratch_dir):
    worked_out = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(START, f"line {i}") for i in range(50)], "batch_start timestamp, value string")
    write_lines_by_batch(F.col("value"), rows.mapInArrow(count, rows.schema), "batch_start", f"{scratch_dir}/out")
    assert read_lines(spark, f"{scratch_dir}/out").count() == worked_out.value == 50


def test_raw_text_is_kept_of_rejects_only(spark, scratch_dir, monkeypatch):
    kept = {}

    def noted(session, df, purpose):
        kept[purpose] = written(session, df, purpose)
        return kept[purpose]

    monkeypatch.setattr(moderation, "written", noted)
    rows = [message(1, 1, BAD), (0, 2, None, "made-up broken record", START)]
    batch = spark.createDataFrame(rows, FEED).toDF("partition", "offset", "key", "value", "timestamp")
    outputs = StreamOutputs(f"{scratch_dir}/out")
    moderation_handler(LEXICON, outputs)(batch, 0)
    assert {r.kafka_offset: r.payload for r in kept["classified"].collect()} == {1: None, 2: "made-up broken record"}
    assert [r.rejected_payload for r in spark.read.parquet(f"{outputs.root}/rejected").collect()] == ["made-up broken record"]


def test_batch_without_messages_writes_nothing(spark, scratch_dir):
    ts = dt.datetime(2026, 6, 1, 0, 0, 1)
    # Made-up records: blank payloads and one malformed payload, no message.
    late = ts + dt.timedelta(hours=1)
    rows = [(0, 5, None, "", late), (0, 1, None, "", ts), (0, 2, None, "  ", ts), (0, 3, None, "[]", ts), (0, 4, "k", '{"userId":"1","mess', ts)]
    src = f"{scratch_dir}/in"
    spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset bigint, record_key string, payload string, broker_ts timestamp"
    ).coalesce(1).write.parquet(src)
    outputs = StreamOutputs(f"{scratch_dir}/stream")
    source = file_message_stream(spark, src)
    start_moderation_stream(source, LEXICON, outputs, f"{scratch_dir}/ckpt", available_now=True).awaitTermination()
    assert not os.path.exists(f"{scratch_dir}/stream/actions")
    assert not os.path.exists(f"{scratch_dir}/stream/documents")
    assert not os.path.exists(f"{scratch_dir}/stream/decisions")
    rejected = spark.read.parquet(f"{scratch_dir}/stream/rejected").collect()
    assert [r.rejected_payload for r in rejected] == ['{"userId":"1","mess']
