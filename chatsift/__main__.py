"""Command line: replay a stored archive, or run the live moderation stream."""

from __future__ import annotations

import argparse

from chatsift.functions.timing import DEFAULT_BATCH_SECONDS
from chatsift.jobs.lexicon_jobs import lexicon_for
from chatsift.plans.replay import ReplayOutputs, run_replay
from chatsift.session import build_session
from chatsift.sinks.targets import KafkaTopic, SearchIndex
from chatsift.sources.stream import kafka_message_stream
from chatsift.sources.tables import read_feed
from chatsift.streaming.moderation import StreamOutputs, start_moderation_stream
from chatsift.streaming.windows import SETTLE_SECONDS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="chatsift", description=__doc__)
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("replay", help="replay the stored chat feed through the moderation job")
    r.add_argument("--tables", required=True, help="folder holding chat_feed, sentiment_lexicon, lexicon_rules")
    r.add_argument("--out", required=True, help="folder for the job's tables and folder sinks")
    r.add_argument("--batch-seconds", type=int, default=DEFAULT_BATCH_SECONDS)
    r.add_argument("--preview", action="store_true", help="print 20-row previews of scores and decisions")

    s = sub.add_parser("stream", help="run the moderation job on the live topic")
    s.add_argument("--tables", required=True, help="folder holding sentiment_lexicon and lexicon_rules")
    s.add_argument("--servers", required=True)
    s.add_argument("--topic", default="chat-messages")
    s.add_argument("--starting-offsets", default="latest")
    s.add_argument("--actions-topic", default="chat-actions")
    s.add_argument("--index-nodes", help="search nodes; documents are kept in --out in any case")
    s.add_argument("--index", default="chat")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--out", required=True, help="folder for the quarantine, the decisions and the log")
    s.add_argument("--trigger-seconds", type=int, default=DEFAULT_BATCH_SECONDS)
    s.add_argument("--settle", type=int, default=SETTLE_SECONDS, help="seconds after its end that a window waits for records before it is first decided")
    s.add_argument("--watch-bans", action="store_true", help="also keep the messages that users write in groups they were banned from")
    s.add_argument("--preview", action="store_true", help="print 20-row previews of scores and decisions")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session()
    lexicon = lexicon_for(spark, args.tables)
    if args.command == "replay":
        run_replay(spark, read_feed(spark, args.tables), lexicon, ReplayOutputs(args.out),
                   seconds=args.batch_seconds, preview=args.preview)
        return
    source = kafka_message_stream(spark, args.servers, args.topic, args.starting_offsets)
    index = SearchIndex(args.index_nodes, args.index) if args.index_nodes else None
    outputs = StreamOutputs(args.out, actions=KafkaTopic(args.servers, args.actions_topic), index=index, watch_bans=args.watch_bans)
    query = start_moderation_stream(source, lexicon, outputs, args.checkpoint, trigger_seconds=args.trigger_seconds,
                                    settle=args.settle, preview=args.preview)
    query.awaitTermination()


if __name__ == "__main__":
    main()
