"""From raw topic records to the scored message table.

decode -> conform -> score -> batch -> stamp, all narrow except the
de-duplication of archive repeats (see ``dedupe_feed_records``). The same
function serves a stored archive and a streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsift.functions.sentiment import Lexicon
from chatsift.functions.timing import DEFAULT_BATCH_SECONDS, batch_start
from chatsift.operators.batches import stamp_processing_time
from chatsift.operators.decode import classify_records, explode_messages
from chatsift.operators.scoring import dealt, score_messages
from chatsift.schemas import MESSAGE_FIELDS, MESSAGE_KEY

SCORED_COLUMNS = [*MESSAGE_KEY, "batch_start", *MESSAGE_FIELDS, "positivity", "negativity", "timestamp"]


def decoded_messages(classified: DataFrame, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Messages of decoded records with their arrival batch (all of a record's messages share it)."""
    withbatch = classified.withColumn("batch_start", batch_start(F.col("broker_ts"), seconds))
    return explode_messages(withbatch, ["batch_start", "broker_ts"])


def score_feed_messages(
    classified: DataFrame,
    lexicon: Lexicon,
    seconds: int = DEFAULT_BATCH_SECONDS,
    clock: Column | None = None,
    method: str = "basic",
    tasks: int | None = None,
) -> DataFrame:
    """The scored message table: key, batch, the four fields, both scores and the
    processing stamp of the batch. ``tasks``: see ``dealt``."""
    messages = dealt(decoded_messages(classified, seconds), tasks)
    scored = score_messages(messages, lexicon, "message", method)
    return stamp_processing_time(scored, clock).select(*SCORED_COLUMNS)
