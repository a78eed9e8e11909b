"""Arrival batches: the fixed processing-time slices the moderation job decides in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BATCH_SECONDS = 15


def batch_start(ts: Column, seconds: int = DEFAULT_BATCH_SECONDS) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` counted from the UTC epoch."""
    width = F.lit(int(seconds) * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))
