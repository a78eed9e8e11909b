"""A small, repeatable console preview for operators (off by default in jobs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 20


def preview_rows(df: DataFrame, order: Sequence[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` rows first in ``order``: a top-k, so each task keeps only ``n`` rows."""
    return df.orderBy(*order).limit(n)


def show_preview(df: DataFrame, order: Sequence[str], n: int = PREVIEW_ROWS, width: int = PREVIEW_WIDTH) -> None:
    """Prints the preview with cells cut to ``width`` characters."""
    preview_rows(df, order, n).show(n, truncate=width)
