"""Helpers that several corpus operators share."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.compute as pc
from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it of a folder or file that tasks read or write."""
    if local := re.match(r"(?:file:)?/+(.*)", uri):
        return fs.LocalFileSystem(), f"/{local[1]}"
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def slices(batches, column: str, most_bytes: int):
    """Arrow batches cut so that the texts of each hold about ``most_bytes`` (one long text may hold more)."""
    for batch in batches:
        texts = batch.column(column)
        sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
        part = (np.cumsum(sizes) - sizes) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)
