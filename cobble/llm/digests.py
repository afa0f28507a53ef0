"""Digests of long texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .streams import map_rows


def short_digest(value: Column) -> Column:
    """The first half of a text's SHA-256, as 16 bytes."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def joined_digests(parts: DataFrame, key: str, part: str, separator: str) -> DataFrame:
    """Per ``key`` the SHA-256 of its ``part`` texts joined by ``separator``, as the column ``digest``.

    A key's rows must follow each other in one partition, in order.  They are read
    as a stream, so a long text never has to fit into memory.
    """
    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for own, texts in groupby(rows, lambda row: row[0]):
            state = hashlib.sha256(next(texts)[1].encode())
            for _, text in texts:
                state.update((separator + text).encode())
            yield own, state.hexdigest()

    return map_rows(parts.select(key, part), digest, f"{key} {parts.schema[key].dataType.simpleString()}, digest string")
