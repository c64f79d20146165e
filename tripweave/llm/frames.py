"""Small DataFrame helpers the corpus operators share."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripweave.session import cut_lineage

#: Rows a table may have and still be broadcast; beyond it the join shuffles.
BROADCAST_ROWS = 2_000_000

#: The six ASCII white-space characters that separate words.
ASCII_SPACES = " \t\n\x0b\x0c\r"
ASCII_SPACE_BYTES = ASCII_SPACES.encode()
SPACE_RUN = re.compile("[ \t\n\x0b\x0c\r]+")


def settled(df: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a slim lookup table; mark it for broadcast only if its exact row count allows.

    Above the limit the table is joined by shuffle.  Being a plain stored table then, it
    leaves adaptive execution free to split a hot key on the other side.
    """
    stored = cut_lineage(df)
    return F.broadcast(stored) if stored.count() <= broadcast_rows else stored


def lookup(df: DataFrame, at_most: int, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A lookup table that has ``at_most`` rows for certain: broadcast if these are few, else settled."""
    return F.broadcast(df) if at_most <= broadcast_rows else settled(df, broadcast_rows)


def free_name(df: DataFrame, base: str) -> str:
    """A column name derived from ``base`` that ``df`` does not have, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def keep_where(df: DataFrame, condition) -> DataFrame:
    """Rows for which a (possibly Python-backed) boolean column holds; all columns unchanged."""
    name = free_name(df, "keep_row")
    return df.withColumn(name, condition).filter(F.col(name)).drop(name)


def arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of Arrow batches as plain Python values, one at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def arrow_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The rows as Arrow batches of at most ``size`` rows."""
    rows = iter(rows)
    while block := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*block), schema)],
                                         schema=schema)


def joined_sha256(parts: DataFrame, separator: str) -> DataFrame:
    """(key, sha256) of the joined parts of each key, for rows (key long, part string).

    The rows of a key must lie together, in order, in one partition.  They are hashed as they
    pass, so a key may have any number of them.
    """
    def digests(batches):
        for key, rows in groupby(arrow_rows(batches), itemgetter(0)):
            digest, gap = sha256(), b""
            for _, part in rows:
                digest.update(gap + part.encode())
                gap = separator.encode()
            yield key, digest.hexdigest()

    key = parts.columns[0]
    kind = parts.schema[0].dataType.simpleString()
    schema = pa.schema([(key, pa.string() if kind == "string" else pa.int64()), ("sha256", pa.string())])
    return parts.mapInArrow(lambda batches: arrow_batches(digests(batches), schema), f"`{key}` {kind}, sha256 string")
