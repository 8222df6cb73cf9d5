"""Groups of linked rows, and the exchange of packed numbers between tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The connected group of every linked id: ``id`` and ``component_id``, its smallest member.

    ``links`` has pairs ``a``, ``b``, in any order and repeated at will. Each round links
    the neighbours of a node to the smallest of them, first those above the node, then
    those below, until the links form stars. Rounds grow with the logarithm of the longest
    path; each is stored, so a lost executor repeats at most one.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if after == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                links.select("b", "b").distinct()
            )
        before = after
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(down.union(least).distinct(), "links")


def packed_by_part(parts: int, keys: np.ndarray, *values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows ``part, keys, values...`` with the packed numbers of each part of the key range."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    columns = [
        pa.array([x.tobytes() for x in np.split(column[order], starts[1:])] if len(found) else [], pa.binary())
        for column in (keys, *values)
    ]
    names = ["part", "keys", *(f"value{i}" for i in range(len(values)))]
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *columns], names=names)


def unpacked(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The numbers of all rows of a packed column, joined."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Complete groups of rows with equal keys from a partition sorted by them."""
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        values = np.stack([table[k].to_numpy() for k in keys], 1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        edges = [0, *cuts.tolist(), len(table)]
        if waiting and tuple(values[0]) != last:
            yield pa.concat_tables(waiting)
            waiting = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            waiting.append(table.slice(start, end - start))
            if end < len(table):
                yield pa.concat_tables(waiting) if len(waiting) > 1 else waiting[0]
                waiting = []
        last = tuple(values[-1])
    if waiting:
        yield pa.concat_tables(waiting)
