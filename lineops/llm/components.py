"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineops.llm.columns import settled


#: Links that a task holds before it reduces them, and that one task may join at the end.
HELD = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as ``a - b`` do, each from an id to the smallest one it is connected to."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, higher := root[root]):
            root = higher
        left, right = root[left], root[right]
        apart = left != right
        left, right = left[apart], right[apart]
    joined = root != np.arange(len(ids))
    return ids[joined], ids[root[joined]]


def reduce_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links ``a, b`` of one task as stars; also for functions that find links, so that one Python process does both."""
    held, waiting, n = (np.zeros(0, np.int64),) * 2, [], 0
    for batch in batches:
        waiting.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        n += len(batch)
        if n >= max(HELD, len(held[0])):
            held, waiting, n = stars(*map(np.concatenate, zip(held, *waiting))), [], 0
    a, b = stars(*map(np.concatenate, zip(held, *waiting)))
    for first in range(0, len(a), HELD):
        yield pa.RecordBatch.from_arrays([pa.array(a[first:first + HELD]), pa.array(b[first:first + HELD])], ["a", "b"])


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every end of the links of one task with the smallest id it is connected to."""
    for batch in reduce_links(batches):
        a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        centres = np.unique(b)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([a, centres])), pa.array(np.concatenate([b, centres]))], ["id", "component"])


def components(links: DataFrame, held: int = HELD) -> DataFrame:
    """``id, component`` for every end of ``links(a, b)``, all of type long: the same component for all that links connect.

    While there are more than ``held`` links, they are contracted in rounds: each node joins the neighbour that comes first in an order
    drawn anew, by which chains, stars and dense groups all shrink by a constant factor, and the links between
    the joined nodes are kept, reduced to stars around the smallest ids in each task. Only nodes and links are shuffled, never whole groups. The last ``held`` links,
    some 16 MB, are joined by one task.
    """
    reduced = lambda pairs: settled(pairs.mapInArrow(reduce_links, "a long, b long"))
    left = settled(links.where("a != b").select("a", "b"))
    labels, draw = None, 0
    while left.count() > held:
        draw += 1
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(draw), c).alias("order"), F.col(c).alias("id"))
        up = ends.groupBy(F.col("a").alias("id")).agg(F.min(F.least(order("a"), order("b")))["id"].alias("up"))
        up = settled(up.join(up.select(F.col("id").alias("up"), F.col("up").alias("top")), "up").select("id", F.col("top").alias("up")))
        a, b = up.select(F.col("id").alias("a"), F.col("up").alias("ua")), up.select(F.col("id").alias("b"), F.col("up").alias("ub"))
        left = reduced(left.join(a, "a").join(b, "b").where("ua != ub").select(F.col("ua").alias("a"), F.col("ub").alias("b")))
        labels = _relabelled(labels, up.withColumnRenamed("up", "component"))
    return settled(_relabelled(labels, left.coalesce(1).mapInArrow(_labelled, "id long, component long")))


def _relabelled(labels: DataFrame | None, step: DataFrame) -> DataFrame:
    """``labels`` after their components were joined as ``step(id, component)`` says."""
    if labels is None:
        return step
    step = step.select(F.col("id").alias("component"), F.col("component").alias("up"))
    return labels.join(step, "component", "left").select("id", F.coalesce("up", "component").alias("component"))
