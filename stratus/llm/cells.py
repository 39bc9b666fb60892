"""Compare all members of many groups of any size, without writing pairs.

Groups are dealt out to cells of bounded size, in which tasks compare everything with everything.
They return one row for each member they linked, and ``merge_groups`` joins these into groups
of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.batches import saved


def in_blocks(members: DataFrame, place: str, share: Column) -> DataFrame:
    """Deal out the nodes of each ``place`` so that every two of them meet in exactly one ``cell``.

    Places with one node go. ``share`` is what a node takes up of a block. A place of more than one
    block is cut into parts, and a cell holds one part (``side`` 0) or two (``side`` 1 and 2), of
    which only pairs across count.
    """
    sizes = saved(members.groupBy(place).agg(F.ceil(F.sum(share)).cast("int").alias("parts"), F.count("*").alias("size"))
                  .where("size > 1").drop("size"))
    parted = members.join(sizes, place).withColumn("part", F.pmod(F.xxhash64("node", F.lit(3)), "parts").cast("int"))
    met = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.select(
        F.xxhash64(place, F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
        F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2).alias("side"),
        *[name for name in members.columns if name != place])


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``cell``, cut so that no cell is divided."""
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        kept = batch if kept is None else pa.concat_batches([kept, batch])
        cells = kept.column("cell").to_numpy()
        last = int(np.searchsorted(cells, cells[-1]))
        if last:
            yield kept.slice(0, last)
            kept = kept.slice(last)
    if kept is not None:
        yield kept


def connect(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's group under the links of a symmetric matrix."""
    groups = np.full(len(linked), -1)
    for start in range(len(linked)):
        front = np.array([start]) if groups[start] < 0 else groups[:0]
        while len(front):
            groups[front] = start
            front = np.flatnonzero(linked[front].any(axis=0) & (groups < 0))
    return groups


def compare(members: DataFrame, place: str, values: str, share: Column, read: Callable, close: Callable) -> DataFrame:
    """Compare all nodes that share a ``place``.

    ``read`` turns the column ``values`` into a sequence with an item for each node, and ``close``
    tells which pairs of these items are linked. ``members`` also has ``copies``, the rows that a
    node stands for, and ``share`` is what a node takes up of a block. Returns for every node, once for each cell it
    is in, the ``first`` node it is connected with there and the ``links`` to other rows of the table.
    """
    dealt = in_blocks(members, place, share).select("cell", "side", "node", "copies", values)
    ordered = dealt.repartition("cell").sortWithinPartitions("cell")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            nodes, copies, side = [batch.column(name).to_numpy() for name in ("node", "copies", "side")]
            rows = read(batch.column(values))
            cells = batch.column("cell").to_numpy()
            edges = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1), len(cells)]
            first, links = nodes.copy(), np.zeros(len(nodes), dtype=np.int64)
            for begin, end in zip(edges, edges[1:]):
                if end - begin < 2:
                    continue
                linked = close(rows[begin:end])
                if side[begin]:
                    linked &= side[begin:end, None] != side[None, begin:end]
                np.fill_diagonal(linked, False)
                links[begin:end] = linked @ copies[begin:end]
                first[begin:end] = nodes[begin:end][connect(linked)]
            found = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(column[found]) for column in (nodes, first, links)],
                                             names=["node", "first", "links"])

    return ordered.mapInArrow(link, "node long, first long, links long")


def edges_of(found: DataFrame) -> DataFrame:
    """The connections of ``compare`` as links between two nodes."""
    return found.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()


def merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Join the groups (``node``, ``group``) that ``links`` connect; a group is named after one of its nodes.

    Every round points each linked group to its smallest neighbour, follows the
    pointers, and goes on with the links that still connect different groups.
    """
    def between(pairs: DataFrame, names: DataFrame, name: str, target: str) -> DataFrame:
        for side in ("a", "b"):
            new = names.select(F.col(name).alias(side), F.col(target).alias("new"))
            pairs = pairs.join(new, side, "left").withColumn(side, F.coalesce("new", side)).drop("new")
        return pairs.where("a != b").distinct()

    open_links = saved(between(links.select("a", "b"), groups, "node", "group"))
    while not open_links.isEmpty():
        ends = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointers = saved(ends.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("group"), F.least("a", "b").alias("target")))
        onward = pointers.select(F.col("group").alias("target"), F.col("target").alias("further"))
        pointers = saved(pointers.join(onward, "target", "left")
                         .select("group", F.coalesce("further", "target").alias("target")))
        groups = saved(groups.join(pointers, "group", "left").select("node", F.coalesce("target", "group").alias("group")))
        open_links = saved(between(open_links, pointers, "group", "target"))
    return groups
