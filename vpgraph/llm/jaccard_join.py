"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document is the set of hashes of its word runs.  The hashes fall into 256 groups,
and the numbers of hashes per group make the document a point.  Two sets share at
most the sum of the smaller coordinate of every group, so a packed R-tree over the
points finds all documents that can still be similar enough; those are then compared
hash by hash.

No single tree holds the corpus.  Documents meet in a tree only if they agree on the
smallest hashes of some slice of the hash space (short documents: on one of their
smallest hashes, which is exact).  A pair at the threshold fails to meet with a
probability below 1e-11.  Equal sets count as one point throughout, and only
connected groups leave a tree, never pairs, so large groups of copies cost little.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import cut
from . import text_hash
from .grouped_rows import dealt, runs_of

GROUPS = 256
#: Most points that one half of a tree's rows may hold; larger groups are dealt out by pairs of blocks.
BLOCK = 6000


def _slices(percent: int) -> int:
    return math.ceil(math.log(1e-11) / math.log(1 - (percent / 100) ** 2))


def _addresses(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Where a set (sorted hashes) is to meet others: two sets at the threshold share an address."""
    n, slices = len(hashes), _slices(percent)
    least = int(1.5 * slices)
    found = []
    if 0 < n <= least * 100 // percent + 1:
        found.append(text_hash.mix(hashes[: n - (n * percent + 99) // 100 + 1] + np.uint64(7)))
    if n >= least:
        edges = (np.arange(2 * slices + 1, dtype=object) * ((1 << 64) - 1) // (2 * slices)).astype(np.uint64)
        at = np.searchsorted(hashes, edges)
        first = np.where(at[:-1] < at[1:], hashes[np.minimum(at[:-1], n - 1)], np.uint64(0))
        pair = text_hash.mix(first[::2]) + first[1::2]
        used = (first[::2] != 0) | (first[1::2] != 0)
        found.append(text_hash.mix(pair + np.arange(slices, dtype=np.uint64))[used])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _name(hashes: np.ndarray) -> bytes:
    """Sixteen bytes that name a set."""
    return np.array([hashes.sum(dtype=np.uint64), text_hash.mix(hashes).sum(dtype=np.uint64)], np.uint64).tobytes()


def _point(hashes: np.ndarray) -> bytes:
    return np.minimum(np.bincount((hashes & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS), 255).astype(np.uint8).tobytes()


class CountTree:
    """A packed R-tree over group counts: leaves of points of like size under their upper corners."""

    def __init__(self, sizes: np.ndarray, points: np.ndarray, rows: np.ndarray, leaf: int = 64) -> None:
        self.rows = rows[np.argsort(sizes[rows], kind="stable")]
        self.sizes, self.points, self.leaf = sizes[self.rows], points[self.rows], leaf
        starts = np.arange(0, len(rows), leaf)
        self.corner = np.maximum.reduceat(self.points, starts, axis=0)
        self.least = self.sizes[starts]

    def reach(self, size: int, point: np.ndarray, percent: int) -> np.ndarray:
        """Rows whose bound on the overlap with the given point reaches the threshold."""
        nodes = np.flatnonzero(_can(size, point, self.least, self.corner, percent))
        at = (nodes[:, None] * self.leaf + np.arange(self.leaf)).ravel()
        at = at[at < len(self.rows)]
        return self.rows[at[_can(size, point, self.sizes[at], self.points[at], percent)]]


def _can(size: int, point: np.ndarray, sizes: np.ndarray, points: np.ndarray, percent: int) -> np.ndarray:
    bound = np.minimum(points, point).sum(axis=1, dtype=np.int64)
    # a count of 255 may stand for more, so that very large sets are always compared
    return ((100 + percent) * bound >= percent * (size + sizes)) | ((point == 255) & (points == 255)).any(axis=1)


def linked_groups(sizes: np.ndarray, points: np.ndarray, percent: int, sets: list[np.ndarray] | None = None) -> np.ndarray:
    """A label for every row: rows joined by a chain of links have the same one.

    Without ``sets`` a link is a bound that reaches the threshold, with them a true
    similarity.  Every row found leaves the search, so a group of copies takes one
    long look-up and many short ones.
    """
    labels = np.full(len(sizes), -1)
    tree = CountTree(sizes, points, np.arange(len(sizes)))
    left = len(sizes)
    for seed in range(len(sizes)):
        if labels[seed] >= 0:
            continue
        labels[seed], left, queue = seed, left - 1, [seed]
        while queue and left:
            if left < len(tree.rows) // 2:
                tree = CountTree(sizes, points, np.flatnonzero(labels < 0))
            row = queue.pop()
            near = tree.reach(int(sizes[row]), points[row], percent)
            near = near[labels[near] < 0]
            if sets is not None and len(near):
                near = near[_similar(sets[row], [sets[i] for i in near], percent)]
            labels[near], left = seed, left - len(near)
            queue.extend(near.tolist())
    return labels


def _similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    sizes = np.fromiter(map(len, others), np.int64, len(others))
    values = np.concatenate(others)
    hits = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    shared = np.add.reduceat(hits.astype(np.int64), np.concatenate(([0], np.cumsum(sizes)[:-1])))
    return 100 * shared >= percent * (len(one) + sizes - shared)


def _sketches(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_hash.portions(batches):
            names, sizes, keys, points = [], [], [], []
            for hashes in text_hash.shingle_sets(batch.column("text").to_pylist(), shingle):
                names.append(_name(hashes))
                sizes.append(len(hashes))
                keys.append(_addresses(hashes, percent).view(np.int64))
                points.append(_point(hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(points, pa.binary())],
                ["id", "node", "n", "keys", "point"],
            )

    return run


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_hash.portions(batches):
            sets = list(text_hash.shingle_sets(batch.column("text").to_pylist(), shingle))
            same = pa.array([_name(s) == node for s, node in zip(sets, batch.column("node").to_pylist())], pa.bool_())
            out = pa.RecordBatch.from_arrays(
                [batch.column("component"), batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["component", "node", "hashes"],
            )
            yield out.filter(same)

    return run


def _star(nodes: list[bytes], labels: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """Each row of a group with the group's smallest node."""
    least: dict[int, bytes] = {}
    for node, label in zip(nodes, labels.tolist()):
        least[label] = min(node, least.get(label, node))
    return ((node, least[label]) for node, label in zip(nodes, labels.tolist()) if node != least[label])


def _links(percent: int):
    """Search each task's rows; rows hold either points or whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[tuple[bytes, bytes]] = set()
        for rows in runs_of(batches, "task"):
            nodes = rows.column("node").to_pylist()
            sets = None
            if "hashes" in rows.schema.names:
                sets = [np.frombuffer(x, np.uint64) for x in rows.column("hashes").to_pylist()]
                sizes, points = np.fromiter(map(len, sets), np.int64, len(sets)), b"".join(map(_point, sets))
            else:
                sizes, points = rows.column("n").to_numpy(), b"".join(rows.column("point").to_pylist())
            labels = linked_groups(sizes, np.frombuffer(points, np.uint8).reshape(-1, GROUPS), percent, sets)
            if new := [x for x in _star(nodes, labels) if x not in known]:
                if len(known) > 100_000:
                    known.clear()
                known.update(new)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*new)], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 75) -> DataFrame:
    """The group of near-duplicates of every document: ``(id, n_shingles, component_id)``.

    Two documents are linked if their shingle sets have a Jaccard similarity of
    ``percent`` per cent or more; ``component_id`` is the smallest id reachable by links.
    Letters A-Z count as small ones, and words end at ASCII white space.  A text of fewer
    than ``shingle`` words is one shingle.  A text without words, or a null one, is linked
    with nothing.  Repeated rows give repeated rows; a null id stays null, takes no part in
    links and has no component.  Other columns are not looked at.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sketches = cut(docs.mapInArrow(_sketches(shingle, percent), f"id {kind}, node binary, n long, keys array<long>, point binary"))
    whole = sketches.where("n > 0 and id is not null")
    first = cut(whole.groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys"), F.first("point").alias("point")))

    met = first.select("node", F.explode("keys").alias("key"))
    rooms = met.groupBy("key").agg(F.count("*").alias("rows"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who")).where("rows > 1")
    rooms = rooms.groupBy("rows", "who").agg(F.min("key").alias("key"))  # the same company need not meet twice
    seated = dealt(met.join(rooms.select("key", "rows"), "key"), "key", BLOCK)
    maybe = seated.join(first.select("node", "n", "point"), "node").repartition("task").sortWithinPartitions("task")
    groups = connected_components(maybe.select("task", "node", "n", "point").mapInArrow(_links(percent), "a binary, b binary"), "a", "b")

    members = groups.join(first.select("node", "id"), "node").select("id", "node", "component")
    sets = docs.join(members, "id").select("component", "node", "text").mapInArrow(_sets(shingle), "component binary, node binary, hashes binary")
    sets = sets.join(groups.groupBy("component").agg(F.count("*").alias("rows")), "component")
    sure = dealt(sets, "component", BLOCK).select("task", "node", "hashes").repartition("task").sortWithinPartitions("task")
    links = connected_components(sure.mapInArrow(_links(percent), "a binary, b binary"), "a", "b")

    named = first.select("node", "id").join(links, "node", "left").select("node", "id", F.coalesce("component", "node").alias("component"))
    ids = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = cut(named.join(ids, "component").select("node", "component_id"))
    linked = whole.select("id", "n", "node").join(named, "node").select("id", "n", "component_id")
    alone = sketches.where("n = 0 or id is null").select("id", "n", F.col("id").alias("component_id"))
    return linked.unionAll(alone).select(F.col("id").alias(id), F.col("n").alias("n_shingles"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
