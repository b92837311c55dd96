"""Hard negatives: vectors of other labels that an anchor scores nearly as high
as its positives.

Scores are inner products.  Each vector gets one more component that brings all
of them to the same length; then the higher a score, the smaller the distance, and
distances obey the triangle inequality.  So the candidates can be kept in cover
trees: each node has a centre and the radius around it that covers all below, and
each level takes centres far from each other until the radius has halved.

* Vectors are dealt to the nearest of a few pivots, and each share is cut into
  trees that a task can hold, however many equal vectors it has.
* A task descends its trees best first, for a block of anchors at a time.  The
  radius bounds all scores below a node from both sides.  Nodes that can't reach
  what an anchor already has, or lie outside its window, are skipped; the scores of
  the leaves that remain are exact.
* What each task found is merged per anchor.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.workspace import settle

#: Vectors in a tree, about, and in a leaf at most (equal ones aside).
TREE_ROWS, LEAF_ROWS = 8192, 256
MOST_PIVOTS, MOST_CHILDREN = 1024, 16
#: Anchors sent to all tasks at once, and searches that a task runs side by side.
ANCHOR_BLOCK, SIDE_BY_SIDE = 20_000, 2048
#: Rounding errors of distances stay far below this share of a score.
SLACK = 1e-9


def usable(vector: Column | str = "embedding") -> Column:
    """Whether a vector is there and has finite components only."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(odd, F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), column.type.value_type.to_pandas_dtype())
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _levelled(x: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the component that makes them all equally long."""
    x = x.astype(np.float64)
    return np.column_stack([x, np.sqrt(np.maximum(longest - (x * x).sum(axis=1), 0))])


def _distances(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - centre) ** 2).sum(axis=1))


def _deal(pivots: np.ndarray, longest: float):
    def run(batches):
        for batch in batches:
            x = _levelled(_matrix(batch.column("vector"), pivots.shape[1] - 1), longest)
            nearest = np.argmax(x @ pivots.T, axis=1)  # equally long: the highest product is the nearest
            yield batch.append_column("cell", pa.array(nearest.astype(np.int32)))

    return run


class Tree:
    """Nodes in the order in which they were made, the root first.  A node covers
    rows ``first`` to ``last``; ``children`` tells its children, none for a leaf."""

    def __init__(self, x: np.ndarray):
        self.order = np.arange(len(x))
        self.centres, self.radii, self.first, self.last, self.children = [], [], [], [], []
        if len(x):
            self._add(x, 0, len(x), x[0])
        at = 0
        while at < len(self.radii):
            self._split(x, at)
            at += 1

    def _add(self, x: np.ndarray, first: int, last: int, centre: np.ndarray) -> None:
        self.centres.append(centre)
        self.radii.append(float(_distances(x[self.order[first:last]], centre).max()))
        self.first.append(first)
        self.last.append(last)
        self.children.append(range(0))

    def _split(self, x: np.ndarray, at: int) -> None:
        first, last, radius = self.first[at], self.last[at], self.radii[at]
        if last - first <= LEAF_ROWS or radius == 0:
            return
        rows = self.order[first:last]
        inside = x[rows]
        centres = [self.centres[at]]
        near, owner = _distances(inside, centres[0]), np.zeros(len(rows), np.int64)
        while len(centres) < MOST_CHILDREN and near.max() > radius / 2:
            centres.append(inside[np.argmax(near)])
            far = _distances(inside, centres[-1])
            closer = far < near
            near[closer], owner[closer] = far[closer], len(centres) - 1
        self.order[first:last] = rows[np.argsort(owner, kind="stable")]
        ends = first + np.cumsum(np.bincount(owner, minlength=len(centres)))
        made = len(self.radii)
        for centre, lo, hi in zip(centres, [first, *ends[:-1]], ends):
            if hi > lo:
                self._add(x, int(lo), int(hi), centre)
        self.children[at] = range(made, len(self.radii))


def _plant(longest: float, width: int):
    def run(table: pa.Table) -> pa.Table:
        x = _matrix(table.column("vector"), width)
        tree = Tree(_levelled(x, longest))
        x = x[tree.order]
        row = {
            "ids": table.column("vec_id").to_numpy()[tree.order].astype("<i8").tobytes(),
            "labels": table.column("label").to_numpy()[tree.order].astype("<i8").tobytes(),
            "vectors": x.tobytes(),
            "kind": x.dtype.str,
            "centres": np.array(tree.centres, "<f8").tobytes(),
            "radii": tree.radii,
            "first": tree.first,
            "last": tree.last,
            "child": [c.start for c in tree.children],
            "past_child": [c.stop for c in tree.children],
        }
        return pa.Table.from_pylist([row], TREE_ARROW)

    return run


TREE_ARROW = pa.schema(
    [
        *((c, pa.binary()) for c in ("ids", "labels", "vectors")),
        ("kind", pa.string()),
        ("centres", pa.binary()),
        ("radii", pa.list_(pa.float64())),
        *((c, pa.list_(pa.int64())) for c in ("first", "last", "child", "past_child")),
    ]
)
TREE = (
    "ids binary, labels binary, vectors binary, kind string, centres binary, radii array<double>, "
    "first array<long>, last array<long>, child array<long>, past_child array<long>"
)


class Searches:
    """Searches for the best ``wanted`` rows each, over one tree after another.

    ``low`` and ``high`` bound the scores.  ``same`` asks for rows of the
    anchor's own label other than itself, otherwise for rows of other labels.
    """

    def __init__(self, anchors: dict[str, np.ndarray], wanted: int, same: bool):
        self.ids, self.labels, self.x = anchors["ids"], anchors["labels"], anchors["x"]
        self.low, self.high = anchors["low"].copy(), anchors["high"]
        self.wanted, self.same = wanted, same
        self.found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))  # search, score, id

    def _bounds(self, searches: np.ndarray, centre: np.ndarray, radius: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
        """The highest and lowest score that a node can hold for each search."""
        x = self.x[searches]
        total = (x * x).sum(axis=1) + longest
        away = np.sqrt(np.maximum(total - 2 * (x @ centre[:-1]), 0))
        slack = SLACK * total
        return (total - np.maximum(away - radius, 0) ** 2) / 2 + slack, (total - (away + radius) ** 2) / 2 - slack

    def descend(self, tree: dict, longest: float) -> None:
        """Look through one tree, the node with the highest possible score first."""
        turn, heap = count(), []

        def enter(node: int, searches: np.ndarray) -> None:
            most, least = self._bounds(searches, tree["centres"][node], tree["radii"][node], longest)
            hopeful = (most >= self.low[searches]) & (least <= self.high[searches])
            if hopeful.any():
                heapq.heappush(heap, (-float(most[hopeful].max()), next(turn), node, searches[hopeful], most[hopeful]))

        enter(0, np.arange(len(self.ids)))
        while heap:
            _, _, node, searches, most = heapq.heappop(heap)
            searches = searches[most >= self.low[searches]]  # some have found better rows since
            if not len(searches):
                continue
            if tree["past_child"][node] > tree["child"][node]:
                for child in range(tree["child"][node], tree["past_child"][node]):
                    enter(child, searches)
            else:
                for lo in range(tree["first"][node], tree["last"][node], LEAF_ROWS):
                    self._verify(tree, slice(lo, min(lo + LEAF_ROWS, tree["last"][node])), searches)

    def _verify(self, tree: dict, rows: slice, searches: np.ndarray) -> None:
        ids, labels = tree["ids"][rows], tree["labels"][rows]
        scores = self.x[searches] @ tree["vectors"][rows].astype(np.float64).T
        right = (scores >= self.low[searches, None]) & (scores <= self.high[searches, None])
        search, row = np.nonzero(right)
        alike = self.labels[searches[search]] == labels[row]
        keep = alike & (ids[row] != self.ids[searches[search]]) if self.same else ~alike
        search, row = search[keep], row[keep]
        if len(search):
            new = searches[search], scores[search, row], ids[row]
            self._keep(*(np.concatenate(pair) for pair in zip(self.found, new)))

    def _keep(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        order = np.lexsort((ids, -score, search))
        search, score, ids = search[order], score[order], ids[order]
        begin = np.searchsorted(search, search)
        best = np.arange(len(search)) - begin < self.wanted
        self.found = search[best], score[best], ids[best]
        last = np.arange(len(search)) - begin == self.wanted - 1
        self.low[search[last]] = score[last]


def _search(block, wanted: int, same: bool, longest: float, width: int):
    def run(batches):
        anchors = block.value
        parts = [
            (lo, Searches({k: v[lo : lo + SIDE_BY_SIDE] for k, v in anchors.items()}, wanted, same))
            for lo in range(0, len(anchors["ids"]), SIDE_BY_SIDE)
        ]
        for batch in batches:
            for row in batch.to_pylist():
                kind = row.pop("kind")
                tree = row | {
                    "ids": np.frombuffer(row["ids"], "<i8"),
                    "labels": np.frombuffer(row["labels"], "<i8"),
                    "vectors": np.frombuffer(row["vectors"], kind).reshape(-1, width),
                    "centres": np.frombuffer(row["centres"], "<f8").reshape(-1, width + 1),
                }
                for _, searches in parts:
                    searches.descend(tree, longest)
        for lo, searches in parts:
            search, score, ids = searches.found
            columns = [pa.array(search + lo), pa.array(ids), pa.array(score.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["search", "vec_id", "score"])

    return run


def _best(trees: DataFrame, anchors: dict[str, np.ndarray], wanted: int, same: bool, longest: float, width: int) -> DataFrame:
    """(search, vec_id, score, rank): the best rows of all trees for each search."""
    block = trees.sparkSession.sparkContext.broadcast(anchors)
    found = trees.mapInArrow(_search(block, wanted, same, longest, width), "search long, vec_id long, score long")
    order = Window.partitionBy("search").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def _columns(table: pa.Table, width: int) -> dict[str, np.ndarray]:
    n = table.num_rows
    return {
        "ids": table.column("vec_id").to_numpy(),
        "labels": table.column("label").to_numpy().astype(np.int64),
        "x": _matrix(table.column("vector"), width).astype(np.float64),
        "low": np.full(n, -np.inf),
        "high": np.full(n, np.inf),
    }


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95
) -> DataFrame:
    """Mine ``vectors`` (vec_id, label, vector) for the rows where ``is_anchor`` holds.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest inner products.  For each of them, the ``negatives`` best rows of other
    labels are returned whose score is ``low_percent`` to ``high_percent`` % of the
    positive's: (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Equal scores are ordered by vec_id.

    Components are whole numbers, so that scores are exact.  Rows with a null in
    any of the three columns, and vectors with a null or non-finite component,
    take no part; shorter vectors count as filled up with zeros.  Rows that repeat a
    vec_id are candidates of their own, but never for an anchor of the same id and
    label, and one of them is the anchor.  Without anchors, positives or rows in the
    window there is no result row.
    """
    spark = vectors.sparkSession
    usable_rows = usable("vector") & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    points = settle(vectors.where(usable_rows).select("vec_id", "label", "vector", is_anchor.alias("is_anchor")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows, width, longest = points.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not rows:
        return spark.createDataFrame([], columns)

    n_pivots = min(MOST_PIVOTS, -(-rows // TREE_ROWS))
    sample = points.orderBy(F.xxhash64("vec_id")).limit(n_pivots).select("vector").toArrow()
    pivots = _levelled(_matrix(sample.column("vector"), width), longest)
    element = points.schema["vector"].dataType.simpleString()
    dealt = points.select("vec_id", "label", "vector").mapInArrow(_deal(pivots, longest), f"vec_id long, label {points.schema['label'].dataType.simpleString()}, vector {element}, cell int")
    dealt = settle(dealt, "dealt-vectors")
    # A share of the vectors may be many times a tree's size, for example if they are equal.
    trees_in = dealt.groupBy("cell").agg(F.ceil(F.count("*") / TREE_ROWS).alias("n"))
    dealt = dealt.join(F.broadcast(trees_in), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "n"))
    trees = settle(dealt.select("cell", "part", "vec_id", "label", "vector").groupBy("cell", "part").applyInArrow(_plant(longest, width), TREE), "cover-trees")

    anchors = points.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.label", "v.vector")
    n_blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    anchors = settle(anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))), "anchors")
    mined = None
    for k in range(n_blocks):
        table = anchors.where(F.col("block") == k).orderBy("vec_id").toArrow()
        block = _columns(table, width)
        if not len(block["ids"]):
            continue
        near = _best(trees, block, positives, True, longest, width).orderBy("search", "rank").toArrow()
        anchor, score = near.column("search").to_numpy(), near.column("score").to_numpy()
        # One search for each anchor and positive, inside the positive's window.
        windows = {c: block[c][anchor] for c in ("ids", "labels", "x")}
        windows |= {"low": -(-score * low_percent // 100).astype(np.float64), "high": (score * high_percent // 100).astype(np.float64)}
        pairs = pa.table({"search": np.arange(len(anchor)), "anchor_id": windows["ids"], "positive_id": near.column("vec_id"), "positive_score": score})
        found = _best(trees, windows, negatives, False, longest, width).join(F.broadcast(spark.createDataFrame(pairs)), "search")
        found = found.select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        found = settle(found, "hard-negatives") if n_blocks > 1 else found
        mined = found if mined is None else mined.unionByName(found)
    return mined if mined is not None else spark.createDataFrame([], columns)
