"""Shards of nearly equal bytes whose documents have similar metadata.

A k-d tree over language, source and text size: every part is cut along the
dimension in which it is widest, where the bytes on both sides stand in the
ratio of the shards they are to fill.  The width of a part is the share that it
spans of the whole table: of its languages, of its sources, or of the range of
its text sizes, in doublings.  A cut is found from a histogram that
Spark sums up; documents that tie on it, such as those of one large source, are
told apart by a hash.  The driver only sees one cut per part, so at most as
many as there are shards, and the finished tree is a few lookups per row: giving
a document its shard moves no data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.workspace import settle

#: Steps of each dimension, and of the hash that breaks ties.
CELLS = 4096
#: Index of the text size among the dimensions; the others are names.
SIZE = 2


def document_size() -> Column:
    """UTF-8 bytes of ``text`` plus eight for its frame; eight for a null."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")


def _place() -> dict[str, Column]:
    """Coordinates of a document.  Equal languages and sources share a cell."""
    cell = lambda *c: F.pmod(F.xxhash64(*c), F.lit(CELLS)).cast("int")
    log_size = F.least(F.floor(F.log2(F.col("size")) * (CELLS // 48)), F.lit(CELLS - 1)).cast("int")
    return {"at": F.array(cell("lang"), cell("source"), log_size), "tie": cell("doc_id", "checksum")}


@dataclass
class Tree:
    """Levels of cuts: per part, the dimension, cell and tie at the cut and
    the parts that lie left and right of it on the next level."""

    levels: list[dict[str, list[int]]]

    def part(self) -> Column:
        """Part of a row with the columns ``at`` and ``tie``."""
        if not self.levels:
            return F.lit(0)

        def down(part: Column, level: Column) -> Column:
            cell, at = F.get(level["cell"], part), F.get(F.col("at"), F.get(level["dim"], part))
            left = (at < cell) | ((at == cell) & (F.col("tie") < F.get(level["tie"], part)))
            return F.when(left, F.get(level["left"], part)).otherwise(F.get(level["right"], part))

        levels = [F.struct(*[F.lit(v).alias(k) for k, v in level.items()]) for level in self.levels]
        return F.aggregate(F.array(*levels), F.lit(0), down)


def _spread(least: Column, most: Column, cells: Column) -> Column:
    """Range of the text sizes, or number of names after the first."""
    return F.when(F.col("dim") == SIZE, most - least).otherwise(cells - 1)


def _whole(rows: DataFrame) -> list[int]:
    """Spread of all rows in each dimension, at least one."""
    cells = rows.select(F.posexplode("at").alias("dim", "cell")).distinct()
    found = cells.groupBy("dim").agg(_spread(F.min("cell"), F.max("cell"), F.count("*")).alias("spread")).collect()
    spread = {r["dim"]: r["spread"] for r in found}
    return [max(1, spread.get(dim, 1)) for dim in range(SIZE + 1)]


def _cuts(rows: DataFrame, parts: list[int], whole: list[int]) -> dict[int, tuple[int, int, int]]:
    """Dimension, cell and tie at which to cut each part, given the shards
    that each is to fill and the spread of all rows."""
    goals = F.get(F.lit([-(-k // 2) / k for k in parts]), F.col("part"))
    cells = (
        rows.select("part", "size", F.posexplode("at").alias("dim", "cell"))
        .groupBy("part", "dim", "cell")
        .agg(F.sum("size").alias("size"))
    )
    every, up = Window.partitionBy("part", "dim"), Window.partitionBy("part", "dim").orderBy("cell")
    cells = cells.withColumns(
        {
            "width": _spread(F.min("cell").over(every), F.max("cell").over(every), F.count("*").over(every)) / F.get(F.lit(whole), F.col("dim")),
            "goal": goals * F.sum("size").over(every),
            "upto": F.sum("size").over(up),
        }
    ).where("upto >= goal")
    first = F.min(F.struct(-F.col("width"), "dim", "cell", F.col("upto") - F.col("size"), "goal"))
    found = cells.groupBy("part").agg(first.alias("cut")).select("part", "cut.dim", "cut.cell", F.col("cut.goal") - F.col("cut.col4"))
    cuts = {r[0]: (r[1], r[2], r[3]) for r in found.collect()}

    of = lambda i, default: F.get(F.lit([cuts.get(p, (0, -1, 0.0))[i] for p in range(len(parts))]), F.col("part"))
    tied = rows.where(F.get("at", of(0, 0)) == of(1, -1)).groupBy("part", "tie").agg(F.sum("size").alias("size"))
    tied = tied.withColumn("upto", F.sum("size").over(Window.partitionBy("part").orderBy("tie")))
    tied = tied.withColumns({"over": F.abs(F.col("upto") - of(2, 0.0)), "none": of(2, 0.0)})
    best = tied.groupBy("part").agg(F.min(F.struct("over", F.col("tie") + 1)).alias("b"), F.first("none").alias("none"))
    ties = {r[0]: (0 if r[3] <= r[1] else r[2]) for r in best.select("part", "b.over", "b.col2", "none").collect()}
    return {p: (cut[0], cut[1], ties.get(p, 0)) for p, cut in cuts.items()}


def build_tree(rows: DataFrame, shards: int) -> Tree:
    """Cut ``rows`` (size, at, tie) until every part fills one shard."""
    parts, tree, whole = [shards], Tree([]), _whole(rows)
    while max(parts) > 1:
        cuts = _cuts(rows.withColumn("part", tree.part()), parts, whole)
        level: dict[str, list[int]] = {k: [] for k in ("dim", "cell", "tie", "left", "right")}
        below: list[int] = []
        for part, k in enumerate(parts):
            dim, cell, tie = cuts.get(part, (0, CELLS, 0)) if k > 1 else (0, CELLS, 0)
            left = -(-k // 2)
            sides = [left, k - left] if k > 1 else [k]
            for name, value in zip(level, (dim, cell, tie, len(below), len(below) + len(sides) - 1)):
                level[name].append(value)
            below += sides
        tree.levels.append(level)
        parts = below
    return tree


def _rows(docs: DataFrame) -> DataFrame:
    checksum = F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).cast("long")
    return docs.withColumns({"size": document_size(), "checksum": checksum}).withColumns(_place())


def shard_plan(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of each document: (doc_id, size, checksum, shard, slot).

    ``checksum`` is the CRC-32 of the text's UTF-8 bytes, a null text having
    none.  Slots count from 0 in each shard without gaps.  Null metadata is a
    value like any other; every row gets a place, repeated ones too.  An empty
    table gives an empty table.
    """
    rows = settle(_rows(docs).select("doc_id", "size", "checksum", "at", "tie"), "document-places")
    rows = rows.withColumn("shard", build_tree(rows, shards).part())
    # A shard is numbered in parts, one for each tie cell, side by side.
    counts = rows.groupBy("shard", "tie").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("tie").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "tie", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("shard", "tie").orderBy("doc_id", "checksum", "size")
    numbered = rows.join(counts, ["shard", "tie"]).withColumn("slot", F.col("before") + F.row_number().over(order) - 1)
    return numbered.select("doc_id", "size", "checksum", "shard", "slot")


def with_shard(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with the column ``shard``, as in :func:`shard_plan`; a column
    of that name is replaced."""
    docs = docs.drop("shard")
    placed = _rows(docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text", "lang", "source"))
    tree = build_tree(settle(placed.select("size", "at", "tie"), "document-places"), shards)
    return placed.withColumn("shard", tree.part()).select("document.*", "shard")
