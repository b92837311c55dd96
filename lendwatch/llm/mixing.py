"""Mix sources to target weights by whole documents.

A source that is to give r times its words gives every document floor(r) times
and a chosen part of them once more.  The part is drawn by the cube method: all
documents start with the same fractional chance, and chances move along
directions that change neither the number of words nor the number of documents
taken, until they reach 0 or 1.  Three open documents always allow such a move.

Documents move in blocks of bounded size, on many tasks for a large source.
Each block leaves a few open; these meet again, until one block per source is
left, whose last open documents are settled by trying all their combinations.
"""

from __future__ import annotations

import random
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.llm.quality import SPACE
from lendwatch.workspace import settle

BLOCK = 4096
#: Open documents that a block leaves at least, for the landing.
OPEN = 12
BROADCAST_SOURCES = 100_000


def word_count() -> Column:
    """Runs without ASCII white space in ``text``; none in a null."""
    return F.coalesce(F.size(F.array_remove(F.split("text", SPACE), "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight).

    The targets share ``share`` times all words by weight.  None exceeds
    ``most`` times its source; the excess goes to the others by weight, until
    none is above.
    """
    sources = settle(sources, "sources")
    cap, level = most * F.col("source_size"), 0.0
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        full = cap <= level * F.col("weight")
        row = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        higher = (total - row[0]) / row[1] if row[1] else level
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))
        level = higher


def _fly(sizes: list[int], chances: list[float], draw: random.Random, leave: int) -> None:
    """Move chances to 0 or 1 in place, until about ``leave`` are open."""
    ahead = len(sizes) - 1
    live: list[int] = []
    while True:
        while len(live) < 3 and ahead >= leave:
            if 0.0 < chances[ahead] < 1.0:
                live.append(ahead)
            ahead -= 1
        if len(live) < 3:
            return
        i, j, k = live
        move = (sizes[k] - sizes[j], sizes[i] - sizes[k], sizes[j] - sizes[i])
        if not any(move):
            move = (1, -1, 0)
        up = min(((1 - chances[t]) / m if m > 0 else chances[t] / -m, t) for t, m in zip(live, move) if m)
        down = min((chances[t] / m if m > 0 else (1 - chances[t]) / -m, t) for t, m in zip(live, move) if m)
        rise = draw.random() * (up[0] + down[0]) < down[0]
        step, stop = up if rise else (-down[0], down[1])
        for t, m in zip(live, move):
            now = chances[t] + step * m
            chances[t] = 0.0 if now < 1e-9 else 1.0 if now > 1 - 1e-9 else now
        chances[stop] = float(round(chances[stop]))
        live = [t for t in live if 0.0 < chances[t] < 1.0]


def _land(sizes: list[int], chances: list[float]) -> None:
    """Settle the open documents so that the words come nearest to what the
    chances promise, and the documents within one of it."""
    left = [i for i, p in enumerate(chances) if 0.0 < p < 1.0]
    size, chance = np.array([float(sizes[i]) for i in left]), np.array([chances[i] for i in left])
    picks = (np.arange(2 ** len(left))[:, None] >> np.arange(len(left))) & 1
    words, docs = np.abs(picks @ size - size @ chance), np.abs(picks.sum(1) - chance.sum())
    best = picks[np.lexsort((docs, words, docs > 1))[0]]
    for i, taken in zip(left, best):
        chances[i] = float(taken)


def _move_block(last: bool):
    def run(key: Any, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "doc_id", "size"], kind="stable")
        sizes, chances = rows["size"].tolist(), rows["chance"].tolist()
        _fly(sizes, chances, random.Random(f"{len(rows)} {rows['order'].iloc[0]}"), OPEN)
        if last:
            _land(sizes, chances)
        return rows.assign(chance=chances)

    return run


def balanced_mix(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """How often to take each document.

    ``docs`` has doc_id, source and size (words); ``targets`` has source,
    source_size and target.  Returns doc_id, source, size, source_size, target
    and ``copies``, one row for each document.  Per source the words taken come
    near the target and the documents near the same multiple.  No document is
    taken more often than the multiple rounded up.  Reruns agree.  A null
    source is a source; a document without words costs nothing and follows the
    same chances.
    """
    few = targets.count() <= BROADCAST_SOURCES
    own = targets.select(F.col("source").alias("of"), "source_size", "target")
    rows = docs.select("doc_id", "source", "size").join(F.broadcast(own) if few else own, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumns({"times": times, "order": F.xxhash64("doc_id", "size")})
    rows = rows.withColumns({"whole": F.floor(F.col("times") + 1e-12), "chance": F.greatest(F.col("times") - F.floor(F.col("times") + 1e-12), F.lit(0.0))})
    rows = settle(rows.drop("times"), "mix-start")
    settled = []
    while True:
        sizes = rows.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        last = (sizes.agg(F.max("blocks")).first()[0] or 1) == 1
        sizes = sizes.withColumnRenamed("source", "of")
        blocked = rows.join(F.broadcast(sizes) if few else sizes, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        blocked = blocked.withColumn("block", F.pmod("order", "blocks")).drop("blocks")
        rows = settle(blocked.groupBy("source", "block").applyInPandas(_move_block(last), blocked.schema).drop("block"), "mix-moved")
        if last:
            break
        still = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(rows.where(~still))
        rows = rows.where(still)
    for part in settled:
        rows = rows.unionByName(part)
    copies = (F.col("whole") + F.col("chance")).cast("int")
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def ranked_weights(docs: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Sources of ``docs`` (source, size) in order, null last, with ``weights``
    dealt out to them in turn: (source, source_size, weight)."""
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.lit(list(weights)), rank % len(weights)).cast("double"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``docs`` with each row as often as the mix takes it.

    Rows equal in doc_id, source and words share what the mix takes of them as
    evenly as possible.  An empty table gives an empty table.
    """
    sized = settle(docs.select("doc_id", "source", word_count().alias("size")), "document-words")
    plan = balanced_mix(sized, source_targets(ranked_weights(sized, weights), share, most))
    plan = plan.groupBy("doc_id", "source", "size").agg(F.sum("copies").alias("copies"), F.count("*").alias("alike")).where("copies > 0")
    plan = settle(plan.select(F.struct("doc_id", "source", "size").alias("key"), "copies", "alike"), "mix-copies")
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.struct("doc_id", "source", word_count().alias("size")).alias("key"))
    taken = rows.join(plan, rows["key"].eqNullSafe(plan["key"])).select("document", rows["key"], "copies", "alike")
    if not plan.where("alike > 1").isEmpty():
        place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("document")))
        taken = taken.withColumn("copies", F.floor((F.col("copies") + F.col("alike") - place) / F.col("alike"))).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")
