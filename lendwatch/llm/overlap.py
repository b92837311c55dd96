"""Passages of documents that also stand in benchmark items.

Winnowing: of every ten consecutive words, the smallest hash of the five-word
runs among them is the fingerprint.  Equal ten words have equal fingerprints,
so every shared span of that length meets in the join of fingerprints; each
meeting is then extended to the ten words and compared.  Benchmark items are
small, so they go to the tasks in blocks of bounded size, and all documents
are read once per block where they stand.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwatch.llm.words import ALPHANUMERIC, Words, ngram_hashes, word_chunks

#: Text of benchmark items in one block, and so in each task, at most (but
#: for a single item that is longer).
BLOCK_BYTES = 16 << 20

_SPAN = T.StructType().add("start", "integer").add("end", "integer")


def _fingerprints(hashes: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each word, the smallest hash of the runs of ``gram`` words within
    the ``length`` words from it on; void for the last ``length`` - 1."""
    gram = min(gram, length)
    low, left, size = ngram_hashes(hashes, gram), length - gram + 1, 1
    while size < left:  # minima over doubled, then overlapping spans
        step = min(size, left - size)
        low = np.concatenate([np.minimum(low[:-step], low[step:]), low[len(low) - step :]]) if step < len(low) else low
        size += step
    return low


@dataclass
class _Windows:
    """The benchmark's windows of one length, by hash, and whose they are."""

    length: int
    prints: np.ndarray
    hashes: np.ndarray
    items: np.ndarray


@dataclass
class _Block:
    ids: list = field(default_factory=list)
    windows: list = field(default_factory=list)


def _index(rows: list, length: int, gram: int) -> _Block:
    texts = [(r["text"] or "").encode() for r in rows]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    words = Words(np.frombuffer(b"".join(texts), dtype=np.uint8), offsets, ALPHANUMERIC, lower=True)
    own = np.diff(words.first)
    block = _Block(ids=[None if r["item_id"] is None else str(r["item_id"]) for r in rows])
    item = np.repeat(np.arange(len(rows)), own)
    for size in sorted({min(length, int(n)) for n in own if n}):
        hashes, whole = words.ngrams(size)
        at = np.flatnonzero(whole & ((own[item] == size) | ((size == length) & (own[item] > length))))
        prints = _fingerprints(words.hashes, size, gram)[at]
        order = np.argsort(hashes[at], kind="stable")
        block.windows.append(_Windows(size, np.unique(prints), hashes[at][order], item[at][order]))
    return block


def _search(block: _Block, gram: int):
    def run(batches):
        for batch, words in word_chunks(batches, "text", ALPHANUMERIC, lower=True):
            found: dict[int, tuple[list, set]] = {}
            for own in block.windows:
                prints = _fingerprints(words.hashes, own.length, gram)
                near = np.minimum(np.searchsorted(own.prints, prints), len(own.prints) - 1)
                at = np.flatnonzero(own.prints[near] == prints)
                if not len(at):
                    continue
                hashes, whole = words.ngrams(own.length)
                at = at[whole[at]]
                lo, hi = (np.searchsorted(own.hashes, hashes[at], side=s) for s in ("left", "right"))
                texts = np.searchsorted(words.first, at, side="right") - 1
                for i in np.flatnonzero(hi > lo):
                    spans, items = found.setdefault(int(texts[i]), ([], set()))
                    start = int(at[i] - words.first[texts[i]])
                    spans.append((start, start + own.length))
                    items.update(own.items[lo[i] : hi[i]].tolist())
            spans = [_joined(found[i][0]) if i in found else [] for i in range(batch.num_rows)]
            ids = [sorted({block.ids[k] for k in found[i][1]} - {None}) if i in found else [] for i in range(batch.num_rows)]
            columns = [*batch.columns, pa.array(np.diff(words.first), pa.int64())]
            columns.append(pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))))
            columns.append(pa.array(ids, pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "n_words", "hits", "item_ids"])

    return run


def _joined(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, length: int = 10, gram: int = 5) -> DataFrame:
    """Find the benchmark's windows of ``length`` words in ``docs`` (text).

    Adds to every row ``n_words``, ``hits`` (the word spans inside any
    occurrence of a window, disjoint and in order, end exclusive) and
    ``item_ids`` (items with an occurring window, as sorted strings).  Columns
    of these names are replaced.  An item (item_id, text) of fewer words is
    one window; one without words, or a null text, has none.  Words are runs
    of letters, digits and non-ASCII characters without regard to A-Z case.
    A null document text has no words and no hits.
    """
    names = ("n_words", "hits", "item_ids")
    docs = docs.drop(*names)
    items = benchmark.select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    first = _index(items.where(part == 0).collect(), length, gram)
    out = docs.mapInArrow(_search(first, gram), _with_hits(docs))
    for k in range(1, blocks):
        more = _index(items.where(part == k).collect(), length, gram)
        out = out.withColumnsRenamed({"hits": "hits_before", "item_ids": "ids_before"}).drop("n_words")
        out = out.mapInArrow(_search(more, gram), _with_hits(out))
        out = out.withColumn("hits", F.concat("hits_before", "hits")).withColumn(
            "item_ids", F.array_sort(F.array_union("ids_before", "item_ids"))
        ).drop("hits_before", "ids_before")
    return out.withColumn("hits", _disjoint("hits")) if blocks > 1 else out


def _with_hits(docs: DataFrame) -> T.StructType:
    return T.StructType([*docs.schema.fields]).add("n_words", "long").add("hits", T.ArrayType(_SPAN)).add("item_ids", T.ArrayType(T.StringType()))


def _disjoint(spans: str) -> Column:
    """Union of word spans, in order."""
    empty = F.expr("cast(array() as array<struct<start:int,end:int>>)")

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(
            span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(F.col(spans)), empty, add)
