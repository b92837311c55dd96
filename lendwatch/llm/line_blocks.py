"""Blocks of lines that a document shares with an earlier one.

A block is two or more lines in a row, blank ones aside, or one long line.  It
is made of pairs of neighbouring lines.  Each pair and each long line leads to
its first holder, the smallest doc_id that has it: a license in a third of the
corpus costs one row per document and pair, and no document has to be compared
with all others that hold it.

A document is then aligned with each of its first holders by patience diff: what
stands once in both texts and in the same order anchors the alignment, and what
stands repeatedly is matched between the anchors.  Aligned blocks are deleted;
blocks that stand in another order stay.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.llm.words import NON_SPACE, Words, mix, ngram_hashes, word_chunks
from lendwatch.workspace import settle

#: A block of one line is deleted only if it has so many words.
LONE_LINE_WORDS = 20


def _lines(words: Words, i: int, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the words of each line of text i, and their number."""
    lo, hi = np.searchsorted(breaks, words.offsets[i : i + 2])
    first, last = words.first[i], words.first[i + 1]
    cuts = np.concatenate([[first], np.searchsorted(words.starts[first:last], breaks[lo:hi]) + first, [last]])
    place = (np.arange(first, last) - np.repeat(cuts[:-1], np.diff(cuts))).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes[first:last] + place * np.uint64(0x9E3779B97F4A7C15)))])
    size = np.diff(cuts)
    return mix(sums[cuts[1:] - first] - sums[cuts[:-1] - first] + size.astype(np.uint64)), size


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of one text, the second and later uses of a key renamed by their
    number, and whether a key is used repeatedly."""
    _, which, uses = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.argsort(which, kind="stable")
    number = np.empty(len(keys), np.uint64)
    number[order] = np.arange(len(keys)) - np.repeat(np.cumsum(uses) - uses, uses)
    return np.where(number > 0, mix(keys + number * np.uint64(0x9E3779B97F4A7C15)), keys), uses[which] > 1


def _blocks(batches):
    """Slices of the batches; per text the number of lines and, for each smallest
    block, a hash, its place, and its first and last line.

    Places rise with the text; those of blocks that stand repeatedly are odd."""
    for batch, words in word_chunks(batches, "text", NON_SPACE):
        breaks = np.flatnonzero(words.data[words.offsets[0] : words.offsets[-1]] == 0x0A) + words.offsets[0]
        found = []
        for i in range(batch.num_rows):
            lines, sizes = _lines(words, i, breaks)
            full, long = np.flatnonzero(sizes), np.flatnonzero(sizes >= LONE_LINE_WORDS)
            first, last = np.concatenate([full[:-1], long]), np.concatenate([full[1:], long])
            order = np.argsort(first, kind="stable")
            keys, repeated = _numbered(np.concatenate([ngram_hashes(lines[full], 2)[:-1], lines[long]])[order])
            place = 2 * np.arange(len(keys)) + repeated
            found.append((len(lines), keys.view(np.int64), place, first[order], last[order]))
        yield batch, found


def _block_rows(batches):
    for batch, found in _blocks(batches):
        ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(f[1]) for f in found])))
        blocks, places = (pa.array(np.concatenate([f[k] for f in found]), pa.int64()) for k in (1, 2))
        yield pa.RecordBatch.from_arrays([ids, blocks, places], ["doc_id", "block", "place"])


def longest_rise(values: np.ndarray) -> np.ndarray:
    """Indices of a longest rising subsequence, by patience sorting."""
    if (values[1:] > values[:-1]).all():
        return np.arange(len(values))
    tops, ends, before = [], [], []
    for i, value in enumerate(values.tolist()):
        pile = bisect_left(tops, value)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1], ends[pile : pile + 1] = [value], [i]
    out = [ends[-1]]
    while before[out[-1]] >= 0:
        out.append(before[out[-1]])
    return np.array(out[::-1])


def patience_diff(holder: np.ndarray, here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Which of the blocks that one text shares with its holders are aligned:
    ``here`` is a block's place in the text, ``there`` that in the holder.

    All holders are aligned at once: sorted by holder first, what rises
    over all of them is what rises within each.
    """
    order = np.lexsort((here, holder))
    rank = np.empty(len(order), np.int64)
    rank[np.lexsort((there, holder))] = np.arange(len(order))
    rank = rank[order]
    repeated = ((here | there) & 1).astype(bool)[order]
    anchors, rest = np.flatnonzero(~repeated), np.flatnonzero(repeated)
    anchors = anchors[longest_rise(rank[anchors])]
    rest = rest[np.searchsorted(anchors, rest) == np.searchsorted(rank[anchors], rank[rest])]
    return order[np.concatenate([anchors, rest[longest_rise(rank[rest])]])]


def _aligned(shared: pa.StructArray, keys: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which blocks of a text are aligned with their first holders."""
    block, holder, there = (shared.field(k).to_numpy() for k in ("block", "holder", "there"))
    _, at, known = np.intersect1d(keys, block, return_indices=True)
    return at[patience_diff(holder[known], place[at], there[known])]


def _delete(batches):
    for batch, found in _blocks(batches):
        kept, total, removed = [], [], []
        for text, shared, (n, keys, place, first, last) in zip(batch.column("text").to_pylist(), batch.column("shared"), found):
            at = _aligned(shared.values, keys, place) if shared.is_valid else []
            gone = {*first[at].tolist(), *last[at].tolist()} if len(at) else ()
            kept.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else text)
            total.append(0 if text is None else n)
            removed.append(len(gone))
        columns = [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_lines", "n_removed", "text"])


def without_common_blocks(docs: DataFrame) -> DataFrame:
    """Delete line blocks from ``docs`` (doc_id, text) that an earlier
    document, one with a smaller doc_id, has in the same order.

    Returns (doc_id, n_lines, n_removed, text) for each row; none for an empty
    table.  Lines are equal if their words are; blank lines are kept.  Texts are
    aligned as they came in.  A block that stands n times in a text goes at most
    as often as an earlier document has it.  A null text stays null and has no
    lines.  Rows with a null doc_id stay whole; rows that repeat a doc_id never
    lose lines to each other.
    """
    texts = docs.select("doc_id", "text")
    held = settle(texts.where("doc_id is not null").mapInArrow(_block_rows, "doc_id long, block long, place long"), "line-blocks")
    first = held.groupBy("block").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
    first = first.where("first.doc_id < last").select("block", F.col("first.doc_id").alias("holder"), F.col("first.place").alias("there"))
    later = held.select("doc_id", "block").join(first, "block").where("doc_id > holder")
    shared = later.groupBy("doc_id").agg(F.collect_list(F.struct("block", "holder", "there")).alias("shared"))
    return texts.join(shared, "doc_id", "left").mapInArrow(_delete, "doc_id long, n_lines long, n_removed long, text string")
