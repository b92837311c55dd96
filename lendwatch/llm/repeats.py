"""Passages that stand earlier in the corpus.

Recompression gives equal stretches of text equal names wherever they stand.
A round takes the names of the last one, words at first, and names runs of one
name and pairs of neighbours: a hash bit makes every name a left or a right one,
and a left one joins the right one after it.  Whether two names join depends on
these two alone, so inside two equal stretches the same names form.  Names are
hashes, hence the same on every executor without a shared dictionary.

1. Each round counts its names over the whole corpus.  Only names that stand more
   than once go on to the next round, so rounds shrink fast, and they end when no
   two such names are neighbours.
2. A name as long as a window, or longer, that also stands earlier settles all
   windows inside it.
3. Of the other windows, those with a name of the first round that stands nowhere
   else are new.  The rest lie at the edges of repeats and are compared by the hash
   of their words.

What one task sees several times is counted there: of equal names in a slice of
text only the first goes to the shared count, so a passage that fills a third
of the corpus sends one row per slice.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.llm.words import Words, mix, word_chunks
from lendwatch.workspace import settle

#: Times that neighbours are joined in one round; a name then spans about three of the last round.
LEVELS = 4
#: Place of the name of a whole text.
_WHOLE = -1
_FAR = 1 << 40
_SENT = "key long, name long, doc_id long, place long, words long, shared boolean, later boolean"


class _Names(NamedTuple):
    """Names in the order of the text, each with its first and last-plus-one word.

    ``left`` to ``right`` are the words that decided the name: wherever they
    stand, the name stands too.  ``near`` tells whether the next name follows
    directly in the same text.
    """

    name: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    left: np.ndarray
    right: np.ndarray
    near: np.ndarray


def _around(x: _Names) -> tuple[np.ndarray, np.ndarray]:
    """What decided the name before and the name after each one; a border of the text is far away."""
    before, after = np.full(len(x.name), -_FAR), np.full(len(x.name), _FAR)
    before[1:] = np.where(x.near[:-1], x.left[:-1], -_FAR)
    after[:-1] = np.where(x.near[:-1], x.right[1:], _FAR)
    return before, after


def _name_runs(x: _Names) -> _Names:
    """Runs of one name become one name."""
    before, after = _around(x)
    new = np.ones(len(x.name), bool)
    new[1:] = (x.name[1:] != x.name[:-1]) | ~x.near[:-1]
    start = np.flatnonzero(new)
    last = np.append(start[1:], len(new)) - 1 if len(start) else start
    size = (last - start + 1).astype(np.uint64)
    name = np.where(size > 1, mix(x.name[start] + size * np.uint64(0xC2B2AE3D27D4EB4F)), x.name[start])
    return _Names(name, x.lo[start], x.hi[last], before[start], after[last], x.near[last])


def _name_pairs(x: _Names, level: int) -> _Names:
    """A left name and the right name after it become one name."""
    before, after = _around(x)
    is_left = (mix(x.name + np.uint64(level * 0x9E3779B1)) & np.uint64(1)).astype(bool)
    at = np.flatnonzero(is_left[:-1] & ~is_left[1:] & x.near[:-1])
    left = np.where(is_left, x.left, np.minimum(x.left, before))
    right = np.where(is_left, np.maximum(x.right, after), x.right)
    name, hi, near = x.name.copy(), x.hi.copy(), x.near.copy()
    name[at] = mix(name[at] * np.uint64(0x9FB21C651E98DF25) + name[at + 1])
    left[at], right[at] = np.minimum(left[at], left[at + 1]), np.maximum(right[at], right[at + 1])
    hi[at], near[at] = hi[at + 1], near[at + 1]
    head = np.ones(len(name), bool)
    head[at + 1] = False
    return _Names(name[head], x.lo[head], hi[head], left[head], right[head], near[head])


def _first_round(words: Words, window: int) -> _Names:
    """Names over words that are certain to form in every copy of some window around them."""
    at = np.arange(len(words.hashes))
    near = np.ones(len(at), bool)
    near[words.first[1:][np.diff(words.first) > 0] - 1] = False
    names = _name_runs(_Names(words.hashes, at, at + 1, at, at + 1, near))
    for level in range(LEVELS):
        names = _name_pairs(names, level)
    certain = names.right - names.left <= window
    return _Names(*(x[certain] for x in names))


def _sent(names, docs, places, sizes, spread) -> pa.RecordBatch:
    """Rows for the shared count.  Of equal names, the first by document and
    place is counted under its name; the others are known to have one before
    them and get a key of their own."""
    order = np.lexsort((places, docs, names))
    names, docs, places, sizes = names[order], docs[order], places[order], sizes[order]
    same = np.zeros(len(names), bool)
    same[1:] = names[1:] == names[:-1]
    later = same.copy()
    later[1:] &= (docs[1:] != docs[:-1]) | (places[1:] != places[:-1])
    shared = same.copy()
    shared[:-1] |= same[1:]
    own = mix(docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + places.astype(np.uint64) + np.uint64(spread))
    keys = np.where(later, own, names)
    numbers = [keys.view(np.int64), names.view(np.int64), docs.astype(np.int64), places.astype(np.int64), sizes.astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (*numbers, shared, later)], ["key", "name", "doc_id", "place", "words", "shared", "later"])


def _doc_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids = batch.column("doc_id")
    return ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False)


def _lists(column: pa.Array, *fields: str) -> list[np.ndarray]:
    """Row number and fields of every struct in a column of lists."""
    flat = pc.list_flatten(column)
    return [pc.list_parent_indices(column).to_numpy(), *(flat.field(f).to_numpy(zero_copy_only=False) for f in fields)]


def _marked(n: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Which of n positions lie in any of the ranges."""
    some = stop > start
    change = np.bincount(start[some], minlength=n + 1) - np.bincount(stop[some], minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _name_words(window: int):
    def run(batches):
        for batch, words in word_chunks(batches, "text"):
            ids, valid = _doc_ids(batch)
            names = _first_round(words, window)
            text = np.searchsorted(words.first, names.lo, side="right") - 1
            keep = valid[text]
            text, lo, hi = text[keep], names.lo[keep], names.hi[keep]
            yield _sent(names.name[keep], ids[text], lo - words.first[text], hi - lo, 1)
            # The whole text as one name.
            counts = np.diff(words.first)
            position = (np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)).astype(np.uint64)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes * np.uint64(3) + np.uint64(5) * position))])
            whole = mix(total[words.first[1:]] - total[words.first[:-1]] + counts.astype(np.uint64))
            keep = valid & (counts >= window)
            yield _sent(whole[keep], ids[keep], np.full(keep.sum(), _WHOLE), counts[keep], 2)

    return run


def _name_names(number: int):
    """Round ``number``: names over the shared names of the round before."""

    def run(batches):
        for batch in batches:
            doc, place, size, name, later = _lists(batch.column("names"), "place", "words", "name", "later")
            copies = np.zeros(batch.num_rows, bool)
            copies[doc[(place == _WHOLE) & later]] = True
            order = np.lexsort((place, doc))
            order = order[(place[order] != _WHOLE) & ~copies[doc[order]]]
            doc, lo, name = doc[order], place[order], name[order].view(np.uint64)
            hi = lo + size[order]
            near = np.zeros(len(doc), bool)
            near[:-1] = (doc[1:] == doc[:-1]) & (hi[:-1] == lo[1:])
            joined = near.copy()
            joined[1:] |= near[:-1]
            doc = doc[joined]
            # Places of different texts must not meet: lo now counts names, not words.
            at = np.arange(len(doc))
            first, last = lo[joined], hi[joined]
            names = _Names(name[joined], at, at + 1, at, at + 1, near[joined])
            for level in range(number * LEVELS, (number + 1) * LEVELS):
                names = _name_pairs(_name_runs(names), level)
            start = first[names.lo]
            ids, _ = _doc_ids(batch)
            yield _sent(names.name, ids[doc[names.lo]], start, last[names.hi - 1] - start, 1)

    return run


def _counted(names: DataFrame, window: int) -> DataFrame:
    """Per document, the names that stand more than once; ``later`` marks those
    of at least a window's length that also stand earlier."""
    equal, here = Window.partitionBy("key"), F.struct("doc_id", "place")
    names = names.withColumns({"n": F.count("*").over(equal), "first": F.min(here).over(equal)})
    # A whole text is compared by document alone, as its place is always the same.
    later = (F.col("words") >= window) & (F.col("later") | (here > F.col("first")))
    names = names.withColumn("later", later).where(F.col("later") | ((F.col("place") != _WHOLE) & (F.col("shared") | (F.col("n") > 1))))
    return names.groupBy("doc_id").agg(F.collect_list(F.struct("place", "words", "name", "later")).alias("names"))


def _send_windows(window: int):
    def run(batches):
        for batch, words in word_chunks(batches, "text"):
            ids, valid = _doc_ids(batch)
            n, names = len(words.hashes), _first_round(words, window)
            text, place = _lists(batch.column("shared"), "place")
            shared = np.zeros(n + 1, bool)
            shared[np.minimum(words.first[text] + np.maximum(place, 0), n)] = True
            alone = ~shared[names.lo]
            new = _marked(n, np.maximum(names.right[alone] - window, 0), names.left[alone] + 1)
            text, place, size = _lists(batch.column("earlier"), "place", "words")
            start = words.first[text] + np.maximum(place, 0)
            settled = _marked(n, np.minimum(start, n), np.minimum(start + size - window + 1, n))
            hashes, whole = words.ngrams(window)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            at = np.flatnonzero(whole & ~new & ~settled & valid[text])
            yield _sent(hashes[at], ids[text[at]], at - words.first[text[at]], np.full(len(at), window), 3)

    return run


def _delete(names: list[str]):
    def run(batches):
        for batch, words in word_chunks(batches, "text"):
            text, place, size = _lists(batch.column("gone"), "place", "words")
            start = words.first[text] + np.maximum(place, 0)
            end = words.first[text + 1]
            gone = _marked(len(words.hashes), np.minimum(start, end), np.minimum(start + size, end))
            total = np.concatenate([[0], np.cumsum(gone)])
            n_removed = total[words.first[1:]] - total[words.first[:-1]]
            kept = [_joined(words, np.flatnonzero(~gone[lo:hi]) + lo) for lo, hi in zip(words.first[:-1], words.first[1:])]
            columns = [batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary()).cast(pa.string())], names)

    return run


def _joined(words: Words, index: np.ndarray) -> bytes:
    """The given words of one text, joined by one space."""
    if not len(index):
        return b""
    starts, sizes = words.starts[index], words.ends[index] - words.starts[index]
    to = np.concatenate([[0], np.cumsum(sizes + 1)])
    out = np.full(to[-1], 0x20, np.uint8)
    take = np.repeat(starts - to[:-1], sizes + 1) + np.arange(to[-1])
    fill = np.ones(to[-1], bool)
    fill[to[1:] - 1] = False
    out[fill] = words.data[take[fill]]
    return out[:-1].tobytes()


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Delete from ``docs`` (doc_id, text) what stands earlier in the corpus.

    A word goes if any ``window`` consecutive words of its text that cover it
    also start earlier: in a document with a smaller doc_id, or further up in
    the same one.  Windows are judged on the texts as they came in.

    Returns (doc_id, n_words, n_removed, text) for each row; ``text`` is the
    words left, joined by one space.  Words are runs without ASCII white space.
    A null text has none.  Rows with a null doc_id are kept whole and take no
    part; rows that repeat a doc_id count as one place in the order, and what
    goes in one goes in all.
    """
    texts = docs.select("doc_id", "text")
    rounds = [settle(_counted(texts.mapInArrow(_name_words(window), _SENT), window), "names")]
    # Names of different texts under one doc_id aren't neighbours.
    repeated = texts.groupBy("doc_id").count().where("count > 1")
    names = rounds[0].join(repeated, "doc_id", "left_anti")
    while not rounds[-1].isEmpty():
        names = names.mapInArrow(_name_names(len(rounds)), _SENT)
        rounds.append(settle(_counted(names, window), "names"))
        names = rounds[-1]

    stretches = [r.select("doc_id", F.inline("names")).where("later").select("doc_id", "place", "words") for r in rounds]
    stretches = reduce(DataFrame.unionByName, stretches)
    per_document = F.collect_list(F.struct("place", "words"))
    shared = rounds[0].select("doc_id", F.transform("names", lambda x: F.struct(x["place"].alias("place"))).alias("shared"))
    dealt = texts.repartition("doc_id")
    near = dealt.join(shared, "doc_id", "left").join(stretches.groupBy("doc_id").agg(per_document.alias("earlier")), "doc_id", "left")

    equal, here = Window.partitionBy("key"), F.struct("doc_id", "place")
    windows = near.mapInArrow(_send_windows(window), _SENT).select("key", "doc_id", "place", "words", "later")
    windows = windows.withColumn("first", F.min(here).over(equal)).where(F.col("later") | (here > F.col("first")))
    gone = windows.select("doc_id", "place", "words").unionByName(stretches).groupBy("doc_id").agg(per_document.alias("gone"))
    names = ["doc_id", "n_words", "n_removed", "text"]
    return dealt.join(gone, "doc_id", "left").mapInArrow(_delete(names), "doc_id long, n_words long, n_removed long, text string")
