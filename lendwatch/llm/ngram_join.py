"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The n-grams of all texts share one global order: first those that a single text
has, then the others by their hashes.

* Candidates: two sets that reach the threshold lack only a few of each other's
  n-grams, so the first n-gram in the order that both have stands near the
  beginning of both.  Most n-grams stand in one text alone and come first.  A text
  with too many of them has no near copy, whatever passage it quotes, and a copy
  whose own changes fill its beginning meets no one.
* Counts: the order of hashes is cut into a few broad ranges, the overlap of a
  candidate pair is counted in each on its own, then summed per pair.  Pairs whose
  first range leaves too little to hope for are dropped before the others are
  looked at.
* Sketches: 1024 parities of each set come along.  Two sets differ in at least as
  many n-grams as their parities do, so most chance meetings end there.

Where texts meet, each is first compared with one of them only: the one with the
fewest n-grams of its own, which is mostly what the others were copied from.  So a
group of k near copies costs about k comparisons.  Pairs that meet and are still in
different groups afterwards are compared as well, so no link is lost.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.llm.links import components
from lendwatch.llm.words import mix, word_chunks
from lendwatch.workspace import settle

#: Documents to look up by broadcast at most; more are joined by shuffle.
BROADCAST_IDS = 1_000_000
#: Ranges of the global order in which overlaps are counted, a power of two.
COUNT_RANGES = 8
PARITIES = tuple(f"p{i}" for i in range(16))
SET_NUMBERS = ("doc_id", "n_shingles", "n_first", "n_begun", "set_key", *PARITIES)
#: The part of the order of hashes that tells which texts can have a near copy.
BEGUN = int(0.375 * 2**64)
#: N-grams among which repeated ones are found before they are sent.
CHUNK_GRAMS = 1 << 20


def _shingle_sets(batches, n: int):
    """(doc_id, sorted distinct n-gram hashes) of each text with words.  A
    text of fewer than n words has its whole word sequence as only n-gram."""
    for batch, words in word_chunks(batches, "text", lower=True):
        grams, whole = words.ngrams(n)
        for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            lo, hi = words.first[i], words.first[i + 1]
            if hi - lo >= n:
                yield doc_id, np.unique(grams[lo : hi - n + 1])
            elif hi > lo:
                short = words.hashes[lo:hi]
                with np.errstate(over="ignore"):
                    key = np.array([hi - lo], dtype=np.uint64)
                    for h in short:
                        key = mix(key * np.uint64(0xD6E8FEB86659FD93) + h)
                yield doc_id, key
            else:
                yield doc_id, np.zeros(0, np.uint64)


def _describe(n: int):
    def run(batches):
        rows = []
        for doc_id, grams in _shingle_sets(batches, n):
            key = int(np.bitwise_xor.reduce(mix(grams + np.uint64(1)))) & (2**63 - 1) if len(grams) else None
            odd = np.bincount((grams & np.uint64(64 * len(PARITIES) - 1)).astype(np.int64), minlength=64 * len(PARITIES)) & 1
            parities = np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()
            n_first = int(np.searchsorted(grams, np.uint64(2**64 // COUNT_RANGES)))
            n_begun = int(np.searchsorted(grams, np.uint64(BEGUN)))
            rows.append((doc_id, len(grams), n_first, n_begun, key, *parities))
            if len(rows) == 10_000:
                yield _sets_batch(rows)
                rows = []
        if rows:
            yield _sets_batch(rows)

    return run


def _sets_batch(rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], list(SET_NUMBERS))


def _emit_grams(n: int, begin: bool):
    """A row for each n-gram of each text before or from BEGUN on: the ``place`` where equal ones meet,
    and whether it is ``known`` to stand in several texts.  Of n-grams that a chunk
    has several times only the first goes to their place; the others go anywhere
    and carry the n-gram itself."""

    def run(batches):
        held, count = [], 0
        for doc_id, grams in _shingle_sets(batches, n):
            if len(grams) and doc_id is not None:
                cut = int(np.searchsorted(grams, np.uint64(BEGUN)))
                held.append((doc_id, len(grams), grams[:cut] if begin else grams[cut:]))
                count += len(held[-1][2])
            if count > CHUNK_GRAMS:
                yield _grams_batch(held)
                held, count = [], 0
        if held:
            yield _grams_batch(held)

    return run


def _grams_batch(held) -> pa.RecordBatch:
    ids, sizes, grams = zip(*held)
    counts = [len(g) for g in grams]
    docs, sizes, grams = np.repeat(ids, counts), np.repeat(sizes, counts), np.concatenate(grams)
    order = np.argsort(grams, kind="stable")
    again = np.zeros(len(grams), bool)
    again[order[1:]] = grams[order[1:]] == grams[order[:-1]]
    known = again.copy()
    known[order[:-1]] |= again[order[1:]]
    place = np.where(again, mix(grams + docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), grams)
    columns = [
        pa.array(place.view(np.int64)),
        pa.array(grams.view(np.int64), mask=~again),
        pa.array(docs.astype(np.int64)),
        pa.array(sizes.astype(np.int32)),
        pa.array(known),
    ]
    return pa.RecordBatch.from_arrays(columns, ["place", "gram", "doc_id", "size", "known"])


def _emit_ranges(n: int, wanted: range):
    shift = np.uint64(64 - COUNT_RANGES.bit_length() + 1)

    def run(batches):
        ids, parts, grams_out = [], [], []
        for doc_id, grams in _shingle_sets(batches, n):
            at = np.searchsorted(grams >> shift, np.arange(COUNT_RANGES + 1, dtype=np.uint64))
            for part in wanted:
                if at[part + 1] > at[part]:
                    ids.append(doc_id)
                    parts.append(part)
                    grams_out.append(grams[at[part] : at[part + 1]].view(np.int64))
            if len(ids) >= 4000:
                yield _ranges_batch(ids, parts, grams_out)
                ids, parts, grams_out = [], [], []
        if ids:
            yield _ranges_batch(ids, parts, grams_out)

    return run


def _ranges_batch(ids, parts, grams):
    offsets = np.concatenate([[0], np.cumsum([len(g) for g in grams])]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(grams)))
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), lists], ["doc_id", "part", "grams"])


def _range_overlaps(texts: DataFrame, pairs: DataFrame, n: int, parts: range) -> DataFrame:
    """Per pair (a, b), over the given ranges: n-grams of a, of b, shared."""
    ids = settle(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    grams = texts.join(_few(ids), "doc_id", "left_semi").mapInArrow(_emit_ranges(n, parts), "doc_id long, part int, grams array<long>")
    grams = settle(grams, "candidate-fragments")
    left = grams.select(F.col("doc_id").alias("a"), "part", F.col("grams").alias("grams_a"))
    right = grams.select(F.col("doc_id").alias("b"), "part", F.col("grams").alias("grams_b"))
    counts = pairs.select("a", "b").join(left, "a").join(right, ["b", "part"])
    counts = counts.select("a", "b", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"))
    return counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _alike(x: str, y: str, percent: int) -> Column:
    """Whether size and parities of two sets, each a struct, allow the threshold."""
    x, y = F.col(x), F.col(y)
    size_x, size_y = x["n_shingles"], y["n_shingles"]
    differ = reduce(add, [F.bit_count(x[p].bitwiseXOR(y[p])) for p in PARITIES])
    sizes = 100 * F.least(size_x, size_y) >= percent * F.greatest(size_x, size_y)
    return sizes & ((100 + percent) * differ <= (100 - percent) * (size_x + size_y))


def _verified(texts: DataFrame, pairs: DataFrame, sizes: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose n-gram sets reach the threshold."""
    x, y = F.col("size_a"), F.col("size_b")
    sets = sizes.select("doc_id", F.struct("n_shingles", "n_first", *PARITIES).alias("set")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.withColumnsRenamed({"doc_id": side, "set": f"set_{side}"}), side)
    own = {f"{k}_{side}": F.col(f"set_{side}")[c] for side in ("a", "b") for k, c in (("size", "n_shingles"), ("first", "n_first"))}
    pairs = settle(pairs.where(_alike("set_a", "set_b", percent)).select("a", "b", *[c.alias(k) for k, c in own.items()]), "candidate-pairs")

    def reach(shared):
        return 100 * shared >= percent * (x + y - shared)

    first = _range_overlaps(texts, pairs, n, range(1)).withColumnRenamed("shared", "begun")
    begun = F.coalesce("begun", F.lit(0))
    hope = begun + F.least(x - F.col("first_a"), y - F.col("first_b"))
    pairs = settle(pairs.join(first, ["a", "b"], "left").withColumn("begun", begun).where(reach(hope)), "hopeful-pairs")
    rest = _range_overlaps(texts, pairs, n, range(1, COUNT_RANGES))
    shared = F.col("begun") + F.coalesce("shared", F.lit(0))
    return pairs.join(rest, ["a", "b"], "left").where(reach(shared)).select("a", "b")


def _shared_grams(texts: DataFrame, n: int, begin: bool) -> DataFrame:
    """(key, doc_id, size) of the n-grams in a part of the order that several of
    the texts have."""
    grams = texts.mapInArrow(_emit_grams(n, begin), "place long, gram long, doc_id long, size int, known boolean")
    several = F.col("known") | (F.count("*").over(Window.partitionBy("place")) > 1)
    return grams.withColumn("several", several).where("several").select(F.coalesce("gram", "place").alias("key"), "doc_id", "size")


def _few(ids: DataFrame) -> DataFrame:
    """``ids``, to be sent to all tasks if they are few."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _beginnings(texts: DataFrame, sizes: DataFrame, n: int, percent: int) -> DataFrame:
    """(key, doc_id, size, at, own, short): the n-grams at the beginning of each
    set that another text has too.

    ``at`` is the n-gram's place in the set and ``own`` the number of n-grams that
    no other text has.  A near copy that is no larger than the set may first agree
    with it anywhere in the beginning, one that is no smaller only in the ``short``
    part of it.

    Most texts have so many n-grams of their own in the first part of the order of
    hashes that no near copy is possible.  The second part is sent for the others
    alone.
    """
    size = F.col("size")
    largest = size - F.ceil(percent * size / 100) + 1
    begun = settle(_shared_grams(texts, n, True), "shared-beginnings")
    shared = begun.groupBy("doc_id", "size").agg(F.count("*").alias("shared"))
    known = sizes.where("n_shingles > 0").select("doc_id", F.col("n_shingles").cast("int").alias("size"), "n_begun")
    hopeful = known.join(shared, ["doc_id", "size"], "left").where(F.col("n_begun") - F.coalesce("shared", F.lit(0)) < largest)
    hopeful = _few(settle(hopeful.select("doc_id").distinct(), "hopeful-texts"))
    rest = _shared_grams(texts.join(hopeful, "doc_id", "left_semi"), n, False)
    shared = begun.join(hopeful, "doc_id", "left_semi").unionByName(rest)

    text = Window.partitionBy("doc_id", "size")
    own = size - F.count("*").over(text)
    at = own + F.row_number().over(text.orderBy("key")) - 1
    shared = shared.withColumns({"own": own, "at": at})
    short = size - F.ceil(2 * percent * size / (100 + percent)) + 1
    return shared.where(F.col("at") < largest).withColumn("short", F.col("at") < short)


def _still_apart(met: DataFrame, groups: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in different groups whose first common n-gram leaves room for
    enough others, and whose sketches don't rule the threshold out."""
    met = met.join(groups, met.doc_id == groups.node, "left").withColumn("label", F.coalesce("component", "doc_id"))
    spread = met.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
    sets = sizes.select("doc_id", F.col("n_shingles").cast("int").alias("size"), F.struct("n_shingles", *PARITIES).alias("set")).distinct()
    apart = met.join(spread, "key").select("key", "doc_id", "size", "at", "short", "label").join(sets, ["doc_id", "size"])
    apart = settle(apart, "groups-apart")
    x, y = apart.alias("x"), apart.alias("y")
    enough = f"(100 + {percent}) * least(x.size - x.at, y.size - y.at) >= {percent} * (x.size + y.size)"
    smaller = "if(x.size < y.size, x.short, if(x.size > y.size, y.short, x.short or y.short))"
    meet = F.expr(f"x.key = y.key and x.label > y.label and {smaller} and {enough}") & _alike("x.set", "y.set", percent)
    return x.join(y, meet).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group each document of ``docs`` (doc_id, text) with its near copies.

    Returns (doc_id, n_shingles, component_id) for each row: the number of
    distinct word n-grams and the smallest doc_id reachable over pairs whose
    Jaccard similarity is at least ``percent`` / 100.

    Words are runs without ASCII white space, compared without regard to A-Z
    case.  A null or blank text has no n-grams and its own id as component; a
    null doc_id links with nothing.  Rows that repeat a doc_id are one node.  An
    empty table gives an empty table.
    """
    texts = docs.select("doc_id", "text")
    sizes = settle(texts.mapInArrow(_describe(n), ", ".join(f"{c} long" for c in SET_NUMBERS)), "shingle-sets")
    known = sizes.where("doc_id is not null and n_shingles > 0")

    # Equal sets: linked with the smallest of them, which stands for all.
    equal = known.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("first"))
    stands = settle(known.join(equal, ["n_shingles", "set_key"]).select("doc_id", "first").distinct(), "equal-sets")
    links = stands.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    spare = _few(settle(stands.groupBy("doc_id").agg(F.max("first").alias("first")).where("first < doc_id").select("doc_id"), "copies"))

    met = settle(_beginnings(texts.join(spare, "doc_id", "left_anti"), sizes, n, percent), "set-beginnings")
    hub = met.groupBy("key").agg(F.min(F.struct("own", "doc_id")).alias("hub")).select("key", F.col("hub.doc_id").alias("b"))
    stars = met.join(hub, "key").where("doc_id <> b").groupBy(F.col("doc_id").alias("a"), "b").agg(F.count("*").alias("n"))
    tested = settle(stars.groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b")), "first-pairs")
    links = settle(links.unionByName(_verified(texts, tested, sizes, n, percent)), "near-links")
    groups = components(links)

    rest = settle(_still_apart(met, groups, sizes, percent), "other-pairs")
    if not rest.isEmpty():
        groups = components(links.unionByName(_verified(texts, rest, sizes, n, percent)))
    return sizes.join(groups, sizes.doc_id == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
