"""Binary files of token ids.

A file is a row of blocks with a line feed after each.  A block holds whole
documents and can be read without any other one::

    magic, length of the rest       TKB1, uint64
    file, ids before in this file   uint32, uint64
    documents, length of the index  uint32, uint32
    index                           compressed: doc_id (int64), known (uint8), ids (uint32) of each
    ids                             a block of lendwatch.llm.id_coder

Spark's own writer puts the files in place, so only those of finished tasks are
ever seen, and any file system that Spark writes to will do.
"""

from __future__ import annotations

import functools
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.llm import id_coder
from lendwatch.llm.words import Words, word_chunks

MAGIC = b"TKB1"
HEAD = struct.Struct("<4sQIQII")
#: Ids in a block at most, unless one document has more.
BLOCK_IDS = 1 << 20
#: Bytes of text behind one sorted run of files, and blocks in a file.
RUN_BYTES = 32 << 20
FILE_BLOCKS = 256
#: Words whose ids a task remembers.
KNOWN_WORDS = 1 << 21


class WordIds:
    """Ids of whole texts from a tokenizer that drops white space.

    Such a tokenizer treats each word on its own, so a task asks it once for each
    different word.  Words are told apart by 64-bit hashes of their bytes.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _learn(self, words: Words, at: np.ndarray) -> None:
        texts = [words.data[words.starts[i] : words.ends[i]].tobytes().decode() for i in at]
        found = self.tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
        owner = np.array(found.word_ids, np.int64)
        if len(owner) and np.any(np.diff(owner) < 0):
            raise ValueError("the tokenizer changes the order of words")
        counts = np.bincount(owner, minlength=len(at))
        hashes = np.concatenate([self.hashes, words.hashes[at]])
        place = np.concatenate([self.place, np.arange(len(at)) + len(self.place)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.place = hashes[order], place[order]
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, np.array(found.ids, np.int32)])

    def of(self, words: Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``end_id`` after it, and their numbers."""
        if len(self.place) > KNOWN_WORDS:
            self._forget()
        unique, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, unique)
        new = at == len(self.hashes)
        new[~new] = self.hashes[at[~new]] != unique[~new]
        if new.any():
            self._learn(words, example[new])
            at = np.searchsorted(self.hashes, unique)
        place = self.place[at][which]
        counts = self.first[place + 1] - self.first[place]
        ends = np.cumsum(counts)
        flat = self.ids[np.repeat(self.first[place] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        until = np.concatenate([[0], ends])[words.first[1:]]  # ids up to the end of each text
        return np.insert(flat, until, end_id), np.diff(until, prepend=0) + 1


@functools.lru_cache(maxsize=2)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def _pack(file: int, before: int, docs: list[tuple[np.ndarray, np.ndarray, np.ndarray]], ids: np.ndarray) -> bytes:
    doc_ids, known, sizes = (np.concatenate(x) for x in zip(*docs))
    index = zlib.compress(doc_ids.astype("<i8").tobytes() + known.astype("u1").tobytes() + sizes.astype("<u4").tobytes(), 1)
    body = id_coder.encode(ids)
    return HEAD.pack(MAGIC, HEAD.size - 12 + len(index) + len(body), file, before, len(sizes), len(index)) + index + body


def _encode(tokenizer_file: str, end_id: int):
    def run(batches):
        from pyspark import TaskContext

        file, before = TaskContext.get().partitionId(), 0
        coder = _word_ids(tokenizer_file)
        docs, parts, held = [], [], 0
        for batch, words in word_chunks(batches, "text"):
            ids, sizes = coder.of(words, end_id)
            column = batch.column("doc_id")
            doc_ids, known = column.fill_null(0).to_numpy(zero_copy_only=False), column.is_valid().to_numpy(zero_copy_only=False)
            ends, lo = np.cumsum(sizes), 0
            while lo < len(sizes):
                done = ends[lo - 1] if lo else 0
                hi = int(np.searchsorted(ends, done + BLOCK_IDS - held, side="right"))
                if hi <= lo and not held:
                    hi = lo + 1  # a very long document
                if hi > lo:
                    docs.append((doc_ids[lo:hi], known[lo:hi], sizes[lo:hi]))
                    parts.append(ids[done : ends[hi - 1]])
                    held += int(ends[hi - 1] - done)
                if hi < len(sizes):
                    yield _block_batch(_pack(file, before, docs, np.concatenate(parts)))
                    docs, parts, before, held = [], [], before + held, 0
                lo = hi
        if docs:
            yield _block_batch(_pack(file, before, docs, np.concatenate(parts)))

    return run


def _block_batch(block: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to new files in ``path``.

    Documents stand in ascending order of doc_id, a null one first, each followed
    by ``end_id``; rows that repeat a doc_id are ordered by a hash of their text.
    A null or blank text has the end id alone.  An empty table writes no blocks.
    ``tokenizer_file`` must name a file that every executor has, of a tokenizer
    that drops white space.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // RUN_BYTES))
    ordered = texts.repartitionByRange(runs, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    blocks = ordered.mapInArrow(_encode(tokenizer_file, end_id), "block binary")
    # A cast keeps the bytes as they are, so the text writer writes them unchanged.
    blocks.select(F.col("block").cast("string")).write.option("maxRecordsPerFile", FILE_BLOCKS).text(path)


def read_blocks(data: bytes):
    """(file, ids before, doc_ids, known, sizes, ids) of each block in a file.  A
    damaged file raises ValueError."""
    at, data = 0, memoryview(data)
    while at < len(data):
        magic, rest, file, before, n, n_index = HEAD.unpack_from(data, at)
        end = at + 12 + rest
        if magic != MAGIC or end >= len(data):
            raise ValueError("not a whole file of token ids")
        index = zlib.decompress(data[at + HEAD.size : at + HEAD.size + n_index])
        doc_ids, known, sizes = np.frombuffer(index, "<i8", n), np.frombuffer(index, "u1", n, 8 * n), np.frombuffer(index, "<u4", n, 9 * n)
        yield file, before, doc_ids, known, sizes, id_coder.decode(data[at + HEAD.size + n_index : end])
        at = end + 1


def _decode(with_ids: bool):
    def run(batches):
        for batch in batches:
            for data in batch.column("content"):
                for file, before, doc_ids, known, sizes, ids in read_blocks(data.as_buffer()):
                    ends = np.cumsum(sizes, dtype=np.int64)
                    starts, raw = ends - sizes, ids.astype("<u4")
                    sums = [zlib.crc32(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    columns = {
                        "file": pa.array(np.full(len(sizes), file, np.int32)),
                        "place": pa.array(starts + before),
                        "doc_id": pa.array(doc_ids, mask=known == 0),
                        "n_tokens": pa.array(sizes.astype(np.int64)),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                    if with_ids:
                        columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]).astype(np.int32)), pa.array(ids, pa.int32()))
                    yield pa.RecordBatch.from_pydict(columns)

    return run


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read the files in ``path``.

    Returns (doc_id, start, n_tokens, ids_crc32) and, if wanted, ``ids`` for each
    document: ``start`` counts the ids of all documents before it, ``ids_crc32``
    is the checksum of its ids as little-endian unsigned 32-bit numbers.
    """
    schema = "file int, place long, doc_id long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    found = files.mapInArrow(_decode(with_ids), schema)
    # One row for each run of files: where it begins among all ids.
    ends = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(_file_ends, "file int, n long")
    ends = ends.groupBy("file").agg(F.max("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    columns = ["doc_id", (F.col("place") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])]
    return found.join(F.broadcast(ends), "file").select(*columns)


def _file_ends(batches):
    """Per file the ids up to its end, from the blocks' heads alone."""
    for batch in batches:
        for data in batch.column("content"):
            data, at, last = memoryview(data.as_buffer()), 0, None
            while at < len(data):
                _, rest, file, before, _, n_index = HEAD.unpack_from(data, at)
                last = file, before + id_coder.HEADER.unpack_from(data, at + HEAD.size + n_index)[0]
                at += 13 + rest
            if last:
                yield pa.RecordBatch.from_arrays([pa.array([last[0]], pa.int32()), pa.array([last[1]], pa.int64())], ["file", "n"])
