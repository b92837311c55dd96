"""The operators as steps of a pipeline: rows come out as they went in, whatever
their columns are called."""

import pytest
from pyspark.sql import functions as F

from lendwatch.llm import mixing, personal_data, quality, shards

WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen".split()
CLASH = {"kept": -9, "n_words": -7, "size": -8, "hits": -6, "_copies": -5, "key": -4, "copies": -3, "document": -2, "row": -1, "part": 0}


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts; some rows repeat, some lack an id, a language or a text."""
    text = lambda k: " ".join(WORDS[(k * i * i + i) % 15] + str(k * i % 97) for i in range(1, 60 + k % 9))
    rows = [(k, text(k), ["en", "de", None][k % 3], f"s{k % 4}" if k % 5 else None) for k in range(300)]
    rows += rows[:20] + [(None, text(900), "en", "s1"), (None, text(901), "en", "s1"), (950, None, "en", "s1"), (951, "", "en", "s1"), (1, text(777), "en", "s1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.withColumns({k: F.lit(v) for k, v in CLASH.items()}).repartition(3)


def _rows(frame):
    return sorted(map(repr, frame.collect()))


def test_good_documents_are_unchanged(docs):
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    good = quality.quality_verdicts(docs.select("doc_id", "text", "lang", "source")).where("kept").count()
    assert len(_rows(kept)) == good > 250 and set(_rows(kept)) <= set(_rows(docs))


def test_shards_are_added_to_unchanged_rows(docs):
    placed = shards.with_shard(docs, 4)
    assert placed.columns == [*docs.columns, "shard"] and _rows(placed.drop("shard")) == _rows(docs)


def test_mixed_documents_are_whole_rows(docs):
    mixed = mixing.mixed_documents(docs, (3, 1, 2), 1.5, 2.0)
    assert mixed.columns == docs.columns and set(_rows(mixed)) <= set(_rows(docs))
    words = lambda frame: {r["source"]: r["n"] for r in frame.groupBy("source").agg(F.sum(mixing.word_count()).alias("n")).collect()}
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    targets = mixing.source_targets(mixing.ranked_weights(sized, (3, 1, 2)), 1.5, 2.0).collect()
    taken = words(mixed)
    assert all(abs(taken[t["source"]] - t["target"]) < 80 for t in targets)


def test_empty_stages(docs):
    none = docs.limit(0)
    for frame in (quality.good_documents(none), shards.with_shard(none, 3), mixing.mixed_documents(none, (1, 2), 1.5, 2.0)):
        assert frame.count() == 0


def test_numbers_with_very_many_zeros():
    zeros = "0" * 5000
    assert personal_data.find_by_pattern(f"{zeros}.1.1.1") == [("ip", 0, 5006)]
    assert personal_data.find_by_pattern(f"{zeros}256.1.1.1") == []
