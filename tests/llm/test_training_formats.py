"""Fill-in-the-middle texts, token files and hard negatives against plain Python."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from lendwatch.llm import hard_negatives as hn
from lendwatch.llm import id_coder, token_files
from lendwatch.llm.fill_in_middle import fill_in_middle, restored
from pyspark.sql import functions as F

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd ones: marks, white space, characters beyond 16 bits."""
    draw = random.Random(3)
    out = {k: "".join(draw.choice(["a", "Bc", "é", "😀", " ", "\n", " ", "$1", "\\"]) for _ in range(draw.randrange(80))) for k in range(200)}
    return out | {500: None, 501: "", 502: " \t\n", 503: "has <P> inside", 504: "x " * 60_000, -5: "below zero", 505: "<" * 9, None: "no id"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "clash", 7) for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n_tokens int").repartition(3)


def _cut(doc_id, text):
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h4 % 100 < 80:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_fill_in_middle(docs, texts):
    rows = fill_in_middle(docs).withColumn("restored", restored()).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == {k: _cut(k, t or "") for k, t in texts.items()}
    assert all(r["restored"] == (texts[r["doc_id"]] or "") for r in rows)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("n", [0, 1, 63, 129, 5000, 70_001])
def test_ids_survive_coding(n):
    draw = np.random.default_rng(n)
    for ids in (draw.integers(0, 49_409, n), draw.zipf(1.3, n) % 50_000, np.zeros(n, int), np.resize(np.arange(37), n)):
        block = id_coder.encode(ids)
        assert np.array_equal(id_coder.decode(block), ids)
    if n > 1000:
        assert len(block) < n / 5  # a repeated pattern is learnt
        damaged = bytearray(block)
        damaged[-n // 100] ^= 1
        with pytest.raises(ValueError):
            id_coder.decode(bytes(damaged))


def test_token_files(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, path = Tokenizer.from_file(file), str(tmp_path / "ids")
    token_files.write_token_files(docs, path, file, end_id=2)
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"], r["ids"]) for r in token_files.read_token_files(spark, path).collect()}
    start, expected = 0, {}
    for k in sorted(texts, key=lambda k: (k is not None, k)):
        ids = [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 2]
        expected[k] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        start += len(ids)
    assert got == expected


def test_token_files_of_several_blocks(spark, docs, tmp_path, monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = [token_files.WordIds(file)] * 2
    batches = docs.where("doc_id is not null").orderBy("doc_id").select("doc_id", "text").toArrow().to_batches()
    for size in (40, 1 << 20):
        monkeypatch.setattr(token_files, "BLOCK_IDS", size)
        docs_found, total = [], 0
        monkeypatch.setattr(token_files, "_word_ids", lambda _: words[0])
        monkeypatch.setattr("pyspark.TaskContext.get", lambda: type("Task", (), {"partitionId": lambda self: 4})())
        data = b"".join(b.column("block")[0].as_py() + b"\n" for b in token_files._encode(file, 2)(iter(batches)))
        for run, before, doc_ids, _, sizes, ids in token_files.read_blocks(data):
            assert (run, before, len(ids)) == (4, total, sizes.sum())
            docs_found += doc_ids.tolist()
            total += len(ids)
        assert docs_found == sorted(docs_found) and len(docs_found) == docs.count() - 1


def test_empty_tables_of_texts(spark, docs, tmp_path):
    none, path = docs.limit(0), str(tmp_path / "none")
    assert fill_in_middle(none).count() == 0
    token_files.write_token_files(none, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, path).count() == 0


def _mined(rows, every):
    """All anchors against all rows."""
    out = []
    score = lambda a, b: sum(int(x * y) for x, y in zip(a, b))
    for i, label, x in rows:
        if i % every:
            continue
        others = sorted((-score(x, y), j, other) for j, other, y in rows if (j, other) != (i, label))
        for s, p, _ in [o for o in others if o[2] == label and o[1] != i][:5]:
            inside = [o for o in others if o[2] != label and -50 * s <= -100 * o[0] <= -95 * s]
            out += [(i, p, rank, j, -s, -t) for rank, (t, j, _) in enumerate(inside[:3], 1)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    draw = random.Random(8)
    centres = [[draw.gauss(0, 40) for _ in range(6)] for _ in range(12)]
    rows = [(k, draw.randrange(4), [float(round(c + draw.gauss(0, 9))) for c in centres[k % 12]]) for k in range(900)]
    rows += [(1000 + k, k % 3, [50.0, 1.0, 2.0, 3.0, 4.0, 5.0]) for k in range(300)]  # one very common vector
    odd = [(2000, None, [1.0] * 6), (2010, 1, None), (2020, 1, [1.0, None, 1.0]), (2030, 1, [float("nan")] * 6), (2040, 1, [float("inf")] * 6), (None, 1, [1.0] * 6)]
    short = [(3000, 1, [70.0, 3.0]), (3010, 2, []), (3020, 3, [0.0] * 6)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd + short], "vec_id long, label int, vector array<float>, score int")
    monkeypatch.setattr(hn, "TREE_ROWS", 200)
    monkeypatch.setattr(hn, "LEAF_ROWS", 16)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 50)
    got = sorted(tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())
    assert got == _mined(rows + short, 10) and len(got) > 500


def test_cover_trees_bound_and_hold_all_rows():
    draw = np.random.default_rng(4)
    x = hn._levelled(np.round(draw.normal(0, 30, (3000, 5))), 30_000.0)
    tree = hn.Tree(x)
    assert sorted(tree.order) == list(range(3000))
    for centre, radius, first, last, children in zip(tree.centres, tree.radii, tree.first, tree.last, tree.children):
        assert hn._distances(x[tree.order[first:last]], centre).max() <= radius
        assert not children or sum(tree.last[c] - tree.first[c] for c in children) == last - first


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<float>")
    assert hn.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
