"""The operators of this package applied to whole tables with production
parameters.  Every function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm import (
    fill_in_middle,
    hard_negatives,
    line_blocks,
    mixing,
    ngram_join,
    overlap,
    personal_data,
    quality,
    repeats,
    secret_scan,
    shards,
    token_files,
    urls,
)
from lendwatch.sources import table_path
from lendwatch.workspace import scratch_dir

SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE, MOST_REPEATS = 1.5, 2.0
CLASSES = 10
TOKENIZER, END_ID = "word_bpe_49k.json", 2
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "utf-8"), 256)


def quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    verdicts = quality.quality_verdicts(_read(spark, tables_dir, "documents"))
    return verdicts.select("doc_id", *quality.COUNTS, "base_failed", "kept", "distance")


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document in shards of nearly equal bytes."""
    plan = shards.shard_plan(_read(spark, tables_dir, "documents"), SHARDS)
    return plan.select(
        "doc_id",
        "size",
        F.col("checksum").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page, by site rules and the words of its address."""
    judged = urls.judge_urls(_read(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    sizes = mixing.ranked_weights(docs, SOURCE_WEIGHTS)
    mix = mixing.balanced_mix(docs, mixing.source_targets(sizes, MIX_SHARE, MOST_REPEATS))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of each document over pairs that share most four-word runs."""
    return ngram_join.near_duplicates(_read(spark, tables_dir, "documents"), n=4, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier."""
    left = repeats.without_repeats(_read(spark, tables_dir, "documents"), window=20)
    return left.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark items, and in which."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = overlap.benchmark_overlap(docs, _read(spark, tables_dir, "benchmark"), length=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def _is(kind: str):
    return lambda span: span["kind"] == kind


def _spans_of(spans: str, kinds: tuple[str, ...]) -> tuple[dict[str, Column], Column]:
    counts = {f"n_{k}": F.size(F.filter(spans, _is(k))).cast("long") for k in kinds}
    return counts, _sha256(secret_scan.spans_text(spans, kinds))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document."""
    found = secret_scan.scan_secrets(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    counts, digest = _spans_of("secrets", ("assign", "access", "hex"))
    return found.select("doc_id", *[c.alias(k) for k, c in counts.items()], digest.alias("base_sha256"), secret_scan.spans_text("secrets").alias("spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in each document."""
    found = personal_data.scan_personal_data(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    counts, digest = _spans_of("personal", personal_data.KINDS)
    return found.select("doc_id", *[c.alias(k) for k, c in counts.items()], digest.alias("base_sha256"), secret_scan.spans_text("personal").alias("spans"))


def shared_line_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the line blocks that an earlier one has."""
    return line_blocks.without_common_blocks(_read(spark, tables_dir, "documents"))


def near_miss_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector and each of its best positives, the vectors of
    other labels that score nearly as high.  Every seventh label is moved on by
    one, so that near vectors of another label exist."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % CLASSES).otherwise(F.col("label"))
    kind = "array<float>"  # 256 * x and its floor are exact in single precision
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).cast(kind)
    rows = _read(spark, tables_dir, "embeddings").where(hard_negatives.usable()).select("vec_id", label.alias("label"), vector.alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's fill-in-the-middle text and of the text
    rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_read(spark, tables_dir, "documents").select("doc_id", "text"), seed=42)
    return made.select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        _sha256(F.col("output")).alias("output_sha256"),
        _sha256(fill_in_middle.restored()).alias("restored_sha256"),
    )


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as files of token ids and read them back: place,
    length and checksum of each.  The tokenizer lies in ``tokenizer_dir``, by
    default the folder that the environment variable TOKENIZER_DIR names."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(_read(spark, tables_dir, "documents"), path, tokenizer, END_ID)
    return token_files.read_token_files(spark, path, with_ids=False)
