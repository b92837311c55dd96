"""From raw documents to shards of training text, in five stages.

Each stage reads what the one before it wrote, so a stage that fails can run
again on its own, and an executor lost late in the run costs no early work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm import queries
from lendwatch.llm.mixing import mixed_documents
from lendwatch.llm.ngram_join import near_duplicates
from lendwatch.llm.overlap import benchmark_overlap
from lendwatch.llm.quality import good_documents
from lendwatch.llm.shards import with_shard
from lendwatch.sources import table_path
from lendwatch.workspace import settle


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Rows with a repeated or missing doc_id are told apart by numbers, for which the
    documents are written once more.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        spare = near_duplicates(docs, n=5, percent=80).where("doc_id <> component_id").select("doc_id")
        return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)
    rows = settle(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), n=5, percent=80)
    spare = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row"))
    return rows.join(spare, "row", "left_anti").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("document"), "text")
    found = benchmark_overlap(rows, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.where(F.size("hits") == 0).select("text", "document.*").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for."""
    return mixed_documents(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MOST_REPEATS)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard``."""
    return with_shard(docs, queries.SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
