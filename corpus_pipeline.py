"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and writes its
result before the next one starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import jaccard_join, packing, quality_rules, queries, repeats, secrets
from fxledger.llm.shared import saved


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    kept = quality_rules.judge_quality(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    first = jaccard_join.similar_texts(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def _with_text(docs: DataFrame, text) -> DataFrame:
    """`docs` with a new text and its length, columns in their old order."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents without one keep their layout."""
    changed = repeats.remove_repeats(docs).where("n_removed > 0").select("doc_id", "kept_text")
    return (_with_text(docs.join(changed, "doc_id", "left"), F.coalesce("kept_text", "text"))
            .select(*docs.columns).where("length(text) > 0"))


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mark."""
    found = secrets.find_secrets(docs).where("blanked is not null").select("doc_id", "blanked")
    return _with_text(docs.join(found, "doc_id", "left"), F.coalesce("blanked", "text")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", drop_repeats),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
