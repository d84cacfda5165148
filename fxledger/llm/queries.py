"""Every operator over the tables of a folder, with production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import (byte_pairs, fill_middle, jaccard_join, lexical_search, packing, quality_model, quality_rules, repeats,
                          secrets, vector_links, vector_search, warc)
from fxledger.plans.store import work_root
from fxledger.sources.tables import read_table

# Pre-tokens of the byte-level vocabularies: contractions, then words, numbers
# and signs with the space before them, then white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of one label."""
    return vector_links.similar_vectors(read_table(spark, folder, "embeddings"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Weak-rule verdict on every document."""
    return (quality_rules.judge_quality(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "probability"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their shingles."""
    return jaccard_join.similar_texts(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, as digests."""
    return byte_pairs.encode_texts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"),
                                   PRE_TOKENS, keep_ids=False).drop("ids")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to archives and listed from them."""
    return warc.archive_pages(read_table(spark, folder, "pages"), f"{work_root(spark)}/fxledger/warc-{uuid.uuid4().hex}")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_model.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Slots of all documents in training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), keep_ids=False)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages that an earlier one holds, as digests."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).drop("kept_text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document and their places."""
    return secrets.find_secrets(read_table(spark, folder, "documents")).drop("blanked")


def filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training and restored, as digests."""
    filled = fill_middle.fill_in_middle(read_table(spark, folder, "documents"))
    both = fill_middle.restore_texts(filled.select("*", F.sha2("output", 256).alias("output_sha256"), F.col("form").alias("kept_form")))
    return both.select("doc_id", "n", F.col("kept_form").alias("form"), "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2("restored", 256).alias("restored_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vector_search.nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
