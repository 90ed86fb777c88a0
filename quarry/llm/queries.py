"""The operators applied to the tables of one folder: ``documents``, ``labels``, ``embeddings``, ``conversations``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.context_mixing import log_probabilities
from quarry.llm.jaccard_join import similar_documents
from quarry.llm.language_id import identify
from quarry.llm.line_dedup import deduplicate_lines
from quarry.llm.packed_shuffle import partitions
from quarry.llm.packing import pack_pieces, token_pieces
from quarry.llm.pivot_search import largest_products
from quarry.llm.quality_rules import quality_verdicts
from quarry.llm.repeat_removal import without_repeats
from quarry.llm.source_divergence import source_divergence
from quarry.llm.source_mixing import mixing_plan
from quarry.llm.token_baseline import count_tokens, unigram_scores
from quarry.llm.vector_codes import vector_codes
from quarry.llm.vector_duplicates import near_duplicates
from quarry.sources.tables import read_table


def id_remainder(divisor: int) -> Column:
    """crc32 of the document id as text, modulo ``divisor``: splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of three or more lines that stood earlier in the table."""
    out = deduplicate_lines(read_table(spark, folder, "documents"))
    return out.select("row.doc_id", F.col("kept_text").alias("text"), "n_lines", "n_removed")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    out = identify(read_table(spark, folder, "documents").select("doc_id", "text", "lang"), id_remainder(3) != 1)
    return (out.select("row.doc_id", "lang_pred", "score")
               .select("doc_id", (id_remainder(3) == 1).alias("held_out"), "lang_pred", "score"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    plan = mixing_plan(read_table(spark, folder, "documents"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"),
                       F.col("copies").cast("long").alias("copies"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every tokenized document in sequences of 4096 tokens."""
    return pack_pieces(token_pieces(read_table(spark, folder, "documents"), tokenizer_path()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base and learned quality rules applied to every document."""
    return quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more of their four-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), shingle_words=4, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner products for every twentieth vector."""
    return largest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the mixing model and under unigram counts, learned from six sevenths."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    key, learn_from = F.xxhash64("doc_id", "text"), id_remainder(7) != 2
    counts = count_tokens(docs.filter(learn_from), partitions(docs))
    base = unigram_scores(docs, key, learn_from, counts)
    scored = log_probabilities(docs.withColumn("text_key", key), learn_from, counts).select("row.doc_id", "row.text_key", "score", "n_bytes", "bits_per_byte")
    return (scored.join(base, "text_key")
                  .select("doc_id", (id_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
                          "n_bytes", "bits_per_byte"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    out = without_repeats(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source differ from the other sources of its language, and the terms that tell it apart."""
    return source_divergence(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of 0.93 or more."""
    return near_duplicates(read_table(spark, folder, "embeddings"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every vector, with its error."""
    return vector_codes(read_table(spark, folder, "embeddings"))
