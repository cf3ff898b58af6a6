"""Jobs over a folder of Parquet tables: each applies one operator to its whole table.

Results hold digests (hashes, sizes, positions) where the operator itself gives texts or ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_pairs import decode_documents, encode_documents
from tidemark.llm.fingerprints import fingerprint_documents
from tidemark.llm.infilling import fill_in_middle, restore_order
from tidemark.llm.languages import FIT_LONGEST as LANGUAGE_LONGEST
from tidemark.llm.languages import FIT_ROWS as LANGUAGE_ROWS
from tidemark.llm.languages import LanguageModel, fit_languages, identify_languages
from tidemark.llm.manifests import COLUMNS, merkle_manifest
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.page_text import extract_main_text
from tidemark.llm.quality import FIT_LONGEST, FIT_ROWS, QualityModel, fit_quality, score_quality
from tidemark.llm.samples import labelled_sample
from tidemark.llm.secrets import ACCESS, ASSIGN, HEX, find_secrets, listed, of_kinds
from tidemark.llm.sharding import assign_shards
from tidemark.llm.token_tables import read_token_table, write_token_table
from tidemark.session import fresh_location
from tidemark.sources.tables import read_table

GOOD_SCORE = 0.3


def _fold(folds: int):
    """Number of a document's fold, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, threshold="0.85")


def language_model(documents: DataFrame) -> LanguageModel:
    """Fitted on the languages of ``documents``; fold 2 of 4 is left out."""
    labels = documents.where(_fold(4) != 2).select("doc_id", F.col("lang").alias("label"))
    return fit_languages(labelled_sample(documents.select("doc_id", "text"), labels, LANGUAGE_ROWS, LANGUAGE_LONGEST))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; ``held_out`` marks those the model can't have learned from."""
    documents = read_table(spark, folder, "documents")
    found = identify_languages(documents, language_model(documents))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "mixed")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources by weights 1, 2, 3 takes."""
    return mix_sources(read_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors of every hundredth."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), count=10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes; equal texts stay together."""
    found = assign_shards(read_table(spark, folder, "documents"), shards=16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def token_table_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token table and list what it holds."""
    location = fresh_location(spark, "tokens")
    write_token_table(read_table(spark, folder, "documents"), location,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_table(spark, location).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fitted on labelled documents; fold 0 of 5 is left out."""
    known = labels.where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(labelled_sample(documents.select("doc_id", "text"), known, FIT_ROWS, FIT_LONGEST))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those the model can't have learned from."""
    documents = read_table(spark, folder, "documents")
    found = score_quality(documents, quality_model(documents, read_table(spark, folder, "labels")))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return fingerprint_documents(read_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and return checksums of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of all documents, checked against a copy in which a fifth of them lost their capitals."""
    altered = _fold(5) == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = merkle_manifest(read_table(spark, folder, "documents"), COLUMNS,
                            {"text": F.when(altered, small).otherwise(F.col("text"))})
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["behind"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per known form, and where all of them lie."""
    found = find_secrets(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    counts = [F.size(of_kinds(F.col("spans"), [kind])).cast("long").alias(f"n_{kind}") for kind in (ASSIGN, ACCESS, HEX)]
    known = listed(of_kinds(F.col("spans"), [ASSIGN, ACCESS, HEX]))
    return found.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def infilling_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Make every document a fill-in-the-middle example, restore it, and return checksums of both."""
    restored = restore_order(fill_in_middle(read_table(spark, folder, "documents")))
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2("restored", 256).alias("restored_sha256"))
