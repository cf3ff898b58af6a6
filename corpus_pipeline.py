"""From raw documents to token ids: filter, deduplicate, mix and encode.

``run(spark, folder)`` applies the stages to the folder's ``documents`` table. Each stage takes
(spark, documents, folder) and its result is written before the next one reads it, so
a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.byte_pairs import decode_documents, encode_documents
from tidemark.llm.languages import keep_identified
from tidemark.llm.mixing import mixed
from tidemark.llm.near_duplicates import keep_one_of_each
from tidemark.llm.quality import keep_good
from tidemark.llm.queries import GOOD_SCORE, language_model, quality_model
from tidemark.llm.storage import stored
from tidemark.sources.tables import read_table

CLEAR_LANGUAGE = 0.5
BATCH_BYTES = "4m"
REMEMBERED_WORDS = 100_000  # per encoding task; later stages run beside what earlier ones left in memory


def bounded_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of bounded size, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def good_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that compress better as good text than as bad."""
    bounded_batches(spark)
    return keep_good(documents, quality_model(documents, read_table(spark, folder, "labels")), GOOD_SCORE)


def known_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents whose words are clearly in languages that the corpus names, mixed texts included."""
    bounded_batches(spark)
    return keep_identified(documents, language_model(documents), CLEAR_LANGUAGE)


def without_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    bounded_batches(spark)
    return keep_one_of_each(documents, shingle_words=5, threshold="0.8")


def mixed_by_weight(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's share asks."""
    return mixed(documents)


def token_ids(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to.

    The ids are written before they are decoded, so that a task never needs the
    memory of both steps at once.
    """
    bounded_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode_documents(stored(encode_documents(documents, ranks, remembered=REMEMBERED_WORDS), "encoded"), ranks)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_by_weight),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
