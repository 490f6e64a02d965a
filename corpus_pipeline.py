"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the documents that the stage before it kept. All but the last return
documents with the columns they came with; where a text changes, its length in ``n_chars`` does too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from linesmith.llm.packing import pack_documents
from linesmith.llm.quality import good_rows
from linesmith.llm.repeats import remove_repeats
from linesmith.llm.secrets import find_secrets, redacted
from linesmith.llm.shelf import without_ids
from linesmith.llm.similar import similar_groups
from linesmith.llm.storage import stored


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, empty ones among them; each row is judged by its own text."""
    return good_rows(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows with a null id stay, and rows with one id stay or go together.
    """
    groups = similar_groups(docs)
    return without_ids(docs, stored(groups.where("doc_id != component_id").select("doc_id"), "copies"))


def new_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove from each document the passages that an earlier document has; one of which nothing is left goes."""
    found = remove_repeats(docs, characters=True).where("n_bytes = 0 or octet_length(kept) > 0")
    columns = {"doc_id": F.col("doc_id"), "text": F.col("kept").cast("string").alias("text")}
    return _measured(found.select(*(columns.get(c, F.col("rest")[c].alias(c)) for c in docs.columns)))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts."""
    return _measured(redacted(docs, find_secrets(docs)))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts' tokens into training sequences; the tokenizer lies in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", new_text),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
