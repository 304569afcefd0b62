"""Prepare a corpus for training a language model, stage by stage.

Toxic documents go, one document of each group of near copies stays, passages
that an earlier document holds go, credentials are masked, and what is left is
packed into token sequences. run(spark, folder) reads documents.parquet (and
labels.parquet, which teaches the toxicity model) from a folder. Each stage's
result is stored in the cluster's shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.bpe import read_tokenizer
from callscope.llm.compression import learn_toxicity, toxicity_score
from callscope.llm.corpus import read_table, tokenizer_path
from callscope.llm.near_copies import near_copy_groups
from callscope.llm.packing import pack_documents
from callscope.llm.secret_scan import remove_secrets
from callscope.llm.substrings import remove_repeated_passages
from callscope.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below one half for toxicity."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score("text", model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies (five-word shingles, similarity 0.8 or more)."""
    return docs.join(near_copy_groups(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 13 words and more that an earlier document holds; other texts stay as they are."""
    own = {"n_words": "_n_words", "n_removed": "_n_removed"}  # the documents may have columns of these names
    cleaned = remove_repeated_passages(docs.withColumn("_whole", F.col("text")).withColumnsRenamed(own))
    cleaned = cleaned.withColumn("text", F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("_whole")))
    cleaned = cleaned.drop(*own).withColumnsRenamed({kept: name for name, kept in own.items()}).select(*docs.columns)
    return cleaned.unionByName(docs.where("doc_id IS NULL"))  # these have no place in the order of documents


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mask."""
    return remove_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of at most 2,048."""
    return pack_documents(docs, read_tokenizer(tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
