"""The corpus operators with production parameters, each over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import bpe, compression, packing, pieces, substrings, suffixes
from callscope.llm.collocations import phrase_collocations
from callscope.llm.corpus import read_table, tokenizer_path
from callscope.llm.near_copies import near_copy_groups
from callscope.llm.secret_scan import scan_secrets
from callscope.llm.vectors import link_close_vectors, top_inner_products


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    digests = docs.withColumn("d", bpe.token_digests("text", bpe.read_tokenizer(tokenizer_path())))
    return digests.select("doc_id", "d.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), bpe.read_tokenizer(tokenizer_path()))


def passages_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages that an earlier document holds too; return counts and a digest of what is kept."""
    kept = substrings.remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def strings_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte strings that an earlier document holds too; return counts and a digest of what is kept."""
    kept = suffixes.remove_repeated_strings(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles have a similarity of 0.85 or more."""
    return near_copy_groups(read_table(spark, folder, "documents"), shingle=3, percent=85)


def _fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; the labels of fold 0 of 5 are held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = compression.learn_toxicity(docs, read_table(spark, folder, "labels").where(_fold(5) != 0))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), compression.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; the lang of fold 2 of 4 is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    dictionaries = compression.learn_languages(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), compression.detect_language("text", dictionaries).alias("d"))
    return found.select("doc_id", "held_out", F.col("d.language").alias("lang_pred"), "d.score")


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products with all embeddings for each whose vec_id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))


def close_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of one label whose cosine is 0.93 or more."""
    return link_close_vectors(read_table(spark, folder, "embeddings"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential found in the documents, with its place and the forest's score."""
    return scan_secrets(read_table(spark, folder, "documents"))


def phrase_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that stand out most from chance, of those found 100 times or more."""
    return phrase_collocations(read_table(spark, folder, "documents"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with a SentencePiece model; return token counts and digests."""
    model = pieces.read_pieces(tokenizer_path("piece_bpe_32k.model"))
    digests = read_table(spark, folder, "documents").select("doc_id", pieces.piece_digests("text", model).alias("d"))
    return digests.select("doc_id", "d.*")
