"""Plans that apply each corpus operator to the full tables in a dataset folder.

The folder contains `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding), each stored as `<table>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from cartilha.llm.decontamination import find_contamination
from cartilha.llm.jaccard import jaccard_groups
from cartilha.llm.language import identify_language, train_language_model
from cartilha.llm.likelihood import score_likelihood, train_masked_model
from cartilha.llm.lines import remove_repeated_lines
from cartilha.llm.pieces import PieceModel, encode_pieces
from cartilha.llm.quality import score_quality, train_quality_model
from cartilha.llm.repeats import remove_repeated_spans
from cartilha.llm.search import top_k_neighbours
from cartilha.llm.sharding import assign_shards, rendezvous_shard
from cartilha.sources.parquet import repartition_if_small

N_SHARDS = 24
RECORD_HEADER_BYTES = 8
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from a dataset folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def load_piece_model(folder: str | None = None) -> PieceModel:
    """Load the 32,000-piece vocabulary from `folder`, which defaults to $TOKENIZER_DIR."""
    return PieceModel.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding 25% out of training to measure accuracy."""
    held_out = _assign_fold(4) == 2
    model = train_language_model(
        read_table(spark, folder, "documents").filter(~held_out)
    )
    predictions = identify_language(_read_documents(spark, folder), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated spans of 100+ bytes; return per-document counts and a hash of the rest."""
    deduplicated = remove_repeated_spans(_read_documents(spark, folder))
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains at least half of a benchmark item."""
    return find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a masked language model trained on the corpus."""
    documents = _read_documents(spark, folder)
    return score_likelihood(documents, train_masked_model(documents)).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding 20% out of training to measure accuracy."""
    held_out = _assign_fold(5) == 0
    documents = _read_documents(spark, folder)
    model = train_quality_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(_read_documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as piece ids and report whether they decode to the original text."""
    return encode_pieces(
        _read_documents(spark, folder), load_piece_model(), verify=True
    ).drop("text")


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard if one is added."""
    content = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    weights = [1.0] * N_SHARDS
    assigned = assign_shards(
        records, "doc_id", weights, tie_breakers=["text_crc32", "size"]
    )
    return assigned.withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), [*weights, 1.0])
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_groups(_read_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the top 10 neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ids and texts, repartitioning across cores if the input is only a few small files."""
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    return repartition_if_small(texts, f"{folder}/documents.parquet", "doc_id")


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing `doc_id`. Null ids get -1 and belong to no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(-1))
