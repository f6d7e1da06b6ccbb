"""From a raw corpus to token ids: filter by quality, deduplicate, decontaminate and encode.

    python corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER

Each stage takes the previous stage's output and the dataset directory, which holds the labels and
benchmark. All stages but the last preserve their input columns. Handling of nulls, empty texts and
duplicate rows follows each stage's underlying operator; empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from cartilha.functions.columns import quoted
from cartilha.llm.decontamination import drop_contaminated
from cartilha.llm.jaccard import drop_near_duplicates
from cartilha.llm.lines import remove_repeated_lines
from cartilha.llm.pieces import encode_pieces
from cartilha.llm.plans import load_piece_model, read_table
from cartilha.llm.quality import score_quality, train_quality_model
from cartilha.scratch import new_scratch_path
from cartilha.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents, and drop documents scoring below 0.3."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_passthrough_columns(
        score_quality(_pack_passthrough_columns(docs), model).filter(
            col("predicted") == 1
        ),
        docs,
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute `n_chars`, and drop documents that lose all their lines."""
    deduped = remove_repeated_lines(_pack_passthrough_columns(docs))
    filtered = _unpack_passthrough_columns(
        deduped.filter((col("n_removed") == 0) | col("text").rlike(r"\S")), docs
    )
    if "n_chars" not in docs.columns:
        return filtered
    return filtered.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, similarity 0.75)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and flag whether they decode back to the original."""
    return encode_pieces(docs, load_piece_model(), verify=True).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_path = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.parquet(f"{scratch_path}/{name}")
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, and pack non-text columns into `rest` so no operator overwrites them."""
    passthrough = struct(*map(quoted, docs.drop("text").columns))
    return docs.select("doc_id", "text", passthrough.alias("rest"))


def _unpack_passthrough_columns(
    packed_df: DataFrame, original_df: DataFrame
) -> DataFrame:
    return packed_df.select("text", "rest.*").select(*map(quoted, original_df.columns))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
