"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the directory containing the auxiliary tables
`labels` and `benchmark`. Every stage except the last preserves the `documents` schema.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.chunked_encoding import ChunkedEncoder
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.quality import drop_low_quality, fit_quality_model
from starloom.llm.queries import BYTE_RANKS, read_corpus_table
from starloom.llm.repeated_lines import remove_repeated_lines
from starloom.llm.vocabulary_files import read_vocabulary
from starloom.session import build_session
from starloom.storage.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts, using documents labelled good as the classifier's positive examples."""
    positive_labels = read_corpus_table(spark, sf_dir, "labels").where("quality = 1")
    return drop_low_quality(docs, fit_quality_model(docs, positive_labels))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence, then drop empty documents and recompute `n_chars`."""
    return (
        remove_repeated_lines(docs)
        .where("text <> ''")
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or a passage from one, such as line deduplication can leave."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level token `ids`, token count, and digests of the ids and the decoded text."""
    return ChunkedEncoder(spark, read_vocabulary(BYTE_RANKS)).round_trip(
        docs, with_ids=True
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", delete_repeated_lines),
    ("minhash_near_dedup", keep_one_per_class),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "folder", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
