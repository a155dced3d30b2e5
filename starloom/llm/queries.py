"""Queries that run the corpus operators on a directory of tables. Each takes (spark, data_dir).

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding, label). Queries that fit a model exclude one fold of the
documents from training and flag it as `held_out`, so accuracy can be evaluated from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.llm.chunked_encoding import ChunkedEncoder
from starloom.llm.decontamination import find_benchmark_matches
from starloom.llm.embedding_duplicates import find_embedding_components
from starloom.llm.language import fit_dictionaries, with_language
from starloom.llm.language_model import fit_language_model, score_texts
from starloom.llm.near_duplicates import find_near_duplicate_clusters
from starloom.llm.quality import THRESHOLD, fit_quality_model
from starloom.llm.repeated_lines import remove_repeated_lines
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.vocabulary_files import read_vocabulary
from starloom.sources.tables import read_parquet, resolve_table_path
from starloom.storage.workspace import new_workspace

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_TOKEN_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, resolve_table_path(spark, data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in `fold`. Uses the CRC-32 of its id so other tools can reproduce the split."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return find_near_duplicate_clusters(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using documents labelled good as positives. Those labelled bad count as unlabelled."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    trusted = (
        read_corpus_table(spark, data_dir, "labels")
        .where("quality = 1")
        .where(~held_out)
    )
    model = fit_quality_model(docs.where(~held_out), trusted)
    scored = docs.select(
        "doc_id", *alias_columns(held_out=held_out, score=model.score())
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains the item or a passage from it."""
    return find_benchmark_matches(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging low-margin predictions as `rejected`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    classified = with_language(docs, fit_dictionaries(docs.where(~held_out)), "verdict")
    prediction_cols = alias_columns(
        lang_pred="verdict.closest", score="verdict.confidence", margin="verdict.margin"
    )
    return classified.select(
        "doc_id",
        *alias_columns(held_out=held_out),
        *prediction_cols,
        *alias_columns(rejected="verdict.language = 'und'"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, and the number of deleted lines."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, count_column="deleted_lines")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its connected component."""
    return find_embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def token_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token files, then read back each document's location and checksum."""
    path = new_workspace(spark, "token_files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        read_vocabulary(WORD_TOKENIZER),
        END_TOKEN_ID,
    )
    return read_token_files(spark, path, with_ids=False)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded text."""
    return ChunkedEncoder(spark, read_vocabulary(BYTE_RANKS)).round_trip(
        read_corpus_table(spark, data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model of the corpus and a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = fit_language_model(docs.where(~held_out))
    scored = score_texts(docs, model).withColumns(
        {
            "held_out": held_out,
            "train_tokens": F.lit(model.scorer.train_tokens).cast("bigint"),
        }
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
