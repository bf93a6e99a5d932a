"""From raw documents to token ids for training.

The pipeline filters out documents with no identifiable language, removes near-duplicates, drops
documents contaminated with benchmark text, and tokenizes the rest. Each stage is materialized as a
Parquet table before the next reads it, so losing an executor recomputes at most part of one stage.
Intermediate tables are cleaned up once no longer needed, leaving only the encoded documents.

The filters pass all input columns through unchanged, regardless of their names.
Every stage returns empty output for empty input. Usage: ``python corpus_pipeline.py SOURCE OUTPUT``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trialsync.llm.decontamination import drop_contaminated
from trialsync.llm.language_id import drop_unidentified, fit_language_classifier
from trialsync.llm.near_duplicates import drop_near_duplicates
from trialsync.llm.pieces import encode_pieces
from trialsync.llm.tables import read_corpus_table, ensure_min_partitions
from trialsync.llm.tokenizer_files import PIECE_MODEL, tokenizer_path
from trialsync.session import create_spark_session
from trialsync.storage.workspace import stage_steps


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below 0.5 for every language.

    The classifier is trained on rows with a ``lang`` label and also scores unlabelled rows. Texts
    are never truncated, and duplicate rows are either all kept or all dropped.
    """
    return drop_unidentified(
        ensure_min_partitions(docs), fit_language_classifier(docs), min_score=0.5
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id in each cluster.

    Texts without words match no other text and are kept. Long texts are not truncated, and
    duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=5, threshold=0.8
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts never match and are kept. Texts are never truncated, and duplicate rows
    are either all kept or all dropped.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(ensure_min_partitions(docs), benchmark_df, window=10)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with 10% BPE dropout. Null and empty texts produce no token ids.

    Long texts are not truncated, and duplicate rows each produce a row with the same token ids.
    """
    encoded_df = encode_pieces(
        ensure_min_partitions(docs), tokenizer_path(PIECE_MODEL), dropout=0.1
    )
    return encoded_df.select("doc_id", "ids", "n_tokens", "lossless")


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the directory ``sf_dir``."""
    steps = (partial(stage_fn, spark, sf_dir=sf_dir) for _, stage_fn in STAGES)
    return stage_steps(read_corpus_table(spark, sf_dir, "documents"), steps)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(create_spark_session("corpus pipeline"), arguments.source).write.parquet(
        arguments.output
    )
