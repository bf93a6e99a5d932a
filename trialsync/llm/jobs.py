"""Corpus jobs, each of which applies one operator to a full table in a source folder.

Jobs that write files take an ``output`` folder and fail rather than overwrite an earlier run.
Tokenizers are specified by absolute path, or by name within ``TOKENIZER_DIR``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.llm.chat_format import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_conversations,
    loss_spans,
)
from trialsync.llm.collocations import mine_collocations
from trialsync.llm.decontamination import find_benchmark_passages
from trialsync.llm.language_id import fit_language_classifier, identify_languages
from trialsync.llm.language_model import score_documents
from trialsync.llm.near_duplicates import group_near_duplicates
from trialsync.llm.neighbours import find_nearest_neighbours
from trialsync.llm.pieces import encode_pieces
from trialsync.llm.spelling_variants import group_spelling_variants
from trialsync.llm.tables import read_corpus_table, ensure_min_partitions
from trialsync.llm.token_counts import count_tokens
from trialsync.llm.token_files import read_token_files, write_token_files
from trialsync.llm.tokenizer_files import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from trialsync.llm.url_filter import ALLOW, BLOCK, PUBLIC_SUFFIXES, Rule, classify_urls
from trialsync.llm.warc import read_warc, write_warc
from trialsync.operators.joins import join_lookup
from trialsync.storage.workspace import resolve_output_folder

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def benchmark_overlap(
    spark: SparkSession, source: str, *, window: int = 10
) -> DataFrame:
    """Report each document's word overlap with passages from benchmark items."""
    benchmark = read_corpus_table(spark, source, "benchmark")
    return find_benchmark_passages(
        _documents(spark, source), benchmark, window=window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(
    spark: SparkSession, source: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, source, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k=k
    )


def token_file_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = 1,
) -> DataFrame:
    """Write all documents' token ids to ``tokens``, and return checksums of the written data."""
    folder = f"{resolve_output_folder(spark, output)}/tokens"
    docs = read_corpus_table(spark, source, "documents")
    write_token_files(docs, folder, tokenizer_path(tokenizer), end_id=end_id)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the labelled documents."""
    held_out = _is_in_fold(2, of=4)
    train_docs = read_corpus_table(spark, source, "documents").filter(~held_out)
    predictions = identify_languages(
        _documents(spark, source), fit_language_classifier(train_docs)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(
    spark: SparkSession, source: str, *, order: int = 3
) -> DataFrame:
    """Score each document with an n-gram model trained on four fifths of the documents."""
    return score_documents(
        _documents(spark, source), ~_is_in_fold(1, of=5), order=order
    )


def document_token_counts(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str = WORD_TOKENIZER,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's tokens, and flag documents that exceed the context length ``limit``."""
    token_counts = count_tokens(_documents(spark, source), tokenizer_path(tokenizer))
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_groups(
    spark: SparkSession, source: str, *, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Group exact and near-duplicate documents, and choose one representative per group."""
    docs = _documents(spark, source)
    return group_near_duplicates(docs, shingle_words=shingle_words, threshold=threshold)


def sampled_piece_ids(
    spark: SparkSession,
    source: str,
    *,
    model: str = PIECE_MODEL,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout, and check the round trip."""
    docs = _documents(spark, source)
    encoded = encode_pieces(docs, tokenizer_path(model), dropout=dropout, seed=seed)
    return encoded.select("doc_id", "ids", "n_tokens", "lossless")


def url_verdicts(
    spark: SparkSession,
    source: str,
    *,
    max_bad_rate: float = 0.5,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation.

    A page at ``/<language>/<number>`` maps to the document with that id, and counts as bad if the
    document is labelled toxic or low quality. Other pages do not affect host reputation, but are
    still classified. ``suffixes`` lists the multi-label public suffixes, such as ``co.uk``.
    """
    pages = read_corpus_table(spark, source, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, source, "labels")
    is_bad = F.max(F.greatest(F.col("quality") == 0, F.col("toxic") == 1)).alias("bad")
    doc_id = F.regexp_extract("url", "://[^/?#]*/[^/?#]*/([0-9]+)", 1).try_cast("long")
    labelled_urls = join_lookup(
        pages.select("url", doc_id.alias("doc_id")),
        labels.groupBy("doc_id").agg(is_bad),
        ["doc_id"],
        "inner",
    )
    verdicts = classify_urls(
        pages,
        labelled_urls,
        rules=URL_RULES,
        max_bad_rate=max_bad_rate,
        suffixes=suffixes,
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def warc_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to ``warc``, with duplicates as revisit records, and read the records back."""
    pages = ensure_min_partitions(read_corpus_table(spark, source, "pages"))
    records = read_warc(
        write_warc(pages, f"{resolve_output_folder(spark, output)}/warc")
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def phrase_collocations(
    spark: SparkSession,
    source: str,
    *,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
) -> DataFrame:
    """Rank each language's collocations by association strength."""
    docs = read_corpus_table(spark, source, "documents").select(
        "doc_id", "lang", "text"
    )
    return mine_collocations(
        ensure_min_partitions(docs), min_count=min_count, max_words=max_words, top=top
    )


def spelling_variants(
    spark: SparkSession,
    source: str,
    *,
    min_length: int = 6,
    min_count: int = 5,
    ratio: int = 5,
) -> DataFrame:
    """Group the words in the corpus under much more frequent spellings at edit distance 1."""
    docs = _documents(spark, source)
    return group_spelling_variants(
        docs, min_length=min_length, min_count=min_count, ratio=ratio
    )


def formatted_chats(
    spark: SparkSession,
    source: str,
    *,
    template: Mapping[str, object] = MappingProxyType({}),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Validate each conversation's turn order, and format it as segments with loss flags.

    ``template`` overrides ``ChatTemplate`` fields of the default instruction format.
    ``loss_spans`` are the spans of the formatted text that contribute to the training loss.
    """
    turns = read_corpus_table(spark, source, "conversations")
    chat_template = ChatTemplate.declared({**asdict(INSTRUCTION_TEMPLATE), **template})
    parts = format_conversations(turns, chat_template, turns_per_part=turns_per_part)
    return parts.withColumn("loss_spans", loss_spans(F.col("segments")))


def _documents(spark: SparkSession, source: str) -> DataFrame:
    return ensure_min_partitions(
        read_corpus_table(spark, source, "documents").select("doc_id", "text")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


JOBS = {
    job.__name__: job
    for job in (
        benchmark_overlap,
        embedding_neighbours,
        token_file_export,
        document_languages,
        language_model_scores,
        document_token_counts,
        near_duplicate_groups,
        sampled_piece_ids,
        url_verdicts,
        warc_export,
        phrase_collocations,
        spelling_variants,
        formatted_chats,
    )
}
