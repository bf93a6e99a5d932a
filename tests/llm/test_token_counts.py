import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_df,
    read_parquet_rows,
)
from trialsync.llm import token_counts
from trialsync.llm.bpe_transducer import CountingTransducer
from trialsync.llm.jobs import document_token_counts
from trialsync.llm.token_counts import count_tokens
from trialsync.llm.tokenizer_files import WORD_TOKENIZER, tokenizer_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path(WORD_TOKENIZER)))


def count_tokens_reference(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("chunk_size", [3, 128])
def test_counts_match_reference_across_chunk_boundaries(spark, library, chunk_size):
    rng = random.Random(chunk_size)
    subwords = sorted(token.replace("</w>", " ") for token in library.get_vocab())
    characters = [chr(code) for code in (*range(0x3000), *range(0x10000, 0x1FB00, 37))]
    texts = [*EDGE_CASE_TEXTS, "long text, " * 30_000]
    for alphabet in (subwords, characters, "aelrstvd' .1\n"):
        texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(60)]
    docs_df = documents(spark, texts, partitions=1)
    rows = collect_sorted_by_id(
        count_tokens(docs_df, tokenizer_path(WORD_TOKENIZER), chunk_size=chunk_size)
    )
    assert [row["n_tokens"] for row in rows] == count_tokens_reference(library, texts)
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_long_single_character_run_avoids_sequential_chunk_scan(library, monkeypatch):
    transducer = CountingTransducer(tokenizer_path(WORD_TOKENIZER))
    step_calls = []
    original_step = transducer.step
    texts = ["a" * 300_000, "=" * 50_001]
    monkeypatch.setattr(
        transducer, "step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    counts = token_counts._count(
        SimpleNamespace(value=transducer), 128, pa.array(texts)
    )
    assert (
        counts["n_tokens"].tolist() == count_tokens_reference(library, texts)
        and len(step_calls) < 2000
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    path = tokenizer_path(WORD_TOKENIZER)
    docs_df = create_df(
        spark, [(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string"
    )
    rows = collect_sorted_by_id(
        count_tokens(docs_df.withColumn("n_tokens", F.lit("own")), path)
    )
    assert [row["n_tokens"] for row in rows] == [2, 2, 1]
    assert not count_tokens(documents(spark, []), path).collect()


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(documents(spark, []), tokenizer_path("byte_bpe_50k.json"))


def test_job_counts_tokens_for_all_documents(spark, corpus, library):
    docs = sorted(read_parquet_rows(corpus, "documents"), key=lambda row: row["doc_id"])
    expected = count_tokens_reference(library, (row["text"] for row in docs))
    rows = collect_sorted_by_id(document_token_counts(spark, str(corpus)))
    assert [(row["n_tokens"], row["over_limit"]) for row in rows] == [
        (count, count > 2048) for count in expected
    ]
