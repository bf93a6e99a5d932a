import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_df,
    read_parquet_rows,
)
from trialsync.llm.arrays import combine_hashes
from trialsync.llm.jobs import sampled_piece_ids
from trialsync.llm.merge_dropout import PieceCodec
from trialsync.llm.pieces import decode_pieces, encode_pieces
from trialsync.llm.tokenizer_files import PIECE_MODEL, tokenizer_path

MODEL_PATH = tokenizer_path(PIECE_MODEL)
SENTENCE = (
    "The international committee recommended substantially different approaches. "
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_PATH))


def encode_by_rescanning(processor, text, key, dropout):
    """Encode with reference BPE-dropout, applying the best non-dropped merge until none remain."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    dropped_merges = set()
    while True:
        pairs = enumerate(zip(symbols, symbols[1:]))
        pieces = [
            (i, offset, processor.piece_to_id(left + right))
            for i, ((offset, left), (_, right)) in pairs
        ]
        candidates = [
            (-processor.get_score(piece_id), offset, piece_id, i)
            for i, offset, piece_id in pieces
            if piece_id
        ]
        if not (
            candidates := [
                merge for merge in candidates if merge[1:3] not in dropped_merges
            ]
        ):
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, offset, piece_id, i = min(candidates)
        if (
            combine_hashes(np.uint64([key + offset]), np.uint64([piece_id]))[0]
            < dropout * 2**64
        ):
            dropped_merges.add((offset, piece_id))
        else:
            symbols[i : i + 2] = [(offset, processor.id_to_piece(piece_id))]


def test_bpe_dropout_matches_reference_on_short_and_long_runs(library):
    rng = random.Random(0)
    texts = [SENTENCE, "er" * 70, " " * 90, "".join(rng.choices("aeinrst", k=150))]
    keys = np.uint64([5, 1000, 2000, 3000])
    assert PieceCodec(MODEL_PATH).encode(pa.array(texts), keys, 0.3).to_pylist() == [
        encode_by_rescanning(library, text, int(key), 0.3)
        for text, key in zip(texts, keys)
    ]


def test_token_ids_match_sentencepiece_without_dropout(spark, corpus, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_parquet_rows(corpus, "documents")),
    ]
    rows = collect_sorted_by_id(
        encode_pieces(documents(spark, texts), MODEL_PATH, dropout=0)
    )
    assert [row["ids"] for row in rows] == library.encode(
        [text or "" for text in texts]
    )


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_encode_decode_round_trip_with_dropout(spark, library, dropout):
    texts = [*EDGE_CASE_TEXTS, "▁a ▁ mark▁", SENTENCE * 10_000]
    encoded_df = encode_pieces(documents(spark, texts), MODEL_PATH, dropout=dropout)
    rows = collect_sorted_by_id(decode_pieces(encoded_df, MODEL_PATH))
    assert all(row["lossless"] and row["n_tokens"] == len(row["ids"]) for row in rows)
    assert [row["text"] for row in rows] == [text or "" for text in texts]
    assert [library.decode(row["ids"]) for row in rows] == [
        text or "" for text in texts
    ]


def test_segmentations_vary_by_seed_and_id_but_not_by_partitioning(spark):
    def sample_token_ids(num_partitions, seed):
        rows = [(doc_id, SENTENCE * 5, "own") for doc_id in (1, 1, 2, None)]
        docs_df = create_df(
            spark, rows, "doc_id long, text string, ids string", num_partitions
        )
        return [
            tuple(row["ids"])
            for row in collect_sorted_by_id(
                encode_pieces(docs_df, MODEL_PATH, seed=seed)
            )
        ]

    baseline = sample_token_ids(1, seed=0)
    assert baseline == sample_token_ids(3, seed=0) and baseline[0] == baseline[1]
    assert len({*baseline, *sample_token_ids(1, seed=1)}) == 6


def test_decodes_null_special_and_invalid_token_ids(spark, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, lead_byte_id],
        [None, -1, 10**6],
    ]
    encoded_df = create_df(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    rows = collect_sorted_by_id(
        decode_pieces(encoded_df.withColumn("text", F.lit(7)), MODEL_PATH)
    )
    assert [row["text"] for row in rows] == [
        "",
        "",
        "word word",
        "word\ufffd",
        " ⁇ " * 3,
    ]


def test_empty_input_returns_no_rows(spark):
    assert not decode_pieces(
        encode_pieces(documents(spark, []), MODEL_PATH), MODEL_PATH
    ).collect()


def test_job_applies_dropout_and_is_lossless(spark, corpus, library):
    baseline_tokens = sum(
        len(library.encode(row["text"]))
        for row in read_parquet_rows(corpus, "documents")
    )
    totals_df = sampled_piece_ids(spark, str(corpus)).agg(
        F.sum("n_tokens"), F.every("lossless")
    )
    total_tokens, lossless = totals_df.first()
    assert lossless and 1.05 * baseline_tokens < total_tokens < 1.5 * baseline_tokens
