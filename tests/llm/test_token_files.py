import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_df,
    generate_words,
    read_parquet_rows,
)
from tests.support import collect_sorted_tuples
from trialsync.llm import tokenizer_files
from trialsync.llm.addressable_codes import CodedSequence, encode_sequence
from trialsync.llm.jobs import token_file_export
from trialsync.llm.token_files import read_token_files, lookup_tokens, write_token_files
from trialsync.llm.tokenizer_files import WORD_TOKENIZER, TextEncoder, tokenizer_path


def encode_reference(texts, name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("size", [0, 1, 63, 64, 513, 5000])
@pytest.mark.parametrize("bits", [0, 7, 16, 32])
def test_coded_sequence_round_trips_with_bounded_reads_per_lookup(size, bits):
    rng = np.random.default_rng(size)
    values = (rng.integers(0, 1 << bits, size) >> rng.integers(0, 12, size)).astype(
        np.uint32
    )
    words, read_sizes = encode_sequence(values), []

    def read_words(offset, count):
        read_sizes.append(count)
        return words[offset : offset + count]

    sequence = CodedSequence(read_words)
    assert sequence.values().tolist() == values.tolist()
    for index, value in enumerate(values):
        read_sizes.clear()
        assert sequence[index] == value and sum(read_sizes) <= 11 * words[0]


def test_skewed_values_encode_smaller_than_fixed_width():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 65_535).astype(
        np.uint32
    )
    assert 64 * len(encode_sequence(values)) < 9 * len(values)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(tokenizer_files, "_REMEMBERED_BYTES", 2000)
    encoder = TextEncoder(tokenizer_path(name))
    rng = np.random.default_rng(0)
    fragments = [*"aAbstrel' .,!<=|01é\u0301\u0338\n", "<|endoftext|>"]
    random_texts = ["".join(rng.choice(fragments, 60)) for _ in range(300)]
    for texts in (
        EDGE_CASE_TEXTS[:6],
        EDGE_CASE_TEXTS,
        [],
        random_texts,
        EDGE_CASE_TEXTS[::-1],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, offsets)[1:-1]
        ] == encode_reference(texts, name)


def test_token_files_store_all_rows_in_order_and_support_random_access(spark, tmp_path):
    output_dir = str(tmp_path / "a folder")
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 20_000)),
        *(" ".join(generate_words(n, 50)) for n in range(80)),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    docs_df = create_df(spark, rows[::-1], "doc_id long, text string").withColumn(
        "start", F.lit("own")
    )
    write_token_files(
        docs_df,
        output_dir,
        tokenizer_path(WORD_TOKENIZER),
        end_id=1,
        segment_bytes=2000,
    )
    # Simulate a truncated file left by a failed task attempt.
    (tmp_path / "a folder" / "part-0000000-0.dac").write_bytes(b"DACTOK01 cut off")

    expected = [[*ids, 1] for ids in encode_reference(text for _, text in rows)]
    stored_rows = collect_sorted_by_id(read_token_files(spark, output_dir), "start")
    assert [row["doc_id"] for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(row["ids"], "<u4").tolist() for row in stored_rows
    ] == expected
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(map(len, expected[:-1])),
    ]

    token_stream = [token for ids in expected for token in ids]
    valid_positions = [*range(0, len(token_stream), 97), len(token_stream) - 1]
    positions_df = create_df(
        spark, zip([*valid_positions, 0, -1, None, len(token_stream)]), "position long"
    )
    assert sorted(collect_sorted_tuples(lookup_tokens(positions_df, output_dir))) == [
        (i, token_stream[i]) for i in valid_positions
    ]


def test_duplicate_id_ordering_is_independent_of_input_order(spark, tmp_path):
    texts = ["one", "two words", "and three more", None]
    output_orders = []
    for name, input_texts in (("as_listed", texts), ("reversed", texts[::-1])):
        docs_df = create_df(
            spark, [(7, text) for text in input_texts], "doc_id long, text string"
        )
        write_token_files(
            docs_df, f"{tmp_path}/{name}", tokenizer_path(WORD_TOKENIZER), end_id=1
        )
        rows = collect_sorted_by_id(
            read_token_files(spark, f"{tmp_path}/{name}"), "start"
        )
        output_orders.append(
            [np.frombuffer(row["ids"], "<u4").tolist() for row in rows]
        )
    assert output_orders[0] == output_orders[1]
    assert sorted(output_orders[0]) == sorted(
        [*ids, 1] for ids in encode_reference(texts)
    )


def test_write_accepts_empty_input_and_rejects_existing_output(spark, output):
    args = (documents(spark, []), output, tokenizer_path(WORD_TOKENIZER))
    write_token_files(*args, end_id=1)
    assert not read_token_files(spark, output).collect()
    with pytest.raises(FileExistsError):
        write_token_files(*args, end_id=1)


def test_job_checksums_match_reference_token_ids(spark, corpus, output):
    docs = sorted(read_parquet_rows(corpus, "documents"), key=lambda row: row["doc_id"])
    expected_ids = [
        np.array([*ids, 1], "<u4")
        for ids in encode_reference(row["text"] for row in docs)
    ]
    assert collect_sorted_by_id(token_file_export(spark, str(corpus), output)) == [
        {
            "doc_id": row["doc_id"],
            "start": offset,
            "n_tokens": len(token_ids),
            "ids_crc32": zlib.crc32(token_ids),
        }
        for row, token_ids, offset in zip(
            docs, expected_ids, accumulate(map(len, expected_ids), initial=0)
        )
    ]
