"""SentencePiece encoding and decoding, with BPE-dropout for subword regularisation."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsync.llm.arrays import cuts
from trialsync.llm.merge_dropout import PieceCodec
from trialsync.llm.sharing import share
from trialsync.llm.texts import apply_to_text

_SLICE_BYTES = 1 << 19
_IDS_PER_SLICE = 1 << 20


def encode_pieces(
    docs: DataFrame, model_path: str | Path, *, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode each ``text`` in full, skipping each candidate merge with probability ``dropout``.

    The segmentation depends only on ``seed``, ``doc_id`` and the text, so task retries and
    duplicate rows produce the same ids. Change the seed, for example per epoch, to resample.
    Without dropout the ids match SentencePiece's, except that a literal U+2581 is encoded as bytes
    instead of being treated as a space.

    Adds or replaces ``ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the
    text). Null and empty texts have no ids, a null ``doc_id`` is a valid key, and empty input gives
    empty output. ``model_path`` must point to a BPE model with byte fallback and no normalisation.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a share from 0 to 1")
    codec = share(docs.sparkSession, PieceCodec(model_path))
    row_seed = F.xxhash64(
        F.lit(seed).cast("long"), F.col("doc_id").cast("string"), "text"
    )
    encoded = apply_to_text(
        partial(_encode, codec, dropout),
        "ids:array<int>, n_tokens:long, lossless:boolean",
        row_seed,
        slice_bytes=_SLICE_BYTES,
    )
    return docs.withColumns(
        {name: encoded[name] for name in ("ids", "n_tokens", "lossless")}
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, replacing any existing column of that name.

    Null or empty arrays decode to an empty string. Control ids produce no text, null and invalid
    ids decode to the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    codec = share(encoded_df.sparkSession, PieceCodec(model_path))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        sizes = np.asarray(pc.list_value_length(ids).fill_null(0))
        chunks = [codec.value.decode(ids[rows]) for rows in cuts(sizes, _IDS_PER_SLICE)]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    return encoded_df.withColumn(
        "text", F.make_valid_utf8(decode("ids").cast("string"))
    )


def _encode(codec: Broadcast, dropout: float, texts: pa.Array, keys: pa.Array) -> dict:
    ids = codec.value.encode(texts, np.asarray(keys).view(np.uint64), dropout)
    return {
        "ids": ids,
        "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
        "lossless": pc.equal(
            codec.value.decode(ids), texts.fill_null("").cast(pa.binary())
        ),
    }
