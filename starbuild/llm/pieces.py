"""Encode texts as SentencePiece ids with seeded BPE dropout, and decode ids back to text."""

from __future__ import annotations

import os
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, struct, xxhash64
from sentencepiece import SentencePieceProcessor

from starbuild.llm import corpus
from starbuild.llm.arrays import (
    to_list_array,
    to_struct_array,
    mix64,
    lengths_to_offsets,
    sum_segments,
    places,
)
from starbuild.llm.merging import ABSORBED, NO_PIECE, MergeTable, merge
from starbuild.llm.texts import TextChunk, map_chars, apply_text_udf, iter_text_segments

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1

# The character SentencePiece uses to represent a space within a piece.
_SPACE_MARKER = "▁"
# Text that changes under any width, accent, case or whitespace normalisation.
_NORMALISATION_TEST_TEXT = "Ａé  B\t "


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Vocabulary:
    """The vocabulary of a SentencePiece model. The model file is read once, on the driver.

    Lossless encoding requires a BPE model with byte fallback and no text normalisation. Raises
    ValueError if the model normalises text or lacks byte fallback.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.unknown = model.unk_id()
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if (
            self.unknown in self.byte_ids
            or model.decode(model.encode(_NORMALISATION_TEST_TEXT))
            != _NORMALISATION_TEST_TEXT
        ):
            raise ValueError(
                f"{model_file} loses text: it normalises, or has no byte fallback"
            )
        self.prefix = (
            b" " if model.encode("a", out_type=str)[0][0] == _SPACE_MARKER else b""
        )
        ids, surfaces = {}, []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece] = piece_id
        self.surfaces = pa.array(surfaces, pa.binary())
        self.char_ids = {
            piece: piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self.joins_words = any(re.search("[^ \n][ \n]", piece) for piece in ids)
        self.merges = MergeTable(
            ids, {piece: model.get_score(ids[piece]) for piece in ids}
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = DROPOUT,
    seed: int = 0,
    keys: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's full `text`, returning its `keys`, `n_tokens`, `ids` and `lossless`.

    Each candidate merge is skipped with probability `dropout`, based on a hash of the seed, the
    row's keys and the candidate's position in the text. Reruns and task retries therefore produce
    the same ids, while a different seed or key, such as an epoch, produces different ones. Without
    dropout the ids match the SentencePiece library, except that a literal U+2581 is encoded as
    bytes so that it round-trips. `lossless` indicates whether the ids decode to the original text,
    which holds for any valid UTF-8.

    A null text yields null ids and 0 tokens, and an empty text yields an empty array. Null keys are
    hashed like any other value, duplicate rows get identical ids, empty input returns no rows, and
    other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    encode_chunk = partial(_encode_and_check, vocabulary, dropout)
    row_hash = xxhash64(lit(seed), *keys)
    result = apply_text_udf(
        encode_chunk,
        "n_tokens long, ids array<int>, lossless boolean",
        col("text"),
        row_hash,
    )
    return docs.select(struct(*keys).alias("row"), result.alias("it")).select(
        "row.*", "it.*"
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to text. Null input returns null.

    Control ids decode to an empty string, null or out-of-range ids decode as the unknown piece, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode_udf = arrow_udf(lambda id_lists: _decode_ids(vocabulary, id_lists), "binary")
    return make_valid_utf8(decode_udf(ids).cast("string"))


def encoded_documents(
    spark: SparkSession, data_dir: str, model_file: str | None = None, seed: int = 0
) -> DataFrame:
    """Encode every document with 10% merge dropout and check that it round-trips."""
    vocabulary = Vocabulary(model_file or default_model_file())
    return encode(corpus.documents(spark, data_dir), vocabulary, seed=seed)


def _encode_and_check(
    vocabulary: Vocabulary, dropout: float, texts: pa.Array, keys: pa.Array
) -> pa.StructArray:
    texts = texts.cast(pa.binary())
    ids, n_tokens = _encode_texts(vocabulary, dropout, texts, keys.to_numpy())
    id_lists = to_list_array(ids, n_tokens)
    is_lossless = pc.equal(_decode_ids(vocabulary, id_lists), texts.fill_null(b""))
    id_lists = pa.ListArray.from_arrays(
        id_lists.offsets, id_lists.values, mask=texts.is_null()
    )
    return to_struct_array(n_tokens=n_tokens, ids=id_lists, lossless=is_lossless)


def _encode_texts(
    vocabulary: Vocabulary, dropout: float, texts: pa.Array, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ids of all texts and the token count of each text."""
    prefixed = pc.binary_join_element_wise(vocabulary.prefix, texts, b"")
    texts = pc.if_else(pc.equal(texts, b""), texts, prefixed)
    encoded = []
    for segment in [texts] if vocabulary.joins_words else iter_text_segments(texts):
        code_points, lengths = TextChunk(segment).code_points()
        encoded.append(
            _encode_code_points(vocabulary, dropout, code_points, lengths, keys)
        )
        keys = keys + lengths - 1
    ids, n_ids = zip(*encoded)
    return np.concatenate(ids), sum(n_ids)


def _encode_code_points(
    vocabulary: Vocabulary,
    dropout: float,
    code_points: np.ndarray,
    lengths: np.ndarray,
    keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    symbols = map_chars(
        code_points, lambda char: vocabulary.char_ids.get(char, NO_PIECE), np.int64
    )
    separator_idx = lengths_to_offsets(lengths)[1:] - 1
    symbols[separator_idx] = NO_PIECE
    char_keys = mix64((np.repeat(keys, lengths) + places(lengths)).view(np.uint64))
    symbols = merge(vocabulary.merges, symbols, char_keys, dropout)
    symbols[separator_idx] = ABSORBED

    n_ids = (symbols != ABSORBED).astype(np.int64)
    fallback_idx = np.flatnonzero(symbols == NO_PIECE)
    n_ids[fallback_idx] += np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[fallback_idx], side="right"
    )
    fallback_bytes = (
        code_points[fallback_idx].astype("<u4").tobytes().decode("utf-32-le").encode()
    )
    ids = np.repeat(symbols.astype(np.int32), n_ids)
    ids[ids == NO_PIECE] = vocabulary.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
    return ids, sum_segments(n_ids, lengths)


def _decode_ids(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown
    )
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = pc.binary_join(to_list_array(vocabulary.surfaces.take(ids), lengths), b"")
    unprefixed = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), b"")
    texts = pc.if_else(pc.starts_with(texts, vocabulary.prefix), unprefixed, texts)
    return pc.if_else(id_lists.is_null(), None, texts)
