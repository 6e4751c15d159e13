"""Byte-level BPE encoding and decoding, using a SentencePiece model serialised directly from a rank file."""

import base64
import struct
from array import array
from collections.abc import Iterator, Mapping
from itertools import batched, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, normalizers

from tableaudit.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    in_slices,
    list_array,
    lengths_to_offsets,
    text_bytes,
)
from tableaudit.llm.rows import with_arrow_column

# Pre-tokenization pattern used by the published byte-level vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SentencePiece merges characters, so map byte b to the letter U+0100 + b. It treats none of these as special.
_BYTE_LETTERS = {byte: 0x100 + byte for byte in range(256)}
# Approximate limit on the number of pre-tokens whose IDs are cached per task.
_MAX_CACHE_SIZE = 400_000
_PRE_TOKENS_PER_BATCH = 2**17
# No version of Unicode will ever assign this code point.
_NONCHARACTER = 0xFFFF


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary from a local file with a base64-encoded token and its rank on each line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece `ModelProto` with the unknown piece, then one piece per token of `ranks`, in order.

    SentencePiece merges the pair whose concatenation scores highest, choosing the leftmost on ties. Using the negative
    rank as the score makes this equivalent to rank-based byte-pair encoding.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"The vocabulary lacks {len(missing)} single bytes, so it can't encode every text."
        )
    if b"" in ranks or not all(0 <= rank <= 2**24 for rank in ranks.values()):
        raise ValueError(
            "Tokens must not be empty, and ranks must be from 0 to 2 ** 24 to be exact as scores."
        )
    unknown_type, bpe_type = 2, 2
    pieces = [_message({1: b"<unk>", 2: 0.0, 3: unknown_type})]
    pieces += [
        _message({1: _bytes_to_unicode(token).encode(), 2: -float(rank)})
        for token, rank in ranks.items()
    ]
    trainer_spec = _message({3: bpe_type, 4: len(pieces)})
    # Disable the dummy prefix, whitespace trimming and whitespace escaping.
    normalizer_spec = _message({1: b"identity", 3: False, 4: False, 5: False})
    return b"".join(_message({1: piece}) for piece in pieces) + _message(
        {2: trainer_spec, 3: normalizer_spec}
    )


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Replace the `text` column of `docs` with `token_ids`, overwriting any existing column of that name.

    Each row, including duplicates, is encoded independently with no truncation or shuffle. Null and empty texts
    produce no tokens, and special tokens are treated as ordinary text. Characters too new for the published tokenizers
    are split like punctuation, as those tokenizers do. Only the vocabulary is sent to the tasks. Empty input returns
    no rows.
    """
    model = serialise_model(ranks)
    piece_ranks = np.array([-1, *ranks.values()], np.int32)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = _Encoder(model, pattern)
        for batch in batches:
            for rows in in_slices(batch):
                piece_ids, offsets = encoder.pieces(
                    rows["text"].fill_null("").to_pylist()
                )
                yield rows, list_array(piece_ranks[piece_ids], offsets)

    output_field = StructField("token_ids", ArrayType(IntegerType()))
    return with_arrow_column(
        docs, "text", output_field, encode_batches, keep_source=False
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace the `token_ids` column with a binary `decoded` column, overwriting any existing column of that name.

    Null arrays decode to empty bytes. Out-of-vocabulary IDs raise an error. Empty input returns no rows.
    """
    ids = pa.array(ranks.values(), pa.int64())
    tokens = pa.array(ranks.keys(), pa.binary())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            indices = pc.index_in(batch["token_ids"].flatten().cast(pa.int64()), ids)
            if indices.null_count:
                raise ValueError("A token id is not in the vocabulary.")
            data, token_offsets = text_bytes(tokens.take(indices))
            offsets = lengths_to_offsets(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            )
            yield batch, binary_array(data, token_offsets[offsets])

    output_field = StructField("decoded", BinaryType())
    return with_arrow_column(
        encoded_df, "token_ids", output_field, decode_batches, keep_source=False
    )


class _Encoder:
    """Pre-tokenizes texts and encodes them with SentencePiece, caching the result for each pre-token."""

    def __init__(self, model: bytes, pattern: str) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(pattern)
        self._unassigned = normalizers.Replace(Regex(r"\P{Cn}+"), "").normalize_str
        self._known: dict[str, bytes] = {}

    def pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece IDs of all texts and the per-text offsets."""
        short_results = iter(
            self._joined(
                *self._split([text for text in texts if len(text) <= SLICE_BYTES])
            )
        )
        encoded = [
            (
                next(short_results)
                if len(text) <= SLICE_BYTES
                else b"".join(self._in_parts(text))
            )
            for text in texts
        ]
        lengths = np.array(list(map(len, encoded))) // np.dtype(np.intc).itemsize
        return np.frombuffer(b"".join(encoded), np.intc), lengths_to_offsets(lengths)

    def _joined(
        self, pre_tokenized: list[list[str]], unique_pre_tokens: set[str]
    ) -> list[bytes]:
        if len(self._known) > _MAX_CACHE_SIZE:
            self._known.clear()
        self._learn(list(unique_pre_tokens.difference(self._known)))
        return [
            b"".join(map(self._known.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]

    def _in_parts(self, text: str) -> Iterator[bytes]:
        """Encode a long text in batches to avoid holding all of its pre-tokens in memory."""
        for batch in batched(
            self._pre_tokens(text, self._too_new(text)), _PRE_TOKENS_PER_BATCH
        ):
            yield from self._joined([batch], set(batch))

    def _split(self, texts: list[str]) -> tuple[list[list[str]], set[str]]:
        """Return the pre-tokens of each text and the set of distinct pre-tokens."""
        pre_tokenized = list(map(self._pattern.findall, texts))
        unique_pre_tokens = set().union(*pre_tokenized)
        if unassigned_chars := self._too_new(
            "".join(filterfalse(str.isascii, unique_pre_tokens))
        ):
            for index, text in enumerate(texts):
                if not unassigned_chars.isdisjoint(text):
                    pre_tokenized[index] = list(
                        self._pre_tokens(text, unassigned_chars)
                    )
                    unique_pre_tokens.update(pre_tokenized[index])
        return pre_tokenized, unique_pre_tokens

    def _too_new(self, text: str) -> set[str]:
        """Return the characters unassigned in `tokenizers`, which uses an older Unicode version than `regex`."""
        return set(self._unassigned("".join(set(text))))

    def _pre_tokens(self, text: str, masked_chars: set[str]) -> Iterator[str]:
        masked_text = (
            text.translate(dict.fromkeys(map(ord, masked_chars), _NONCHARACTER))
            if masked_chars
            else text
        )
        return (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        )

    def _learn(self, pre_tokens: list[str]) -> None:
        """Encode and cache pre-tokens. A vocabulary entry becomes one token, even if no merge sequence produces it."""
        unicode_tokens = [
            _bytes_to_unicode(pre_token.encode()) for pre_token in pre_tokens
        ]
        encoded = self._processor.encode(unicode_tokens, num_threads=1)
        for pre_token, vocab_id, piece_ids in zip(
            pre_tokens, map(self._processor.piece_to_id, unicode_tokens), encoded
        ):
            self._known[pre_token] = array(
                "i", [vocab_id] if vocab_id else piece_ids
            ).tobytes()


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_LETTERS)


def _message(fields: Mapping[int, bytes | float | int]) -> bytes:
    """Encode numbered fields in the Protocol Buffers wire format."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += _varint(field_number << 3 | 2) + _varint(len(value)) + value
        elif isinstance(value, float):
            encoded += _varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _varint(field_number << 3) + _varint(value)
    return encoded


def _varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _varint(value >> 7)
    )
