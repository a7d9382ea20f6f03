"""Load and parse SentencePiece ``.model`` files, each of which is a single protobuf message."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Limit the model size because it is sent to every task.
MAX_MODEL_BYTES = 64 << 20


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by token id, and its normalizer settings."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    merges_pairs: bool
    rewrite_rules: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool
    unknown_surface: str

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a mapping from piece to token id for all pieces of the given type."""
        return {
            piece: token_id
            for token_id, piece in enumerate(self.pieces)
            if self.kinds[token_id] == piece_type
        }


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a model from any file system accessible to Spark."""
    files_df = spark.read.format("binaryFile").load(path)
    [[file_size]] = files_df.select("length").take(2)
    if file_size > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} has {file_size} bytes; a model may have {MAX_MODEL_BYTES}"
        )
    return parse_piece_model(bytes(files_df.first().content))


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raise ``ValueError`` on unsupported features to avoid incorrect encoding."""
    fields = list(_iter_fields(content))
    entries = [
        dict(_iter_fields(value)) for field_number, value in fields if field_number == 1
    ]
    trainer_spec = dict(
        _iter_fields(
            b"".join(value for field_number, value in fields if field_number == 2)
        )
    )
    normalizer_spec = dict(
        _iter_fields(
            b"".join(value for field_number, value in fields if field_number == 3)
        )
    )
    piece_types = tuple(entry.get(3, NORMAL) for entry in entries)
    user_symbols = [
        entry
        for entry, piece_type in zip(entries, piece_types)
        if piece_type == USER_DEFINED
    ]
    model_type = trainer_spec.get(3, UNIGRAM)
    whitespace_as_suffix = trainer_spec.get(24, 0)
    escape_whitespace = normalizer_spec.get(5, 1)
    if model_type not in (UNIGRAM, BPE) or UNKNOWN not in piece_types:
        raise ValueError("not a unigram or BPE SentencePiece model")
    if (
        whitespace_as_suffix
        or not escape_whitespace
        or UNUSED in piece_types
        or any(b" " in entry[1] for entry in user_symbols)
    ):
        raise ValueError(
            "unused pieces, and unmarked or trailing blanks, are not supported"
        )
    return PieceModel(
        pieces=tuple(entry[1].decode() for entry in entries),
        scores=tuple(
            struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
        ),
        kinds=piece_types,
        merges_pairs=model_type == BPE,
        rewrite_rules=normalizer_spec.get(2, b""),
        add_dummy_prefix=bool(normalizer_spec.get(3, 1)),
        remove_extra_whitespace=bool(normalizer_spec.get(4, 1)),
        unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
    )


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type in (1, 2, 5):
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        else:
            raise ValueError("not a protocol-buffer message")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for byte_index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * byte_index
        if byte < 0x80:
            return value, offset + byte_index + 1
    raise ValueError("not a protocol-buffer message")
