"""SentencePiece encoding and decoding of whole documents, using the transducer in :mod:`wearline.llm.transducer`.

Rows are processed independently, without a shuffle. Duplicate rows are preserved, other columns do not affect the
result, and empty input produces empty output. Output columns overwrite input columns with the same names.
"""

import re
from array import array
from collections import defaultdict
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wearline.llm.batches import (
    iter_chunks,
    concatenated_ranges,
    make_list_array,
    iter_weighted_slices,
    sanitize_utf8,
    with_computed_columns,
)
from wearline.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from wearline.llm.rows import column
from wearline.llm.transducer import SPACE_MARKER, Encoder

# Words are deduplicated within a chunk before encoding, so large chunks save work.
_CHUNK_BYTES = 12 << 20
_SEGMENTS_PER_BATCH = 1 << 18


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column without BOS or EOS tokens. Null text yields null; empty text yields an empty array.

    Text is never truncated. Tie-breaking matches SentencePiece: the leftmost merge wins among equal scores, and the
    path with the longer last piece wins among equal weights. For ties between user-defined pieces in a unigram model,
    SentencePiece's choice depends on floating-point rounding, so it may pick a different path of equal weight.
    """
    codec = Codec(model)

    def encode_batch(texts: pa.Array) -> dict:
        return {"token_ids": codec.encode(texts)}

    return with_computed_columns(
        docs,
        sanitize_utf8(text_col),
        "token_ids array<int>",
        encode_batch,
        _CHUNK_BYTES,
    )


def decode(docs: DataFrame, model: PieceModel, ids_col: str = "token_ids") -> DataFrame:
    """Add a ``decoded`` column with the text for each array of token ids. A null array yields null.

    Control tokens produce no output. Null and out-of-vocabulary ids decode as the unknown piece, and each invalid
    UTF-8 byte is replaced with U+FFFD.
    """
    codec = Codec(model)
    return with_computed_columns(
        docs,
        column(ids_col),
        "decoded string",
        lambda ids: {"decoded": codec.decode(ids)},
    )


def encode_and_decode(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass.

    ``decoded`` differs from the input only where the model is lossy: text changed by normalisation, literal space
    markers (decoded as spaces), and unknown characters if the model has no byte fallback.
    """
    codec = Codec(model)

    def round_trip(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        return {
            "token_ids": ids,
            "decoded": pa.concat_arrays(
                [codec.decode(chunk) for chunk in iter_chunks(ids)]
            ),
        }

    return with_computed_columns(
        docs,
        sanitize_utf8(text_col),
        "token_ids array<int>, decoded string",
        round_trip,
        _CHUNK_BYTES,
    )


class Codec:
    """Encodes and decodes Arrow arrays. The transducer and decoding table are built lazily inside the task."""

    def __init__(self, model: PieceModel):
        self.model = model

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.model)

    @cached_property
    def surfaces(self) -> pa.Array:
        """Decoded bytes indexed by token id. The inverse transducer has one state, so a lookup table is enough."""

        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind in (NORMAL, USER_DEFINED):
                return piece.replace(SPACE_MARKER, " ").encode()
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return b"" if kind == CONTROL else self.model.unknown_surface.encode()

        return pa.array(
            map(piece_to_bytes, self.model.pieces, self.model.kinds), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segment_to_code = defaultdict(count().__next__)
        segment_codes = array("i")
        n_segments = np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            segments = self.encoder.segments(text.as_py() or "")
            segment_codes.extend(map(segment_to_code.__getitem__, segments))
            n_segments[row] = len(segments)

        unique_segments = sorted(segment_to_code)
        ids, ends = map(np.asarray, self.encoder.shortest_paths(unique_segments))
        code_to_rank = np.argsort(
            np.fromiter(
                map(segment_to_code.pop, unique_segments),
                np.int64,
                len(unique_segments),
            )
        )
        lengths = np.diff(ends, prepend=0)[code_to_rank]
        starts = ends[code_to_rank] - lengths

        encoded_batches = []
        offsets = np.r_[0, np.cumsum(n_segments)]
        for batch in iter_weighted_slices(n_segments, _SEGMENTS_PER_BATCH):
            batch_offsets = offsets[batch.start : batch.stop + 1]
            batch_codes = np.asarray(segment_codes)[
                batch_offsets[0] : batch_offsets[-1]
            ]
            n_tokens = np.diff(
                np.r_[0, np.cumsum(lengths[batch_codes])][
                    batch_offsets - batch_offsets[0]
                ]
            )
            encoded_batches.append(
                make_list_array(
                    n_tokens,
                    ids[concatenated_ranges(starts[batch_codes], lengths[batch_codes])],
                )
            )
        id_lists = pa.concat_arrays(encoded_batches)
        return pa.ListArray.from_arrays(
            id_lists.offsets, id_lists.values, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)),
            ids,
            self.model.kinds.index(UNKNOWN),
        )
        surfaces = self.surfaces.take(ids)
        joined = pc.binary_join(make_list_array(lengths, surfaces), b"")
        byte_lengths = pc.binary_length(surfaces).to_numpy()
        ends = np.cumsum(lengths)
        texts = list(
            map(
                self._text,
                joined.to_pylist(),
                np.split(ids, ends),
                np.split(byte_lengths, ends),
            )
        )
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _text(self, data: bytes, ids: np.ndarray, byte_lengths: np.ndarray) -> str:
        """Decode one row's bytes. Control tokens emit no bytes, but a UTF-8 sequence cannot span one."""
        start = self._added_blanks(ids)
        control_offsets = np.cumsum(byte_lengths)[byte_lengths == 0]
        boundaries = [start, *control_offsets[control_offsets > start], len(data)]
        return "".join(
            _decode_utf8_lossy(data[low:high]) for low, high in pairwise(boundaries)
        )

    def _added_blanks(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the normaliser rather than the original text."""
        model, n_spaces = self.model, 0
        if not (model.add_dummy_prefix or model.remove_extra_whitespace):
            return 0
        for piece in (
            model.pieces[token_id]
            for token_id in ids
            if model.kinds[token_id] != CONTROL
        ):
            n_spaces += piece.startswith(SPACE_MARKER)
            if piece != SPACE_MARKER or not model.remove_extra_whitespace:
                break
        return n_spaces


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )
