"""Compare the tokenizer with the SentencePiece library, using the public model and variants of its settings."""

import os
import random
import struct
from dataclasses import replace
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import table, add_extra_columns
from tests.support import get_shared_data_dir
from wearline.llm import queries, tables, tokens
from wearline.llm.piece_model import (
    BYTE,
    UNUSED,
    USER_DEFINED,
    PieceModel,
    load_piece_model,
    parse_piece_model,
)

# Synthetic user-defined pieces that nest, overlap, contain whitespace and would be rewritten by a normalizer.
SYMBOLS = ("<TURN>", "<TURN>>", "\n", "\nⅧ", "Ⅷ🦑", "🦑▁=")
RUNS = ("\n", "\n\n", "\n\n\n")
FRAGMENTS = [
    *"  \n\t▁aéﬁⅧ🦑=-1>",
    "   ",
    "the",
    "ing",
    "aa",
    "日本",
    "<s>",
    "<TURN>",
    "🦑 =",
]
VARIANTS = ["public", "unigram", "tied merges", "normalising", "no fallback"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / queries.PIECE_MODEL_FILE


def serialize_model(model: PieceModel) -> bytes:
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number: int, value: int | float | bytes) -> bytes:
        if isinstance(value, float):
            return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value

    entries = zip(model.pieces, model.scores, model.kinds)
    pieces = [
        encode_field(1, text.encode()) + encode_field(2, score) + encode_field(3, kind)
        for text, score, kind in entries
    ]
    trainer_spec = encode_field(3, 1 + model.merges_pairs) + encode_field(
        35, BYTE in model.kinds
    )
    whitespace_options = encode_field(3, model.add_dummy_prefix) + encode_field(
        4, model.remove_extra_whitespace
    )
    sections = [
        *(encode_field(1, piece) for piece in pieces),
        encode_field(2, trainer_spec),
    ]
    return b"".join(
        [
            *sections,
            encode_field(3, encode_field(2, model.rewrite_rules) + whitespace_options),
        ]
    )


@cache
def variant(
    name: str, symbols: tuple[str, ...] = ()
) -> tuple[tokens.Codec, sentencepiece.SentencePieceProcessor]:
    model_proto = model_file().read_bytes()
    model = parse_piece_model(model_proto)
    if name == "unigram":
        # Multiples of 1/1024 sum exactly in any precision, so both implementations see the same ties.
        rng = random.Random(1)
        scores = tuple(-rng.randrange(4096, 12288) / 1024 for _ in model.scores)
        model = replace(model, merges_pairs=False, scores=scores)
    elif name == "tied merges":
        model = replace(
            model,
            scores=tuple(
                -float(piece_id * 7 % 3) for piece_id in range(len(model.scores))
            ),
        )
    elif name == "normalising":
        normalizer_proto = sentencepiece.SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf"
        ).serialized_model_proto()
        rules = parse_piece_model(model_proto + normalizer_proto).rewrite_rules
        model = replace(model, rewrite_rules=rules, remove_extra_whitespace=True)
        assert model.rewrite_rules
    elif name == "no fallback":
        entries = [
            entry
            for entry in zip(model.pieces, model.scores, model.kinds)
            if entry[2] != BYTE
        ]
        pieces, scores, kinds = zip(*entries)
        model = replace(
            model, pieces=pieces, scores=scores, kinds=kinds, add_dummy_prefix=False
        )
    model = replace(
        model,
        pieces=model.pieces + symbols,
        scores=model.scores + (0.0,) * len(symbols),
        kinds=model.kinds + (USER_DEFINED,) * len(symbols),
    )
    model_proto = (
        model_proto if name == "public" and not symbols else serialize_model(model)
    )
    return tokens.Codec(
        parse_piece_model(model_proto)
    ), sentencepiece.SentencePieceProcessor(model_proto=model_proto)


@pytest.mark.parametrize("name", VARIANTS)
@pytest.mark.parametrize("symbols", [(), SYMBOLS], ids=["plain", "user-defined"])
@settings(deadline=None, database=None, max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
@example(texts=["a<TURN>><TURN> the<TURN", "\n\nⅧ🦑 = 🦑 =", "\nⅧ🦑"])
def test_encode_and_decode_match_sentencepiece(name, symbols, texts):
    codec, reference = variant(name, symbols)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("name", ["public", "normalising"])
@settings(deadline=None, database=None, max_examples=200)
@given(
    ids=st.lists(
        st.integers(0, 300) | st.integers(0, 31_999) | st.just(28705), max_size=8
    )
)
@example(ids=[1, 330, 202, 2, 170, 202, 170])
def test_decoding_arbitrary_ids_matches_sentencepiece(name, ids):
    codec, reference = variant(name)
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


def test_repeated_character_merges_match_sentencepiece():
    codec, reference = variant("public")
    texts = [
        character * length + suffix
        for character in " =-a"
        for length in range(70)
        for suffix in ("", "x")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_user_defined_piece_runs_split_left_to_right_in_bpe_and_by_tie_break_in_unigram():
    texts = ["\n" * length for length in range(1, 30)]
    codec, reference = variant("public", RUNS)
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)

    codec, reference = variant("unigram", RUNS)
    for text, ids in zip(texts, codec.encode(pa.array(texts)).to_pylist()):
        n_full_pieces, remainder = divmod(len(text), 3)
        assert (
            reference.id_to_piece(ids[1:])
            == ["\n" * remainder] * bool(remainder) + ["\n\n\n"] * n_full_pieces
        )
        # Segmentations of a run have equal scores when they have the same number of pieces.
        assert len(ids) == len(reference.encode(text))


def test_rejects_unsupported_or_malformed_models():
    model = variant("public")[0].model
    unused_piece_model = replace(model, kinds=(*model.kinds[:-1], UNUSED))
    unescaped_space_model = replace(
        model,
        pieces=(*model.pieces[:-1], "a b"),
        kinds=(*model.kinds[:-1], USER_DEFINED),
    )
    for model_proto in (
        serialize_model(unused_piece_model),
        serialize_model(unescaped_space_model),
        b"",
        b"\xff" * 20,
    ):
        with pytest.raises(ValueError):
            parse_piece_model(model_proto)


def test_handles_edge_case_rows(spark):
    model = load_piece_model(spark, str(model_file()))
    reference = variant("public")[1]
    texts = [
        None,
        "",
        " ",
        "\0\r\n",
        "twice",
        "twice",
        "x" * 100_000,
        "long text " * 100_000,
    ]
    docs_df = add_extra_columns(
        table(spark, [(None, text, None) for text in texts]), "token_ids", "Decoded"
    )

    rows = tokens.decode(tokens.encode(docs_df, model), model).collect()

    assert sorted(row.text or "" for row in rows) == sorted(
        text or "" for text in texts
    )
    for row in rows:
        assert row.token_ids == (
            None if row.text is None else reference.encode(row.text)
        )
        assert (row.decoded, row.row) == (row.text, "own row")
    assert tokens.encode_and_decode(docs_df.limit(0), model).collect() == []
    invalid_ids_df = table(spark, [([330, None, -1, 32_000],)], "token_ids array<int>")
    assert tokens.decode(invalid_ids_df, model).first().decoded == reference.decode(
        [330, 0, 0, 0]
    )


def test_document_tokens_query_matches_sentencepiece(spark):
    data_dir = get_shared_data_dir("sf0.01")
    reference = variant("public")[1]
    texts = tables.documents(spark, data_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, ids := reference.encode(text), len(ids), True)
        for doc_id, text in sorted(texts)
    ]
    assert sorted(queries.document_tokens(spark, data_dir).collect()) == expected
