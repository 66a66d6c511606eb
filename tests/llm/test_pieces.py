"""Test encoding and decoding for parity with the ``sentencepiece`` library and for lossless round trips."""

from __future__ import annotations

import random
import struct
import unicodedata
from importlib.resources import files
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from fraudmart.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from fraudmart.llm.pieces import DEFAULT_MODEL, decode_pieces, encode_pieces
from fraudmart.llm.queries import piece_round_trips
from fraudmart.llm.text import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import read_table

FRAGMENTS = [
    " ",
    " ",
    "   ",
    " " * 13,
    "\n",
    "a",
    "b",
    "aaa",
    "ab",
    "the",
    "...",
    "--",
    "<x>",
    *"=é▁語🦜",
]
# Width variants, ligatures, decomposed letters and whitespace variants that a character map normalises.
UNNORMALISED_FRAGMENTS = [
    *"Ａﬁ①™\t\u00a0\u200b\u3000",
    "THE",
    "\r\n",
    "e\u0301",
    "\u0301",
    "\u1112\u1161\u11ab",
    "ｶﾞ",
]


def generate_random_texts(count, fragments=FRAGMENTS):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(count)]


def field(number: int, value: int | float | bytes) -> bytes:
    """Encode a single protobuf field."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(number << 3) + encode_varint(value)


def build_small_model(
    algorithm: int,
    byte_fallback: bool,
    prefix: bool,
    squeeze: bool,
    extra_pieces: list[str],
) -> bytes:
    """Build a serialised SentencePiece model with synthetic pieces and scores."""
    normal_pieces = [
        "ab",
        "▁a",
        "▁ab",
        "th",
        "the",
        "▁the",
        "..",
        *extra_pieces,
        "▁",
        *"abthe.-",
    ]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        ("<x>", 0.0, USER_DEFINED),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [
        (piece, -2 - 0.25 * rank, NORMAL) for rank, piece in enumerate(normal_pieces)
    ]
    entries = (
        field(1, text.encode()) + field(2, score) + field(3, piece_type)
        for text, score, piece_type in pieces
    )
    serialised_pieces = b"".join(field(1, entry) for entry in entries)
    trainer_spec = field(3, algorithm) + field(35, int(byte_fallback))
    return (
        serialised_pieces
        + field(2, trainer_spec)
        + field(3, field(3, int(prefix)) + field(4, int(squeeze)))
    )


def build_normalising_model(rule: str, prefix: bool, squeeze: bool) -> bytes:
    """Build a small unigram model with a standard character map and a user-defined piece the map would change."""
    character_map = (
        files("sentencepiece") / "package_data" / f"{rule}.bin"
    ).read_bytes()
    user_defined_piece = field(1, field(1, "<ＫEPT>".encode()) + field(3, USER_DEFINED))
    return (
        build_small_model(UNIGRAM, True, prefix, squeeze, [])
        + user_defined_piece
        + field(3, field(2, character_map))
    )


def assert_agrees_with_sentencepiece(spark, path, texts):
    reference = SentencePieceProcessor(model_file=path)
    actual = collect_by_doc_id(
        decode_pieces(encode_pieces(documents(spark, enumerate(texts)), path), path)
    )
    for doc_id, text in enumerate(texts):
        ids = None if text is None else reference.encode(text)
        expected = (
            ids,
            True,
            None if text is None else reference.decode(ids) if ids else "",
        )
        assert (
            actual[doc_id].ids,
            actual[doc_id].parity,
            actual[doc_id].decoded,
        ) == expected, repr(text)
        assert actual[doc_id].round_trip == (actual[doc_id].decoded == text)


def test_default_model_matches_sentencepiece_on_edge_cases(spark):
    runs = [f"x{char * size}y" for char in " .-=a" for size in range(1, 70)]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(3000),
        *runs,
        generate_text(0, 100_000),
        "語" * 20_000,
    ]
    assert_agrees_with_sentencepiece(spark, get_tokenizer_path(DEFAULT_MODEL), texts)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "settings",
    [(True, True, False, []), (False, True, True, []), (True, False, False, ["b▁"])],
)
def test_model_variants_match_sentencepiece(spark, tmp_path, algorithm, settings):
    path = tmp_path / "small.model"
    path.write_bytes(build_small_model(algorithm, *settings))
    assert_agrees_with_sentencepiece(
        spark, str(path), [*EDGE_CASE_TEXTS, *generate_random_texts(500)]
    )


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_normalisation_matches_sentencepiece_on_composed_and_decomposed_characters(
    rule,
):
    model = build_normalising_model(rule, prefix=False, squeeze=False)
    assigned_chars = "".join(
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    )
    text = (
        f"{assigned_chars}{unicodedata.normalize('NFD', assigned_chars)}<ＫEPT><ＫEP>"
    )
    actual = PieceModel.parse(model).character_rules()(text).replace(" ", "▁")
    assert list(actual) == list(
        SentencePieceProcessor(model_proto=model).normalize(text)
    )


@pytest.mark.parametrize(
    ("rule", "squeeze"), [("nmt_nfkc", True), ("nmt_nfkc", False), ("nfkc_cf", True)]
)
def test_models_with_character_map_match_sentencepiece(spark, tmp_path, rule, squeeze):
    path = tmp_path / "normalising.model"
    path.write_bytes(build_normalising_model(rule, prefix=True, squeeze=squeeze))
    assert_agrees_with_sentencepiece(
        spark,
        str(path),
        [
            *EDGE_CASE_TEXTS,
            *generate_random_texts(1000, FRAGMENTS + UNNORMALISED_FRAGMENTS),
        ],
    )


def test_rebuilt_tokenizer_round_trips_standalone():
    tokenizer = PieceModel.parse(
        Path(get_tokenizer_path(DEFAULT_MODEL)).read_bytes()
    ).tokenizer()
    text = "  Two spaces,\na line feed and 🦜"
    assert tokenizer.decode(tokenizer.encode(text).ids) == text


def test_decoding_handles_null_special_and_invalid_ids(spark):
    cases = [
        (None, None),
        ([], ""),
        ([1, 2], ""),
        ([0], " ⁇ "),
        ([None, -1, 10**6], " ⁇ " * 3),
    ]
    cases.append(([3 + 0xFF, 3 + ord("A")], "\ufffdA"))
    cases_df = spark.createDataFrame(cases, "ids array<int>, expected string")
    assert decode_pieces(cases_df).where("NOT decoded <=> expected").collect() == []


def test_job_round_trips_every_document(spark, small_dir):
    reference = SentencePieceProcessor(model_file=get_tokenizer_path(DEFAULT_MODEL))
    expected_ids = {
        doc["doc_id"]: reference.encode(doc["text"])
        for doc in read_table(small_dir, "documents")
    }
    actual = {
        row.doc_id: tuple(row)[1:]
        for row in piece_round_trips(spark, small_dir).collect()
    }
    assert actual == {
        doc_id: (len(token_ids), True, True, token_ids)
        for doc_id, token_ids in expected_ids.items()
    }
