"""Parse a SentencePiece model from its protocol buffer and convert it for the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from fraudmart.llm.character_rules import PrecompiledNormaliser

MARKER = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

_FIXED_WIDTHS = {1: 8, 5: 4}
# Split literal text such as <0x41> here so that a unigram model cannot match it as a byte piece.
_BYTE_PIECE_END_PATTERN = "(?<=<0x[0-9A-F]{2})>"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by id, with its normalisation and tokenisation settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Parse a serialised ``ModelProto``. Unigram and BPE models with the standard space marker are supported."""
        model = _parse_protobuf_fields(data)
        pieces = [_parse_protobuf_fields(piece) for piece in model[1]]
        trainer = _parse_protobuf_fields(b"".join(model[2]))
        normaliser = _parse_protobuf_fields(b"".join(model[3]))

        def get_field(message: dict[int, list], field_number: int, default):
            return message[field_number][-1] if message[field_number] else default

        marks_word_ends = get_field(trainer, 24, False)
        escapes_spaces = get_field(normaliser, 5, True)
        if (
            not pieces
            or get_field(trainer, 3, UNIGRAM) not in (UNIGRAM, BPE)
            or marks_word_ends
            or not escapes_spaces
        ):
            raise ValueError(
                "not a unigram or BPE SentencePiece model that marks the starts of words"
            )
        return cls(
            pieces=[get_field(piece, 1, b"").decode() for piece in pieces],
            scores=[
                struct.unpack("<f", get_field(piece, 2, bytes(4)))[0]
                for piece in pieces
            ],
            kinds=[get_field(piece, 3, NORMAL) for piece in pieces],
            algorithm=get_field(trainer, 3, UNIGRAM),
            byte_fallback=bool(get_field(trainer, 35, False)),
            unknown_surface=get_field(trainer, 44, " ⁇ ".encode()).decode(),
            character_map=get_field(normaliser, 2, b""),
            adds_prefix=bool(get_field(normaliser, 3, True)),
            squeezes_spaces=bool(get_field(normaliser, 4, True)),
        )

    def character_rules(self) -> Callable[[str], str]:
        """Return the character normalisation function to apply to text before the :meth:`tokenizer`."""
        return (
            PrecompiledNormaliser(self.character_map, self._of_kind(USER_DEFINED))
            if self.character_map
            else str
        )

    def tokenizer(self) -> Tokenizer:
        """Build a ``tokenizers`` pipeline with this model's space handling, space marker, scores and byte fallback."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        steps = [
            normalizers.Replace(Regex(rf"\A +|[ {MARKER}]+\z|(?<= ) +"), "")
        ] * self.squeezes_spaces
        tokenizer.normalizer = normalizers.Sequence(
            steps + [normalizers.Prepend(MARKER)] * self.adds_prefix
        )
        splitters = [
            pre_tokenizers.Metaspace(MARKER, prepend_scheme="never", split=False)
        ]
        if user_pieces := sorted(self._of_kind(USER_DEFINED), key=len, reverse=True):
            pattern = "|".join(
                "".join(rf"\x{{{ord(character):X}}}" for character in piece)
                for piece in user_pieces
            )
            splitters.append(pre_tokenizers.Split(Regex(pattern), "isolated"))
        if self.algorithm == UNIGRAM and self.byte_fallback:
            splitters.append(
                pre_tokenizers.Split(Regex(_BYTE_PIECE_END_PATTERN), "merged_with_next")
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splitters)
        steps = [
            decoders.Replace(MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            steps + [decoders.Strip(" ", left=1)] * self.adds_prefix
        )
        return tokenizer

    def keeps_words_apart(self) -> bool:
        """Return whether encoding word by word gives the same ids, which requires that no piece spans two words."""
        pieces = self._of_kind(NORMAL, USER_DEFINED)
        can_normalise_by_word = self.adds_prefix and (
            self.squeezes_spaces or not self.character_map
        )
        return can_normalise_by_word and not any(
            MARKER in piece.lstrip(MARKER) for piece in pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the surface form (decoded bytes) of each piece id."""

        def decode_piece(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes.fromhex(piece[3:5])
            return (
                {CONTROL: "", UNKNOWN: self.unknown_surface}
                .get(piece_type, piece.replace(MARKER, " "))
                .encode()
            )

        return list(map(decode_piece, self.pieces, self.kinds))

    def _of_kind(self, *piece_types: int) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] in piece_types
        }

    def _unigram(self) -> models.Model:
        # Prefix special pieces with a space so they never match input text, whose spaces have all become markers.
        regular_pieces = self._of_kind(NORMAL, USER_DEFINED, BYTE)
        tokens = [
            piece if piece in regular_pieces else f" {piece}" for piece in self.pieces
        ]
        return models.Unigram(
            list(zip(tokens, self.scores)),
            self.kinds.index(UNKNOWN),
            self.byte_fallback,
        )

    def _bpe(self) -> models.Model:
        """Build the BPE model. The file stores no merges, so use each pair that forms a piece, ranked by its score."""
        vocab = self._of_kind(NORMAL)
        ranked_merges = sorted(
            (
                -self.scores[piece_id],
                -split_at,
                piece_id,
                piece[:split_at],
                piece[split_at:],
            )
            for piece, piece_id in vocab.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in vocab and piece[split_at:] in vocab
        )
        return models.BPE(
            self._of_kind(NORMAL, USER_DEFINED, BYTE)
            | {" ?": self.kinds.index(UNKNOWN)},
            [merge[-2:] for merge in ranked_merges],
            cache_capacity=0,
            unk_token=" ?",
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=USER_DEFINED in self.kinds,
        )


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protocol buffer message into lists of values by field number: integers for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = _FIXED_WIDTHS.get(wire_type) or read_varint()
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
