"""Longest-match text normalisation using a SentencePiece model's precompiled character map, such as NFKC.

``tokenizers`` can also load these maps, but applies the shortest match to each grapheme. That
drops the accent from a decomposed capital and leaves decomposed Hangul and kana uncomposed.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable

# Each double-array trie unit holds a byte label, an end-of-rule flag and the offset to its children.
_LABEL = 0x800000FF
_ENDS_RULE = 0x100
_FAR = 0x200
_VALUE = 0x7FFFFFFF


class PrecompiledNormaliser:
    """Normalises text with a precompiled ``charsmap``, leaving the ``protected`` strings unchanged.

    The map consists of the trie size, a trie over UTF-8 bytes, and the null-terminated replacement strings.
    """

    def __init__(self, charsmap: bytes, protected: Iterable[str] = ()):
        (size,) = struct.unpack_from("<I", charsmap)
        self._units = struct.unpack_from(f"<{size // 4}I", charsmap, 4)
        self._replacements = charsmap[4 + size :]
        self._jumps = [unit >> 10 << (8 if unit & _FAR else 0) for unit in self._units]
        longest_first = sorted(
            (piece.encode() for piece in protected), key=len, reverse=True
        )
        self._protected = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

    def __call__(self, text: str) -> str:
        data, parts, pos = text.encode(), [], 0
        while pos < len(data):
            part, pos = self._rewrite_at(data, pos)
            parts.append(part)
        return b"".join(parts).decode()

    def _rewrite_at(self, data: bytes, start: int) -> tuple[bytes, int]:
        """Return the replacement for the longest match at ``start`` and the match's end offset.

        If no rule matches, a single byte is passed through unchanged.
        """
        if protected_match := self._protected.match(data, start):
            return protected_match[0], protected_match.end()
        node, rule, stop = self._jumps[0], None, start + 1
        for pos in range(start, len(data)):
            node ^= data[pos]
            unit = self._units[node]
            if unit & _LABEL != data[pos]:
                break
            node ^= self._jumps[node]
            if unit & _ENDS_RULE:
                rule, stop = self._units[node] & _VALUE, pos + 1
        return (
            data[start:stop]
            if rule is None
            else self._replacements[rule : self._replacements.index(0, rule)]
        ), stop
