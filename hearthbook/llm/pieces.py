"""Split a UTF-8 stream into pre-tokens, whose boundaries byte-level BPE merges never cross.

A pre-token is a special token, an English contraction, a run of letters, digits or other symbols with
an optional leading space, or a run of whitespace. Each boundary depends only on a few surrounding
characters, so the stream can be split with a fixed lookahead.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
from tokenizers import Regex, normalizers

# Terminates each text in a stream. This byte never occurs in valid UTF-8.
END_OF_TEXT = b"\xff"

_LETTER, _DIGIT, _BLANK, _SIGN, _BREAK = b"L1 .|"
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Enough bytes for a contraction and the preceding character, or a whitespace character and the following one.
_CONTEXT_BYTES = 16


def _classify_characters(characters: str) -> np.ndarray:
    """Classify characters with the tokenizer's own Unicode tables, since categories vary by Unicode version."""
    for pattern, char_class in (
        (r"[^\s\p{L}\p{N}]", _SIGN),
        (r"\p{L}", _LETTER),
        (r"\p{N}", _DIGIT),
        (r"\s", _BLANK),
    ):
        characters = normalizers.Replace(Regex(pattern), chr(char_class)).normalize_str(
            characters
        )
    return np.frombuffer(characters.encode(), np.uint8)


_BYTE_CLASSES = _classify_characters(bytes(range(128)).decode()).tobytes() + bytes(
    [_SIGN] * 127 + [_BREAK]
)


class StreamingPreTokenizer:
    """Finds pre-token boundaries in a byte stream, buffering ``delay`` bytes of lookahead."""

    def __init__(self, special_tokens: Collection[bytes]) -> None:
        self.delay = _CONTEXT_BYTES + max(map(len, special_tokens), default=0)
        self._specials = [re.compile(re.escape(token)) for token in special_tokens]
        self._held = END_OF_TEXT * self.delay

    def feed(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """Consume ``data`` and return the newly finalised bytes with their pre-token start offsets.

        A trailing ``END_OF_TEXT`` flushes all buffered bytes.
        """
        window = self._held + data
        stop = (
            len(window)
            if window.endswith(END_OF_TEXT)
            else max(self.delay, len(window) - self.delay)
        )
        self._held = window[stop - self.delay :]
        is_start = self._begins(window + END_OF_TEXT * 4)
        return window[self.delay : stop], np.flatnonzero(is_start[self.delay : stop])

    def _begins(self, window: bytes) -> np.ndarray:
        data = np.frombuffer(window, np.uint8)
        classes = _classify_bytes(window)
        special_spans = [
            match.span()
            for pattern in self._specials
            for match in pattern.finditer(window)
        ]
        for start, end in special_spans:
            classes[start:end] = _BREAK
        is_start = data == END_OF_TEXT[0]
        is_start[1:] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before regular text. If it is a space, it prefixes the next pre-token.
        is_whitespace = classes == _BLANK
        last_whitespace_idx = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & (classes[1:] != _BREAK)
        )
        is_start[last_whitespace_idx + 1] = data[last_whitespace_idx] != ord(" ")
        for _ in range(2):
            last_whitespace_idx -= data[last_whitespace_idx] >> 6 == 0b10
        is_start[last_whitespace_idx] = True

        for start, end in (match.span() for match in _CONTRACTION.finditer(window)):
            if is_start[start] and _BREAK not in classes[start:end]:
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start] = is_start[end] = True
        return is_start


def _classify_bytes(window: bytes) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    data = np.frombuffer(window, np.uint8)
    classes = np.frombuffer(window.translate(_BYTE_CLASSES), np.uint8).copy()
    lead_byte_idx = np.flatnonzero((data >= 0xC2) & (data <= 0xF4))
    widths = 2 + (data[lead_byte_idx] >= 0xE0) + (data[lead_byte_idx] >= 0xF0)
    for width in (2, 3, 4):
        byte_idx = lead_byte_idx[widths == width, None] + np.arange(width)
        if len(byte_idx):
            codes, inverse = np.unique(
                data[byte_idx] @ 256 ** np.arange(width), return_inverse=True
            )
            characters = "".join(
                code.to_bytes(width, "little").decode(errors="replace")[0]
                for code in codes.tolist()
            )
            classes[byte_idx] = _classify_characters(characters)[inverse, None]
    return classes
