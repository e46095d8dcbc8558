"""Streaming byte-level BPE encoding and decoding, exposed as column functions.

Each task streams its texts through an :class:`Encoder` or :class:`Decoder`, whose state is bounded
regardless of text length. There is no shuffle and only the input column is read, so other columns,
duplicate rows and empty DataFrames pass through unchanged. Null text is treated as empty: it
encodes to an empty list of ids, which decodes to the empty string.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.llm.arrays import binary_array, to_bytes_and_offsets, chunks, list_array
from hearthbook.llm.frames import make_text_udf
from hearthbook.llm.merges import BYTE_TO_UNICODE, MergeList, parse_merge_rules
from hearthbook.llm.pieces import END_OF_TEXT, StreamingPreTokenizer
from hearthbook.llm.words import concat_with_terminator

# Sentinel id that the encoder emits at the end of each text.
END_ID = -1

_FEED_BYTES = 1 << 22
# Pre-tokens up to this size are merged as a batch, at a cost that is quadratic in their size.
_SHORT_PIECE_BYTES = 96


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each text to token ids without truncation. Special tokens in the text are encoded; none are added."""
    return make_text_udf(vocabulary.encode_all, "array<int>", _FEED_BYTES)(
        F.make_valid_utf8(text)
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode_all(id_lists)

    return F.arrow_udf(decode_lists, "string")(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode each text in a single Python UDF call, returning a struct of ``ids`` and ``decoded``."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode_all(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode_all(ids)], ["ids", "decoded"]
        )

    return make_text_udf(
        encode_and_decode, "ids array<int>, decoded string", _FEED_BYTES
    )(F.make_valid_utf8(text))


class Vocabulary:
    """Tokens and merge rules loaded from a byte-level BPE file in the ``tokenizers`` library's format."""

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        token_to_id = spec["model"]["vocab"]
        self.specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        if not _is_plain_byte_level(spec) or _can_overlap(self.specials):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        unicode_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        id_to_bytes = {
            token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self.specials.items()}
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self.tokens = pa.array(tokens, pa.large_binary())
        self.merges = MergeList(
            parse_merge_rules(spec["model"]),
            list(map(token_to_id.get, BYTE_TO_UNICODE)),
            list(map(len, tokens)),
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Stream ``texts`` through one encoder and split the output into one list of ids per text."""
        stream, _ = concat_with_terminator(texts, END_OF_TEXT)
        encoder = Encoder(self)
        ids = np.concatenate(
            [encoder.feed(stream[chunk]) for chunk in chunks(len(stream), _FEED_BYTES)]
        )
        end_positions = np.flatnonzero(ids == END_ID)
        return list_array(
            ids[ids != END_ID],
            np.append(0, end_positions - np.arange(len(end_positions))),
        )

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Stream each list of ids through a decoder."""
        decoder, texts = Decoder(self), []
        for id_list in id_lists:
            ids = (
                np.asarray(id_list.values.fill_null(END_ID))
                if id_list.is_valid
                else np.empty(0, np.int32)
            )
            decoded_chunks = [
                decoder.feed(ids[chunk]) for chunk in chunks(len(ids), _FEED_BYTES // 8)
            ]
            texts.append("".join(decoded_chunks) + decoder.finish())
        return pa.array(texts, pa.string())


class Encoder:
    """Incremental encoder for an arbitrarily chunked UTF-8 stream. :data:`END_OF_TEXT` terminates each text.

    A token is emitted once it is stable: its pre-token has ended, or the merge list's lookahead has
    been read past it. Fewer than ``window`` bytes are buffered, regardless of pre-token length.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merges = vocabulary.merges
        self._splitter = StreamingPreTokenizer(vocabulary.specials)
        self._atoms = {END_OF_TEXT: END_ID, **vocabulary.specials}
        # Each window's trailing lookahead is merged again in the next, so about a quarter of the work is redundant.
        self.window = 4 * (self._merges.lookahead + int(self._merges.sizes.max()))
        self.unstable = b""

    def feed(self, data: bytes) -> np.ndarray:
        """Consume ``data`` and return the newly stable ids, with :data:`END_ID` at the end of each text."""
        stable_bytes, starts = self._splitter.feed(data)
        if stable_bytes.endswith(END_OF_TEXT):
            starts = np.append(starts, len(stable_bytes))
        if not len(starts):
            return self._extend(stable_bytes)
        head = stable_bytes[: starts[0]]
        pretokens = binary_array(stable_bytes, starts)
        tail = stable_bytes[starts[-1] :]
        return np.concatenate(
            [self._close(head), self._whole_pieces(pretokens), self._extend(tail)]
        )

    def _extend(self, data: bytes) -> np.ndarray:
        """Append ``data`` to the current pre-token and emit stable ids using a sliding window."""
        emitted, consumed = [np.empty(0, np.int32)], 0
        while len(data) - consumed >= (free_bytes := self.window - len(self.unstable)):
            window_data = self.unstable + data[consumed : consumed + free_bytes]
            tokens = self._merges.merge_one(window_data)
            end_offsets = np.cumsum(self._merges.sizes[tokens])
            num_stable = np.searchsorted(
                end_offsets, self.window - self._merges.lookahead, "right"
            )
            emitted.append(tokens[:num_stable])
            self.unstable, consumed = (
                window_data[end_offsets[num_stable - 1] :],
                consumed + free_bytes,
            )
        self.unstable += data[consumed:]
        return np.concatenate(emitted)

    def _close(self, suffix: bytes) -> np.ndarray:
        """Complete the current pre-token with ``suffix`` and flush its remaining tokens."""
        emitted = self._extend(suffix)
        tail, self.unstable = self.unstable, b""
        tokens = (
            np.int32([self._atoms[tail]])
            if tail in self._atoms
            else self._merges.merge_one(tail)
        )
        return np.concatenate([emitted, tokens])

    def _whole_pieces(self, pretokens: pa.Array) -> np.ndarray:
        """Encode pre-tokens fully contained in one chunk, merging each distinct value only once."""
        dict_encoded = pretokens.dictionary_encode()
        unique_pretokens = dict_encoded.dictionary
        is_special = pc.is_in(
            unique_pretokens, pa.array(list(self._atoms), pa.large_binary())
        )
        is_unbatched = np.asarray(
            pc.or_(
                is_special,
                pc.greater(pc.binary_length(unique_pretokens), _SHORT_PIECE_BYTES),
            )
        )
        batched_ids = self._merges.merge_many(unique_pretokens.filter(~is_unbatched))
        unbatched_ids = pa.array(
            [
                self._close(pretoken)
                for pretoken in unique_pretokens.filter(is_unbatched).to_pylist()
            ],
            batched_ids.type,
        )
        positions = (
            np.where(
                is_unbatched,
                len(batched_ids) + np.cumsum(is_unbatched),
                np.cumsum(~is_unbatched),
            )
            - 1
        )
        return np.asarray(
            pa.concat_arrays([batched_ids, unbatched_ids])
            .take(positions[np.asarray(dict_encoded.indices)])
            .flatten()
        )


class Decoder:
    """Incremental decoder for a stream of token ids. Buffers up to three bytes of an incomplete character."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokens = vocabulary.tokens
        self.unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume ``ids`` and return the newly completed characters."""
        data = (
            self.unfinished
            + to_bytes_and_offsets(
                self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
            )[0]
        )
        boundary = len(data) - _count_incomplete_utf8_bytes(data[-3:])
        self.unfinished = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of a text; an incomplete character becomes U+FFFD."""
        remaining, self.unfinished = self.unfinished, b""
        return remaining.decode(errors="replace")


def _count_incomplete_utf8_bytes(tail: bytes) -> int:
    """Count the bytes of a trailing incomplete UTF-8 character. Any lead byte resets the state machine."""
    seen = missing = 0
    for byte in tail:
        if 0xC2 <= byte <= 0xF4:
            seen = 1
            missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
        elif 0x80 <= byte <= 0xBF and missing > 1:
            seen, missing = seen + 1, missing - 1
        else:
            seen = missing = 0
    return seen


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    unsupported_options = (
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _can_overlap(special_tokens: Collection[bytes]) -> bool:
    """Check whether special tokens can overlap, in which case matching could need unbounded lookbehind."""
    return any(
        (token != other and other in token)
        or any(other.startswith(token[start:]) for start in range(1, len(token)))
        for token in special_tokens
        for other in special_tokens
    )
