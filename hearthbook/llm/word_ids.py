"""Batch encoding of individual words for BPE tokenizers that use an end-of-word suffix and drop whitespace."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from hearthbook.llm.arrays import chunks, list_array
from hearthbook.llm.merges import BYTE_TO_UNICODE, MergeList, parse_merge_rules

# Short Latin-script words, whose characters need no NFC normalization and are stable across Unicode versions.
_SIMPLE_WORD = r"^[\x21-\x7E\xA1-\x{24F}]{1,40}$"
_STANDARD_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
_WORDS_PER_BATCH = 1 << 16


class WordTokenizer:
    """Encodes words to the same token ids as the ``tokenizers`` library, given the tokenizer file at ``path``.

    The library spends most of its time tracking offsets. If the tokenizer only lowercases and splits
    on a regex, simple words therefore take a vectorized fast path and the rest fall back to the library.
    """

    def __init__(self, path: str | Path) -> None:
        self._json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self._json)
        if not (suffix := spec["model"].get("end_of_word_suffix")):
            raise ValueError(f"{path} doesn't tokenise each word by itself")
        steps = [
            *(spec["normalizer"] or {}).get("normalizers", []),
            *(spec["pre_tokenizer"] or {}).get("pretokenizers", []),
        ]
        self._specials = [
            added_token["content"] for added_token in spec["added_tokens"]
        ]
        self._merges = None
        if [step["type"] for step in steps] == _STANDARD_STEPS:
            vocab = spec["model"]["vocab"]
            token_lengths = [
                len(token.removesuffix(suffix))
                for token in sorted(vocab, key=vocab.get)
            ]
            byte_ids, final_byte_ids = (
                [vocab[char + ending] for char in BYTE_TO_UNICODE]
                for ending in ("", suffix)
            )
            self._merges = MergeList(
                parse_merge_rules(spec["model"]),
                byte_ids,
                token_lengths,
                final_byte_ids,
            )
            self._piece_or_break = (
                steps[_STANDARD_STEPS.index("Split")]["pattern"]["Regex"] + r"|\n"
            )

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. ``words`` must be UTF-8 with no ASCII whitespace."""
        words = words.cast(pa.large_string())
        is_simple = np.array(pc.match_substring_regex(words, _SIMPLE_WORD)) & (
            self._merges is not None
        )
        for special_token in self._specials:
            is_simple &= ~np.asarray(pc.match_substring(words, special_token))
        id_batches = []
        simple_words = words.filter(is_simple)
        fallback_words = words.filter(~is_simple)
        id_batches += (
            self._merged(simple_words[batch])
            for batch in chunks(len(simple_words), _WORDS_PER_BATCH)
        )
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        fallback_ids = (
            tokenizer.encode(word.as_py(), add_special_tokens=False).ids
            for word in fallback_words
        )
        id_batches.append(pa.array(fallback_ids, pa.list_(pa.int32())))
        return pa.concat_arrays(id_batches).take(
            np.where(
                is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
            )
            - 1
        )

    def _merged(self, words: pa.Array) -> pa.ListArray:
        text = "\n".join(words.to_numpy(zero_copy_only=False)).lower() + "\n"
        pretokens = pa.array(regex.findall(self._piece_or_break, text), pa.string())
        is_separator = np.asarray(pc.equal(pretokens, "\n"))
        tokens = self._merges.merge_many(pretokens.filter(~is_separator))
        word_ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return list_array(
            tokens.values, np.asarray(tokens.offsets)[np.append(0, word_ends)]
        )
