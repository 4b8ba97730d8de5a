"""Encode text with a byte-level BPE tokenizer defined by a Hugging Face ``tokenizer.json``."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from threadmill.llm.text_arrays import WordCache, to_utf8_buffers

# The byte-level pre-tokenizer's split pattern, and the bytes it maps to their own code points.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Plain words: short Latin, Greek or Cyrillic words, where regex engines agree on character classes.
_PLAIN = r"[\t\n\r\x20-\x7e\xa1-ӿ]"
_LONGEST_PLAIN_WORD = 200
_PLAIN_WORD = re.compile(rf"{_PLAIN}{{1,{_LONGEST_PLAIN_WORD}}}")
# Plain words that start with a space and end in a visible character can be concatenated without
# changing their tokens.
_JOINABLE_WORD = rf"^ {_PLAIN}*[\x21-\x7e\xc0-ӿ]$"


def merge_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Map each token's bytes to its id, validating that the ids follow the merge order."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model.get("type") == "BPE"
        and not (
            config["normalizer"]
            or model.get("dropout")
            or model.get("end_of_word_suffix")
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_supported:
        raise ValueError("the tokenizer is not a plain byte-level BPE")
    unprintable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(unprintable_bytes)}
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    vocab = model["vocab"]
    if any(vocab[first] >= vocab[second] for first, second in pairwise(merged_tokens)):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }


class BytePairEncoder:
    """BPE encoder that produces the same ids as ``tokenizers``, treating special tokens as text.

    Each distinct word is encoded once and cached. Plain words are batched through the faster
    ``tiktoken`` merge loop with the same ranks; all other words fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int]) -> None:
        self._definition = tokenizer_json
        self._general = None
        self._plain = tiktoken.Encoding(
            "plain",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = [*map(len, ranks)]
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        for encoded_words, text_boundaries in self._cache.apply(texts):
            data, offsets = to_utf8_buffers(encoded_words)
            for start, end in pairwise(offsets[text_boundaries].tolist()):
                yield data[start:end].view(np.uint32)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_short = pc.less_equal(pc.binary_length(words), _LONGEST_PLAIN_WORD)
        is_joinable = np.array(
            pc.and_(is_short, pc.match_substring_regex(words, _JOINABLE_WORD))
        )
        data, offsets = to_utf8_buffers(words.filter(is_joinable))
        ids = np.array(self._plain.encode_ordinary(data.tobytes().decode()), np.uint32)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        buffers = [None, pa.py_buffer(token_offsets * ids.itemsize), pa.py_buffer(ids)]
        batched = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        unbatched = map(self._encode_word, words.filter(~is_joinable).to_pylist())
        encoded = pa.concat_arrays([batched, pa.array(unbatched, pa.large_binary())])
        positions = np.where(
            is_joinable, is_joinable.cumsum(), len(batched) + (~is_joinable).cumsum()
        )
        return encoded.take(positions - 1)

    def _encode_word(self, word: str) -> bytes:
        if _PLAIN_WORD.fullmatch(word):
            return array("I", self._plain.encode_ordinary(word)).tobytes()
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.encode_special_tokens = True
            self._general.no_truncation()
            self._general.no_padding()
        return array(
            "I", self._general.encode(word, add_special_tokens=False).ids
        ).tobytes()
