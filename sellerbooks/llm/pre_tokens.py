"""Vectorised pre-tokenization for byte-level BPE tokenizers.

A pre-token is a run of letters, digits or other symbols with at most one leading space, or a run of whitespace.
Three rare cases are left unsplit for the tokenizer to handle when it counts tokens: apostrophes, which may start a
contraction; added tokens; and characters whose class depends on the Unicode version.
"""

import re
import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from sellerbooks.llm.arrays import flatten_bytes, split_at_boundaries

_SPACE, _OTHER_WHITE, _LETTER, _DIGIT, _SIGN, _UNSURE = range(6)
# Characters with the Unicode White_Space property that are outside the separator categories.
_WHITESPACE_CONTROLS = "\t\n\v\f\r\x85"


@cache
def _character_classes() -> np.ndarray:
    class_by_category = {"L": _LETTER, "N": _DIGIT, "Z": _OTHER_WHITE}

    def classify(character: str) -> int:
        current = unicodedata.category(character)
        legacy = unicodedata.ucd_3_2_0.category(character)
        return (
            class_by_category.get(current[0], _SIGN)
            if current[0] == legacy[0] and legacy != "Cn"
            else _UNSURE
        )

    classes = np.full(sys.maxunicode + 1, _UNSURE, np.uint8)
    classes[:0x10000] = [classify(chr(code_point)) for code_point in range(0x10000)]
    classes[[ord(character) for character in _WHITESPACE_CONTROLS]] = _OTHER_WHITE
    classes[ord(" ")], classes[ord("'")] = _SPACE, _UNSURE
    return classes


class PreTokenSplitter:
    """Splits texts only where the given tokenizer does, so the parts produce the same tokens as the full text."""

    def __init__(self, tokenizer_config: dict):
        pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
        added_tokens = tokenizer_config["added_tokens"]
        if (
            tokenizer_config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                "only byte-level tokenizers that take the text as it is are supported"
            )
        self._classes = _character_classes()
        self._added = [
            re.compile(re.escape(token["content"].encode())) for token in added_tokens
        ]

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens. Null text produces an empty list."""
        data, offsets = flatten_bytes(texts.fill_null(""))
        raw_bytes = data.tobytes()
        classes = self._classes[
            np.frombuffer(raw_bytes.decode().encode("utf-32-le"), np.uint32)
        ]
        is_char_start = data & 0xC0 != 0x80
        # Text before an added token or the next document is tokenized as if the input ended there.
        is_segment_start, in_added_token = np.zeros((2, len(data) + 1), bool)
        is_segment_start[offsets] = True
        for start, end in (
            match.span()
            for pattern in self._added
            for match in pattern.finditer(raw_bytes)
        ):
            is_segment_start[start], in_added_token[start + 1 : end] = True, True

        is_whitespace = classes <= _OTHER_WHITE
        is_known = classes != _UNSURE
        ends_whitespace_run = (
            is_whitespace[:-1]
            & ~is_whitespace[1:]
            & ~is_segment_start[:-1][is_char_start][1:]
        )
        split_mask = np.zeros(len(classes), bool)
        split_mask[1:] = ~is_whitespace[:-1] & (
            is_whitespace[1:]
            | is_known[:-1] & is_known[1:] & (classes[:-1] != classes[1:])
        )
        split_mask[:-1] |= ends_whitespace_run
        split_mask[1:] |= ends_whitespace_run & (classes[:-1] != _SPACE)
        is_boundary = np.zeros(len(data), bool)
        is_boundary[is_char_start] = split_mask
        return split_at_boundaries(data, offsets, is_boundary & ~in_added_token[:-1])
