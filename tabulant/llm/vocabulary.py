"""Byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import count
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    flatten,
    lit,
    regexp_extract_all,
    transform,
    when,
)
from tokenizers import Tokenizer

# Standard byte-level BPE regex, with placeholders for the letter, number and whitespace classes.
_PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Code point ranges with newer Unicode letters and numbers that older JVMs do not recognize.
_EXPANDING_UNICODE_RANGES = (
    (0x800, 0xD800),
    (0xE000, 0x10000),
    (0x10000, 0x20000),
    (0x20000, 0x40000),
)


class ByteLevelVocabulary:
    """Pre-tokenizes text into words that BPE merges never cross, and maps token IDs to bytes."""

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        _check_supported(json.loads(self.definition))
        self._tokenizer = Tokenizer.from_str(self.definition)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )

    def words(self, text: Column) -> Column:
        """Split ``text`` losslessly into words. Each added token is a separate word."""
        pattern = lit(self._split_pattern())
        plain_words = regexp_extract_all(text, pattern, 0)
        if not self._added:
            return plain_words
        added_pattern = "|".join(
            "".join(map(_escape_code_point, token)) for token in self._added
        )
        parts = regexp_extract_all(
            text, lit(rf"(?s){added_pattern}|.+?(?={added_pattern}|\z)"), 0
        )
        words = transform(
            parts,
            lambda part: when(part.isin(self._added), array(part)).otherwise(
                regexp_extract_all(part, pattern, 0)
            ),
        )
        return when(text.rlike(added_pattern), flatten(words)).otherwise(plain_words)

    def pieces(self) -> Iterator[tuple[int, bytes]]:
        """Yield each token ID with its decoded bytes."""
        # Printable non-space bytes map to themselves; the rest map to code points from 256 up.
        extra_code_points = count(256)
        char_to_byte = {
            chr(
                byte
                if chr(byte).isprintable() and byte != 32
                else next(extra_code_points)
            ): byte
            for byte in range(256)
        }
        for token, token_id in self._tokenizer.get_vocab().items():
            is_byte_encoded = all(char in char_to_byte for char in token)
            yield token_id, (
                bytes(map(char_to_byte.get, token))
                if is_byte_encoded
                else token.encode()
            )

    def _split_pattern(self) -> str:
        """Build the Java regex, adding the newer Unicode letters and numbers in ``tokenizers``."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        char_classes = {"a": r"a-z\p{L}", "1": r"\p{N}"}
        for first, stop in _EXPANDING_UNICODE_RANGES:
            chars = "".join(map(chr, range(first, stop)))
            char_ranges = [
                (chars[start], chars[end - 1])
                for _, (start, end) in pre_tokenize(chars)
            ]
            for example in char_classes:
                matching_ranges = (
                    r for r in char_ranges if len(pre_tokenize(example + r[1])) == 1
                )
                if members := "".join(
                    f"{_escape_code_point(low)}-{_escape_code_point(high)}"
                    for low, high in matching_ranges
                ):
                    char_classes[
                        example
                    ] += f"[{_escape_code_point(chars[0])}-{_escape_code_point(chars[-1])}&&[{members}]]"
        return _PRETOKENIZE_PATTERN.format(
            L=char_classes["a"], N=char_classes["1"], S=r"\p{IsWhite_Space}"
        )


def _escape_code_point(char: str) -> str:
    return rf"\x{{{ord(char):X}}}"


def _check_supported(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        definition["model"]["type"] != "BPE"
        or definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "The file must hold byte-level BPE with the usual split and no normalizer"
        )
