"""Detect credentials in documents, including inside nested encodings and compressed data."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

from tabulant.llm.documents import limit_arrow_batches, text_bytes, with_fields
from tabulant.llm.kernels.decoding import decode_layers

SECRET_KINDS = ("assign", "access", "hex", "undecoded")

# Matched against ASCII-lowercased text.
_ASSIGNMENT = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([a-z0-9+/_.=-]+)"""
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX_KEY = re.compile(rb"[0-9a-f]{24,}")

_BUDGET_PER_BYTE = 16
_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encodings": pa.list_(pa.string()),
        }
    )
)


class Secret(NamedTuple):
    """A detected secret, with its span as zero-based code point offsets and its encoding layers."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def scan_secrets(docs: DataFrame, max_decoded_bytes: int = 32 * 1024**2) -> DataFrame:
    """Add a ``secrets`` array of (kind, start, end, encodings), sorted by start and then kind.

    The kinds are ``assign`` (a password, secret, token or API key assigned a value of at least six
    characters; the span includes the name), ``access`` (a cloud access key) and ``hex`` (at least
    24 hex digits). URL, backslash and HTML escapes, homoglyphs, UTF-16, base64 and compression are
    decoded in any order and to any depth. An encoded secret's span covers the source characters
    that encode it, and ``encodings`` lists its layers. The list is empty for plaintext secrets.

    Decoded output is limited to ``max_decoded_bytes`` plus 16 times the size of the text. Content
    that exceeds the limit, such as a decompression bomb, is reported with the kind ``undecoded``
    rather than skipped. Null and empty texts have no secrets.
    """
    limit_arrow_batches(docs.sparkSession)

    @arrow_udf(from_arrow_type(_SECRETS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        findings = (find_secrets(text, max_decoded_bytes) for text in texts.to_pylist())
        return pa.array(
            ([tuple(secret) for secret in secrets] for secrets in findings),
            _SECRETS_TYPE,
        )

    return with_fields(docs, struct(scan(text_bytes()).alias("secrets")))


def find_secrets(text: bytes, max_decoded_bytes: int) -> list[Secret]:
    """Find secrets in a UTF-8 text. If a span matches in several layers, report the outermost."""
    encodings_by_span: dict[tuple[int, int, int], list[str]] = {}
    for layer, fully_decoded in decode_layers(
        text, max_decoded_bytes + _BUDGET_PER_BYTE * len(text)
    ):
        spans = list(_find_plaintext_secrets(layer.data))
        if not fully_decoded:
            spans.append(("undecoded", 0, len(layer.data)))
        for kind, *span in spans:
            start, end = layer.origin(*span)
            encodings_by_span.setdefault(
                (start, SECRET_KINDS.index(kind), end), layer.encodings()
            )
    if not encodings_by_span:
        return []
    (continuation_offsets,) = (np.frombuffer(text, np.uint8) >> 6 == 0b10).nonzero()

    def to_code_point_offset(byte_offset: int) -> int:
        return byte_offset - int(continuation_offsets.searchsorted(byte_offset))

    return [
        Secret(
            SECRET_KINDS[kind_index],
            to_code_point_offset(start),
            to_code_point_offset(end),
            encodings,
        )
        for (start, kind_index, end), encodings in sorted(encodings_by_span.items())
    ]


def _find_plaintext_secrets(data: bytes) -> Iterator[tuple[str, int, int]]:
    for match in _ASSIGNMENT.finditer(data.lower()):
        if len(match[1]) >= _MIN_VALUE_LENGTH:
            yield "assign", *match.span()
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX_KEY)):
        for match in pattern.finditer(data):
            yield kind, *match.span()
