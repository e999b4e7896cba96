"""Decoding of nested encodings, with every decoded byte mapped back to its source span."""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import xxhash
import zstandard

Span = tuple[int, int]

# Minimum budget cost per layer, so that the byte budget also limits the number of layers.
_MIN_LAYER_BYTES = 16

_PERCENT = re.compile(rb"%[0-9A-Fa-f]{2}")
_BACKSLASH = re.compile(
    rb"""\\(?:u([0-9A-Fa-f]{4})|u\{([0-9A-Fa-f]{1,5})\}|U000([0-9A-Fa-f]{5})|x([0-9A-Fa-f]{2})"""
    rb"""|["'/\\])"""
)
_ENTITY = re.compile(rb"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});")
# UTF-8 sequences for full-width ASCII variants and zero-width characters.
_LOOKALIKE = re.compile(
    rb"\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xef\xbb\xbf|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0"
)
_UTF16 = re.compile(rb"(?:[\t\n\r\x20-\x7e]\x00){8,}[\t\n\r\x20-\x7e]?")
# The shortest secret encodes to 16 characters. Long lines may wrap onto the next line.
_BASE64 = re.compile(rb"[\w+/-]{16,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+")
_BASE64_LINE = re.compile(rb"[^\r\n]+")
_URL_SAFE = bytes.maketrans(b"-_", b"+/")
# Magic bytes at the start of each compression format.
_COMPRESSION_MAGIC = {
    "gzip": re.compile(rb"\x1f\x8b\x08"),
    "zlib": re.compile(rb"\x78[\x01\x5e\x9c\xda]"),
    "zstd": re.compile(rb"\x28\xb5\x2f\xfd"),
    "bzip2": re.compile(rb"BZh[1-9]1AY&SY"),
    "xz": re.compile(rb"\xfd7zXZ\x00"),
}
_DECOMPRESSION_ERRORS = (
    zlib.error,
    zstandard.ZstdError,
    lzma.LZMAError,
    OSError,
    EOFError,
)
_INFLATE_STEP = 64
_MAX_DECODER_MEMORY = 128 * 1024**2


@dataclass(frozen=True, slots=True)
class Layer:
    """Bytes decoded from part of the parent layer ``above``; ``locate`` maps spans back to it."""

    data: bytes
    encoding: str = ""
    above: Layer | None = None
    locate: Callable[[int, int], Span] | None = None

    def origin(self, start: int, end: int) -> Span:
        """Return the span of the outermost layer that encodes ``data[start:end]``."""
        layer = self
        while layer.above:
            start, end = layer.locate(start, end)
            layer = layer.above
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings that were decoded to reach this layer, outermost first."""
        layer, encoding_chain = self, []
        while layer.above:
            encoding_chain.append(layer.encoding)
            layer = layer.above
        return encoding_chain[::-1]


def decode_layers(data: bytes, budget: int) -> Iterator[tuple[Layer, bool]]:
    """Yield (layer, is_complete) for ``data`` and every layer that can be decoded from it.

    Layers are decoded breadth-first, with no depth limit, until no new ones appear. They are
    deduplicated by source span and content, which prevents cycles. Once ``budget`` bytes have been
    decoded, as with a decompression bomb, layers with content left to decode are marked incomplete.
    """
    pending = deque([Layer(data)])
    seen = {((0, len(data)), xxhash.xxh3_128_digest(data))}
    while pending:
        layer, is_complete = pending.popleft(), True
        for child in _decode_child_layers(layer, lambda: budget):
            if not child.data:
                continue
            budget -= max(len(child.data), _MIN_LAYER_BYTES)
            if budget < 0:
                is_complete = False
                break
            dedup_key = child.origin(0, len(child.data)), xxhash.xxh3_128_digest(
                child.data
            )
            if dedup_key not in seen:
                seen.add(dedup_key)
                pending.append(child)
        yield layer, is_complete


def _decode_child_layers(
    layer: Layer, get_remaining_budget: Callable[[], int]
) -> Iterator[Layer]:
    data = layer.data
    yield from _unescaped_layers(
        layer, "url", _PERCENT, lambda match: binascii.a2b_hex(match[0][1:])
    )
    yield from _unescaped_layers(layer, "unicode", _BACKSLASH, _unescape)
    yield from _unescaped_layers(
        layer, "html", _ENTITY, lambda m: html.unescape(m[0].decode()).encode()
    )
    if not data.isascii():
        yield from _unescaped_layers(layer, "unicode", _LOOKALIKE, _normalize_to_ascii)
    if b"\x00" in data:
        for match in _UTF16.finditer(data):
            yield Layer(
                match[0][::2], "utf-16", layer, _utf16_span_mapper(match.start())
            )
    for match in _BASE64.finditer(data):
        yield from _base64_layers(layer, match)
    for encoding, magic in _COMPRESSION_MAGIC.items():
        for match in magic.finditer(data):
            stream = memoryview(data)[match.start() :]
            decompressed, consumed = _inflate(
                encoding, stream, max(get_remaining_budget(), 0) + 1
            )
            yield Layer(
                decompressed,
                encoding,
                layer,
                _fixed_span_mapper(match.start(), match.start() + consumed),
            )


def _unescape(match: re.Match) -> bytes:
    if match.lastindex is None:
        return match[0][1:]
    code = int(match[match.lastindex], 16)
    return (
        bytes([code])
        if match[0].startswith(b"\\x")
        else chr(code).encode(errors="replace")
    )


def _normalize_to_ascii(match: re.Match) -> bytes:
    return unicodedata.normalize("NFKC", match[0].decode()).encode("ascii", "ignore")


def _utf16_span_mapper(offset: int) -> Callable[[int, int], Span]:
    return lambda start, end: (offset + 2 * start, offset + 2 * end - 1)


def _fixed_span_mapper(start: int, end: int) -> Callable[[int, int], Span]:
    return lambda *_: (start, end)


def _unescaped_layers(
    layer: Layer,
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[re.Match], bytes],
) -> Iterator[Layer]:
    """Yield an unescaped layer for each line that contains escape sequences."""
    data, position = layer.data, 0
    while first_match := pattern.search(data, position):
        position = data.rfind(b"\n", 0, first_match.start()) + 1
        end = data.find(b"\n", first_match.end()) % (len(data) + 1)
        line = _MappedBuffer()
        for match in pattern.finditer(data, first_match.start(), end):
            line.add(data[position : match.start()], position)
            line.add(decode(match), *match.span())
            position = match.end()
        line.add(data[position:end], position)
        position = end
        yield Layer(bytes(line.data), encoding, layer, line.locate)


def _base64_layers(layer: Layer, match: re.Match) -> Iterator[Layer]:
    """Decode a base64 match at each of four alignments, since it may start with unrelated text."""
    buffer = _MappedBuffer()
    for line in _BASE64_LINE.finditer(layer.data, *match.span()):
        buffer.add(line[0], line.start())
    encoded = buffer.data.translate(_URL_SAFE)
    for offset in range(min(4, len(encoded) - 15)):

        def locate(start: int, end: int, offset: int = offset) -> Span:
            return buffer.locate(offset + 4 * start // 3, offset + (4 * end + 2) // 3)

        valid_end = len(encoded) - ((len(encoded) - offset) % 4 == 1)
        yield Layer(
            binascii.a2b_base64(encoded[offset:valid_end] + b"=="),
            "base64",
            layer,
            locate,
        )


def _inflate(encoding: str, stream: memoryview, limit: int) -> tuple[bytes, int]:
    """Return up to about ``limit`` decompressed bytes and the number of input bytes consumed.

    For a truncated or corrupt stream, return the output produced before the error.
    """
    decoder = {
        "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
        "zlib": zlib.decompressobj,
        "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
        "bzip2": bz2.BZ2Decompressor,
        "xz": lambda: lzma.LZMADecompressor(memlimit=_MAX_DECODER_MEMORY),
    }[encoding]()
    decompressed, consumed = bytearray(), 0
    try:
        while consumed < len(stream) and len(decompressed) < limit and not decoder.eof:
            chunk = stream[consumed : consumed + _INFLATE_STEP]
            consumed += len(chunk)
            # The zstd decoder takes no output limit, but a chunk this small expands to 2 MB at most.
            limit_args = () if encoding == "zstd" else (limit - len(decompressed),)
            decompressed += decoder.decompress(chunk, *limit_args)
    except _DECOMPRESSION_ERRORS:
        return bytes(decompressed), consumed
    return bytes(decompressed), consumed - len(decoder.unused_data)


class _MappedBuffer:
    """A byte buffer that tracks the source span of each copied or decoded segment."""

    def __init__(self) -> None:
        self.data = bytearray()
        self._starts: list[int] = []
        self._sources: list[tuple[int, int | None]] = []

    def add(
        self, segment: bytes, source_start: int, source_end: int | None = None
    ) -> None:
        """Append a segment copied verbatim or, if ``source_end`` is given, decoded from that span."""
        if segment:
            self._starts.append(len(self.data))
            self._sources.append((source_start, source_end))
            self.data += segment

    def locate(self, start: int, end: int) -> Span:
        """Return the source span that produced ``data[start:end]``."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> Span:
        segment_idx = bisect_right(self._starts, position) - 1
        start, end = self._sources[segment_idx]
        if end is not None:
            return start, end
        start += position - self._starts[segment_idx]
        return start, start + 1
