import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulant.llm.queries import secret_findings
from tabulant.llm.secrets import SECRET_KINDS, find_secrets, scan_secrets
from tests.llm.texts import LONG_TEXT, assert_rows_preserved
from tests.support import count_shuffles

# All credentials in this file are fake test values.
SECRET = b'password = "not+a/real=one"'
PADDED = b"some words " * 30 + SECRET + b" more words" * 30

ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = {
    "assign": (ASSIGNMENT, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
ENCODERS = {
    "url": lambda data: quote(data, safe="").encode(),
    "unicode": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "html": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "utf-16": lambda data: data.decode().encode("utf-16-le"),
    "base64": base64.b64encode,
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "zstd": zstandard.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def found(text, budget=2**20):
    return find_secrets(text if isinstance(text, bytes) else text.encode(), budget)


def test_query_matches_reference_regexes(spark, data_dir, sample):
    result = secret_findings(spark, data_dir)
    assert count_shuffles(result) == 0
    rows = result.collect()
    assert len(rows) == len(sample) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(sample[row.doc_id]["text"])
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


FRAGMENTS = [
    "ToKen",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    "AKIA",
    "ABCDEFGH",
    "0123456789ab",
    "é",
]


@given(
    st.lists(st.sampled_from([*FRAGMENTS, "%3D", "\\", "\n", "&amp;", "​"])).map(
        "".join
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_plaintext_spans_are_always_reported(text):
    assert [
        secret[:3] for secret in found(text) if not secret.encodings
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "layers",
    [
        "url",
        "unicode",
        "html",
        "url url url",
        "base64 " * 12,
        "base64 utf-16",
        "base64 zlib",
        "base64 bzip2",
        "base64 xz gzip",
        "unicode base64 zstd html",
        "html base64 gzip base64 url",
    ],
)
def test_decodes_nested_encodings(layers):
    payload = PADDED
    for layer in reversed(layers.split()):
        payload = ENCODERS[layer](payload)
    secrets = [
        secret
        for secret in found(f"é€ {payload.decode()} end")
        if secret.kind == "assign"
    ]
    assert secrets and all(3 <= s.start < s.end <= 3 + len(payload) for s in secrets)
    assert all(secret.encodings[0] == layers.split()[0] for secret in secrets)


@pytest.mark.parametrize(
    "before, encoded, after",
    [
        ("é %20 ", "token%3A%20abc%64ef", "%20x"),
        ("é ", "token%253Dabcdef", " x"),
        ('{"a": "\\"', 'secret\\": \\"abcdef', '\\""}'),
        ("é ", "ｔｏ​ｋｅｎ＝abcdef", " x"),
        ("é ISEh", "dG9rZW49YWJjZGVm", "ISEh"),
        ("a/ISEh", "dG9rZW49YWJjZGVm", "ISEh"),
        ("ISEh" * 17, "dG9rZW49\r\nYWJjZGVm", "ISEh"),
    ],
)
def test_spans_map_to_offsets_in_encoded_text(before, encoded, after):
    text = before + encoded + after
    assert [text[secret.start : secret.end] for secret in found(text)] == [encoded]


def test_search_terminates_when_decoding_is_a_no_op():
    assert found("&unknown; and a%zz") == []


@pytest.mark.parametrize("compression", ["gzip", "zstd", "bzip2", "xz"])
def test_reports_decompression_bomb(compression):
    bomb = base64.b64encode(ENCODERS[compression](b" " * 20_000_000))
    assert "undecoded" in {secret.kind for secret in found(bomb)}


def test_finds_secret_in_truncated_stream():
    stream = gzip.compress(PADDED + LONG_TEXT.encode())
    assert [secret.kind for secret in found(base64.b64encode(stream[:900]))] == [
        "assign"
    ]


def test_handles_edge_case_rows_and_empty_input(awkward, no_documents, documents):
    result = scan_secrets(awkward)
    assert_rows_preserved(result)
    assert all(row.secrets == [] for row in result.collect())
    assert scan_secrets(no_documents).count() == 0
    (secret,) = scan_secrets(documents([f"{LONG_TEXT} AKIA{'X' * 16}"])).first().secrets
    assert secret == ("access", len(LONG_TEXT) + 1, len(LONG_TEXT) + 21, [])
