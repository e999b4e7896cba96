"""Synthetic text data and helpers for the tests."""

import random
import re

SYLLABLES = {
    "aa": ("ka", "ti", "no", "su", "me", "ra", "yo", "shi", "ko", "wa"),
    "bb": ("sch", "ber", "ung", "keit", "ö", "pf", "lich", "ein", "zu", "ach"),
    "cc": ("да", "ни", "ко", "ро", "ве", "ст", "ли", "му", "же", "по"),
}


def generate_prose(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, where the shortest words are the most frequent."""
    rng = random.Random(seed)

    def random_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 1, 2, 3, 4, 4))))

    sentences = (
        " ".join(random_word() for _ in range(min(10, num_words - i)))
        for i in range(0, num_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


LONG_TEXT = generate_prose(1, 40_000)

# (doc_id, text, lang): nulls in each column, blank and very long texts, duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (0, None, "aa"),
    (1, "", None),
    (2, " \t\r\n\x0b\x0c\n", "aa"),
    (3, LONG_TEXT, "aa"),
    (4, "x" * 20_000, "aa"),
    (5, generate_prose(5, 80), "aa"),
    (5, generate_prose(5, 80), "aa"),
    (6, generate_prose(6, 80, "bb"), "bb"),
    (6, generate_prose(7, 80, "bb"), "bb"),
    (None, generate_prose(8, 80), None),
    (None, generate_prose(9, 80), "aa"),
    (None, None, None),
    (-7, "Ünï cödé İ ſ \U0001f600\x00   1234 <|endoftext|> it's", "zz"),
]
CONFLICTING_COLUMN_NAMES = (
    "document",
    "Result",
    "finding",
    "row",
    "key",
    "copy",
    "words",
    "count",
    "start",
    "block",
    "ids",
    "digest",
    "a.b c",
)


def assert_rows_preserved(result) -> None:
    """Assert that each edge-case row appears exactly once with its extra columns unchanged."""
    rows = result.collect()
    assert sorted(repr(row.doc_id) for row in rows) == sorted(
        repr(row[0]) for row in EDGE_CASE_ROWS
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
