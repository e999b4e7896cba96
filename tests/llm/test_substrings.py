import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulant.llm.kernels.anchors import find_anchored_runs
from tabulant.llm.kernels.arrays import flatten_bytes
from tabulant.llm.kernels.suffix_array import suffix_arrays
from tabulant.llm.queries import repeated_string_removal
from tabulant.llm.substrings import remove_repeated_strings
from tabulant.operators import joins
from tests.llm.texts import assert_rows_preserved, generate_prose
from tests.support import assert_rows

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 2, 255]), max_size=80).map(bytes)
text_lists = st.lists(
    small_alphabet_bytes | st.binary() | small_alphabet_bytes.map(lambda b: b[:4] * 20),
    min_size=1,
)


def brute_force_deduplicate(texts, min_length):
    """Remove repeated substrings and yield each text's remaining bytes and removed spans."""
    counts = Counter(
        hash(t[i : i + min_length])
        for t in texts
        for i in range(len(t) - min_length + 1)
    )
    for text in texts:
        removed_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[hash(text[i : i + min_length])] > 1:
                removed_mask[i : i + min_length] = b"\1" * min_length
        remaining = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield remaining, [match.span() for match in re.finditer(b"\1+", removed_mask)]


def assert_equals_brute_force(result, min_length):
    rows = result.collect()
    expected = brute_force_deduplicate(
        [(row.text or "").encode() for row in rows], min_length
    )
    assert [(row.kept, row.removed_spans) for row in rows] == list(expected)


@given(text_lists)
@settings(deadline=None, database=None)
def test_suffix_arrays_match_naive_sort(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    orders = (sorted(range(len(text)), key=lambda i: text[i:]) for text in texts)
    expected = [offset + i for offset, order in zip(offsets, orders) for i in order]
    assert suffix_arrays(data, offsets).tolist() == expected


@given(text_lists, st.integers(1, 30))
@settings(deadline=None, database=None)
def test_each_window_has_one_content_defined_anchor(texts, window):
    runs = find_anchored_runs(*flatten_bytes(pa.array(texts, pa.binary())), window)
    anchors, covered = {}, []
    for row, anchor, start, num_windows, anchor_offset, num_copies in zip(*runs):
        for i in range(num_windows * num_copies):
            content = texts[row][start + i :][:window]
            selected = (anchor, anchor_offset - i % num_windows)
            assert anchors.setdefault(content, selected) == selected
            covered.append((row, start + i))
    assert covered == [
        (r, i) for r, t in enumerate(texts) for i in range(len(t) - window + 1)
    ]


def test_query_matches_brute_force(spark, data_dir, sample):
    texts = [doc["text"].encode() for doc in sample.values()]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, (remaining, spans) in zip(
            sample, texts, brute_force_deduplicate(texts, 200)
        )
    ]
    assert_rows(repeated_string_removal(spark, data_dir), expected)


def test_min_length_is_exact_and_matches_do_not_span_documents(documents):
    text_a, text_b, text_c = (generate_prose(seed, 100) for seed in range(3))
    texts = [
        f"<{text_a[:200]}>",
        f"é{text_a[:200]}!",
        f"<{text_b[:199]}>",
        f"({text_b[:199]})",
    ]
    texts += [text_c[:150], text_c[150:300], text_c[:300], "a" * 201, "b" * 200]
    result = remove_repeated_strings(documents(texts)).orderBy("doc_id").collect()
    expected_spans = [[(1, 201)], [(2, 202)], [], [], [], [], [], [(0, 201)], []]
    assert [row.removed_spans for row in result] == expected_spans


def test_matches_brute_force_with_split_buckets_and_shuffle_joins(
    documents, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    passage = generate_prose(0, 20)

    def random_noise():
        return "".join(rng.choices("abé", k=rng.randrange(50)))

    texts = [
        random_noise() + passage[rng.randrange(60) : rng.randrange(110)]
        for _ in range(300)
    ]
    texts = [
        text + random_noise() + random_noise()[:3] * rng.randrange(25) for text in texts
    ]
    result = remove_repeated_strings(
        documents(texts).repartition(3), 40, bucket_bytes=100
    )
    assert_equals_brute_force(result, 40)


def test_handles_edge_case_rows(awkward):
    result = remove_repeated_strings(awkward)
    assert_rows_preserved(result)
    assert_equals_brute_force(result, 200)


def test_handles_empty_input_and_rejects_zero_length(no_documents):
    assert remove_repeated_strings(no_documents).count() == 0
    with pytest.raises(ValueError, match="one byte"):
        remove_repeated_strings(no_documents, 0)
