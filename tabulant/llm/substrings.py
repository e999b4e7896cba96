"""Exact substring deduplication of a corpus using suffix arrays.

No machine holds a suffix array of the whole corpus. Instead, every window of ``min_bytes`` gets a
content-defined anchor, so identical windows share the same anchor. The text segments around each
repeated anchor are grouped into a bucket. A per-bucket suffix array makes identical windows
adjacent, and a byte comparison confirms the matches.

A window with a repeated anchor is treated as a duplicate unless its bucket shows it is unique. A
unique window occurs exactly once in the corpus, so results are never joined back to a large group
of duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tabulant.functions.columns import bind
from tabulant.llm.documents import (
    keyed_texts,
    limit_arrow_batches,
    text_bytes,
    with_findings,
)
from tabulant.llm.kernels.anchors import anchor_bytes, find_anchored_runs
from tabulant.llm.kernels.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slices_by_size,
)
from tabulant.llm.kernels.suffix_array import suffix_arrays
from tabulant.operators.joins import broadcast_if_small, lookup_join
from tabulant.workspace import materialize, setting

BUCKET_BYTES = 16 * 1024

_RETRY_CHANGED_SHUFFLES = (
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch"
)
_SPLIT_FACTOR = 6
_SORT_BATCH_BYTES = 1024**2
_COMPARE_BATCH_BYTES = 4 * 1024**2
_KEY_COLUMNS = ("doc_id", "text_hash")
_RUNS_SCHEMA = (
    "doc_id long, text_hash long, anchor long, salt int, recurs boolean,"
    " start int, windows int, lead int, copies int"
)
_CLEARED_SPANS_SCHEMA = "doc_id long, text_hash long, start long, end long"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"kept": pa.binary(), "removed_spans": pa.list_(_SPAN_TYPE)})


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove duplicate substrings, adding ``removed_spans`` and the remaining bytes as ``kept``.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` that also
    occurs at another position, in the same row or another. All occurrences are removed, including
    those in duplicate rows. Spans are maximal, use zero-based, end-exclusive byte offsets, and may
    split a multi-byte character. Null text yields no bytes and no spans. ``bucket_bytes`` limits
    the text per suffix array; it only affects how the work is partitioned.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string has one byte or more")
    limit_arrow_batches(docs.sparkSession)
    texts = keyed_texts(docs)
    # Salts depend on row order, which can change when a task is retried.
    with setting(docs.sparkSession, _RETRY_CHANGED_SHUFFLES, "true"):
        candidates = materialize(_find_candidate_runs(texts, min_bytes))
    buckets = _group_bounded_buckets(
        _extract_run_texts(texts, candidates, min_bytes), min_bytes, bucket_bytes
    )
    unique_ranges = buckets.mapInArrow(
        lambda batches: _find_unique_ranges(batches, min_bytes), _CLEARED_SPANS_SCHEMA
    )

    candidate_ranges = candidates.select("document.*", inline("runs")).select(
        *_KEY_COLUMNS,
        "start",
        (col("start") + col("windows") * col("copies")).alias("end"),
    )
    remove_spans_udf = arrow_udf(
        lambda text, deltas: _remove_duplicate_spans(text, deltas, min_bytes),
        from_arrow_type(_RESULT_TYPE),
    )
    boundaries = materialize(
        _find_duplicate_boundaries(candidate_ranges, unique_ranges)
    )
    return with_findings(
        docs, boundaries, lambda deltas: remove_spans_udf(text_bytes(), deltas)
    )


def _find_candidate_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """Return (document, runs) with the runs of windows whose anchor occurs more than once."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = find_anchored_runs(*flatten_bytes(batch["text"]), window_size)
            # Salt anchors repeated within the batch; one row keeps salt 0 to match other batches.
            order = np.argsort(runs.anchor, kind="stable")
            _, sizes = find_runs(runs.anchor[order])
            int_fields = ("start", "windows", "lead", "copies")
            yield pa.record_batch(
                {
                    **dict(
                        zip(
                            _KEY_COLUMNS,
                            batch["document"].take(runs.row[order]).flatten(),
                        )
                    ),
                    "anchor": runs.anchor[order],
                    "salt": concat_ranges(np.zeros_like(sizes), sizes).astype(np.int32),
                    "recurs": sizes.repeat(sizes) * runs.copies[order] > 1,
                    **{
                        name: getattr(runs, name)[order].astype(np.int32)
                        for name in int_fields
                    },
                }
            )

    return (
        texts.mapInArrow(compute_anchors, _RUNS_SCHEMA)
        .withColumn("uses", expr("count(*) OVER (PARTITION BY anchor, salt)"))
        .where(col("recurs") | (col("uses") > 1))
        .groupBy(struct(*_KEY_COLUMNS).alias("document"))
        .agg(
            collect_set(struct("anchor", "start", "windows", "lead", "copies")).alias(
                "runs"
            )
        )
    )


def _extract_run_texts(
    texts: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    """Extract the text of each candidate run, using its anchor as the bucket key."""

    def extract_segment(text: Column, run: Column) -> Column:
        return struct(
            run.anchor.alias("bucket"),
            substring(text, run.start + 1, run.windows + window_size - 1).alias(
                "piece"
            ),
            *(run[name].alias(name) for name in ("lead", "copies", "start")),
        )

    segments = bind(
        col("text"),
        lambda text: transform("runs", lambda run: extract_segment(text, run)),
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), "document")
    return candidate_texts.select("document.*", inline(segments))


def _group_bounded_buckets(
    segments: DataFrame, window_size: int, bucket_bytes: int
) -> DataFrame:
    """Collect distinct segments into one row per bucket, splitting buckets over ``bucket_bytes``.

    Buckets in which every segment is duplicated contain no unique windows and are dropped.
    """
    bounded_dfs = []
    bin_width = window_size - anchor_bytes(window_size) + 1
    while True:
        # The location only matters for unique segments, where min() sees a single row.
        segments = materialize(
            segments.groupBy("bucket", "piece", "lead").agg(
                F.sum("copies").alias("copies"),
                *(F.min(c).alias(c) for c in (*_KEY_COLUMNS, "start")),
            )
        )
        oversized_buckets = materialize(
            segments.groupBy("bucket")
            .agg(F.sum(F.length("piece")).alias("crowd"))
            .where(col("crowd") > max(bucket_bytes, 2 * window_size))
        )
        if bin_width == 1 or oversized_buckets.isEmpty():
            break
        segments = lookup_join(segments, oversized_buckets, "bucket")
        bounded_dfs.append(segments.where(col("crowd").isNull()).drop("crowd"))
        bin_width = math.ceil(bin_width / _SPLIT_FACTOR)
        segments = _split_by_anchor_offset(
            segments.where(col("crowd").isNotNull()), window_size, bin_width
        )
    return (
        reduce(DataFrame.unionByName, bounded_dfs, segments)
        .groupBy("bucket")
        .agg(
            collect_list(struct(*_KEY_COLUMNS, "start", "copies", "piece")).alias(
                "pieces"
            ),
            F.sum(F.length("piece")).alias("bytes"),
            F.min("copies").alias("fewest_copies"),
        )
        .where(col("fewest_copies") == 1)
        .select("pieces", "bytes")
        .sortWithinPartitions("bytes")
    )


def _split_by_anchor_offset(
    segments: DataFrame, window_size: int, bin_width: int
) -> DataFrame:
    """Bin windows by anchor offset, with ``bin_width`` offsets per bin.

    All windows in a bin share ``window_size - bin_width + 1`` bytes around the anchor. These are
    hashed into the new bucket key, so identical windows stay together. At a bin width of 1, only
    identical windows share a bucket.
    """
    lead, bin_start = col("lead"), col("nearest")
    last_lead = lead - (F.length("piece") - window_size)
    new_lead = least(lead, bin_start + bin_width - 1)
    length = new_lead - greatest(last_lead, bin_start) + window_size
    bin_starts = sequence(last_lead - last_lead % bin_width, lead, lit(bin_width))
    shared_bytes = substring(
        "piece", lead - bin_start + 1, lit(window_size - bin_width + 1)
    )
    return segments.withColumn("nearest", explode(bin_starts)).select(
        *_KEY_COLUMNS,
        xxhash64(shared_bytes, bin_start).alias("bucket"),
        substring("piece", lead - new_lead + 1, length).alias("piece"),
        new_lead.alias("lead"),
        "copies",
        (col("start") + lead - new_lead).alias("start"),
    )


def _find_unique_ranges(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the start-offset ranges of unique windows, given one complete bucket per row."""
    for batch in batches:
        sizes = batch["bytes"].to_numpy()
        for chunk in slices_by_size(sizes, _SORT_BATCH_BYTES):
            segments = pc.list_flatten(batch["pieces"][chunk])
            data, offsets = flatten_bytes(segments.field("piece"))
            counts = np.diff(offsets) - window_size + 1
            starts = concat_ranges(offsets[:-1], counts)
            is_duplicate = _has_duplicate_window(
                data, lengths_to_offsets(sizes[chunk]), starts, window_size
            )
            is_duplicate |= (segments.field("copies").to_numpy() > 1).repeat(counts)

            segment_ids = np.arange(len(segments)).repeat(counts)
            run_starts, lengths = find_runs(segment_ids, is_duplicate)
            run_starts, lengths = (
                run_starts[~is_duplicate[run_starts]],
                lengths[~is_duplicate[run_starts]],
            )
            segment_ids = segment_ids[run_starts]
            doc_offsets = (
                segments.field("start").to_numpy()[segment_ids]
                + starts[run_starts]
                - offsets[segment_ids]
            )
            keys = {
                name: segments.field(name).take(segment_ids) for name in _KEY_COLUMNS
            }
            yield pa.record_batch(
                {**keys, "start": doc_offsets, "end": doc_offsets + lengths}
            )


def _has_duplicate_window(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the windows at ``starts`` that equal an adjacent window in suffix order."""
    is_start, is_duplicate = np.zeros((2, len(data)), bool)
    is_start[starts] = True
    suffix_order = suffix_arrays(data, offsets)
    suffix_order = suffix_order[is_start[suffix_order]]
    windows = sliding_window_view(data, window_size)
    batch_size = max(_COMPARE_BATCH_BYTES // window_size, 1)
    for batch_start in range(0, len(suffix_order) - 1, batch_size):
        positions = suffix_order[batch_start : batch_start + batch_size + 1]
        contents = windows[positions]
        equals_next = (contents[:-1] == contents[1:]).all(axis=1)
        is_duplicate[positions[:-1][equals_next]] = is_duplicate[
            positions[1:][equals_next]
        ] = True
    return is_duplicate[starts]


def _find_duplicate_boundaries(
    candidate_ranges: DataFrame, unique_ranges: DataFrame
) -> DataFrame:
    """Return (document, finding) with sorted (position, delta) sweep-line events.

    Each delta is the change in the number of duplicate runs covering a window start.
    """

    def to_deltas(spans: DataFrame, sign: int) -> DataFrame:
        events = (
            struct(
                col(endpoint).cast("long").alias("position"), lit(delta).alias("step")
            )
            for endpoint, delta in (("start", sign), ("end", -sign))
        )
        return spans.select(*_KEY_COLUMNS, inline(array(*events)))

    return (
        to_deltas(candidate_ranges, 1)
        .union(to_deltas(unique_ranges, -1))
        .groupBy(*_KEY_COLUMNS, "position")
        .agg(F.sum("step").alias("step"))
        .where(col("step") != 0)
        .groupBy(struct(*_KEY_COLUMNS).alias("document"))
        .agg(sort_array(collect_list(array("position", "step"))).alias("finding"))
    )


def _remove_duplicate_spans(
    texts: pa.Array, boundaries: pa.Array, window_size: int
) -> pa.Array:
    results = []
    for text, deltas in zip(texts.to_pylist(), boundaries.to_pylist(), strict=True):
        endpoints, depth = [], 0
        for position, delta in deltas or ():
            if depth == 0 and endpoints and position <= endpoints[-1]:
                endpoints.pop()
            elif depth == 0:
                endpoints.append(position)
            depth += delta
            if depth == 0:
                endpoints.append(position - 1 + window_size)
        gaps = [0, *endpoints, len(text)]
        remaining_bytes = b"".join(
            text[start:end] for start, end in zip(gaps[::2], gaps[1::2])
        )
        results.append((remaining_bytes, list(zip(endpoints[::2], endpoints[1::2]))))
    return pa.array(results, _RESULT_TYPE)
