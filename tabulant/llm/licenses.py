"""Detect license texts and notices in documents using only Spark SQL.

Each document is split into windows of three-word shingles with 50% overlap, and each window is
hashed into MinHash LSH bands. Joining those bands to an index of all template windows yields
candidates, which are verified by exact shingle containment in the surrounding text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tabulant.functions.columns import bind, evaluate_once
from tabulant.llm.documents import (
    document_key,
    text_or_empty,
    with_fields,
    with_findings,
)
from tabulant.llm.license_templates import COMMON_TEMPLATES, Template
from tabulant.operators.joins import lookup_join
from tabulant.sources.tables import create_local_df
from tabulant.workspace import materialize

SHINGLE_WORDS = 3

# (shingles per window, hashes per band). Wide windows and longer bands produce fewer false
# positives, but short notices can only fill a narrow window.
_NARROW, _WIDE = (4, 1), (12, 2)
_PASSAGE_STRIDE = 2048
_SHINGLE_BUCKETS = 64


@dataclass(frozen=True)
class BandingConfig:
    """MinHash LSH banding parameters for one window size."""

    window: int
    rows: int
    bands: int

    @classmethod
    def reaching(
        cls, probability: float, similarity: float, window: int, rows: int
    ) -> BandingConfig:
        """Return the config with the fewest bands that meets the target collision probability."""
        miss_prob = 1 - similarity**rows
        return cls(
            window,
            rows,
            math.ceil(math.log(1 - probability, miss_prob)) if miss_prob else 1,
        )

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two windows with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def min_window_similarity(num_shingles: int, window: int, containment: float) -> float:
    """Return a lower bound on the best Jaccard similarity between copy and template windows.

    Assumes the copy retains a ``containment`` fraction of the template's shingles after word
    substitutions and has any alignment to the window boundaries. At least one window loses no more
    than the average number of shingles.
    """
    max_missing = math.floor(round((1 - containment) * num_shingles, 9))
    step = window // 2
    width = min(window, num_shingles)
    min_overlap = min(width, (num_shingles + step + 1) // 2)
    disjoint_windows = max((num_shingles - step + 1) // window, 1)
    shared = max(min_overlap - max_missing // disjoint_windows, 1)
    return shared / (window + width - shared)


def bands_needed(
    banding: BandingConfig, num_shingles: int, containment: float, probability: float
) -> int:
    """Return the number of bands needed to retrieve a template copy with the given probability.

    At least half of a copy's disjoint windows lose at most twice the average number of shingles,
    and each can collide independently. Long templates therefore need few bands, which keeps their
    index size and candidate count small.
    """
    window = banding.window
    disjoint_windows = (num_shingles - window // 2 + 1) // window
    if disjoint_windows < 2:
        return banding.bands
    shared = (
        window
        - math.floor(round(2 * (1 - containment) * num_shingles, 9)) // disjoint_windows
    )
    if shared < 1:
        return banding.bands
    required = BandingConfig.reaching(
        probability, shared / (2 * window - shared), window, banding.rows
    )
    return min(math.ceil(required.bands / (disjoint_windows // 2)), banding.bands)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_containment: float = 0.8,
    min_probability: float = 0.999,
) -> DataFrame:
    """Add ``license_matches`` and their sorted, distinct ``licenses`` to every row.

    Text is tokenized into lowercase alphanumeric words. A template matches when a span of text, up
    to about four times its length, contains at least ``min_containment`` of its distinct shingles.
    The band count is chosen to retrieve such a match with at least ``min_probability``.

    Each match is (first_word, end_word, license, containment), with zero-based word offsets and an
    exclusive end. Only the best match per template is reported, with ties broken by earliest
    position, and it is dropped if it overlaps a better match from another template. Null and empty
    texts produce empty arrays. Raises ``ValueError`` if a template has fewer than three words.
    """
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    catalog = create_local_df(
        docs.sparkSession, rows, "template int, license string, text string"
    )
    catalog = catalog.select("template", "license", _tokenize().alias("words"))
    catalog = materialize(catalog.withColumn("length", size("words")))
    lengths = [row.length for row in catalog.select("length").collect()]
    if min(lengths, default=0) < SHINGLE_WORDS:
        raise ValueError(f"Templates are needed, each of {SHINGLE_WORDS} words or more")

    min_wide_length = 2 * _WIDE[0]
    candidates = []
    for (window, rows_per_band), group_lengths in (
        (_NARROW, {length for length in lengths if length < min_wide_length}),
        (_WIDE, {length for length in lengths if length >= min_wide_length}),
    ):
        if group_lengths:
            similarity = min(
                min_window_similarity(n - SHINGLE_WORDS + 1, window, min_containment)
                for n in group_lengths
            )
            banding = BandingConfig.reaching(
                min_probability, similarity, window, rows_per_band
            )
            bands_by_length = {
                n: bands_needed(
                    banding, n - SHINGLE_WORDS + 1, min_containment, min_probability
                )
                for n in group_lengths
            }
            passages = _split_passages(docs, overlap=2 * max(group_lengths) + window)
            bands = create_local_df(
                docs.sparkSession, bands_by_length.items(), "length int, bands int"
            )
            candidates.append(
                _retrieve_candidates(
                    passages, catalog.join(broadcast(bands), "length"), banding
                )
            )

    matches = _verify(
        reduce(DataFrame.union, candidates).distinct(), catalog, min_containment
    )
    return with_findings(
        docs, materialize(_best_matches_per_document(matches)), _build_license_fields
    )


def _tokenize() -> Column:
    return array_remove(split(lower(text_or_empty()), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    starts = sequence(lit(0), greatest(size(words) - SHINGLE_WORDS, lit(0)))
    return transform(
        starts,
        lambda i: concat_ws(" ", *(get(words, i + j) for j in range(SHINGLE_WORDS))),
    )


def _split_passages(docs: DataFrame, overlap: int) -> DataFrame:
    """Split documents into overlapping (document, offset, words) passages to bound row size."""
    step = max(_PASSAGE_STRIDE, 2 * overlap)

    def chunk_words(words: Column) -> Column:
        max_offset = greatest(size(words) - overlap - 1, lit(0))
        return transform(
            sequence(lit(0), max_offset, lit(step)),
            lambda offset: struct(
                offset.alias("offset"),
                F.slice(words, offset + 1, step + overlap).alias("words"),
            ),
        )

    keyed_docs = docs.select(document_key().alias("document"), "text")
    return keyed_docs.select("document", inline(bind(_tokenize(), chunk_words)))


def _hash_bands(texts: DataFrame, banding: BandingConfig, step: int) -> DataFrame:
    """Return one row per band for each window of ``words``, adding ``start``, ``seed`` and ``band``."""
    last_shingle = size("words") - SHINGLE_WORDS
    last_start = greatest(last_shingle - banding.window + step, lit(0))

    def hash_shingle(i: int) -> Column:
        # Pad past the end of the text with the last shingle, which leaves the MinHash unchanged.
        first_word = least(col("start") + i, last_shingle)
        return xxhash64(*(get("words", first_word + j) for j in range(SHINGLE_WORDS)))

    shingle_hashes = {f"shingle_{i}": hash_shingle(i) for i in range(banding.window)}
    minhashes = (
        least(
            *(
                xxhash64(col(name).bitwiseXOR(col("seed") + row))
                for name in shingle_hashes
            )
        )
        for row in range(banding.rows)
    )
    seeds = lit(list(range(0, banding.bands * banding.rows, banding.rows)))
    return (
        texts.filter(last_shingle >= 0)
        .withColumn("start", explode(sequence(lit(0), last_start, lit(step))))
        .withColumns(shingle_hashes)
        .withColumn("seed", explode(seeds))
        .select(*texts.columns, "start", "seed", xxhash64(*minhashes).alias("band"))
    )


def _retrieve_candidates(
    passages: DataFrame, catalog: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Return the context around each band collision as (document, template, offset, words)."""
    index = _hash_bands(catalog, banding, step=1).filter(
        col("seed") < col("bands") * banding.rows
    )
    index = index.select("band", "template", "length").distinct()
    windows = _hash_bands(passages, banding, step=banding.window // 2)
    # Align the context to a multiple of the template length so nearby hits can be deduplicated.
    length = col("length")
    context_start = greatest(col("start") - col("start") % length - length, lit(0))
    return lookup_join(windows, materialize(index), "band", "inner").select(
        "document",
        "template",
        (col("offset") + context_start).alias("offset"),
        F.slice("words", context_start + 1, 3 * length + banding.window).alias("words"),
    )


def _verify(
    candidates: DataFrame, catalog: DataFrame, min_containment: float
) -> DataFrame:
    def get_bucket(shingle: Column) -> Column:
        return pmod(F.hash(shingle), lit(_SHINGLE_BUCKETS))

    template_shingles = evaluate_once(array_distinct(_shingles(col("words")))).alias(
        "wanted"
    )
    buckets = transform(
        sequence(lit(0), lit(_SHINGLE_BUCKETS - 1)),
        lambda bucket_id: F.filter(
            "wanted", lambda shingle: get_bucket(shingle) == bucket_id
        ),
    )
    shingled_templates = catalog.select(
        "template", "license", "length", template_shingles
    )
    shingled_templates = materialize(shingled_templates.withColumn("buckets", buckets))
    candidate_pairs = lookup_join(candidates, shingled_templates, "template")

    def compute_metrics(shingles: Column, num_matched: Column) -> Column:
        containment = num_matched / size("wanted")
        match_mask = transform(
            shingles, lambda s: array_contains(col("buckets")[get_bucket(s)], s)
        )
        span = bind(
            match_mask,
            lambda mask: _locate_template_span(mask, col("length") - SHINGLE_WORDS + 1),
        )
        return struct(
            (size("wanted") - 2 * num_matched).alias("misfit"),
            when(containment >= min_containment, span).alias("span"),
            containment.alias("containment"),
        )

    def score_candidate(shingles: Column) -> Column:
        return bind(
            size(array_intersect(shingles, "wanted")),
            partial(compute_metrics, shingles),
        )

    scored_pairs = with_fields(
        candidate_pairs, bind(_shingles(col("words")), score_candidate)
    )
    return scored_pairs.filter(col("containment") >= min_containment).withColumns(
        {
            "first_word": col("offset") + col("span.first"),
            "end_word": col("offset") + col("span.end") + SHINGLE_WORDS - 1,
        }
    )


def _locate_template_span(match_mask: Column, width: Column) -> Column:
    """Find the (first, end) span in ``match_mask`` that matches a template of ``width`` shingles.

    Licenses share phrases with each other and with ordinary prose, so a matching shingle may lie
    outside the actual copy. The span is the maximum-sum subarray, where matches are rewarded and
    mismatches penalized equally. Outside the ``width``-shingle window with the most matches, each
    mismatch instead costs as much as ``width / 10`` matches.
    """
    positions = sequence(lit(0), size(match_mask) - 1)
    zero = lit(0)

    def make_state(
        score: Column, start: Column, best: Column, first: Column, end: Column
    ) -> Column:
        fields = {
            "score": score,
            "since": start,
            "best": best,
            "first": first,
            "end": end,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def update_state(acc: Column, score: Column, start: Column, i: Column) -> Column:
        state = make_state(score, start, acc.best, acc.first, acc.end)
        return when(
            score > acc.best, make_state(score, start, score, start, i + 1)
        ).otherwise(state)

    def slide_window(acc: Column, i: Column) -> Column:
        delta = match_mask[i].cast("int") - coalesce(
            get(match_mask, i - width).cast("int"), zero
        )
        return update_state(acc, acc.score + delta, i + 1 - width, i)

    def find_max_subarray(densest_window: Column) -> Column:
        def extend_span(acc: Column, i: Column) -> Column:
            in_window = (densest_window.first <= i) & (i < densest_window.end)
            delta = when(match_mask[i], 10).when(in_window, -10).otherwise(-width)
            start = when(acc.score < 0, i).otherwise(acc.since)
            return update_state(acc, greatest(acc.score, zero) + delta, start, i)

        return aggregate(positions, initial_state, extend_span)

    initial_state = make_state(zero, zero, zero, zero, zero)
    return bind(aggregate(positions, initial_state, slide_window), find_max_subarray)


def _best_matches_per_document(matches: DataFrame) -> DataFrame:
    """Return the best matches as (document, finding), ranked by missing minus matched shingles."""
    match = struct("misfit", "first_word", "end_word", "license", "containment")
    doc_matches = (
        matches.groupBy("document", "template")
        .agg(F.min(match).alias("match"))
        .groupBy("document")
        .agg(collect_list("match").alias("matches"))
    )

    def has_no_better_overlap(candidate: Column) -> Column:
        return ~exists(
            "matches",
            lambda other: (other.misfit < candidate.misfit)
            & (other.first_word < candidate.end_word)
            & (candidate.first_word < other.end_word),
        )

    best_matches = transform(
        F.filter("matches", has_no_better_overlap), lambda m: m.dropFields("misfit")
    )
    return doc_matches.select("document", sort_array(best_matches).alias("finding"))


def _build_license_fields(finding: Column) -> Column:
    matches = coalesce(finding, array())
    return struct(
        sort_array(array_distinct(matches.license)).alias("licenses"),
        matches.alias("license_matches"),
    )
