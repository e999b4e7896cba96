import random
import re
from itertools import accumulate

import pytest

from tabulant.llm.license_templates import COMMON_TEMPLATES, Template
from tabulant.llm.licenses import BandingConfig, scan_licenses, min_window_similarity
from tabulant.llm.queries import license_findings
from tests.llm.texts import LONG_TEXT, assert_rows_preserved, generate_prose
from tests.support import collect_by_key


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def extract_shingles(text):
    words = tokenize_words(text)
    return set(zip(words, words[1:], words[2:]))


def test_query_matches_brute_force_containment(spark, data_dir, sample):
    templates = [(name, extract_shingles(text)) for name, text in COMMON_TEMPLATES]
    rows = license_findings(spark, data_dir).collect()
    assert len(rows) == len(sample) and any(row.licenses for row in rows)
    for row in rows:
        doc_shingles = extract_shingles(sample[row.doc_id]["text"])
        expected = {
            name
            for name, shingles in templates
            if len(shingles & doc_shingles) >= 0.8 * len(shingles)
        }
        assert row.licenses == sorted(expected)


def test_each_template_matches_only_its_own_license_at_any_offset(documents):
    cases = [
        (template, 2030 + i % 25) for i, template in enumerate(COMMON_TEMPLATES * 2)
    ]
    texts = [
        f"{generate_prose(0, offset)}\n// {t.text.upper()} {generate_prose(1, 200)}"
        for t, offset in cases
    ]
    rows = collect_by_key(scan_licenses(documents(texts)), "doc_id")
    for doc_id, (template, offset) in enumerate(cases):
        end = offset + len(tokenize_words(template.text))
        assert rows[doc_id].license_matches == [(offset, end, template.license, 1.0)]


def whole_license(name):
    return max(
        (text for license_id, text in COMMON_TEMPLATES if license_id == name), key=len
    )


def test_full_license_span_extends_to_last_word(documents):
    endings = {
        "MIT": "OTHER DEALINGS IN THE SOFTWARE",
        "BSD-3-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "ISC": "PERFORMANCE OF THIS SOFTWARE",
        "Apache-2.0": "END OF TERMS AND CONDITIONS",
        "GPL-3.0": "END OF TERMS AND CONDITIONS",
    }
    splits = [
        " ".join(whole_license(name).split()).partition(end)
        for name, end in endings.items()
    ]
    assert all(end for _, end, _ in splits)
    texts = [
        f"{generate_prose(0, 30)} {body}{end} {generate_prose(1, 30)}"
        for body, end, _ in splits
    ]
    rows = collect_by_key(scan_licenses(documents(texts)), "doc_id")
    for doc_id, name in enumerate(endings):
        end = len(tokenize_words(texts[doc_id])) - 30
        assert [match[:3] for match in rows[doc_id].license_matches] == [
            (30, end, name)
        ]


def test_consecutive_licenses_have_separate_spans(documents):
    names = [
        "MIT",
        "BSD-3-Clause",
        "ISC",
        "Unlicense",
        "GPL-2.0",
        "LGPL-2.1",
        "Apache-2.0",
    ]
    offsets = [
        0,
        *accumulate(len(tokenize_words(whole_license(name))) for name in names),
    ]
    row = scan_licenses(documents(["\n".join(map(whole_license, names))])).first()
    assert [match[:3] for match in row.license_matches] == list(
        zip(offsets, offsets[1:], names)
    )


def test_edited_copies_match_at_or_above_containment_threshold(documents):
    rng = random.Random(0)
    template = Template("Made-Up-1.0", generate_prose(5, 62, "bb"))
    texts = []
    for num_edits in list(range(9)) * 12:
        words = tokenize_words(template.text)
        for pos in rng.sample(range(len(words)), num_edits):
            words[pos] = "changed"
        texts.append(
            f"{generate_prose(num_edits, rng.randrange(40))} {' '.join(words)}"
        )
    template_shingles = extract_shingles(template.text)
    for row in scan_licenses(documents(texts), [template]).collect():
        containment = len(template_shingles & extract_shingles(row.text)) / len(
            template_shingles
        )
        expected = [pytest.approx(containment)] * (containment >= 0.8)
        assert [match.containment for match in row.license_matches] == expected


def test_ignores_scattered_shingles_and_matches_trailing_notice(documents):
    scattered = f"under the MIT {generate_prose(0, 100)} the MIT license"
    texts = [
        scattered,
        f"{LONG_TEXT} CC BY 4.0, all rights reserved",
        "All rights reserved",
    ]
    rows = collect_by_key(scan_licenses(documents(texts)), "doc_id")
    reserved = "LicenseRef-All-Rights-Reserved"
    assert [rows[i].licenses for i in range(3)] == [
        [],
        ["CC-BY-4.0", reserved],
        [reserved],
    ]


@pytest.mark.parametrize(
    ("shingles", "window", "rows"), [(1, 4, 1), (10, 4, 1), (22, 12, 2), (99, 12, 2)]
)
def test_uses_fewest_bands_for_target_collision_probability(shingles, window, rows):
    similarity = min_window_similarity(shingles, window, 0.8)
    banding = BandingConfig.reaching(0.999, similarity, window, rows)
    fewer_bands = BandingConfig(window, rows, banding.bands - 1)
    assert fewer_bands.collision_probability(similarity) < 0.999
    assert banding.collision_probability(similarity) >= 0.999


def test_handles_edge_case_rows(awkward):
    result = scan_licenses(awkward)
    assert_rows_preserved(result)
    assert (
        result.filter("size(licenses) = 0 AND size(license_matches) = 0").count() == 13
    )


def test_handles_empty_input_and_rejects_short_templates(no_documents):
    assert scan_licenses(no_documents).count() == 0
    with pytest.raises(ValueError, match="3 words or more"):
        scan_licenses(no_documents, [Template("Short", "MIT License")])
