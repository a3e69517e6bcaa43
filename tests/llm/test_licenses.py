"""Tests that license notices are detected at any offset and distinguished from similar licenses."""

import re

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support.rows import create_df, collect_rows
from vouchline.llm.license_notices import GRANT_TEXTS, NOTICES
from vouchline.llm.licenses import plan_bands, scan_licenses, get_standard_templates
from vouchline.llm.queries import detect_license_notices, read_documents
from vouchline.sources.scratch import materialize


@pytest.mark.parametrize(("jaccard", "rows"), [(1 / 6, 1), (2 / 6, 2), (0.8, 5)])
def test_lsh_banding_meets_target_collision_probability(jaccard, rows):
    banding = plan_bands(jaccard, 0.999)
    assert banding.rows == rows and banding.collision_probability(jaccard) >= 0.999


@pytest.mark.parametrize("max_broadcast_rows", [1_000_000, 8_000])
def test_detects_every_notice_at_every_offset(spark, written_plans, max_broadcast_rows):
    cases = [(*notice, offset) for notice in NOTICES for offset in range(4)]
    rows = [
        (
            doc_id,
            f"{prose(doc_id, offset)}\n# {text.upper()} {prose(-doc_id, offset * 5)}",
        )
        for doc_id, (_, text, offset) in enumerate(cases)
    ]
    docs = documents(spark, rows + rows[:3] + EDGE_CASE_ROWS)
    templates = get_standard_templates(spark)
    matches = materialize(
        scan_licenses(docs, templates, max_broadcast_rows=max_broadcast_rows)
    )
    assert collect_rows(matches) == [
        (n, name, 1.0, offset) for n, (name, _, offset) in enumerate(cases)
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_containment_is_exact_and_local(spark):
    words = GRANT_TEXTS["MIT"].split()
    rows = [
        (1, GRANT_TEXTS["MIT"].replace("person", "company")),
        (2, " ".join(words[:12])),
        (3, f"{' '.join(words[:10])} {prose(1, 100)} {' '.join(words[9:])}"),
        (
            4,
            "Released under the MIT License. Logo: all rights reserved. All rights reserved.",
        ),
        (None, "Licensed under CC BY-NC 4.0"),
    ]
    assert collect_rows(
        scan_licenses(documents(spark, rows), get_standard_templates(spark))
    ) == [
        (None, "CC-BY-NC-4.0", 1.0, 0),
        (1, "MIT", 17 / 19, 0),
        (4, "MIT", 1.0, 0),
        (4, "all-rights-reserved", 1.0, 6),
    ]


def test_handles_edge_case_templates_and_empty_input(spark):
    def create_templates_df(*rows):
        return create_df(spark, "license string, text string", rows).coalesce(1)

    docs = documents(spark, [(1, "In the public domain, for all")])
    edge_case_templates = create_templates_df(
        ("a", None), ("b", "public"), ("c", "public domain"), ("c", "Public domain.")
    )
    assert collect_rows(scan_licenses(docs, edge_case_templates)) == [(1, "c", 1.0, 2)]
    assert scan_licenses(docs, create_templates_df()).isEmpty()
    assert scan_licenses(documents(spark, []), edge_case_templates).isEmpty()


def test_detects_licenses_in_sample_corpus(spark, medium_dir):
    phrases = {
        "Apache-2.0": "the Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General Public",
        "MIT": "the MIT License",
        "all-rights-reserved": "rights reserved",
    }
    docs = collect_rows(read_documents(spark, medium_dir), "doc_id", "text")
    expected = [
        (doc_id, name)
        for doc_id, text in docs
        for name in phrases
        if phrases[name] in text
    ]
    assert (
        expected
        and collect_rows(detect_license_notices(spark, medium_dir), "doc_id", "license")
        == expected
    )
