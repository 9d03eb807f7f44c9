"""The copyright holders in this file are fictional."""

import hashlib
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from rollbook.llm import licences
from rollbook.llm.frames import read_table
from rollbook.llm.licence_catalogue import LONG_LICENCE_DIGESTS, iter_licence_texts
from rollbook.llm.licences import read_catalogue, scan_licences
from rollbook.llm.queries import licence_scan
from rollbook.operators.frames import create_small_df
from tests.expected import get_physical_plan
from tests.llm.corpora import create_documents_df, create_numbered_documents_df
from tests.rows import collect_sorted_tuples

WORDINGS = {licence: text for licence, text in reversed(list(iter_licence_texts()))}
MIT = WORDINGS["MIT"]
BSD = WORDINGS["BSD-2-Clause"]

# Debian-based systems store the full texts of common licences here.
SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def detect_whole_text_licences(spark, texts):
    return [
        licence
        for _, licence in collect_sorted_tuples(
            scan_licences(create_numbered_documents_df(spark, texts)),
            "doc_id",
            "whole_text_licence",
        )
    ]


def test_matching_ignores_case_layout_punctuation_copyright_lines_and_spelling_variants(
    spark,
):
    variants = [
        f"MIT License\r\n\r\nCopyright (c) 2021 Kim Example\r\n\r\n{textwrap.fill(' '.join(MIT.split()), 33)}",
        f"© Example Ltd\n(C) 1999-2004 Someone Else\n{MIT.upper()}",
        textwrap.indent(MIT.replace('"', "”"), " * "),
        MIT.replace("sublicense", "sub-licence").replace("HOLDERS", "OWNERS"),
        MIT.replace(" and ", " & ").replace("above copyright", "above\ncopyright"),
    ]
    bulleted_bsd = "Copyright 2020 Example\nAll rights reserved.\n" + BSD.replace(
        "1. ", "* "
    ).replace("2. ", "(b) ")
    assert detect_whole_text_licences(spark, [*variants, bulleted_bsd]) == [
        "MIT"
    ] * len(variants) + ["BSD-2-Clause"]


def test_modified_licence_text_does_not_match(spark):
    texts = [
        MIT.replace("without restriction", "with restriction"),
        f"{MIT}\nNot for commercial use.",
        MIT[:-30],
    ]
    assert detect_whole_text_licences(spark, texts) == [None] * 3


def test_matching_ignores_name_in_non_endorsement_clause(spark):
    template = WORDINGS["BSD-3-Clause"]
    customised_text = template.replace(
        "the copyright holder nor", "Example\n& Sons, Inc. nor"
    )
    texts = [
        template,
        customised_text,
        customised_text.replace("without specific", "with"),
    ]
    assert detect_whole_text_licences(spark, texts) == [
        "BSD-3-Clause",
        "BSD-3-Clause",
        None,
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="the system has no copies of the long licences"
)
def test_detects_long_licences_with_and_without_appendix(spark):
    expected = {}
    for licence in LONG_LICENCE_DIGESTS:
        stem = licence.removesuffix("-only").removesuffix("-1.0-Perl")
        text = (
            SYSTEM_LICENCES / (stem.removesuffix(".0") if "GPL" in stem else stem)
        ).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        customised_text = text.replace(
            "[yyyy] [name of copyright owner]", "2021 Kim Example"
        )
        expected |= {
            text: licence,
            terms: licence,
            customised_text: licence,
            f"{terms}\nNot for commercial use.": None,
        }
    assert detect_whole_text_licences(spark, expected) == list(expected.values())


def test_reads_catalogue_from_directory_of_text_files(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it\nas you like.\n")
    (tmp_path / "notes.md").write_text("Not a licence")
    docs_df = create_numbered_documents_df(
        spark, ["USE IT AS YOU LIKE", "Not a licence"]
    )
    scanned_df = scan_licences(docs_df, read_catalogue(spark, str(tmp_path)))
    assert collect_sorted_tuples(scanned_df, "doc_id", "whole_text_licence") == [
        (0, "House-1.0"),
        (1, None),
    ]


def test_catalogue_licences_have_distinct_digests(spark):
    names, texts = zip(*iter_licence_texts(), strict=True)
    assert detect_whole_text_licences(spark, texts) == list(names)


def test_scan_matches_only_whole_line_notices_and_preserves_all_rows(spark):
    dual_licensed = "Some prose.\n// SPDX-License-Identifier: Apache-2.0\nReleased under the MIT Licence!\nReleased under MIT"
    rows = [
        (1, dual_licensed),
        (1, dual_licensed),
        (1, "It is not released under the MIT License."),
    ]
    rows += [(None, "All rights reserved."), (2, None)]
    assert collect_sorted_tuples(
        scan_licences(create_documents_df(spark, rows)),
        "doc_id",
        "licences",
        "n_licences",
    ) == [
        (1, [], 0),
        *[(1, ["Apache-2.0", "MIT"], 2)] * 2,
        (2, [], 0),
        (None, ["LicenseRef-All-Rights-Reserved"], 1),
    ]


def test_large_custom_catalogue_is_joined_without_broadcast(
    spark, monkeypatch, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(licences, "MAX_BROADCAST_DIGESTS", 0)
    entries = [
        ("House", "Use it, Élan!"),
        ("Twin", "use it élan"),
        ("Blank", "---"),
        ("Missing", None),
    ]
    catalogue_df = create_small_df(spark, entries, "licence string, text string")
    scanned_df = scan_licences(
        create_numbered_documents_df(spark, ["USE IT\nÉLAN", "", None]), catalogue_df
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in ("useitélan", "", "")
    ]
    expected = list(zip(range(3), digests, ["House", None, None]))
    assert (
        collect_sorted_tuples(
            scanned_df, "doc_id", "canonical_sha256", "whole_text_licence"
        )
        == expected
    )
    assert "Broadcast" not in get_physical_plan(scanned_df)


def test_detects_all_notices_in_generated_corpus(spark, medium_dir):
    markers = {
        "MIT Lic": "MIT",
        "Apache Lic": "Apache-2.0",
        "GNU Gen": "GPL-3.0-only",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    markers["All rights res"] = "LicenseRef-All-Rights-Reserved"
    rows = collect_sorted_tuples(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, sorted(name for marker, name in markers.items() if marker in text))
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_tuples(licence_scan(spark, medium_dir), "doc_id", "licences")
        == expected
    )
    assert len(Counter(name for _, names in expected for name in names)) == len(markers)
