"""All addresses, numbers and keys in this file are synthetic test data."""

import hashlib
from collections import Counter

from rollbook.llm.frames import read_table
from rollbook.llm.identifiers import STRICT_KINDS
from rollbook.llm.personal_data import BootstrapConfig, find_personal_data, redact
from rollbook.llm.queries import personal_data_spans
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_numbered_documents_df,
)
from tests.rows import collect_sorted_tuples

SEEDS = [f"Please ring me on +44 20 7946 00{number:02} tonight" for number in range(30)]


def count_detected_spans(spark, texts, config=BootstrapConfig()):
    rows = find_personal_data(
        create_numbered_documents_df(spark, texts), config
    ).collect()
    non_strict_spans = [
        (texts[doc_id], span)
        for doc_id, spans in rows
        for span in spans
        if not span.strict
    ]
    return Counter(
        (span.kind, text[span.start : span.end]) for text, span in non_strict_spans
    )


def test_value_discovered_from_seed_pattern_is_detected_in_any_context(spark):
    texts = [
        *SEEDS,
        "😀 Do ring me on 555-0142, thanks",
        "A note: 555-0142",
        "Order 555-0199 has shipped",
    ]
    assert count_detected_spans(spark, texts) == {("phone", "555-0142"): 2}


def test_discovered_values_seed_new_patterns_in_later_rounds(spark):
    local_numbers = [f"555-01{number:02}" for number in range(16)]
    seeds = [f"ring me on +44 20 7946 0{number:03}" for number in range(100)]
    texts = [
        *seeds,
        *(f"ring me on {number}\nmobile: {number}" for number in local_numbers),
        "mobile: 0700 900123",
    ]
    assert ("phone", "0700 900123") not in count_detected_spans(
        spark, texts, BootstrapConfig(rounds=1)
    )
    assert ("phone", "0700 900123") in count_detected_spans(spark, texts)


def test_learns_no_patterns_from_duplicate_seeds_or_ambiguous_contexts(spark):
    ambiguous_texts = [
        f"see the +44 20 7946 00{number:02}\nsee the 192.0.2.{number}"
        for number in range(30)
    ]
    assert (
        count_detected_spans(
            spark,
            [SEEDS[0]] * 50
            + ambiguous_texts
            + ["ring me on 555-0142", "see the 555-0143"],
        )
        == {}
    )


def test_learns_new_kinds_from_custom_seeds_and_key_like_strings(spark):
    member_seeds = {f"MB-10{number}": "member" for number in range(12)}
    keys = [hashlib.sha1(bytes([number])).hexdigest() for number in range(13)]
    texts = [f"Member no. {member}" for member in [*member_seeds, "ZX-7781"]]
    texts += [f'api_key = "{key}"' for key in [*keys[:-1], "made-up-9Key"]] + [
        f"commit {keys[-1]}"
    ]
    texts += [f"write to user{number}@example.com" for number in range(12)] + [
        "write to kim [at] example [dot] org"
    ]

    detected = set(
        count_detected_spans(spark, texts, BootstrapConfig(seeds=member_seeds))
    )

    unseen = {
        ("member", "ZX-7781"),
        ("secret", "made-up-9Key"),
        ("email", "kim [at] example [dot] org"),
    }
    assert detected == unseen | {("member", member) for member in member_seeds} | {
        ("secret", key) for key in keys[:-1]
    }


def test_preserves_overlapping_spans_and_edge_case_rows(spark):
    text = "é 4111111111111111@192.0.2.1 +1 (202) 555-0100"
    rows = [(1, text), (1, text), (1, "other"), (None, text), (2, None), (3, "")]
    results = find_personal_data(create_documents_df(spark, rows)).collect()
    detected = [
        (doc_id, tuple(span[:3] for span in spans)) for doc_id, spans in results
    ]
    expected_spans = (
        ("email", 2, 28),
        ("card", 2, 18),
        ("ip", 19, 28),
        ("phone", 29, 46),
    )
    assert Counter(detected) == {
        (1, expected_spans): 2,
        (1, ()): 1,
        (None, expected_spans): 1,
        (2, ()): 1,
        (3, ()): 1,
    }


def test_strict_spans_match_reference_regexes_on_generated_corpus(spark, medium_dir):
    texts = dict(
        collect_sorted_tuples(
            read_table(spark, medium_dir, "documents"), "doc_id", "text"
        )
    )
    rows = personal_data_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = brute_force.find_strict_spans(texts[row.doc_id])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert Counter({kind: row[f"n_{kind}"] for kind in STRICT_KINDS}) == Counter(
            kind for kind, _, _ in spans
        )
        assert set(serialised_spans) <= set(row.spans.split(","))


def test_redacts_only_strict_and_discovered_spans(spark):
    seeds = [
        (100 + number, f"call me on +44 20 7946 09{number:02d}") for number in range(12)
    ]
    redactions = {
        "😀 kim@example.com or 192.0.2.1\n4111 1111 1111 1111.": "😀 <EMAIL> or <IP>\n<CARD>.",
        "overlapping a@192.0.2.1, twice a@192.0.2.1": "overlapping <EMAIL>, twice <EMAIL>",
        "call me on 020 7946 0123 later": "call me on <PHONE> later",
    } | {text: "call me on <PHONE>" for _, text in seeds}
    rows = EDGE_CASE_ROWS + seeds + [(None, text) for text in redactions] * 2
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "7 AS spans", "8 AS _digest0"
    )

    redacted_df = redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert Counter(collect_sorted_tuples(redacted_df)) == Counter(
        (doc_id, redactions.get(text, text), 7, 8) for doc_id, text in rows
    )
    assert redact(docs_df.limit(0)).isEmpty()
