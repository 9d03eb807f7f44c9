"""Brute-force reference implementations of the operators in pure Python."""

import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

from tests.llm.corpora import Doc


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def shingles(tokens: Sequence, size: int = 5) -> frozenset:
    return frozenset(
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    )


def word_shingles(text: str | None) -> frozenset:
    return shingles(
        split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    )


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def cluster_by_similarity(
    sets: Sequence[frozenset], threshold_percent: int
) -> dict[int, set[int]]:
    pairs = combinations(range(len(sets)), 2)
    edges = (
        (i, j)
        for i, j in pairs
        if 100 * len(sets[i] & sets[j])
        >= threshold_percent * len(sets[i] | sets[j])
        > 0
    )
    return components(range(len(sets)), edges)


def near_duplicate_classes(rows: Sequence[Doc]) -> list[tuple]:
    shingle_sets = [word_shingles(text) for _, text in rows]
    clusters = cluster_by_similarity(shingle_sets, 75)
    min_doc_ids = [
        min((rows[member][0] for member in clusters[i]), key=id_order)
        for i in range(len(rows))
    ]
    return [
        (doc_id, len(shingle_sets[i]), min_doc_ids[i], doc_id == min_doc_ids[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def dedupe_lines(rows: Sequence[Doc]) -> list[tuple]:
    distinct_rows = sorted(
        {row for row in rows if row[1] is not None}, key=lambda row: id_order(row[0])
    )
    lines = [(row, line) for row in distinct_rows for line in row[1].split("\n")]
    clusters = cluster_by_similarity(
        [shingles(line.strip().lower()) for _, line in lines], 80
    )
    results = []
    for row in rows:
        doc_lines = [
            (line, min(clusters[i]) == i)
            for i, (source_row, line) in enumerate(lines)
            if source_row == row
        ]
        retained_lines = [line for line, is_first in doc_lines if is_first]
        results.append(
            (
                row[0],
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
                None if row[1] is None else "\n".join(retained_lines),
            )
        )
    return results


def remove_repeats(rows: Sequence[Doc], window: int = 50) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(encoded_docs, key=lambda doc: id_order(doc[0])):
        for start in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[start : start + window], id_order(doc_id))
    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_id_by_window[data[start : start + window]] < id_order(doc_id):
                duplicate_mask[start : start + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def min_edit_distance(pattern: str, text: str) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = len(pattern)
    for text_char in text:
        prev_column, column = column, [0]
        for i, pattern_char in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_char != text_char),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def compute_base_metrics(text: str | None) -> tuple[int, ...]:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_strict_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
