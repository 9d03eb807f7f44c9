"""Test the executor-side NumPy kernels on generated inputs, without Spark."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import bwt, cgk, identifiers, tokens
from rollbook.llm.components import union_find
from rollbook.llm.line_dedup import min_hashes
from rollbook.llm.near_dedup import fast_sketches, word_shingles
from rollbook.llm.ragged import Ragged, lengths_to_offsets
from tests.llm import brute_force
from tests.llm.corpora import generate_text

many_examples = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
TEXTS = st.lists(st.none() | st.text("aAbé😀 \n\t\x00", max_size=40), max_size=6)
SHARD = st.lists(
    st.text("ab\x00", max_size=24).map(str.encode) | st.binary(max_size=3),
    min_size=1,
    max_size=4,
)


@many_examples
@given(texts=TEXTS)
def test_shingle_hashes_preserve_set_intersection_sizes(texts):
    shingle_sets = word_shingles(pa.array(["cut off", *texts], pa.string())[1:]).sets()
    hashed_sets = [
        set(shingle_sets.values[shingle_sets.owners == row])
        for row in range(len(texts))
    ]
    expected_sets = [brute_force.word_shingles(text) for text in texts]
    assert [[len(a & b) for b in hashed_sets] for a in hashed_sets] == [
        [len(a & b) for b in expected_sets] for a in expected_sets
    ]


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * length for length in range(1, 40)] + [
        "a" * position + "b" + "a" * (39 - position) for position in range(40)
    ]
    texts = tokens.to_utf8_bytes(pa.array([" ".join(words * 2)]))
    assert set(
        Counter(tokens.hash_spans(texts, tokens.find_word_spans(texts)).values).values()
    ) == {2}


@pytest.mark.parametrize("sketch", [fast_sketches, min_hashes])
@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketch_jaccard_estimate_is_unbiased_with_at_most_binomial_variance(
    sketch, size
):
    num_pairs, num_bins = 300, 128
    unions = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, size), dtype=np.uint64
    )
    full_sets = Ragged(unions.ravel(), lengths_to_offsets([size] * num_pairs))
    subsets = Ragged(
        unions[:, size // 4 :].ravel(),
        lengths_to_offsets([size - size // 4] * num_pairs),
    )
    jaccard_estimates = (sketch(full_sets, num_bins) == sketch(subsets, num_bins)).mean(
        axis=1
    )
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * np.sqrt(0.75 * 0.25 / num_bins)


def test_single_element_fills_every_fast_sketch_bin():
    sketches = fast_sketches(
        Ragged(np.arange(500, dtype=np.uint64), np.arange(501)), 128
    )
    assert (sketches != np.iinfo(np.uint64).max).all()


@many_examples
@given(edges=st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), max_size=20))
def test_union_find_maps_each_node_to_component_minimum(edges):
    expected_components = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    forest = union_find(*np.array(edges, np.int64).reshape(-1, 2).T).to_pydict()
    assert dict(zip(*forest.values())) == {
        node: min(component)
        for node, component in expected_components.items()
        if node != min(component)
    }


@many_examples
@given(shards=st.lists(SHARD, min_size=1, max_size=4), depth=st.integers(1, 26))
def test_bwt_merge_matches_brute_force_suffix_and_lcp_arrays(shards, depth):
    merged = bwt.merge(
        [bwt.transform(tokens.to_utf8_bytes(pa.array(shard))) for shard in shards],
        depth,
    )

    prefixes = [
        string[i : i + depth]
        for shard in shards
        for string in shard
        for i in range(len(string) + 1)
    ]
    sorted_prefixes = sorted(prefixes)
    assert sorted(merged.suffixes) == list(range(len(prefixes)))
    assert [prefixes[position] for position in merged.suffixes] == sorted_prefixes
    assert merged.common.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_prefixes], sorted_prefixes)
    ]


@many_examples
@given(item=st.text("abé", min_size=1, max_size=80), text=st.text("abé", max_size=100))
def test_bit_vector_edit_distance_matches_dynamic_programming(item, text):
    assert cgk.substring_edit_distance(item, text) == brute_force.min_edit_distance(
        item, text
    )


@many_examples
@given(item=st.text("abé", min_size=1, max_size=40), text=st.text("abé", max_size=50))
def test_edit_distance_prefilter_has_no_false_negatives(item, text):
    assert cgk.may_be_within_distance(
        item, text, brute_force.min_edit_distance(item, text)
    )


def test_edit_distance_prefilter_rejects_text_sharing_only_a_phrase():
    item, text = (
        f"which of the following is correct? {generate_text(30, seed)}"
        for seed in (0, 1)
    )
    assert not cgk.may_be_within_distance(item, text, len(item) * 15 // 100)


def test_cgk_random_walks_resynchronize_after_insertion():
    text = np.frombuffer(generate_text(100, 0).encode(), np.uint8)
    concatenated, rng = np.concatenate(
        [text, np.insert(text, 5, ord("#"))]
    ), np.random.default_rng(0)
    hamming_distances = []
    for _ in range(100):
        hash_params = rng.integers(256, size=(600, 2), dtype=np.uint8) | np.array(
            [1, 0], np.uint8
        )
        embeddings, _ = cgk.embed(concatenated, np.array([0, len(text)]), hash_params)
        hamming_distances.append((embeddings[:, 0] != embeddings[:, 1]).sum())
    assert np.median(hamming_distances) < 20


# Synthetic fragments that combine into near misses and overlapping matches for every strict identifier type.
FRAGMENTS = [*"a@.-+ \né10(", "25", "256", "b.c", "1.2.", "4111111111111111", "5550100"]


@settings(many_examples, max_examples=2000)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_strict_identifiers_match_reference_regexes(text):
    actual = [
        (mention.seed, mention.start, mention.end)
        for mention in identifiers.mentions_in(text)
        if mention.strict
    ]
    assert sorted(actual) == sorted(brute_force.find_strict_spans(text))


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1.", "+1", "a-1", "1 "])
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert len(list(identifiers.mentions_in(unit * 100_000 + "@"))) <= 50_000
