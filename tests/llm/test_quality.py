"""Tests for the quality rules and the quality classifier."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import quality_rules
from rollbook.llm.frames import read_table
from rollbook.llm.quality_classifier import QualityModel, TrainingConfig, train
from rollbook.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    STANDARD_POLICY,
    WELL_FORMED_POLICY,
    compute_rule_ablations,
    apply_policy,
    build_quality_metrics,
)
from rollbook.llm.queries import quality_scores
from rollbook.operators.frames import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PASSAGE,
    create_documents_df,
    create_numbered_documents_df,
    generate_text,
    write_corpus,
)
from tests.rows import collect_sorted_tuples

WORDS = PASSAGE.split()

# One synthetic text per rule, each violating only that rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(WORDS[:19]),
    "repeated_passages": f"{PASSAGE} {' '.join(WORDS[:11])}",
    "short_words": " ".join(PASSAGE.replace(" ", "")),
    "long_words": " ".join(word * 9 for word in WORDS),
    "symbols": " | ".join(WORDS),
    "repeated_lines": "\n".join(
        [
            "Home",
            "Help",
            "Home",
            "News",
            "Help",
            "Home",
            "News",
            "Help",
            "Home",
            PASSAGE,
        ]
    ),
    "echoed_words": " ".join(f"{word} {word}" for word in WORDS),
    "capitals": PASSAGE.upper(),
    "digits": " ".join(str(1000 + number) for number in range(30)),
    "exclamations": "! ".join(WORDS),
    "abuse": f"{PASSAGE} Stupid, idiot.",
}


def test_base_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é😀", "#", " ", " ", "\n", "\r\n", "a b a b "]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for n in range(300)
    ]
    metrics = collect_sorted_tuples(
        build_quality_metrics(create_documents_df(spark, rows)),
        "doc_id",
        *quality_rules.MEASUREMENTS[:5],
    )
    assert Counter(metrics) == Counter(
        (doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(spark):
    metrics_df = build_quality_metrics(
        create_numbered_documents_df(
            spark, [*LOW_QUALITY_TEXTS.values(), PASSAGE, " ".join(WORDS[:20])]
        )
    )
    assert [
        bits for _, bits in collect_sorted_tuples(metrics_df, "doc_id", "failure_bits")
    ] == [*map(RULE_BITS.get, LOW_QUALITY_TEXTS), 0, 0]
    assert list(LOW_QUALITY_TEXTS) == list(quality_rules.RULES)


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    texts = [
        PASSAGE,
        LOW_QUALITY_TEXTS["abuse"],
        LOW_QUALITY_TEXTS["capitals"],
        LOW_QUALITY_TEXTS["symbols"].upper(),
        "too short",
    ]
    build_quality_metrics(
        create_numbered_documents_df(spark, texts), str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))

    accepted_counts = [
        apply_policy(metrics_df, policy).where("kept").count()
        for policy in (BASE_POLICY, WELL_FORMED_POLICY, STANDARD_POLICY)
    ]
    assert accepted_counts == [4, 2, 1]
    assert collect_sorted_tuples(
        compute_rule_ablations(metrics_df, WELL_FORMED_POLICY).where("failed_docs > 0")
    ) == [
        ("abuse", False, 1, 1, 62, 0),
        ("capitals", True, 2, 1, 60, RULE_BITS["symbols"]),
        ("symbols", True, 1, 0, 0, RULE_BITS["capitals"]),
        ("too_few_words", True, 1, 1, 2, 0),
    ]


def test_filtering_is_consistent_with_metrics_and_labels(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    results_df = apply_policy(build_quality_metrics(docs_df))
    assert collect_sorted_tuples(
        quality_rules.drop_rejected(docs_df), "doc_id"
    ) == collect_sorted_tuples(results_df.where("kept"), "doc_id")

    labelled_df = (
        results_df.join(labels_df, "doc_id")
        .where("toxic = 0")
        .where(BASE_POLICY.keeps(F.col("failure_bits")))
    )
    acceptance_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.1


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


def score_texts(spark, model, texts):
    scored_df = create_numbered_documents_df(spark, texts).withColumn(
        "score", model.score(spark, "text")
    )
    return [score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")]


@pytest.mark.parametrize("size", ["small_dir", "medium_dir", "large_dir"])
def test_held_out_accuracy_meets_threshold_for_both_classes(spark, request, size):
    tables_dir = request.getfixturevalue(size)
    labels_df = read_table(spark, tables_dir, "labels")
    held_out_df = (
        quality_scores(spark, tables_dir).where("held_out").join(labels_df, "doc_id")
    )
    accuracy_df = held_out_df.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    )
    assert min(accuracy for _, accuracy in accuracy_df.collect()) >= 0.9


def test_model_learns_from_words_and_word_order(spark):
    phrases = {
        "sound reasoning": 1,
        "cheap pills": 0,
        "dog bites man": 1,
        "man bites dog": 0,
    }
    examples = [
        (f"{generate_text(3, seed)} {phrase}", label)
        for seed in range(100)
        for phrase, label in phrases.items()
    ]
    docs_df = create_numbered_documents_df(spark, [text for text, _ in examples])
    labels_df = create_labels_df(spark, enumerate(y for _, y in examples))
    model = train(docs_df, labels_df, TrainingConfig(rows_per_task=150))
    scores = score_texts(spark, model, [f"unseen words {phrase}" for phrase in phrases])
    assert [round(score) for score in scores] == list(phrases.values())
    assert np.array_equal(
        train(
            docs_df.repartition(3), labels_df, TrainingConfig(rows_per_task=150)
        ).weights,
        model.weights,
    )


def test_stronger_l1_penalty_or_smaller_sample_gives_sparser_weights(spark):
    docs_df = create_numbered_documents_df(
        spark, [generate_text(20, seed) for seed in range(60)]
    )
    labels_df = create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(60)])
    configs = (TrainingConfig(), TrainingConfig(l1=0.5), TrainingConfig(max_rows=5))
    baseline, penalised, sampled = (
        np.count_nonzero(train(docs_df, labels_df, config).weights)
        for config in configs
    )
    assert max(penalised, sampled) < baseline / 5


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 0)]])
def test_save_and_load_preserves_model_scores(spark, tmp_path, labels):
    texts = [PASSAGE, PASSAGE.upper(), generate_text(20, 7), None]
    path = str(tmp_path / "model.json")
    model = train(
        create_numbered_documents_df(spark, texts), create_labels_df(spark, labels)
    )
    model.save(spark, path)
    assert score_texts(spark, QualityModel.load(spark, path), texts) == score_texts(
        spark, model, texts
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rows = [(doc_id, generate_text(20, doc_id)) for doc_id in range(30)]

    def train_and_score(labels):
        return collect_sorted_tuples(
            quality_scores(
                spark,
                write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels=labels),
            )
        )

    baseline = train_and_score([(doc_id, doc_id % 2) for doc_id, _ in rows])
    assert any(held_out for _, held_out, _, _ in baseline)
    assert (
        train_and_score(
            [(doc_id, (doc_id + held_out) % 2) for doc_id, held_out, _, _ in baseline]
        )
        == baseline
    )


def test_model_trained_on_edge_case_labels_scores_every_text(spark):
    labels_df = create_labels_df(
        spark, [(6, 1), (6, 0), (6, None), (None, 1), (1, 0), (8, 0), (10, 1), (999, 1)]
    )
    scores = score_texts(
        spark,
        train(create_documents_df(spark, EDGE_CASE_ROWS), labels_df),
        [text for _, text in EDGE_CASE_ROWS],
    )
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert score_texts(
        spark,
        train(create_documents_df(spark, EDGE_CASE_ROWS), create_labels_df(spark, [])),
        [PASSAGE, None],
    ) == [0.5, 0.5]
