"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Features are unigram and bigram counts of words and *word shapes*, normalised by word count. A shape encodes a word's
capitalisation, its trailing punctuation and whether it repeats the previous word. Shapes let a model trained on a few
hundred labels generalise to unseen words and languages. Scores depend only on the text.
"""

import json
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_starts
from rollbook.llm.steps import IntermediateStore
from rollbook.llm.tokens import (
    hash_spans,
    make_text_udf,
    slice_by_bytes,
    to_utf8_bytes,
    find_word_spans,
)
from rollbook.sources.files import Location

# Word shapes collapse uppercase letters, digits and all other letters to one class each. Other bytes map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Up to ``max_rows`` labelled documents are sampled by id hash. In each of ``rounds`` rounds, tasks start from the
    same state and run ``passes`` epochs over about ``rows_per_task`` examples each, then their states are averaged.
    ``alpha`` and ``beta`` control the per-feature learning rate; ``l1`` and ``l2`` are the regularisation strengths.
    """

    max_rows: int = 20_000
    rows_per_task: int = 2_500
    rounds: int = 2
    passes: int = 2
    buckets: int = 2**18
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of label 1. Texts with no words, including nulls, use only the intercept."""
        return make_text_udf(
            partial(_score_texts, spark.sparkContext.broadcast(self.weights)), "double"
        )(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the non-zero weights to a new JSON file so that later corpora can be scored consistently."""
        indices = np.flatnonzero(self.weights)
        sparse = {
            "size": len(self.weights),
            "indices": indices.tolist(),
            "values": self.weights[indices].tolist(),
        }
        Location(spark, path).write_text(json.dumps(sparse))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        sparse = json.loads(Location(spark, path).read_text())
        weights = np.zeros(sparse["size"], np.float32)
        weights[sparse["indices"]] = sparse["values"]
        return cls(weights)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the model to the documents listed in ``labels``, which has columns ``doc_id`` and ``label`` (0 or 1).

    Null ids and null labels are ignored, and multiple labels for a document are averaged. If several texts share an
    id, the one that sorts first is used. With no training examples, every text scores 0.5.
    """
    spark = docs.sparkSession
    targets = (
        labels.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("int")).alias("label"))
    )
    candidates = targets.join(docs.select("doc_id").distinct(), "doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(candidates.limit(config.max_rows)), "doc_id"
    )

    state = np.zeros((2, config.buckets + 1), np.float32)
    with IntermediateStore(spark, "quality-training") as store:
        examples = store.save(
            labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        n_tasks = math.ceil(examples.count() / config.rows_per_task)
        for round_index in range(config.rounds if n_tasks else 0):
            sort_key = F.xxhash64("doc_id", F.lit(round_index))
            state = _train_round(
                examples.withColumns(
                    {"order": sort_key, "task": F.pmod(sort_key, n_tasks)}
                ),
                state,
                config,
            )
    return QualityModel(_compute_ftrl_weights(*state, config))


def extract_features(batch: pa.Array, n_buckets: int) -> tuple[Ragged, np.ndarray]:
    """Return each text's n-gram bucket indices and its feature value per occurrence (the inverse word count)."""
    texts = to_utf8_bytes(batch)
    spans = find_word_spans(texts)
    words = hash_spans(texts, spans)
    shapes = run_starts(words.values, words.owners).astype(np.uint64)
    last = spans.ends - 1
    for position in (
        spans.starts,
        np.minimum(spans.starts + 1, last),
        np.maximum(last - 1, spans.starts),
        last,
    ):
        shapes = shapes << np.uint64(8) | _BYTE_CLASSES[texts.values[position]]

    feature_groups = [
        tokens.ngrams(n)
        for tokens in (words, Ragged(shapes, words.offsets))
        for n in (1, 2)
    ]
    offsets = lengths_to_offsets(sum(ngrams.lengths for ngrams in feature_groups))
    indices = np.empty(offsets[-1], np.int64)
    write_offsets = offsets[:-1].copy()
    for ngrams in feature_groups:
        indices[concat_ranges(write_offsets, ngrams.lengths)] = (
            ngrams.values >> np.uint64(32)
        ) * np.uint64(n_buckets) >> np.uint64(32)
        write_offsets += ngrams.lengths
    return Ragged(indices, offsets), 1 / np.maximum(words.lengths, 1)


def _score_texts(weights: Broadcast, texts: pa.Array) -> pa.Array:
    features, scales = extract_features(texts, len(weights.value) - 1)
    weight_sums = np.bincount(
        features.owners, weights.value[features.values], len(texts)
    )
    return pa.array(_sigmoid(weight_sums * scales + weights.value[-1]))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute closed-form FTRL weights from the sums of adjusted gradients (``z``) and squared gradients (``n``)."""
    soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
    return -soft_thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _train_round(
    examples: DataFrame, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_task(rows: pa.Table) -> pa.Table:
        updated_state = _run_ftrl_updates(
            rows.sort_by("order"), broadcast_state.value, config
        )
        return pa.table(
            {
                "task": rows["task"][:1],
                "state": [updated_state.astype(np.float32).tobytes()],
            }
        )

    task_states = sorted(
        examples.groupBy("task")
        .applyInArrow(train_task, "task long, state binary")
        .collect()
    )
    broadcast_state.destroy()
    return np.mean(
        [np.frombuffer(row.state, np.float32) for row in task_states], axis=0
    ).reshape(state.shape)


def _run_ftrl_updates(
    rows: pa.Table, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    texts, vectors = rows["text"].combine_chunks(), []
    for batch_slice in slice_by_bytes(texts):
        features, scales = extract_features(texts[batch_slice], config.buckets)
        for buckets, scale in zip(
            np.split(features.values, features.offsets[1:-1]), scales
        ):
            indices, counts = np.unique(buckets, return_counts=True)
            vectors.append(
                (np.append(indices, config.buckets), np.append(counts * scale, 1.0))
            )

    state = state.astype(np.float64)
    z, n = state
    for (indices, scales), label in (
        list(zip(vectors, rows["label"].to_pylist())) * config.passes
    ):
        previous_n = n[indices]
        weights = _compute_ftrl_weights(z[indices], previous_n, config)
        gradient = (_sigmoid(weights @ scales) - label) * scales
        n[indices] = updated_n = previous_n + gradient**2
        z[indices] += (
            gradient
            - (np.sqrt(updated_n) - np.sqrt(previous_n)) / config.alpha * weights
        )
    return state
