"""Text classifier using logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad click prediction: a view from the trenches", 2013. Features are unigrams and bigrams of both
lowercased words and word shapes, such as ``Aa,`` or ``A!!``. Shape features help the model generalize from a few
examples to unseen words and other languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    hash_strings,
    hash_windows,
    slice_texts_by_bytes,
)
from tillhouse.llm.columns import select_id_and_text
from tillhouse.operators.rows import first_per_key, repartition_by_keys
from tillhouse.session import materialize

_WORD_SHAPE_PATTERNS = {
    r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}
_BOUNDARY_HASH = np.array([1], np.uint64)
_REPEATED_WORD_HASH = np.uint64(2)


class Features(NamedTuple):
    places: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``max_examples`` caps the training set; ``shard_examples`` is the approximate cap per task."""

    feature_bits: int = 20
    max_examples: int = 20_000
    shard_examples: int = 2_500
    epochs: int = 8
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01


@dataclass(frozen=True)
class Classifier:
    """Logistic regression model. ``weights`` holds ``2 ** feature_bits`` values regardless of corpus size."""

    feature_bits: int
    weights: Broadcast

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for a whole text. Null is treated as empty; an untrained model gives 0.5."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            weights = self.weights.value
            margins = [
                weights[vector.places] @ vector.values
                for vector in hashed_ngrams(texts, self.feature_bits)
            ]
            return pa.array(_sigmoid(np.array(margins, np.float64)))

        return probability(text.cast("string"))


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Other labels are ignored, and multiple labels for a document are averaged. If more than ``max_examples`` documents
    are labelled, those with the smallest ID hashes are sampled. Shards are trained in parallel and their weights are
    averaged. IDs are only used to select and order the examples, so the model doesn't depend on the partitioning.
    """
    docs = select_id_and_text(docs)
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    candidates = valid_labels.join(docs, "doc_id", "semi").withColumn(
        "lot", F.xxhash64("doc_id")
    )
    sample = materialize(candidates.orderBy("lot").limit(config.max_examples))
    num_shards = sample.count() // config.shard_examples + 1
    examples = docs.join(F.broadcast(sample), "doc_id").withColumn(
        "shard", F.pmod("lot", F.lit(num_shards))
    )
    examples = repartition_by_keys(
        first_per_key(examples, ["doc_id"], ["text"]), "shard"
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        features = [
            vector
            for texts in shard["text"].chunks
            for vector in hashed_ngrams(texts, config.feature_bits)
        ]
        shard_weights = train_ftrl(features, shard["label"].to_numpy(), config)
        return pa.table(
            {
                "place": np.flatnonzero(shard_weights),
                "weight": shard_weights[shard_weights != 0],
            }
        )

    shard_weights = examples.groupBy("shard").applyInArrow(
        train_shard, "place long, weight double"
    )
    mean_weights = (
        shard_weights.groupBy("place")
        .agg((F.sum("weight") / num_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(2**config.feature_bits)
    weights[mean_weights["place"].to_numpy()] = mean_weights["weight"].to_numpy()
    return Classifier(
        config.feature_bits, docs.sparkSession.sparkContext.broadcast(weights)
    )


def train_ftrl(
    features: list[Features], labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Fit weights with per-feature learning rates. A weight is zero while its FTRL accumulator has ``|z| <= l1``."""
    z, squared_grad_sums = np.zeros((2, 2**config.feature_bits))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        thresholded_z = z[indices] - np.clip(z[indices], -config.l1, config.l1)
        return -thresholded_z / (
            (config.beta + np.sqrt(squared_grad_sums[indices])) / config.alpha
            + config.l2
        )

    for _ in range(config.epochs):
        for (indices, values), label in zip(features, labels):
            weights = compute_weights(indices)
            old_sums = squared_grad_sums[indices]
            gradient = (_sigmoid(weights @ values) - label) * values
            squared_grad_sums[indices] = new_sums = old_sums + gradient**2
            z[indices] += (
                gradient
                - (np.sqrt(new_sums) - np.sqrt(old_sums)) / config.alpha * weights
            )
    return compute_weights(slice(None))


def hashed_ngrams(texts: pa.Array, feature_bits: int) -> Iterator[Features]:
    """Yield a sparse vector per text: square roots of relative n-gram frequencies, plus a bias term at index 0."""
    for chunk in slice_texts_by_bytes(texts):
        words = TokenizedTexts(texts[chunk])
        all_shape_hashes = _hash_shapes(words.vocabulary)[words.codes]
        all_word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
        for word_hashes, shape_hashes in zip(
            *(
                np.split(hashes, words.bounds[1:-1])
                for hashes in (all_word_hashes, all_shape_hashes)
            )
        ):
            shape_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = _REPEATED_WORD_HASH
            tokens = np.concatenate(
                [
                    _BOUNDARY_HASH,
                    word_hashes,
                    _BOUNDARY_HASH,
                    shape_hashes,
                    _BOUNDARY_HASH,
                ]
            )
            ngram_ids = (
                np.concatenate([tokens, hash_windows(tokens, 2)]) * GOLDEN_RATIO_64
                >> 64 - feature_bits
            )
            indices, counts = np.unique(
                np.maximum(ngram_ids.astype(np.int32), 1), return_counts=True
            )
            values = np.concatenate(
                [[0.5], 2 * np.sqrt(counts / len(ngram_ids))], dtype=np.float32
            )
            yield Features(np.concatenate([[0], indices], dtype=np.int32), values)


def _hash_shapes(words: pa.Array) -> np.ndarray:
    shapes = words
    shape_indices = np.arange(len(words))
    for pattern, replacement in _WORD_SHAPE_PATTERNS.items():
        encoded = pc.replace_substring_regex(
            shapes, pattern, replacement
        ).dictionary_encode()
        shapes = encoded.dictionary
        shape_indices = encoded.indices.to_numpy()[shape_indices]
    return hash_strings(shapes, seed=1)[shape_indices]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
