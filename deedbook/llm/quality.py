"""Text quality classifier: a two-layer network over pooled random-indexing word vectors, with temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.learning import Adam, Parameters, bounded_sample
from deedbook.llm.ragged import Ragged
from deedbook.llm.random_indexing import WordVectors
from deedbook.llm.texts import map_text_batches, sanitize_text

_HIDDEN = 32
_STEPS = 1000
_BATCH = 256
_RATE = 0.02
_WEIGHT_DECAY = 3e-4
# One in this many rows is held out from training to calibrate the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass
class Network:
    """Binary classifier with one ReLU hidden layer over mean-centred features."""

    centre: np.ndarray
    parameters: Parameters
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Train and calibrate the network. With no training rows, it always predicts 0.5."""
        rng = np.random.default_rng(0)
        parameters = {
            "hidden": rng.normal(0, 1, (features.shape[1], _HIDDEN))
            / features.shape[1] ** 0.5,
            "hidden_bias": np.zeros(_HIDDEN),
            "output": np.zeros(_HIDDEN),
            "output_bias": np.zeros(1),
        }
        network = cls(features.sum(axis=0) / max(len(labels), 1), parameters)
        calibration_idx, train_idx = np.split(
            rng.permutation(len(labels)), [len(labels) // _CALIBRATION_STRIDE]
        )
        optimizer = Adam(parameters, _RATE, _STEPS)
        for _ in range(_STEPS if len(train_idx) else 0):
            batch_idx = rng.choice(train_idx, _BATCH)
            optimizer.step(network._gradients(features[batch_idx], labels[batch_idx]))
        if len(calibration_idx):
            network.temperature = fit_temperature(
                network._layers(features[calibration_idx])[-1], labels[calibration_idx]
            )
        return network

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._layers(features)[-1] / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = features - self.centre
        hidden = np.maximum(
            inputs @ self.parameters["hidden"] + self.parameters["hidden_bias"], 0
        )
        return (
            inputs,
            hidden,
            hidden @ self.parameters["output"] + self.parameters["output_bias"],
        )

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> Parameters:
        inputs, hidden, logits = self._layers(features)
        grad_logits = (_sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.parameters["output"]) * (hidden > 0)
        return {
            "hidden": inputs.T @ grad_hidden
            + _WEIGHT_DECAY * self.parameters["hidden"],
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden + _WEIGHT_DECAY * self.parameters["output"],
            "output_bias": grad_logits.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a text has quality label 1."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> "QualityClassifier":
        """Train word vectors on all ``docs`` and the network on at most ``max_examples`` labelled documents.

        Labels other than 0 and 1, and labels with no matching document, are ignored. Examples are
        deduplicated by key, keeping the minimum label and the lexicographically largest text.
        """
        vectors = WordVectors.learn(docs, text=text)
        texts_df = docs.select(
            F.col(key).alias("key"), sanitize_text(text).alias("text")
        )
        valid_labels_df = labels.select(
            F.col(key).alias("key"), F.col(label).try_cast("int").alias("label")
        )
        valid_labels_df = valid_labels_df.where("label IN (0, 1)").join(
            texts_df.select("key").distinct(), "key", "left_semi"
        )
        sample_df = bounded_sample(
            valid_labels_df.groupBy("key").agg(F.min("label").alias("label")),
            max_examples,
            "key",
        )
        examples_df = (
            texts_df.join(F.broadcast(sample_df), "key")
            .groupBy("key", "label")
            .agg(F.max("text").alias("text"))
        )

        def extract_features(batch: pa.Array) -> pa.Array:
            return Ragged(
                vectors.pool(batch).ravel(),
                np.arange(len(batch) + 1) * vectors.features,
            ).to_lists()

        features_df = examples_df.withColumn(
            "text", map_text_batches(extract_features, F.col("text"), "array<float>")
        )
        _, targets, features = (
            column.combine_chunks()
            for column in features_df.toArrow().sort_by("key").columns
        )
        feature_matrix = features.flatten().to_numpy().reshape(-1, vectors.features)
        return cls(vectors, Network.fit(feature_matrix, targets.to_numpy()))

    def score(
        self, docs: DataFrame, *, text: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the probability predicted from each document's full text.

        Text that is null or has no words scores 0. All rows are preserved, including duplicates.
        """

        def predict_batch(batch: pa.Array) -> pa.Array:
            features = self.vectors.pool(batch)
            return pa.array(self.network.probabilities(features) * features.any(axis=1))

        return docs.withColumn(
            output_col, map_text_batches(predict_batch, sanitize_text(text), "double")
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss.

    Platt's smoothed targets prevent overconfidence when the classes are perfectly separated.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
