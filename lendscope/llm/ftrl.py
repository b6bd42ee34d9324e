"""Multinomial logistic regression trained on Spark with follow-the-regularized-leader (McMahan et al., 2013).

In each epoch, every task trains on its own shard starting from the shared state, and the deltas are averaged.
Sharding depends only on the examples, so the model is independent of cluster size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from lendscope.llm.documents import split_batches
from lendscope.llm.features import Featurizer, SparseRows, stack_rows


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class FtrlTrainer:
    """FTRL trainer with per-coordinate learning rates (``alpha``, ``beta``) and elastic-net penalties (``l1``, ``l2``)."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2
    passes_per_epoch: int = 2
    batch_rows: int = 8
    shard_rows: int = 2000

    def fit(
        self,
        examples_df: DataFrame,
        featurize: Featurizer,
        n_features: int,
        n_classes: int,
    ) -> np.ndarray:
        """Fit feature-by-class weights on materialized rows of ``ticket``, ``text`` and ``target`` probabilities."""
        n_shards = max(-(-examples_df.count() // self.shard_rows), 1)
        sharded_df = examples_df.repartitionById(
            n_shards, pmod(xxhash64("ticket"), lit(n_shards)).cast("int")
        )
        # Per-weight accumulators: the adjusted gradient sum (z) and the sum of squared gradients.
        state = np.zeros((2, n_features, n_classes), np.float32)
        for _ in range(self.epochs):
            train_shard = partial(self._train_shard, state, featurize)
            deltas_df = sharded_df.sortWithinPartitions("ticket", "target").mapInArrow(
                train_shard, "cell long, change double"
            )
            delta_sums = (
                deltas_df.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
            )
            state.ravel()[delta_sums["cell"].to_numpy()] += (
                delta_sums["change"].to_numpy() / n_shards
            )
        return self.weights(state)

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from the optimizer state. A weight is exactly 0 where ``abs(z) <= l1``."""
        z, squared_grad_sum = state
        denominator = (self.beta + np.sqrt(squared_grad_sum)) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / denominator

    def update(self, state: np.ndarray, batch: SparseRows, targets: np.ndarray) -> None:
        """Update ``state`` in place from a mini-batch, touching only the features present in it."""
        active_features, inverse = np.unique(batch.features, return_inverse=True)
        prev_state = state[:, active_features]
        weights = self.weights(prev_state)
        errors = softmax(batch._replace(features=inverse).times(weights)) - targets
        gradient = np.stack(
            [
                np.bincount(inverse, batch.spread(error) * batch.values)
                for error in errors.T
            ],
            axis=1,
        )

        squared_grad_sum = prev_state[1] + gradient**2
        state[0, active_features] += (
            gradient
            - (np.sqrt(squared_grad_sum) - np.sqrt(prev_state[1]))
            / self.alpha
            * weights
        )
        state[1, active_features] = squared_grad_sum

    def _train_shard(
        self,
        initial_state: np.ndarray,
        featurize: Featurizer,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        featurized = [
            (featurize(batch["text"]), batch["target"].flatten().to_numpy())
            for batch in split_batches(batches)
        ]
        if not featurized:
            return
        inputs = stack_rows([features for features, _ in featurized])
        targets = np.concatenate([target for _, target in featurized]).reshape(
            -1, initial_state.shape[-1]
        )
        state = initial_state.copy()
        for _ in range(self.passes_per_epoch):
            for start in range(0, len(targets), self.batch_rows):
                self.update(
                    state,
                    inputs.rows(start, start + self.batch_rows),
                    targets[start : start + self.batch_rows],
                )
        delta = (state - initial_state).ravel()
        changed_idx = np.flatnonzero(delta)
        yield pa.record_batch(
            {"cell": changed_idx, "change": delta[changed_idx].astype(np.float64)}
        )
