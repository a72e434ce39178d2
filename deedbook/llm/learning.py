"""Shared training utilities: bounded sampling, distributed table aggregation and the Adam optimizer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_BLOCK_SCHEMA = "block int, cells binary"
_NUM_BLOCKS = 512
_HASH_RANGE = 2**53

Parameters = dict[str, np.ndarray]


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across retries."""
    return F.pmod(F.xxhash64(*columns), _HASH_RANGE) / _HASH_RANGE


def bounded_sample(df: DataFrame, limit: int, *hash_columns: Column | str) -> DataFrame:
    """Sample at most ``limit`` rows by hashing ``hash_columns``. Tasks prefilter so only likely candidates are sorted."""
    fraction = 1.25 * (limit + 16) / max(df.count(), 1)
    return (
        df.where(deterministic_uniform(*hash_columns) < fraction)
        .orderBy(deterministic_uniform(*hash_columns))
        .limit(limit)
    )


def table_to_blocks(table: np.ndarray) -> pa.RecordBatch:
    """Serialize a task's integer table to ``TABLE_BLOCK_SCHEMA`` rows for aggregation by ``sum_tables``."""
    blocks = np.array_split(table.astype(np.int64, copy=False).ravel(), _NUM_BLOCKS)
    return _blocks_to_record_batch(
        {block_id: block for block_id, block in enumerate(blocks) if block.any()}
    )


def sum_tables(blocks_df: DataFrame, shape: int | tuple[int, ...]) -> np.ndarray:
    """Sum per-task tables on the executors and collect only the total. Integer sums are exact in any order."""

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                sums[block_id] = sums.get(block_id, 0) + np.frombuffer(
                    cells.as_buffer(), np.int64
                )
        yield _blocks_to_record_batch(sums)

    total = np.zeros(shape, np.int64)
    block_views = np.array_split(total.ravel(), _NUM_BLOCKS)
    for block_id, cells in (
        blocks_df.repartition("block")
        .mapInArrow(sum_blocks, TABLE_BLOCK_SCHEMA)
        .collect()
    ):
        block_views[block_id][:] = np.frombuffer(cells, np.int64)
    return total


def _blocks_to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    cells = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
    return pa.record_batch(
        {"block": pa.array(list(blocks), pa.int32()), "cells": cells}
    )


class RowAccumulator:
    """Scatter-adds batches of vectors into the rows of a zero-initialized ``table``."""

    def __init__(self, size: int, width: int, dtype: np.dtype):
        self.table = np.zeros((size, width), dtype)
        # Indexing dominates the cost, so view adjacent cells as one complex number to update two per index.
        self._packed = (
            self.table
            if width % 2
            else self.table.view(np.result_type(dtype, np.complex64))
        )
        self._cells = np.arange(self._packed.size).reshape(self._packed.shape)

    def add(self, row_indices: np.ndarray, vectors: np.ndarray) -> None:
        flat_indices = self._cells.take(row_indices.ravel(), axis=0)
        np.add.at(
            self._packed.ravel(),
            flat_indices.ravel(),
            vectors.ravel().view(self._packed.dtype),
        )


def sum_by_row(row_indices: np.ndarray, vectors: np.ndarray, size: int) -> np.ndarray:
    """Sum vectors by row index into a table of ``size`` rows, giving the gradient of an embedding lookup."""
    accumulator = RowAccumulator(size, vectors.shape[-1], vectors.dtype)
    accumulator.add(row_indices, vectors)
    return accumulator.table


class Adam:
    """In-place Adam optimizer whose learning rate decays linearly to zero over ``steps`` steps."""

    def __init__(
        self, parameters: Parameters, rate: float, steps: int, max_norm: float = 1.0
    ):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._max_norm = max_norm
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in parameters.items()
        }
        self._taken = 0

    def step(self, gradients: Parameters) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        grad_norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients.values())
            ** 0.5
        )
        clip_factor = self._max_norm / max(grad_norm, self._max_norm)
        for name, gradient in gradients.items():
            gradient = gradient * clip_factor
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._parameters[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
