"""Train several logistic regression models on overlapping rows, sharing each pass over the data.

MLlib fits one model at a time, so it would rescan the shared rows for each. Here Spark aggregates every model's
loss, gradient and Hessian in one pass. The Hessian is exact for the leading features and diagonal for the
rest, and L-BFGS corrects for the approximation: narrow tables converge in about ten passes, as with Newton's
method, and no aggregate exceeds a few times the model size. Rows are packed into blocks once, before the first pass.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Generator, Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, size, unwrap_udt

from tabweave.functions.arrow import rebatch
from tabweave.workspace import stage

_LEADING = 64
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-6
# Block layout: labels, a dense matrix of the leading features, and the rest in sparse COO format (row, column, value).
_PACKED = {
    "labels": np.float64,
    "matrix": np.float64,
    "owners": np.int32,
    "places": np.int32,
    "entries": np.float64,
}
_BLOCK_ROWS = 2048


class _LossDerivatives(NamedTuple):
    """The regularised loss at given weights, with its first and second derivatives."""

    loss: float
    gradient: np.ndarray
    diagonal: np.ndarray
    leading: np.ndarray


def fit_logistic_models(
    rows: DataFrame, label: Column, model: Column, n_models: int
) -> np.ndarray:
    """Fit each model and return its intercept followed by the weights for the MLlib vector ``features``.

    ``model`` is the zero-based ID of the model a row trains, or null to train all models. ``rows`` must not be
    empty. Weights have a standard normal prior (L2 regularisation). A model converges once a step's expected
    decrease is below a millionth of its loss.
    """
    vector = unwrap_udt("features")
    width = 1 + rows.select(coalesce(vector["size"], size(vector["values"]))).first()[0]
    training_df = rows.select(
        model.cast("int").alias("model"),
        label.cast("double").alias("label"),
        *(vector[part].alias(part) for part in ("indices", "values")),
    )
    schema = "model int, " + ", ".join(f"{name} binary" for name in _PACKED)
    examples = stage(
        training_df.mapInArrow(partial(_pack_examples, width), schema)
    ).frame

    fitted_weights = np.zeros((n_models, width))
    optimisers = [_minimise_loss(width) for _ in range(n_models)]
    trials = {
        model_id: next(optimiser) for model_id, optimiser in enumerate(optimisers)
    }
    while trials:
        for model_id, derivatives in _measure(examples, dict(trials)).items():
            try:
                trials[model_id] = optimisers[model_id].send(derivatives)
            except StopIteration as stop:
                fitted_weights[model_id] = stop.value
                del trials[model_id]
    return fitted_weights


def _minimise_loss(width: int) -> Generator[np.ndarray, _LossDerivatives, np.ndarray]:
    """Yield trial weights, receive their loss and derivatives, and return the converged weights."""
    weights = np.zeros(width)
    history = deque(maxlen=_REMEMBERED_STEPS if width > _LEADING else 0)
    current = yield weights
    step = _step(current, history)
    while (expected_decrease := -current.gradient @ step) > _TOLERANCE * current.loss:
        candidate = yield weights + step
        if candidate.loss <= current.loss - 1e-4 * expected_decrease:
            history.append((step, candidate.gradient - current.gradient))
            weights, current = weights + step, candidate
            step = _step(current, history)
        else:
            step = step / 2
    return weights


def _step(
    current: _LossDerivatives, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute a step with the L-BFGS two-loop recursion (Nocedal, 1980), initialised with the approximate Hessian."""
    direction, alphas = -current.gradient, []
    for weight_delta, gradient_delta in reversed(history):
        alphas.append(weight_delta @ direction / (weight_delta @ gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    step = direction / current.diagonal
    n_leading = len(current.leading)
    step[:n_leading] = np.linalg.solve(current.leading, direction[:n_leading])
    for weight_delta, gradient_delta in history:
        step += (
            alphas.pop() - gradient_delta @ step / (weight_delta @ gradient_delta)
        ) * weight_delta
    return step


def _measure(
    examples: DataFrame, trials: Mapping[int, np.ndarray]
) -> dict[int, _LossDerivatives]:
    """Evaluate each model's loss and derivatives at its trial weights, in one pass."""
    partial_sums = examples.mapInArrow(
        partial(_aggregate_partition, trials), "model int, place bigint, amount double"
    )
    totals = (
        partial_sums.groupBy("model", "place")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    derivatives = {}
    for model_id, weights in trials.items():
        model_totals = totals.filter(pc.field("model") == model_id)
        width = len(weights)
        n_leading = min(len(weights), _LEADING)
        sums = np.bincount(
            model_totals["place"].to_numpy(),
            model_totals["amount"].to_numpy(),
            1 + 2 * width + n_leading**2,
        )
        [loss], gradient, diagonal, leading = np.split(
            sums, [1, 1 + width, 1 + 2 * width]
        )
        leading = leading.reshape(n_leading, -1) + np.eye(n_leading)
        derivatives[model_id] = _LossDerivatives(
            loss + weights @ weights / 2, gradient + weights, diagonal + 1, leading
        )
    return derivatives


def _pack_examples(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack training examples into binary blocks, grouped by model."""
    for batch in batches:
        for model in pc.unique(batch["model"]):
            model_batch = batch.filter(
                pc.equal(batch["model"], model)
                if model.is_valid
                else batch["model"].is_null()
            )
            for block in rebatch([model_batch], _BLOCK_ROWS):
                parts = zip(
                    _block_parts(block, min(width, _LEADING)),
                    _PACKED.values(),
                    strict=True,
                )
                packed = [
                    pa.array([part.astype(dtype).tobytes()]) for part, dtype in parts
                ]
                yield pa.record_batch(
                    [pa.repeat(model, 1), *packed], ["model", *_PACKED]
                )


def _block_parts(examples: pa.Table, n_leading: int) -> list[np.ndarray]:
    """Convert examples to the arrays listed in ``_PACKED``. Column 0 is the intercept."""
    indices, vectors = (
        examples[name].combine_chunks() for name in ("indices", "values")
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(examples)), lengths)
    # Dense vectors have no explicit indices, so default to each value's position.
    col_indices = (
        1 + np.arange(len(values)) - (np.cumsum(lengths) - lengths)[row_indices]
    )
    col_indices[indices.is_valid().to_numpy(zero_copy_only=False)[row_indices]] = (
        1 + indices.flatten().to_numpy()
    )
    is_leading = col_indices < n_leading
    matrix = np.zeros((len(examples), n_leading))
    matrix[:, 0], matrix[row_indices[is_leading], col_indices[is_leading]] = (
        1,
        values[is_leading],
    )
    return [
        examples["label"].to_numpy(),
        matrix,
        row_indices[~is_leading],
        col_indices[~is_leading],
        values[~is_leading],
    ]


def _aggregate_partition(
    trials: Mapping[int, np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, model in enumerate(batch["model"].to_pylist()):
            block = [
                np.frombuffer(batch[name][row].as_py(), dtype)
                for name, dtype in _PACKED.items()
            ]
            for model_id in trials.keys() if model is None else trials.keys() & {model}:
                totals[model_id] = totals.get(model_id, 0) + _block_loss_derivatives(
                    trials[model_id], *block
                )
    for model_id, sums in totals.items():
        indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {
                "model": np.full(len(indices), model_id, np.int32),
                "place": indices,
                "amount": sums[indices],
            }
        )


def _block_loss_derivatives(weights: np.ndarray, *block: np.ndarray) -> np.ndarray:
    """Return one block's :class:`_LossDerivatives` fields as a flat array, without regularisation."""
    labels, matrix, row_indices, col_indices, values = block
    matrix = matrix.reshape(len(labels), -1)
    width, n_leading = len(weights), matrix.shape[1]
    log_odds = matrix @ weights[:n_leading] + np.bincount(
        row_indices, weights[col_indices] * values, len(labels)
    )
    probability = 0.5 + 0.5 * np.tanh(log_odds / 2)
    error = probability - labels
    variance = probability * (1 - probability)
    hessian = (matrix.T * variance) @ matrix
    return np.concatenate(
        [
            [np.logaddexp(0, (1 - 2 * labels) * log_odds).sum()],
            error @ matrix,
            np.bincount(col_indices, error[row_indices] * values, width)[n_leading:],
            hessian.diagonal(),
            np.bincount(col_indices, variance[row_indices] * values**2, width)[
                n_leading:
            ],
            hessian.ravel(),
        ]
    )
