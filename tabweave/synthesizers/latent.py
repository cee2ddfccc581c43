"""Variational autoencoder (VAE) synthesizer with distributed, checkpointed and resumable training.

One part of the latent vector decodes to level probabilities. The other part, together with the levels,
decodes to the normal scores of the continuous fields. The score path is initialised from probabilistic
PCA, so it produces usable rows after only a few rounds.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from tabweave.functions.arrow import matrix_to_vectors, vectors_to_matrix
from tabweave.functions.columns import col
from tabweave.functions.draws import normal_matrix, row_seed, uniform_matrix
from tabweave.functions.vectors import assemble_vector
from tabweave.metrics.losses import KL_MAX, PENALTY_WEIGHTS, RECONSTRUCTION_WEIGHTS
from tabweave.metrics.sliced import random_directions, sliced_distances
from tabweave.operators.encoding import LevelBlocks, RowEncoder
from tabweave.operators.moments import DAMPING
from tabweave.operators.ranking import normal_scores
from tabweave.operators.sampling import LOGVAR_LIMIT, generate_row_numbers
from tabweave.operators.series import validation_plateau
from tabweave.sources import files
from tabweave.spec import TableSpec
from tabweave.synthesizers.base import (
    Source,
    Synthesizer,
    Weights,
    save_arrays,
    fitted_fields,
    load_latest_arrays,
    encode_free_text,
)
from tabweave.synthesizers.network import Network, adam_step, column_sums
from tabweave.synthesizers.training import (
    LinearFit,
    TrainingSet,
    cosine_decay_factor,
    one_hot_encode,
    records_to_dataframe,
    row_blocks,
)
from tabweave.workspace import Staged, run_concurrently, make_staging_path, stage

LOG = logging.getLogger(__name__)

_BETAS = (0.9, 0.999)
_INITIAL_NOISE = 0.05
_CALIBRATION_CODES = 10_000
_CALIBRATION_TOLERANCE = 1e-3
_CHECKS_SCHEMA = "round_no int, n_train bigint, n_holdout bigint, beta double, swd double, saved boolean, misses int"

_LazyLoss = Callable[[], float]
"""A lazily evaluated loss term. Training needs only the gradients, so it never evaluates the loss."""


@dataclass(frozen=True)
class LatentConfig:
    """Configuration for :meth:`LatentSynthesizer.fit`.

    Training runs for at most ``rounds`` rounds. It stops early once more than ``max_misses`` consecutive
    validations improve on the best result by less than ``min_gain``. In each round, every shard of about
    ``shard_rows`` rows trains for ``passes`` local epochs, then the weights are averaged across shards.
    """

    rounds: int = 400
    max_misses: int = 1
    min_gain: float = 0.002
    shard_rows: int = 6_000
    passes: int = 2
    batch_size: int = 256
    seed: int = 43
    holdout_share: float = 0.1
    margins_from_all: bool = False

    level_code_width: int = 4
    hidden_width: int = 64
    rate: float = 5e-3
    weight_decay: float = 1e-4
    max_gradient: float = 5.0

    kl_max: float = KL_MAX
    beta_warmup: int = 3
    training_directions: int = 32
    # The only loss term that captures nonlinear dependence. At its usual weight, noise from the other terms dominates.
    sliced_weight: float = 100.0

    validate_every: int = 5
    validation_temperature: float = 1.0

    def beta(self, round_no: int) -> float:
        """Return the weight of the penalty terms, which increases linearly to ``kl_max`` during warm-up."""
        return self.kl_max * min(1, round_no / max(self.beta_warmup, 1))


@dataclass(frozen=True)
class Autoencoder:
    """The encoder, both decoders and their objective, for ``n_scores`` scores and one-hot ``blocks``."""

    config: LatentConfig
    n_scores: int
    blocks: Sequence[int]

    @cached_property
    def sizes(self) -> dict[str, list[int]]:
        """Layer sizes per network. The latent vector has one dimension per score, then the level dimensions."""
        hidden_sizes = [self.config.hidden_width] * 2
        input_dim = self.n_scores + sum(self.blocks)
        return {
            "encoder": [
                input_dim,
                *hidden_sizes,
                2 * (self.n_scores + self.config.level_code_width),
            ],
            "level_decoder": [
                self.config.level_code_width,
                *hidden_sizes,
                sum(self.blocks),
            ],
            "score_decoder": [input_dim, *hidden_sizes, self.n_scores],
        }

    def start(self, linear_fit: LinearFit, rng: np.random.Generator) -> Weights:
        """Return initial weights that sample levels by frequency and encode and decode scores like ``linear_fit``."""
        networks = {
            name: Network.random(sizes, rng) for name, sizes in self.sizes.items()
        }
        encoder, level_decoder, score_decoder = networks.values()
        d = self.n_scores
        variances = np.sum(linear_fit.loadings**2, axis=1) + _INITIAL_NOISE
        level_decoder.biases[-1][:] = np.log(linear_fit.shares + 1e-9)
        score_decoder.shortcut[:] = np.vstack(
            [linear_fit.loadings, linear_fit.effects[:-1]]
        )
        score_decoder.biases[-1][:] = linear_fit.effects[-1]
        posterior = (
            np.vstack([np.eye(d), -linear_fit.effects])
            @ linear_fit.loadings.T
            / variances
        )
        encoder.shortcut[:, :d] = posterior[:-1]
        encoder.biases[-1].reshape(2, -1)[:, :d] = posterior[-1], np.log(
            _INITIAL_NOISE / variances
        )
        return {name: network.weights for name, network in networks.items()}

    def train(
        self,
        initial_state: Weights,
        linear_fit: LinearFit,
        round_no: int,
        batches: Iterator[np.ndarray],
        rng: np.random.Generator,
    ) -> Weights:
        """Train one shard for one round, taking one AdamW step with gradient clipping per batch.

        ``mean_<network>`` in the result holds the weights averaged over all steps to reduce noise.
        """
        config = self.config
        state = {name: array.copy() for name, array in initial_state.items()}
        networks = [Network(sizes, state[name]) for name, sizes in self.sizes.items()]
        learning_rate = config.rate * cosine_decay_factor(round_no, config.rounds, 0.0)
        loss_weights = self._term_weights(config.beta(round_no))
        mean_weights = {
            f"mean_{name}": np.zeros_like(state[name]) for name in self.sizes
        }
        for step, batch in enumerate(batches, 1):
            grads = self._gradients(networks, batch, linear_fit, loss_weights, rng)[1]
            clip_scale = config.max_gradient / max(
                config.max_gradient, float(np.linalg.norm(np.concatenate(grads)))
            )
            for name, grad in zip(self.sizes, grads, strict=True):
                adam_step(
                    state,
                    name,
                    clip_scale * grad,
                    learning_rate,
                    _BETAS,
                    config.weight_decay,
                )
                mean_weights[f"mean_{name}"] += (
                    state[name] - mean_weights[f"mean_{name}"]
                ) / step
        return state | mean_weights

    def objective(
        self,
        networks: Sequence[Network],
        rows: np.ndarray,
        linear_fit: LinearFit,
        beta: float,
        rng: np.random.Generator,
    ) -> tuple[float, list[np.ndarray]]:
        """Compute the six-term loss for a batch and its gradient for each network.

        The decoders run on the batch's posterior samples for ``mse`` and ``log_loss``, and on an equal number
        of prior samples for the terms that evaluate generated rows: ``sliced``, ``corr_gap`` and ``share_kl``.
        """
        loss_weights = self._term_weights(beta)
        loss_terms, grads = self._gradients(
            networks, rows, linear_fit, loss_weights, rng
        )
        return (
            sum(loss_weights[name] * loss_fn() for name, loss_fn in loss_terms.items()),
            grads,
        )

    def calibrated(self, state: Weights, target_freqs: np.ndarray) -> Weights:
        """Return the weights in ``state`` with level biases adjusted so that prior samples match ``target_freqs``.

        The aggregate posterior never matches the prior exactly, so training alone leaves the level frequencies
        off by a few percentage points.
        """
        weights = {name: state[name].copy() for name in self.sizes}
        decoder = Network(self.sizes["level_decoder"], weights["level_decoder"])
        latents = np.random.default_rng(0).standard_normal(
            (_CALIBRATION_CODES, decoder.sizes[0]), np.float32
        )
        while True:
            logit_batches = (
                decoder.forward(latents[chunk])[0]
                for chunk in row_blocks(len(latents), len(target_freqs))
            )
            generated_freqs = sum(
                self.probabilities(logits).sum(axis=0, dtype=float)
                for logits in logit_batches
            ) / len(latents)
            if (
                not np.abs(generated_freqs - target_freqs).max(initial=0)
                > _CALIBRATION_TOLERANCE
            ):
                return weights
            decoder.biases[-1] += np.log(
                (target_freqs + 1e-9) / (generated_freqs + 1e-9)
            )

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        """Apply softmax within each one-hot block."""
        return self._softmax(logits).T.copy()

    def pick(self, probabilities: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one level code per block by inverse transform sampling, using one uniform value each."""
        codes = np.zeros(uniforms.shape, int)
        cdf = probabilities.T.copy()
        for i, (start, stop) in enumerate(pairwise(self._bounds)):
            for previous, current in pairwise(cdf[start : stop - 1]):
                current += previous
            codes[:, i] = (cdf[start : stop - 1] < uniforms[:, i].copy()).sum(axis=0)
        return codes

    @cached_property
    def _bounds(self) -> list[int]:
        return list(accumulate(self.blocks, initial=0))

    def _term_weights(self, beta: float) -> dict[str, float]:
        penalties = {**PENALTY_WEIGHTS, "sliced": self.config.sliced_weight}
        return {
            **RECONSTRUCTION_WEIGHTS,
            **{name: beta * weight for name, weight in penalties.items()},
        }

    def _gradients(
        self,
        networks: Sequence[Network],
        rows: np.ndarray,
        linear_fit: LinearFit,
        loss_weights: Mapping[str, float],
        rng: np.random.Generator,
    ) -> tuple[dict[str, _LazyLoss], list[np.ndarray]]:
        """Return the loss terms and gradients for :meth:`objective`.

        Each decoder's backward pass directly follows its forward pass, while its layers are still in the CPU cache.
        """
        (encoder, level_decoder, score_decoder), n, d = (
            networks,
            len(rows),
            self.n_scores,
        )
        scores = rows[:, :d]
        levels = rows[:, d:]
        loss_terms = {}
        posterior, encoder_trace = encoder.forward(rows)
        latent_dim = posterior.shape[1] // 2
        mean = posterior[:, :latent_dim].copy()
        raw_logvar = posterior[:, latent_dim:].copy()
        logvar = raw_logvar.clip(-LOGVAR_LIMIT, LOGVAR_LIMIT)
        latents = rng.standard_normal((2 * n, latent_dim), np.float32).astype(
            rows.dtype, copy=False
        )
        scaled_noise = latents[:n] * np.exp(logvar / 2)
        latents[:n] = mean + scaled_noise

        def add_loss_term(
            name: str, loss_fn: _LazyLoss, grad: np.ndarray
        ) -> np.ndarray:
            loss_terms[name] = loss_fn
            return (loss_weights[name] * grad).astype(rows.dtype, order="C", copy=False)

        def run_level_decoder() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            logits, trace = level_decoder.forward(latents[:, d:])
            probs = self._softmax(logits)
            n_labels = n * max(len(self.blocks), 1)
            recon_probs = probs[:, :n].T.copy()
            generated_probs = probs[:, n:].copy()
            sampled_levels = one_hot_encode(
                self.pick(generated_probs.T, rng.random((n, len(self.blocks)))),
                self.blocks,
            )
            logit_grads = [
                add_loss_term(
                    "log_loss",
                    lambda: -np.sum(levels * np.log(recon_probs + 1e-12)) / n_labels,
                    (recon_probs - levels) / n_labels,
                ),
                add_loss_term(
                    "share_kl",
                    *self._share_gap(
                        generated_probs, linear_fit.shares.astype(rows.dtype)
                    ),
                ),
            ]
            return sampled_levels, *level_decoder.backward(
                trace, np.concatenate(logit_grads)
            )

        def run_score_decoder(
            sampled_levels: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            decoded, trace = score_decoder.forward(
                np.hstack([latents[:, :d], np.concatenate([levels, sampled_levels])])
            )
            error = decoded[:n] - scores
            generated = decoded[n:]
            n_values = max(scores.size, 1)
            directions = rng.standard_normal(
                (self.config.training_directions, d), np.float32
            )
            recon_grad = add_loss_term(
                "mse", lambda: np.sum(error**2) / n_values, 2 * error / n_values
            )
            generated_grad = add_loss_term(
                "sliced", *_sliced_wasserstein_loss(generated, scores, directions)
            )
            generated_grad += add_loss_term(
                "corr_gap", *_correlation_loss(generated, linear_fit.correlation)
            )
            return score_decoder.backward(
                trace, np.concatenate([recon_grad, generated_grad])
            )

        sampled_levels, level_grad, level_input_grad = run_level_decoder()
        score_grad, score_input_grad = run_score_decoder(sampled_levels)
        latent_grad = np.hstack([score_input_grad[:n, :d], level_input_grad[:n]])
        var_minus_one = np.expm1(logvar)
        kl_grad = np.hstack([mean, var_minus_one / 2]) / mean.size
        posterior_grad = add_loss_term(
            "kl", lambda: np.mean(mean**2 + var_minus_one - logvar) / 2, kl_grad
        )
        posterior_grad += np.hstack([latent_grad, latent_grad * scaled_noise / 2])
        posterior_grad[:, latent_dim:] *= logvar == raw_logvar
        return loss_terms, [
            encoder.to_weights(encoder_trace, posterior_grad),
            level_grad,
            score_grad,
        ]

    def _softmax(self, logits: np.ndarray) -> np.ndarray:
        """Compute :meth:`probabilities` transposed (one row per level), since NumPy is slow along short rows."""
        probs = logits.T.copy()
        for start, stop in pairwise(self._bounds):
            probs[start:stop] -= probs[start:stop].max(axis=0)
        probs /= self._block_sums(np.exp(probs, out=probs))
        return probs

    def _block_sums(self, level_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(level_values, self._bounds[:-1]).repeat(
            self.blocks, axis=0
        )

    def _share_gap(
        self, level_probs: np.ndarray, target_freqs: np.ndarray
    ) -> tuple[_LazyLoss, np.ndarray]:
        n = level_probs.shape[1]
        generated_freqs = column_sums(level_probs.T.copy()) / n + 1e-12
        weight = target_freqs / np.array(self.blocks).repeat(self.blocks)
        probs = level_probs.astype(float)
        grad = probs * -weight[:, None] / generated_freqs.astype(float)[:, None] / n
        grad -= probs * self._block_sums(grad)
        return (
            lambda: np.sum(weight * np.log((target_freqs + 1e-12) / generated_freqs)),
            grad.T,
        )


def _sliced_wasserstein_loss(
    generated: np.ndarray, real: np.ndarray, directions: np.ndarray
) -> tuple[_LazyLoss, np.ndarray]:
    directions = directions / np.sqrt(
        (directions * directions).sum(axis=1, keepdims=True)
    )
    generated_proj = directions @ generated.T
    real_proj = directions @ real.T
    real_proj.sort()
    sort_indices = generated_proj.argsort()
    matched_proj = np.empty_like(generated_proj)
    sort_indices += np.arange(0, generated_proj.size, len(generated))[:, None]
    matched_proj.ravel()[sort_indices.ravel()] = real_proj.ravel()
    diffs = generated_proj - matched_proj
    return lambda: np.mean(np.abs(diffs)), np.sign(diffs).T @ directions / diffs.size


def _correlation_loss(
    generated: np.ndarray, target_corr: np.ndarray
) -> tuple[_LazyLoss, np.ndarray]:
    if min(generated.shape) < 2:
        return lambda: 0.0, np.zeros_like(generated)
    n = len(generated)
    centred = generated - column_sums(generated) / n
    std = np.sqrt(column_sums(centred * centred) / n + DAMPING)
    standardised = centred / std
    corr_diff = standardised.T @ standardised / n - target_corr
    corr_diff.flat[:: len(corr_diff) + 1] = 0
    grad = (
        (2 * standardised).astype(corr_diff.dtype)
        @ np.sign(corr_diff)
        / (corr_diff.size * n)
    )
    return (
        lambda: np.mean(np.abs(corr_diff)),
        (grad - standardised * (column_sums(grad * standardised) / n)) / std,
    )


class LatentSynthesizer(Synthesizer):
    """Decodes random latent vectors. String fields without a provider are sampled from their source values."""

    default_temperature = 0.8

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        spec: TableSpec,
        config: LatentConfig = LatentConfig(),
        key: Sequence[str] = (),
        folder: str | None = None,
        stop_after: int | None = None,
    ) -> LatentSynthesizer:
        """Train, or resume from the checkpoint in ``folder``, and return the best model reloaded from that folder."""
        folder = folder or make_staging_path(rows.sparkSession, "latent")
        return LatentTraining(rows, spec, config, key, folder).run(stop_after)

    def history(self) -> DataFrame:
        """Return one row per validation, with the KL weight ``beta``, ``swd``, the ``saved`` flag and ``misses``."""
        return records_to_dataframe(self.spark, self.records, _CHECKS_SCHEMA)

    def networks(self) -> dict[str, Network]:
        """Return the ``encoder``, ``level_decoder`` and ``score_decoder`` networks by name."""
        layer_sizes = self._autoencoder.sizes
        return {
            name: Network(sizes, self.weights[name].astype(float))
            for name, sizes in layer_sizes.items()
        }

    def encode(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Encode complete rows, returning ``keep_cols`` and the latent posterior's mean ``mu`` and ``logvar``."""
        encoder = self.networks()["encoder"]
        latent_dim = encoder.sizes[-1] // 2

        @arrow_udf("array<double>")
        def compute_posterior(encoded: pa.Array) -> pa.Array:
            return matrix_to_vectors(
                encoder.apply(vectors_to_matrix(encoded, encoder.sizes[0]))
            )

        encoded_df = (
            RowEncoder(self.margins)
            .encode(rows, keep_cols)
            .withColumn("encoded", compute_posterior("encoded"))
        )
        mean = F.slice("encoded", 1, latent_dim)
        logvar = F.slice("encoded", latent_dim + 1, latent_dim)
        return encoded_df.select(
            *map(col, keep_cols), mean.alias("mu"), logvar.alias("logvar")
        )

    def draw(self, rows: DataFrame) -> DataFrame:
        """Decode a random latent vector per row. Temperature scales the score dimensions, not level frequencies."""
        autoencoder = self._autoencoder
        networks = self.networks()
        seed_col = F.col("_bits")
        d = autoencoder.n_scores
        block_sizes = autoencoder.blocks
        level_dim = autoencoder.config.level_code_width

        def decode_chunk(seeds: np.ndarray, temperatures: np.ndarray) -> np.ndarray:
            score_latents, level_latents = np.hsplit(
                normal_matrix(seeds, d + level_dim), [d]
            )
            logits = networks["level_decoder"].apply(level_latents)
            codes = autoencoder.pick(
                autoencoder.probabilities(logits),
                uniform_matrix(~seeds, len(block_sizes)),
            )
            inputs = np.hstack(
                [
                    score_latents * temperatures[:, None],
                    one_hot_encode(codes, block_sizes),
                ]
            )
            return np.hstack([networks["score_decoder"].apply(inputs), codes])

        @arrow_udf("array<double>")
        def decode(seeds: pa.Array, temperatures: pa.Array) -> pa.Array:
            seeds, temperatures, chunks = (
                seeds.to_numpy(),
                temperatures.to_numpy(),
                row_blocks(len(seeds), sum(block_sizes)),
            )
            return matrix_to_vectors(
                np.vstack(
                    [
                        decode_chunk(seeds[chunk], temperatures[chunk])
                        for chunk in chunks
                    ]
                )
            )

        blocks = LevelBlocks(self.settings["levels"])
        decoded = F.col("_decoded")
        field_exprs = {
            name: decoded[i] for i, name in enumerate(self.spec.continuous.names)
        }
        field_exprs |= {
            name: blocks.level(name, decoded[d + i])
            for i, name in enumerate(blocks.levels)
        }
        return (
            rows.withColumn("_decoded", decode(seed_col, F.col("_temperature")))
            .withColumns(field_exprs)
            .drop("_decoded")
        )

    @property
    def _autoencoder(self) -> Autoencoder:
        config = LatentConfig(**self.settings["config"])
        return Autoencoder(
            config,
            len(self.spec.continuous),
            LevelBlocks(self.settings["levels"]).sizes,
        )


class LatentTraining:
    """A training run that saves its best model to a folder and checkpoints to ``progress`` at every validation.

    The train/holdout split and every round are deterministic given the seed, so a run resumed from its
    latest checkpoint produces exactly the same result as an uninterrupted run.
    """

    def __init__(
        self,
        rows: DataFrame,
        spec: TableSpec,
        config: LatentConfig,
        key: Sequence[str],
        folder: str,
    ) -> None:
        self.spark = rows.sparkSession
        self.config = config
        self.folder = folder
        fields = fitted_fields(spec)
        source, staged = Source.clean(rows, spec, fields, key)
        settings = {
            "config": asdict(config),
            "spec": spec.to_records(),
            "rows": source.row_counts,
        }
        files.pin_settings(self.spark, f"{folder}/settings.json", settings)
        staged, self.tables = encode_free_text(staged, fields)
        self.data = TrainingSet.prepare(source, staged, fields, key, config)
        self.linear, self.holdout = run_concurrently(
            self.spark, self.data.linear_fit, self._holdout_points
        )

    def run(self, stop_after: int | None = None) -> LatentSynthesizer:
        """Train from the latest checkpoint, if any, then reload and return the best model.

        If ``stop_after`` is set, stop no later than the first validation at or after that round.
        """
        config, data = self.config, self.data
        autoencoder = Autoencoder(
            config, len(data.source.spec.continuous), data.blocks.sizes
        )
        settings = {"config": asdict(config), "levels": data.blocks.levels}
        model = LatentSynthesizer(
            data.source, data.margins, settings, tables=self.tables
        )
        state, history = self._progress()
        best_weights = (
            load_latest_arrays(self.spark, f"{self.folder}/weights")[0]
            if history
            else None
        )
        state = state or autoencoder.start(
            self.linear, np.random.default_rng(config.seed % 2**64)
        )
        early_stopping = validation_plateau(config.max_misses, config.min_gain)
        for record in history:
            early_stopping.update(record["swd"])

        round_no = history[-1]["round_no"] if history else 0
        stop_round = (
            math.ceil((stop_after or config.rounds) / config.validate_every)
            * config.validate_every
        )
        while (
            round_no < min(config.rounds, stop_round) and not early_stopping.exhausted
        ):
            round_no += 1
            train_shard = partial(autoencoder.train, state, self.linear, round_no)
            state = data.run_round(
                round_no, train_shard, config.batch_size, config.passes
            )
            if round_no % config.validate_every and round_no < config.rounds:
                continue
            mean_weights = {name: state[f"mean_{name}"] for name in autoencoder.sizes}
            model = replace(
                model, weights=autoencoder.calibrated(mean_weights, self.linear.shares)
            )
            swd = self.validate(model)
            if (improved := early_stopping.update(swd)) or best_weights is None:
                best_weights = model.weights
            record = {
                "round_no": round_no,
                "n_train": data.n_train,
                "n_holdout": data.n_holdout,
            }
            record |= {
                "beta": config.beta(round_no),
                "swd": swd,
                "saved": improved,
                "misses": early_stopping.misses,
            }
            history.append(record)
            replace(model, weights=best_weights, records=history).save_progress(
                self.folder
            )
            save_arrays(self.spark, f"{self.folder}/progress", state, history)
            LOG.info("checked: %s", history[-1])
        return Synthesizer.load(
            self.spark, self.folder, {f.name: f.provider for f in data.source.spec}
        )

    def validate(self, model: LatentSynthesizer) -> float:
        """Compute the sliced Wasserstein distance from the holdout set to an equal-sized, fixed-seed synthetic sample."""
        seed = self.config.seed
        temperature = self.config.validation_temperature
        seeded_df = generate_row_numbers(self.spark, self.data.n_holdout).select(
            row_seed(seed, "validation", "row_no").alias("_bits"),
            lit(temperature).alias("_temperature"),
        )
        points_df = self.holdout.frame.unionByName(
            self._points(model.draw(seeded_df), False)
        )
        directions = random_directions(
            len(model.spec.continuous) or self.data.blocks.width, seed=seed % 2**64
        )
        return float(
            np.mean(
                sorted(
                    row.distance
                    for row in sliced_distances(
                        points_df, "point", directions
                    ).collect()
                )
            )
        )

    def _holdout_points(self) -> Staged:
        holdout_df = self.data.holdout
        spec = self.data.source.spec
        return stage(
            self._points(
                normal_scores(holdout_df, spec) if spec.continuous else holdout_df,
                is_real=True,
            )
        )

    def _points(self, scores_df: DataFrame, is_real: bool) -> DataFrame:
        """Build validation vectors from the scores, or from the one-hot blocks if there are no continuous fields."""
        blocks = self.data.blocks
        continuous_cols = self.data.source.spec.continuous.names
        encoded_df = scores_df.withColumns(
            {name: blocks.code(name, col(name)) for name in blocks.levels}
        )
        point = (
            assemble_vector(continuous_cols)
            if continuous_cols
            else blocks.one_hot().cast("array<double>")
        )
        return encoded_df.select(lit(is_real).alias("is_real"), point.alias("point"))

    def _progress(self) -> tuple[Weights, list[dict]]:
        try:
            return load_latest_arrays(self.spark, f"{self.folder}/progress")
        except FileNotFoundError:
            return {}, []
