"""A conditional Wasserstein GAN with distributed training.

Each row's categorical levels are sampled from the combinations in the real data. The generator maps these
levels and noise to the normal scores of the continuous fields. It is initialized to the best linear fit, so
a few rounds already give usable rows and later rounds learn what a linear model cannot capture.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, from_json, to_json

from tabweave.functions.arrow import matrix_to_vectors, vectors_to_matrix
from tabweave.functions.columns import col
from tabweave.functions.draws import normal_matrix
from tabweave.metrics.distances import field_distances
from tabweave.metrics.losses import DELTA_WARMUP, DRIFT_WEIGHT
from tabweave.operators.encoding import LevelBlocks
from tabweave.operators.sampling import sample_by_frequency
from tabweave.operators.series import HysteresisController, PlateauDetector, EmaSmoother
from tabweave.operators.training_logs import DEFAULT_CRITIC_STEPS
from tabweave.sources import files
from tabweave.spec import Field, FieldType, TableSpec
from tabweave.synthesizers.base import Source, Synthesizer, Weights, load_latest_arrays
from tabweave.synthesizers.network import Network, adam_step
from tabweave.synthesizers.training import (
    LinearFit,
    TrainingSet,
    cosine_decay_factor,
    one_hot_encode,
    records_to_dataframe,
    row_blocks,
)
from tabweave.workspace import Staged, background

LOG = logging.getLogger(__name__)

# Combines a row's levels into one value, so their joint distribution is fitted and sampled like any other field.
_COMBINATION = Field("_combination", FieldType.STRING)
_BETAS = (0.0, 0.9)
_NETWORKS = ("critic", "generator", "averaged", "best")
_HISTORY_SCHEMA = (
    "round_no int, n_train bigint, n_holdout bigint, w_distance double, d_loss double, g_loss double, "
    "n_critic int, val_wd array<double>, critic_rate double, generator_rate double"
)


@dataclass(frozen=True)
class AdversarialConfig:
    """Hyperparameters for :meth:`AdversarialSynthesizer.fit`. A weight of 0 disables its loss term.

    Training stops ``patience`` rounds after the best round, or after at most ``rounds``. In each round, every shard
    of about ``shard_rows`` rows is trained for ``passes`` local epochs before weights are averaged across shards.
    """

    rounds: int = 100
    patience: int = 20
    shard_rows: int = 6_000
    passes: int = 1
    batch_size: int = 128
    seed: int = 42
    holdout_share: float = 0.2
    margins_from_all: bool = False
    joint_levels: bool = True

    noise_width: int = 16
    hidden_width: int = 64
    generator_rate: float = 2e-3
    critic_rate: float = 4e-3
    final_rate_share: float = 0.05
    averaging: float = 0.999

    critic_steps: int = DEFAULT_CRITIC_STEPS
    validate_every: int = 5

    hinge: bool = False
    penalty_weight: float = 2.5
    drift_weight: float = DRIFT_WEIGHT
    feature_weight: float = 0.0
    covariance_weight: float = 0.0
    delta_weight: float = 0.0
    delta_warmup: int = DELTA_WARMUP


@dataclass(frozen=True)
class AdversarialNetworks:
    """The generator, the critic and their losses, for rows of ``n_scores`` scores and ``n_levels`` indicators."""

    config: AdversarialConfig
    n_scores: int
    n_levels: int

    @property
    def noise_width(self) -> int:
        """The noise dimension, at least ``n_scores`` so that the generator can represent any linear model."""
        return max(self.config.noise_width, self.n_scores)

    def sizes(self, network_name: str) -> list[int]:
        """Return the layer sizes of the critic or of a generator."""
        hidden_sizes = [self.config.hidden_width] * 2
        if network_name == "critic":
            return [self.n_scores + self.n_levels, *hidden_sizes, 1]
        return [self.noise_width + self.n_levels, *hidden_sizes, self.n_scores]

    def start(self, linear_fit: LinearFit, rng: np.random.Generator) -> Weights:
        """Initialize the weights so the critic scores all rows equally and the generator matches the linear fit."""
        generator, critic = (
            Network.random(self.sizes(name), rng) for name in ("generator", "critic")
        )
        generator.shortcut[: self.n_scores] = linear_fit.loadings
        generator.shortcut[self.noise_width :] = linear_fit.effects[:-1]
        generator.biases[-1][:] = linear_fit.effects[-1]
        return {
            "generator": generator.weights,
            "averaged": generator.weights.copy(),
            "critic": critic.weights,
        }

    def play(
        self,
        initial_state: Weights,
        round_no: int,
        critic_steps: int,
        batches: Iterator[np.ndarray],
        rng: np.random.Generator,
    ) -> Weights:
        """Train one round on a shard: one critic step per batch, one generator step per ``critic_steps`` batches."""
        config = self.config
        d = self.n_scores
        state = {name: array.copy() for name, array in initial_state.items()}
        generator, critic = (
            Network(self.sizes(name), state[name]) for name in ("generator", "critic")
        )
        lr_decay = cosine_decay_factor(round_no, config.rounds, config.final_rate_share)
        distances = []
        critic_losses = []
        generator_losses = []
        for step, real in enumerate(batches):
            noise = rng.standard_normal((len(real), self.noise_width), np.float32)
            fake = real.copy()
            fake[:, :d], cache = generator.forward(
                np.concatenate([noise, real[:, d:]], axis=1)
            )
            distance, loss, grad = self.critic_loss(
                critic, real, fake, rng.random((len(real), 1), np.float32)
            )
            adam_step(state, "critic", grad, config.critic_rate * lr_decay, _BETAS)
            distances.append(distance)
            critic_losses.append(loss)
            if step % critic_steps == 0:
                loss, grad = self.generator_loss(critic, real, fake, round_no)
                adam_step(
                    state,
                    "generator",
                    generator.to_weights(cache, grad),
                    config.generator_rate * lr_decay,
                    _BETAS,
                )
                ema_rate = max(
                    1 - config.averaging, 5 / (4 + state["generator_steps"][0])
                )
                state["averaged"] += ema_rate * (generator.weights - state["averaged"])
                generator_losses.append(loss)
        losses = [
            np.cumsum(values, dtype=float)[-1] / len(values)
            for values in (distances, critic_losses, generator_losses)
        ]
        return {**state, "losses": np.array(losses)}

    def critic_loss(
        self,
        critic: Network,
        real: np.ndarray,
        fake: np.ndarray,
        interp_weights: np.ndarray,
    ) -> tuple[float, float, np.ndarray]:
        """Return the Wasserstein distance estimate, the critic loss and its gradient w.r.t. the critic's weights."""
        config, n = self.config, len(real)
        critic_scores, cache = critic.forward(np.concatenate([real, fake]))
        labels = np.array([1, -1], real.dtype).repeat(n)[:, None]
        margin = labels * critic_scores
        if config.hinge:
            losses = np.maximum(1 - margin, 0)
            grad = -labels * (margin < 1)
        else:
            losses = config.drift_weight * critic_scores**2 - margin
            grad = 2 * config.drift_weight * critic_scores - labels
        penalty, penalty_grad = critic.slope_penalty(
            fake + interp_weights * (real - fake), self.n_scores
        )
        total_grad = (
            critic.to_weights(cache, grad / n) + config.penalty_weight * penalty_grad
        )
        return (
            margin.sum() / n,
            losses.sum() / n + config.penalty_weight * penalty,
            total_grad,
        )

    def generator_loss(
        self, critic: Network, real: np.ndarray, fake: np.ndarray, round_no: int
    ) -> tuple[float, np.ndarray]:
        """Return the generator loss and its gradient w.r.t. the generated scores."""
        config = self.config
        n = len(fake)
        d = self.n_scores
        critic_scores, cache = critic.forward(fake)
        loss = -critic_scores.mean()
        grad = critic.to_input(cache, np.full_like(critic_scores, -1 / n))[:, :d]
        real, fake = real[:, :d], fake[:, :d]
        if n < 2 or d == 0:
            return loss, grad
        if config.feature_weight:
            diff = fake.mean(axis=0) - real.mean(axis=0)
            loss += config.feature_weight * np.mean(diff**2)
            grad += config.feature_weight * 2 * diff / (n * d)
        if config.covariance_weight:
            diff = np.atleast_2d(np.cov(fake.T) - np.cov(real.T))
            loss += config.covariance_weight * np.mean(diff**2)
            grad += (
                config.covariance_weight
                * 4
                * (fake - fake.mean(axis=0))
                @ diff
                / ((n - 1) * d * d)
            )
        if delta_weight := config.delta_weight * min(
            1, round_no / max(config.delta_warmup, 1)
        ):
            diff = (fake[-1] - fake[0] - real[-1] + real[0]) / (n - 1)
            loss += delta_weight * np.mean(diff**2)
            grad[[0, -1]] += np.outer([-1, 1], delta_weight * 2 * diff / ((n - 1) * d))
        return loss, grad


class AdversarialSynthesizer(Synthesizer):
    """Generates rows using a moving average of the generator's weights. Strings default to a random word."""

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        spec: TableSpec,
        config: AdversarialConfig = AdversarialConfig(),
        key: Sequence[str] = (),
        folder: str | None = None,
        stop_after: int | None = None,
    ) -> AdversarialSynthesizer:
        """Clean and split ``df``, then train up to round ``stop_after`` at most. ``key`` lists the row ID columns.

        Without ``folder``, training starts from scratch. With it, the model is checkpointed there after every round
        and training resumes from the latest checkpoint, giving exactly the same result as an uninterrupted run.
        """
        spark = df.sparkSession
        dataset = _prepare_training_set(df, spec, config, key)
        model = cls(
            dataset.source,
            dataset.margins,
            {"config": asdict(config), "levels": dataset.blocks.levels},
        )
        if folder:
            settings = {
                "config": asdict(config),
                "spec": spec.to_records(),
                "rows": dataset.source.row_counts,
            }
            files.pin_settings(spark, f"{folder}/settings.json", settings)
            if cls.is_saved(spark, folder):
                weights, records = load_latest_arrays(spark, f"{folder}/weights")
                model = replace(model, weights=weights, records=records)

        # Validation does not affect training, so it runs concurrently with later rounds unless it must be checkpointed.
        with background(spark) as submit:
            validations = {}
            for record, weights in _train(
                dataset, model._game, model.weights, model.records, stop_after
            ):
                model = replace(
                    model, weights=weights, records=[*model.records, record]
                )
                if record["round_no"] % config.validate_every == 0:
                    validations[
                        submit(partial(model._validate, dataset, record["round_no"]))
                    ] = record
                if folder:
                    _record_validations(validations)
                    model.save_progress(folder)
            _record_validations(validations)
        return model

    @property
    def best_round(self) -> int:
        """The round with the lowest smoothed critic loss."""
        return self.records[-1]["best_round"]

    def at_best_round(self) -> AdversarialSynthesizer:
        """Return a copy of the model that generates with the best round's weights instead of the latest."""
        return replace(self, weights={**self.weights, "averaged": self.weights["best"]})

    def history(self) -> DataFrame:
        """Return one row per round. For validated rounds, ``val_wd`` lists each continuous field's holdout distance."""
        return records_to_dataframe(self.spark, self.records, _HISTORY_SCHEMA)

    def networks(self) -> dict[str, Network]:
        """Return the ``critic``, the latest ``generator``, and its ``averaged`` and ``best``-round versions."""
        return {
            name: Network(self._game.sizes(name), self.weights[name].astype(float))
            for name in _NETWORKS
        }

    def draw(self, df: DataFrame) -> DataFrame:
        """Sample categorical levels, then run the generator on them and on temperature-scaled noise."""
        blocks = LevelBlocks(self.settings["levels"])
        row_seed = F.col("_bits")
        if _COMBINATION.name in self.margins.spec.names:
            sampled_df = sample_by_frequency(
                df, self.margins, [_COMBINATION.name], row_seed
            )
            parsed_df = sampled_df.withColumn(
                _COMBINATION.name, from_json(_COMBINATION.name, "array<string>")
            )
            df = parsed_df.withColumns(
                {
                    name: col(_COMBINATION.name)[i]
                    for i, name in enumerate(blocks.levels)
                }
            )
        else:
            df = sample_by_frequency(df, self.margins, list(blocks.levels), row_seed)
        generator = self.networks()["averaged"]
        noise_width = self._game.noise_width
        sizes = blocks.sizes

        @arrow_udf("array<double>")
        def generate_scores(
            seeds: pa.Array, temperatures: pa.Array, codes: pa.Array
        ) -> pa.Array:
            noise = (
                normal_matrix(seeds.to_numpy(), noise_width)
                * temperatures.to_numpy()[:, None]
            )
            codes, chunks = vectors_to_matrix(codes, len(sizes)), row_blocks(
                len(noise), sum(sizes)
            )
            inputs = (
                np.hstack([noise[chunk], one_hot_encode(codes[chunk], sizes)])
                for chunk in chunks
            )
            return matrix_to_vectors(
                np.vstack([generator.apply(chunk) for chunk in inputs])
            )

        codes = F.array(*(blocks.code(name, col(name)) for name in blocks.levels)).cast(
            "array<int>"
        )
        scored_df = df.withColumn(
            "_scores", generate_scores(row_seed, F.col("_temperature"), codes)
        )
        score_cols = {
            name: F.col("_scores")[i]
            for i, name in enumerate(self.spec.continuous.names)
        }
        return scored_df.withColumns(score_cols).drop("_scores", _COMBINATION.name)

    @property
    def _game(self) -> AdversarialNetworks:
        config = AdversarialConfig(**self.settings["config"])
        return AdversarialNetworks(
            config,
            len(self.spec.continuous),
            LevelBlocks(self.settings["levels"]).width,
        )

    def _validate(self, dataset: TrainingSet, round_no: int) -> list[float]:
        if not self.spec.continuous:
            return []
        synthetic_df = self.generate(dataset.n_holdout, seed=dataset.seed)
        distances_df = field_distances(
            dataset.holdout, synthetic_df, self.spec, at_most=2 * dataset.n_holdout
        )
        distance_by_field = dict(
            distances_df.select("field_name", "wasserstein").collect()
        )
        LOG.info("hold-out distances after round %d: %s", round_no, distance_by_field)
        return [distance_by_field[name] for name in self.spec.continuous.names]


def _train(
    dataset: TrainingSet,
    networks: AdversarialNetworks,
    weights: Weights,
    history: Sequence[Mapping],
    stop_after: int | None,
) -> Iterator[tuple[dict, Weights]]:
    """Resume from ``history``, yielding each round's record and weights until the round limit or early stopping."""
    config = networks.config
    state = dict(weights) or networks.start(
        dataset.linear_fit(), np.random.default_rng(config.seed % 2**64)
    )
    best_weights = state.pop("best", state["averaged"])
    best_round = history[-1]["best_round"] if history else 0
    distance_ema = EmaSmoother()
    critic_loss_ema = EmaSmoother()
    step_controller = HysteresisController(config.critic_steps)
    plateau = PlateauDetector(config.patience)
    for record in history:
        plateau.update(critic_loss_ema.update(record["d_loss"]))
        step_controller.update(distance_ema.update(record["w_distance"]))

    for round_no in range(
        len(history) + 1, min(config.rounds, stop_after or config.rounds) + 1
    ):
        if round_no > 1 and plateau.exhausted:
            return
        train_shard = partial(networks.play, state, round_no, step_controller.level)
        state = dataset.run_round(
            round_no, train_shard, config.batch_size, config.passes
        )
        w_distance, d_loss, g_loss = state.pop("losses").tolist()
        if plateau.update(critic_loss_ema.update(d_loss)):
            best_weights = state["averaged"]
            best_round = round_no
        lr_decay = cosine_decay_factor(round_no, config.rounds, config.final_rate_share)
        record = {
            "round_no": round_no,
            "n_train": dataset.n_train,
            "n_holdout": dataset.n_holdout,
            "w_distance": w_distance,
            "d_loss": d_loss,
            "g_loss": g_loss,
            "n_critic": step_controller.update(distance_ema.update(w_distance)),
            "critic_rate": config.critic_rate * lr_decay,
            "generator_rate": config.generator_rate * lr_decay,
            "best_round": best_round,
        }
        LOG.info("trained: %s", record)
        yield record, {**state, "best": best_weights}


def _record_validations(validations: Mapping[Future, dict]) -> None:
    for future, record in validations.items():
        record["val_wd"] = future.result()


def _prepare_training_set(
    df: DataFrame, spec: TableSpec, config: AdversarialConfig, key: Sequence[str]
) -> TrainingSet:
    fields = spec.modelled
    source, values = Source.clean(df, spec, fields, key)
    if config.joint_levels and len(spec.categorical) > 1:
        combined_df = values.frame.withColumn(
            _COMBINATION.name, to_json(F.array(*map(col, spec.categorical.names)))
        )
        values = Staged(combined_df, values.n_rows, 2 * values.n_bytes)
        fields = fields + [_COMBINATION]
    return TrainingSet.prepare(source, values, fields, key, config)
