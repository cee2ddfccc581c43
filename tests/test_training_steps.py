"""Tests that training steps avoid redundant computation and work that does not affect the weights."""

import tracemalloc

import numpy as np
import pytest

from tabweave.synthesizers import network, training
from tabweave.synthesizers.adversarial import AdversarialConfig, AdversarialNetworks
from tabweave.synthesizers.latent import Autoencoder, LatentConfig
from tabweave.synthesizers.training import LinearFit
from tests.test_networks import BLOCK_SIZES, make_random_network, make_random_rows


def count_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def test_gradient_penalty_computes_derivatives_once_per_layer(monkeypatch):
    rng = np.random.default_rng(0)
    calls = count_calls(monkeypatch, network, "_slopes")
    assert (
        make_random_network([8, 6, 6, 1], rng).slope_penalty(make_random_rows(rng), 8)[
            0
        ]
        > 0
    )
    assert len(calls) == 2


def test_in_place_updates_match_reference_adamw():
    grads = np.random.default_rng(0).standard_normal((4, 9))
    for beta1, weight_decay in [(0.0, 0.0), (0.9, 0.1)]:
        state = {"w": np.ones(9)}
        weights = np.ones(9)
        first_moment = 0
        second_moment = 0
        for step, grad in enumerate(grads, 1):
            network.adam_step(state, "w", grad, 0.01, (beta1, 0.99), weight_decay)
            first_moment = beta1 * first_moment + (1 - beta1) * grad
            second_moment = 0.99 * second_moment + 0.01 * grad**2
            update = (
                first_moment
                / (1 - beta1**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights = weights - 0.01 * (update + weight_decay * weights)
        np.testing.assert_allclose(state["w"], weights, rtol=1e-12)


def test_autoencoder_trains_without_computing_loss(monkeypatch):
    rng = np.random.default_rng(0)
    autoencoder = Autoencoder(LatentConfig(hidden_width=6), 3, BLOCK_SIZES)
    initial_weights = {
        name: make_random_network(sizes, rng).weights
        for name, sizes in autoencoder.sizes.items()
    }
    linear_fit = LinearFit(None, None, np.eye(3), np.array([0.7, 0.3, 0.2, 0.5, 0.3]))
    log_calls = count_calls(monkeypatch, np, "log")
    trained_weights = autoencoder.train(
        initial_weights, linear_fit, 1, iter([make_random_rows(rng)]), rng
    )
    assert not log_calls
    assert all(
        np.abs(trained_weights[name] - initial_weights[name]).max() > 1e-3
        for name in initial_weights
    )


def test_encoding_does_not_materialize_hidden_activations_for_all_rows():
    rng = np.random.default_rng(0)
    encoder = make_random_network([3, 64, 64, 2], rng)
    rows = rng.standard_normal((10_001, 3))
    tracemalloc.start()
    codes = encoder.apply(rows)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(codes, encoder.forward(rows)[0], rtol=0, atol=1e-10)
    assert peak_bytes < 8 * 64 * len(rows) / 4


@pytest.mark.parametrize(
    ("sizes", "n_expansions"), [([], 2), ([2, 3], 2), ([2, 600], 32)]
)
def test_one_hot_encodes_narrow_minibatches_together_and_wide_ones_individually(
    monkeypatch, sizes, n_expansions
):
    rng, one_hot_calls = np.random.default_rng(0), count_calls(
        monkeypatch, training, "_mark"
    )
    scores = rng.standard_normal((1000, 3), np.float32)
    codes = [rng.integers(size, size=1000) for size in sizes]
    rows = np.column_stack([scores, *codes]).astype(np.float32)
    encoded_rows = np.hstack(
        [
            scores,
            *(
                np.eye(size)[field_codes]
                for size, field_codes in zip(sizes, codes, strict=True)
            ),
        ]
    )
    actual, rng = list(
        training._iter_minibatches(rows, 3, sizes, 64, 2, np.random.default_rng(1))
    ), np.random.default_rng(1)
    np.testing.assert_equal(
        actual,
        [
            batch
            for _ in range(2)
            for batch in np.array_split(rng.permutation(encoded_rows), 16)
        ],
    )
    assert len(one_hot_calls) == n_expansions


def test_adversarial_training_reports_mean_losses_without_restacking_batches(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    gan = AdversarialNetworks(AdversarialConfig(hidden_width=6), 3, sum(BLOCK_SIZES))
    initial_weights = {
        name: make_random_network(gan.sizes(name), rng).weights
        for name in ("generator", "averaged", "critic")
    }
    batches = [make_random_rows(rng) for _ in range(5)]
    critic_results = []
    original_critic_loss = AdversarialNetworks.critic_loss
    monkeypatch.setattr(
        AdversarialNetworks,
        "critic_loss",
        lambda *args: critic_results.append(original_critic_loss(*args))
        or critic_results[-1],
    )
    stack_calls = [count_calls(monkeypatch, np, name) for name in ("hstack", "vstack")]
    losses = gan.play(initial_weights, 1, 2, iter(batches), rng)["losses"]
    assert not any(stack_calls)
    assert losses[:2] == pytest.approx(
        np.mean([result[:2] for result in critic_results], axis=0)
    )
