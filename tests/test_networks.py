"""Check analytic gradients against finite differences of their loss functions."""

import numpy as np
import pytest

from tabweave.synthesizers.adversarial import AdversarialConfig, AdversarialNetworks
from tabweave.synthesizers.latent import Autoencoder, LatentConfig
from tabweave.synthesizers.network import Network
from tabweave.synthesizers.training import (
    LinearFit,
    cosine_decay_factor,
    one_hot_encode,
)

BLOCK_SIZES = [2, 3]


@pytest.fixture
def rng():
    return np.random.default_rng(0)


def make_random_network(sizes, rng):
    return Network(sizes, 0.5 * rng.standard_normal(len(Network(sizes).weights)))


def make_random_rows(rng):
    return np.hstack(
        [
            rng.standard_normal((12, 3)),
            one_hot_encode(rng.integers(BLOCK_SIZES, size=(12, 2)), BLOCK_SIZES),
        ]
    )


def assert_matches_numerical_gradient(gradient, loss_fn, point, rng):
    """Compare ``gradient`` with a central difference. ``loss_fn`` must read ``point``, which is perturbed in place."""
    perturbation = 1e-7 * rng.standard_normal(point.shape)
    point += perturbation
    loss_plus = loss_fn()
    point -= 2 * perturbation
    loss_minus = loss_fn()
    point += perturbation
    assert np.sum(gradient * perturbation) == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-4
    )


@pytest.mark.parametrize("hinge", [False, True])
def test_critic_gradient(rng, hinge):
    gan = AdversarialNetworks(
        AdversarialConfig(hidden_width=6, hinge=hinge, drift_weight=0.1),
        3,
        sum(BLOCK_SIZES),
    )
    critic = make_random_network(gan.sizes("critic"), rng)
    batch = (make_random_rows(rng), make_random_rows(rng), rng.random((12, 1)))
    assert critic.slope_penalty(batch[0], 3)[0] > 0
    gradient = gan.critic_loss(critic, *batch)[2]
    assert_matches_numerical_gradient(
        gradient, lambda: gan.critic_loss(critic, *batch)[1], critic.weights, rng
    )


def test_generator_gradient(rng):
    config = AdversarialConfig(
        hidden_width=6, feature_weight=1.0, covariance_weight=2.0, delta_weight=5.0
    )
    gan = AdversarialNetworks(config, 3, sum(BLOCK_SIZES))
    critic = make_random_network(gan.sizes("critic"), rng)
    real = make_random_rows(rng)
    fake = make_random_rows(rng)
    gradient = gan.generator_loss(critic, real, fake, 50)[1]
    assert_matches_numerical_gradient(
        gradient,
        lambda: gan.generator_loss(critic, real, fake, 50)[0],
        fake[:, :3],
        rng,
    )


def test_autoencoder_gradients(rng):
    autoencoder = Autoencoder(LatentConfig(hidden_width=6), 3, BLOCK_SIZES)
    networks = [make_random_network(sizes, rng) for sizes in autoencoder.sizes.values()]
    batch = make_random_rows(rng)
    real_stats = LinearFit(None, None, np.eye(3), np.array([0.7, 0.3, 0.2, 0.5, 0.3]))

    def objective():
        return autoencoder.objective(
            networks, batch, real_stats, 0.5, np.random.default_rng(1)
        )

    for network, gradient in zip(networks, objective()[1], strict=True):
        assert_matches_numerical_gradient(
            gradient, lambda: objective()[0], network.weights, rng
        )


def test_calibration_matches_real_frequencies_without_mutating_state(rng):
    autoencoder = Autoencoder(LatentConfig(hidden_width=6), 3, BLOCK_SIZES)
    frequencies = np.array([0.7, 0.3, 0.0, 0.1, 0.9])
    state = {
        name: make_random_network(sizes, rng).weights
        for name, sizes in autoencoder.sizes.items()
    }
    original_weights = state["level_decoder"].copy()
    decoder = Network(
        autoencoder.sizes["level_decoder"],
        autoencoder.calibrated(state, frequencies)["level_decoder"],
    )
    probs = autoencoder.probabilities(
        decoder.forward(rng.standard_normal((50_000, 4)))[0]
    )
    np.testing.assert_allclose(probs.mean(axis=0), frequencies, atol=0.01)
    np.testing.assert_array_equal(state["level_decoder"], original_weights)


def test_beta_warmup_and_cosine_decay_schedules():
    config = LatentConfig(kl_max=0.5, beta_warmup=10)
    assert [config.beta(round_no) for round_no in (1, 5, 10, 11)] == [
        0.05,
        0.25,
        0.5,
        0.5,
    ]
    assert LatentConfig(beta_warmup=0).beta(1) == 0.5
    assert [
        cosine_decay_factor(round_no, 10, 0.2) for round_no in (1, 6, 11)
    ] == pytest.approx([1, 0.6, 0.2])


def test_losses_do_not_compute_unused_gradients(rng, monkeypatch):
    gan = AdversarialNetworks(AdversarialConfig(hidden_width=6), 3, sum(BLOCK_SIZES))
    critic = make_random_network(gan.sizes("critic"), rng)
    real = make_random_rows(rng)
    fake = make_random_rows(rng)
    scores, cache = critic.forward(fake)
    expected_gradients = critic.backward(cache, scores)
    monkeypatch.delattr(Network, "backward")
    gan.critic_loss(critic, real, fake, rng.random((12, 1)))
    gan.generator_loss(critic, real, fake, 1)
    np.testing.assert_equal(
        (critic.to_weights(cache, scores), critic.to_input(cache, scores)),
        expected_gradients,
    )
