"""The recurrent network: gradients against differences, proper probabilities, whole-text likelihoods."""

import numpy as np

from absforge.llm import recurrent as R


def sample(seed=0, sizes=(5, 1, 40, 12)):
    rng = np.random.default_rng(seed)
    first = np.append(0, np.cumsum(sizes))
    return rng.integers(0, R.UNITS, first[-1]), first


def test_gradient_matches_differences():
    units, first = sample()
    rng = np.random.default_rng(3)
    flat = rng.normal(0, 0.4, R.SIZE)  # doubles, for exact differences
    inputs, targets, place = next(R.windows(units, first))
    state = np.zeros((inputs.shape[1], R.HIDDEN))
    grad, _, _ = R.gradient(R.named(flat), state, inputs, targets, place >= 0)
    for i in np.argsort(-np.abs(grad))[:400:20]:
        moved = [flat.copy(), flat.copy()]
        moved[0][i] += 1e-2
        moved[1][i] -= 1e-2
        loss = [R.gradient(R.named(m), state, inputs, targets, place >= 0)[2] for m in moved]
        assert abs((loss[0] - loss[1]) / 2e-2 - grad[i]) < 2e-2 * max(1, abs(grad[i]))


def test_probabilities_of_all_units_sum_to_one():
    flat = np.random.default_rng(5).normal(0, 0.4, R.SIZE).astype(np.float32)
    state = np.random.default_rng(6).normal(0, 1, (1, R.HIDDEN)).astype(np.float32)
    logs, _ = R.outputs(R.named(flat), np.repeat(state, R.UNITS, axis=0), np.arange(R.UNITS))
    assert abs(np.exp(logs).sum() - 1) < 1e-4


def test_likelihood_does_not_depend_on_company():
    units, first = sample(1, (70, 3, 200, 1, 33, *[9] * 300))
    flat = R.initial(np.bincount(units, minlength=R.UNITS))
    together = R.log_likelihood(flat, units, first)
    for i in (0, 2, 3, 40):
        alone = R.log_likelihood(flat, units[first[i]:first[i + 1]], np.array([0, first[i + 1] - first[i]]))
        assert abs(alone[0] - together[i]) < 1e-3


def test_learns_what_follows():
    units = np.tile([5, 700, 40, 1000, R.END], 600)
    first = np.arange(0, len(units) + 1, 5)
    start = R.initial(np.bincount(units, minlength=R.UNITS))
    trainer = R.Trainer(start, 0.02)
    for _ in range(60):
        trainer.learn(units, first)
    assert R.log_likelihood(trainer.flat, units, first)[0] > -1 > R.log_likelihood(start, units, first)[0]
