"""Tests for the networks' analytic gradients (against finite differences) and input masking."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from deedbook.llm.attention import BOUNDARY, STRIDE, WINDOW, AttentionModel, Windows
from deedbook.llm.gru import PADDING_ID, BidirectionalGru
from deedbook.llm.learning import sum_by_row
from deedbook.llm.ragged import Ragged


def to_perturbed_float64(network):
    rng = np.random.default_rng(1)
    return type(network)(
        {
            name: value + rng.normal(0, 0.05, value.shape)
            for name, value in network.parameters.items()
        }
    )


def assert_gradients(network, gradients, loss_fn):
    rng = np.random.default_rng(2)
    for name, value in network.parameters.items():
        delta = rng.normal(0, 1e-7, value.shape)
        loss_plus, loss_minus = (
            loss_fn(type(network)(network.parameters | {name: value + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-4, abs=0
        ), name


def make_sequences(*token_lists):
    return Ragged.from_lists(pa.array(token_lists, pa.list_(pa.int64())))


@pytest.fixture
def gru():
    return to_perturbed_float64(
        BidirectionalGru.untrained(4, 3, np.random.default_rng(0))
    )


@pytest.fixture
def attention():
    return to_perturbed_float64(AttentionModel.untrained(np.arange(1, 7)))


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
@pytest.mark.parametrize("width", [1, 3, 4])
def test_sums_vectors_by_row_index(width, dtype):
    rng = np.random.default_rng(5)
    indices = rng.integers(0, 6, (5, 9))
    vectors = rng.integers(-9, 9, (9, 5, width)).astype(dtype).swapaxes(0, 1)
    assert sum_by_row(indices, vectors, 7).tolist() == [
        vectors[indices == i].sum(axis=0).tolist() for i in range(7)
    ]


def test_backpropagation_through_time(gru):
    windows = np.random.default_rng(3).integers(0, 6, (9, 5))
    labels = np.array([0, 1, 2, 1, 0])
    windows[4:, 2] = PADDING_ID

    def compute_loss(network):
        return -np.log(
            network.probabilities(windows)[labels, :, range(5)][windows.T != PADDING_ID]
        ).mean()

    assert_gradients(gru, gru.gradients(windows, labels), compute_loss)


def test_gru_uses_bidirectional_context_and_ignores_padding(gru):
    def predict_second_byte(*tokens):
        return gru.probabilities(np.array([tokens]).T)[:, 1, 0].tolist()

    assert sum(predict_second_byte(1, 2, 3)) == pytest.approx(1)
    assert predict_second_byte(1, 2, 3, PADDING_ID, PADDING_ID) == pytest.approx(
        predict_second_byte(1, 2, 3)
    )
    assert (
        predict_second_byte(9, 2, 3)
        != pytest.approx(predict_second_byte(1, 2, 3))
        != predict_second_byte(1, 2, 9)
    )


def test_attention_gradients_match_finite_differences(attention):
    sequences = make_sequences(
        [], [1], *np.random.default_rng(4).integers(1, 6, (3, 30)).tolist()
    )
    windows = Windows.over(sequences)

    def compute_loss(model):
        return (
            -model.log10_probabilities(sequences).sum()
            * np.log(10)
            / windows.predicted.sum()
        )

    assert_gradients(
        attention, attention.gradients(windows.symbols, windows.predicted), compute_loss
    )


def test_overlapping_windows_predict_each_token_once():
    sequences = [
        list(range(1, length + 1))
        for length in (0, 1, STRIDE - 1, STRIDE, STRIDE + 1, 100)
    ]
    windows = Windows.over(make_sequences(*sequences))
    assert windows.symbols[:, -STRIDE:][windows.predicted].tolist() == [
        x for seq in sequences for x in [*seq, BOUNDARY]
    ]
    second_window = windows.symbols[windows.owners == 5][1]
    assert second_window.tolist() == list(range(2 * STRIDE - WINDOW, 2 * STRIDE + 1))


def test_causal_attention_sequence_probabilities_sum_to_one():
    model = to_perturbed_float64(AttentionModel.untrained(np.array([1, 9])))
    all_sequences = make_sequences(*([1] * length for length in range(400)))
    assert (10 ** model.log10_probabilities(all_sequences)).sum() == pytest.approx(1)


def test_attention_learns_period_three_pattern():
    def make_periodic(seed):
        return make_sequences(
            *np.tile(np.random.default_rng(seed).integers(1, 5, (400, 3)), 20).tolist()
        )

    model = AttentionModel.untrained(np.ones(5)).trained(
        Windows.over(make_periodic(1)), batch=64, rate=0.05, steps=400
    )
    assert model.log10_probabilities(make_periodic(2)).mean() > 0.25 * 60 * np.log10(
        1 / 4
    )


def test_large_batch_matches_small_batch_gradients_with_bounded_memory(attention):
    tokens = np.random.default_rng(6).integers(0, 6, (300, WINDOW + 1))
    target_mask = np.ones((300, STRIDE), bool)
    gradients, peak_bytes = [], []
    for num_copies in (1, 10):
        batch = np.tile(tokens, (num_copies, 1)), np.tile(target_mask, (num_copies, 1))
        tracemalloc.start()
        gradients.append(attention.gradients(*batch))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 3 * peak_bytes[0]
    for name, gradient in gradients[0].items():
        assert gradients[1][name] == pytest.approx(gradient), name
