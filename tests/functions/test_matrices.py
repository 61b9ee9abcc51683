import numpy as np
import pyarrow as pa
import pytest

from pairscope.functions.matrices import (
    from_packed,
    softmax_rows,
    sum_by_key,
    segment_sum_rows,
    to_matrix,
    to_packed,
    to_vectors,
    normalize_rows,
)

ROWS = np.arange(12.0).reshape(4, 3)


@pytest.mark.parametrize(
    ("encode", "decode"), [(to_vectors, to_matrix), (to_packed, from_packed)]
)
def test_sliced_chunked_and_empty_columns_round_trip(encode, decode):
    column = encode(ROWS)
    assert decode(column[1:3], 3).tolist() == ROWS[1:3].tolist()
    chunked = pa.chunked_array([column[2:], column[:1]])
    assert decode(chunked, 3).tolist() == ROWS[[2, 3, 0]].tolist()
    assert decode(encode(ROWS[:, :2]), 2).tolist() == ROWS[:, :2].tolist()
    assert decode(encode(ROWS[:0]), 3).shape == (0, 3)


def test_normalize_rows_handles_extreme_magnitudes():
    normalized = normalize_rows(
        np.array([[3.0, -4.0]]) * np.array([[1e-300], [1.0], [1e300]])
    )
    assert normalized == pytest.approx(np.array([[0.6, -0.8]] * 3))


def test_grouped_sums():
    keys, sums = sum_by_key(np.array([7, -2, 7, 7]), ROWS)
    assert (keys.tolist(), sums.tolist()) == ([-2, 7], [[3, 4, 5], [15, 18, 21]])
    assert segment_sum_rows(ROWS, np.array([0, 1])).tolist() == [
        [0, 1, 2],
        [18, 21, 24],
    ]


def test_softmax_is_stable_for_large_scores():
    probabilities, log_sum_exp = softmax_rows(np.array([[1000.0, 1000.0, -np.inf]]))
    assert probabilities.tolist() == [[0.5, 0.5, 0.0]]
    assert log_sum_exp == pytest.approx(1000 + np.log(2))
