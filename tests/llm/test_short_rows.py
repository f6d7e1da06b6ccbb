import numpy as np
import pytest

from cartilha.llm.short_rows import (
    expand_to_rows,
    blocked_matmul,
    sum_sorted_segments,
    blocked_transpose_matmul,
)


@pytest.mark.parametrize("size", [0, 1, 255, 512, 515])
def test_blocked_operations_match_numpy(size):
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(size, 8))
    matrix = rng.normal(size=(8, 3))
    np.testing.assert_allclose(blocked_matmul(rows, matrix), rows @ matrix)
    np.testing.assert_allclose(
        blocked_transpose_matmul(rows, rows[:, :3]), rows.T @ rows[:, :3]
    )
    np.testing.assert_array_equal(expand_to_rows(rows[:, 0], 5), rows[:, [0] * 5])


@pytest.mark.parametrize("largest", [7, 2**29 - 1, 2**29, 2**40])
def test_segment_sum_handles_small_and_large_segment_ids(largest):
    rows = np.arange(10, dtype=np.float32).reshape(5, 2)
    first_indices, sums = sum_sorted_segments(
        rows, np.array([largest, 0, largest, 3, largest])
    )
    assert first_indices.tolist() == [1, 3, 0]
    assert sums.tolist() == [[2, 3], [6, 7], [12, 15]]
