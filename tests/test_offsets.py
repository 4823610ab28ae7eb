import numpy as np

from cartflow.streaming.offsets import _consumed, _merge, _runs


def test_runs_and_merge():
    assert _runs(np.array([1, 2, 3, 7, 8, 10])) == [[1, 3], [7, 8], [10, 10]]
    assert _runs(np.array([], dtype=np.int64)) == []
    assert _merge([[1, 3], [10, 10]], [[4, 6], [9, 9]]) == [[1, 6], [9, 10]]
    assert _merge([], [[5, 5]]) == [[5, 5]]


def test_consumed_matches_brute_force():
    rng = np.random.default_rng(3)
    ranges = _merge([], _runs(np.unique(rng.integers(0, 500, 200))))
    probe = rng.integers(-5, 520, 1000)
    want = np.array([any(lo <= o <= hi for lo, hi in ranges) for o in probe])
    assert (_consumed(probe, ranges) == want).all()
    assert not _consumed(probe, []).any()
