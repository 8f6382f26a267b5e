"""Grammar compression of token ids made up for the tests."""

import numpy as np
import pytest

from contrail.llm.token_store import compress, expand


@pytest.mark.parametrize("kinds", [1, 2, 5, 300])
def test_no_frequent_pair_is_left_and_ids_come_back(kinds):
    rng = np.random.default_rng(kinds)
    passage = rng.integers(0, kinds, 50)
    ids = np.concatenate([x for _ in range(200) for x in (passage, rng.integers(0, kinds, 30))])
    last = rng.random(len(ids)) < 0.01
    rules, lengths, sequence, ends = compress(ids, last)
    assert (expand(rules, sequence) == ids).all()
    sizes = np.where(sequence < 1 << 16, 1, lengths[np.maximum(sequence - (1 << 16), 0)] if len(lengths) else 1)
    assert (np.cumsum(sizes)[ends] - 1 == np.flatnonzero(last)).all()
    inside = ~ends[:-1]
    pairs, counts = np.unique(np.stack([sequence[:-1], sequence[1:]])[:, inside], axis=1, return_counts=True)
    assert counts.max(initial=0) < 32


def test_ids_that_would_be_read_as_rules_are_refused():
    with pytest.raises(ValueError):
        compress(np.array([1, 1 << 16]), np.array([False, True]))
