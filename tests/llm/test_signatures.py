"""Signatures of shingle sets: sets at the threshold share one, unrelated sets rarely do."""

import numpy as np
import pytest

from brasa.llm.shingle_join import Rule, signatures


def _signatures_of(sets, percent, groups=Rule().groups):
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    of, found = signatures(text, np.concatenate(sets), np.array([len(s) for s in sets]), percent, groups)
    return [set(found[of == i].tolist()) for i in range(len(sets))]


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("size", [5, 10, 11, 40, 100, 500, 3000])
def test_sets_that_just_link_share_a_signature(percent, size):
    rng = np.random.default_rng(size)
    for _ in range(50):
        members = rng.integers(0, 1 << 62, size).astype(np.uint64)
        replaced = size * (100 - percent) // (100 + percent)  # as many as still leave the pair linked
        other = np.concatenate([members[replaced:], rng.integers(0, 1 << 62, replaced).astype(np.uint64)])
        for groups in (Rule().groups, None):
            one, two = _signatures_of([members, other], percent, groups)
            # Sets in which nothing may differ are told by their keys alone.
            assert one & two or replaced == 0


def test_unrelated_long_sets_share_none_and_send_a_bounded_number():
    rng = np.random.default_rng(0)
    sets = [rng.integers(0, 1 << 62, 5000).astype(np.uint64) for _ in range(40)]
    found = _signatures_of(sets, 80)
    assert len(set().union(*found)) == sum(map(len, found))
    assert all(len(f) <= 2 * 3 * Rule().groups for f in found)


def test_sets_without_members_have_no_signature():
    assert _signatures_of([np.zeros(0, np.uint64)], 80) == [set()]
