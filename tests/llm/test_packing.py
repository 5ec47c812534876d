"""Packing keeps every piece, fills sequences without gaps and wastes little."""

import numpy as np

from bagwatch.llm.token_packing import pack_lengths


def test_sequences_are_gapless_and_few():
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    sequence, offset = pack_lengths(lengths, 100)
    for number in range(sequence.max() + 1):
        at = np.flatnonzero(sequence == number)
        at = at[np.argsort(offset[at])]
        assert (np.cumsum(lengths[at]) - lengths[at] == offset[at]).all() and lengths[at].sum() <= 100
    assert sequence.max() + 1 <= np.ceil(lengths.sum() / 100) * 1.02


def test_no_pieces():
    assert len(pack_lengths(np.zeros(0, int), 10)[0]) == 0
