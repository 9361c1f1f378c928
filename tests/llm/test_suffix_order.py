"""Suffix sorting against Python's own sort."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from stowage.llm.suffix_order import suffix_order


@given(st.lists(st.integers(0, 2), max_size=60))
def test_all_suffixes_are_in_order(symbols):
    assert suffix_order(np.array(symbols, np.int64)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_large_numbers():
    symbols = np.random.default_rng(1).integers(0, 2**31 - 2, 500).repeat(2)
    values = symbols.tolist()
    assert suffix_order(symbols).tolist() == sorted(range(len(values)), key=lambda i: values[i:])
