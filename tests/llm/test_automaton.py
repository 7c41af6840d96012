import pickle
from itertools import chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillworks.llm.automaton import NO_SYMBOL, Automaton
from tillworks.llm.workers import offsets_from_sizes

PATTERNS = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=5), unique_by=tuple, max_size=12
)
TEXTS = st.lists(
    st.lists(st.integers(0, 3), max_size=30).map(lambda text: text * 5), max_size=5
)


def flatten_with_offsets(sequences):
    return np.fromiter(chain(*sequences), np.int32), offsets_from_sizes(
        list(map(len, sequences))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(PATTERNS, TEXTS)
def test_finds_nested_and_overlapping_matches_across_lanes_but_not_across_texts(
    patterns, texts
):
    texts = [
        [symbol if symbol in chain(*patterns) else NO_SYMBOL for symbol in text]
        for text in texts
    ]
    symbols, offsets = flatten_with_offsets(texts)
    expected = [
        (offset + start + len(pattern) - 1, pattern_id)
        for offset, text in zip(offsets, texts)
        for start in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text[start : start + len(pattern)] == pattern
    ]
    end_positions, pattern_ids = Automaton(*flatten_with_offsets(patterns)).occurrences(
        symbols, offsets
    )
    assert sorted(zip(end_positions, pattern_ids)) == sorted(expected) and list(
        end_positions
    ) == sorted(end_positions)


def test_serialized_automaton_is_compact_for_large_vocabulary():
    text = np.random.default_rng(0).integers(60_000, size=100_000, dtype=np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(text, 13)
    automaton = Automaton(windows.ravel(), np.arange(0, windows.size + 1, 13))
    end_positions, pattern_ids = automaton.occurrences(text, np.array([0, len(text)]))
    assert np.array_equal(pattern_ids, np.arange(len(windows))) and np.array_equal(
        end_positions, pattern_ids + 12
    )
    assert len(pickle.dumps(automaton)) < 18 * windows.size
