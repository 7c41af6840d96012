"""A memory-mapped minimal acyclic transducer from words to token ids (Mihov and Maurel, 2001).

Each arc emits the longest common prefix of the remaining outputs of all words that pass through it. Pushing outputs
toward the start state lets words with a common suffix share states. Every word ends with an ``END_LABEL`` arc.

File format, as little-endian 64-bit integers: the arc count; the arc keys (state * ``N_LABELS`` + label) in
ascending order; the target states; the output offsets; and the concatenated outputs.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tillworks.llm.merges import WordTokenIds
from tillworks.llm.workers import (
    value_bytes,
    value_offsets,
    positions_within_groups,
    offsets_from_sizes,
)

END_LABEL = 256
N_LABELS = END_LABEL + 1
INT_DTYPE = np.dtype("<i8")

Entry = tuple[tuple[int, ...], tuple[int, ...]]
Arc = tuple[int, int, tuple[int, ...]]


def compile_transducer(
    words: Iterable[bytes], token_ids: Iterable[Sequence[int]]
) -> bytes:
    """Build a serialized transducer from distinct words and their ids. The empty word always maps to no ids."""
    states: dict[tuple[Arc, ...], int] = {(): 0}

    def build_state(entries: list[Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            arc_entries = list(group)
            output_prefix = (
                commonprefix([output for _, output in arc_entries])
                if len(arc_entries) > 1
                else arc_entries[0][1]
            )
            target = (
                0
                if label == END_LABEL
                else build_state(arc_entries, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    outputs = {
        (*word, END_LABEL): tuple(output) for word, output in zip(words, token_ids)
    } | {(END_LABEL,): ()}
    build_state(sorted(outputs.items()), 0, 0)
    arcs = [
        (state * N_LABELS + label, *rest)
        for outgoing_arcs, state in states.items()
        for label, *rest in outgoing_arcs
    ]
    keys, targets, arc_outputs = zip(*arcs)
    offsets = offsets_from_sizes(list(map(len, arc_outputs)))
    flat_ids = [token for output in arc_outputs for token in output]
    return np.array(
        [len(arcs), *keys, *targets, *offsets, *flat_ids], INT_DTYPE
    ).tobytes()


class Transducer:
    """A compiled transducer, memory-mapped read-only so that all workers on a host share its pages."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, INT_DTYPE, mode="r"))
        n_arcs = data[0]
        sections = np.split(data[1:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self._keys, self._targets, self._output_offsets, self._outputs = sections
        # The start state is registered last, so it has the highest id.
        self.n_states = self._keys[-1] // N_LABELS + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, WordTokenIds]:
        """Look up all words, one byte per vectorized step. Return a mask of the known words and their token ids."""
        data = np.append(value_bytes(words), 0)
        offsets = value_offsets(words)
        active_words = np.arange(len(words))
        states = np.full(len(words), self.n_states - 1)
        is_known = np.zeros(len(words), bool)
        visited_arcs = [np.empty((2, 0), np.int64)]
        depth = 0
        while len(active_words):
            positions = offsets[active_words] + depth
            at_end = positions == offsets[active_words + 1]
            keys = states * N_LABELS + np.where(at_end, END_LABEL, data[positions])
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            visited_arcs.append(np.stack([active_words[has_arc], arcs[has_arc]]))
            is_known[active_words[has_arc & at_end]] = True
            can_advance = has_arc & ~at_end
            active_words = active_words[can_advance]
            states = self._targets[arcs[can_advance]]
            depth = depth + 1

        transitions = np.concatenate(visited_arcs, axis=1)
        word_indices, arcs = transitions[:, is_known[transitions[0]]]
        output_starts = self._output_offsets[arcs]
        sizes = self._output_offsets[arcs + 1] - output_starts
        return is_known, (
            np.repeat(word_indices, sizes),
            self._outputs[
                np.repeat(output_starts, sizes) + positions_within_groups(sizes)
            ],
        )
