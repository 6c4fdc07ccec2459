"""A minimal acyclic transducer that maps words to id sequences, stored in one flat array.

Words share states for common prefixes and suffixes, and ids are emitted on the earliest
arc that determines them. See Mihov and Maurel, "Direct Construction of Minimal Acyclic
Subsequential Transducers" (2001).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from os.path import commonprefix

import numpy as np

from matchledger.llm.arrays import lengths_to_offsets, concat_ranges
from matchledger.llm.texts import Texts

Ids = tuple[int, ...]

# The end-of-word arc label, which is also the terminator of each text in a ``Texts`` buffer.
_END = ord("\n")


@dataclass
class _OpenState:
    """A state that is not yet finalized, on the path of the most recently added word.

    ``label`` and ``ids`` describe its last arc; ``arcs`` holds earlier ``(label, ids, target)``.
    """

    label: int
    ids: Ids = ()
    arcs: list[tuple[int, Ids, int]] = field(default_factory=list)


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a lexicon into a serialized transducer. Words must not contain line feeds."""
    # State ids, assigned on finalization and keyed by arcs to deduplicate equivalent states.
    state_ids: dict[tuple, int] = {(): 0}
    path: list[_OpenState] = []

    def finalize_states(depth: int) -> int:
        target = 0
        while len(path) > depth:
            state = path.pop()
            arcs = (*state.arcs, (state.label, state.ids, target))
            target = state_ids.setdefault(arcs, len(state_ids))
        return target

    previous_word = b""
    for word in sorted(word + bytes([_END]) for word in lexicon):
        ids = tuple(lexicon[word[:-1]])
        prefix_length = len(commonprefix([previous_word, word]))
        target = finalize_states(prefix_length + 1)
        # Keep the common output prefix on shared arcs and push the rest to the next state's arcs.
        for state, next_state in zip(path, path[1:]):
            num_common_ids = (
                len(commonprefix([[*state.ids], [*ids]])) if state.ids else 0
            )
            if remainder := state.ids[num_common_ids:]:
                next_state.ids = remainder + next_state.ids
                next_state.arcs = [
                    (label, remainder + output, dest)
                    for label, output, dest in next_state.arcs
                ]
            state.ids, ids = state.ids[:num_common_ids], ids[num_common_ids:]
        branch_state = path.pop() if path else None
        arcs = (
            [*branch_state.arcs, (branch_state.label, branch_state.ids, target)]
            if branch_state
            else []
        )
        path += [
            _OpenState(word[prefix_length], ids, arcs),
            *map(_OpenState, word[prefix_length + 1 :]),
        ]
        previous_word = word
    start_state = finalize_states(0)

    arcs = [
        (state << 8 | label, *rest)
        for state_arcs, state in state_ids.items()
        for label, *rest in state_arcs
    ]
    keys, outputs, targets = zip(*arcs) if arcs else ((), (), ())
    output_ids = [output_id for output in outputs for output_id in output]
    output_offsets = lengths_to_offsets([len(output) for output in outputs])
    return np.array(
        [start_state, len(arcs), *keys, *targets, *output_offsets, *output_ids], "<i8"
    ).tobytes()


class Transducer:
    """A compiled lexicon, read from its serialized array without copying."""

    def __init__(self, stored: np.ndarray):
        self.start, self.arcs = map(int, stored[:2])
        split_points = [self.arcs, 2 * self.arcs, 3 * self.arcs + 1]
        self._keys, self._targets, self._bounds, self._emitted = np.split(
            stored[2:], split_points
        )

    @classmethod
    def mapped(cls, path: str) -> Transducer:
        """Memory-map a transducer file so that all workers on a machine share one copy."""
        return cls(np.asarray(np.memmap(path, "<i8", "r")))

    def translate(self, words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up ``words``; return a mask of known words, their ids, and per-word id offsets."""
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words) if self.arcs else 0)
        states = np.full(len(active), self.start)
        depth = 0
        word_indices = [active[:0]]
        arc_indices = [active[:0]]
        while len(active):
            labels = words.codes[words.offsets[active] + depth]
            lookup_keys = states << 8 | labels
            arcs = np.minimum(self._keys.searchsorted(lookup_keys), self.arcs - 1)
            has_arc = self._keys[arcs] == lookup_keys
            word_indices.append(active[has_arc])
            arc_indices.append(arcs[has_arc])
            is_known[active[has_arc & (labels == _END)]] = True
            can_advance = has_arc & (labels != _END)
            active = active[can_advance]
            states = self._targets[arcs[can_advance]]
            depth = depth + 1

        word_indices = np.concatenate(word_indices)
        arc_indices = np.concatenate(arc_indices)
        order = np.flatnonzero(is_known[word_indices])
        order = order[np.argsort(word_indices[order], kind="stable")]
        starts = self._bounds[arc_indices[order]]
        lengths = self._bounds[arc_indices[order] + 1] - starts
        offsets = lengths_to_offsets(lengths)[
            word_indices[order].searchsorted(np.arange(len(words) + 1))
        ]
        return is_known, self._emitted[concat_ranges(starts, lengths)], offsets
