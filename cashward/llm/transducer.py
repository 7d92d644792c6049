"""A minimal acyclic finite-state transducer from words to token ids, read from a memory map.

Each id is emitted on the earliest arc that determines it, and states with identical arcs are
deduplicated, so words share suffixes as well as prefixes. See Mihov and Maurel,
"Direct construction of minimal acyclic subsequential transducers" (CIAA 2000).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from cashward.llm.arrays import RaggedArray, to_single_row_list, lengths_to_offsets

# This byte never occurs in valid UTF-8, so it is safe to use as the end-of-word label.
_END_LABEL = 0xFF

_Entry = tuple[bytes, tuple[int, ...]]
_Arc = tuple[int, tuple[int, ...], int]


@dataclass(frozen=True)
class Transducer:
    """States and arcs as flat arrays. The last state is the start state, and state 0 is accepting.

    Each state has a bitmap of four 64-bit blocks in ``labels``, with one bit set per outgoing arc
    label. An arc's index is its block's ``first_arc`` plus the popcount of the bits below its
    label, so no search is needed.
    """

    labels: np.ndarray
    first_arc: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> Transducer:
        """Build the minimal transducer that maps exactly the words in ``lexicon`` to their ids."""
        states = _build_minimal_states(
            sorted(
                (word + bytes([_END_LABEL]), tuple(ids))
                for word, ids in lexicon.items()
            )
        )
        blocks = [0] * (4 * len(states))
        for state_id, state in enumerate(states):
            for label, _, _ in state:
                blocks[4 * state_id + label // 64] |= 1 << label % 64
        labels = np.array(blocks, np.uint64)
        arcs = [arc for state in states for arc in state]
        return cls(
            labels=labels,
            first_arc=lengths_to_offsets(np.bitwise_count(labels)).astype(np.int32),
            targets=np.array([target for _, _, target in arcs], np.int32),
            output_offsets=lengths_to_offsets([len(ids) for _, ids, _ in arcs]).astype(
                np.int32
            ),
            output_ids=np.array(
                [token for _, ids, _ in arcs for token in ids], np.int32
            ),
        )

    @classmethod
    def map_file(cls, path: str) -> Transducer:
        """Memory-map a ``to_bytes`` file without copying. Workers on one host share its pages."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls(
            **{name: batch[name].values.to_numpy() for name in batch.column_names}
        )

    def to_bytes(self) -> bytes:
        """Serialize to a single-row Arrow IPC file with one column per array."""
        batch = pa.record_batch(
            {name: to_single_row_list(array) for name, array in vars(self).items()}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @property
    def state_count(self) -> int:
        return len(self.labels) // 4

    def look_up(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Look up all words at once. Return a mask of the known words and their token ids."""
        terminated = words.ended_by(_END_LABEL)
        path = RaggedArray(
            np.full(len(terminated.values), -1, np.int32), terminated.offsets
        )
        positions = terminated.offsets[:-1]
        state = np.full(len(words), self.state_count - 1)
        while len(positions):
            label = terminated.values[positions]
            block = 4 * state + label // 64
            # Shift the label's bit into the sign bit, discarding the bits of all higher labels.
            shifted_bits = self.labels[block] << (63 - label % 64)
            has_arc = shifted_bits.view(np.int64) < 0
            arc = (self.first_arc[block] + np.bitwise_count(shifted_bits) - 1)[has_arc]
            positions = positions[has_arc]
            state = self.targets[arc]
            path.values[positions] = arc
            positions = positions[state != 0] + 1
            state = state[state != 0]

        is_known = path.values[path.offsets[1:] - 1] >= 0
        arcs = path.take(np.flatnonzero(is_known))
        outputs = RaggedArray(self.output_ids, self.output_offsets)
        return is_known, outputs.take(arcs.values).joined(arcs.offsets)


def _build_minimal_states(entries: list[_Entry]) -> list[tuple[_Arc, ...]]:
    """Build states from sorted entries as (label, ids, target) arcs, in reverse topological order."""
    state_ids: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(subtree_entries: list[_Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for label, branch in groupby(subtree_entries, lambda entry: entry[0][depth]):
            branch = list(branch)
            common_ids = commonprefix([ids for _, ids in branch])
            target = (
                0
                if label == _END_LABEL
                else build_state(branch, depth + 1, len(common_ids))
            )
            arcs.append((label, common_ids[num_emitted:], target))
        return state_ids.setdefault(tuple(arcs), len(state_ids))

    build_state(entries, 0, 0)
    return list(state_ids)
