"""A memory-mappable minimal acyclic finite-state transducer (FST) from words to token ids.

Ids are emitted on the earliest arc that determines them, and states with identical arcs are
merged, so words share both prefixes and suffixes (Mihov and Maurel, 2000).
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from roomtide.llm.blocks import lengths_to_offsets, concat_ranges

MAX_WORD_BYTES = 64

# Labels are the byte values plus an end-of-word marker. An arc's key encodes its state and label.
_END, _LABELS = 256, 257
_Entry = tuple[bytes, tuple[int, ...]]


def compile_lexicon(words: Mapping[str, Sequence[int]]) -> bytes:
    """Compile words of at most ``MAX_WORD_BYTES`` bytes and their ids into a serialized lexicon.

    The format is a sequence of 64-bit integers: the start state and the number of arcs, followed
    by the sorted arc keys, the target states, the output offsets and the outputs.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, members in groupby(
            entries, lambda entry: entry[0][depth : depth + 1]
        ):
            group = list(members)
            prefix_ids = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = build_state(group, depth + 1, len(prefix_ids)) if label else 0
            arcs.append((label[0] if label else _END, target, prefix_ids[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(
        sorted((word.encode(), tuple(ids)) for word, ids in words.items()), 0, 0
    )
    keys = [
        state * _LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = lengths_to_offsets([len(output) for output in outputs]).tolist()
    values = chain(
        [start, len(keys)], keys, targets, offsets, chain.from_iterable(outputs)
    )
    return np.fromiter(values, "<i8").tobytes()


EMPTY_LEXICON = compile_lexicon({})


class Lexicon:
    """A compiled lexicon, memory-mapped so that workers on a machine share it without copying."""

    def __init__(self, path: str) -> None:
        values = np.asarray(np.memmap(path, "<i8", mode="r"))
        self._start, self.n_arcs = map(int, values[:2])
        split_indices = [self.n_arcs, 2 * self.n_arcs, 3 * self.n_arcs + 1]
        self._keys, self._targets, self._offsets, self._outputs = np.split(
            values[2:], split_indices
        )

    def look_up(self, words: pa.StringArray) -> pa.ListArray:
        """Return each word's token ids, or null if the word is not in the lexicon.

        The traversal is vectorized across words and consumes one byte per step.
        """
        if not len(words) or not self.n_arcs:
            return pa.nulls(len(words), pa.list_(pa.uint32()))
        _, word_offsets, data = words.buffers()
        word_offsets = np.frombuffer(word_offsets, np.int32)[words.offset :][
            : len(words) + 1
        ]
        word_bytes = np.frombuffer(data, np.uint8)[: word_offsets[-1]].astype(np.int16)
        labels = np.insert(word_bytes, word_offsets[1:], _END)

        word_index = np.arange(len(words))
        position = word_offsets[:-1] + word_index
        state = np.full(len(words), self._start)
        is_known = np.zeros(len(words), bool)
        output_words = []
        output_arcs = []
        while len(word_index):
            label = labels[position]
            key = state * _LABELS + label
            arc = np.minimum(np.searchsorted(self._keys, key), self.n_arcs - 1)
            has_arc = self._keys[arc] == key
            has_output = has_arc & (self._offsets[arc + 1] > self._offsets[arc])
            output_words.append(word_index[has_output])
            output_arcs.append(arc[has_output])
            is_known[word_index[has_arc & (label == _END)]] = True
            is_active = has_arc & (label != _END)
            word_index = word_index[is_active]
            position = position[is_active] + 1
            state = self._targets[arc[is_active]]

        word_index = np.concatenate(output_words)
        sort_order = np.argsort(word_index, kind="stable")
        word_index = word_index[sort_order]
        arc = np.concatenate(output_arcs)[sort_order]
        lengths = self._offsets[arc + 1] - self._offsets[arc]
        ids = self._outputs[concat_ranges(self._offsets[arc], lengths)].astype(
            np.uint32
        )
        id_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_index, np.arange(len(words) + 1))
        ]
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), ids, mask=pa.array(~is_known)
        )
