"""Words of many texts at once, as numbers, and the word windows that a text repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordTable:
    """The words ``[^\\x20\\x09-\\x0D]+`` of some texts in one flat array.

    ``bounds[i]`` and ``bounds[i + 1]`` delimit the words of text i, ``text_of`` names
    the text of each word, and ``numbers`` gives equal words equal numbers.
    """

    def __init__(self, texts: pa.Array):
        pieces = pc.ascii_split_whitespace(texts)
        flat, text_of = pieces.flatten(), pc.list_parent_indices(pieces)
        filled = pc.not_equal(flat, "")
        self.words = flat.filter(filled)
        self.text_of = text_of.filter(filled).to_numpy().astype(np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(self.text_of, minlength=len(texts)))]).astype(np.int64)
        self.numbers = self.words.dictionary_encode().indices.to_numpy().astype(np.int64)

    def __len__(self) -> int:
        return len(self.numbers)

    def per_text(self, amounts: np.ndarray) -> np.ndarray:
        """Sum over each text of an amount per word."""
        total = np.concatenate([[0], np.cumsum(amounts, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Whether each word lies in a window of ``width`` words (a power of two) that its text holds twice or more.

        Windows get exact numbers: those of twice the width are the pairs of two halves.
        """
        names, span = self.numbers, 1
        while span < width and len(names) > span:
            pairs = names[:-span] * (names.max() + 1) + names[span:]
            names, span = np.unique(pairs, return_inverse=True)[1], 2 * span
        starts = np.flatnonzero(np.arange(len(names)) + width <= self.bounds[1:][self.text_of[: len(names)]])
        if span < width or not len(starts):
            return np.zeros(len(self), dtype=bool)
        keys = self.text_of[starts] * (names.max() + 1) + names[starts]
        _, kind, times = np.unique(keys, return_inverse=True, return_counts=True)
        starts = starts[times[kind] > 1]
        edges = np.bincount(starts, minlength=len(self) + 1) - np.bincount(starts + width, minlength=len(self) + 1)
        return np.cumsum(edges)[:-1] > 0
