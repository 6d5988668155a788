"""Texts of an Arrow batch as words: one long array, and the row that each word comes from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def word_pieces(texts: pa.Array, between: str, piece_bytes: int) -> Iterator[tuple[int, int, pa.Array, np.ndarray]]:
    """(first row, number of rows, words, row of each word from 0) for runs of rows of about ``piece_bytes``.

    ``between`` is the pattern that separates words. A longer text is a piece of
    its own. A null text has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        rows = max(1, int(np.searchsorted(ends, before + piece_bytes, "right")) - row)
        lists = pc.split_pattern_regex(texts.slice(row, rows), between)
        words, parents = lists.flatten(), pc.list_parent_indices(lists)
        filled = pc.greater(pc.binary_length(words), 0)
        yield row, rows, words.filter(filled), parents.filter(filled).to_numpy()
        row += rows
