"""Columns of whole texts, split into words a few MB at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are split into words at a time.
PORTION = 4_000_000


def portions(texts: pa.Array, size: int = PORTION) -> Iterator[pa.Array]:
    """A column of texts in parts of about ``size`` bytes each, or of a single longer text.

    After each part, memory that Arrow no longer uses goes back to the system,
    as Python workers live on after their task.
    """
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // size
    ends = [*(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    for start, end in zip([0, *ends], ends):
        yield texts.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words between white space: the place of each one's text, its number, and the distinct words by number.

    Spaces at the end of a text may add an empty word.
    """
    split = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(split).dictionary_encode()
    return pc.list_parent_indices(split).to_numpy(), words.indices.to_numpy(), words.dictionary
