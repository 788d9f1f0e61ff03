"""Words of many texts at once, as numbers.

A word is a run of characters other than ASCII white space.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

from canopy.functions.shipping import ship_by_value

ship_by_value(__name__)


@dataclass(frozen=True)
class WordCodes:
    """The words of some texts in a row; equal words have equal codes."""

    texts: list[list[bytes]]
    sizes: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @property
    def text(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def starts(self) -> np.ndarray:
        """Where each text's words start, and at the end the number of all words."""
        return np.concatenate([[0], np.cumsum(self.sizes)])


def word_codes(texts: list[bytes]) -> WordCodes:
    """Split texts into words and number the distinct ones."""
    split = [t.split() for t in texts]
    coded = pa.array(list(chain.from_iterable(split)), pa.binary()).dictionary_encode()
    return WordCodes(split, np.fromiter(map(len, split), np.int64, len(split)),
                     coded.indices.to_numpy().astype(np.int64), coded.dictionary)


def hashed(words: pa.Array) -> np.ndarray:
    """XXH64 of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))
