"""Positions of UTF-8 bytes as code points and back, through an index of the wide characters only."""

from __future__ import annotations

import numpy as np


class CodePoints:
    """Converts positions in UTF-8 ``data`` between bytes and code points.

    The index holds where the characters of several bytes stand and how many bytes
    they have beyond one. All else is ASCII, where both positions advance alike, so a
    text without such characters has an empty index."""

    def __init__(self, data: np.ndarray):
        self.wide = np.flatnonzero(data >= 0xC0).astype(np.int32)
        lead = data[self.wide]
        self.excess = np.zeros(len(lead) + 1, np.int32)
        np.cumsum(1 + (lead >= 0xE0).astype(np.int8) + (lead >= 0xF0), out=self.excess[1:])

    def chars(self, at: np.ndarray) -> np.ndarray:
        """Code points before the bytes ``at``, each the start of a character or the end of the data."""
        return at - self.excess[np.searchsorted(self.wide, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Bytes before the code points ``at``."""
        return at + self.excess[np.searchsorted(self.wide - self.excess[:-1], at)]
