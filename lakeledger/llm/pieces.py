"""Token ids of recurring pieces of text, encoded once per Python worker."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np


class PieceIds(dict):
    """Encodes texts that are cut into pieces with no token across two of them.

    ``encode`` turns a new piece into its ids. Known ones are kept, as bytes of
    32-bit numbers, until they hold ``most`` characters in all; then the store
    starts anew.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], most: int = 4_000_000) -> None:
        super().__init__()
        self.encode, self.most, self.held = encode, most, 0

    def __missing__(self, piece: str) -> bytes:
        self.held += len(piece)
        if self.held > self.most:
            self.clear()
            self.held = len(piece)
        ids = self[piece] = array("I", self.encode(piece)).tobytes()
        return ids

    def of(self, pieces: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join([self[p] for p in pieces]), np.uint32)
