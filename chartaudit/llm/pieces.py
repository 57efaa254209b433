"""Token ids of whole texts, working each distinct piece of text out once.

Tokenizers with word boundaries give the same ids for a piece of text wherever
it stands. Texts are cut where the boundary is certain: at white space, and
between an ASCII letter and the ASCII punctuation after it. (Not before ``|``,
which is part of special tokens such as ``<|endoftext|>``.) The ids of
distinct pieces are kept in a table of bounded size in each Python worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from chartaudit.llm.words import Words, ascii_letters, byte_codes, ragged, white_space

#: Distinct pieces that a worker remembers before it starts afresh.
MAX_PIECES = 1_000_000


def _punctuation() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "|"]] = True
    return table


class PieceIds:
    """Ids of texts by ``encode``, which takes a list of pieces and returns all
    their ids in one array and how many each piece has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_pieces: int = MAX_PIECES):
        self.encode, self.max_pieces = encode, max_pieces
        self.apart, self.codes = white_space(), byte_codes()
        self.breaks = ascii_letters(), _punctuation()
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.starts = self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, words: Words, hashes: np.ndarray, first: np.ndarray) -> None:
        """Add the pieces with these new hashes; ``first``: a place of each."""
        data = words.data.tobytes()
        ids, lengths = self.encode([data[a:b].decode() for a, b in
                                    zip(words.starts[first].tolist(), words.stops[first].tolist(), strict=True)])
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, one text after another, and how many each has."""
        words = Words(texts, self.apart, self.breaks)
        if not len(words.starts):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        distinct, first, which = np.unique(words.hashes(self.codes), return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            if len(self.known) + new.sum() > self.max_pieces:
                self._forget()
                new[:] = True
            self._learn(words, distinct[new], first[new])
        at = np.searchsorted(self.known, distinct)[which]
        lengths = self.lengths[at]
        counts = np.bincount(words.text, lengths, len(texts)).astype(np.int64)
        return self.ids[ragged(self.starts[at], lengths)], counts
