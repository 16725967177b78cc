"""Token ids of whole texts, encoded word by word.

The tokenizers used here never join text across the start of white space that
follows other text, nor a letter with a punctuation mark after it, so a text is
cut there and every different piece is encoded once per Python worker instead of
once per occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from remitflow.llm.textarrays import BLANK, Texts, kept, slices

#: Pieces that a worker remembers before it starts afresh.
MOST_PIECES = 2_000_000
#: Places of the quick table, which finds most pieces without a search; a power of two.
QUICK_PLACES = 1 << 20


_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = True  # an apostrophe may belong to the word


class PieceEncoder:
    """Encodes texts with one tokenizer file and remembers the ids of pieces."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted, with the number of each piece
        self.numbers = np.zeros(0, np.int64)
        self.first = self.count = np.zeros(0, np.int64)  # piece i has ids[first[i]:first[i] + count[i]]
        self.ids = np.zeros(0, np.uint32)
        # the piece seen last for each value of a hash's low bits; at first, hashes that belong elsewhere
        self.quick_hashes = np.arange(1, QUICK_PLACES + 1, dtype=np.uint64)
        self.quick_numbers = np.zeros(QUICK_PLACES, np.int64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and the number of ids of each text."""
        start, end = piece_bounds(texts)
        hashes = texts.ranges.hash(start, end)
        place = self._find(texts, hashes, start, end)
        count = self.count[place]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.first[place] - ends[:-1], count) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.searchsorted(start, texts.offsets)])

    def _find(self, texts: Texts, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of each piece."""
        if len(self.hashes) > MOST_PIECES:
            self.forget()
        quick = (hashes & np.uint64(QUICK_PLACES - 1)).astype(np.int64)
        number = self.quick_numbers[quick]
        missed = np.flatnonzero(self.quick_hashes[quick] != hashes)
        if len(missed):
            wanted, at, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            at = missed[at]
            found = self._search(texts, wanted, start[at], end[at])
            number[missed] = found[back]
            # one at a time for each place, so that hash and number stay together
            place, one = np.unique(quick[at], return_index=True)
            self.quick_hashes[place], self.quick_numbers[place] = wanted[one], found[one]
        return number

    def _search(self, texts: Texts, wanted: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Numbers of different pieces, given by sorted hashes; new pieces are encoded."""
        spot = np.searchsorted(self.hashes, wanted)
        new = np.append(self.hashes, ~wanted[-1:])[spot] != wanted
        if new.any():
            data = texts.data.tobytes()
            pieces = [data[a:b].decode("utf-8", "replace") for a, b in zip(start[new].tolist(), end[new].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            count = np.array([len(x) for x in found], np.int64)
            numbers = len(self.first) + np.arange(len(found))
            self.first = np.append(self.first, len(self.ids) + np.cumsum(count) - count)
            self.count = np.append(self.count, count)
            self.ids = np.append(self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(count.sum())))
            self.hashes = np.insert(self.hashes, spot[new], wanted[new])
            self.numbers = np.insert(self.numbers, spot[new], numbers)
            spot = np.searchsorted(self.hashes, wanted)
        return self.numbers[spot]


def piece_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the pieces: cut where white space follows other text, between letters and marks, and between texts.

    Where the character before might itself be white space outside ASCII, the
    text isn't cut, since a tokenizer may join the two.
    """
    data = texts.data
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    blank = BLANK[data]
    cut = np.flatnonzero((blank[1:] & ~blank[:-1]) | (_MARK[data[1:]] & _LETTER[data[:-1]])) + 1
    before = data[cut - 1]
    if (before >= 0x80).any():
        lead2, lead3 = data[np.maximum(cut - 2, 0)], data[np.maximum(cut - 3, 0)]
        odd = (before >= 0x80) & ((lead2 == 0xC2) | ((lead3 >= 0xE1) & (lead3 <= 0xE3)))
        cut = cut[~odd]
    filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    start = np.sort(np.concatenate([np.setdiff1d(cut, filled, assume_unique=True), filled]))
    return start, np.append(start[1:], len(data))


def encoder(path: str) -> PieceEncoder:
    return kept(f"tokenizer {path}", lambda: PieceEncoder(path))


def encoded(column: pa.Array, path: str):
    """Ids and their numbers for consecutive parts of a text column; a null text counts as empty."""
    for texts in slices(column):
        yield encoder(path).encode(texts)
