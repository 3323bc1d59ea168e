"""Token ids of whole text columns.

Most words of a corpus repeat, so each worker encodes a piece of text once and
remembers its ids.  A piece is a run of white space with the letters or digits
after it, or the signs behind a word.  No token of the tokenizers used here spans
a place where white space follows a word, or a sign an ASCII letter or digit, so
the ids of a text are those of its pieces in order.
"""

from __future__ import annotations

import functools
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from starmart.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Texts, Words, hash_words, portions, text_index

#: Pieces remembered by a worker at most; it starts anew beyond them.
REMEMBERED_PIECES = 800_000
#: New pieces encoded at a time, as the tokenizer takes some hundred times a text's size while it works.
LEARNED_PIECES = 4096
#: Stands between pieces that are encoded together.
MARK = " \x01"

_SIGN = NOT_ALPHANUMERIC & ~WHITE_SPACE
_LETTER_OR_DIGIT = ~NOT_ALPHANUMERIC & (np.arange(256) < 0x80)


def _other_white_space(texts: Texts) -> np.ndarray:
    """Numbers of the texts that hold white space outside ASCII."""
    data = np.concatenate([texts.data, np.zeros(2, np.uint8)])
    at = np.flatnonzero((texts.data == 0xC2) | ((texts.data >= 0xE1) & (texts.data <= 0xE3)))
    first, second, third = data[at].astype(np.uint32), data[at + 1], data[at + 2]
    two, three = (first << 8) | second, (first << 16) | (second.astype(np.uint32) << 8) | third
    spaces = np.isin(two, [0xC285, 0xC2A0]) | np.isin(
        three, [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]
    )
    return np.unique(np.searchsorted(texts.offsets, at[spaces], "right") - 1)


def _pieces(texts: Texts) -> Words:
    """Cuts each text wherever ASCII white space follows something else, or a sign a letter or digit.

    A text with other white space stays whole: there, a cut could part a run of white space.
    """
    data, offsets = texts
    white = WHITE_SPACE[data]
    begins = white.copy()
    begins[1:] &= ~white[:-1]
    begins[1:] |= _SIGN[data[1:]] & _LETTER_OR_DIGIT[data[:-1]]
    for i in _other_white_space(texts):
        begins[offsets[i] : offsets[i + 1]] = False
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    return Words(starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))


def ragged(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of ranges with these begins and sizes, one range after the other."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class PieceEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of their pieces."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.normalizer, self.splitter, self.model = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self.tokenizer.model
        # Tokens that were added as ordinary text are found before the model sees a word.
        self.ask_model = self.splitter is not None and all(t.special for t in self.tokenizer.get_added_tokens_decoder().values())
        self.mark = self._encode([MARK])[0]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """All ids of words with a blank before each, and how many each word has; None if any word is split.

        The model alone takes a third of the time that the whole tokenizer takes.
        """
        text = "".join(words)
        parts = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text) if self.normalizer else text)
        if len(parts) != len(words):  # each word gives one part at least
            return None
        found = [[token.id for token in self.model.tokenize(part)] for part, _ in parts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes

    def _piece_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of any pieces, and how many each has."""
        # Most are encoded as one text, which takes half the time.  The mark parts pieces that begin
        # with white space and end with something else.
        joined = np.array([p[0] in " \t\n\v\f\r" and not p[-1].isspace() and MARK[-1] not in p for p in pieces], bool)
        (ids,) = self._encode(["".join(pieces[i] + MARK for i in np.flatnonzero(joined))])
        ends = np.flatnonzero(ids == self.mark[-1]) + 1
        apart = self._encode([pieces[i] for i in np.flatnonzero(~joined)])
        sizes = np.zeros(len(pieces), np.int64)
        sizes[joined] = np.diff(ends, prepend=0) - len(self.mark)
        sizes[~joined] = [len(x) for x in apart]
        kept = np.ones(len(ids), bool)
        for i in range(len(self.mark)):
            kept[ends - 1 - i] = False
        order = np.argsort(~joined, kind="stable")
        begins = np.zeros(len(pieces), np.int64)
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        ids = np.concatenate([ids[kept], *apart])
        return ids[ragged(begins, sizes)], sizes

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids."""
        plain = np.array([self.ask_model and p[0] == " " and p[1:].isalpha() for p in pieces], bool)
        order = np.argsort(~plain, kind="stable")
        hashes, pieces, words = hashes[order], [pieces[i] for i in order], int(plain.sum())
        found = []
        for begin, end, ask in ((0, words, self._word_ids), (words, len(pieces), self._piece_ids)):
            for i in range(begin, end, LEARNED_PIECES):
                some = pieces[i : min(i + LEARNED_PIECES, end)]
                found.append(ask(some) or self._piece_ids(some))
        ids, sizes = map(np.concatenate, zip(*found))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, ids])
        order = np.argsort(hashes)
        hashes = hashes[order]
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begins, self.sizes = np.insert(self.begins, at, begins[order]), np.insert(self.sizes, at, sizes[order])

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts with `end_id` after each, and where each text's ids begin and end."""
        pieces = _pieces(texts)
        hashes, first, each = np.unique(
            hash_words(texts.data, pieces, lower=False), return_index=True, return_inverse=True
        )
        if len(self.hashes) > REMEMBERED_PIECES:
            self._forget()
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        new = self.hashes[at] != hashes if len(self.hashes) else np.ones(len(hashes), bool)
        if new.any():
            data = texts.data.tobytes()
            spans = zip(pieces.starts[first[new]], pieces.ends[first[new]])
            self._learn(hashes[new], [data[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.hashes, hashes)
        begins, sizes = self.begins[at][each], self.sizes[at][each]
        totals = np.concatenate([[0], np.cumsum(sizes)])
        bounds = totals[pieces.bounds]
        ends = bounds + np.arange(len(bounds))
        ids = np.full(ends[-1], end_id, np.int32)
        ids[np.arange(totals[-1]) + text_index(bounds)] = self.ids[ragged(begins, sizes)]
        return ids, ends


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file, kept from task to task."""
    return PieceEncoder(path)


def encode_portions(path: str, texts: Texts, end_id: int):
    """Yields (first text, end text, ids, bounds) for portions of the texts, so that memory stays bounded."""
    for first, end in portions(texts.offsets, 1 << 20):
        begin = texts.offsets[first]
        part = Texts(texts.data[begin : texts.offsets[end]], texts.offsets[first : end + 1] - begin)
        yield first, end, *encoder(path).encode(part, end_id)
