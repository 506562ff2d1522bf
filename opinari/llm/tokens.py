"""Token ids of texts, with the ids of words kept for their next use."""

from __future__ import annotations

import re
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from opinari.llm.textbytes import LOWER, WHITE_SPACE, hashes, runs

#: Places for words in a Python worker's table (a power of two), and how many ids it keeps
#: before it starts anew.
PLACES, KEPT_IDS = 1 << 20, 1 << 22

_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN = re.compile("[a-zß-öø-ÿ]+")


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizers file, small enough to travel with each task."""
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Encodes many texts at once with a vocabulary of the tokenizers library.

    For vocabularies that lower the case, drop white space and part letters, digits and
    punctuation, so that a text's ids are those of its parts one after another. The
    library encodes a part when it is new, and then it is looked up: its hash says its
    place in a table, where it stays until another part takes that place.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = t = Tokenizer.from_str(definition)
        self.model = t.model
        steps, form = t.pre_tokenizer, t.normalizer
        probe = "ab,cd1e22(f.) g"
        if (form is None or steps is None or form.normalize_str("AbZ") != "abz"
                or [p for p, _ in steps.pre_tokenize_str(probe)]
                != ["ab", ",", "cd", "1", "e", "2", "2", "(", "f", ".)", "g"]):
            raise ValueError("this tokenizer does not part texts as this encoder does")
        # Lower-case Latin letters pass the first steps in one piece, so that a word of
        # them needs only the vocabulary, in the letters that it is written in.
        self.letters = None
        if form.normalize_str(_LETTERS) == _LETTERS and len(steps.pre_tokenize_str(_LETTERS)) == 1:
            self.letters = {ord(x): steps.pre_tokenize_str(x)[0][0] for x in _LETTERS}
        # Parts never end beside these: contractions and special tokens need them whole.
        special = "".join(x.content for x in t.get_added_tokens_decoder().values())
        glue = {ord(x) for x in "'" + special if not x.isalnum()}
        kind = np.array([0 if b >= 128 or b in glue else 2 if chr(b).isdigit()
                         else 1 if chr(b).isalpha() else 3 for b in range(256)], np.uint8)
        self.kind = kind
        self.special = [x.content.lower().encode() for x in t.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # Every place has a hash that belongs elsewhere, so that none is found.
        self.names = ~np.arange(PLACES, dtype=np.uint64)
        self.begins, self.sizes = np.zeros(PLACES, np.int64), np.zeros(PLACES, np.int64)
        self.pool, self.used = np.zeros(1 << 16, "<u4"), 0

    def _ids(self, part: bytes) -> list[int]:
        word = part.decode("utf-8", "replace")
        if self.letters and _PLAIN.fullmatch(word):
            return [x.id for x in self.model.tokenize(word.translate(self.letters))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _keep(self, ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Add the ids to the pool: where each part's begin there, and their numbers."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        ends = self.used + np.cumsum(sizes)
        begins, end = ends - sizes, self.used + int(sizes.sum())
        if end > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.zeros(end, "<u4")])
        self.pool[self.used:end] = np.fromiter(chain.from_iterable(ids), "<u4", end - self.used)
        self.used = end
        return begins, sizes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given as UTF-8 bytes end to end, and where each text's ids begin."""
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        low = LOWER[data]
        text = low.tobytes()
        if any(x in text for x in self.special):  # their case counts
            low, text = data, data.tobytes()
        kind = self.kind[low]
        before = np.r_[np.uint8(0), kind[:-1]]
        cut = (kind > 0) & (before > 0) & ((kind != before) | (kind == 2))
        starts, ends = runs(~WHITE_SPACE[low], offsets, cut)
        if self.used > KEPT_IDS:
            self._forget()
        names = hashes(low, starts, ends)
        place = (names & np.uint64(PLACES - 1)).astype(np.int64)
        begins, sizes = self.begins[place], self.sizes[place]
        new = np.flatnonzero(self.names[place] != names)
        if len(new):
            _, first, which = np.unique(names[new], return_index=True, return_inverse=True)
            first = new[first]
            found = self._keep([self._ids(text[a:b]) for a, b in zip(
                starts[first].tolist(), ends[first].tolist())])
            begins[new], sizes[new] = (x[which] for x in found)
            # Of several new parts with one place, the last one takes it.
            _, last = np.unique(place[first][::-1], return_index=True)
            last = len(first) - 1 - last
            at = place[first[last]]
            self.names[at], self.begins[at], self.sizes[at] = (
                names[first[last]], found[0][last], found[1][last])
        ends = np.r_[0, np.cumsum(sizes)]
        ids = self.pool[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, offsets)]


_encoders: dict[str, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer definition."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]
