"""A plain-Python statement of the classifier, for comparison with the Spark model."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from opinari.functions.text import spanish_stop_words


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86_32, as a signed 32-bit integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed
    n = len(data) - len(data) % 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(term: str, d: int = 2048) -> int:
    return murmur3_32(term.encode("utf-8")) % d


_STOP: set[str] = set()


def stop_words() -> set[str]:
    if not _STOP:
        _STOP.update(spanish_stop_words())
    return _STOP


def clean(text: str | None) -> str:
    """Words of Spanish letters, read off a character at a time; a URL, from ``http`` with
    something right after it to the next white space, separates words like any symbol."""
    rest, words = list((text or "").lower()), [""]
    while rest:
        if rest[:4] == list("http") and len(rest) > 4 and not rest[4].isspace():
            while rest and not rest[0].isspace():
                rest.pop(0)
            words.append("")
            continue
        letter = rest.pop(0)
        if letter in "abcdefghijklmnopqrstuvwxyzáéíóúñü":
            words[-1] += letter
        else:
            words.append("")
    return " ".join(w for w in words if w)


def terms(text: str | None) -> list[str]:
    return [w for w in clean(text).split(" ") if w and w.lower() not in stop_words()]


def tf(text: str | None, d: int = 2048) -> np.ndarray:
    v = np.zeros(d)
    for w in terms(text):
        v[bucket(w, d)] += 1
    return v


class BruteForceModel:
    def __init__(self, rows: list[tuple[str | None, str | None]], d: int = 2048):
        train = [(t, l) for t, l in rows if t is not None and l is not None]
        counts = Counter(l for _, l in train)
        self.labels = sorted(counts, key=lambda l: (-counts[l], l))
        index = {l: i for i, l in enumerate(self.labels)}
        x = np.array([tf(t, d) for t, _ in train])
        n = len(train)
        self.idf = np.log((n + 1) / ((x > 0).sum(axis=0) + 1))
        x = x * self.idf
        c = len(self.labels)
        self.n_rows = [counts[l] for l in self.labels]
        self.pi = np.array([math.log(counts[l] + 1) - math.log(n + c) for l in self.labels])
        s = np.zeros((c, d))
        for row, (_, l) in zip(x, train):
            s[index[l]] += row
        self.theta = np.log(s + 1) - np.log(s.sum(axis=1, keepdims=True) + d)
        self.d = d

    def raw(self, text: str | None) -> np.ndarray:
        return self.pi + self.theta @ (tf(text, self.d) * self.idf)

    def predict(self, text: str | None) -> tuple[str, float, np.ndarray]:
        raw = self.raw(text)
        p = np.exp(raw - raw.max())
        p = p / p.sum()
        k = int(np.argmax(raw))
        return self.labels[k], float(p.max()), raw
