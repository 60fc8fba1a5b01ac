"""Vectorised hashing of the words of a text."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from unicodedata import category

import numpy as np

BLOCK = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xD6E8FEB86659FD93)
#: Code points (ends included) of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, Tai,
#: Javanese, Chinese and Japanese.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x3005, 0x312F),
            (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9FF), (0xAA60, 0xAADF),
            (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x16FE0, 0x18DFF), (0x1AFF0, 0x1B2FF), (0x20000, 0x3FFFF))
JOINERS = "\u00ad\u200c\u200d"


def _powers(factor: int, count: int) -> np.ndarray:
    """``factor ** i`` modulo 2**64 for i below ``count``."""
    steps = np.full(count, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@cache
def character_kinds() -> np.ndarray:
    """For every code point: 0 between words, 1 part of a word, 2 a word of its own."""
    kinds = np.array([category(chr(c))[0] in "LMN" for c in range(sys.maxunicode + 1)], np.uint8)
    kinds[[ord(c) for c in JOINERS]] = 1
    for first, last in UNSPACED:
        kinds[first:last + 1] *= 2
    return kinds


def word_hasher():
    """A function from text to the ``uint64`` hashes of its words, in order.

    Words are maximal runs of letters, marks and digits, compared in lower
    case.  In scripts without spaces each character is a word.  Texts of any
    length are hashed in blocks of about a million characters; a word longer
    than a block is cut there.
    """
    up, down = _powers(FACTOR, BLOCK + 1), _powers(pow(FACTOR, -1, 1 << 64), BLOCK + 1)
    kinds = character_kinds()

    def blocks(raw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        at = 0
        while at < len(raw):
            part = raw[at:at + BLOCK]
            kind = kinds[part]
            if at + BLOCK < len(raw) and kind[-1] == 1 and (kind != 1).any():
                kind = kind[:len(part) - int(np.argmax(kind[::-1] != 1))]
                part = part[:len(kind)]
            yield part, kind
            at += len(part)

    def hashes(text: str | None) -> np.ndarray:
        found, text = [], (text or "").lower()
        raw = np.frombuffer(text.encode(), np.uint8) if text.isascii() else np.frombuffer(text.encode("utf-32-le"), "<u4")
        for part, kind in blocks(raw):
            edges = np.flatnonzero(np.diff(kind > 0, prepend=False, append=False))
            starts, ends = edges[::2], edges[1::2]
            if len(alone := np.flatnonzero(kind == 2)):
                cuts = np.union1d(alone, alone + 1)
                starts = np.union1d(starts, cuts[np.append(kind, 0)[cuts] > 0])
                ends = np.union1d(ends, cuts[np.append(0, kind)[cuts] > 0])
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=total[1:])
            value = (total[ends] - total[starts]) * down[starts]
            value = (value ^ (value >> np.uint64(32))) * MIXER
            found.append(value ^ (value >> np.uint64(29)))
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    return hashes


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; none if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    value = np.zeros(count, np.uint64)
    for i in range(size):
        value = (value ^ (value >> np.uint64(31))) * MIXER + words[i:i + count]
    return value
