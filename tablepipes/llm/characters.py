"""Texts as arrays of comparable characters and hashed words.

Letters and digits are compared in lower case; every run of other characters
counts as one gap.  All work is done on whole arrays, for many texts at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

GAP = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point the lower-case letter or digit it counts as, or the gap."""
    table = np.full(0x110000, GAP, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalnum():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered over all 64-bit numbers, one to one."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def codes_of(text: str) -> np.ndarray:
    """Code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def folded(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Comparable characters of a text and the position of each in it; it starts and ends with a gap."""
    codes = _folded()[codes_of(f" {text or ''} ")]
    gap = codes == GAP
    kept = np.flatnonzero(~(gap[1:] & gap[:-1])) + 1
    kept = np.concatenate([[0], kept]) if codes.size else kept
    return codes[kept], kept - 1


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    run = lambda base: np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(length - 1, base, np.uint64)]))
    return run(_ODD), run(inverse)


class SubstringHashes:
    """64-bit hashes of any substrings of ``codes``; equal substrings have equal hashes wherever they lie."""

    def __init__(self, codes: np.ndarray):
        powers, self.inverses = _powers(max(1 << 20, 1 << int(len(codes)).bit_length()))
        scattered = mixed(codes) * powers[: len(codes)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scattered, dtype=np.uint64)])

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[begins]) * self.inverses[begins])


def words_of(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of folded text begin and end."""
    gaps = np.flatnonzero(codes == GAP)
    real = gaps[1:] > gaps[:-1] + 1
    return gaps[:-1][real] + 1, gaps[1:][real]


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of the words of folded text, in order."""
    return SubstringHashes(codes).of(*words_of(codes))
