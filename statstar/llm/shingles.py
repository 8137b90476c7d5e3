"""Hashed word shingles and parity signatures of documents."""

import hashlib

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words of the whole text.

    A-Z are lower-cased; words are separated by ASCII white space.  A text with fewer words
    has its whole sequence as one shingle, and one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    from pandas.util import hash_array
    hashes = hash_array(np.array(found, dtype=object), categorize=False)
    size = min(words, len(hashes))
    n = len(hashes) - size + 1
    rolled = np.full(n, size, np.uint64)
    for i in range(size):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * _MIX + hashes[i:i + n]
    rolled = (rolled ^ (rolled >> np.uint64(32))) * _MIX
    return np.unique(rolled ^ (rolled >> np.uint64(29)))


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def signature(shingles: np.ndarray) -> bytes:
    """A bitmap of at least two bits a shingle; a bit is set if an odd number of them hash to it."""
    width = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    odd = np.bincount(((shingles >> np.uint64(20)) % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def most_overlap(n_a: int, bits_a: bytes, n_b: int, bits_b: bytes) -> int:
    """An upper bound on the number of shingles that two sets share.

    Every bit in which the signatures differ needs a shingle that only one set has.  The
    wider signature is folded, halves combined by exclusive or, to the width of the other.
    """
    a, b = int.from_bytes(bits_a, "little"), int.from_bytes(bits_b, "little")
    width_a, width_b = 8 * len(bits_a), 8 * len(bits_b)
    if width_a < width_b:
        a, b, width_a, width_b = b, a, width_b, width_a
    while width_a > width_b:
        width_a //= 2
        a = (a >> width_a) ^ (a & ((1 << width_a) - 1))
    return (n_a + n_b - (a ^ b).bit_count()) // 2


def similar(shared: int, n_a: int, n_b: int, percent: int) -> bool:
    """Whether the Jaccard similarity is at least ``percent`` / 100, in whole numbers."""
    return 100 * shared >= percent * (n_a + n_b - shared)
