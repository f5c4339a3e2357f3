"""Hashed word shingles of a text, computed on whole byte arrays.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
word's hash is a polynomial of its bytes, so running sums over a text's bytes
give the hashes of all its words at once.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15 | 1
#: Bytes hashed at a time, so that memory does not follow the longest text.
_PIECE = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mixed(np.arange(1, 257, dtype=_U))
_BYTE[65:91] = _BYTE[97:123]
_POWERS = np.concatenate([np.ones(1, _U), np.full(_PIECE, _STEP, _U)]).cumprod(dtype=_U)
_BACK = np.concatenate([np.ones(1, _U), np.full(_PIECE, pow(_STEP, -1, 1 << 64), _U)]).cumprod(dtype=_U)
_PLACE = mixed(np.arange(1001, 1065, dtype=_U)) | _U(1)


def _piece_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The polynomial of each word in a piece, and where the words start and end."""
    space = np.concatenate([[True], _SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, _U), (_BYTE[data] * _POWERS[:len(data)]).cumsum(dtype=_U)])
    return (sums[end] - sums[start]) * _BACK[start], start, end


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word of a text, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    found, cut, length = [], np.zeros(0, _U), 0  # the word that the last piece cut, as far as it was read
    for at in range(0, len(data), _PIECE):
        piece = data[at:at + _PIECE]
        sums, start, end = _piece_sums(piece)
        if length and len(start) and start[0] == 0:
            sums[:1] = cut + sums[:1] * _U(pow(_STEP, length, 1 << 64))
        else:
            found.append(cut)
            length = 0
        cut = sums[:0]
        if len(end) and end[-1] == len(piece):
            length = int(end[-1] - start[-1]) + (length if len(sums) == 1 else 0)
            sums, cut = sums[:-1], sums[-1:]
        else:
            length = 0
        found.append(sums)
    return mixed(np.concatenate([*found, cut]))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of a text's ``width``-word shingles.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    span = min(width, len(words))
    total = np.full(len(words) - span + 1, span, _U)
    for k in range(span):
        total = total + words[k:len(words) - span + 1 + k] * _PLACE[k]
    return np.unique(mixed(total))
