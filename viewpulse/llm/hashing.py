"""Vectorised 64-bit hashes of words, shingles and byte windows within one text.

No hash is linear in the text, so no two texts collide whatever the constants,
and nothing is kept from one text to the next.
"""

from __future__ import annotations

import hashlib

import numpy as np

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_PLACES = np.cumprod(np.full(64, np.uint64(0xD1342543DE82EF95)))
_LONG = 256  # bytes from which a span is hashed by itself


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def lower_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text with A-Z as a-z; null is empty."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER)


def spans_of(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    padded = np.zeros(len(inside) + 2, dtype=np.int8)
    padded[1:-1] = inside
    edges = np.flatnonzero(np.diff(padded))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray | int = 0) -> np.ndarray:
    """Hash of every span data[start:end]; equal bytes and seeds have equal hashes wherever they stand."""
    sizes = (ends - starts).astype(np.int64)
    out = mix(sizes.astype(np.uint64) + np.asarray(seeds, dtype=np.uint64))
    eights = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, dtype=np.uint8)), strides=(1,))  # from every byte on
    for i in np.flatnonzero(sizes > _LONG):
        own = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        out[i] = mix(out[i : i + 1] ^ np.frombuffer(own, dtype="<u8"))[0]
    at = np.flatnonzero((sizes > 0) & (sizes <= _LONG))
    left, place, state = sizes[at], starts[at], out[at]
    while len(at):
        unused = np.maximum(8 - left, 0).astype(np.uint64) * np.uint64(8)
        state = mix(state ^ (eights[place] << unused))
        more = left > 8
        if not more.all():
            out[at[~more]] = state[~more]
            at, left, place, state = at[more], left[more], place[more], state[more]
        left, place = left - 8, place + 8
    return out


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` bytes, by start; put together from windows of 1, 2, 4, ... bytes."""
    part, size = _BYTES[data], 1
    out, done = None, 0
    while True:
        if width & size:
            out = part if out is None else _chained(out, part, done)
            done += size
        if 2 * size > width:
            return mix(out)
        part = _chained(part, part, size)
        size *= 2


def joined_hashes(data: np.ndarray, windows: np.ndarray, width: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of at least ``width`` bytes, put together from the ``width``-byte windows that cover them."""
    sizes = ends - starts
    out = mix(sizes.astype(np.uint64) ^ windows[ends - width])
    long = sizes > 16 * width
    if long.any():
        out[long] = span_hashes(data, starts[long], ends[long])
    at = np.flatnonzero(~long)
    place, last = starts[at], ends[at] - width
    while len(at):
        out[at] = (out[at] ^ windows[place]) * _PLACES[0]
        place = place + width
        more = place < last
        at, place, last = at[more], place[more], last[more]
    return mix(out)


def _chained(first: np.ndarray, second: np.ndarray, gap: int) -> np.ndarray:
    """Hashes of windows that start as ``first`` and go on, ``gap`` bytes later, as ``second``."""
    n = len(second) - gap
    out = first[:n] * _PLACES[0]
    out ^= out >> np.uint64(29)
    out += second[gap:]
    return out


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text in order; A-Z count as a-z, words end at ASCII white space."""
    data = np.frombuffer(lower_bytes(text), dtype=np.uint8)
    return span_hashes(data, *spans_of(~_SPACE[data]))


def batch_word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, as ``word_hashes`` gives them, and each text's number of words."""
    data = np.frombuffer(b" ".join(texts).translate(_LOWER), dtype=np.uint8)
    starts, ends = spans_of(~_SPACE[data])
    stops = np.cumsum([len(t) + 1 for t in texts])
    return span_hashes(data, starts, ends), np.diff(np.searchsorted(starts, stops), prepend=0)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words are one run, no words none."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) + 1 - size
    # The last place has factor 1; size counts, so that a short text never equals a longer run.
    runs = words[size - 1 :] + np.uint64(size)
    for i in range(size - 1):
        runs += words[i : n + i] * _PLACES[i % len(_PLACES)]
    runs = mix(runs)
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
