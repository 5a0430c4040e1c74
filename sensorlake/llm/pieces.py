"""Cut texts into the pieces that byte-level tokenizers encode one by one.

A piece is a contraction ending ('s 't 're 've 'm 'll 'd), or a run of letters,
of numbers or of other visible characters with at most one space before it, or
white space. The cuts of a whole block of texts are found with array operations.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

from sensorlake.llm.arrays import Texts

LETTER, NUMBER, OTHER, SPACE = range(4)
# Unicode's White_Space characters.
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every Unicode character."""
    kind = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[_SPACES] = SPACE
    return table


def piece_starts(block: Texts) -> np.ndarray:
    """Byte offsets at which the pieces of all rows begin; each ends where the next begins."""
    if not len(block.data):
        return np.zeros(0, np.int64)
    char = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    place = np.flatnonzero((block.data & 0xC0) != 0x80)
    kind = character_kinds()[char]
    new_row = np.zeros(len(char) + 1, bool)
    new_row[np.searchsorted(place, block.offsets)] = True
    first, last = new_row[:-1], new_row[1:]
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    space = kind == SPACE
    blank_before = np.roll(char, 1) == 0x20
    # The last white space before a visible character begins a piece of its own or leads the next one.
    start = first | np.where(space, (before != SPACE) | (~last & (after != SPACE)), (kind != before) & ~blank_before)
    quote = np.flatnonzero((char == 0x27) & start & ~last)
    if len(quote):
        follow = np.concatenate([char, [0, 0]])
        ending = np.isin(follow[quote + 1], [ord(c) for c in "stmd"]).astype(np.int64)
        pair = follow[quote + 1] * 256 + follow[quote + 2] * (follow[quote + 2] < 128)
        long = np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & ~new_row[np.minimum(quote + 2, len(char))]
        ending[long] = 2
        quote, ending = quote[ending > 0], ending[ending > 0]
        start[quote + 1] = False
        rest = quote + ending + 1
        inside = rest < len(char)
        rest = rest[inside]
        start[rest[kind[rest] == LETTER]] = True
    return place[start]
