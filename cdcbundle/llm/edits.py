"""Banded bit-parallel comparison of sequences: edit distance and longest common subsequence.

Both walk one sequence item by item and keep the other's part near the diagonal
as bits of one integer, so a step costs a few integer operations whatever the
band's width.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def trimmed(a: Sequence[Hashable], b: Sequence[Hashable]) -> tuple[Sequence[Hashable], Sequence[Hashable], int]:
    """Both sequences without the beginning and end that they share, and the number of items that took off each."""
    most = min(len(a), len(b))
    start = next((n for n in range(most) if a[n] != b[n]), most)
    most -= start
    end = next((n for n in range(most) if a[-1 - n] != b[-1 - n]), most)
    return a[start : len(a) - end], b[start : len(b) - end], start + end


def edit_distance(a: Sequence[Hashable], b: Sequence[Hashable], limit: int) -> int | None:
    """Insertions, deletions and replacements that turn ``a`` into ``b``, or None if more than ``limit``."""
    a, b, _ = trimmed(a, b)
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return None
    if not b:
        return len(a)
    places: dict[Hashable, int] = {}
    for at, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << at
    # Bit k of a column's integers stands for the place ``column + k - limit`` of a.
    width = 2 * limit + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    rises, falls = full >> (limit + 1) << (limit + 1), 0
    distance = len(a) - len(b)
    end = 1 << (distance + limit)
    for column, item in enumerate(b):
        rises, falls = rises >> 1 | top, falls >> 1
        same = (places.get(item, 0) << limit) >> column & full
        level = ((((same & rises) + rises) ^ rises) | same | falls) & full
        ahead, back = (falls | ~(level | rises)) & full, level & rises
        distance += not level & end
        if distance > limit + len(b) - column:
            return None
        ahead, back = ahead << 1 | 1, back << 1
        rises, falls = (back | ~(level | ahead)) & full, level & ahead & full
    return distance if distance <= limit else None


def common_length(a: Sequence[Hashable], b: Sequence[Hashable], band: int) -> int:
    """Length of the longest common subsequence whose items lie at most ``band`` places apart in ``a`` and ``b``."""
    a, b, shared = trimmed(a, b)
    places: dict[Hashable, int] = {}
    for at, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << at
    # Bit k of the window stands for the place ``column + k - band`` of a; a zero bit is an item of the subsequence.
    width = 2 * band + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    window, passed = full, 0
    for column, item in enumerate(b):
        if column:
            passed += not window & 1
            window = window >> 1 | top
        same = (places.get(item, 0) << band) >> column & full
        hit = window & same
        window = ((window + hit) | (window - hit)) & full
    return shared + passed + (width - window.bit_count() if b else 0)
