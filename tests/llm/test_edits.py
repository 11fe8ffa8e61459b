import random

import pytest

from cdcbundle.llm.edits import common_length, edit_distance


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_common(a, b, band):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(table[i - 1][j], table[i][j - 1], table[i - 1][j - 1] + 1 if x == y and abs(i - j) <= band else 0)
    return table[-1][-1]


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 7])
def test_edit_distance_matches_the_full_table(limit):
    draw = random.Random(limit)
    for _ in range(1500):
        a = "".join(draw.choices("abc", k=draw.randint(0, 14)))
        b = list(a)
        for _ in range(draw.randint(0, 5)):
            at = draw.randint(0, len(b))
            b[at : at + draw.randint(0, 1)] = draw.choices("abc", k=draw.randint(0, 1))
        b = "".join(b)
        true = plain_distance(a, b)
        assert edit_distance(a, b, limit) == (true if true <= limit else None), (a, b)


def test_common_length_matches_the_full_table():
    draw = random.Random(1)
    for _ in range(1500):
        a, b = (draw.choices(range(4), k=draw.randint(0, 14)) for _ in range(2))
        assert common_length(a, b, 14) == plain_common(a, b, 99), (a, b)


def test_common_length_within_the_band_is_exact_for_close_sequences():
    draw = random.Random(2)
    for _ in range(500):
        a = draw.choices(range(30), k=40)
        b = [x for x in a if draw.random() > 0.05]
        assert common_length(a, b, len(a) - len(b) + 2) == len(b)
