"""Changed passages of two texts, against a plain table of subsequence lengths."""

import random

from chartaudit.operators.textruns import changed_runs


def expected_runs(old, new):
    """The edit script read off the full table of lengths for all rests."""
    length = [[0] * (len(new) + 1) for _ in range(len(old) + 1)]
    for i in range(len(old) - 1, -1, -1):
        for j in range(len(new) - 1, -1, -1):
            length[i][j] = (length[i + 1][j + 1] + 1 if old[i] == new[j] else max(length[i + 1][j], length[i][j + 1]))
    i = j = 0
    runs, gone, come = [], [], []
    while True:
        if i == len(old) and j == len(new) or (i < len(old) and j < len(new) and old[i] == new[j]):
            runs += [("-", gone[0], gone[-1] + 1, old[gone[0]:gone[-1] + 1])] if gone else []
            runs += [("+", come[0], come[-1] + 1, new[come[0]:come[-1] + 1])] if come else []
            gone, come = [], []
            if i == len(old):
                return runs
            i, j = i + 1, j + 1
        elif i < len(old) and length[i + 1][j] == length[i][j]:
            gone.append(i)
            i += 1
        else:
            come.append(j)
            j += 1


def without(text, runs, kind):
    for _, start, end, string in sorted((r for r in runs if r[0] == kind), reverse=True):
        assert text[start:end] == string
        text = text[:start] + text[end:]
    return text


def test_known_scripts():
    assert changed_runs("aa", "a") == [("-", 1, 2, "a")]
    assert changed_runs("le patient va bien", "le patient ne va pas bien") == [("+", 11, 14, "ne "), ("+", 17, 21, "pas ")]
    assert changed_runs("", "é") == [("+", 0, 1, "é")] and changed_runs("ab", "") == [("-", 0, 2, "ab")]
    assert changed_runs("x🙂y", "x😀y") == [("-", 1, 2, "🙂"), ("+", 1, 2, "😀")]


def test_random_texts():
    draw = random.Random(2)
    for k in range(400):
        old = "".join(draw.choice("abcé ") for _ in range(draw.choice([0, 3, 20, 300])))
        new = "".join(draw.choice(["", c, c, c, c, c, "x", c + "a"]) for c in old) if k % 2 else "".join(draw.choice("abcé ") for _ in range(draw.randint(0, 25)))
        runs = changed_runs(old, new)
        assert runs == expected_runs(old, new)
        assert without(old, runs, "-") == without(new, runs, "+")


def test_long_texts():
    draw = random.Random(3)
    old = "".join(draw.choice("abcdefgh ") for _ in range(30_000))
    new = old[:5] + "X" + old[5:12_000] + old[12_500:20_000] + "inserted" + old[20_000:-1]
    runs = changed_runs(old, new)
    assert without(old, runs, "-") == without(new, runs, "+") and sum(b - a for _, a, b, _ in runs) <= 510
