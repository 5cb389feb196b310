"""Plain versions of text rules, to compare jobs with."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    if len(words) < 5:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def components(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    """The smallest id reachable over pairs with enough shared shingles."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in sets}
