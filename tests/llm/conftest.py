"""Small documents with everything that can be odd about them."""

import random

import pytest

VOCABULARY = [a + b + c for a in ("ka", "lo", "mi", "Ru", "sé") for b in ("", "ta", "ne", "vö") for c in ("n", "r", "s", "t")]


def prose(seed: int, n_words: int) -> str:
    pick = random.Random(seed)
    words = [pick.choice(VOCABULARY) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n_words, 12))


def edited(text: str, seed: int, n_changes: int) -> str:
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(n_changes):
        words[pick.randrange(len(words))] = pick.choice(VOCABULARY)
    return " ".join(words)


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base, other = prose(1, 150), prose(2, 120)
    made = {1: None, 2: "", 3: " \t\n ", 4: "one", 5: "ONE", 6: "one two", 7: "a  b \n c\r\n\x0b d", 8: prose(3, 20_000)}
    made |= {20 + k: edited(base, k, k % 5) for k in range(40)}
    made |= {70 + k: edited(other, k, 2) + "\nAll rights reserved." for k in range(12)}
    made |= {90 + k: prose(100 + k, 60) for k in range(15)}
    made |= {110: base, 111: base.upper(), 112: "<|endoftext|> x y  z 😀 ", 113: made[8]}
    return made


SCHEMA = "doc_id long, text string, key string, task int, toxic int, n_lines string, node long, lang string"


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns whose names jobs use themselves."""
    rows = [(i, t, "k", None, 1, "own", 0, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Repeated rows, repeated ids with other texts, and rows without id or text."""
    row = lambda i, t: (i, t, None, None, None, None, None, None)
    long = prose(5, 80)
    return spark.createDataFrame([row(1, long), row(1, long), row(1, prose(6, 80)), row(2, long), row(None, long), row(None, None)], SCHEMA)
