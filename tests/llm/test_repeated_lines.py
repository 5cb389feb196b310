from collections import defaultdict

import pytest

from ledgerlens.llm.repeated_lines import drop_repeated_lines
from tests.llm.brute import LOWER

WHITE = " \t\n\x0b\x0c\r"


def expected(texts, least, keep_first):
    holders, seen, out = defaultdict(set), set(), {}
    key = lambda line: line.strip(WHITE).translate(LOWER)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            again = key(line) in seen or not keep_first
            if not (key(line) and len(holders[key(line)]) >= least and again):
                kept.append(line)
            seen.add(key(line))
        out[i] = "\n".join(kept)
    return out


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("tasks", ["1", "13"])
def test_equals_brute_force(spark, docs, texts, keep_first, tasks):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps lines spread over tasks
    rows = drop_repeated_lines(docs, 10, keep_first).collect()
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert {r.doc_id: r.text for r in rows} == expected(texts, 10, keep_first)
    assert all(r.n_lines == (texts[r.doc_id] or "").count("\n") + 1 for r in rows)


def test_odd_rows_and_empty_table(odd_rows, no_docs):
    rows = drop_repeated_lines(odd_rows, 4)
    assert rows.columns == [c for c in odd_rows.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    assert sorted(r.n_dropped for r in rows.collect()) == [0, 0, 7, 7, 7, 7]
    assert drop_repeated_lines(no_docs).count() == 0
