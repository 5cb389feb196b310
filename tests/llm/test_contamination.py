from ledgerlens.llm import contamination
from tests.llm.brute import LOWER, WORD, shingles
from tests.llm.conftest import edited, prose


def items(texts):
    passage = lambda i, a, b: " ".join(texts[i].split(" ")[a:b])
    return {1: passage(8, 9000, 9030), 2: passage(20, 5, 90), 3: edited(passage(8, 200, 300), 1, 2), 4: edited(passage(8, 500, 560), 2, 5),
            5: prose(900, 40), 6: None, 7: "", 8: "one two", 9: passage(8, 9000, 9030)}


def test_pairs_equal_brute_force(spark, docs, texts, monkeypatch):
    given = items(texts)
    benchmark = spark.createDataFrame(list(given.items()), "item_id long, text string")
    share = lambda t, q: len(shingles(t) & shingles(q)) / len(shingles(q)) if shingles(q) else 0
    wanted = {(i, j) for i, t in texts.items() for j, q in given.items() if share(t, q) >= 0.8}
    assert len(wanted) > 6
    for size in (contamination.BLOCK_CHARS, 100):  # one block of items, and many
        monkeypatch.setattr(contamination, "BLOCK_CHARS", size)
        assert {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, benchmark).collect()} == wanted
    left = contamination.without_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(texts) - {i for i, _ in wanted}


def test_items_of_few_words_are_found_inside_documents(spark, docs, texts):
    split = lambda t: WORD.findall((t or "").translate(LOWER))
    given = {n: " ".join(split(texts[8])[700 : 700 + n]) for n in range(1, 5)} | {5: "B  c", 6: "two one", 7: "One", 8: "one"}
    benchmark = spark.createDataFrame(list(given.items()), "item_id long, text string")
    runs = {(i, n): {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} for i, t in texts.items() for w in [split(t)] for n in range(1, 5)}
    wanted = sorted((i, j) for i in texts for j, q in given.items() if tuple(split(q)) in runs[i, len(split(q))])
    assert {(8, 4), (7, 5), (4, 7), (6, 8)} <= set(wanted)
    found = contamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == wanted
    assert all((r.n_shingles, r.n_found, r.share) == (1, 1, 1.0) for r in found)


def test_odd_rows_and_empty_tables(spark, odd_rows, no_docs, docs):
    benchmark = spark.createDataFrame([(None, prose(5, 30))], "item_id long, text string")
    assert sorted(str(r.doc_id) for r in contamination.contaminated(odd_rows, benchmark).collect()) == ["1", "1", "2", "None"]
    assert contamination.contaminated(no_docs, benchmark).count() == 0
    assert contamination.contaminated(docs, benchmark.limit(0)).count() == 0
