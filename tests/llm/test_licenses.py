import re

from ledgerlens.llm.licenses import PHRASES, TEMPLATES, scan_licenses, suffix_automaton
from tests.llm.brute import LOWER

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_phrases_equal_brute_force(docs, texts):
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        places = {(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()}
        starts = [k for k, _ in places]
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(starts), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))


def test_every_notice_is_found_whole_and_with_gaps(spark):
    notices = [(label, text) for label, texts in TEMPLATES.items() for text in texts]
    rows = []
    for k, (_, text) in enumerate(notices):
        words = text.split()
        gap = [*words[: len(words) // 2], "Inc", *words[len(words) // 2 :]] if len(words) > 12 else words
        rows.append((k, f"Some words here. {text} and others, of the usual kind."))
        rows.append((100 + k, f"It is {' '.join(gap)}"))
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, (label, _) in enumerate(notices):
        assert label in found[k].labels.split(",") and label in found[100 + k].labels.split(",")
        assert found[k].score == 1.0


def test_automaton_knows_all_stretches_and_their_ends():
    texts = [[1, 2, 1, 2, 3], [2, 1, 2, 2], [1, 2]]
    states = suffix_automaton(texts)
    for text in texts:
        for i in range(len(text)):
            for j in range(i + 1, len(text) + 1):
                state = 0
                for word in text[i:j]:
                    state = states[state].next[word]
                ends = {(n, e) for n, t in enumerate(texts) for e in range(j - i, len(t) + 1) if t[e - (j - i) : e] == text[i:j]}
                assert set(states[state].ends) == ends
    assert 3 not in states[states[0].next[3]].next


def test_odd_rows_and_empty_table(odd_rows, no_docs):
    assert {r.labels for r in scan_licenses(odd_rows).collect()} == {""}
    assert scan_licenses(no_docs).count() == 0
