from graphloom.llm.line_windows import drop_repeated_lines
from tests.llm.conftest import prose


def naive(texts):
    seen, out = set(), {}
    for k, text in enumerate(texts):
        raw = (text or "").split("\n")
        lines = [n for n, line in enumerate(raw) if line.strip()]
        gone = set()
        for a in range(max(len(lines) - 2, 1) if lines else 0):
            window = tuple(raw[n].strip() for n in lines[a : a + 3])
            if window in seen:
                gone.update(lines[a : a + 3])
            seen.add(window)
        kept = None if text is None else "\n".join(line for n, line in enumerate(raw) if n not in gone)
        out[k] = (kept, len(lines), len(gone))
    return out


def test_later_windows_go(spark, make_docs, odd_texts):
    shared = "one line\ntwo lines\n\n  three lines \nfour lines"
    texts = [*odd_texts, f"{prose(1, 30)}\n{shared}\nown end", *[f"start {k}\n{shared}" for k in range(60)], "a\nb\na\nb\na\nb\na\nb", "one line\ntwo lines"]
    found = {r["doc_id"]: tuple(r)[1:] for r in drop_repeated_lines(make_docs(texts)).collect()}
    assert found == naive(texts)


def test_odd_tables(make_docs):
    text = "a\nb\nc"
    assert drop_repeated_lines(make_docs([text]).limit(0)).count() == 0
    same = drop_repeated_lines(make_docs([text, text], doc_id=[5, 5])).collect()
    assert [r["text"] for r in same] == [text, text]
    last = drop_repeated_lines(make_docs([text, text], doc_id=[None, 5])).collect()
    assert {r["doc_id"]: r["text"] for r in last} == {None: "", 5: text}


def test_short_documents_are_one_window(make_docs):
    texts = ["one", "one\ntwo", " one \n", "one\n\ntwo", "two", "one\ntwo\nthree", "", None]
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in drop_repeated_lines(make_docs(texts)).collect()}
    assert found == {0: ("one", 0), 1: ("one\ntwo", 0), 2: ("", 1), 3: ("", 2), 4: ("two", 0), 5: (texts[5], 0), 6: ("", 0), 7: (None, 0)}
