import random

from shelfwise.llm.line_dedup import without_repeated_lines


def by_hand(docs, least):
    """Cut every run of lines with enough words that occurs earlier, by comparing all runs."""
    runs, first, cut = [], {}, {d: set() for d in docs}
    for d in sorted(docs):
        lines = docs[d].split("\n")
        words = [len(x.split()) for x in lines]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if words[a] and words[b - 1] and sum(words[a:b]) >= least:
                    run = tuple(lines[a:b])
                    first.setdefault(run, (d, a))
                    runs.append((run, d, a, b))
    for run, d, a, b in runs:
        at = first[run]
        if at[0] != d or a >= at[1] + len(run):
            cut[d] |= set(range(a, b))
    return {d: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in cut[d]) for d, t in docs.items()}


def test_equals_comparing_all_runs(documents):
    rng = random.Random(4)
    lines = ["", "a b", "c", "d e f g", "h i j", " ", "k l m n o p q r s t u v"]
    docs = {k: "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14))) for k in range(40)}
    docs[90] = docs[91] = "\n".join(f"line {k}" for k in range(40))
    for least in (1, 6, 15):
        got = without_repeated_lines(documents(*docs.items()), least).collect()
        full = lambda t: [x for x in t.split("\n") if x.strip()]
        assert {r["doc_id"]: full(r["text"]) for r in got} == {d: full(t) for d, t in by_hand(docs, least).items()}, least


def test_a_long_passage_leaves_later_documents_only(documents):
    passage = "\n".join(" ".join(f"p{k}x{j}" for j in range(20)) for k in range(3))
    short = "a licence line"
    docs = documents(f"one\n{passage}\ntwo\n{short}", f"{short}\nthree\n{passage}", (5, None), (6, ""), (None, passage), (7, f"{short}\nfour"))
    rows = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in without_repeated_lines(docs).collect()}
    assert rows == {0: (f"one\n{passage}\ntwo\n{short}", 0), 1: (f"{short}\nthree", 3), 5: (None, 0),
                    6: ("", 0), None: (passage, 0), 7: (f"{short}\nfour", 0)}
    assert without_repeated_lines(docs.limit(0)).count() == 0
    assert without_repeated_lines(docs.withColumnRenamed("lang", "pos")).columns == ["doc_id", "text", "pos", "n_removed_lines"]


def test_rows_that_repeat_an_id_and_its_text_are_cut_alike(documents):
    passage = "\n".join(" ".join(f"p{k}x{j}" for j in range(20)) for k in range(3))
    docs = documents((0, passage), (0, passage), (3, f"a\n{passage}"), (3, f"a\n{passage}"))
    rows = sorted((r["doc_id"], r["text"], r["n_removed_lines"]) for r in without_repeated_lines(docs).collect())
    assert rows == [(0, passage, 0)] * 2 + [(3, "a", 3)] * 2


def test_rows_that_share_an_id_but_not_a_text(documents):
    """Lines that repeat in one of the rows don't cost the other row its own lines."""
    passage = "\n".join(" ".join(f"p{k}x{j}" for j in range(20)) for k in range(3))
    docs = documents((0, passage), (3, f"a\n{passage}"), (3, "own 0\nown 1\nown 2\nown 3")).withColumnRenamed("lang", "_dropped")
    rows = sorted((r["doc_id"], r["text"], r["n_removed_lines"]) for r in without_repeated_lines(docs).collect())
    assert rows == [(0, passage, 0), (3, "a", 3), (3, "own 0\nown 1\nown 2\nown 3", 0)]
