"""Personal data and secrets; all identifiers and credentials here are made up for the tests."""

import hashlib
import re

from pyspark.sql import functions as F

from shelfwise.llm import personal_data, secret_tagger
from shelfwise.llm.jobs import personal_data_report, secrets_report

DIGITS = "0123456789"


def luhn(x):
    total = 0
    for k, c in enumerate(reversed(x)):
        d = int(c) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def digits(x):
    return "".join(c for c in x if c in DIGITS)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
}
SECRET = {
    "assign": (r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def by_hand(text, kinds):
    found = [(m.start(), k, name, m.end()) for k, (name, (pattern, good)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if good(m)]
    return [f"{name}:{a}:{b}" for a, _, name, b in sorted(found)]


def check_report(rows, texts, kinds):
    assert len(rows) == len(texts)
    for r in rows:
        base = by_hand(texts[r["doc_id"]], kinds)
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest(), r
        assert [r[f"n_{k}"] for k in kinds] == [sum(b.startswith(k) for b in base) for k in kinds]
        assert set(base) <= set(r["spans"].split(",")) or not base


def test_reports_equal_the_plain_patterns(spark, data_dir, texts):
    check_report(personal_data_report(spark, data_dir).collect(), texts, PERSONAL)
    check_report(secrets_report(spark, data_dir).collect(), texts, SECRET)


ODD = [
    "", "a@b.c@d.e x@y @z.w a.b@c", "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.4 00000000000000000000001.1.1.1", "+1 (02) 555-1234 +12 +1----------9",
    "4111 1111 1111 1111 4111-1111-1111-1111-0 41111111111111111111111111111", "é😀 me@x.org 😀 +49 30 1234567", "1" * 5000 + "." + "@" * 50, "a" * 50_000,
    "TOKEN='abcdefghijkl' paſſword=abcdefghijklmn api_key:short APIKEY = a.b-c_d/e+f=g", "AKIA1234567890ABCD AKIA123 0123456789abcdef0 deadbeef",
    "secret = token = abcdefabcdef12345678", "+1 2 3 4 5 6 7 8 9 ", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0",
]


def test_odd_texts():
    for text in ODD:
        for module, kinds in ((personal_data, PERSONAL), (secret_tagger, SECRET)):
            assert [f"{module.KINDS[k]}:{a}:{b}" for a, k, b in module.fixed_spans(text)] == by_hand(text, kinds), text[:80]


def test_learned_pattern_finds_unknown_identifier(documents):
    """Cards follow "card number"; one with a mistyped digit does too."""
    known = [x for k in range(200) if luhn(x := f"41112222333{k * 377:05d}")]
    rows = [f"pay by card number {x} today" for x in known] + ["my card number 4111111111111112 was refused", "order 4111111111111113 shipped"]
    found = {r["doc_id"]: r for r in personal_data.personal_data(documents(*rows, (90, None), (91, ""))).collect()}
    n = len(rows)
    assert [(s["start"], s["end"]) for s in found[n - 2]["added"]] == [(15, 31)]
    assert not found[n - 1]["added"] and not found[90]["spans"] and not found[91]["added"]
    assert personal_data.personal_data(documents("x").limit(0)).count() == 0


def test_contexts_find_identifiers_of_new_shapes(documents):
    """No fixed pattern knows the last forms; a plain number that is common elsewhere is no identifier."""
    rows = [f"please write to user{k}@example.org soon" for k in range(30)] + [f"you can call me on +49 30 {k}234567 tonight" for k in range(10, 40)]
    rows += [f"it cost {k % 5} coins" for k in range(30)]
    new = ["please write to name(at)example.org soon", "you can call me on 030/1234567 tonight", "please write to DE89370400440532013000 soon",
           "you can call me on 3 tonight", "please write to us soon"]
    found = {r["doc_id"]: r["added"] for r in personal_data.personal_data(documents(*rows, *new)).collect()}
    got = [[(t[s["start"]:s["end"]], personal_data.KINDS[s["kind"]]) for s in found[len(rows) + k]] for k, t in enumerate(new)]
    assert got == [[("name(at)example.org", "email")], [("030/1234567", "phone")], [("DE89370400440532013000", "email")], [], []]
    assert not any(found[k] for k in range(len(rows)))


def test_tagger_is_accurate_on_held_out_rows(spark, documents):
    """Keys of a form that no fixed pattern knows, after words that often come before known secrets."""
    def key(k):
        return hashlib.sha256(str(k).encode()).hexdigest()[:40]

    rows = [f"please set the credential {key(k)} for host {k}" if k % 2 else f"we sold {k} units of item {k * 7919} to customer {k + 1000} today" for k in range(600)]
    tagger = secret_tagger.train_tagger(documents(*rows[:400]))
    right = 0
    for k, text in enumerate(rows[400:]):
        text = text.replace(key(k + 400), key(k + 400).upper().replace("A", "g"))
        found = secret_tagger.tagged_spans(text, tagger, secret_tagger.fixed_spans(text))
        right += bool(found) == bool(k % 2)
    assert right >= 190
    assert secret_tagger.secrets(documents("x").limit(0)).count() == 0
    assert secret_tagger.secrets(documents((None, None), (1, "")).withColumn("spans", F.lit(1))).count() == 2


def test_tagger_finds_held_out_secrets_without_digits(documents):
    """Made-up passphrases of letters only, after a word that no fixed pattern knows."""
    def key(k):
        return "".join(chr(b % 26 + (65 if b & 128 else 97)) for b in hashlib.sha256(str(k).encode()).digest()[:16])

    rows = [f"The new password: {key(k)} works for Anna" if k % 2 else f"Our Berlin office sold many interesting products to Customer {k} today" for k in range(400)]
    tagger = secret_tagger.train_tagger(documents(*rows))
    find = lambda t: [t[a:b] for a, _, b in secret_tagger.tagged_spans(t, tagger, secret_tagger.fixed_spans(t))]
    assert sum(find(f"The new passphrase {key(k)} works for Anna") == [key(k)] for k in range(1000, 1100)) >= 95
    assert not find("Our London office sold interesting products to Anna today")


def test_tags_of_a_text_equal_decoding_all_words():
    import numpy as np

    rng, words = np.random.default_rng(2), 'a = "b1 Cd , ; e 77 f'.split()
    for _ in range(60):
        tagger = secret_tagger.Tagger(rng.normal(size=(secret_tagger.SIZE, 3)), rng.normal(size=(4, 3)))
        text = [words[k] for k in rng.integers(0, len(words), 30)]
        whole = tagger.tags(np.array([secret_tagger.features(text, k, 1) for k in range(30)]))
        assert tagger.tags_of(text, 1) == {k: t for k, t in enumerate(whole) if t}


def test_viterbi_equals_trying_all_taggings():
    import itertools

    import numpy as np

    rng = np.random.default_rng(1)
    tagger = secret_tagger.Tagger(rng.normal(size=(secret_tagger.SIZE, 3)), rng.normal(size=(4, 3)))
    for n in (1, 2, 5):
        x = rng.integers(0, secret_tagger.SIZE, (n, secret_tagger.PER_WORD))
        score = tagger.words[x].sum(axis=1)
        total = lambda y: sum(score[k, t] for k, t in enumerate(y)) + tagger.steps[3, y[0]] + sum(tagger.steps[a, b] for a, b in zip(y, y[1:]))
        assert tuple(tagger.tags(x)) == max(itertools.product(range(3), repeat=n), key=total)
