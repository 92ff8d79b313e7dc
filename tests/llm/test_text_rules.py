"""Text measures, personal data and page languages, over made-up texts."""

import os
import random
import re
from collections import Counter

from chainlens.llm import personal_data as pii
from chainlens.llm.fertility import judge_quality
from chainlens.llm.language import page_languages, text_model


def brute_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_measures_and_verdicts(documents):
    rng = random.Random(1)
    words = ["the", "of", "house", "water", "évident", "naïve", "green", "table", "window", "seven", "a", "|", "5%"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", " \t", "\n\n"]) for _ in range(rng.choice([0, 3, 60, 400]))) for _ in range(60)]
    texts += [None, "", "\n", "a\n\na\n a\na", "€字 " * 80, "x" * 50_000, " ".join(f"q{i}zx字存" for i in range(300)), texts[0]]
    rows = judge_quality(documents(texts), os.environ["TOKENIZER_DIR"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = brute_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and not (r.base_failed and r.kept)
    assert judge_quality(documents(texts[:0]), os.environ["TOKENIZER_DIR"]).count() == 0


def test_copies_do_not_set_the_band(documents):
    rng = random.Random(8)
    words = ["window water table house green seven river stone paper bread".split(), "information government development university international organization community environment performance understanding".split()]
    texts = [" ".join(rng.choice(words[rng.random() < i / 40]) for _ in range(140)) for i in range(40)]
    kept = lambda rows: {r.doc_id for r in judge_quality(documents(rows), os.environ["TOKENIZER_DIR"]).collect() if r.kept}
    alone = kept(texts)
    assert len(alone) > 30
    assert kept(texts + texts[:1] * 200) & set(range(40)) == alone


def plain_spans(text):
    """The fixed patterns over the whole text, one after the other."""
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(x) for x in digits(m[0])][::-1]
        if 16 <= len(d) <= 19 and (sum(d[::2]) + sum(2 * x // 10 + 2 * x % 10 for x in d[1::2])) % 10 == 0:
            out.append((2, *m.span()))
    return out + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m[0])) <= 15]


def test_fixed_spans():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "@", ".", "-", "+", "1", "42", "255", "256", " ", "(", ")", "4111 1111 1111 1111", "x@y.zz", "+1 (555) 010-9999", "é", "\n", "1.2.3.4"]  # all invented
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert pii.fixed_spans(text) == plain_spans(text), text


def test_personal_data(documents):
    rng = random.Random(3)
    texts = []
    for i in range(400):  # invented numbers and addresses
        texts.append(f"call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} or room {rng.randint(10**8, 10**9)} now" if i % 2 else f"é mail n{i}@mail.example.com part {rng.randint(10**9, 10**10)}")
    rows = pii.personal_data(documents([*enumerate(texts), (400, None), (401, ""), (None, "1.2.3.4"), (1, texts[1])])).collect()
    assert len(rows) == 404
    for r in rows:
        text = "1.2.3.4" if r.doc_id is None else [*texts, "", ""][r.doc_id]
        assert [tuple(s) for s in r.base] == plain_spans(text)
        assert all(b <= s[1] or s[2] <= a for s in r.more for _, a, b in r.base)
    assert pii.personal_data(documents([(1, None)]).limit(0)).count() == 0


def test_trees_find_what_the_patterns_miss(documents):
    rng = random.Random(5)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    run = lambda: number(1) + "".join(rng.choice("0123456789abcdef") for _ in range(38)) + "f"
    phone = lambda: f"({rng.randint(200, 999)}) 555-{number(4)}"
    texts, missed, clean = [], {}, set()
    for i in range(1500):  # numbers, addresses and tokens are invented for the test
        lead = f"le mot thé {'so ' * rng.randint(1, 5)}"
        kind = i % 6
        body = (f"+1 {phone()}", f'token = "{run()}"', f"user{i}@mail.example.com", f"part {number(9)} of 2024", f"commit {run()} fixed it", "nothing to see")[kind]
        if kind >= 3:
            clean.add(i)
        texts.append(f"{lead}{body} and so on")
    for hidden in (phone, run):  # forms that no pattern or name confirms
        for _ in range(30):
            body = hidden()
            before = "call " if hidden is phone else 'auth_header: "'
            missed[len(texts)] = (len(before), len(before) + len(body))
            texts.append(f'{before}{body}{" " if hidden is phone else chr(34)} and so on')
    more = {r.doc_id: [tuple(s) for s in r.more] for r in pii.personal_data(documents([*enumerate(texts)])).collect()}
    assert sum(bool(more[i]) for i in clean) <= len(clean) // 100
    assert all(any(k == pii.SECRET for k, *_ in more[i]) for i in range(1, 1500, 6))
    found = {i for i, (a, b) in missed.items() if any(s < b and a < e for _, s, e in more[i])}
    assert len(found) >= 0.9 * len(missed), (len(found), len(missed))


def test_every_candidate_trains_or_calibrates(documents, monkeypatch):
    text = " and ".join(f"part {10**8 + i}" for i in range(1000)) + " mail made.up@mail.example.com"  # invented
    labelled = sum(c[4] >= 0 for c in pii.examples(text, pii.fixed_spans(text)))
    seen = []

    class Trees(pii.GBTClassifier):
        def fit(self, rows):
            seen.append(rows.agg({"weight": "sum"}).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(pii, "GBTClassifier", Trees)
    pii.personal_data(documents([text] * 50))
    assert 0 < seen[0] < 50 * labelled and seen[0] % labelled == 0  # all candidates of some of the documents


def test_page_languages(documents, spark):
    rng = random.Random(4)
    made = {"en": ["the", "house", "and", "water"], "de": ["das", "haus", "und", "wasser"]}
    text = lambda lang, n: " ".join(rng.choice(made[lang]) for _ in range(n))
    docs = spark.createDataFrame([(i, text(x, 80), x) for i, x in enumerate(["en", "de"] * 40)] + [(99, None, None)], "doc_id long, text string, lang string")
    pages = [(i, f"http://{x}{i % 3}.example.org/p", f'<html lang="{x}"><script>das und</script><p>{text(x, 30)}</p></html>') for i, x in enumerate(["en", "de"] * 60)]
    pages += [(200, "http://de1.example.org/q", None), (201, None, "<p>the water and the house</p>"), (202, "", ""), (203, "http://en0.example.org/", '<html lang="de"><p>' + text("en", 40))]
    got = {r.page_id: r for r in page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert len(got) == len(pages)
    assert all(got[i].lang == ("en", "de")[i % 2] for i in range(120))
    assert (got[200].lang, got[201].lang, got[203].lang, got[203].declared) == ("de", "en", "en", "de")
    none = page_languages(spark.createDataFrame(pages[:3], "page_id long, url string, html string"), docs.limit(0)).collect()
    assert [r.lang for r in none] == [None] * 3


def test_rare_languages_are_candidates(spark):
    docs = spark.createDataFrame([(i, "nyumba na maji" if i == 7 else "the house and water", "sw" if i == 7 else "en") for i in range(2000)], "doc_id long, text string, lang string")
    assert text_model(docs, 50)[0] == ["en", "sw"]
