"""Divergence of sources against a plain rewrite on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np

from wayfarer.llm import divergence

DOCS = "doc_id long, text string, lang string, source string, term string"


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_audit(rows, top=200):
    groups, langs, docs = {}, {}, {}
    for _, text, lang, source, _ in rows:
        lang, found = lang or "", terms(text)
        groups.setdefault((lang, source or ""), Counter()).update(found)
        langs.setdefault(lang, Counter()).update(found)
        docs.setdefault(lang, Counter()).update(set(found))
    out = []
    for (lang, source), counts in groups.items():
        kept = {t for t, n in docs[lang].items() if n >= 3}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        p, whole = shares(counts), shares(langs[lang])
        others = {s: shares(c) for (other, s), c in groups.items() if other == lang and s != source}
        pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), s.encode()) for s, q in others.items()]
        typical = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[t] and p[t] > whole[t]]
        for part, found, limit in (("pair", pairs, None), ("term", typical, top)):
            out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(sorted(found)[:limit])]
    return sorted(out)


def made_up_rows():
    r = random.Random(11)
    stock = ["a", "Straße", "ÉTÉ", "eightlet", "ninelettr", "sixteenletterwor", "seventeenletters_", "seventeenletterss",
             "日本語のとても長い単語です", "don't", "x1y", "word", "Word", "ÀÉ", "à", "ſ", "K"] + [f"t{chr(97 + i)}" for i in range(26)]
    rows = [(i, " ".join(r.choices(stock, k=r.randrange(40))), r.choice(["en", "de", None]), r.choice(["s", "t", "ü", None]), "x")
            for i in range(150)]
    odd = [(1, None, "en", "never", "x"), (1, None, "en", "never", "x"), (2, "", "fr", "one", "x"), (3, "12 !", "fr", "two", "x"),
           (4, "only here", "it", "alone", "x"), (None, "word " * 50_000, "en", "s", "x"), (6, "y" * 70_000, "en", "s", "x"),
           (7, "y" * 70_000, "en", "", "x"), (8, "y" * 70_000 + " z", "en", None, "x")]
    return rows + odd


def test_the_audit_equals_a_plain_rewrite(spark):
    rows = made_up_rows()
    found = divergence.source_divergence(spark.createDataFrame(rows, DOCS).repartition(5))
    assert sorted(map(tuple, found.collect())) == plain_audit(rows)
    few = divergence.source_divergence(spark.createDataFrame(rows, DOCS), top_terms=2)
    assert sorted(map(tuple, few.collect())) == plain_audit(rows, 2)


def test_an_empty_table_has_no_sources(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []


def test_terms_are_counted_by_group_and_document():
    texts = [(t or "").encode() for _, t, *_ in made_up_rows()]
    groups = np.array([i % 7 for i in range(len(texts))])
    found = {}
    for group, names, n, docs in divergence.count_terms(texts, groups):
        for g, name, *counts in zip(group.tolist(), names, n.tolist(), docs.tolist()):
            assert (g, name.decode()) not in found
            found[g, name.decode()] = tuple(counts)
    n, docs = Counter(), Counter()
    for i, text in enumerate(texts):
        here = Counter((i % 7, t) for t in terms(text.decode()))
        n.update(here)
        docs.update(set(here))
    assert found == {key: (n[key], docs[key]) for key in n}
