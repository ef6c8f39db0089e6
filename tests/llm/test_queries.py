"""The runnable queries over training data against plain rewrites, on random mixtures made up for the test."""

import hashlib
import itertools
import random
import re
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from wayfarer.llm import queries, tokens

# Pieces that together make real, broken and nearly right personal data and credentials; none belongs to anyone.
PERSONAL = ["ann", "@", "b-c", ".", "org", "%", " ", "+62", "(0)", "21", "-", "555", "1.2.3.4", "256.1.1.1", "٣", "😀",
            "4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004", "é", "\n", "9", "10.0.0.1.7", "+1 202 555 0147"]
SECRET = ["password", "PassWd", "api_key", "apikey", "token", "secret", "'", '"', "=", ":", " ", "AKIA", "AB12CD34EF56GH78",
          "0123456789abcdef", "deadbeef", "xyz", "/+_.=-", "😀", "é", "\n", "K", "hunter2hunter2"]
WORDS = "stone river cloud engine paper violet market winter copper lantern".split()


def mixtures():
    r = random.Random(11)
    texts = [None, "", " ", "½ ²", "฿100", "Ünïcode ONE", "one two", "one two three", "x " * 9000]
    texts += ["".join(r.choices(PERSONAL, k=r.randrange(1, 40))) for _ in range(250)]
    texts += ["".join(r.choices(SECRET, k=r.randrange(1, 40))) for _ in range(250)]
    for _ in range(12):
        base = [f"{r.choice(WORDS)}{r.randrange(60)}" for _ in range(r.randrange(20, 90))]
        for _ in range(6):
            copy = list(base)
            for _ in range(r.randrange(4)):
                copy[r.randrange(len(copy))] = r.choice(WORDS)
            texts.append(r.choice([" ", "\t", "\x0b"]).join(copy).upper() if r.random() < 0.3 else " ".join(copy))
    texts += r.choices(texts, k=60)
    ids = r.sample(range(10_000), len(texts))
    return dict(zip(ids, texts))


TEXTS = mixtures()


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("made-up"))
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 5}") for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows) and set(found) == set(TEXTS)
    return found


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()).hexdigest()


def test_exact_duplicates(spark, base):
    groups = defaultdict(list)
    for i, t in TEXTS.items():
        groups[t or ""].append(i)
    for i, r in by_id(queries.exact_duplicate_documents(spark, base)).items():
        same = groups[TEXTS[i] or ""]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), i == max(same))
        assert r["text_sha256"] == hashlib.sha256((TEXTS[i] or "").encode()).hexdigest()


def test_personal_data(spark, base):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    total = 0
    for i, r in by_id(queries.personal_data_in_documents(spark, base)).items():
        spans = [(k, *m.span()) for k, (p, right) in kinds.items() for m in re.finditer(p, TEXTS[i] or "") if right(m[0])]
        assert [r[f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in spans) for k in kinds]
        assert r["base_sha256"] == digest(spans)
        assert {":".join(map(str, s)) for s in spans} <= set(r["spans"].split(","))
        total += len(spans)
    assert total > 100


def test_credentials(spark, base):
    kinds = {
        "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
                   r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16)}
    total = 0
    for i, r in by_id(queries.credentials_in_documents(spark, base)).items():
        spans = [(k, *m.span()) for k, (p, right) in kinds.items() for m in re.finditer(p, TEXTS[i] or "") if right(m)]
        assert [r[f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in spans) for k in kinds]
        assert r["base_sha256"] == digest(sorted(spans, key=lambda s: s[1]))
        total += len(spans)
    assert total > 100


def test_near_duplicates(spark, base):
    sets = {}
    for i, t in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in TEXTS}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sorted(i for i in sets if sets[i]), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    for i, r in by_id(queries.near_duplicate_documents(spark, base)).items():
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), root(i), root(i) == i), TEXTS[i]


def test_packed_pieces(spark, base):
    tokenizer = Tokenizer.from_file(tokens.default_vocabulary(queries.VOCABULARY))
    expected = {}
    for i, t in TEXTS.items():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        for n, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start:start + 4096]
            expected[i, n] = (start, len(piece), zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)))
    rows = queries.packed_documents(spark, base).collect()
    assert len(rows) == len(expected)
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096
    assert len(ends) <= sum(r["length"] for r in rows) / 4096 + 2


def test_languages_of_texts_with_letters_alone(spark, base):
    for i, r in by_id(queries.document_languages(spark, base)).items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in TEXTS[i] or ""))


def test_page_addresses(spark, tmp_path):
    r = random.Random(5)
    parts = (["http", "https", "", None], ["://", ":/"], ["", "www.", "a.www.", "not"],
             ["example.com", "EXAMPLE.com", "shop.net", "net", "com", "plain.org", "xnet"],
             ["", "/", "/en/", "/en", "/es/a", "/fr/?q=/es/", "?x=/en/", "#/en/", "/EN/"], ["", "page", "#end", "é"])
    urls = [None if p[0] is None else "".join(p) for p in itertools.product(*parts)]
    urls = dict(enumerate(r.sample(urls, 500)))
    spark.createDataFrame(list(urls.items()), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow",
             ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    found = {r["page_id"]: r for r in queries.judged_page_urls(spark, str(tmp_path)).collect()}
    assert set(found) == set(urls)
    for i, url in urls.items():
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [(h, p) for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule = max(fitting, key=lambda x: len(x[0] + x[1]), default=None)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule and rule[0] + rule[1]), url
        assert found[i]["verdict"] == rules[rule] if rule else found[i]["verdict"] in ("allow", "block")
