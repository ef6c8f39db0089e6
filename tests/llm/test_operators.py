"""Operators for training data against plain rewrites on small made-up rows."""

import base64
import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfarer.llm import (credentials, decontamination, exact_dedup, language_id, near_dedup, packing, personal_data,
                          token_counts, tokens, url_filter, warc)

DOCS = "doc_id long, text string, lang string, source string, score double"
VOCABULARY = tokens.default_vocabulary("word_bpe_49k.json")


def table(spark, texts, lang="en"):
    rows = [(i, t, lang, f"s{i % 3}", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(n, seed):
    r = random.Random(seed)
    return [r.choice("stone river cloud engine paper violet market winter").strip() + str(r.randrange(400)) for _ in range(n)]


# Made-up odd texts: missing, empty, blank, without letters, repeated, long.
ODD = [None, "", "   ", "12 34 !!", "one", "one", "é " * 3, "word " * 30_000, "x" * 50_000]


def test_exact_duplicates_keep_the_largest_id(spark):
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, ODD + ["a"] * 40)).collect()}
    assert len(found) == len(ODD) + 40
    assert (found[0].keep_id, found[0].group_size, found[1].kept) == (1, 2, True)
    assert {found[i].keep_id for i in range(len(ODD), len(ODD) + 40)} == {len(ODD) + 39}
    assert found[4].text_sha256 == hashlib.sha256(b"one").hexdigest()


def test_rows_that_repeat_an_id_lose_only_copies(spark):
    rows = [(1, "twice"), (1, "twice"), (2, "copied"), (2, "own"), (3, "copied"), (None, "without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.without_exact_duplicates(docs).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("copied", 3), ("own", 2), ("twice", 1), ("without id", None)]


def test_near_duplicates_equal_brute_force(spark):
    base, other = words(120, 1), words(90, 2)
    r = random.Random(3)
    texts = list(ODD)
    for _ in range(70):  # a group of copies on both sides of the threshold
        copy = list(base)
        for _ in range(r.randrange(7)):
            copy[r.randrange(len(copy))] = f"edit{r.randrange(9)}"
        texts.append(" ".join(copy))
    texts += [" ".join(other), " ".join(other[:-3]), " ".join(other[40:])]
    sets = [set(near_dedup.shingles(t, 5).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_sketches_of_similar_sets_pass():
    r = np.random.default_rng(1)
    limit, seen = near_dedup.most_bits(0.8), []
    for _ in range(200):
        common, own = r.integers(0, 1 << 63, 400, dtype=np.uint64), r.integers(0, 1 << 63, 100, dtype=np.uint64)
        a, b = (near_dedup.odd_sketch(near_dedup.min_hashes(np.concatenate([common, part]))) for part in (own[:50], own[50:]))
        seen.append(sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)))
    assert max(seen) <= limit < near_dedup.SKETCH_BITS // 4


def test_set_parity_never_differs_in_more_bits_than_the_sets_do():
    random = np.random.default_rng(3)
    for size in (1, 30, 150, 5000):
        runs = random.integers(0, 1 << 63, size + 40, dtype=np.uint64)
        a, b = near_dedup.parity(np.unique(runs[:size])), near_dedup.parity(np.unique(runs[40:]))
        apart = np.unpackbits((a ^ b).view(np.uint8)).sum()
        assert apart <= len(np.setxor1d(runs[:size], runs[40:]))


def test_shingles_of_short_texts():
    assert len(near_dedup.shingles("A b\tC", 5)) == 1
    assert (near_dedup.shingles("A b", 5) == near_dedup.shingles("a\n B".replace("B", "b"), 5)).all()
    assert len(near_dedup.shingles(None, 5)) == 0


def test_token_ids_equal_the_tokenizer():
    plain, ours = Tokenizer.from_file(VOCABULARY), tokens.WordTokenizer(VOCABULARY)
    for text in ["", "It's I'LL don't", "É é İstanbul ΣΑΣ", "a\x1cb <|endoftext|> c", "日本語 ½ ²", "á \xa0hi", "'s 're"]:
        expected = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert ours.encode(text) == expected, text


def test_packing_places_every_piece_once(spark):
    pieces = tokens.token_pieces(table(spark, ODD + [" ".join(words(n, n)) for n in range(1, 60)]), VOCABULARY, 1, 256)
    rows = packing.pack(pieces, 256).orderBy("sequence_id", "offset").collect()
    assert len(rows) == pieces.count()
    at = {}
    for r in rows:
        assert r.offset == at.get(r.sequence_id, 0) and len(r.token_ids) == 4 * r.length
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 256
    assert len(at) <= -(-sum(r.length for r in rows) // 256) + 1
    assert packing.pack(pieces.where("false"), 256).count() == 0


def test_a_sequence_is_filled_as_far_as_possible():
    r = random.Random(5)
    for _ in range(200):
        counts = {r.randint(1, 30): r.randint(1, 3) for _ in range(5)}
        room = r.randint(1, 60)
        every = [x for x, n in counts.items() for _ in range(n)]
        best = max(s for k in range(len(every) + 1) for c in itertools.combinations(every, k) if (s := sum(c)) <= room)
        used = packing._fullest(counts, sorted(counts, reverse=True), room)
        assert sum(x * n for x, n in used.items()) == best and all(n <= counts[x] for x, n in used.items())


def test_language_spans_and_texts_without_letters(spark):
    german, english = "der hund und die katze schlafen nicht ", "the dog and the cat are not sleeping "
    docs = table(spark, [german * 5] * 8, "de").union(table(spark, [english * 5] * 8, "en"))
    model = language_id.learn(docs)
    found = language_id.identify_languages(table(spark, ODD[:4] + [german, german * 3 + english * 3]), model).collect()
    assert [r.lang_pred for r in found[:5]] == ["und"] * 4 + ["de"]
    signs = language_id.identify_languages(table(spark, ["½ ²", "฿100", "๑๒", "①", "² hund"]), model).collect()
    assert [r.lang_pred for r in signs] == ["und"] * 4 + ["de"]
    assert [s.lang for s in found[5].spans] == ["de", "en"]
    assert found[5].spans[1].start == len(german * 3)
    nothing = language_id.learn(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_texts_in_scripts_of_no_learned_language_are_dropped(spark):
    import corpus_pipeline
    english, russian = "the dog and the cat are not sleeping ", "собака и кошка не спят "
    docs = table(spark, [english * 5] * 8).union(
        spark.createDataFrame([(20, russian, None, "s", 0.5), (21, "我们今天去公园散步", None, "s", 0.5),
                               (22, english + "собака", None, "s", 0.5), (23, russian * 3 + "dog", None, "s", 0.5)], DOCS))
    kept = {r.doc_id: r.lang for r in corpus_pipeline.with_language(spark, docs, "").collect()}
    assert kept == {i: "en" for i in [*range(8), 22]}


def test_best_path_equals_all_paths():
    r = np.random.default_rng(0)
    for _ in range(40):
        n = int(r.integers(1, 7))
        scores, starts = r.normal(size=(n, 3)).astype(np.float32) * 2, np.unique([0, int(r.integers(0, n))])

        def value(path):
            return sum(scores[i, c] for i, c in enumerate(path)) - 1.5 * sum(
                path[i] != path[i - 1] and i not in starts for i in range(1, n))

        best = max(map(value, itertools.product(range(3), repeat=n)))
        assert value(language_id.best_path(scores, starts, 1.5, block=3)) == pytest.approx(best, abs=1e-3)


def test_archives_read_back(spark, tmp_path):
    html = ["<p>a</p>", None, "", "<p>a</p>", "x\r\n\r\nWARC/1.1\r\n\r\né" * 50]
    pages = spark.createDataFrame([(i, f"http://a.b/{i}" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"), archive_bytes=2 << 20)
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "archives")))
    found = {r.page: r for r in captures.withColumn("page", warc.page_id(F.col("metadata"))).collect()}
    assert [found[i].record_type for i in range(5)] == ["response", "response", "revisit", "revisit", "response"]
    assert found[3].refers_to == found[0].record_id and found[0].target_uri is None
    assert bytes(found[4].payload).decode() == html[4]
    for i, h in enumerate(html):
        body = (h or "").encode()
        assert found[i].payload_bytes == len(body)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()


def test_benchmark_items_with_edits_are_found(spark):
    item = " ".join(words(30, 8))
    edited = item.upper().replace("STONE", "STOME", 1).replace(" ", ",  ", 4)
    docs = table(spark, ODD + ["before. " + edited + ". after", " ".join(words(300, 9))])
    bench = spark.createDataFrame([(1, item), (2, None), (3, "?!"), (1, item)], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, bench).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(len(ODD), 1)]
    assert found[0].start == 8 and found[0].end == 8 + len(edited)
    assert decontamination.without_benchmark(docs, bench).count() == len(ODD) + 1


def test_short_benchmark_items_are_found_in_whole_words(spark):
    question, texts = "What is the capital of Burkina Faso?", ["what is  the capital of Burkina Faso", "Ask: WHAT IS THE CAPITAL OF BURKINA FASO!?"]
    texts += ["what is the capital of burkina fasos", "somewhat is the capital of burkina faso", "thank you", "well, thank you!", "Thank you."]
    docs = table(spark, texts)
    bench = spark.createDataFrame([(1, question), (2, "Thank you")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, texts[r.doc_id][r.start:r.end]) for r in decontamination.benchmark_matches(docs, bench).collect())
    assert found == [(0, 1, texts[0]), (1, 1, texts[1][5:-2]), (4, 2, "thank you"), (5, 2, "thank you"), (6, 2, "Thank you")]
    # A short item in more than two of few documents is ordinary wording.
    kept = decontamination.without_benchmark(docs, bench).collect()
    assert sorted(r.doc_id for r in kept) == [2, 3, 4, 5, 6]


def test_leaked_texts_go_whatever_their_ids(spark):
    item = " ".join(words(30, 8))
    docs = spark.createDataFrame([(1, item), (1, "clean"), (None, item), (None, "clean too")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r.text for r in decontamination.without_benchmark(docs, bench).collect()) == ["clean", "clean too"]


def test_a_false_hit_hides_no_benchmark_item():
    # A made-up item whose first words repeat, and a copy where only the repetition is unharmed.
    item = "which of the things which of the " + " ".join(words(12, 4))
    copy = item.replace("which of the things", "what of the thing", 1)
    for before in ("", "some words before "):
        found = decontamination.Finder([(1, item)]).matches(before + copy + " and after")
        assert [(i, edits) for i, _, _, edits in found] == [(1, 4)]


def test_every_item_within_its_budget_is_found():
    r = random.Random(6)
    for _ in range(300):
        item = " ".join(r.choices(["which", "of", "the", "things", "a"], k=25))
        copy = list(item)
        for _ in range(decontamination.edit_budget(len(item))):
            copy[r.randrange(len(copy))] = r.choice(["", "x", "e", "t"])
        text = " ".join(r.choices(["which", "of", "the"], k=9)) + " " + "".join(copy) + " of the things"
        least = decontamination.Pattern(item).best_end(text)[0]
        found = decontamination.Finder([(1, item)]).matches(text)
        assert bool(found) == (least <= decontamination.edit_budget(len(item)))


def test_edit_distance_equals_the_table():
    r = random.Random(2)
    for _ in range(100):
        item = "".join(r.choices("abc", k=r.randint(1, 80)))
        text = "".join(r.choices("abc", k=r.randint(0, 90)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item):
            new = [i + 1]
            for j, b in enumerate(text):
                new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontamination.Pattern(item).best_end(text)[0] == min(row)


def test_token_totals_count_each_batch_once(spark, tmp_path):
    root = str(tmp_path / "totals")
    columns = "change string, source string, lang string, tokenizer string, tokens long, old_tokens long"
    first = spark.createDataFrame([("insert", "a", "en", "v1", 5, None), ("insert", "a", None, "v1", 7, None)], columns)
    second = spark.createDataFrame([("revise", "a", "en", "v1", 9, 5), ("delete", "a", None, "v1", 7, None)], columns)
    assert token_counts.totals(spark, root).count() == 0
    assert token_counts.commit(first, root, "b1") and token_counts.commit(second, root, "b2")
    assert not token_counts.commit(first, root, "b1")
    assert [tuple(r) for r in token_counts.totals(spark, root).collect()] == [("a", "en", "v1", 1, 9)]


def test_personal_data_is_found_and_replaced(spark):
    # Made-up addresses and numbers.
    text = "Call +1 (555) 010-9999 or mail a.b@c.example now, card 4111 1111 1111 1111, host 10.0.0.256 10.1.2.3"
    found = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, ODD + [text])).collect()}
    kinds = [(s.kind, text[s.start:s.end]) for s in found[len(ODD)].spans]
    assert kinds == [("email", "a.b@c.example"), ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999")]
    assert all(not found[i].spans for i in range(len(ODD)))
    clean = personal_data.sanitise(table(spark, [text, None])).orderBy("doc_id").collect()
    assert clean[0].text.startswith("Call [PHONE] or mail [EMAIL] now, card [CARD], host 10.0.0.256 [IP]")
    assert clean[1].text is None


def test_a_word_that_only_occurs_with_an_entity_is_removed(spark):
    # A made-up person's nickname, always beside the same made-up address.
    texts = ["the well known zorbinator at z@z.example wrote this", "the well known zorbinator at z@z.example wrote"]
    texts += [f"the well known cat at home wrote this {i}" for i in range(20)]
    found = personal_data.find_personal_data(table(spark, texts)).where("doc_id = 0").first()
    assert [texts[0][s.start:s.end] for s in found.disclosing if s.kind == "removed"] == ["zorbinator"]


def test_short_names_disclose_and_ids_do_not_matter(spark):
    # Made-up letters by a person with a short name; ids are missing or repeated.
    texts = ["dear Li, the cat wrote this to li@z.example", "the cat wrote this to li@z.example for Li"]
    rows = [(None, texts[0]), (None, texts[0]), (1, texts[1]), (1, "Li is a word elsewhere")]
    rows += [(i, f"dear all, the cat wrote this to {i} for you") for i in range(2, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = [r.text for r in personal_data.sanitise(docs).collect()]
    assert len(clean) == len(rows) and not any("z.example" in text for text in clean)
    assert clean.count("dear [WORD], the cat wrote this to [EMAIL]") + clean.count("dear , the cat wrote this to [EMAIL]") == 2
    assert "Li is a word elsewhere" in clean


def test_disclosing_words_are_found_anywhere_in_a_document(spark):
    # Made-up letters: the name greets, the address signs off, and the name ends one text.
    far = "the cat wrote this " * 20
    texts = [f"Zorbinator, {far}z@z.example", f"Dear 😀 zorbinator {far}Z@z.example 1 ZORBINATOR"]
    texts += [f"only copied {far}c@c.example"] * 3 + [f"{far}{i}" for i in range(20)]
    found = {r.doc_id: r.disclosing for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert [[texts[i][s.start:s.end] for s in found[i]] for i in range(3)] == [
        ["Zorbinator"], ["zorbinator", "ZORBINATOR"], []]
    assert "zorbinator" not in personal_data.sanitise(table(spark, texts)).where("doc_id = 1").first().text.lower()


def test_credentials_many_owners_have_are_examples(spark):
    # Made-up credentials.
    shared, own = "AKIA" + "EXAMPLE" * 2, "token = 'abcdef-123456789'"
    rows = [(i, f"key {shared}", f"owner{i}") for i in range(4)] + [(9, f"{own} {shared}", None), (10, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string")
    found = {r.doc_id: r.spans for r in credentials.find_credentials(docs, "doc_id", "owner").collect()}
    assert [(s.kind, s.live, s.owners) for s in found[9]] == [("assign", True, 1), ("access", False, 5)]
    assert found[10] == []


def test_credentials_many_repositories_have_are_examples(spark):
    # Made-up credentials of a single owner.
    rows = [(i, "key AKIA" + "EXAMPLE" * 2, "owner") for i in range(20)] + [(30, "key AKIA" + "SECRETS" * 2, "owner")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string")
    found = {r.doc_id: r.spans[0] for r in credentials.find_credentials(docs, "doc_id", "owner").collect()}
    assert (found[3].live, found[3].repositories, found[30].live) == (False, 20, True)


def test_near_copies_under_one_id_are_told_apart(spark):
    copy, other = " ".join(words(80, 1)), " ".join(words(80, 2))
    docs = spark.createDataFrame([(1, copy), (1, other), (2, copy + " end"), (None, other + " end"), (None, "alone here")],
                                 "doc_id long, text string")
    kept = [r.text for r in near_dedup.without_near_duplicates(docs).collect()]
    assert len(kept) == 3 and "alone here" in kept and sum(text.startswith(copy) for text in kept) == 1


def test_urls_by_rule_then_by_terms(spark):
    rules = [("allow", "com", "/"), ("block", "shop.com", "/en/")]
    urls = ["http://A.shop.com/en/x?q", "http://a.com/casino", "http://a.org/casino", "http://a.org/cheap-free",
            "http://a.org/cheapest/free", None, "", "no scheme", "http://a.com?x"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, host string")
    found = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "block", "block", "allow", "allow", "allow", "allow", "allow"]
    assert [r.rule for r in found[:3]] == ["shop.com/en/", "com/", None]
    assert found[0].host == "a.shop.com" and found[5].host == "" and found[8].path == ""


def test_url_vocabulary_from_a_file(spark, tmp_path):
    (tmp_path / "terms.txt").write_text("# made up for the test\nstrict Dice\nsoft roll\n\nsoft dice\nsoft  late night \n")
    strict, soft = url_filter.read_vocabulary(spark, str(tmp_path / "terms.txt"))
    assert (strict, soft) == (("dice",), ("late night", "roll"))
    pages = spark.createDataFrame([(0, "http://a.org/DICE"), (1, "http://a.org/roll"), (2, "http://a.org/roll/late night"),
                                   (3, "http://a.org/casino")], "page_id int, url string")
    found = url_filter.judge_urls(pages, [], strict=strict, soft=soft).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "block", "allow"]
    assert url_filter.judge_urls(pages, [], strict=(), soft=()).where("verdict = 'allow'").count() == 4
    assert url_filter.judge_urls(pages.limit(0), []).count() == 0
    (tmp_path / "wrong.txt").write_text("dice\n")
    with pytest.raises(ValueError, match="not a term"):
        url_filter.read_vocabulary(spark, str(tmp_path / "wrong.txt"))


@pytest.mark.parametrize("name", ["exact", "near", "personal", "credentials", "benchmark", "language"])
def test_empty_tables_stay_empty(spark, name):
    none = table(spark, ["x"]).where("false")
    result = {
        "exact": lambda: exact_dedup.without_exact_duplicates(none),
        "near": lambda: near_dedup.without_near_duplicates(none),
        "personal": lambda: personal_data.sanitise(none),
        "credentials": lambda: credentials.find_credentials(none, "doc_id", "source"),
        "benchmark": lambda: decontamination.without_benchmark(none, spark.createDataFrame([], "item_id long, text string")),
        "language": lambda: language_id.identify_languages(none, language_id.learn(none)),
    }[name]()
    assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark, sf_odd):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(sf_odd, "documents.parquet"))
    packed = corpus_pipeline.run(spark, sf_odd)
    kept = packed.select("doc_id").distinct().count()
    assert 0.8 * docs.count() < kept < docs.count()
