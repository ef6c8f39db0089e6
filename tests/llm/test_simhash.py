"""SimHash groups against plain rewrites on small made-up rows."""

import random
import re

import numpy as np
import pytest
import xxhash

from wayfarer.llm import simhash


def plain_fingerprint(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    """The smallest position that links lead to, by comparing every pair."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def made_up_texts():
    r = random.Random(5)
    stock = [f"{w}{i}" for w in ("Stein", "río", "cloud", "紙") for i in range(200)]
    base = [r.choice(stock) for _ in range(300)]
    texts = [None, "", " \t\n", "One", "one", "a b", "A b c\x0bd e", "İstanbul x y z", "word " * 20_000]
    for n in range(60):
        copy = list(base)
        for _ in range(n % 12):
            copy[r.randrange(len(copy))] = r.choice(stock)
        texts.append(" ".join(copy))
    return texts + [" ".join(r.choice(stock) for _ in range(r.randrange(1, 60))) for _ in range(60)]


@pytest.mark.parametrize("words", [4, 5])
def test_fingerprints_and_groups_equal_brute_force(spark, words):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id - 10: r for r in simhash.fingerprint_groups(docs, words=words).collect()}
    values = [plain_fingerprint(t, words) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{v:016x}" for v in values]
    expected = plain_groups(values, 4)
    assert [found[i].component_id - 10 for i in range(len(texts))] == expected
    assert 1 < len({g for g in expected[9:69]}) < 60  # copies on both sides of the radius


def test_crowded_blocks_are_tiled_without_losing_a_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    monkeypatch.setattr(simhash, "CELLS", 64)
    r = random.Random(7)
    centres = [r.getrandbits(64) for _ in range(6)] + [0, (1 << 64) - 1]
    values = sorted({c ^ sum(1 << b for b in r.sample(range(64), r.randrange(7))) for c in centres for _ in range(60)})
    values += [v & ~0xFFFFF for v in (r.getrandbits(64) for _ in range(200))]  # alike in whole blocks
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    place = {v: i for i, v in enumerate(signed)}
    a, b = np.array([[place[link.src], place[link.dst]] for link in links]).T
    assert simhash.merge_groups(np.arange(len(values)), a, b).tolist() == plain_groups(values, 4)


def test_two_fingerprints_within_the_radius_share_a_mask():
    r = random.Random(1)
    for count in (10, 10**6, 10**9, 10**12):
        masks = simhash.block_masks(count)
        for _ in range(200):
            flipped = sum(1 << b for b in r.sample(range(64), 4))
            assert any(not flipped & mask for mask in masks)


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(3, "same words here"), (3, "other text"), (None, "same words here"), (None, "only once"), (7, "other text")]
    found = sorted(map(tuple, simhash.fingerprint_groups(spark.createDataFrame(rows, schema)).select(
        "doc_id", "component_id").collect()), key=str)
    assert found == [(3, 3), (3, 3), (7, 3), (None, 3), (None, None)]
    assert simhash.fingerprint_groups(spark.createDataFrame([], schema)).collect() == []
