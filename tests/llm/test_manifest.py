"""The dataset manifest against a plain rewrite on small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wayfarer.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def rise(nodes):
    """The top of a tree, and the siblings of each node, level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for member in members[i]:
                    paths[member].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((ordered, *rise([leaf(r) for r in ordered])))
    root, above = rise([top for _, top, _ in trees])
    return sorted((str(row[0]), leaf(row), top, root, digest("".join(a + b for a, b in path + up)))
                  for (ordered, top, paths), up in zip(trees, above) for row, path in zip(ordered, paths))


def found(spark, rows):
    made = manifest.build_manifest(spark.createDataFrame(rows, DOCS))
    hexed = [manifest.hex_text(F.col(c)) for c in ("leaf", "subroot", "root")]
    return made, sorted((str(r[0]), *r[1:]) for r in made.select(
        "doc_id", *hexed, F.sha2(manifest.siblings_text(F.col("path")), 256)).collect())


def made_up_rows(n):
    r = random.Random(n)
    rows = [(i * 7 % 1000, r.choice(["a", "a", "a", "b", "ä", "Z", None]), r.choice(["en", None]), i, f"text {i}\n", "x")
            for i in range(n)]
    odd = [(5, "b", None, None, None, "x"), (5, "b", None, None, None, "x"), (5, "b", "en", 1, "", "x"),
           (None, "", "en", 0, "1:a-", "x"), (None, None, None, None, None, "x"), (9, "alone", "en", 3, "é" * 4000, "x")]
    return rows + odd


@pytest.mark.parametrize("n", [0, 40, 300])
def test_digests_and_proofs_equal_a_plain_rewrite(spark, n):
    rows = made_up_rows(n)
    assert found(spark, rows)[1] == plain_manifest(rows)


@pytest.mark.parametrize("rows", [
    [(1, "a", "en", 3, "one", "x")],
    [(1, None, "en", 3, "one", "x"), (2, "b", "en", 3, "two", "x")],
    [(i, "a", "en", 3, "one", "x") for i in range(10)]])
def test_small_and_single_trees(spark, rows):
    assert found(spark, rows)[1] == plain_manifest(rows)


def test_far_ancestors_may_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(manifest, "WIDE", 2)
    rows = made_up_rows(120)
    assert found(spark, rows)[1] == plain_manifest(rows)


def test_an_empty_table_has_an_empty_manifest(spark):
    made, result = found(spark, [])
    assert result == [] and made.columns == ["doc_id", "leaf", "subroot", "root", "path"]


def test_changed_and_missing_rows_are_found(spark):
    rows = made_up_rows(50)
    made, _ = found(spark, rows)
    docs = spark.createDataFrame(rows, DOCS)
    same = manifest.verify(made, docs)
    assert same.count() == len(rows) and same.where(~F.col("verified")).count() == 0
    # Made up: one row is gone and another has lost its line break.
    now = docs.where("doc_id is null or doc_id != 7").withColumn(
        "text", F.when(F.col("doc_id") == 14, F.translate("text", "\n", "")).otherwise(F.col("text")))
    bad = manifest.verify(made, now).where(~F.col("verified")).select("doc_id", "folded_root").collect()
    assert sorted((r.doc_id, r.folded_root is None) for r in bad) == [(7, True), (14, False)]
