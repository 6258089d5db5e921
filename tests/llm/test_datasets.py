"""Packing, whitening and the manifest on small tables built here, against plain versions of the same.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import bpe, merkle, packing, whitening
from tallyspark.llm.tables import numbered

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, extra string"
#: Null, empty, white space only, repeated and very long texts.
TEXTS = [None, "", " \n\t ", "one", "the same words", "the same words", *("some made up words " * n for n in range(1, 60)), "word " * 20000]


def documents(spark, texts, lang=lambda i: "xx", doc_id=lambda i: i):
    rows = [(doc_id(i), t, lang(i), "made up", None if t is None else len(t), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


# ---------------------------------------------------------------- places


def test_rows_are_counted_within_their_key_over_many_partitions(spark):
    chance = random.Random(2)
    rows = [(None if k == 3 else k, chance.randrange(50)) for k in (chance.choice([0, 0, 0, 1, 2, 3]) for _ in range(600))]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5).repartitionByRange(7, "k", "v")
    got = numbered(df, ["k"], ["v"]).collect()
    for key in (None, 0, 1, 2):
        its = sorted((r["position"], r["v"]) for r in got if r["k"] == key)
        assert [v for _, v in its] == sorted(v for k, v in rows if k == key)
        assert [p for p, _ in its] == list(range(len(its)))
        assert {r["size"] for r in got if r["k"] == key} == {len(its)}


# ---------------------------------------------------------------- packing


@pytest.mark.parametrize("size", [16, 4096])
def test_every_token_lies_in_one_sequence(spark, size):
    path = bpe.word_tokenizer_path()
    docs = documents(spark, TEXTS, doc_id=lambda i: None if i == 7 else i)
    packed = packing.pack(packing.token_pieces(docs, path, size).withColumn("offset", F.lit("a name that clashes")), size)
    plain = Tokenizer.from_file(path)
    want = {None if i == 7 else i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}

    rows, got, sequences = packed.collect(), {}, {}
    for r in sorted(rows, key=lambda r: r["start"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= size and r["doc_tokens"] == len(want[r["doc_id"]])
        assert r["start"] == len(got.setdefault(r["doc_id"], []))
        got[r["doc_id"]] += ids
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], ids))
    assert got == want

    joined = {r["sequence_id"]: r for r in packing.sequences(packed, size, pad_id=9).collect()}
    assert set(joined) == set(sequences) == set(range(len(sequences)))
    for number, parts in sequences.items():
        tokens = []
        for offset, ids in sorted(parts):
            assert offset == len(tokens)
            tokens += ids
        assert len(tokens) <= size
        filled = tokens if len(tokens).bit_count() == 1 else tokens + [9] * (size - len(tokens))
        assert np.frombuffer(joined[number]["ids"], "<u4").tolist() == filled


@pytest.mark.parametrize("seed", range(6))
def test_lengths_are_packed_tightly_and_without_overlap(seed):
    chance, size = random.Random(seed), 64
    usual = [chance.randint(1, size) for _ in range(6)]
    histogram = {length: chance.choice([1, 2, 30, 1000]) for length in usual} | ({n: 2000 for n in range(1, 20)} if seed % 2 else {})
    filled: dict[int, list[tuple[int, int]]] = {}
    placed = dict.fromkeys(histogram, 0)
    runs = packing.pack_lengths(histogram, size)
    following = [*runs[1:], None]
    for (length, rank, each, first, offset), later in zip(runs.tolist(), following):
        end = later[1] if later is not None and later[0] == length else histogram[length]
        assert rank == placed[length]
        for r in range(rank, end):
            pack, there = divmod(r - rank, each)
            filled.setdefault(first + pack, []).append((offset + there * length, length))
        placed[length] = end
    assert placed == histogram
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    if seed % 2:  # with short pieces to fill the gaps, hardly anything stays empty
        total = sum(length * n for length, n in histogram.items())
        assert len(filled) <= total / size * 1.02 + 1


def test_one_length_fills_whole_sequences():
    assert packing.pack_lengths({10: 7}, 32).tolist() == [[10, 0, 3, 0, 0], [10, 6, 1, 2, 0]]
    assert packing.pack_lengths({}, 32).shape == (0, 5)


def test_packing_an_empty_table(spark):
    packed = packing.pack(packing.token_pieces(documents(spark, []), bpe.word_tokenizer_path()))
    assert packed.columns[-2:] == ["sequence_id", "offset"] and packed.count() == 0


# ---------------------------------------------------------------- whitening


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").withColumn("entries", whitening.fixed_point("embedding"))


def test_whitened_vectors_equal_a_local_decomposition(spark):
    chance = np.random.default_rng(3)
    data = (chance.normal(size=(700, 6)) @ chance.normal(size=(6, 6))).astype(np.float32)
    odd = [(900, None, "x"), (901, [1.0] * 5 + [float("nan")], "x"), (902, [None] + [1.0] * 5, "x"), (903, [float("-inf")] * 6, "x"), (904, [1.0], "x"), (905, [], "x")]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(5, data[5].tolist(), "x"), (None, data[6].tolist(), "x")]
    got = whitening.whiten(vectors(spark, rows + odd), 4).collect()
    x = np.floor(64 * np.array([r[1] for r in rows], np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    want = centred @ directions / np.sqrt(values)
    by_id = {r["vec_id"]: r for r in got}
    assert len(got) == n and set(by_id) == {r[0] for r in rows}
    ours = np.array([by_id[r[0]]["whitened"] for r in rows])
    assert np.allclose(ours * np.sign((ours * want).sum(0)), want, atol=1e-9)
    assert [by_id[r[0]]["deviation"] for r in rows] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(got[0]["explained"], values / np.trace(centred.T @ centred / n)) and got[0]["identity_error"] < 1e-9
    assert got[0]["n"] == n


def test_directions_without_spread_are_no_components(spark):
    flat = whitening.whiten(vectors(spark, [(i, [float(i), 2.0 * i, 3.0], "x") for i in range(50)])).collect()
    assert {len(r["whitened"]) for r in flat} == {1} and flat[0]["explained"] == pytest.approx([1.0])
    same = whitening.whiten(vectors(spark, [(i, [1.0, 2.0], "x") for i in range(5)])).collect()
    assert [(r["n"], r["deviation"], r["whitened"]) for r in same] == [(5, 0, [])] * 5
    assert whitening.whiten(vectors(spark, [(1, None, "x")])).count() == 0
    assert whitening.whiten(vectors(spark, [])).count() == 0


# ---------------------------------------------------------------- manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and for each the digests before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        at = [i // 8 for i in at]
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def test_proofs_equal_a_plain_tree(spark):
    # Trees of 1, 9, 64 and 600 leaves: below, at and above the edges of a run and of a stored level.
    langs = ["é"] + ["b"] * 9 + [None] * 64 + ["a"] * 600
    texts = [None, "", *(f"text {i}" for i in range(len(langs) - 2))]
    docs = documents(spark, texts, lambda i: langs[i], lambda i: 9 * i % 700).withColumn("root", F.lit("a name that clashes"))
    leaves = docs.withColumn("leaf", merkle.leaf_digest(*merkle.LEAF_COLUMNS)).repartition(6)
    proven = merkle.manifest(leaves)
    got = proven.withColumn("again", merkle.recomputed_root("leaf")).withColumn("other", merkle.recomputed_root(F.lit("changed"))).collect()

    def leaf(i):
        values = (9 * i % 700, "made up", langs[i], None if texts[i] is None else len(texts[i]), texts[i])
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    order = [None, "a", "b", "é"]
    members = {lang: sorted((i for i in range(len(langs)) if langs[i] == lang), key=lambda i: 9 * i % 700) for lang in order}
    trees = {lang: plain_tree([leaf(i) for i in members[lang]]) for lang in order}
    root, tops = plain_tree([trees[lang][0] for lang in order])
    want = {}
    for lang, top in zip(order, tops):
        for i, path in zip(members[lang], trees[lang][1]):
            want[9 * i % 700] = (leaf(i), trees[lang][0], root, path + top)
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], list(zip(r["before"], r["after"]))) for r in got} == want
    assert all(r["again"] == root != r["other"] and r["extra"] == "x" for r in got)


def test_a_manifest_of_one_none_or_equal_documents(spark):
    def proven(texts, doc_id):
        docs = documents(spark, texts, doc_id=doc_id)
        return merkle.manifest(docs.withColumn("leaf", merkle.leaf_digest("text"))).collect()

    (one,) = proven(["a"], lambda i: 1)
    assert one["leaf"] == one["subroot"] == one["root"] == digest("1:a") and one["before"] == one["after"] == []
    assert proven([], lambda i: i) == []
    same = proven(["b", "a", "a", None], lambda i: None)
    ordered = sorted([digest("1:b"), digest("1:a"), digest("1:a"), digest("-")])
    assert {r["root"] for r in same} == {digest("".join(ordered))} and len(same) == 4
