"""Conversation openings, whitened embeddings and packed sequences against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import plain
from tripwise.llm import packing, prefix_trie, queries, whitening


def trie_rows(turns, conversations=None) -> set[tuple]:
    prefixes = prefix_trie.named_prefixes(turns, conversations)
    rows = prefix_trie.prefix_trie(prefixes).join(
        prefix_trie.end_digests(prefixes), prefix_trie.NAME, "left").drop(*prefix_trie.NAME)
    found = [tuple(r) for r in rows.fillna(plain.sha(""), ["ends_sha256"]).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_openings_match_plain_version(spark):
    """Made-up chats: shared openings, one long chat, repeated turns, nulls and a silent one."""
    rng = random.Random(5)
    chats = {c: [(rng.choice("ua"), "word" * rng.randrange(2)) for _ in range(rng.randrange(1, 9))]
             for c in range(60)}
    chats[70] = chats[71] = [("u", str(i % 3)) for i in range(45)]
    chats[72] = chats[70][:32]
    rows = [(c, None if t == 0 else t, r or None, x or None, "other")
            for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "u", "belongs nowhere", "other"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                        "place string")
    ids = spark.createDataFrame([(c,) for c in [*chats, 99]], "conv_id long")
    assert trie_rows(turns) == plain.opening_trie(chats)
    assert trie_rows(turns, ids) == plain.opening_trie({**chats, 99: []})


def test_openings_of_no_conversation(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie_rows(turns) == set()
    alone = spark.createDataFrame([(4,)], "conv_id long")
    assert trie_rows(turns, alone) == {(4, 0, None, 1, 0, 1, 0, plain.sha("4"))}


def test_openings_do_not_depend_on_the_order_of_equal_turns(spark):
    rows = [(1, 1, "u", "a"), (1, 1, "u", "b"), (2, 1, "u", "b"), (2, 1, "u", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r[3] for r in trie_rows(turns)} == {2}


def test_largest_eigenpairs_match_dense_solver():
    rng = np.random.default_rng(2)
    for x in (rng.standard_normal((300, 40)), rng.standard_normal((90, 150)),
              rng.standard_normal((20, 3)), np.repeat(rng.standard_normal((2, 30)), 9, axis=0)):
        square = x.T @ x
        values, directions = whitening.largest_eigenpairs(lambda u: square @ u, len(square), 4)
        expected = np.linalg.eigvalsh(square)[::-1][:4]
        assert np.allclose(values, expected, atol=1e-12 * expected[0])
        assert np.allclose(square @ directions, directions * values, atol=1e-12 * expected[0])


def test_whitening_matches_dense_solver(spark, scratch_dir):
    rng = np.random.default_rng(3)
    vectors = [[float(np.float32(v)) for v in row] for row in rng.standard_normal((200, 12)) / 4]
    odd = [None, [], [1.0, 2.0], [float("nan")] * 12, [float("inf")] * 12, [None] * 12]
    rows = list(enumerate([*vectors, *vectors[:50], *odd]))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{scratch_dir}/embeddings.parquet")
    out = queries.embedding_whitening(spark, scratch_dir).toPandas()
    x = np.floor(256 * np.array(vectors))
    n, mean = len(x), x.mean(axis=0)
    values, directions = np.linalg.eigh((x - mean).T @ (x - mean) / n)
    white = (x - mean) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(out) == 4 * 250 and set(out["n"]) == {n}
    found = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(found), np.abs(np.vstack([white, white[:50]])), atol=1e-9)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    first = out[out["component"] == 1].sort_values("vec_id")["deviation"]
    assert first.tolist()[:n] == deviation.astype(int).tolist()
    assert out["identity_error"].max() < 1e-9
    shares = out.groupby("component")["explained"].first()
    assert np.allclose(shares, values[::-1][:4] / values.sum(), rtol=1e-9)


def test_whitening_without_vectors_or_variance(spark, scratch_dir):
    for name, rows in (("none", []), ("null", [(1, None)]), ("same", [(1, [1.0, 2.0]), (2, [
            1.0, 2.0])])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
            f"{scratch_dir}/{name}/embeddings.parquet")
        assert queries.embedding_whitening(spark, f"{scratch_dir}/{name}").count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.default_tokenizer_path())


def odd_texts() -> list[str | None]:
    """Made-up texts: contractions, accents, marks that combine, rare spaces and very long ones."""
    return [None, "", " \n", "It's Ünder; the ÉCOLE'S 42nd x9 — «quote». don't!", "a\x1cb c d",
            "éa ≠ İx ΣΑΣ. 日本語。text <|endoftext|>.", "word " * 9000, "z" * 30_000,
            "one,two.three\tfour\r\nfive"]


def test_pieces_hold_the_tokens_of_the_library(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(odd_texts())],
                                 "doc_id long, text string, length string")
    out = packing.token_pieces(docs, packing.default_tokenizer_path(), most=100).toPandas()
    for i, text in enumerate(odd_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
        rows = out[out["doc_id"] == i].sort_values("piece")
        assert np.frombuffer(b"".join(rows["ids"]), "<u4").tolist() == ids
        assert rows["start"].tolist() == list(range(0, len(ids), 100))
        assert (rows["length"][:-1] == 100).all() and rows["length"].sum() == len(ids)


@pytest.mark.parametrize("most_open, spare", [(packing.OPEN_SEQUENCES, 1.01), (8, 2.0)])
def test_packed_sequences_hold_every_piece_once(spark, most_open, spare):
    rng = random.Random(1)
    rows = [(i % 50, n, bytes([i % 251]) * n, 7) for i, n in enumerate(
        min(64, int(rng.expovariate(0.05)) + 1) for _ in range(3000))]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, ids binary, _row int")
    packed = packing.pack(pieces, room=64, most_open=most_open).cache()
    assert sorted(map(tuple, packed.select(pieces.columns).collect())) == sorted(rows)
    total = sum(r[1] for r in rows)
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    assert sum(map(len, whole.values())) == total and max(map(len, whole.values())) <= 64
    assert len(whole) <= spare * total / 64 + 1
    for r in packed.collect():
        assert whole[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == r["ids"]
    assert packing.pack(pieces.where(F.lit(False)), room=64).count() == 0


def test_fullest_sequence_closes_first():
    open_sequences = packing.OpenSequences(room=10, most_open=2)
    assert [open_sequences.place(n) for n in (6, 7, 8, 3, 2)] == [
        (0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]
