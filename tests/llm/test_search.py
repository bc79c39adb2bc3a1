"""Searches and spelling groups against brute force on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import lexical_search, pivot_search, queries, query_blocks, spelling
from tests.oracle_check import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_benchmark_search_matches_sql(spark, data_dir, tables):
    path = f"{data_dir}/{tables}"
    assert_same(queries.benchmark_search(spark, path), queries.BENCHMARK_SEARCH_SQL, path)


def test_search_of_odd_rows(spark):
    rows = [(3, "Ark, ark; raven"), (2, "ark ark raven"), (1, None), (4, ""), (5, "?!"), (None, "ark"), (6, "dove"),
            (7, "dove é"), (8, "dove")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, rank string, score int")
    index = lexical_search.build_index(docs)
    asked = spark.createDataFrame([(1, "ARK?"), (1, "ARK?"), (2, None), (3, ""), (4, "gull"), (None, "é")],
                                  "item_id long, text string")
    found = lexical_search.ranked_documents(index, asked).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in found) == [(0, 1, 7), (1, 1, 2), (1, 2, 3)]
    assert lexical_search.ranked_documents(index, asked.limit(0)).count() == 0
    assert lexical_search.ranked_documents(lexical_search.build_index(docs.limit(0)), asked).count() == 0


def test_skipping_finds_the_same_documents_as_a_full_sum():
    random = np.random.default_rng(3)
    for size in (1, 50, 20_000):
        for _ in range(20):
            lists, total = [], np.zeros(size, np.int64)
            for share in random.choice([0.001, 0.01, 0.2, 0.9], 8):
                places = np.flatnonzero(random.random(size) < share)
                # Few different scores, so that many sums are equal.
                scores = random.integers(1, 4, len(places)) * random.integers(1, 50)
                total[places] += scores
                lists.append((places, scores))
            places, sums = lexical_search.best_documents(lists, size, 20)
            expected = np.lexsort((np.arange(size), -total))[:20]
            expected = expected[total[expected] > 0]
            assert places.tolist() == expected.tolist() and sums.tolist() == total[expected].tolist()


def test_small_shards_and_blocks_change_nothing(spark, monkeypatch):
    pick = random.Random(4)
    rows = [(k, " ".join(pick.choices("abcdefghijklm", k=pick.randint(0, 30)))) for k in range(300)]
    docs = spark.createDataFrame(rows, "item_id long, text string")
    whole = lexical_search.ranked_documents(lexical_search.build_index(docs, "item_id"), docs.limit(40)).collect()
    monkeypatch.setattr(query_blocks.answered, "__defaults__", (200,))
    assert sorted(lexical_search.ranked_documents(
        lexical_search.build_index(docs.repartition(7), "item_id"), docs.limit(40)).collect()) == sorted(whole)


def test_nearest_vectors_against_all_pairs(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(3000, 24)) * random.uniform(0.5, 2, (3000, 1))
    vectors[100:160] = vectors[7]
    none = [(9001, None), (9002, []), (9003, [0.0] * 24), (9004, [float("nan")] * 24), (9005, [None] + [1.0] * 23),
            (9006, [1.0]), (None, vectors[0].tolist()), (5, vectors[5].tolist())]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + none,
                                 "vec_id long, embedding array<double>").selectExpr("*", "1 AS rank", "2 AS length")
    asked = np.append(np.arange(0, 3000, 50), [101, 7])
    found = pivot_search.nearest_vectors(
        rows, rows.where(rows.vec_id.isin(asked.tolist()) | (rows.vec_id > 9000)), neighbours=10).toPandas()
    hits = 0
    for k in asked:
        got = found[found.query_id == k].sort_values("rank")
        scores = np.einsum("nd,d->n", vectors, vectors[k])
        scores[k] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        assert got["rank"].tolist() == list(range(1, 11)) and np.allclose(got.score, scores[got.vec_id], rtol=1e-12)
        assert got.vec_id.tolist() == got.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id.tolist()
        hits += len(set(best) & set(got.vec_id))
    assert len(found) == 10 * len(asked) and hits >= 0.9 * len(found)
    few = pivot_search.nearest_vectors(rows.where("vec_id < 3"), rows.where("vec_id < 3")).collect()
    assert sorted((r.query_id, r.vec_id) for r in few) == [(a, b) for a in range(3) for b in range(3) if a != b]
    assert pivot_search.nearest_vectors(rows.limit(0), rows).count() == 0


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_spelling_variants_against_all_pairs(spark):
    pick = random.Random(2)
    words = ["".join(pick.choices("abé", (6, 2, 1), k=pick.randint(4, 8))) for _ in range(6000)]
    uses = Counter(word for word in words if len(word) >= 5)
    uses = {word: n for word, n in uses.items() if n >= 3}
    near = {word: [other for other in uses if _one_edit(word, other)] for word in uses}
    form = {word: min(others, key=lambda other: (-uses[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in form.items() if uses[other] >= 2 * uses[word]}

    def root(word):
        return root(form[word]) if word in form else word

    found = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int"))
    assert {r.word: tuple(r[1:]) for r in found.collect()} == {
        word: (form.get(word), root(word), n, len(near[word]), uses.get(form.get(word))) for word, n in uses.items()}
    assert len(form) > 50 and any(root(word) != other for word, other in form.items())
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_word_runs(spark):
    docs = spark.createDataFrame([(1, "Élan VITAL, vital2x"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.word_runs(docs).collect()] == ["Élan", "vital", "vital", "x"]
