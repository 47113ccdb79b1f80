"""Vector codes and whitening against direct computation on small random tables."""

import numpy as np
import pytest

from newsweave.llm import vector_codes, vector_links, vectors, whitening

ODD = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0]]


def table(spark, rows, first=0):
    return spark.createDataFrame([(first + i, v, "clash") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, error string")


def lloyd(values, parts, entries, rounds):
    """Codebooks and codes by comparing every part with every entry."""
    numbers = np.floor(values * 1024).astype(int).reshape(len(values), parts, -1)
    codes, errors, books = [], 0, []
    for p in range(parts):
        own, book = numbers[:, p], numbers[:entries, p].copy()
        for r in range(rounds + 1):
            apart = ((own[:, None] - book[None]) ** 2).sum(axis=2)
            entry = apart.argmin(axis=1)
            for k in set(entry) if r < rounds else ():
                book[k] = own[entry == k].sum(axis=0) // (entry == k).sum()
        codes, errors, books = [*codes, entry], errors + apart.min(axis=1), [*books, book]
    return ["".join(f"{c:02x}" for c in row) for row in zip(*codes)], errors, np.array(books)


@pytest.mark.parametrize("scale", [1.0, 10_000.0])
def test_codes_equal_plain_rounds(spark, scale):
    r = np.random.default_rng(1)
    values = r.standard_normal((400, 8)) * scale
    values[200:320] = values[199]  # one vector is very common
    coded, books = vector_codes.compress(table(spark, [*values.tolist(), *ODD]).repartition(5), entries=20)
    codes, errors, expected = lloyd(values, 4, 20, 4)
    rows = coded.orderBy("vec_id").collect()
    assert (books == expected).all()
    assert [(x.vec_id, x.code, x.error) for x in rows] == list(zip(range(400), codes, errors.tolist()))


def test_few_and_no_vectors_to_code(spark):
    coded, books = vector_codes.compress(table(spark, [[1.0, 2.0, 3.0]] * 2 + [None]))
    assert [(x.code, x.error) for x in coded.collect()] == [("00000000", 0)] * 2 and books.shape == (4, 2, 1)
    assert vector_codes.compress(table(spark, [None]))[0].count() == 0


def test_sound_vectors(spark):
    assert [x.vec_id for x in vectors.sound(table(spark, [*ODD, [0.0] * 8, [1.0] * 8])).collect()] == [6, 7]


@pytest.mark.parametrize("rows, dimension, repeated", [(500, 40, 200), (300, 90, 1), (9, 12, 3), (4, 3, 1)])
def test_whitening_equals_a_full_decomposition(spark, rows, dimension, repeated):
    r = np.random.default_rng(rows)
    x = np.floor(r.standard_normal((rows, dimension)) * r.uniform(1, 40, dimension)).astype(int) + 1_000_000
    df = spark.createDataFrame([(v,) for v in [*x.tolist(), *[x[0].tolist()] * repeated]], "vector array<long>").repartition(3)
    model = whitening.fit(df)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    k = min(16, dimension)
    values, directions = values[::-1][:k], directions[:, ::-1][:, :k]
    there = values > 1e-9 * values[0]
    assert model.n == rows and model.total == pytest.approx(np.cov(x.T, bias=True).trace())
    assert model.variances[there] == pytest.approx(values[there], rel=1e-10) and not model.variances[~there].any()
    assert np.abs((model.directions * directions).sum(axis=0))[there] == pytest.approx(1, abs=1e-10)
    assert model.identity_error < 1e-9
    found = np.array([[np.nan if c is None else c for c in v.whitened] for v in whitening.whiten(df.distinct(), model).collect()])
    assert np.cov(found[:, there].T, bias=True) == pytest.approx(np.eye(there.sum()), abs=1e-8) and np.isnan(found[:, ~there]).all()


def test_vectors_that_do_not_vary(spark):
    model = whitening.fit(spark.createDataFrame([([5, 7],)] * 3, "vector array<long>"))
    assert model.n == 1 and not model.variances.any() and whitening.fit(spark.createDataFrame([], "vector array<long>")) is None


def test_collisions_grow_with_the_number_of_vectors_not_its_square():
    found = []
    for count in (1024, 4096):
        vectors = np.random.default_rng(3).standard_normal((count, 32)).astype(np.float32)
        width = vector_links.list_width(count)
        one, other, _ = vector_links.directions(32, width)
        together = np.unique(vector_links.strongest(vectors, one, other, 24), return_counts=True)[1]
        found.append((together * (together - 1) // 2).sum())
    assert found[1] < 8 * found[0]
