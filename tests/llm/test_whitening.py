"""Whitened vectors against numpy, with repeated, unusable and short vectors."""

import numpy as np
import pytest

from sensorlake.llm.whitening import whiten_vectors

SCHEMA = "id long, vector array<float>, row string, n int"


def reference(vectors, components):
    x = np.floor(256 * np.array(vectors, float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1][:, :components]
    whitened = (x - sums / n) @ directions / np.sqrt(values[:components])
    return n, ((n * x - sums) ** 2).sum(axis=1), whitened, values[:components] / values.sum()


def test_equals_numpy(spark):
    draw = np.random.default_rng(7)
    vectors = (draw.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 1).astype("float32").tolist()
    vectors += [vectors[4]] * 150
    vectors.append([*vectors[9][:5], 0.0])
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, vector, "r", 1) for i, vector in enumerate(vectors)] + [(None, vector, None, None) for vector in odd]
    rows[450] = (450, vectors[450][:5], "shorter, so it ends in a zero", 1)
    got = {row["row"]["id"]: row for row in whiten_vectors(spark.createDataFrame(rows, SCHEMA), "vector", 3).collect()}
    n, deviation, whitened, explained = reference(vectors, 3)
    assert sorted(got) == list(range(len(vectors)))
    assert {row["n"] for row in got.values()} == {n}
    assert [int(got[i]["deviation"]) for i in range(len(vectors))] == deviation.tolist()
    found = np.array([got[i]["whitened"] for i in range(len(vectors))])
    signs = np.sign((found * whitened).sum(axis=0))
    assert np.allclose(found, whitened * signs, atol=1e-9)
    assert np.allclose(got[0]["explained"], explained)
    assert got[0]["identity_error"] < 1e-9


def test_components_without_variance_are_missing(spark):
    flat = spark.createDataFrame([(i, [float(i), 2.0], "r", 1) for i in range(5)], SCHEMA)
    rows = whiten_vectors(flat, "vector").collect()
    assert all(row["whitened"][0] is not None and row["whitened"][1:] == [None] for row in rows)
    equal = whiten_vectors(spark.createDataFrame([(i, [1.0, 2.0], "r", 1) for i in range(3)], SCHEMA), "vector").collect()
    assert [(row["whitened"], row["explained"], row["deviation"]) for row in equal] == [([None, None], [None, None], 0)] * 3


@pytest.mark.parametrize("vectors", [[], [None], [[]]])
def test_tables_without_entries(spark, vectors):
    table = spark.createDataFrame([(i, vector, "r", 1) for i, vector in enumerate(vectors)], SCHEMA)
    rows = whiten_vectors(table, "vector").collect()
    assert [row["whitened"] for row in rows] == [[] for vector in vectors if vector is not None]
