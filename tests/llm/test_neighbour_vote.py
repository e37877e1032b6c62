"""Votes of neighbours: against all cosines at once, and accuracy on texts whose labels are held out."""

import random

import numpy as np

from sensorlake.llm.neighbour_vote import DIRECTIONS, NEIGHBOURS, SHARPNESS, LatentSpace, term_counts, vote, vote_of_neighbours


def made_up_texts(n, seed):
    """Sentences of invented words, every third text with marks stuck to its words, labelled 0."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices(["ba", "lo", "tir", "mé", "sun"], k=draw.randint(1, 4))) for _ in range(draw.randint(5, 200))]
        bad = i % 3 == 0
        rows.append((i, " ".join(word + draw.choice(["***", "&&&", "%%"]) if bad else word for word in words), int(not bad)))
    return rows


def test_vote_equals_sorting_all_cosines():
    draw = np.random.default_rng(1)
    texts, labelled = draw.normal(size=(40, 8)), draw.normal(size=(90, 8))
    labels = draw.integers(0, 2, 90).astype(float)
    for text, got in zip(texts, vote(texts, labelled, labels)):
        nearest = sorted(((text @ other, label) for other, label in zip(labelled, labels)), reverse=True)[:NEIGHBOURS]
        weights = [max(cosine, 1e-3) ** SHARPNESS for cosine, _ in nearest]
        assert np.isclose(got, sum(w * label for w, (_, label) in zip(weights, nearest)) / sum(weights))


def test_latent_vectors_have_length_one():
    texts = [text for _, text, _ in made_up_texts(30, 2)] + [None, "", "x" * 3_000_000]
    space = LatentSpace.fit(np.stack([term_counts(text) for text in texts[:31]]))
    assert len(space.place(texts)) == len(texts) and space.directions.shape[1] <= DIRECTIONS
    assert np.allclose(space.directions.T @ space.directions, np.eye(space.directions.shape[1]), atol=1e-3)
    assert np.allclose(np.linalg.norm(space.place(texts), axis=1), 1, atol=1e-4)


def test_held_out_texts_and_odd_rows(spark):
    rows = made_up_texts(400, 3)
    odd = [(1000, None), (1001, ""), (None, rows[0][1]), (5, rows[5][1]), (5, rows[5][1])]
    docs = spark.createDataFrame([(i, text, "s", 1.0) for i, text in [row[:2] for row in rows] + odd], "doc_id long, text string, row string, score double")
    labels = [(i, label) for i, _, label in rows if i % 4] + [(None, 1), (7, None), (2000, 0)]
    found = vote_of_neighbours(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(found) == len(rows) + len(odd)
    scores = {row["row"]["doc_id"]: row["score"] for row in found}
    held_out = [(scores[i] >= 0.5) == label for i, _, label in rows if i % 4 == 0]
    assert np.mean(held_out) > 0.95
    assert len({row["score"] for row in found if row["row"]["doc_id"] == 5}) == 1
    assert all(0 <= row["score"] <= 1 for row in found)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [row["score"] for row in vote_of_neighbours(docs, labels).collect()] == [0.5]
    assert vote_of_neighbours(docs.limit(0), labels).collect() == []
