"""Near-duplicate embeddings against all pairs, on made-up vectors."""

import numpy as np
import pytest

from fieldpulse.llm import embeddings


def _rows():
    noise = np.random.default_rng(0)
    centres = noise.normal(size=(20, 16))
    rows = [(i, i % 2, (centres[i % 20] + noise.normal(size=16) * 0.2).tolist()) for i in range(400)]
    rows += [(1000 + i, 1, centres[0].tolist()) for i in range(5)]
    return rows + [(2000, 0, [0.0] * 16), (2001, 0, None), (2002, None, [1.0] * 16), (2003, 0, [float("nan")] + [1.0] * 15), (2004, 0, []),
                   (2005, 0, [1.0, None]), (2006, 0, [1.0, 2.0]), (2007, 0, [1.0, 2.0]), (2008, 0, [float("inf"), 2.0])]


@pytest.mark.parametrize("chunk", [1500, 10])
def test_links_equal_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(embeddings, "CHUNK", chunk)
    rows = _rows()
    links = {i: set() for i, _, _ in rows}
    usable = [r for r in rows if r[1] is not None and r[2] and None not in r[2] and np.isfinite(r[2]).all() and any(r[2])]
    for i, label, a in usable:
        for j, other, b in usable:
            if i != j and label == other and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i].add(j)
    component = {i: i for i in links}
    for _ in range(20):
        component = {i: min([component[i], *(component[j] for j in own)]) for i, own in links.items()}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, links string")
    found = {r.vec_id: r for r in embeddings.near_duplicates(docs).collect()}
    assert found.keys() == links.keys()
    assert all(r.n_links <= len(links[i]) for i, r in found.items())
    assert sum(r.n_links for r in found.values()) >= 0.95 * sum(map(len, links.values()))
    assert np.mean([r.component_id == component[i] for i, r in found.items()]) > 0.95
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert embeddings.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("cosine", [0.95, 0.9])
def test_links_inside_a_large_dense_group(spark, cosine):
    noise = np.random.default_rng(1)
    unit = noise.normal(size=(6000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    unit[::3] = np.sqrt(cosine) * unit[1] + np.sqrt(1 - cosine) * unit[::3]
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    docs = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(unit)], "vec_id long, label int, embedding array<double>")
    found = np.array([r.n_links for r in embeddings.near_duplicates(docs).orderBy("vec_id").collect()])
    assert (found <= wanted).all()
    assert found.sum() >= 0.99 * wanted.sum() > 0
