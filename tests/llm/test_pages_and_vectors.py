"""Address rules and vector groups on small tables."""

from __future__ import annotations

import numpy as np

from gasledger.llm import url_rules, vector_dedup

RULES = [("org", "/", "allow"), ("bad.org", "/x", "block"), ("evil.com", "/", "block")]


def test_verdicts_reach_aliases(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [(0, "http://A.bad.org/xy?q#f", None), (1, "https://bad.org/a", ""), (2, None, None),
             (3, "no address", None), (4, "http://new.net/1", link.replace("{}", "http://evil.com/")),
             (5, "http://other.net/2", None), (6, "http://free.net/", None), (7, "http://evil.com", ""),
             (7, "http://evil.com", "")]
    moved = [("http://other.net/2", "http://new.net/1"), ("http://free.net/", "http://ok.org/"),
             ("http://free.net/", "http://evil.com/z")]
    got = url_rules.judge(spark.createDataFrame(pages, "page_id long, url string, html string"),
                          spark.createDataFrame(RULES, "host string, path string, verdict string"),
                          spark.createDataFrame(moved, "a string, b string")).collect()
    assert sorted((r["page_id"], r["host"], r["path"], r["rule"] or "", r["verdict"]) for r in got) == [
        (0, "a.bad.org", "/xy", "bad.org/x", "block"), (1, "bad.org", "/a", "org/", "allow"),
        (2, "", "", "", "allow"), (3, "", "", "", "allow"), (4, "new.net", "/1", "", "block"),
        (5, "other.net", "/2", "", "block"), (6, "free.net", "/", "", "allow"),
        (7, "evil.com", "", "", "block"), (7, "evil.com", "", "", "block")]


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(20, 32))
    vectors = np.repeat(base, 10, axis=0) + draw.normal(size=(200, 32)) * 0.05
    vectors[5] = vectors[6]
    rows = [(i, v.tolist(), i // 50) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [1.0, None], 1), (903, [float("nan")] * 32, 1),
           (904, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in vector_dedup.near_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.arange(200)[:, None] // 50 == np.arange(200) // 50)
    links = near.sum(1) - 1
    assert sum(got[i]["n_links"] for i in range(200)) >= 0.97 * links.sum() > 0
    assert all(got[i]["n_links"] <= links[i] for i in range(200))
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
               for i in range(900, 905))
    assert vector_dedup.near_vectors(table.limit(0)).count() == 0


def test_near_vectors_of_each_length_are_found(spark):
    base = np.random.default_rng(5).normal(size=(60, 33))
    rows = [(i, base[i // 2, :32].tolist(), 1) for i in range(80)]
    rows += [(100 + i, (base[50 + i // 2] * (i + 1)).tolist(), 1) for i in range(4)]
    rows += [(200, [1.0, 2.0], 1), (201, [1.0, 2.01], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vector_dedup.near_vectors(table).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in got} == {
        (i, 1, i - i % 2) for i, *_ in rows}


def test_a_dense_group_writes_no_row_per_link(spark, monkeypatch):
    draw = np.random.default_rng(7)
    vectors = np.ones(16) + draw.normal(size=(600, 16)) * 0.02
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int")
    written, write = [], vector_dedup.stage
    monkeypatch.setattr(vector_dedup, "stage",
                        lambda df, job: written.append(write(df, job)) or written[-1])
    got = vector_dedup.near_vectors(table).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(599, 0)}
    assert max(rows.count() for rows in written) <= 600


def test_crowded_labels_are_searched_in_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL", 40)
    monkeypatch.setattr(vector_dedup, "BLOCK", 60)
    draw = np.random.default_rng(8)
    base = np.concatenate([draw.normal(size=(100, 32)), np.ones((1, 32)).repeat(50, axis=0)])
    vectors = np.repeat(base, 4, axis=0) + draw.normal(size=(600, 32)) * 0.05
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    assert all(got[i] <= links[i] for i in range(600))
    assert sum(got.values()) >= 0.97 * links.sum() > 0
