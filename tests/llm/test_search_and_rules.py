"""URL rules, licence statements and nearest neighbours on made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from zipmarts.llm import licenses, neighbour_graph, url_filter
from zipmarts.llm.jobs import URL_RULES


def test_urls_are_split_and_judged_by_the_longest_rule(spark):
    # Made-up addresses.
    cases = {
        "http://WWW.example.net/en/1?q#x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.net/": ("a.net", "/", "net/", "block"),
        "https://a.net": ("a.net", "", None, None),
        "x://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "notexample.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = {r["url"]: r for r in url_filter.judge(rows, URL_RULES).collect()}
    for url, (host, path, rule, verdict) in cases.items():
        row = found[url]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")
    assert url_filter.judge(rows.limit(0), URL_RULES).count() == 0


def test_licence_statements_are_named(spark):
    lines = ["A walk in the park.", "Released under the MIT License.", "We like long evenings and short letters."]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, None), (3, ""), (4, lines[0] + "\n" + lines[2])], "doc_id long, text string")
    found = licenses.scan(docs).select("doc_id", "paragraph", "family").collect()
    assert [tuple(r) for r in found] == [(1, 1, "mit")]


def test_the_short_statement_of_each_family_is_found(spark):
    lines = [texts[0] for texts in licenses.TEMPLATES.values()]
    lines[-1] = "All rights reserved."
    docs = spark.createDataFrame([(1, "\n".join([*lines, "All rights and duties pass to the town."]))], "doc_id long, text string")
    found = licenses.scan(docs).orderBy("paragraph").select("paragraph", "family").collect()
    assert [tuple(r) for r in found] == list(enumerate(licenses.TEMPLATES))



def test_words_of_a_paragraph_are_taken_once_for_a_condition_and_once_for_the_result(spark, capsys):
    docs = spark.createDataFrame([(1, "One line here.\n ...\nÜber 2\u00a0Zeilen"), (2, None)], "doc_id long, text string")
    found = licenses.paragraphs(docs).where(F.array_contains("grams", "one line") | (F.size("grams") > 4))
    assert [(r["paragraph"], r["grams"]) for r in found.collect()] == [
        (0, ["one", "line", "here", "one line", "line here"]),
        (2, ["über", "2", "zeilen", "über 2", "2 zeilen"]),
    ]
    sampled = licenses.paragraphs(docs, F.col("text") == " ...").where(F.size("grams") > 4)
    assert sampled.isEmpty()
    licenses.paragraphs(docs).where(F.size("grams") > 4).explain()
    assert capsys.readouterr().out.count("lower(") <= 3

def test_versions_kinds_and_other_licences_are_told_apart(spark):
    stated = {
        "This work is licensed under the GNU General Public License, version 2.": "gpl-2.0",
        "Licensed under the GNU General Public License version 3 or later.": "gpl-3.0",
        "Released under the GPLv3.": "gpl-3.0",
        "Licensed under the GNU Lesser General Public License, version 2.1.": "lgpl-2.1",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "The Apache Software License, Version 1.1.": "apache-1.1",
        "Licensed under CC BY 4.0.": "cc-by-4.0",
        "Licensed under CC BY-SA 4.0.": "cc-by-sa-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "cc-by-sa-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc-4.0",
        "Licensed under the Mozilla Public License, version 2.0.": "mpl-2.0",
        "Licensed under the Eclipse Public License, version 2.0.": None,
        "Released under the ISC License.": None,
        "Distributed under the Boost Software License, Version 1.0.": None,
        "The driver's license was renewed for two years.": None,
    }
    wrapped = (
        "Permission is hereby granted, free of charge, to any person obtaining\n"
        "a copy of this software and associated documentation files, to deal in\nthe software without restriction."
    )
    docs = spark.createDataFrame([*enumerate(stated), (100, f"A title.\n{wrapped}\nThe end.")], "doc_id long, text string")
    found = {(r["doc_id"], r["paragraph"]): r["license"] for r in licenses.scan(docs).collect()}
    assert found == {(i, 0): name for i, name in enumerate(stated.values()) if name} | {(100, 1): "mit"}


def test_nearest_vectors_reach_the_recall_wanted(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(1200, 16))
    points[5] = points[9]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [None] * 16), (2003, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest(vectors, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(group.vec_id))
        assert np.allclose(group.sort_values("rank").score, scores[group.sort_values("rank").vec_id])
    assert found.query_id.nunique() == 60 and hits / 600 >= 0.9
    assert neighbour_graph.nearest(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_one_long_vector_does_not_blur_the_others(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(1200, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[7] *= 100
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest(vectors, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(group.vec_id))
    assert hits / 600 >= 0.9, hits / 600


def test_a_search_walks_on_while_it_finds_new_nodes(spark):
    nodes = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(8)], "node long, values array<double>")
    codes = neighbour_graph._coded(nodes, 10.0).checkpoint()
    edges = spark.createDataFrame([(i, i + 1) for i in range(7)], "node long, near long")
    starts = codes.where("node = 0").select(F.col("node").alias("query"), "node", "code")
    assert sorted(r["node"] for r in neighbour_graph.search(starts, edges, codes).collect()) == list(range(8))
