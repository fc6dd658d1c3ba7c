"""How sources differ in their words, against plain SQL. All texts are made up for the test."""

import random
from collections import Counter

import duckdb
import pyarrow as pa

from churnmart.llm.divergence import SOURCE_DIVERGENCE_SQL, source_divergence


def test_sources_compare_as_in_plain_sql(spark):
    draw = random.Random(4)
    words = ["Straße", "ÉTÉ", "état", "x1y", "don't", "Alpha", "ALPHA", "beta", "gamma", "日本", "rare"]
    rows = [(draw.choice(["de", "en", None]), draw.choice(["a", "b", "B", "é", None]),
             " ".join(draw.choices(words, [9, 8, 7, 6, 5, 4, 3, 9, 2, 5, 0.1], k=draw.randint(0, 12)))) for _ in range(400)]
    rows += [("en", "copies", "alpha beta beta")] * 200 + [("en", "a", "alpha beta beta"), ("en", "a", None), ("fr", "a", "one"), ("fr", "b", ""),
                                                          ("en", "numbers", "12 34"), ("en", "long", "beta " * 50_000)]
    docs = spark.createDataFrame([(*row, -1, "x") for row in rows], "lang string, source string, text string, count int, term string")
    found = Counter(tuple(row) for row in source_divergence(docs).collect())
    con = duckdb.connect()
    con.register("documents", pa.table(dict(zip(["lang", "source", "text"], map(list, zip(*rows))))))
    assert found == Counter(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    assert any(row[0] == "fr" and row[4] == 0 for row in found)
    assert source_divergence(docs.limit(0)).count() == 0
