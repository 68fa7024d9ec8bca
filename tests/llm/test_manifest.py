"""The dataset manifest against a plain recursive tree. All texts are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest

SCHEMA = "doc_id long, text string, lang string, tree string, root string, at int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("n", [1, 2, 8, 9, 64, 65, 73, 512, 513])
def test_places_count_all_nodes_in_the_order_of_completion(n):
    nodes = [sha(str(i)) for i in range(n)]
    log = list(manifest.completed(nodes, 0, 0, n))
    assert [manifest.place(h, i, n) for h, i, _ in log] == list(range(len(log)))
    assert log[-1][2] == plain_root(nodes) and log[-1][0] == manifest.top_height(n)


def test_every_row_is_proven_whatever_it_holds(spark):
    rows = [(i % 40 or None, None if i % 9 == 0 else "é" * i, (None, "de", "d", "é", "z")[i % 5], "x", "y", i) for i in range(200)]
    rows += rows[:3] + [(7, "lone", "only", None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    hashed = docs.withColumn("digest", manifest.row_hash(["doc_id", "text", "lang"]))
    got = manifest.manifest(hashed, F.col("lang"), "doc_id", "digest")
    got = got.withColumn("folded", manifest.folded("digest")).withColumn("forged", manifest.folded(F.sha2(F.lit("other"), 256))).collect()
    leaves = {}
    for doc_id, text, lang, *_ in rows:
        leaves.setdefault(lang, []).append((doc_id is not None, doc_id or 0, sha(field(doc_id) + field(text) + field(lang))))
    subroots = {lang: plain_root([leaf for *_, leaf in sorted(own)]) for lang, own in leaves.items()}
    root = plain_root([subroots[lang] for lang in sorted(subroots, key=lambda x: (x is not None, (x or "").encode()))])
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.folded) == (subroots[r.lang], root, root) and r.forged != root


def test_blocks_join_to_one_tree(spark):
    n = 4096 * 9 + 5
    docs = spark.range(n).select("id", F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    got = manifest.manifest(docs, F.col("lang"), "id", "digest").withColumn("folded", manifest.folded("digest"))
    found = got.agg(F.count("*"), F.collect_set("folded"), F.collect_set("root")).first()
    want = plain_root([sha(str(i)) for i in range(n)])
    assert tuple(found) == (n, [want], [want])


def test_an_empty_table_has_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, digest string")
    assert manifest.manifest(empty, F.col("lang"), "doc_id", "digest").count() == 0
