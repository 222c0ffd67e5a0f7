import hashlib

import pytest
from pyspark.sql import functions as F

from loanlens.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def name_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(names):
    """(root, proof of each name), built level by level."""
    nodes = [(name, [i]) for i, name in enumerate(names)]
    proofs = [[] for _ in names]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append(("".join(n for n, _ in run[:k]), "".join(n for n, _ in run[k + 1 :])))
            above.append((sha("".join(n for n, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], proofs


def expected(rows):
    """(doc_id, leaf, subroot, root, proof) of each (doc_id, text, lang)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0], name_of(*row)))
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in ordered:
        leaves = sorted(groups[group], key=lambda x: (x[0] is not None, x))
        trees.append((leaves, *tree_of([n for _, n in leaves])))
    root, tops = tree_of([subroot for _, subroot, _ in trees])
    return sorted(
        ((i, n, subroot, root, p + top) for (leaves, subroot, proofs), top in zip(trees, tops, strict=True) for (i, n), p in zip(leaves, proofs, strict=True)),
        key=str,
    )


def proved(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, children string, rank int").repartition(3)
    manifest = merkle.build(docs, ["doc_id", "text", "lang"])
    found = manifest.proofs().withColumn("folded", merkle.fold(F.col("name"), F.col("proof"))).collect()
    assert all(r.folded == r.root for r in found)
    return sorted(((r.doc_id, r.name, r.subroot, r.root, [tuple(level) for level in r.proof]) for r in found), key=str)


@pytest.mark.parametrize("sizes", [[1], [8], [9], [3, 1, 65], [1] * 9])
def test_names_and_proofs_equal_a_tree_built_by_hand(spark, sizes):
    rows = [(i * 7 % 100, f"text {i}", f"l{g}") for g, size in enumerate(sizes) for i in range(size)]
    assert proved(spark, rows) == expected(rows)


def test_nulls_repeated_rows_and_group_names(spark):
    rows = [(None, None, None), (None, None, None), (1, "", ""), (1, "é\x00", "ü"), (1, "é", "ü"), (-5, "a" * 100_000, None), (2, "b", "z")]
    assert proved(spark, rows) == expected(rows)


def test_an_empty_table_has_no_root(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    manifest = merkle.build(docs, ["doc_id", "text"])
    assert manifest.root is None
    assert manifest.proofs().count() == 0


def test_a_changed_text_no_longer_proves_the_root(spark):
    docs = spark.createDataFrame([(i, f"Text {i}", "en") for i in range(20)], "doc_id long, text string, lang string")
    later = merkle.digest("doc_id", "later")
    docs = docs.withColumn("later", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    proofs = merkle.build(docs, ["doc_id", "text"], bring={"received": later}).proofs()
    kept = proofs.where(merkle.fold(F.col("received"), F.col("proof")) == F.col("root"))
    assert {r.doc_id for r in kept.collect()} == {i for i in range(20) if i % 5}


def test_proofs_of_single_leaves(spark):
    docs = spark.createDataFrame([(i, f"t{i}", "en") for i in range(70)], "doc_id long, text string, lang string")
    manifest = merkle.build(docs, ["doc_id", "text"])
    found = manifest.proofs(manifest.leaves.where("doc_id in (0, 69)")).collect()
    assert sorted(r.doc_id for r in found) == [0, 69]
    assert found[0].proof != found[1].proof
