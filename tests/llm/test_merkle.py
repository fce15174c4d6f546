"""The Merkle manifest against one built in plain Python."""

import hashlib

import pytest

from pyspark.sql import functions as F

from tickvault.llm import merkle

SCHEMA = "doc_id long, source string, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def framed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def fold(nodes):
    """The last node, and for each first node its siblings up to there."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        proofs = [p + "".join(n for j, n in enumerate(runs[i // 3]) if j != i % 3) for p, i in zip(proofs, at)]
        nodes, at = [digest(*run) for run in runs], [i // 3 for i in at]
    return nodes[0], proofs


def expected(rows):
    """Per doc_id: leaf, subroot, root and digest of the proof."""
    groups = {}
    for doc_id, source, text, _ in rows:
        groups.setdefault(source, []).append((doc_id, digest(framed(doc_id), framed(source), framed(text))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    folded = {s: fold([leaf for _, leaf in sorted(groups[s])]) for s in order}
    root, tops = fold([folded[s][0] for s in order])
    return {doc_id: (leaf, folded[s][0], root, digest(proof + top))
            for s, top in zip(order, tops) for (doc_id, leaf), proof in zip(sorted(groups[s]), folded[s][1])}


def manifest(spark, rows, **columns):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.row_digest("doc_id", "source", "text"))
    docs = docs.withColumns(columns)
    return merkle.build_manifest(docs.drop("text"), "source", ["doc_id"])


@pytest.mark.parametrize("sizes", [
    {"one": 1}, {"hot": 800, None: 4, "": 1, "é": 9, "z": 27, "Z": 28, "two": 2}, {f"s{i}": 1 for i in range(31)}])
def test_manifest_equals_one_built_in_python(spark, sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for i in range(size):
            n += 7
            rows.append((n % 5003, source, [None, "", f"text é {i}\n"][i % 3], "clash"))
    got = manifest(spark, rows)
    assert got.columns == ["doc_id", "source", "leaf", "subroot", "root", "proof"]
    found = {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_digest"])
             for r in got.withColumn("proof_digest", merkle.proof_digest("proof")).collect()}
    assert found == expected(rows)
    assert got.where(merkle.fold_proof("leaf", "proof") != F.col("root")).count() == 0


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(i, "s", f"line {i}\nend", None) for i in range(10)]
    changed = F.when(F.col("doc_id") == 4, F.translate("text", "\n", "")).otherwise(F.col("text"))
    got = manifest(spark, rows, now=merkle.row_digest("doc_id", "source", changed))
    intact = got.where(merkle.fold_proof("now", "proof") == F.col("root"))
    assert sorted(r["doc_id"] for r in intact.collect()) == [0, 1, 2, 3, 5, 6, 7, 8, 9]


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, None, None, None), (1, "a", "x", None), (1, "a", "x", None), (1, "a", "y", None)]
    got = manifest(spark, rows).collect()
    assert len(got) == 4 and len({r["root"] for r in got}) == 1
    assert got[0]["root"] == manifest(spark, rows[::-1]).first()["root"]
    assert manifest(spark, rows).columns == manifest(spark, []).columns and not manifest(spark, []).collect()
