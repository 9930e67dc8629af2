"""Identity clusters against a union-find over the same pairs, including a long chain."""

import pyarrow.parquet as pq
import pytest

from orderlens.operators.components import connected_components
from orderlens.plans.identity import identity_clusters, product_identity_clusters


def union_find_clusters(pairs, ids):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, n in pairs:
        a, b = find(("i", i)), find(("n", n))
        if a != b:
            parent[a] = b
    for i in ids:
        find(("i", i))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        member_ids = sorted(m[1] for m in members if m[0] == "i")
        names = sum(1 for m in members if m[0] == "n")
        for i in member_ids:
            out[i] = (member_ids[0], len(member_ids), names)
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clusters_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = pq.read_table(f"{folder}/order_rows.parquet", columns=["product_id", "product_name"]).to_pylist()
    pairs = {(r["product_id"], r["product_name"]) for r in rows if r["product_id"] is not None and r["product_name"] is not None}
    ids = {r["product_id"] for r in rows if r["product_id"] is not None}
    expected = union_find_clusters(pairs, ids)
    got = {r.product_id: (r.cluster_id, r.ids, r.names) for r in product_identity_clusters(spark, folder).collect()}
    assert got == expected


def test_long_chain_is_one_cluster(spark):
    # made-up catalogue: id k shares a name with id k+1, forty links long, plus a lone id
    rows = [(f"P{k:03d}", f"name {k}") for k in range(40)] + [(f"P{k + 1:03d}", f"name {k}") for k in range(40)]
    rows.append(("Q999", None))
    raw = spark.createDataFrame(rows, "product_id string, product_name string")
    got = {r.product_id: (r.cluster_id, r.ids, r.names) for r in identity_clusters(raw).collect()}
    assert got["P040"] == ("P000", 41, 40)
    assert got["Q999"] == ("Q999", 1, 0)
    assert len(got) == 42


def test_components_of_two_triangles(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (10, 11), (11, 12)], "u long, v long")
    labels = {r.node: r.component for r in connected_components(edges).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 12: 10}
