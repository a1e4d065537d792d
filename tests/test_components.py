"""Connected components and the jobs on duplicate groups, on chains of any length."""

from lumenset.operators.components import connected_components
from lumenset.operators.duplicates import connected_images


def test_long_chain_with_low_ids_at_both_ends(spark):
    n = 10_000
    place = [2 * k if k < n / 2 else 2 * (n - k) - 1 for k in range(n)]
    links = spark.createDataFrame(list(zip(place, place[1:])), "a long, b long")
    found = connected_components(links).collect()
    assert len(found) == n and {r.component for r in found} == {0}


def test_lone_null_and_repeated_links(spark):
    rows = [(1, 1), (2, None), (5, 4), (4, 5), (5, 4), (6, 5), (6, 6), (9, 8)]
    found = connected_components(spark.createDataFrame(rows, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (4, 4), (5, 4), (6, 4), (8, 8), (9, 8)]
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_clusters_follow_groups_within_a_dataset(spark):
    rows = [("d", f"g{k}", f"i{j:03}") for k in range(260) for j in (k, k + 1)] + [("e", "g1", "i001"), ("e", "g2", "i002")]
    found = connected_images(spark.createDataFrame(rows, "dataset_id string, group_id string, image_id string")).collect()
    assert {r.cluster_id for r in found if r.dataset_id == "d"} == {"i000"}
    assert {(r.image_id, r.cluster_id) for r in found if r.dataset_id == "e"} == {("i001", "i001"), ("i002", "i002")}
