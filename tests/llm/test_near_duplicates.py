"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from hangarcast.llm.components import connected_components
from hangarcast.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from hangarcast.llm.tables import WorkTables, join_salting_hot_keys
from hangarcast.sources.storage import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    assign_random_ids,
    generate_text,
    windows,
    words,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows):
    doc_words = {doc_id: words(text, lower=True) for doc_id, text in rows}
    shingles = {
        doc_id: set(windows(w, min(5, len(w)))) if w else set()
        for doc_id, w in doc_words.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    )


def corpus():
    rng = random.Random(1)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 4))
    return assign_random_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *edit_chain,
            *[original, original.upper()] * 10,
            *(apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(120)),
            *(
                f"{generate_text(rng, rng.randint(1, 40))} {boilerplate}"
                for _ in range(80)
            ),
            *(generate_text(rng, rng.randint(1, 9), vocabulary=3) for _ in range(80)),
            # These two share three of four shingles, exactly meeting the Jaccard threshold.
            "b c d e f g h",
            "b c d e f g h i",
        ]
    )


@pytest.mark.parametrize("block_size", [128, 8])
def test_groups_match_brute_force(spark, block_size):
    rows = corpus()
    docs_df = make_documents_df(spark, rows, "component_id", "sketch", "count")
    groups_df = near_duplicate_groups(
        docs_df, SimilaritySettings(block_size=block_size)
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_near_duplicates(rows)


def test_keeps_repeated_and_null_ids_unless_near_duplicate_of_smaller_id(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A b"), (2, None), (None, "a b"), (3, None)]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows, "kept"))
    assert deduplicated_df.columns == ["doc_id", "text", "kept"]
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        1,
        3,
        None,
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(200, 300)), (7, 7)]
    edges_df = create_small_dataframe(spark, edges, "node long, parent long")
    work_tables = WorkTables(spark, "test")
    actual = dict(
        connected_components(
            edges_df, len(edges), work_tables, shard_links=40
        ).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_salted_join_distributes_hot_key_across_tasks(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 2 = 0, -1, id % 1000) AS key"
    )
    joined_df = join_salting_hot_keys(
        skewed_df, skewed_df.groupBy("key").count(), "key", "count", "id"
    )
    rows_per_task = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(count for _, count in rows_per_task) == 9000
    assert max(count for _, count in rows_per_task) < 9000 / 3
