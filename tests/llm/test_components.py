import random

from barflow.llm.components import connected_components
from tests.llm.support import reference_connected_components
from tests.support import collect_sorted_tuples


def test_chains_stars_and_random_edges_match_union_find(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [(node, node + 1) for node in range(-30, 30)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(999, node) for node in range(200, 300)] + [
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(150)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_tuples(result_df, "node", "component") == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
