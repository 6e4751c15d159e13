import random

from tableaudit.operators.components import connected_components
from tableaudit.sources.scratch import Scratch
from tests.helpers import assert_rows


def test_long_chains_are_connected_across_many_tasks(table):
    node_ids = random.Random(0).sample(range(-50, 50), 24)
    chain, star = node_ids[:16], node_ids[16:]
    edges_df = table(
        "a int, b int",
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (1, None)
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    with Scratch() as scratch:
        assert_rows(
            connected_components(edges_df, scratch, links_per_task=6),
            "id, component_id",
            *expected
        )
