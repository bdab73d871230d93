"""Tests for connected components against a reference implementation based on set unions."""

from itertools import pairwise
from random import Random

from tests.support import assert_same_rows, create_df
from wattloom.operators.components import connected_components


def test_handles_chains_stars_cycles_and_self_loops(spark):
    rng = Random(2)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1200), 200)),
        *((2500, leaf) for leaf in range(2000, 3000)),
        *((rng.randrange(4000, 4300), rng.randrange(4000, 4300)) for _ in range(200)),
        (5000, 5000),
        (5001, None),
    ]
    components = {}
    for src, dst in edges[:-1]:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges * 2, "a int, b int"), "a", "b"),
        expected,
    )
