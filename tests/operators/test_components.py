import random

import pytest

from tarnmill.operators.components import find_connected_components
from tests.support import assert_same_rows

SCHEMA = "member string, spot int"


@pytest.fixture(autouse=True, params=["true", "false"], ids=["few tasks", "many tasks"])
def coalescing(request, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": request.param})


def test_handles_long_chains_hubs_and_isolated_nodes(frame):
    chain = [f"chain {n:03}" for n in range(300)]
    random.Random(5).shuffle(chain)
    hub = [f"hub {n:03}" for n in range(200)]
    edges = [(name, key) for n, name in enumerate(chain) for key in (n, n + 1)]
    edges += [(name, -1) for name in hub] + [
        ("alone", -2),
        ("alone", -2),
        ("é", -3),
        ("z", -3),
    ]

    expected = [(name, "chain 000", 300) for name in chain]
    expected += [(name, "hub 000", 200) for name in hub]
    expected += [("alone", "alone", 1), ("é", "z", 2), ("z", "z", 2)]
    assert_same_rows(
        find_connected_components(frame(edges, SCHEMA), "member", ["spot"]), expected
    )


def test_random_graph_matches_set_union_reference(frame):
    rng = random.Random(6)
    edges = [(f"m{rng.randrange(150)}", rng.randrange(150)) for _ in range(190)]
    components = {name: {name} for name, _ in edges}
    for key in range(150):
        merged = set().union(
            *(components[name] for name, edge_key in edges if edge_key == key)
        )
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (name, min(component), len(component)) for name, component in components.items()
    ]
    assert_same_rows(
        find_connected_components(frame(edges, SCHEMA), "member", ["spot"]), expected
    )


def test_empty_input_returns_no_components(frame):
    assert find_connected_components(frame([], SCHEMA), "member", ["spot"]).isEmpty()
