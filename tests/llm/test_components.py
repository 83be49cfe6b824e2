"""Connected components against a search in plain Python."""

import random

import pytest

from tidepool.llm.components import connected


def components(edges):
    near = {}
    for u, v in edges:
        near.setdefault(u, set()).add(v)
        near.setdefault(v, set()).add(u)
    found = {}
    for start in sorted(near):
        todo = [] if start in found else [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


@pytest.mark.parametrize("edges", [
    [],
    [(5, k) for k in range(6, 400)] + [(k, k + 1) for k in range(500, 530)] + [(399, 1)],       # a hub and a chain
    [tuple(random.Random(k).choices(range(300), k=2)) for k in range(200)] * 2,                # repeated links, and some to itself
], ids=["none", "hub", "random"])
def test_components_equal_a_search(spark, edges):
    found = {r.node: r.component for r in connected(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == components([e for e in edges if e[0] != e[1]])
