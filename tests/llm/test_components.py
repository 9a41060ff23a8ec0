"""Connected components: long chains take few rounds."""

from __future__ import annotations

import random

from curato.llm import components
from curato.llm.components import connected_components


def test_a_long_chain_with_its_smallest_node_at_the_end(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(components, "stored", lambda df, label, keep=components.stored: tables.append(label) or keep(df, label))
    nodes = list(range(300))
    links = [(a, b) for a, b in zip(nodes, nodes[1:])] + [(1000, 1001), (1001, 1000), (2000, 2000)]
    random.Random(1).shuffle(links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(nodes, 0), 1000: 1000, 1001: 1000, 2000: 2000}
    assert tables.count("hooked") <= 12
