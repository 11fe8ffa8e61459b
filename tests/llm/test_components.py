import random

import pytest

from cdcbundle.llm.components import components


def classes(links):
    """Least node connected with each node, by merging sets."""
    group = {node: {node} for link in links for node in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            group.update(dict.fromkeys(group[b], group[a]))
    return {node: min(nodes) for node, nodes in group.items()}


@pytest.mark.parametrize("task_links", [100_000, 60])
def test_components_are_whole_however_many_tasks_share_the_links(spark, task_links):
    draw = random.Random(5)
    chain, hub = [(n, n + 1) for n in range(100)], [(500, n) for n in range(501, 600)]
    links = chain + hub + [tuple(draw.sample(range(1000, 1300), 2)) for _ in range(120)]
    rows = components(spark.createDataFrame(links, "a long, b long"), task_links).collect()
    assert len(rows) == len({row["node"] for row in rows})
    assert {row["node"]: row["component"] for row in rows} == classes(links)


def test_few_links_take_few_tasks_in_a_session_with_many_partitions(spark):
    names = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        found = components(spark.createDataFrame([(n, n + 1) for n in range(30)], "a long, b long"))
        assert found.rdd.getNumPartitions() <= 2
        assert {row["component"] for row in found.collect()} == {0}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
