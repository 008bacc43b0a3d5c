"""Components of random links and of a long chain."""

import random

from viewsync.llm.components import connected_components
from viewsync.session import scratch_path


def test_components_equal_relabelling(spark):
    rng = random.Random(6)
    links = [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(55)] + [(k, k + 1) for k in range(100, 140)]
    label = {k: k for link in links for k in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long"), scratch_path(spark, "components"))
    found = {r.id: r.component for r in got.collect()}
    assert found == {k: v for k, v in label.items() if any(a != b and k in (a, b) for a, b in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), scratch_path(spark, "components")).count() == 0
