import random
from itertools import pairwise

import pytest

from crawlweave.llm.clusters import connected_components
from tests.llm.brute_force import label_components
from tests.llm.samples import make_df


@pytest.mark.parametrize("task_links", [100, 10_000])
def test_components_are_independent_of_edges_per_task(spark, task_links):
    ids = random.Random(1).sample(range(-(2**62), 2**62 - 1), 1500)
    chain = pairwise(ids[:600])
    star = ((ids[600], leaf) for leaf in ids[601:1100])
    edges = [*chain, *star, *zip(ids[1100:1300], ids[1300:])] * 2
    components = connected_components(
        make_df(spark, edges, "source long, destination long"), task_links
    )
    assert sorted(components.collect()) == sorted(label_components(edges).items())
