from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tasteflow.llm.grouping import assign_tiles, union_find
from tests.llm.support import reference_connected_components, table


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_union_find_matches_reference_connected_components(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(union_find(30, left, right))
    ) == reference_connected_components(range(30), edges)


def test_tiles_are_bounded_and_cover_every_pair_with_a_non_core_member(spark):
    groups = {
        1: (range(300), range(300, 325)),
        2: (range(400, 403), range(403, 405)),
        3: (range(500, 600), ()),
    }
    rows = [
        (group, key, key in core, 0.1)
        for group, (core, non_core) in groups.items()
        for key in (*core, *non_core)
    ]
    assignments = assign_tiles(
        table(spark, rows, "group bigint, id bigint, in_core boolean, load double")
    )
    tiles = [
        sorted(ids)
        for _, ids in assignments.groupBy("tile").agg(F.collect_list("id")).collect()
    ]
    covered_pairs = {pair for ids in tiles for pair in combinations(ids, 2)}
    for core, non_core in groups.values():
        assert covered_pairs >= {
            pair for pair in combinations([*core, *non_core], 2) if pair[1] in non_core
        }
    tile_counts = Counter(key for ids in tiles for key in ids)
    assert max(map(len, tiles)) < 40 and (
        tile_counts[0],
        tile_counts[400],
        tile_counts[500],
    ) == (3, 1, 0)
