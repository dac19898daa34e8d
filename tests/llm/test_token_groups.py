import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.token_groups import (
    Sets,
    find_group_edges,
    filter_candidate_queries,
    find_group_roots,
)

TOKEN_SETS_STRATEGY = st.lists(
    st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=8
)
PERCENT_STRATEGY = st.integers(30, 100)


def build_sets(token_sets, first_id=0):
    sizes = np.array([len(tokens) for tokens in token_sets])
    return Sets(
        np.arange(len(token_sets)) + first_id,
        sizes,
        sizes,
        np.concatenate([list(tokens) for tokens in token_sets]),
    )


def find_similar_pairs(queries, members, threshold_percent, first_member_id=0):
    return [
        (query_id, member_id)
        for query_id, query in enumerate(queries)
        for member_id, member in enumerate(members, first_member_id)
        if 100 * len(query & member) >= threshold_percent * len(query | member)
    ]


def find_components(edges):
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if component.intersection(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def test_candidate_filter_prunes_queries_with_low_overlap_with_group_union():
    queries = build_sets([range(10), range(2, 12), range(3, 13), range(5)])
    assert filter_candidate_queries(
        queries, np.arange(10), least_size=8, percent=80
    ).ids.tolist() == [0, 1]


@settings(deadline=None, database=None)
@given(TOKEN_SETS_STRATEGY, TOKEN_SETS_STRATEGY, PERCENT_STRATEGY)
def test_candidate_filter_preserves_connected_components(queries, members, percent):
    group = build_sets(members, first_id=100)
    candidates = filter_candidate_queries(
        build_sets(queries), np.unique(group.tokens), group.sizes.min(), percent
    )
    assert find_components(
        find_group_edges(candidates, group, percent)
    ) == find_components(find_similar_pairs(queries, members, percent, 100))


@settings(deadline=None, database=None)
@given(TOKEN_SETS_STRATEGY, PERCENT_STRATEGY)
def test_members_share_a_root_iff_connected(members, percent):
    roots = find_group_roots(
        build_sets(members),
        np.ones(len(members), bool),
        np.arange(len(members)),
        percent,
    )
    assert find_components(enumerate(roots)) == find_components(
        find_similar_pairs(members, members, percent)
    )


def test_non_member_connects_transitively_to_members_but_not_to_other_non_members():
    sets = build_sets(
        [range(50, 60), range(10), range(10), range(1, 11), range(2, 12), range(30, 40)]
    )
    is_member = np.array([False, False, False, True, True, True])
    assert find_group_roots(sets, is_member, np.arange(6), 80).tolist() == [
        0,
        1,
        2,
        1,
        1,
        5,
    ]
