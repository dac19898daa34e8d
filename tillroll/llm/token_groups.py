"""Task-level filtering and verification for one group of the token-group matrix.

A query's overlap with the group's token union is an upper bound on its overlap with any member. Queries that would
miss the Jaccard threshold even against the smallest possible set with that overlap are pruned, and only the
remaining candidates are compared with the members.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillroll.llm.text_arrays import lengths_to_offsets, concat_ranges, row_sums


class Sets(NamedTuple):
    """Token sets with their full `sizes`. Only shared `tokens` are stored, as a ragged array with row `lengths`."""

    ids: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    def leading_tokens(
        self, indices: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the first `prefix_lengths` tokens of each set at `indices`, concatenated."""
        return self.tokens[
            concat_ranges(
                lengths_to_offsets(self.lengths)[indices], prefix_lengths[indices]
            )
        ]

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at the given indices."""
        tokens = self.leading_tokens(indices, self.lengths)
        return Sets(
            self.ids[indices], self.sizes[indices], self.lengths[indices], tokens
        )


def _meets_jaccard_threshold(overlap, size, other_size, percent: int):
    return 100 * overlap >= percent * (size + other_size - overlap)


def _token_union(tokens: np.ndarray) -> np.ndarray:
    sorted_tokens = np.sort(tokens)
    return sorted_tokens[np.diff(sorted_tokens, prepend=-1) != 0]


def _project_onto_union(sets: Sets, union: np.ndarray) -> Sets:
    """Drop tokens that are not in `union` and replace the rest with their index in it."""
    positions = np.minimum(np.searchsorted(union, sets.tokens), len(union) - 1)
    in_union = union[positions] == sets.tokens
    return Sets(
        sets.ids,
        sets.sizes,
        row_sums(in_union, lengths_to_offsets(sets.lengths)),
        positions[in_union],
    )


def _passes_similarity_bound(
    queries: Sets, least_size: int, percent: int
) -> np.ndarray:
    """Return a mask of the queries that could match a member with at least `least_size` tokens.

    The queries must already be projected onto the group's union with `_project_onto_union`.
    """
    return _meets_jaccard_threshold(
        queries.lengths, queries.sizes, np.maximum(queries.lengths, least_size), percent
    )


def _matches(query: Sets, members: Sets, union_size: int, percent: int) -> np.ndarray:
    """Return a mask of the members similar to a single query. Both must be projected onto the members' union."""
    in_query = np.zeros(union_size, np.int32)
    in_query[query.tokens] = 1
    overlaps = np.add.reduceat(
        in_query[members.tokens], lengths_to_offsets(members.lengths)[:-1]
    ).astype(np.int64)
    return _meets_jaccard_threshold(overlaps, query.sizes, members.sizes, percent)


def filter_candidate_queries(
    queries: Sets, union: np.ndarray, least_size: int, percent: int
) -> Sets:
    """Return the queries that could match a group, based on its token union and the size of its smallest member."""
    return queries.take(
        np.flatnonzero(
            _passes_similarity_bound(
                _project_onto_union(queries, union), least_size, percent
            )
        )
    )


def find_group_edges(
    queries: Sets, members: Sets, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield enough query-to-member edges to preserve the connected components of the similarity graph."""
    union = _token_union(members.tokens)
    components = np.arange(len(members.ids))
    queries, members = _project_onto_union(queries, union), _project_onto_union(
        members, union
    )
    for query_index, query_id in enumerate(queries.ids):
        matched_roots = np.unique(
            components[
                _matches(queries.take([query_index]), members, len(union), percent)
            ]
        )
        yield from ((query_id, members.ids[root]) for root in matched_roots)
        if len(matched_roots) > 1:
            components[np.isin(components, matched_roots)] = matched_roots[0]


def find_group_roots(
    sets: Sets, is_member: np.ndarray, visit_order: np.ndarray, percent: int
) -> np.ndarray:
    """Return each member's root: the index of the first set in `visit_order` that reaches it via in-group edges.

    Non-members act only as queries. Visited members are not compared with later queries, so a group of
    near-duplicates takes about one pass over its tokens.
    """
    roots = np.arange(len(sets.ids))
    unvisited = np.flatnonzero(is_member)
    union = _token_union(sets.take(unvisited).tokens)
    sets = _project_onto_union(sets, union)
    for root in visit_order[
        _passes_similarity_bound(sets, sets.sizes[unvisited].min(), percent)[
            visit_order
        ]
    ]:
        if roots[root] != root:
            continue
        stack = [root]
        unvisited = unvisited[unvisited != root]
        while stack and len(unvisited):
            is_match = _matches(
                sets.take([stack.pop()]), sets.take(unvisited), len(union), percent
            )
            roots[unvisited[is_match]] = root
            stack.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
    return roots


def split_group_by_lead(
    sets: Sets, membership: dict[str, np.ndarray], percent: int
) -> Iterator[dict]:
    """Split a group's members by the `lead` they are reachable from, which is None if no lead reaches them.

    Each subgroup holds its members, the `roots` they are connected to, and the unions of their tokens and prefixes.
    """
    is_member = membership["is_member"]
    is_lead = membership["is_lead"]
    roots = find_group_roots(
        sets,
        is_member,
        np.lexsort((sets.ids, membership["typicality"], is_lead))[::-1],
        percent,
    )
    leads = np.where(is_lead[roots], roots, -1)
    for lead in set(leads[is_member].tolist()):
        member_indices = np.flatnonzero(is_member & (leads == lead))
        members = sets.take(member_indices)
        yield {
            **members._asdict(),
            "lead": sets.ids[lead] if lead >= 0 else None,
            "roots": sets.ids[roots[member_indices]],
            "union": _token_union(members.tokens),
            "probing": _token_union(
                sets.leading_tokens(member_indices, membership["probing"])
            ),
            "indexed": _token_union(
                sets.leading_tokens(
                    member_indices, np.maximum(membership["indexed"], 0)
                )
            ),
        }
