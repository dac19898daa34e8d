"""Bounded Levenshtein distance check for pairs of strings."""


def _common_prefix_length(first: str, second: str) -> int:
    """Return the common prefix length, using binary search to compare whole slices instead of single characters."""
    low, high = 0, min(len(first), len(second))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if first[low:mid] == second[low:mid] else (low, mid - 1)
    return low


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the strings differ by at most `max_edits` code point insertions, deletions and substitutions.

    Uses Myers's bit-parallel algorithm with Hyyrö's diagonal band (2003). Each column of the dynamic programming
    matrix is stored as bit vectors of positive and negative deltas, with one bit for each of the `2 * max_edits + 1`
    diagonals that an alignment within the bound can use.
    """
    shorter, longer = sorted((first, second), key=len)
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    for _ in ("from the front", "from the back"):
        prefix_length = _common_prefix_length(shorter, longer)
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]

    top_bit = 2 * max_edits
    band_mask = (1 << 2 * max_edits + 1) - 1
    target_bit = 1 << max_edits + distance
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each character to its position bitmask within the band and the column where that mask was last updated.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(shorter)):
        if column + max_edits < len(longer):
            bits, last_column = char_masks.get(longer[column + max_edits], (0, column))
            char_masks[longer[column + max_edits]] = (
                bits >> column - last_column | 1 << top_bit,
                column,
            )
        if column < 0:
            continue
        bits, last_column = char_masks.get(shorter[column], (0, column))
        match_mask = bits >> column - last_column
        diag_zero = (
            (match_mask & vert_pos) + vert_pos ^ vert_pos | match_mask | vert_neg
        ) & band_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & band_mask
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
        distance += not diag_zero & target_bit
        if distance > max_edits:
            return False
    return True
