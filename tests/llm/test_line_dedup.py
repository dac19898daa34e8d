import random

import pytest

from tests.compare import to_multiset
from tests.llm.corpora import (
    sort_distinct_by_id,
    preserves_conflicting_columns,
    make_edge_case_documents,
    table,
)
from tillroll.llm import line_dedup
from tillroll.llm.edit_distance import is_within_edit_distance
from tillroll.llm.line_dedup import remove_repeated_lines


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def is_near_duplicate(left, right, max_edits, chars_per_edit=10):
    allowed_edits = min(max_edits, (min(len(left), len(right)) - 1) // chars_per_edit)
    return allowed_edits >= 0 and is_within_edit_distance(left, right, allowed_edits)


def test_banded_edit_distance_matches_full_levenshtein():
    rng = random.Random(9)
    for _ in range(4000):
        left = "".join(rng.choices("abé", k=rng.randint(0, 14)))
        right = apply_random_edits(rng, left, rng.randint(0, 6), "abé")
        max_edits = rng.randint(0, 4)
        assert is_within_edit_distance(left, right, max_edits) == (
            distance(left, right) <= max_edits
        ), (left, right, max_edits)


@pytest.mark.parametrize(("edits", "block"), [(1, 500), (2, 4), (3, 500)])
def test_removed_lines_match_all_pairs_comparison(spark, monkeypatch, edits, block):
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", block)
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("abcdé🙂", k=length)) for length in range(14, 76, 2)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5), "abc")
        for _ in range(500)
    ]
    rows = [(i, "\n".join(lines[5 * i : 5 * i + 5])) for i in range(100)]
    seen_lines, expected = [], []
    for doc_id, text in rows:
        unique_lines = []
        for line in text.split("\n"):
            if not any(is_near_duplicate(other, line, edits) for other in seen_lines):
                unique_lines.append(line)
            seen_lines.append(line)
        expected.append((doc_id, "\n".join(unique_lines)))
    assert to_multiset(
        remove_repeated_lines(table(spark, rows[::-1]), edits).select("doc_id", "text")
    ) == to_multiset(expected)


def get_removed_ids(spark, lines, max_edits=2):
    deduped_df = remove_repeated_lines(
        table(spark, list(enumerate(lines))), max_edits, chars_per_edit=2
    )
    return sorted(row.doc_id for row in deduped_df.filter("text = ''").collect())


def test_removes_short_duplicate_lines_and_keeps_blank_lines(spark):
    rows = [
        (1, "Top\n\n}\nok\nShare this\n }"),
        (2, "Top\n \n{\nok\nno\n\nShare thus!\nTops\nTin"),
    ]
    deduped_df = remove_repeated_lines(table(spark, rows), chars_per_edit=2).select(
        "doc_id", "text"
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(1, "Top\n\n}\nok\nShare this"), (2, " \n{\nno\n\nTin")]
    )


def test_short_lines_match_all_pairs_comparison_with_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 12)
    monkeypatch.setattr(line_dedup, "FEW_BLOCKS", 1)
    rng = random.Random(12)
    lines = ["".join(rng.choices("abcdé🙂", k=rng.randint(1, 15))) for _ in range(400)]
    lines += [
        apply_random_edits(rng, line, rng.randint(0, 3), "axy") or line
        for line in lines[:200]
    ]
    rng.shuffle(lines)
    expected = [
        n
        for n, line in enumerate(lines)
        if any(is_near_duplicate(other, line, 2, 2) for other in lines[:n])
    ]
    assert 100 < len(expected) < 500 and get_removed_ids(spark, lines) == expected


@pytest.mark.parametrize("edits", [1, 2])
def test_splitting_skewed_keys_misses_no_duplicates(spark, monkeypatch, edits):
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 12)
    monkeypatch.setattr(line_dedup, "FEW_BLOCKS", 1)
    rng = random.Random(edits)

    def generate_slot_value():
        return "".join(rng.choices("abcdefghé🙂", k=rng.randint(0, 7)))

    templates = [
        "Parcel {} has left our store",
        "{} is the middle of this line {}",
        "aaaaaaaaaaaaaaaaaaaaaaaa{}",
    ]
    lines = [
        rng.choice(templates).format(generate_slot_value(), generate_slot_value())
        for _ in range(250)
    ]
    lines += [
        apply_random_edits(rng, line, rng.randint(1, 4), "axy").strip()
        for line in lines[:150]
    ]
    lines = [line.strip() for line in rng.sample(lines, len(lines))]
    expected = [
        n
        for n, line in enumerate(lines)
        if any(is_within_edit_distance(other, line, edits) for other in lines[:n])
    ]
    assert 50 < len(expected) < 350 and get_removed_ids(spark, lines, edits) == expected


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    tiled_row_counts = []
    original_tiles = line_dedup._tiles
    monkeypatch.setattr(
        line_dedup,
        "_tiles",
        lambda lines_df: tiled_row_counts.append(original_tiles(lines_df).count())
        or original_tiles(lines_df),
    )
    rng = random.Random(11)
    lines = [
        f"This page was served under the reference {rng.getrandbits(96):024x}."
        for _ in range(20_000)
    ]
    assert get_removed_ids(spark, [*lines, lines[7][:-9] + lines[7][-7:]]) == [20_000]
    assert tiled_row_counts[0] < len(lines)


def test_similar_short_numeric_or_code_lines_are_not_duplicates(spark):
    distinct_text = "Year 2019: 120\nYear 2020: 120\nYear 2021: 125\nx = 1;\ny = 2;\nAll rights reserved, 2019."
    deduped_df = remove_repeated_lines(
        table(spark, [(1, f"{distinct_text}\nx = 1;\nAll rights reserved, 2020.")])
    )
    assert deduped_df.first().text == distinct_text


def test_tiling_scales_linearly_for_numbered_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 40)
    monkeypatch.setattr(line_dedup, "FEW_BLOCKS", 1)
    block_counts = []
    original_tiles = line_dedup._tiles
    monkeypatch.setattr(
        line_dedup,
        "_tiles",
        lambda lines_df: block_counts.append(to_multiset(lines_df.select("blocks")))
        or original_tiles(lines_df),
    )
    lines = [
        f"Your parcel has the number {n}"
        for n in random.Random(13).sample(range(10**5, 10**6), 1000)
    ]
    expected = [
        n
        for n, line in enumerate(lines)
        if any(is_within_edit_distance(other[-6:], line[-6:], 2) for other in lines[:n])
    ]
    assert get_removed_ids(spark, lines) == expected
    # Every key fits in a single block, so no line is replicated across tiles.
    assert set(block_counts[0]) == {(1,)}


def test_duplicate_rows_are_not_deduplicated_against_each_other(spark):
    prefix = "Both lines begin with these same words, "
    rows = [(1, f"{prefix}and one goes on like this.")] * 2 + [
        (2, f"{prefix}but the other quite differs")
    ]
    assert to_multiset(
        remove_repeated_lines(table(spark, rows)).select("doc_id", "text")
    ) == to_multiset(rows)


def test_handles_edge_cases_and_empty_table(spark):
    long_line = "".join(random.Random(10).choices("abcdefgh", k=200_000))
    rows = make_edge_case_documents() + [
        (50, f"{long_line}\n\nshort\nshort"),
        (51, f"kept\n  x{long_line[:-1]}\r\nshort"),
    ]
    deduped_rows = remove_repeated_lines(table(spark, rows, clashing=True)).collect()
    assert len(deduped_rows) == len(rows) and preserves_conflicting_columns(
        deduped_rows
    )
    assert all(
        (row.doc_id, row.text) in rows for row in deduped_rows if not row.removed_lines
    )
    changed_rows = [(row.doc_id, row.text) for row in deduped_rows if row.removed_lines]
    assert sort_distinct_by_id(changed_rows) == [
        (7, ""),
        (50, f"{long_line}\n\nshort"),
        (51, "kept"),
        (None, ""),
    ]
    assert remove_repeated_lines(table(spark, [])).collect() == []
