"""Tests for benchmark decontamination. All questions and their reworded variants are synthetic."""

import random
import re

from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_prose,
    table,
)
from tillroll.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
    find_matching_windows,
)
from tillroll.llm.item_templates import item_windows
from tillroll.llm.jobs import contamination_flags, read_corpus_table

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to the mill and meets {} at the gate. Then {} carries {} sacks for {} and walks the {} {} back."
    " How far has {} gone with the sacks?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 12, "miles", "Boris", "Ada", "three", "Boris", 12, "miles", "Ada"
)


def leaks(spark, texts, items=((1, ORIGINAL_QUESTION),)):
    rng = random.Random(5)
    rows = [
        (doc_id, f"{generate_prose(rng, 3)} {text} {generate_prose(rng, 3)}")
        for doc_id, text in enumerate(texts)
    ]
    leak_rows = find_leaks(
        table(spark, rows), table(spark, list(items), ITEMS_SCHEMA)
    ).collect()
    return {row.doc_id: row.reworded for row in leak_rows}


def test_detects_copies_and_consistent_rewordings(spark):
    texts = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper(),
        ORIGINAL_QUESTION.lower().replace(" ", " \n"),
        QUESTION_TEMPLATE.format(
            "Émile", "7.5", "km", "Noor", "Émile", 40, "Noor", "7.5", "km", "Émile"
        ),
        " ".join(ORIGINAL_QUESTION.split()[4:20]),
        ORIGINAL_QUESTION.replace("carries", "gladly carries"),
        QUESTION_TEMPLATE.format(
            "Sam", 3, "km", "Eva", "Sam", 9, "Eva", 3, "km", "Sam"
        ).lower(),
        QUESTION_TEMPLATE.format("A", 3, "km", "B", "A", 9, "B", 3, "km", "A"),
    ]
    assert leaks(spark, texts) == {
        0: False,
        1: False,
        2: False,
        3: True,
        4: False,
        5: False,
        6: True,
        7: True,
    }


def test_ignores_inconsistent_slots_and_short_overlaps(spark):
    texts = [
        QUESTION_TEMPLATE.format(
            "Cy", 1, "km", "Dee", "Eli", 2, "Fay", 3, "feet", "Gus"
        ),
        " ".join(ORIGINAL_QUESTION.split()[4:14]),
        "Ada Boris 12 miles " * 10,
    ]
    assert leaks(spark, texts) == {}


def test_detects_consistent_rewording_of_slot_heavy_question(spark):
    template = "{} runs {} km in {} {} and {} runs {} km in {} {}. Who is faster?"
    items = [(1, template.format("Tom", 5, 20, "minutes", "Ann", 8, 30, "minutes"))]
    items += [
        (
            2,
            template.format("Tom", 5, 5, "days", "Tom", 5, 5, "days").replace(
                "runs", "rows"
            ),
        )
    ]
    texts = [
        template.format("Sam", 6, 25, "minutes", "Eva", 9, 35, "minutes"),
        template.format("Sam", 6, 6, "hours", "Sam", 6, 6, "hours").replace(
            "runs", "rows"
        ),
        template.format("Sam", 6, 25, "hours", "Eva", 9, 35, "weeks").replace(
            "runs", "rows"
        ),
    ]
    assert leaks(spark, texts, items) == {0: True, 1: True}


def test_slot_only_items_match_verbatim_and_short_items_match_in_full(spark):
    items = [
        (1, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
        (2, "where does the old mill road cross the river"),
        (3, "a b"),
    ]
    texts = [items[0][1], "9 8 7 6 5 4 3 2 1 0 9 8 7 6", items[1][1], items[2][1]]
    assert leaks(spark, texts, items) == {0: False, 2: False, 3: False}


def test_short_items_require_full_match_and_only_conclusive_leaks_are_dropped(spark):
    items = [
        (1, "What is the capital of Australia?"),
        (2, "Yes"),
        (3, "What is 15% of 80 dollars?"),
        (4, "?!"),
    ]
    texts = [
        "Quiz: What is the capital of Australia? Canberra.",
        "What Is The\nCapital Of AUSTRALIA",
        "He said yes, and went home.",
        "What is 25% of 60 euros?",
        "what is the capital of france?!",
        "the capital of Australia",
        "What is the capital of",
    ]
    docs_df, items = table(spark, list(enumerate(texts))), table(
        spark, items, ITEMS_SCHEMA
    )
    leaks_df = find_leaks(docs_df, items).select(
        "doc_id", "item_id", "reworded", "evidence", "conclusive"
    )
    assert sorted(leaks_df.collect()) == [
        (0, 1, False, 6, True),
        (1, 1, False, 6, True),
        (2, 2, False, 1, False),
        (3, 3, True, 5.5, True),
        (4, 1, True, 5, True),
    ]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, items).collect()
    ) == [2, 5, 6]


def test_number_sequences_match_only_when_identical_or_sharing_words(spark):
    rng = random.Random(1)

    def generate_numbers(count):
        return " ".join(str(rng.randrange(10**6)) for _ in range(count))

    items = [(item_id, generate_numbers(30)) for item_id in range(100)] + [
        (100, f"what is the sum of {generate_numbers(30)}")
    ]
    docs_df = table(
        spark,
        [
            (1, generate_numbers(2000)),
            (2, f"what is the sum of {generate_numbers(30)}"),
        ],
    )
    matches = find_matching_windows(
        docs_df, item_windows(table(spark, items, ITEMS_SCHEMA), 8, 5)
    ).collect()
    assert {(row.doc_id, row.item_id) for row in matches} == {(2, 100)} and len(
        matches
    ) < 20
    assert max(len(row.words) for row in matches) >= 13


def reference_matched_tokens(item, text):
    """Count an item's matched tokens by brute force, trying every window at every offset in the text."""
    item_tokens = item.lower().split()
    doc_tokens = text.lower().split()
    slot_types = [
        "name" if token.istitle() else "number" if token.isdigit() else None
        for token in item.split()
    ]
    literal_positions = [
        pos for pos, slot_type in enumerate(slot_types) if not slot_type
    ]
    starts = range(max(len(item_tokens) - 8, 0) + 1)
    windows = []
    for start in (
        starts
        if literal_positions
        and len(literal_positions) + slot_types.count("number") / 2 >= 5
        else ()
    ):
        begin, end = start, min(start + 8, len(item_tokens))
        while sum(begin <= pos < end for pos in literal_positions) < min(
            4, len(literal_positions)
        ):
            begin, end = (
                (begin, end + 1) if end <= literal_positions[-1] else (begin - 1, end)
            )
        if any(start - 8 <= pos < start + 16 for pos in literal_positions):
            windows.append(range(begin, end))
    matched = set()
    for offset in range(-len(item_tokens), len(doc_tokens)):
        aligned = {
            pos: doc_tokens[pos + offset]
            for pos in range(len(item_tokens))
            if 0 <= pos + offset < len(doc_tokens)
        }
        exact_matches = {pos for pos in aligned if aligned[pos] == item_tokens[pos]}
        template_matches = exact_matches | {
            pos
            for pos in aligned
            if slot_types[pos] == "name" or (slot_types[pos] and aligned[pos].isdigit())
        }
        ngram_windows = [
            range(start, min(start + 8, len(item_tokens))) for start in starts
        ]
        verbatim = {
            pos
            for window in ngram_windows + windows
            if exact_matches.issuperset(window)
            for pos in window
        }
        covered = verbatim | {
            pos
            for window in windows
            if template_matches.issuperset(window)
            for pos in window
        }
        substitutions = {
            (item_tokens[pos], aligned[pos]) for pos in covered if slot_types[pos]
        }
        matched |= (
            covered
            if len(dict(substitutions)) >= 0.75 * len(substitutions)
            else verbatim
        )
    return len(matched) if len(matched) >= min(13, len(item_tokens)) else 0


def test_leaks_match_brute_force_search(spark):
    rng = random.Random(6)
    vocabularies = [
        ["mill", "gate", "sack", "road", "ox"],
        ["Ada", "Bo", "Cy"],
        ["1", "2", "30"],
    ]

    def generate_tokens(count, slot_ratio):
        return [
            rng.choice(
                rng.choices(
                    vocabularies, [1 - slot_ratio, slot_ratio / 2, slot_ratio / 2]
                )[0]
            )
            for _ in range(count)
        ]

    def perturb_token(token):
        if rng.random() < 0.04:
            return " ".join(generate_tokens(rng.randint(0, 2), 0.3))
        return (
            token
            if token.islower() or rng.random() < 0.9
            else "9" if token.isdigit() else "dee"
        )

    items = [
        " ".join(generate_tokens(rng.randint(3, 40), rng.choice([0.1, 0.4, 0.85])))
        for _ in range(25)
    ]
    texts = [
        " ".join(
            [
                *generate_tokens(rng.randint(0, 4), 0.3),
                *map(perturb_token, item.split()),
            ]
        )
        for item in items * 3
    ]
    leaks_df = find_leaks(
        table(spark, list(enumerate(texts))),
        table(spark, list(enumerate(items)), ITEMS_SCHEMA),
    )
    expected = [
        (doc_id, item_id, reference_matched_tokens(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    assert sorted(leaks_df.select("doc_id", "item_id", "matched_tokens").collect()) == [
        row for row in expected if row[2]
    ]


def test_handles_edge_cases_in_documents_and_items(spark):
    long_text = make_edge_case_documents()[-1][1]
    rows = make_edge_case_documents() + [
        (30, f"{long_text} {ORIGINAL_QUESTION}"),
        (None, ORIGINAL_QUESTION),
    ]
    rows += [(31, ORIGINAL_QUESTION), (31, ORIGINAL_QUESTION), (31, "clean")]
    items_df = table(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (1, ORIGINAL_QUESTION),
            (None, ORIGINAL_QUESTION),
            (2, None),
            (3, ""),
        ],
        ITEMS_SCHEMA,
        clashing=True,
    )
    flagged_rows = flag_contamination(
        table(spark, rows, clashing=True), items_df
    ).collect()
    assert len(flagged_rows) == len(rows) and preserves_conflicting_columns(
        flagged_rows
    )
    for row in flagged_rows:
        assert (row.contaminated, row.item_ids) == (
            (True, [1]) if ORIGINAL_QUESTION in (row.text or "") else (False, [])
        )
    assert drop_contaminated(table(spark, rows), items_df).count() == len(rows) - 4
    assert drop_contaminated(
        table(spark, rows), table(spark, [], ITEMS_SCHEMA)
    ).count() == len(rows)
    assert flag_contamination(table(spark, []), items_df).collect() == []


def test_full_table_matches_ngram_search_without_python_udfs(spark, small_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in read_corpus_table(spark, small_dir, "benchmark").collect()
        )
    )
    documents = read_corpus_table(spark, small_dir, "documents").collect()
    flags_df = contamination_flags(spark, small_dir)
    assert {row.doc_id for row in flags_df.collect() if row.contaminated} == {
        row.doc_id for row in documents if extract_ngrams(row.text) & benchmark_ngrams
    }
    assert not re.search(
        "Python|Arrow|RDD|NestedLoop",
        flags_df._jdf.queryExecution().executedPlan().toString(),
    )
