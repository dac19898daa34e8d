import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_prose,
    table,
)
from tillroll.llm.frames import checkpoint_to_parquet

OUTPUT_SCHEMA = (
    "doc_id long, text string, n_chars long, given string, removed_lines string"
)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    rng = random.Random(16)
    single_line_text = generate_prose(rng, 20).replace("\n", " ")
    benchmark_text = generate_prose(rng, 3)
    boilerplate = generate_prose(rng, 1)
    table(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rows = make_edge_case_documents() + [
        (70, "buy### now$$$ " * 40),
        (71, f"{generate_prose(rng, 6)}\n{boilerplate}"),
        (72, f"{boilerplate}\n{generate_prose(rng, 6)}"),
        (73, single_line_text),
        (74, single_line_text + " With a further ending."),
        (75, f"{generate_prose(rng, 6)}\n{benchmark_text}"),
        (76, multiline_text := generate_prose(rng, 40)),
        (77, multiline_text.replace(" the ", " quite another ", 3)),
        (78, f"{boilerplate}\nAnd the rest of it."),
    ]
    docs_df = table(
        spark,
        [(*row, len(row[1] or ""), None, "mine") for row in rows],
        OUTPUT_SCHEMA,
        clashing=True,
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected_dtypes = docs_df.dtypes
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs_df = docs_df.collect(), checkpoint_to_parquet(
            stage(spark, docs_df, str(tmp_path)), name
        )
        assert docs_df.dtypes == expected_dtypes
        dropped_ids_by_stage.append(
            Counter(row.doc_id for row in input_rows)
            - Counter(row.doc_id for row in docs_df.collect())
        )
    assert dropped_ids_by_stage == [
        Counter(ids)
        for ids in ([1, 2, 3, None, 8, 9, 70], [7, None, 78], [4, 74, 77], [75])
    ]
    output_rows = docs_df.collect()
    assert preserves_conflicting_columns(output_rows) and all(
        (row.n_chars, row.removed_lines) == (len(row.text), "mine")
        for row in output_rows
    )
    assert [row.doc_id for row in output_rows if boilerplate in row.text] == [71]
    first_pieces = (
        corpus_pipeline.pack(spark, docs_df, str(tmp_path))
        .filter("start = 0")
        .collect()
    )
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row.doc_id for row in output_rows
    )


def test_line_dedup_drops_duplicate_document_including_short_lines(spark, tiny_dir):
    text = f"Home\n{generate_prose(random.Random(17), 3)}\nThe end."
    deduplicated_df = corpus_pipeline.strip_repeated_lines(
        spark, table(spark, [(1, text), (2, text)]), tiny_dir
    )
    assert [tuple(row) for row in deduplicated_df.collect()] == [(1, text)]


def test_null_and_empty_texts_pass_through_stages_after_quality_filter(spark, tiny_dir):
    docs_df = table(
        spark, [(1, None, None, None, None), (2, "", 0, None, None)], OUTPUT_SCHEMA
    )
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert sorted(stage(spark, docs_df, tiny_dir).collect()) == docs_df.collect()


def test_empty_input_produces_no_pieces(spark, tmp_path):
    table(spark, [], OUTPUT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
