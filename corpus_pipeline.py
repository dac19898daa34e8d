"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function `(spark, docs, sf_dir)`. All stages except the last preserve their input columns, and
each result is checkpointed to Parquet so that no stage recomputes the previous one.

Extra columns pass through, regardless of their names or null values. Texts are never truncated, ties are broken
by the smallest `doc_id` (nulls last), and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    length,
    lit,
    regexp_substr,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.frames import checkpoint_to_parquet, sanitize_text
from tillroll.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tillroll.llm.jobs import compute_piece_checksums, read_corpus_table
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.quality_rules import drop_low_quality, fit_insult_lexicon
from tillroll.llm.text_signals import INSULTS
from tillroll.sources.folders import exists
from tillroll.sources.tables import table_path

# Matches the minimum word count in the quality rules' base check; shorter texts are not worth keeping.
MIN_WORDS = 10
NEAR_DUPLICATE_OPTIONS = {"width": 5, "percent": 80}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, abusive, null and empty texts using the quality rules. Duplicate rows are kept.

    If `sf_dir` has a `labels` table, it is used to learn additional abusive terms in the corpus's own languages.
    """
    insults = INSULTS
    if exists(spark, table_path(sf_dir, "labels")):
        insults = [
            *insults,
            *fit_insult_lexicon(docs, read_corpus_table(spark, sf_dir, "labels")),
        ]
    return drop_low_quality(docs, insults=insults)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, update `n_chars`, and drop documents that fall below `MIN_WORDS` as a result.

    Documents with no removed lines, including null and empty ones, are unchanged. Duplicate rows get the same result.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("given"))
    )
    has_removed_lines = size("removed_lines") > 0
    updated_row = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars",
            when(has_removed_lines, text_length).otherwise(col("given.n_chars")),
        )
    has_min_words = col("text").rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")
    return (
        deduped_df.filter(~has_removed_lines | has_min_words)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _restore_original_text(docs: DataFrame, source_df: DataFrame) -> DataFrame:
    """Look up the original `doc_id` and `text` of each document in `source_df`.

    A source row matches only if its id is unique and its text contains the document's first non-blank line.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    first_line = regexp_substr(sanitize_text(), lit(r"(?md)^[^\S\n]*+\S.*"))
    fingerprints_df = docs.select(
        doc_id, xxhash64(first_line).alias("first_line")
    ).dropDuplicates(["doc_id"])
    fingerprints_df = checkpoint_to_parquet(
        fingerprints_df.join(
            source_df.groupBy(doc_id).count().filter("count = 1"), "doc_id", "left_semi"
        ),
        "marks",
    )
    line_hashes = transform(split(sanitize_text(), "\n"), lambda line: xxhash64(line))
    # The fingerprints grow with the corpus, so force a sort-merge join instead of a broadcast.
    joined_df = source_df.select(doc_id, "text").join(
        fingerprints_df.hint("merge"), "doc_id"
    )
    return joined_df.filter(array_contains(line_hashes, col("first_line")))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document per near-duplicate cluster and one copy of duplicate rows. Texts with no words are kept.

    Line deduplication has already removed the shared lines that identify a near duplicate, so the remaining
    documents are compared again using their original text from the `documents` table. A document whose id is null,
    missing from that table or not unique in it is compared on its current text only.
    """
    deduped_df = drop_near_duplicates(docs, **NEAR_DUPLICATE_OPTIONS)
    if not exists(spark, table_path(sf_dir, "documents")):
        return deduped_df
    originals_df = _restore_original_text(
        deduped_df, read_corpus_table(spark, sf_dir, "documents")
    )
    duplicate_ids_df = checkpoint_to_parquet(
        cluster_near_duplicates(originals_df, **NEAR_DUPLICATE_OPTIONS)
        .filter("NOT is_first")
        .select("doc_id"),
        "remnants",
    )
    return deduped_df.join(
        duplicate_ids_df,
        deduped_df["doc_id"].cast("long") == duplicate_ids_df["doc_id"],
        "left_anti",
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences, one output row per piece. A null or empty text yields only its EOS token."""
    return compute_piece_checksums(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("jaccard_join", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
