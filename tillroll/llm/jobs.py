"""Jobs that run each operator on the full `documents` or `pages` table of a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, crc32, lit, size

from tillroll.llm.capture_index import build_capture_index
from tillroll.llm.decontamination import flag_contamination
from tillroll.llm.filter_audit import audit_filters
from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.jaccard_join import cluster_near_duplicates
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality_rules import score_quality
from tillroll.llm.source_divergence import audit_sources
from tillroll.llm.source_mixing import mix_sources
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.url_filter import apply_url_rules, create_rule_table
from tillroll.llm.warc import read_archives, write_archives
from tillroll.sources.folders import new_scratch_path
from tillroll.sources.tables import table_path

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages`, `labels` or `benchmark` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and abuse flags, its main counts and the rules it failed."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(_read_texts(spark, data_dir))
    return scored.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "quality",
        "objected",
        "abusive"
    )


def compute_piece_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences, replacing each piece's token ids with a checksum."""
    pieces = pack_documents(
        documents, _get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return compute_piece_checksums(_read_texts(spark, data_dir), tokenizer_dir)


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    return flag_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def archived_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in `output_dir`, read them back, and index their captures."""
    manifest = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        output_dir or new_scratch_path(spark, "warc"),
    )
    return build_capture_index(read_archives(manifest)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 4,096 tokens."""
    return count_tokens(
        _read_texts(spark, data_dir),
        _get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, returning the remaining text and the removed spans."""
    removed_word_count = aggregate(
        "removed_spans.words", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        (removed_word_count > 0).alias("has_repeats"),
        removed_word_count.alias("n_removed_words"),
        "removed_spans",
        "text",
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by four-word shingles at a Jaccard similarity threshold of 85%."""
    clusters = cluster_near_duplicates(
        _read_texts(spark, data_dir), width=4, percent=85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits of an earlier line, returning the remaining text and the removed line numbers."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_lines",
        "text",
    )


def filter_order_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per language, for all 120 filter orderings."""
    return audit_filters(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )


def mixed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the corpus size, in at most two epochs."""
    mix = mix_sources(
        read_corpus_table(spark, data_dir, "documents"),
        weights=(5, 2, 1),
        share=1.5,
        most_passes=2,
    )
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's word divergence from other sources in its language, and its 200 most distinctive terms."""
    return audit_sources(
        read_corpus_table(spark, data_dir, "documents"),
        least_documents=3,
        most_terms=200,
    )
