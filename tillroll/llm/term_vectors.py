"""Exact term counts per source, aggregated from the sparse document vectors of per-language `CountVectorizer`s.

A fitted vectorizer holds its vocabulary on the driver and broadcasts it, and the vocabulary grows with the corpus.
To bound its size, each language's distinct term count is estimated first and the terms are hash-partitioned across
enough vectorizers to keep each one small. Terms are filtered independently of each other, so the combined result
matches that of a single vectorizer.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    split,
    unwrap_udt,
)

from tillroll.llm.frames import map_batch_slices, sanitize_text
from tillroll.llm.text_arrays import (
    to_list_array,
    dictionary_encode_values,
    dictionary_encode_words,
    hash_binaries,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    find_word_spans,
)
from tillroll.session import run_concurrently
from tillroll.sources.folders import make_folder, remove_own_folder, new_scratch_path

# Target number of distinct terms per vectorizer, before filtering. A long term counts once per `_TERM_BYTES`.
TERMS_PER_VECTORIZER = 1_000_000
_TERM_BYTES = 32

_TERM_SHARD_SCHEMA = "source string, terms string, vectorizer int, to_fit boolean"
_TERM_COUNT_SCHEMA = "lang string, source string, term_id long, count long"

# A term is a run of ASCII letters and non-ASCII characters. Lowercase A-Z and map ASCII non-letters to a space.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 0x7F else byte | 0x20 if chr(byte).isalpha() else 0x20
        for byte in range(256)
    ],
    "u1",
)


class TermCounts(NamedTuple):
    """Nonzero counts per (`lang`, `source`, `term_id`), and a lookup table from `term_id` to `term`."""

    counts: DataFrame
    terms: DataFrame


def select_grouped_texts(documents: DataFrame) -> DataFrame:
    """Select `lang`, `source` and `text`, replacing nulls with empty strings."""
    return documents.select(
        *(sanitize_text(name).alias(name) for name in ("lang", "source", "text"))
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the term index and document index of each occurrence."""
    data, offsets = to_byte_buffer(texts)
    folded = _CASE_FOLD_TABLE[data]
    starts, ends, term_offsets = find_word_spans(folded, offsets)
    return *dictionary_encode_words(folded, starts, ends), np.repeat(
        np.arange(len(texts)), np.diff(term_offsets)
    )


def _hash_terms(batch: pa.RecordBatch) -> dict:
    (terms, term_indices, doc_indices), (langs, lang_indices) = _tokenize(
        batch["text"]
    ), dictionary_encode_values(batch["lang"])
    lang_term_pairs = np.sort(
        pc.unique(
            lang_indices[doc_indices].astype(np.int64) << 32 | term_indices
        ).to_numpy()
    )
    pair_term_indices = lang_term_pairs & 0xFFFFFFFF
    weights = 1 + pc.binary_length(terms).to_numpy()[pair_term_indices] // _TERM_BYTES
    hashes = concat_ranges(
        (hash_binaries(terms) >> 2).astype(np.int64)[pair_term_indices], weights
    )
    lang_offsets = np.searchsorted(lang_term_pairs >> 32, np.arange(len(langs) + 1))
    return {
        "lang": langs,
        "hashes": to_list_array(hashes, lengths_to_offsets(weights)[lang_offsets]),
    }


def _assign_vectorizers(texts: DataFrame) -> dict[str, range]:
    """Map each language to the range of vectorizer ids that its terms are sharded across."""
    hashes = map_batch_slices(
        texts.drop("source"), _hash_terms, "lang string, hashes array<long>"
    )
    vocab_sizes = (
        hashes.select("lang", explode("hashes"))
        .groupBy("lang")
        .agg(approx_count_distinct("col"))
        .collect()
    )
    offsets = lengths_to_offsets(
        [1 + size // TERMS_PER_VECTORIZER for _, size in vocab_sizes]
    ).tolist()
    return {
        lang: range(offsets[i], offsets[i + 1])
        for i, (lang, _) in enumerate(vocab_sizes)
    }


def _shard_terms(
    batch: pa.RecordBatch, vectorizers: Mapping[str, range], least_documents: int
) -> dict:
    """Return one row per document and vectorizer, with the `terms` that hash to that vectorizer joined by spaces.

    Additional rows flagged `to_fit` list each term only for the first `least_documents` documents that contain it,
    per language and batch. That is enough to apply the minimum document frequency exactly, and keeps the fit small.
    """
    batch = batch.sort_by("lang")
    shard_ranges = [
        vectorizers.get(lang, range(0)) for lang in batch["lang"].to_pylist()
    ]
    first_shard, n_shards = np.array(
        [(shard_range.start, len(shard_range)) for shard_range in shard_ranges],
        np.int64,
    ).T

    terms, term_indices, doc_indices = _tokenize(batch["text"])
    postings = np.sort(term_indices.astype(np.int64) << 32 | doc_indices)
    postings = postings[np.diff(postings, prepend=-1) > 0]
    term_lang_keys = postings >> 32 << 32 | first_shard[postings & 0xFFFFFFFF]
    fit_postings = postings[
        term_lang_keys
        != np.append(np.full(least_documents, -1), term_lang_keys)[: len(postings)]
    ]
    to_fit = np.repeat([0, 1], [len(term_indices), len(fit_postings)])
    term_indices = np.append(term_indices, fit_postings >> 32)
    doc_indices = np.append(doc_indices, fit_postings & 0xFFFFFFFF)

    vectorizer_ids = (
        first_shard[doc_indices]
        + (hash_binaries(terms) >> 32).astype(np.int64)[term_indices]
        % n_shards[doc_indices]
    )
    keys = doc_indices << 32 | to_fit << 31 | vectorizer_ids
    order = np.argsort(keys, kind="stable")
    row_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    row_keys = keys[order[row_starts]]
    term_lists = to_list_array(
        terms.cast(pa.string()).take(term_indices[order]),
        np.append(row_starts, len(keys)),
    )
    return {
        "source": batch["source"].take(row_keys >> 32),
        "terms": pc.binary_join(term_lists, " "),
        "vectorizer": row_keys & 0x7FFFFFFF,
        "to_fit": (row_keys >> 31 & 1) == 1,
    }


def sum_sparse_vectors(vectors: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the sparse `features` vectors per group, returning one row per group and `index` with its `count`.

    `Summarizer.sum` would keep a dense vector per group and derive the sum from a floating-point mean; this is exact.
    """
    vector = unwrap_udt(col("features"))
    entries = inline(arrays_zip(vector["indices"], vector["values"])).alias(
        "index", "count"
    )
    return (
        vectors.select(*group_cols, entries)
        .groupBy(*group_cols, "index")
        .agg(expr("sum(bigint(count)) AS count"))
    )


def _write_counts(
    shards: DataFrame, lang: str, number: int, least_documents: int, folder: str
) -> None:
    texts = shards.filter(f"vectorizer = {number}").select(
        "source", "to_fit", split("terms", " ").alias("terms")
    )
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="features",
        minDF=least_documents,
        vocabSize=2**31 - 1,
    )
    model = vectorizer.fit(texts.filter("to_fit"))
    if vocabulary := model.vocabulary:
        term_id = (col("index").cast("long") + (number << 32)).alias("term_id")
        terms = shards.sparkSession.createDataFrame(pa.table({"terms": [vocabulary]}))
        terms = terms.select(posexplode("terms").alias("index", "term")).select(
            term_id, "term"
        )
        counts = sum_sparse_vectors(
            model.transform(texts.filter("NOT to_fit")), "source"
        )
        counts = counts.select(lit(lang).alias("lang"), "source", term_id, "count")
        run_concurrently(
            shards.sparkSession,
            lambda: terms.write.parquet(f"{folder}/terms/{number}"),
            lambda: counts.write.parquet(f"{folder}/counts/{number}"),
        )


def term_counts(documents: DataFrame, least_documents: int = 3) -> TermCounts:
    """Count terms per language and source, keeping those found in at least `least_documents` rows of their language.

    Null texts, languages and sources are treated as empty strings, and texts are never truncated. Duplicate rows
    are all counted, and other columns are ignored. Empty input gives an empty result. Runs a few Spark jobs per
    language.
    """
    if least_documents < 1:
        raise ValueError("a term must be asked to lie in at least one document")
    spark = documents.sparkSession
    texts = select_grouped_texts(documents)
    vectorizers = _assign_vectorizers(texts)
    shards = map_batch_slices(
        texts,
        partial(_shard_terms, vectorizers=vectorizers, least_documents=least_documents),
        _TERM_SHARD_SCHEMA,
    )
    staging_path = new_scratch_path(spark, "terms")
    output_path = new_scratch_path(spark, "term-counts")
    try:
        shards.write.partitionBy("vectorizer", "to_fit").parquet(staging_path)
        shards = spark.read.schema(_TERM_SHARD_SCHEMA).parquet(staging_path)
        for lang, vectorizer_ids in vectorizers.items():
            for vectorizer_id in vectorizer_ids:
                _write_counts(shards, lang, vectorizer_id, least_documents, output_path)
                # Spark only frees a model's broadcast and the shuffle files from its fit after JVM garbage collection.
                spark._jvm.System.gc()
    finally:
        remove_own_folder(spark, staging_path)

    def read_output(name: str, schema: str) -> DataFrame:
        make_folder(spark, f"{output_path}/{name}")
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(f"{output_path}/{name}")
        )

    return TermCounts(
        read_output("counts", _TERM_COUNT_SCHEMA),
        read_output("terms", "term_id long, term string"),
    )
