"""Read and write text files as numbered lines, supporting any file size and line ending.

LF, CRLF and a lone CR each end a line. Files are read once, in splits, and materialised without a shuffle, so
downstream steps see the same bytes even if a source file is overwritten. A lookup table with one row per split
then maps each line's position within its task to its line number within the file.
"""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
    xxhash64,
)

from tillroll.errors import MissingInputError
from tillroll.operators.control import materialise_with_metrics
from tillroll.session import cached_expressions
from tillroll.sources import folders

# Spark splits on one line separator and this module handles the rest, with the same result for either separator.
# Files above this size are probed for their separator, so that a file with no LF is not read as a single row.
LARGEST_UNPROBED_BYTES = 2**24
_PROBE_SIZE_BYTES = 2**16

BYTE_ORDER_MARK = "\ufeff"
_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?|\n)"

Paths = str | list[str]


def _load_files(
    spark: SparkSession, path: Paths, kind: str, **options: str
) -> DataFrame:
    try:
        return spark.read.load(path, kind, recursiveFileLookup=True, **options)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"there is no file at {path}") from error
        raise


def _normalize_file_uri(uri_column: str = "_metadata.file_path") -> Column:
    """Normalise a file URI by replacing `:///` with `:/`."""
    return replace(col(uri_column), lit(":///"), lit(":/"))


def uri_to_glob_pattern(file_name: str) -> str:
    """Decode a file URI and escape its glob characters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_name))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a directory's files recursively as `file_name` (URI), `name` (relative path), `n_bytes` and `modified`.

    Names starting with `_` or `.` are skipped. Empty files are included, with a null modification time.
    """
    files_df = _load_files(spark, folder, "binaryFile")
    metadata_df = files_df.select(
        _normalize_file_uri(), "length", "modificationTime"
    ).toDF("file_name", "n_bytes", "modified")
    # The scan skips empty files, but `inputFiles()` includes them.
    uris_df = spark.range(1).select(
        explode(split(lit("\n".join(files_df.inputFiles())), "\n")).alias("uri")
    )
    depth = len(re.findall(r"[^/]+", folders.qualify_path(spark, folder)))
    relative_path = regexp_replace("uri", rf"\A(?:[^/]+/+){{{depth}}}", "")
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    names_df = uris_df.filter("uri <> ''").select(
        _normalize_file_uri("uri").alias("file_name"), decoded_path.alias("name")
    )
    return names_df.join(metadata_df, "file_name", "left").fillna(0, ["n_bytes"])


def _find_cr_delimited_files(spark: SparkSession, path: Paths) -> list[str]:
    """Return the URIs of large files whose first line ends in a lone CR."""
    large_files_df = _load_files(spark, path, "binaryFile").filter(
        col("length") > LARGEST_UNPROBED_BYTES
    )
    uris = (row[0] for row in large_files_df.select("_metadata.file_path").collect())
    return [
        uri
        for uri in uris
        if re.match(
            rb"[^\r\n]*\r[^\n]",
            folders.read_head(spark, unquote(uri), _PROBE_SIZE_BYTES),
        )
    ]


@cached_expressions
def _build_line_split_columns(separator: str) -> tuple[list[Column], list[Column]]:
    chunk = col("value")
    is_first_in_chunk = col("place") == 0
    terminated_chunk = concat(chunk, lit(separator))
    # When splitting on CR, the LF of a CRLF ends up at the start of the next line.
    other_separator, line_pattern = (
        ("\r", _LINE_PATTERN)
        if separator == "\n"
        else ("\n", rf"(?:\A\n)?+{_LINE_PATTERN}")
    )
    line_texts = when(
        chunk.contains(other_separator),
        regexp_extract_all(terminated_chunk, lit(line_pattern), 0),
    ).otherwise(array(terminated_chunk))
    chunk_columns = [
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_size"),
        col("_metadata.file_block_start").alias("split"),
        (octet_length(chunk) + 1).alias("n_bytes"),
        # Regex functions replace invalid UTF-8 bytes, so hash the raw chunk to keep fingerprints distinct.
        when(~is_valid_utf8(chunk), xxhash64(chunk)).alias("odd_bytes"),
        line_texts.alias("texts"),
    ]
    line_columns = [
        monotonically_increasing_id().alias("arrival"),
        when(is_first_in_chunk, col("n_bytes")).alias("n_bytes"),
    ]
    return chunk_columns, line_columns


def _split_into_lines(chunks_df: DataFrame, separator: str) -> DataFrame:
    chunk_columns, line_columns = _build_line_split_columns(separator)
    exploded_df = chunks_df.select(*chunk_columns).select(
        "*", posexplode("texts").alias("place", "text")
    )
    return exploded_df.select(
        "uri", "file_size", "split", "odd_bytes", "text", *line_columns
    )


def strip_line_breaks(text: Column) -> Column:
    """Remove CR and LF characters from a line."""
    return replace(replace(text, lit("\n")), lit("\r"))


@dataclass(frozen=True)
class Lines:
    """Numbered lines read from a set of files.

    `rows` has each line's `file_name`, `split`, 1-based `line_no`, `text` and flag columns. Concatenating the texts
    in order reproduces the file, with a line ending added if the last line has none. `totals` holds the counts of
    `lines`, non-empty `files`, and lines matching each flag.
    """

    rows: DataFrame
    totals: Mapping[str, int]

    def fingerprints(self) -> DataFrame:
        """Compute a content `fingerprint` for each `file_name`, independent of how the file was split."""
        line_hashes = (
            xxhash64(lit(seed), "line_no", "text", "odd_bytes") for seed in (1, 2)
        )
        components = F.max("file_size"), *(
            F.hex(bit_xor(line_hash)) for line_hash in line_hashes
        )
        return self.rows.groupBy("file_name").agg(
            concat_ws("-", *components).alias("fingerprint")
        )


@cached_expressions
def _build_line_number_columns() -> tuple[list[Column], list[Column], Column]:
    file_window = Window.partitionBy("uri")
    # The reader strips the BOM and does not report whether the last line was terminated. Infer both from the size.
    size_diff = col("file_size") - F.sum("n_bytes").over(file_window)
    split_columns = [
        _normalize_file_uri("uri").alias("file_name"),
        (F.sum("n_lines").over(file_window.orderBy("split")) - col("last")).alias(
            "shift"
        ),
        size_diff.isin(2, 3).alias("has_mark"),
        when(size_diff.isin(-1, 2), F.sum("n_lines").over(file_window)).alias(
            "unended_line"
        ),
    ]
    text = col("text")
    line_no = col("arrival") + col("shift")
    text_with_bom = when(
        col("has_mark") & (line_no == 1), concat(lit(BYTE_ORDER_MARK), text)
    ).otherwise(text)
    # When splitting on CR, a file that ends in LF produces a spurious trailing line.
    is_real_line = ~(line_no.eqNullSafe(col("unended_line")) & text.isin("\r", "\n\r"))
    return (
        split_columns,
        [line_no.alias("line_no"), text_with_bom.alias("text")],
        is_real_line,
    )


def read_lines(spark: SparkSession, path: Paths, **marks: Column) -> Lines:
    """Read files recursively as numbered lines. `marks` are predicates on `text`, stored as flag columns."""
    chunks_df = _load_files(spark, path, "text", lineSep="\n")
    if cr_file_uris := _find_cr_delimited_files(spark, path):
        is_cr_file = col("_metadata.file_path").isin(cr_file_uris)
        cr_chunks_df = _load_files(spark, path, "text", lineSep="\r").filter(is_cr_file)
        lines_df = _split_into_lines(chunks_df.filter(~is_cr_file), "\n").union(
            _split_into_lines(cr_chunks_df, "\r")
        )
    else:
        lines_df = _split_into_lines(chunks_df, "\n")
    flag_counts = {name: count_if(name) for name in marks}
    lines_df, line_metrics = materialise_with_metrics(
        lines_df.withColumns(marks), "lines", lines=count("*"), **flag_counts
    )

    split_columns, line_columns, is_real_line = _build_line_number_columns()
    splits_df = lines_df.groupBy("uri", "split", "file_size").agg(
        count("*").alias("n_lines"),
        F.max("arrival").alias("last"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    splits_df = splits_df.select("uri", "split", *split_columns)
    splits_df, file_metrics = materialise_with_metrics(
        splits_df, "splits", files=count_if(col("split") == 0)
    )
    numbered_df = lines_df.join(splits_df, ["uri", "split"])
    if cr_file_uris:
        line_metrics["lines"] -= numbered_df.filter(~is_real_line).count()
        numbered_df = numbered_df.filter(is_real_line)
    return Lines(
        numbered_df.select(
            "file_name", "file_size", "split", "odd_bytes", *line_columns, *marks
        ),
        line_metrics | file_metrics,
    )


def write_lines(lines: DataFrame, folder: str, ending: str = "\n") -> set[str]:
    """Write one file per `name`, containing its `text` values ordered by `line_no`, and return the file names.

    Files are staged and then renamed, so they are never seen partially written, and existing files are never
    overwritten. Each file is written by a single task, so keep them small.
    """
    spark = lines.sparkSession
    staging_dir = f"{folder}/_draft-{uuid.uuid4().hex}"
    sorted_df = (
        lines.repartition("name")
        .sortWithinPartitions("name", "line_no")
        .select("name", "text")
    )
    try:
        sorted_df.write.partitionBy("name").options(
            lineSep=ending, maxRecordsPerFile=0
        ).text(staging_dir)
        part_files = folders.glob_paths(spark, f"{staging_dir}/name=*/part-*")
        part_files_by_name = {
            unquote(part_file.split("/")[-2].removeprefix("name=")): part_file
            for part_file in part_files
        }
        for name, part_file in part_files_by_name.items():
            folders.publish(spark, part_file, f"{folder}/{name}")
    finally:
        folders.remove_own_folder(spark, staging_dir)
    return set(part_files_by_name)
