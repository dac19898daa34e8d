"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same site.

Pages that are adjacent in URL path order usually share a template. Their text lines are aligned by longest common
subsequence (LCS), and the shared lines are removed. Other nearby pages distinguish template lines, which they also
contain, from an article that the neighbour has duplicated. The markup then corrects two cases that diffing cannot
detect: adverts and menus that vary between pages are removed too, and a paragraph inside a marked-up article is
kept even if every neighbour quotes it.

Pages are ranked and aligned using line hashes, in range partitions that can split a host. The page text is
shuffled only once, in compressed form.
"""

import json
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillroll.llm.frames import (
    ddl_to_arrow_schema,
    map_batch_slices,
    checkpoint_to_parquet,
    sanitize_text,
)
from tillroll.llm.html_lines import (
    FURNITURE,
    ARTICLE_ZONES,
    PROSE,
    UNMARKED,
    extract_page_lines,
)
from tillroll.operators.ranking import with_running_totals

# Each page is compared with this many distinct pages on either side of it.
NEIGHBOUR_RADIUS = 2

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^#]*)"
_PAGE_SCHEMA = "page_id long, url string"
_SHARED_LINES_SCHEMA = "page binary, neighbour_url string, shared array<int>"


def _lcs_prefix_lengths(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the LCS length of `first` and each prefix of `second`."""
    lengths = np.zeros(len(second) + 1, np.int32)
    for line in first:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (second == line))
        )
    return lengths


def _hirschberg(first: np.ndarray, second: np.ndarray, offset: int) -> list[int]:
    min_length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:min_length] != second[:min_length])
    prefix_length = mismatches[0] if len(mismatches) else min_length
    matched = list(range(offset, offset + prefix_length))
    first = first[prefix_length:]
    second = second[prefix_length:]
    offset = offset + prefix_length
    if len(first) < 2 or not len(second):
        return matched + [offset] * bool(len(first) and (second == first[0]).any())
    mid = len(first) // 2
    split = np.argmax(
        _lcs_prefix_lengths(first[:mid], second)
        + _lcs_prefix_lengths(first[mid:][::-1], second[::-1])[::-1]
    )
    matched += _hirschberg(first[:mid], second[:split], offset)
    return matched + _hirschberg(first[mid:], second[split:], offset + mid)


def find_lcs_indices(first: list[int], second: list[int]) -> list[int]:
    """Return the indices in `first` of a longest common subsequence, using linear space (Hirschberg, 1975)."""
    common = set(first) & set(second)
    indices = [i for i, line in enumerate(first) if line in common]
    first_common = [first[i] for i in indices]
    second_common = [line for line in second if line in common]
    if first_common == second_common:
        return indices
    return [
        indices[i]
        for i in _hirschberg(np.array(first_common), np.array(second_common), 0)
    ]


def _page_key(host: str, lines: list[tuple[str, int]]) -> bytes:
    """Hash the host and text lines into a key for deduplicating pages."""
    return xxh3_128_digest("\n".join([host, *(line for line, _ in lines)]).encode())


def _guess_article_line(lines: list[tuple[str, int]]) -> int | None:
    """Return the index of the longest line as the likeliest article line, or None if the markup identifies prose."""
    if any(zone == PROSE for _, zone in lines):
        return None
    return max(range(len(lines)), key=lambda i: len(lines[i][0]), default=None)


def _fingerprint_pages(batch: pa.RecordBatch) -> dict:
    pages = [extract_page_lines(html) for html in batch["html"].to_pylist()]
    return {
        "page": list(map(_page_key, batch["host"].to_pylist(), pages)),
        "lines": [
            [xxh3_64_intdigest(line.encode()) >> 1 for line, _ in lines]
            for lines in pages
        ],
        "longest": list(map(_guess_article_line, pages)),
    }


def _find_template_lines(nearby_pages: list[dict]) -> dict:
    """Find the lines that the page at `distance` 0 shares with its nearest neighbour and all other related pages."""
    page, *others = sorted(
        nearby_pages, key=lambda other: (abs(other["distance"]), other["distance"])
    )
    page_lines = set(page["lines"])
    related = [
        other
        for other in others
        if set() < page_lines.intersection(other["lines"]) < page_lines
    ]
    related = [other for other in related if not page_lines.issuperset(other["lines"])]
    related.sort(key=lambda other: -len(commonprefix([page["path"], other["path"]])))
    shared_indices = (
        find_lcs_indices(page["lines"], related[0]["lines"]) if related else []
    )
    if not related or (len(related) == 1 and page["longest"] in shared_indices):
        return {"page": page["page"], "neighbour_url": None, "shared": []}
    template_lines = page_lines.intersection(*(other["lines"] for other in related[1:]))
    shared_indices = [i for i in shared_indices if page["lines"][i] in template_lines]
    return {
        "page": page["page"],
        "neighbour_url": related[0]["url"],
        "shared": shared_indices,
    }


def _find_shared_lines(pages_df: DataFrame) -> DataFrame:
    """Return the `shared` line indices and the `neighbour_url` for each distinct `page` that has a host."""
    fingerprint_schema = (
        "page binary, host string, url string, lines array<long>, longest int"
    )
    fingerprints_df = map_batch_slices(
        pages_df.filter("host <> ''"), _fingerprint_pages, fingerprint_schema, by="html"
    )
    first_by_path = F.min(
        struct(
            regexp_extract("url", _HOST_AND_PATH_PATTERN, 2).alias("path"),
            "url",
            "host",
            "lines",
            "longest",
        )
    )
    fingerprints_df = (
        fingerprints_df.groupBy("page")
        .agg(first_by_path.alias("first"))
        .select("page", "first.*")
    )
    sort_cols = [col("host"), col("path"), col("page")]
    ranked_df = with_running_totals(
        checkpoint_to_parquet(fingerprints_df, "outlines"), sort_cols, {"rank": lit(1)}
    )

    exploded_df = ranked_df.withColumn(
        "distance", explode(lit(list(range(-NEIGHBOUR_RADIUS, NEIGHBOUR_RADIUS + 1))))
    )
    fingerprint = struct("distance", "page", "url", "path", "lines", "longest")
    neighbourhoods_df = exploded_df.groupBy("host", col("rank") - col("distance")).agg(
        collect_list(fingerprint).alias("nearby")
    )
    arrow_schema = ddl_to_arrow_schema(_SHARED_LINES_SCHEMA)

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _find_template_lines(nearby_pages.as_py())
                    for nearby_pages in batch["nearby"]
                ],
                arrow_schema,
            )

    return (
        neighbourhoods_df.filter("array_contains(nearby.distance, 0)")
        .select("nearby")
        .mapInArrow(align_pages, _SHARED_LINES_SCHEMA)
    )


def _compress_pages(batch: pa.RecordBatch) -> dict:
    compress = zstandard.ZstdCompressor().compress
    pages = [extract_page_lines(html) for html in batch["html"].to_pylist()]
    return {
        "page": list(map(_page_key, batch["host"].to_pylist(), pages)),
        "lines": [
            compress(json.dumps(page, ensure_ascii=False).encode()) for page in pages
        ],
    }


def strip_boilerplate(
    lines: list[tuple[str, int]], shared_indices: set[int], use_markup: bool = True
) -> str:
    """Remove boilerplate lines and non-prose lines shared with neighbouring pages, and join the rest.

    Unmarked lines are also removed if the marked-up article has more text than they do. Otherwise the article is
    assumed to be a teaser, and the unmarked lines are kept as the body.
    """
    if not use_markup:
        lines = [(line, UNMARKED) for line, _ in lines]
    candidate_lines = [
        (line, zone)
        for i, (line, zone) in enumerate(lines)
        if zone == PROSE or i not in shared_indices
    ]
    article_chars, unmarked_chars = (
        sum(len(line) for line, zone in candidate_lines if zone in zones)
        for zones in (ARTICLE_ZONES, [UNMARKED])
    )
    excluded_zones = (
        (FURNITURE, UNMARKED) if article_chars > unmarked_chars else (FURNITURE,)
    )
    return "\n\n".join(
        line for line, zone in candidate_lines if zone not in excluded_zones
    )


def extract_main_text(pages_df: DataFrame, use_markup: bool = True) -> DataFrame:
    """Return `text`, `n_chars`, `neighbour_url` and `n_shared_lines` for each row of `page_id`, `url` and `html`.

    Blocks are separated by a blank line. If `use_markup` is false, only diffing is used. Pages with the same host
    and lines are treated as one page. Two pages within `NEIGHBOUR_RADIUS` are related if they share some lines but
    neither contains all lines of the other. A page's neighbour is the related page with the longest common path
    prefix; ties go to the closer page, then the earlier one. A line shared with the neighbour is removed if every
    related page contains it. If the only related page also shares an unmarked page's longest line, it is treated as
    a duplicate and not used as a neighbour. A page without a neighbour, such as one with a null URL, is cleaned
    using its markup alone.

    Null or empty HTML produces empty text, and pages are not truncated. Every input row produces one output row,
    duplicate rows get the same result, and other columns are ignored. Empty input produces an empty result.
    """
    url = make_valid_utf8(col("url").cast("string")).alias("url")
    host = lower(regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, 1)).alias(
        "host"
    )
    pages_df = pages_df.select(
        col("page_id").cast("long"), url, host, sanitize_text("html").alias("html")
    )
    shared_lines_df = checkpoint_to_parquet(
        _find_shared_lines(pages_df.drop("page_id")), "shared-lines"
    )
    compressed_df = map_batch_slices(
        pages_df,
        _compress_pages,
        f"{_PAGE_SCHEMA}, page binary, lines binary",
        by="html",
    )

    def extract_batch_text(batch: pa.RecordBatch) -> dict:
        decompress = zstandard.ZstdDecompressor().decompress
        rows = list(
            zip(batch["lines"].to_pylist(), batch["shared"].to_pylist(), strict=True)
        )
        texts = [
            strip_boilerplate(
                json.loads(decompress(lines)), set(shared_indices or ()), use_markup
            )
            for lines, shared_indices in rows
        ]
        return {
            "text": texts,
            "n_chars": [len(text) for text in texts],
            "n_shared_lines": [len(shared_indices or ()) for _, shared_indices in rows],
        }

    output_schema = f"{_PAGE_SCHEMA}, text string, n_chars long, neighbour_url string, n_shared_lines long"
    return map_batch_slices(
        compressed_df.join(shared_lines_df.hint("merge"), "page", "left"),
        extract_batch_text,
        output_schema,
        by="lines",
    )
