"""Finding benchmark items in a corpus, even where their numbers, names and units were changed.

Windows of the items' templates (`item_templates`) are joined with windows of the documents by their hashes. The
windows of one item that meet a document at one shift are an alignment. It counts if its slots are filled
consistently: where the item names Ada twice, the document must name one person.

Item windows differ in width and in where they have names, so a document is cut only where it has a window's
anchor, and only in that window's shape. A bitmap of fixed size drops most of the corpus's would-be anchors where
they arise; the rest are joined exactly, so a benchmark may be of any size. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    posexplode_outer,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.frames import (
    KEY_COLUMNS,
    checkpoint_to_parquet,
    select_keyed_text,
    join_on_document_key,
    exclude_documents,
)
from tillroll.llm.item_templates import (
    ITEM_COLUMNS,
    MAX_ANCHOR_LENGTH,
    NAME,
    anchor_hash,
    item_windows,
    tokenize_and_normalize,
)
from tillroll.operators.joins import join_to_aggregate

# A bitmap has at most 2**20 rows of 16 bytes, whatever is listed in it.
_BITMAP_WORD_BITS = 20


def _prefilter_by_bitmap(rows: DataFrame, listed: DataFrame, hashed: str) -> DataFrame:
    """The rows whose 64-bit column `hashed` may be among the listed ones."""
    word = shiftrightunsigned(hashed, 64 - _BITMAP_WORD_BITS)
    bits = expr(
        f"shiftleft(1L, int({hashed} & 63)) | shiftleft(1L, int(shiftright({hashed}, 6) & 63))"
    )
    bitmap = listed.groupBy(word.alias("bitmap_word")).agg(bit_or(bits).alias("bits"))
    all_set = bits.bitwiseAND(bitwise_not("bits")) == 0
    return rows.join(broadcast(bitmap), (word == col("bitmap_word")) & all_set).select(
        *rows.columns
    )


def _find_candidate_positions(documents: DataFrame, items: DataFrame) -> DataFrame:
    """For each document that has an anchor, the `cuts` to try: a `position`, whether `verbatim`, and the `names`."""
    places = tokenize_and_normalize(select_keyed_text(documents)).select(
        *KEY_COLUMNS, "forms", posexplode_outer("forms").alias("place", "form")
    )
    places = places.withColumn(
        "length", explode(lit(list(range(1, MAX_ANCHOR_LENGTH + 1))))
    )
    anchor = anchor_hash(col("place"), col("length")).alias("anchor")
    anchors = _prefilter_by_bitmap(
        places.select(*KEY_COLUMNS, "place", anchor), items, "anchor"
    )
    cut = struct(
        (col("place") - col("shape.offset")).alias("position"),
        "shape.verbatim",
        "shape.names",
    )
    found = join_to_aggregate(
        anchors, items.select("anchor", "shape").distinct(), "anchor", "inner"
    )
    return (
        found.filter("place >= shape.offset")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set(cut).alias("cuts"))
    )


def find_matching_windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Each of the `item_windows` with the key, `position` and `words` of every document window that has its hash."""

    def window(cut: Column) -> Column:
        words, forms = (
            F.slice(array, cut["position"] + 1, size(cut["names"]))
            for array in ("words", "forms")
        )
        template = zip_with(
            forms, cut["names"], lambda form, name: when(name, NAME).otherwise(form)
        )
        hashed = xxhash64(when(cut["verbatim"], words).otherwise(template))
        return struct(
            hashed.alias("hash"),
            cut["position"].alias("position"),
            words.alias("words"),
        )

    # A second bitmap keeps most texts without an anchor out of the shuffle. The cuts grow with the corpus.
    cuts = checkpoint_to_parquet(_find_candidate_positions(documents, items), "cuts")
    key = struct(*KEY_COLUMNS).alias("key")
    suspects = _prefilter_by_bitmap(
        select_keyed_text(documents), cuts, "text_hash"
    ).select("*", key)
    suspects = suspects.join(cuts.select(key, "cuts").hint("merge"), "key")
    fitting = F.filter(
        "cuts", lambda cut: cut["position"] + size(cut["names"]) <= size("forms")
    )
    windows = tokenize_and_normalize(suspects).select(
        *KEY_COLUMNS, inline(transform(fitting, window))
    )
    return windows.join(items, "hash")


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    least_tokens: int = 13,
    least_consistency: float = 0.75,
    least_evidence: float = 5,
) -> DataFrame:
    """One row per document and benchmark item (`item_id`, `text`) that is found in it.

    An item is found if counting windows cover `least_tokens` of its tokens, or all of a shorter item; their
    number is `matched_tokens`. A window with the very words always counts. Another counts if its alignment's
    consistency, the item's distinct slot values over the distinct pairs of an item's and a document's value,
    reaches `least_consistency`. `reworded` says that some of the matched tokens needed that.

    The `evidence` is 1 for each matched token that is the item's own, a half for another number or unit, and
    nothing for another name. A find is `conclusive` from `least_evidence` on, so that the item "Yes" is reported
    but condemns no text. An item whose template alone has less is sought only by its very words.

    Texts and items that are null or have no token match nothing. Texts of any length are searched whole.
    Repeated documents or items give one row, null ids are reported as null, and other columns are ignored.
    If either table is empty, so is the result.
    """
    matches = find_matching_windows(
        documents,
        checkpoint_to_parquet(
            item_windows(benchmark, window, least_evidence), "item-windows"
        ),
    )

    def each_token(value: str, condition: str = "true") -> Column:
        tokens = f"filter(sequence(0, size(words) - 1), n -> {condition})"
        return _collect_array_union(expr(f"transform({tokens}, n -> {value})"))

    position = "item_position + n"
    is_slot = "template[n] <> item_words[n]"
    is_own = "words[n] = item_words[n]"
    alignments = matches.groupBy(
        *KEY_COLUMNS, *ITEM_COLUMNS, col("position") - col("item_position")
    ).agg(
        each_token(position).alias("covered"),
        each_token(position, "words = item_words").alias("copied"),
        each_token(position, is_own).alias("own"),
        each_token(position, f"{is_own} OR template[n] <> '{NAME}'").alias("typed"),
        size(each_token("item_words[n]", is_slot)).alias("n_values"),
        size(each_token("item_words[n] || ' ' || words[n]", is_slot)).alias(
            "n_fillings"
        ),
    )

    def counted(positions: str) -> Column:
        consistent = col("n_values") >= least_consistency * col("n_fillings")
        return size(
            _collect_array_union(
                when(consistent, col(positions)).otherwise(col("copied"))
            )
        )

    leaks = alignments.groupBy(*KEY_COLUMNS, *ITEM_COLUMNS).agg(
        counted("covered").alias("matched_tokens"),
        (counted("covered") > counted("copied")).alias("reworded"),
        ((counted("own") + counted("typed")) / 2).alias("evidence"),
    )
    found = leaks.filter(
        col("matched_tokens") >= least(lit(least_tokens), "item_tokens")
    )
    return found.drop("item_hash").withColumn(
        "conclusive", col("evidence") >= least_evidence
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Every row, with what `find_leaks` finds in it, in four columns that replace any of their names.

    It is `contaminated` by the conclusive finds, whose sorted `item_ids` are given, and the most `matched_tokens`
    of one. The other finds are listed as `trivial_item_ids`.
    """
    conclusive = col("conclusive")
    item = col("item_id")
    found = (
        find_leaks(documents, benchmark, **options)
        .groupBy(*KEY_COLUMNS)
        .agg(
            bool_or(conclusive).alias("contaminated"),
            array_sort(collect_set(when(conclusive, item))).alias("item_ids"),
            F.max(when(conclusive, col("matched_tokens")))
            .cast("long")
            .alias("matched_tokens"),
            array_sort(collect_set(when(~conclusive, item))).alias("trivial_item_ids"),
        )
    )
    clean = {
        "contaminated": False,
        "item_ids": [],
        "matched_tokens": 0,
        "trivial_item_ids": [],
    }
    flagged = join_on_document_key(documents, found)
    return flagged.withColumns(
        {name: coalesce(name, lit(none)) for name, none in clean.items()}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """The documents in which `find_leaks` finds nothing conclusive, unchanged."""
    return exclude_documents(
        documents,
        checkpoint_to_parquet(
            find_leaks(documents, benchmark, **options).filter("conclusive"), "leaks"
        ),
    )
