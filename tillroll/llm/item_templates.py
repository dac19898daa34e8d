"""Benchmark items as templates, and the windows by which they are sought. Only built-in functions are used.

Numbers and units become typed placeholders in any text. Names are known only in an item, by their capitals; a
document may fill a name's slot with any word, so a rewording is found in lower case too.

An item is sought by two kinds of window. A verbatim window is a run of its words. A template window is a run of
its template that is stretched over the slots until half a window's worth of its tokens are literal, that is, no
slots. So runs of mere numbers or names never meet, unless they are the very same.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_remove,
    col,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.frames import checkpoint_to_parquet, sanitize_text

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English words for numbers, for units of measure and money, and those that open a sentence without being a name.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNITS = """
    % $ € £ ¥ ° percent dollar dollars cent cents euro euros pound pounds yen
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches foot feet yard yards mile miles mph
    mg kg gram grams kilogram kilograms ounce ounces oz lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years degree degrees
""".split()
SENTENCE_STARTERS = """
    a an the this that these those each every all if when then after before while and but or so
    how what which who why where is are was were do does did can will there it they we you
    in on at of to for from by with as
""".split()

_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"

ITEM_COLUMNS = ("item_id", "item_hash", "item_tokens")
MAX_ANCHOR_LENGTH = 3


def _normalize_token(word: Column) -> Column:
    return (
        when(((word >= "0") & (word < ":")) | word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNITS), UNIT)
        .otherwise(word)
    )


def tokenize_and_normalize(rows: DataFrame) -> DataFrame:
    """Replace `text` by its `tokens`, those as `words` in lower case, and their `forms`. Punctuation is dropped."""
    return (
        rows.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("forms", transform("words", _normalize_token))
        .drop("text")
    )


def _to_template_token(token: Column, form: Column) -> Column:
    """A capitalised word or a capital letter is a name. A longer word in capitals throughout is none."""
    capitalised = (token != upper(token)) & ~form.isin(SENTENCE_STARTERS)
    is_name = (token != form) & (
        capitalised | ((F.length(token) == 1) & (token != "I"))
    )
    return when(is_name & ~form.isin(NUMBER, UNIT), NAME).otherwise(form)


def anchor_hash(position: Column, length: Column) -> Column:
    """The hash of so many `forms` from a position on."""
    return xxhash64(
        *(
            when(length > step, get("forms", position + step))
            for step in range(MAX_ANCHOR_LENGTH)
        )
    )


def _slice_spans(spans: DataFrame, verbatim: bool) -> DataFrame:
    start = col("begin") + 1
    width = least("end", "item_tokens") - col("begin")
    arrays = {
        "item_words": "words",
        "template": "template",
        "forms": "forms" if verbatim else "template",
    }
    # The slices come out of a generator, which keeps later steps from copying the whole item for every window.
    slices = inline(
        F.array(
            struct(
                *(
                    F.slice(array, start, width).alias(name)
                    for name, array in arrays.items()
                )
            )
        )
    )
    return spans.select(
        *ITEM_COLUMNS,
        col("begin").alias("item_position"),
        lit(verbatim).alias("verbatim"),
        slices,
    )


def _find_template_spans(items: DataFrame, window: int) -> DataFrame:
    """The `begin` and `end` of each stretched window that starts out within a window's length of a literal."""
    needed = f"least({(window + 1) // 2}, size(literals))"
    first = f"least(passed, size(literals) - {needed})"
    return (
        items.selectExpr("*", "explode(sequence(0, size(literals))) AS passed")
        .selectExpr(
            "*", "get(literals, passed - 1) AS behind", "get(literals, passed) AS ahead"
        )
        .filter("coalesce(behind + 1, 0) <= last_start")
        .selectExpr(
            "*",
            "explode(sequence(coalesce(behind + 1, 0), least(ahead, last_start))) AS start",
        )
        .filter(f"behind >= start - {window} OR ahead < start + {2 * window}")
        .withColumn("begin", expr(f"least(start, get(literals, {first}))"))
        .withColumn(
            "end",
            expr(
                f"greatest(start + {window}, get(literals, {first} + {needed} - 1) + 1)"
            ),
        )
    )


def item_windows(benchmark: DataFrame, window: int, least_evidence: float) -> DataFrame:
    """The windows of each item: their `hash`, `item_position` from 0, `item_words`, `template` and `shape`.

    An item shorter than `window` is one window. One whose template could match without `least_evidence` has only
    verbatim windows. Each window has an `anchor`, the hash of its most telling few tokens in a row without a name.
    The shape tells how to cut the window out of a text around that anchor, and where it has names.
    """
    texts = benchmark.select(
        "item_id",
        xxhash64(sanitize_text()).alias("item_hash"),
        sanitize_text().alias("text"),
    )
    places = transform(
        "template", lambda form, place: when(~form.isin(NUMBER, NAME, UNIT), place)
    )
    items = (
        tokenize_and_normalize(texts.distinct())
        .withColumn("template", zip_with("tokens", "forms", _to_template_token))
        .withColumn("literals", array_compact(places))
        .withColumn(
            "evidence", (size("literals") + size(array_remove("template", NAME))) / 2
        )
        .selectExpr(
            "*",
            "size(words) AS item_tokens",
            f"greatest(size(words) - {window}, 0) AS last_start",
        )
    )
    items = checkpoint_to_parquet(items.drop("tokens"), "items").filter(
        "item_tokens > 0"
    )
    runs = items.selectExpr(
        "*", "explode(sequence(0, last_start)) AS begin"
    ).withColumn("end", col("begin") + window)
    telling = items.filter((size("literals") > 0) & (col("evidence") >= least_evidence))
    with_slots = _slice_spans(
        _find_template_spans(telling, window), verbatim=False
    ).filter("template <> item_words")
    windows = _slice_spans(runs, verbatim=True).union(with_slots)

    def letters(form: Column) -> Column:
        return when(form.isin(NUMBER, UNIT), 0).when(form != NAME, F.length(form))

    def anchors_from(_: Column, offset: Column) -> Column:
        scores = accumulate(
            get("letters", offset + step) for step in range(MAX_ANCHOR_LENGTH)
        )
        return F.array(
            *(
                struct(
                    score.alias("score"),
                    lit(length).alias("length"),
                    offset.alias("offset"),
                )
                for length, score in enumerate(scores, 1)
            )
        )

    best = array_max(flatten(transform("letters", anchors_from)))
    names = transform("forms", lambda form: form == NAME).alias("names")
    return (
        windows.distinct()
        .withColumn("letters", transform("forms", letters))
        .withColumn("best", best)
        .select(
            xxhash64(
                when(col("verbatim"), col("item_words")).otherwise(col("template"))
            ).alias("hash"),
            *ITEM_COLUMNS,
            "item_position",
            "item_words",
            "template",
            anchor_hash(col("best.offset"), col("best.length")).alias("anchor"),
            struct("best.offset", "verbatim", names).alias("shape"),
        )
    )
