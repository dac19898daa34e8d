"""Mix the sources of a corpus to target weights, producing shards of fixed-length blocks.

1. Each source gets a target word count: its weighted share of the budget, capped at a maximum number of epochs.
2. Its documents are concatenated and split into blocks, and the target is converted to a number of slots.
3. Each shard samples its slot count per source from a multinomial distribution. Probabilities are proportional
   to each source's remaining quota, so individual shards vary while the totals meet the targets.
4. A source's n-th slot is mapped to a block by a keyed permutation of the block numbers. Each epoch has its own
   permutation, so no block repeats until every block has been used.

Only sizes and indices are shuffled; `build_block_texts` fetches the text. Only a few totals are collected to the
driver, and the work is distributed across tasks regardless of the size or number of sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillroll.llm.frames import (
    KEY_COLUMNS,
    WORD_PATTERN,
    ddl_to_arrow_schema,
    checkpoint_to_parquet,
    select_keyed_text,
    sanitize_text,
    join_on_document_key,
)
from tillroll.llm.text_arrays import concat_ranges
from tillroll.operators.joins import join_to_aggregate
from tillroll.operators.ranking import with_running_totals

# Shards per allocation batch (the `deal` column). One task fills a batch from an even share of each source's slots.
SHARDS_PER_DEAL = 64

# The probability that an index is never swapped is 2 ** -_SWAP_ROUNDS.
_SWAP_ROUNDS = 40

_SOURCE_COLUMNS = ("source_no", "source_size", "goal")
_SLOT_SCHEMA = (
    "shard long, slot long, draw long, source_no long, source_size long, goal long"
)


@dataclass(frozen=True)
class MixedCorpus:
    """The result of `mix_sources`.

    `layout` has each row's key, `source`, `size`, `source_size` and `target`, and the `position` of its first word
    within its source. `blocks` has one row per `shard` and `slot`, with the assigned `source_no`, `epoch` and
    `block_no`, and the block's ordered `spans`. Each span is a document key with a `start` and `length` in words.
    """

    layout: DataFrame
    blocks: DataFrame

    def taken(self) -> DataFrame:
        """Return the layout with `taken`, the number of words sampled from each row, including repeats."""
        spans = self.blocks.select("source_no", inline("spans"))
        word_counts = spans.groupBy("source_no", "position").agg(
            F.sum("length").alias("taken")
        )
        sampled_words = coalesce(when(col("size") > 0, col("taken")), lit(0))
        return join_to_aggregate(
            self.layout, word_counts, ["source_no", "position"]
        ).withColumn("taken", sampled_words)


def _source_weight(weights: Sequence[float] | Mapping[str, float]) -> Column:
    if isinstance(weights, Mapping):
        weight_map = map_from_arrays(
            lit(list(weights)), lit([float(weight) for weight in weights.values()])
        )
        return coalesce(try_element_at(weight_map, "source"), lit(0.0))
    return get(
        lit([float(weight) for weight in weights]),
        ((col("source_no") - 1) % len(weights)).cast("int"),
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: Sequence[float] | Mapping[str, float],
    share: float,
    most_passes: int,
) -> DataFrame:
    """Return each `source` with its 1-based `source_no`, its `source_size` and its `target` word count.

    Uses water-filling: redistributing the excess of capped sources converges to a single rate of words per unit of
    weight. Sources hit their caps in order of cap / weight, and the rate is the maximum obtained by capping any
    prefix of that order.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_running_totals(
        sources, [asc_nulls_last("source")], {"source_no": lit(1)}
    )
    sources = checkpoint_to_parquet(
        sources.withColumn("weight", _source_weight(weights)), "sources"
    )
    weight = col("weight")
    cap = most_passes * col("source_size")
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()

    sort_keys = [cap / weight, col("source_no")]
    cumulative = with_running_totals(
        sources.filter(weight > 0), sort_keys, {"caps": cap, "gone": weight}
    )
    remaining_budget = share * (total_words or 0) - (col("caps") - cap)
    rate = cumulative.agg(
        F.max(try_divide(remaining_budget, lit(total_weight) - (col("gone") - weight)))
    ).first()[0]
    return sources.select(
        "source",
        "source_no",
        "source_size",
        least(cap, weight * (rate or 0.0)).alias("target"),
    )


def sample_shard_counts(
    rng: np.random.Generator, remaining: np.ndarray, n_slots: int
) -> np.ndarray:
    """Sample a shard's slot count per source from a multinomial, resampling any excess over the `remaining` quota."""
    counts = np.zeros_like(remaining)
    while n_unfilled := n_slots - counts.sum():
        available = remaining - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, available / available.sum()), available
        )
    return counts


def _allocate_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a source to every `shard` and `slot`, along with `draw`, the slot's 0-based index within that source."""

    def block_count_sql(words_sql: str) -> str:
        return f"(({words_sql} + {block_words - 1}) div {block_words})"

    targets = sources.withColumn("goal", F.round("target").cast("long")).filter(
        "goal > 0"
    )
    n_slots = expr(
        f"goal div source_size * {block_count_sql('source_size')} + {block_count_sql('goal % source_size')}"
    )
    targets = with_running_totals(
        targets.withColumn("n_slots", n_slots),
        [col("source_no")],
        {"end": col("n_slots")},
    )
    targets = checkpoint_to_parquet(
        targets.withColumn("begin", col("end") - col("n_slots")), "slot-counts"
    )
    total_slots = targets.agg(F.max("end")).first()[0] or 1
    n_batches = -(-total_slots // (SHARDS_PER_DEAL * shard_blocks))
    shards_per_batch = -(-total_slots // (n_batches * shard_blocks))

    def draw_offset_sql(batch: str) -> str:
        """Return SQL for a source's slot count in earlier batches, with slots assigned to batches round-robin."""
        return " - ".join(
            f"({bound} div {n_batches} * {batch} + least({bound} % {n_batches}, {batch}))"
            for bound in ("end", "begin")
        )

    quotas = targets.withColumn(
        "turn", explode(sequence(lit(0), least("n_slots", lit(n_batches)) - 1))
    )
    quotas = quotas.withColumn(
        "deal", (col("begin") + col("turn")) % n_batches
    ).selectExpr(
        "deal",
        *_SOURCE_COLUMNS,
        f"{draw_offset_sql('deal')} AS first_draw",
        f"{draw_offset_sql('(deal + 1)')} AS end_draw",
    )
    schema = ddl_to_arrow_schema(_SLOT_SCHEMA)

    def allocate_batch(table: pa.Table) -> pa.Table:
        table, batch_id = table.sort_by("source_no"), table["deal"][0].as_py()
        rng = np.random.default_rng([seed, batch_id])
        end_draws = table["end_draw"].to_numpy()
        remaining = end_draws - table["first_draw"].to_numpy()
        shard_tables = []
        for shard in range(shards_per_batch):
            shard_size = -(-remaining.sum() // (shards_per_batch - shard))
            counts = sample_shard_counts(rng, remaining, shard_size)
            order = rng.permutation(shard_size)
            slot_sources = table.take(
                np.repeat(np.arange(len(remaining)), counts)[order]
            )
            slot_keys = {
                "shard": np.full(shard_size, batch_id * shards_per_batch + shard),
                "slot": np.arange(shard_size),
            }
            assignments = {
                "draw": concat_ranges(end_draws - remaining, counts)[order],
                **{name: slot_sources[name] for name in _SOURCE_COLUMNS},
            }
            shard_tables.append(pa.Table.from_pydict(slot_keys | assignments, schema))
            remaining = remaining - counts
        return pa.concat_tables(shard_tables)

    # A few input rows expand to many output rows, so set the partition count explicitly instead of by input size.
    return (
        quotas.repartition(n_batches, "deal")
        .groupBy("deal")
        .applyInArrow(allocate_batch, _SLOT_SCHEMA)
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a keyed permutation of [0, `size`) using swap-or-not (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(current: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - current, size)
        return when(
            xxhash64(key, round_no, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def _with_block_numbers(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Add each slot's `epoch`, `block_no` and `room`, the number of words remaining in its source's target.

    A source's trailing partial block comes last in every epoch, so the draw index gives the preceding word count.
    """
    blocks_per_epoch = f"((source_size + {block_words - 1}) div {block_words})"
    slots = slots.withColumns(
        {
            "epoch": expr(f"draw div {blocks_per_epoch}"),
            "index": expr(f"draw % {blocks_per_epoch}"),
        }
    )
    index = col("index")
    n_full_blocks = expr(f"source_size div {block_words}")
    permuted_index = permute_index(
        index, n_full_blocks, xxhash64(lit(seed), "source_no", "epoch")
    )
    return slots.select(
        "shard",
        "slot",
        "source_no",
        "epoch",
        when(index < n_full_blocks, permuted_index).otherwise(index).alias("block_no"),
        (col("goal") - col("epoch") * col("source_size") - index * block_words).alias(
            "room"
        ),
    )


def _build_block_spans(layout: DataFrame, block_words: int) -> DataFrame:
    """Return the document `spans` for each `source_no` and `block_no`, sorted by `offset` within the block."""
    position = col("position")
    block_start = col("block_no") * block_words
    start = greatest(position, block_start)
    end = least(position + col("size"), block_start + block_words)
    span = struct(
        (start - block_start).alias("offset"),
        position,
        *KEY_COLUMNS,
        (start - position).alias("start"),
        (end - start).alias("length"),
    )
    overlapping_blocks = expr(
        f"sequence(position div {block_words}, (position + size - 1) div {block_words})"
    )
    segments = layout.filter("size > 0").withColumn(
        "block_no", explode(overlapping_blocks)
    )
    return segments.groupBy("source_no", "block_no").agg(
        sort_array(collect_list(span)).alias("spans")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] | Mapping[str, float],
    share: float = 1.0,
    most_passes: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixedCorpus:
    """Mix `documents` (`doc_id`, `text`, `source`) to `share` times their word count, rounded per source.

    `weights` is either a mapping by source name, with 0 for unlisted sources, or a sequence cycled over the sources
    in code point order, nulls last. No source, and therefore no document, is sampled more than `most_passes` times;
    the unused budget is redistributed to the other sources by weight. Blocks have `block_words` words, except the
    last block of an epoch and the block that reaches a target. Shards are about equal in size, with at most
    `shard_blocks` blocks. The result is deterministic for a given seed, regardless of input partitioning.

    Null and empty texts have size 0 and contribute nothing, and long texts span multiple blocks. Rows are ordered
    by the hash of their key, so null and duplicate ids are safe, and each duplicate row gets its own position.
    Other columns are ignored. Empty input gives an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, share, seed) < 0
        or min(most_passes, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "a mix needs weights, and takes no negative numbers and no empty passes, blocks or shards"
        )
    texts = select_keyed_text(documents, col("source").cast("string"))
    sizes = texts.select(
        *KEY_COLUMNS,
        "source",
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    sizes = checkpoint_to_parquet(sizes, "sizes")
    sources = compute_source_targets(sizes, weights, share, most_passes)

    sort_keys = [xxhash64(lit(seed), *KEY_COLUMNS), *map(col, KEY_COLUMNS)]
    cumulative_sizes = with_running_totals(
        sizes, sort_keys, {"end": col("size")}, within=["source"]
    )
    join_key = struct("source").alias("name")
    layout = join_to_aggregate(
        cumulative_sizes.select("*", join_key),
        sources.select("*", join_key).drop("source"),
        "name",
        "inner",
    )
    layout = checkpoint_to_parquet(
        layout.withColumn("position", col("end") - col("size")).drop("name", "end"),
        "layout",
    )

    def truncate_span(span: Column) -> Column:
        return span.withField(
            "length", least(span["length"], col("room") - span["offset"])
        )

    slots = _with_block_numbers(
        _allocate_slots(sources, block_words, shard_blocks, seed), block_words, seed
    )
    spans = F.filter(
        transform("spans", truncate_span), lambda span: span["length"] > 0
    ).alias("spans")
    # Force a sort-merge join: the slots expand from a few rows, so Spark would underestimate and broadcast them.
    blocks = slots.hint("merge").join(
        _build_block_spans(layout, block_words), ["source_no", "block_no"]
    )
    return MixedCorpus(
        layout, blocks.select("shard", "slot", "source_no", "epoch", "block_no", spans)
    )


def build_block_texts(mix: MixedCorpus, documents: DataFrame) -> DataFrame:
    """Return the `text` of each `shard` and `slot`, with words separated by spaces and documents by newlines."""
    spans = mix.blocks.select("shard", "slot", inline("spans"))
    span_list = collect_list(
        struct("shard", "slot", "offset", "start", "length")
    ).alias("wanted")
    # Group duplicate rows separately and join them to one deduplicated text, so document size bounds each span list.
    document_spans = (
        spans.groupBy(*KEY_COLUMNS, "position").agg(span_list).drop("position")
    )
    texts = join_on_document_key(
        documents.select("doc_id", "text").distinct(), document_spans, "inner"
    )
    tokenized = texts.select(
        regexp_extract_all(sanitize_text(), lit(WORD_PATTERN), 0).alias("words"),
        "wanted",
    )
    segment_text = array_join(
        F.slice("words", (col("start") + 1).cast("int"), col("length").cast("int")), " "
    )
    segments = tokenized.select("words", inline("wanted")).select(
        "shard", "slot", "offset", segment_text.alias("piece")
    )
    sorted_segments = sort_array(collect_list(struct("offset", "piece")))["piece"]
    return segments.groupBy("shard", "slot").agg(
        array_join(sorted_segments, "\n").alias("text")
    )
