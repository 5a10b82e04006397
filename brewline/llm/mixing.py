"""Mix sources to target weights with a low-discrepancy schedule, using only the DataFrame API.

Each source's documents are reshuffled every epoch, concatenated up to the source's target word
count, and split into fixed-size blocks. The mix is a sequence of slots. Slot ``i`` is assigned to
the source whose cumulative weight range contains the golden-ratio point ``i / phi mod 1``, and a
source's n-th slot holds its n-th block. Any contiguous range of slots therefore matches the target
proportions to within a few blocks, whereas the error of random sampling would grow with the square
root of the range length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.llm.rows import row_key, unique_column_name
from brewline.operators.joins import lookup
from brewline.operators.ordered import with_preceding_sum
from brewline.session import get_shuffle_partitions
from brewline.workspace import materialize

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan for ``docs``. Its ``origin`` columns wrap the source as a non-null join key."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame
    crowd: int

    def schedule(self) -> DataFrame:
        """Return the document word ranges, to be read in ``slot`` and ``position`` order."""
        return self.pieces.select(
            "slot",
            "position",
            "origin.source",
            "row.doc_id",
            "epoch",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return each input row's size, source size, source target and sampled word count."""
        words_taken = self.pieces.groupBy("row", "copy").agg(
            F.sum("n_words").alias("taken")
        )
        return (
            lookup(self.sizes, self.sources, "origin")
            .join(words_taken, ["row", "copy"], "left")
            .withColumn("taken", F.zeroifnull("taken"))
            .select(
                "row.doc_id", "size", "source_size", "target", "taken", "origin.source"
            )
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch in which it is sampled.

        The document at which a source reaches its target is truncated after the last sampled word.
        Its ``n_chars`` is updated to match if that column exists.
        """
        word_limit_col = unique_column_name(self.docs, "_words")
        is_truncated = F.col(word_limit_col).isNotNull()
        words = F.split(
            "text", f"(?<={_NON_WHITESPACE_PATTERN})(?={_WHITESPACE_PATTERN})"
        )
        truncated_text = F.array_join(F.slice(words, 1, F.col(word_limit_col)), "")
        text = F.when(is_truncated, truncated_text).otherwise(F.col("text"))
        mixed = self._row_per_pass(word_limit_col).withColumn("text", text)
        if "n_chars" in mixed.columns:
            n_chars = F.length("text").cast(mixed.schema["n_chars"].dataType)
            mixed = mixed.withColumn(
                "n_chars", F.when(is_truncated, n_chars).otherwise(F.col("n_chars"))
            )
        return mixed.drop(word_limit_col)

    def _row_per_pass(self, word_limit_col: str) -> DataFrame:
        """Return the sampled rows per epoch, with a word limit that is null if not truncated."""
        key_col = unique_column_name(self.docs, "_key")
        keyed_docs = self.docs.withColumn(key_col, row_key("source", "text"))
        passes = self.pieces.groupBy(F.col("row").alias(key_col), "copy", "epoch").agg(
            F.nullif(F.sum("n_words"), F.max("size")).cast("int").alias(word_limit_col)
        )
        skewed_keys = self.sizes.filter(F.col("copy") == self.crowd + 1).select(
            F.col("row").alias(key_col)
        )
        if skewed_keys.isEmpty():
            return _join_passes_by_copy(
                keyed_docs, passes, key_col, word_limit_col
            ).drop(key_col)
        skewed_keys = materialize(skewed_keys, "crowded")
        non_skewed_dfs = (
            df.join(skewed_keys, key_col, "left_anti") for df in (keyed_docs, passes)
        )
        representatives = keyed_docs.join(
            skewed_keys, key_col, "left_semi"
        ).dropDuplicates([key_col])
        replicated = lookup(
            passes.select(key_col, word_limit_col),
            representatives,
            key_col,
            how="inner",
        )
        return (
            _join_passes_by_copy(*non_skewed_dfs, key_col, word_limit_col)
            .unionByName(replicated)
            .drop(key_col)
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), source_index % len(cycle)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
    crowd: int = 2**14,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, using ``weights`` (source, weight).

    Words are delimited by ASCII whitespace. Each source is read at most ``max_epochs`` times, and
    any shortfall is redistributed to the other sources by weight. Each source contributes its
    target rounded to a whole word. The mix is deterministic for a given ``seed``.

    A null source is treated as a regular source. Sources without a positive weight are excluded.
    Null and blank texts have size 0 and are never sampled. Duplicate rows are separate documents.

    ``crowd`` is the skew threshold: a task numbers at most that many rows with the same id, source
    and text. Larger groups are replaced by copies of one representative row, which supplies the
    values of the remaining columns.
    """
    origin = F.struct(F.col("source").cast("string").alias("source")).alias("origin")
    word_count = F.zeroifnull(
        F.regexp_count("text", F.lit(f"{_NON_WHITESPACE_PATTERN}+"))
    ).cast("bigint")
    sizes = docs.select(
        row_key("source", "text").alias("row"), origin, word_count.alias("size")
    )
    sizes = materialize(_number_duplicates(sizes, crowd), "sizes")
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(origin)
        .agg(F.sum("weight").alias("weight"))
    )
    targets = _compute_source_targets(sizes, source_weights, share, max_epochs)
    sources = materialize(_with_block_ranges(targets, block_words), "sources")
    blocks = _split_into_blocks(lookup(sizes, sources, "origin"), block_words, seed)
    return MixPlan(
        docs,
        sizes,
        sources,
        blocks.join(_assign_slots(sources), ["origin", "block"]),
        crowd,
    )


def _number_duplicates(sizes: DataFrame, crowd: int) -> DataFrame:
    """Add ``copy``, a 1-based index over duplicate rows, by exploding their counts in chunks."""
    counts = sizes.groupBy(*sizes.columns).count()
    chunks = counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", F.lit(crowd)))
    )
    copy_numbers = F.sequence("first", F.least(F.col("first") + crowd - 1, "count"))
    copy_number = F.explode(copy_numbers).alias("copy")
    n_partitions = get_shuffle_partitions(sizes.sparkSession)
    return chunks.repartition(n_partitions, "row", "first").select(
        *sizes.columns, copy_number
    )


def _join_passes_by_copy(
    keyed_docs: DataFrame, passes: DataFrame, key_col: str, word_limit_col: str
) -> DataFrame:
    """Emit each row once per pass that matches its copy number, shuffling the texts only once."""
    copy_col = unique_column_name(keyed_docs, "_copy")
    passes_col = unique_column_name(keyed_docs, "_takes")
    passes_by_key = passes.groupBy(key_col).agg(
        F.collect_list(F.struct("copy", word_limit_col)).alias(passes_col)
    )
    matching_passes = F.filter(
        passes_col, lambda entry: entry["copy"] == F.col(copy_col)
    )
    return (
        keyed_docs.withColumn(
            copy_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        .join(passes_by_key, key_col)
        .withColumn(word_limit_col, F.explode(matching_passes[word_limit_col]))
        .drop(copy_col, passes_col)
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(cap, weight * level)``.

    Sources reach their caps in order of ``cap / weight``. Each source gives a candidate for the
    shared level by assuming that all preceding sources are capped. No candidate overestimates the
    level and one is exact, so the maximum is the true level.
    """
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weight", F.col("weight").cast("double"))
        .withColumn(
            "cap", F.when(F.col("weight") > 0, F.col("source_size") * max_epochs)
        )
    )
    cap_window = Window.orderBy(F.col("cap") / F.col("weight"), "origin")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(full_window) * share
    capped_words = F.zeroifnull(
        F.sum("cap").over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    uncapped_weight = F.sum("weight").over(
        Window.orderBy((F.col("cap") / F.col("weight")).desc(), F.desc("origin"))
    )
    levels = sources.withColumn("level", (budget - capped_words) / uncapped_weight)
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(full_window))
    return levels.select(
        "origin", "source_size", F.coalesce(target, F.lit(0.0)).alias("target")
    )


def _with_block_ranges(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and its cumulative block range, ``low`` to ``high``."""
    n_blocks = F.expr(f"(quota + {block_words - 1}) div {block_words}")
    return (
        targets.withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("high", F.sum(n_blocks).over(Window.orderBy("origin")))
        .withColumn("low", F.col("high") - n_blocks)
    )


def _split_into_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents at their source's block boundaries, returning one row per segment."""
    epochs = F.sequence(F.lit(0), F.expr("(quota - 1) div source_size"))
    passes = (
        doc_sizes.filter("size > 0 AND quota > 0")
        .select(
            "origin", "row", "copy", "size", "quota", F.explode(epochs).alias("epoch")
        )
        .withColumn("lot", F.xxhash64("row", "copy", "epoch", F.lit(seed)))
    )
    # The running sum is computed over equal-sized ranges to spread a large source across tasks.
    order_cols = ["epoch", "lot", "row", "copy"]
    with_offsets = with_preceding_sum(
        passes, ["origin"], order_cols, F.col("size"), "begin"
    )
    within_quota = with_offsets.filter("begin < quota").withColumn(
        "stop", F.expr("least(begin + size, quota)")
    )
    block_ids = F.expr(
        f"sequence(begin div {block_words}, (stop - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest("begin", block_start)
    return within_quota.withColumn("block", F.explode(block_ids)).select(
        *("origin", "block", "row", "copy", "size", "epoch"),
        (segment_start - block_start).alias("position"),
        (segment_start - F.col("begin")).alias("first_word"),
        (F.least("stop", block_start + block_words) - segment_start).alias("n_words"),
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` to a source, with ``block`` as its rank among that source's slots.

    The golden ratio is approximated by a ratio of Fibonacci numbers. The points then form a uniform
    grid with at least one point per block, so every source gets enough slots. A source's surplus
    slots come last and stay empty.
    """
    spark = sources.sparkSession
    active_sources = sources.filter("high > low")
    n_blocks, n_sources = active_sources.agg(
        F.zeroifnull(F.max("high")), F.count("*")
    ).first()
    step, n_slots = 1, 1
    while n_slots < n_blocks:
        step, n_slots = n_slots, step + n_slots
    point = F.expr(
        f"CAST(id AS decimal(19)) * {step} % {n_slots} * {n_blocks} div {n_slots}"
    )
    points = spark.range(n_slots, numPartitions=get_shuffle_partitions(spark)).select(
        F.col("id").alias("slot"), point.alias("point")
    )
    # Use as many bins as sources to turn the range join into an equi-join.
    bin_width = n_blocks // max(n_sources, 1) + 1
    bins = F.explode(
        F.expr(f"sequence(low div {bin_width}, (high - 1) div {bin_width})")
    ).alias("cell")
    ranges = active_sources.select("origin", "low", "high", bins)
    assigned_slots = (
        lookup(
            points.withColumn("cell", F.expr(f"point div {bin_width}")), ranges, "cell"
        )
        .filter("low <= point AND point < high")
        .select("origin", "slot")
    )
    slot_buckets = [F.shiftright("slot", 18)]
    return with_preceding_sum(
        assigned_slots, ["origin"], ["slot"], F.lit(1), "block", slot_buckets
    )
