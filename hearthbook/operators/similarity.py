"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks.

Texts are deduplicated before comparison. In a block with few distinct texts, pairwise comparison
is cheaper than indexing. In larger blocks, only texts that share a signature are compared; any
two texts within the maximum edit distance are guaranteed to share one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup, union_by_name
from hearthbook.sources.storage import materialise

MAX_EDIT_DISTANCE = 2
SMALL_BLOCK_THRESHOLD = 256

_TILE_ROWS = 512
_SHORT_TEXT_THRESHOLD = 48
_SEGMENT_COUNT = 8


def find_near_duplicates(
    df: DataFrame,
    id_column: str,
    blocking_keys: Sequence[str],
    text_column: str,
    small_block_threshold: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Find all row pairs that match on ``blocking_keys`` and whose texts are at most two edits apart.

    Returns ``id``, the larger ``other_id`` and ``edit_distance``. Output is quadratic in the number of
    rows sharing a text; use :func:`build_near_duplicate_edges` if only the clusters are needed. Rows
    sharing a text are hashed into tiles of bounded size, and tile pairs are distributed across all tasks.
    """
    df = _assign_blocking_keys(df, id_column, blocking_keys, text_column)
    texts = _distinct_texts(df)
    exact_matches = texts.filter(F.col("copies") > 1).withColumns(
        {"other_text": F.col("text"), "edit_distance": F.lit(0)}
    )
    matches = union_by_name(
        [exact_matches, _find_similar_text_pairs(texts, small_block_threshold)]
    ).select("block", "text", "other_text", "edit_distance")
    tiles = (
        lookup(df, texts, ["block", "text"], "inner")
        .groupBy(
            "block",
            "text",
            F.pmod(F.xxhash64("id"), F.ceil(F.col("copies") / _TILE_ROWS)).alias(
                "tile"
            ),
        )
        .agg(F.collect_list("id").alias("ids"))
    )
    tile_counts = texts.select(
        "block", F.col("text").alias("other_text"), F.ceil(F.col("copies") / _TILE_ROWS)
    )
    # Set the partition count explicitly: AQE sizes tasks by input bytes, and the input is small here.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_other_tile = F.when(F.col("edit_distance") == 0, F.col("tile")).otherwise(0)
    pairs = (
        lookup(tiles, matches, ["block", "text"], "inner")
        .transform(
            lookup,
            tile_counts.toDF("block", "other_text", "tiles"),
            ["block", "other_text"],
            "inner",
        )
        .repartition(num_partitions, "block", "text", "other_text", "tile")
        .withColumn(
            "other_tile", F.explode(F.sequence(min_other_tile, F.col("tiles") - 1))
        )
        .join(
            tiles.toDF("block", "other_text", "other_tile", "other_ids"),
            ["block", "other_text", "other_tile"],
        )
        .repartition(
            num_partitions, "block", "text", "other_text", "tile", "other_tile"
        )
        .withColumn(
            "mirrored",
            (F.col("edit_distance") == 0) & (F.col("tile") == F.col("other_tile")),
        )
        .withColumn("id", F.explode("ids"))
        .withColumn("other_id", F.explode("other_ids"))
    )
    return pairs.filter(~F.col("mirrored") | (F.col("id") < F.col("other_id"))).select(
        F.least("id", "other_id").alias("id"),
        F.greatest("id", "other_id").alias("other_id"),
        "edit_distance",
    )


def build_near_duplicate_edges(
    df: DataFrame, id_column: str, blocking_keys: Sequence[str], text_column: str
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting the same rows as :func:`find_near_duplicates`, with one per exact duplicate."""
    df = _assign_blocking_keys(df, id_column, blocking_keys, text_column)
    texts = _distinct_texts(df)
    exact_duplicates = lookup(
        df, texts.filter(F.col("copies") > 1), ["block", "text"], "inner"
    )
    similar_text_edges = _find_similar_text_pairs(texts, SMALL_BLOCK_THRESHOLD).select(
        "first_id", "other_first_id"
    )
    return (
        exact_duplicates.select("id", "first_id")
        .union(similar_text_edges)
        .toDF("a", "b")
    )


def _assign_blocking_keys(
    df: DataFrame, id_column: str, blocking_keys: Sequence[str], text_column: str
) -> DataFrame:
    non_null_df = df.dropna(subset=[*blocking_keys, text_column])
    return materialise(
        non_null_df.select(F.struct(*blocking_keys), text_column, id_column).toDF(
            "block", "text", "id"
        )
    )


def _distinct_texts(df: DataFrame) -> DataFrame:
    return materialise(
        df.groupBy("block", "text").agg(
            F.count("*").alias("copies"), F.min("id").alias("first_id")
        )
    )


def _find_similar_text_pairs(texts: DataFrame, small_block_threshold: int) -> DataFrame:
    block_sizes = (
        texts.groupBy("block").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    text = F.col("text")
    length = F.length("text")
    empty_array = F.array().cast("array<bigint>")
    signatures = F.when(
        F.col("size") <= small_block_threshold, F.array(F.lit(0).cast("bigint"))
    ).otherwise(
        F.array_union(
            F.when(
                length <= _SHORT_TEXT_THRESHOLD + MAX_EDIT_DISTANCE,
                _deletion_signatures(text),
            ).otherwise(empty_array),
            F.when(length > _SHORT_TEXT_THRESHOLD, _segment_signatures(text)).otherwise(
                empty_array
            ),
        )
    )
    left_signatures = lookup(texts, block_sizes, "block", "inner").select(
        "block", F.explode(signatures).alias("signature"), "text", "first_id"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    right_signatures = left_signatures.toDF(
        "block", "signature", "other_text", "other_first_id"
    ).hint("merge")
    return (
        left_signatures.join(right_signatures, ["signature", "block"])
        .filter(F.col("first_id") < F.col("other_first_id"))
        .withColumn(
            "edit_distance", F.levenshtein("text", "other_text", MAX_EDIT_DISTANCE)
        )
        .filter(F.col("edit_distance") > 0)
        .drop("signature")
        .distinct()
    )


def _deletion_signatures(text: Column) -> Column:
    """Hash every variant of the text with up to two characters deleted. Near duplicates share a variant."""
    past_end = F.length(text) + 1

    def hash_variant(first_pos: Column, second_pos: Column) -> Column:
        prefix = text.substr(F.lit(1), first_pos - 1)
        middle = text.substr(first_pos + 1, second_pos - first_pos - 1)
        return F.xxhash64(
            F.concat(prefix, middle, text.substr(second_pos + 1, past_end))
        )

    def hash_variants_from(first_pos: Column) -> Column:
        return F.transform(
            F.sequence(first_pos, past_end),
            lambda second_pos: hash_variant(first_pos, second_pos),
        )

    return F.flatten(F.transform(F.sequence(F.lit(1), past_end), hash_variants_from))


def _segment_signatures(text: Column) -> Column:
    """Return a fixed number of signatures for a long text, which would have too many deletion variants.

    Split the shorter of two near-duplicate texts into segments. Two edits affect at most two segments,
    and the substrings before, between and after them appear unchanged in the other text, with the
    middle one shifted by at most one position. Each signature covers one combination of the shorter
    length, the two edited segments and that shift.
    """
    alignments = [
        [length_diff, first_segment, second_segment, shift]
        for length_diff in range(MAX_EDIT_DISTANCE + 1)
        for first_segment, second_segment in combinations(range(_SEGMENT_COUNT), 2)
        for shift in (-1, 0, 1)
        if abs(length_diff - shift) <= 1
    ]

    def build_signature(alignment: Column) -> Column:
        length_diff, first_segment, second_segment, shift = (
            alignment[index] for index in range(4)
        )
        length = F.length(text) - length_diff

        def segment_offset(segment: Column) -> Column:
            return (length * segment / _SEGMENT_COUNT).cast("int")

        prefix = text.substr(F.lit(1), segment_offset(first_segment))
        middle = text.substr(
            segment_offset(first_segment + 1) + shift + 1,
            segment_offset(second_segment) - segment_offset(first_segment + 1),
        )
        suffix = text.substr(
            segment_offset(second_segment + 1) + length_diff + 1, length
        )
        return F.xxhash64(length, first_segment, second_segment, prefix, middle, suffix)

    return F.transform(
        F.from_json(F.lit(str(alignments)), "array<array<int>>"), build_signature
    )
