"""DataFrame helpers for batching text in tasks and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import sizes_to_offsets
from hearthbook.session import session_settings
from hearthbook.sources.storage import materialise

BLOCK_BYTES = 1 << 19
# Per-row overhead added to each text's size, which also limits the number of short texts in a block.
_ROW_BYTES = 64
_BITMAP_WORDS = 1 << 20
_STEP_SETTINGS = {
    # Without this, Spark keeps shuffle files until garbage collection, so a multi-step
    # operator would need local disk for all of its shuffles at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process small blocks anyway, so larger batches only waste off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def iter_text_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts`` covering at most ``block_bytes`` each. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(
        np.asarray(pc.binary_length(texts).fill_null(0)) + _ROW_BYTES
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by the size of their ``text`` column to limit task memory usage."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], block_bytes):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each block of texts. ``func`` must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, block_bytes):
                yield func(texts[row_slice])

    return F.arrow_udf(process_batches, return_type)


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions, and drop rows with a null id."""
    texts_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
    )
    return texts_df.dropna(subset="doc_id")


def might_be_in(doc_id: Column, ids: DataFrame) -> Column:
    """Test ``doc_id`` against a single-hash Bloom filter built from the single-column DataFrame ``ids``.

    Filtering on this before a join avoids shuffling most texts. There are no false negatives and few false
    positives. The bitmap is capped at 8 MB, so tens of millions of ids saturate it and every row passes.
    """
    num_words = min(ids.count() // 2 + 1, _BITMAP_WORDS)

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value.cast("long"))
        return F.pmod(F.shiftright(hashed, 6), F.lit(num_words)), F.pmod(
            hashed, F.lit(64)
        ).cast("int")

    bitmasks_df = (
        ids.select(*get_bit_position(ids[0]))
        .toDF("word", "bit")
        .selectExpr("word", "shiftleft(1L, bit) AS bits")
    )
    zero_words_df = ids.sparkSession.range(num_words).selectExpr("id", "0L")
    words_df = (
        bitmasks_df.union(zero_words_df)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitmap_df = materialise(
        words_df.agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "bitmap"
            )
        )
    )
    word_index, bit_index = get_bit_position(doc_id)
    return F.getbit(F.get(bitmap_df.scalar(), word_index.cast("int")), bit_index) == 1


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and clean up its shuffle files."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialise(df)
