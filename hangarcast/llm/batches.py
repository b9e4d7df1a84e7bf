"""Apply vectorised functions to a text column in batches limited by bytes rather than rows.

Python workers are reused across tasks, so each task releases its working memory after its last
batch.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hangarcast.llm.kernels.arrays import release_freed_memory, slices_by_weight

# Intermediate arrays use roughly 20 times as much memory as the input text.
BATCH_BYTES = 1 << 20


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of at most ``max_bytes`` bytes.

    An oversized text gets its own slice and is never split.
    """
    return slices_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]
    release_freed_memory()


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``batch_fn``, which must return one value per text.

    Only the text column and the result are transferred between the JVM and Python.
    """

    def process_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            for row_slice in slice_texts_by_bytes(texts, max_bytes):
                yield batch_fn(texts[row_slice])
        release_freed_memory()

    return F.arrow_udf(process_batches, return_type)


def struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from NumPy or Arrow arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()
