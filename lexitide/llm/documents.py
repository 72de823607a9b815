"""Shared input and output handling for document operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexitide.llm.arrays import bounded_slices

Kernel = Callable[[pa.Array], Sequence[np.ndarray | pa.Array]]

SLICE_BYTES = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def map_texts(
    docs: DataFrame,
    make_kernel: Callable[[], Kernel],
    result_schema: str,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to ``text``, returning ``passthrough_cols`` then the ``result_schema`` columns for each row.

    Each task creates one kernel and calls it on slices of about ``slice_bytes``, never splitting a text, so
    its memory usage depends on the longest text rather than on the partition size.
    """
    input_df = docs.select(*passthrough_cols, text_or_empty().alias("text"))
    schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(result_schema)]
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = make_kernel()
        for batch in batches:
            for row_slice in bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), slice_bytes
            ):
                *passthrough_arrays, texts = batch[row_slice].columns
                yield pa.record_batch(
                    [*passthrough_arrays, *kernel(texts.cast(pa.string()))],
                    names=schema.names,
                )

    return input_df.mapInArrow(process_batches, schema)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` to positional aliases to avoid name collisions."""
    return docs.toDF(*_passthrough_aliases(docs.columns))


def restore_columns_with_text(
    df: DataFrame, text: Column, columns: Sequence[str]
) -> DataFrame:
    """Undo :func:`alias_passthrough_columns`, replace ``text`` and recompute ``n_chars`` if present."""
    replacements = {"text": text, "n_chars": F.length(text).cast("long")}
    name_pairs = zip(columns, _passthrough_aliases(columns))
    return df.select(
        *(
            replacements.get(name.lower(), F.col(alias)).alias(name)
            for name, alias in name_pairs
        )
    )


def _passthrough_aliases(columns: Sequence[str]) -> list[str]:
    return [
        name if name.lower() in ("doc_id", "text") else f"other{index}"
        for index, name in enumerate(columns)
    ]
