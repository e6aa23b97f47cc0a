"""Shared helpers of the corpus operators: reading tables and carrying a caller's columns untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.texts import Texts, blocks

ROW = "row"


def read_corpus(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def packed(df: DataFrame, **derived: Column) -> DataFrame:
    """The caller's columns as one struct ``row`` beside ``derived``, so that no name can clash with ours."""
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW)
    return df.select(whole, *[c.alias(n) for n, c in derived.items()])


def unpacked(df: DataFrame, **added: Column) -> DataFrame:
    """The caller's columns again, then ``added``; an added column replaces one of the same name."""
    taken = {n.lower() for n in added}
    kept = [F.col(ROW).getField(c).alias(c) for c in df.schema[ROW].dataType.names if c.lower() not in taken]
    return df.select(*kept, *[c.alias(n) for n, c in added.items()])


def unsigned_fraction(h: Column) -> Column:
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftrightunsigned(h, 11) / F.lit(float(1 << 53))


def with_text_columns(
    docs: DataFrame, text: str, compute: Callable[[Texts], dict[str, np.ndarray]], added: dict[str, str], keep_text: bool = True
) -> DataFrame:
    """``docs`` with one column per entry of ``added`` (name -> Spark type), computed from whole texts in Arrow batches.

    An added column replaces one of the same name; ``keep_text=False`` leaves the text column out of the result.
    """
    rest = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in rest]).alias(ROW), F.col(f"`{text}`").cast("string").alias("text"))
    carried = [ROW, "text"] if keep_text else [ROW]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in blocks(batch["text"]):
                found = compute(texts)
                columns = [batch[c][first:last] for c in carried] + [pa.array(found[n]) for n in added]
                yield pa.record_batch(columns, [*carried, *(f"new_{n}" for n in added)])

    types = [f"row {rows.schema[ROW].dataType.simpleString()}", *["text string"] * keep_text, *(f"new_{n} {t}" for n, t in added.items())]
    mapped = rows.mapInArrow(run, ", ".join(types))
    taken = {n.lower() for n in added} | (set() if keep_text else {text.lower()})
    kept = [F.col("text").alias(c) if c == text else F.col(ROW).getField(c).alias(c) for c in docs.columns if c.lower() not in taken]
    return mapped.select(*kept, *[F.col(f"new_{n}").alias(n) for n in added])
