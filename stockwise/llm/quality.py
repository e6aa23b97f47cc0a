"""Quality rules: two fixed rules on counts, then a calibrated model against a fixed threshold.

The model is a logistic regression on hashed word and character n-grams.  It is trained on a bounded sample
of labelled documents and then judges every document that the fixed rules let through, batch by batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.frames import read_corpus, with_text_columns
from stockwise.llm.measures import measure
from stockwise.llm.scorer import Scorer, features, train
from stockwise.llm.texts import Texts, blocks

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A document is kept where the calibrated probability of good quality reaches this.
KEEP_FROM = 0.5
# Most labelled documents that the model is trained on, drawn by a hash of the id.
TRAINING_ROWS = 1500

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def sample_features(sample: DataFrame) -> list[tuple[tuple[np.ndarray, np.ndarray], float]]:
    """Features and target of each row of a bounded table (``text``, ``target``), in a fixed order."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in blocks(batch["text"]):
                found = features(texts.find_words())
                yield pa.record_batch([
                    batch["place"][first:last], batch["target"][first:last],
                    pa.array([b.astype(np.uint32).tobytes() for b, _ in found], pa.binary()),
                    pa.array([v.tobytes() for _, v in found], pa.binary()),
                ], ["place", "target", "buckets", "shares"])

    placed = sample.select("text", F.col("target").cast("double"), F.xxhash64("text", "target").alias("place"))
    rows = placed.mapInArrow(extract, "place long, target double, buckets binary, shares binary").collect()
    rows.sort(key=lambda r: r.place)
    return [((np.frombuffer(r.buckets, np.uint32), np.frombuffer(r.shares, np.float32)), r.target) for r in rows]


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Scorer:
    """Train on at most ``rows`` documents that ``labels`` (doc_id, quality 0 or 1) covers.

    Without any labelled document, the model keeps everything.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("target"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    found = sample_features(sample)
    return train([f for f, _ in found], np.array([t for _, t in found]))


def quality_rules(
    docs: DataFrame, model: Scorer, keep_from: float = KEEP_FROM, text: str = "text", keep_text: bool = True
) -> DataFrame:
    """``docs`` with word counts, base_failed (a fixed rule rejects it), quality (probability) and kept.

    NULL and empty texts have no words and fail the fixed rules.  Existing columns of these names are
    replaced; ``keep_text=False`` leaves the text itself out.
    """

    def judge(texts: Texts) -> dict[str, np.ndarray]:
        counts = measure(texts.find_words())
        quality = model.probability(texts)
        failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
        return counts | {"base_failed": failed, "quality": quality, "kept": ~failed & (quality >= keep_from)}

    added = dict.fromkeys(COUNTS, "long") | {"base_failed": "boolean", "quality": "double", "kept": "boolean"}
    return with_text_columns(docs, text, judge, added, keep_text)


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every document of the corpus, with the counts behind it."""
    docs = read_corpus(spark, tables_dir)
    model = train_quality_model(docs, read_corpus(spark, tables_dir, "labels"))
    found = quality_rules(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", *COUNTS, "base_failed", "kept", "quality")
