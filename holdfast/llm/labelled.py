"""Collect size-limited samples of labelled texts for classifier training."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.sources.scratch import materialize

_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts with labels and weights. A weight is the label's inverse sampling rate."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for rows in ``fold``, assigned by the CRC-32 of ``doc_id`` as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def get_binary_labels(
    documents: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents whose ``label_column`` is 0 or 1."""
    int_labels_df = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    )
    return int_labels_df.filter("label in (0, 1)").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )


def collect_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Collect at most ``max_rows`` documents and ``max_bytes`` of text to the driver.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored, as are
    null texts. Documents are sampled by a hash of their id, so the result does not depend on
    partitioning. The sample is balanced across labels, subject to the rows available for each.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(
        labels.groupBy("label").count().orderBy(F.desc("count"), "label").take(max_rows)
    )
    if not label_counts:
        return LabelledSample(pa.array([], pa.string()), np.zeros(0), np.zeros(0))
    count_map = F.map_from_arrays(
        F.lit(list(label_counts)), F.lit(list(label_counts.values()))
    )
    sort_key = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * count_map[F.col("label")]
    sampled_labels_df = (
        labels.withColumn("turn", sort_key)
        .orderBy("turn", "doc_id", "label")
        .limit(max_rows)
    )
    texts_df = documents.select("doc_id", "text").dropna()
    sample_df = materialize(texts_df.join(F.broadcast(sampled_labels_df), "doc_id"))

    size_expr = F.sum(F.octet_length("text").cast("bigint") + _BYTES_PER_ROW)
    doc_sizes = sample_df.groupBy("turn", "doc_id").agg(size_expr).collect()
    selected_ids = ["null"]
    remaining_bytes = max_bytes
    for _, doc_id, doc_bytes in sorted(doc_sizes):
        if doc_bytes <= remaining_bytes:
            selected_ids.append(str(doc_id))
            remaining_bytes -= doc_bytes
    table = sample_df.filter(f"doc_id in ({', '.join(selected_ids)})").toArrow()
    table = table.sort_by([(name, "ascending") for name in ("turn", "label", "text")])
    sample_labels = table["label"].to_pylist()
    sample_counts = Counter(sample_labels)
    weights = np.array(
        [label_counts[label] / sample_counts[label] for label in sample_labels]
    )
    return LabelledSample(
        table["text"].combine_chunks(), np.array(sample_labels), weights
    )
