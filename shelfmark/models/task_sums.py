"""Sparse aggregation for one model-fitting pass: each task sums its terms locally and shuffles only the partial sums."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parallel arrays of indices and the values to add at each. Indices may repeat.
SparseTerms = tuple[np.ndarray, np.ndarray]


def sum_sparse_terms(
    df: DataFrame, compute_terms: Callable[[pa.RecordBatch], SparseTerms]
) -> SparseTerms:
    """Sum the terms of all batches by index, and return the distinct indices in ascending order with their sums."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indices, sums = np.empty(0, np.int64), np.empty(0)
        for batch_indices, batch_values in map(compute_terms, batches):
            encoded = pa.array(
                np.concatenate([indices, batch_indices])
            ).dictionary_encode()
            indices = encoded.dictionary.to_numpy()
            sums = np.bincount(
                encoded.indices.to_numpy(), np.concatenate([sums, batch_values])
            )
        yield pa.record_batch({"slot": indices, "value": sums})

    totals = (
        df.mapInArrow(sum_partition, "slot bigint, value double")
        .groupBy("slot")
        .sum("value")
    )
    indices, sums = totals.toArrow().sort_by("slot").columns
    return indices.to_numpy(), sums.to_numpy()
