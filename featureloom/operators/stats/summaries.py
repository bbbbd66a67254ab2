"""Single-pass column quantiles and per-slot vector statistics.

The partial results are too large for a global aggregation, which would merge them all in one task.
Instead, quantile sketches use tree aggregation and each slot is aggregated independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.functions.numeric import finite_or_null
from featureloom.functions.vectors import vector_entries, vector_width

# This relative rank error keeps a quantile sketch to a few hundred kilobytes.
DEFAULT_RANK_ERROR = 2e-4

# At this width, a model with one value per slot takes 32 MB.
MAX_SLOTS = 2**22

# Sentinel slot for an extra entry that records each vector's width.
_WIDTH_SLOT = -1


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> list[list[float]]:
    """Return approximate quantiles of each column's finite values (empty if it has none)."""
    finite_df = df.select(
        *(finite_or_null(name).alias(f"_{i}") for i, name in enumerate(columns))
    )
    return finite_df.approxQuantile(finite_df.columns, list(probabilities), rank_error)


@dataclass(frozen=True, eq=False)
class SlotSummary:
    """Per-slot statistics over ``n_rows`` vectors, including implicit zeros in sparse vectors."""

    n_rows: int
    minimum: np.ndarray
    maximum: np.ndarray
    n_nonzero: np.ndarray


def summarize_slots(df: DataFrame, column: str) -> SlotSummary:
    """Summarise a column of equal-width vectors. Cost is linear in the number of stored entries."""
    width_entry = F.struct(
        F.lit(_WIDTH_SLOT).alias("slot"),
        vector_width(column).cast("double").alias("value"),
    )
    slot_stats = (
        df.select(F.inline(F.array_append(vector_entries(column), width_entry)))
        .where(f"value != 0 AND slot < {MAX_SLOTS}")
        .groupBy("slot")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .to_pandas()
        .set_index("slot")
    )
    if slot_stats.empty:
        raise NotEnoughRows(f"There are no vectors in {column}.")
    n_rows, min_width, width = map(int, slot_stats.loc[_WIDTH_SLOT])
    if min_width != width:
        raise ValueError(f"{column} mixes the widths {min_width} and {width}.")
    if width > MAX_SLOTS:
        raise ValueError(
            f"Slot summaries are limited to a width of {MAX_SLOTS}, got {width}."
        )

    n_nonzero, low, high = slot_stats.reindex(range(width), fill_value=0).to_numpy().T
    has_zero = n_nonzero < n_rows
    minimum = np.where(has_zero, np.minimum(low, 0.0), low)
    maximum = np.where(has_zero, np.maximum(high, 0.0), high)
    return SlotSummary(n_rows, minimum, maximum, n_nonzero)
