"""Mean and median imputation of missing numeric values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numeric import finite_or_null, is_missing
from featureloom.operators.stats.summaries import (
    DEFAULT_RANK_ERROR,
    approximate_quantiles,
)
from featureloom.operators.storable import Storable


@dataclass(frozen=True)
class Imputer(Storable):
    """Replaces missing values with a per-column fill value."""

    fills: Mapping[str, float | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        strategy: str = "mean",
        rank_error: float = DEFAULT_RANK_ERROR,
        default: float | None = None,
    ) -> "Imputer":
        """Compute the ``mean`` or ``median`` of each column's finite values in a single pass.

        The median is a value from the column, with a relative rank error of at most ``rank_error``.
        Columns with no finite values fall back to ``default``.
        """
        if strategy == "mean":
            fills = df.agg(*(F.avg(finite_or_null(name)) for name in columns)).first()
        elif strategy == "median":
            medians = approximate_quantiles(df, columns, [0.5], rank_error)
            fills = [quantiles[0] if quantiles else None for quantiles in medians]
        else:
            raise ValueError(f"The strategy must be mean or median, got {strategy}.")
        return cls(
            {
                name: default if fill is None else fill
                for name, fill in zip(columns, fills)
            }
        )

    def transform(
        self, df: DataFrame, outputs: Sequence[str] | None = None
    ) -> DataFrame:
        """Impute null and NaN values, in place or into ``outputs``. Infinities are preserved."""
        imputed_cols = (
            F.when(is_missing(name), fill).otherwise(F.col(name))
            for name, fill in self.fills.items()
        )
        return df.withColumns(
            dict(zip(outputs or self.fills, imputed_cols, strict=True))
        )
