"""One-hot encoding of category index columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.functions.vectors import indicator_vector
from featureloom.operators.features.vectors import width_metadata
from featureloom.operators.storable import Storable

LARGEST_CATEGORY = 2**31 - 2


def is_category(column: str) -> Column:
    """Check whether each value is an integer in the valid category index range."""
    return F.col(column).between(0, LARGEST_CATEGORY) & (
        F.col(column) == F.rint(column)
    )


@dataclass(frozen=True)
class OneHot(Storable):
    """A one-hot encoder that stores the vector width of each column.

    Category i sets element i to 1. The last category is encoded as all zeros; otherwise the
    features would always sum to 1 and be collinear with an intercept. The cost of encoding does
    not depend on the width.
    """

    widths: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHot":
        """Use each column's maximum category index as its width, even if the indices have gaps."""
        max_indices = df.agg(
            *(F.max(_to_category_index(name)) for name in columns)
        ).first()
        if any(value is None for value in max_indices):
            raise NotEnoughRows(f"One of {list(columns)} holds no category number.")
        return cls(dict(zip(columns, max_indices)))

    def transform(
        self, df: DataFrame, outputs: Sequence[str] | None = None
    ) -> DataFrame:
        """Encode in place or into ``outputs``. Null and unknown categories map to zero vectors."""
        vectors = {
            output: indicator_vector(_to_category_index(name), width).alias(
                output, metadata=width_metadata(width)
            )
            for (name, width), output in zip(
                self.widths.items(), outputs or self.widths, strict=True
            )
        }
        return df.withColumns(vectors)


def _to_category_index(column: str) -> Column:
    return F.when(is_category(column), F.col(column).cast("int"))
