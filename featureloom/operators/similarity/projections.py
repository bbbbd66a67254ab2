"""Locality-sensitive hashing of points by random projection (Datar et al., 2004)."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.names import double_literal_sql
from featureloom.operators.features.vectors import with_dot_products
from featureloom.operators.split import DEFAULT_SEED
from featureloom.operators.storable import Storable

HASHES = "hashes"
_METADATA_KEY = "random_projections"


@dataclass(frozen=True)
class RandomProjections(Storable):
    """Each hash table projects points onto a random unit vector and buckets the result.

    Directions are mutually orthogonal in blocks of up to ``width``. The distance between two
    points' projections onto a block is therefore a lower bound on their true distance, so a join
    can prune distant buckets without false negatives.
    """

    width: int
    n_tables: int
    bucket_length: float = 1.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.width, self.n_tables, self.bucket_length) <= 0:
            raise ValueError(
                f"The width, tables and bucket length must be positive in {self}."
            )

    @classmethod
    def of_table(cls, df: DataFrame) -> "RandomProjections | None":
        """Restore the projections from column metadata, if any. Parquet preserves this metadata."""
        if HASHES not in df.columns or _METADATA_KEY not in df.schema[HASHES].metadata:
            return None
        return cls(**df.schema[HASHES].metadata[_METADATA_KEY])

    @property
    def n_orthogonal(self) -> int:
        """The number of leading directions that are mutually orthogonal."""
        return min(self.n_tables, self.width)

    def directions(self) -> np.ndarray:
        """Return the projection matrix, with one unit row vector per hash table."""
        samples = np.random.RandomState(self.seed).standard_normal(
            (self.n_tables, self.width)
        )
        blocks = []
        for start in range(0, self.n_tables, self.width):
            q, r = np.linalg.qr(samples[start : start + self.width].T)
            blocks.append((q * np.sign(np.diag(r))).T)
        return np.vstack(blocks)

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Add a ``hashes`` column with each point's ``projection`` and ``bucket`` per hash table.

        A DataFrame already hashed with the same parameters is returned unchanged.
        """
        if self.of_table(df) == self:
            return df
        temp_cols = [f"_along_{table}" for table in range(self.n_tables)]
        length = double_literal_sql(self.bucket_length)
        structs = (
            f"struct({x} AS projection, floor({x} / {length}) AS bucket)"
            for x in temp_cols
        )
        hashes = F.expr(f"array({', '.join(structs)})")
        with_metadata = hashes.alias(HASHES, metadata={_METADATA_KEY: asdict(self)})
        return (
            self.project(df, column, temp_cols)
            .withColumn(HASHES, with_metadata)
            .drop(*temp_cols)
        )

    def project(
        self, df: DataFrame, column: str, output_cols: Sequence[str]
    ) -> DataFrame:
        """Add the leading projections as ``output_cols``, reusing ``hashes`` when available."""
        if self.of_table(df) == self:
            precomputed = (
                F.get(HASHES, table)["projection"] for table in range(len(output_cols))
            )
            return df.withColumns(dict(zip(output_cols, precomputed)))
        return with_dot_products(df, column, dict(zip(output_cols, self.directions())))
