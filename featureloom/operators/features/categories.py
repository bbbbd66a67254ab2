"""Frequency-ordered string indexing for categorical columns of any cardinality.

Labels are stored in a lookup table rather than in a dictionary on the driver, so indexing scales
to columns with billions of distinct values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.operators.storable import Storable
from featureloom.plans.joins import lookup_join
from featureloom.plans.ordering import number_rows
from featureloom.plans.storage import (
    SizedTable,
    durable_path,
    local_frame,
    materialize,
    read_sized,
)
from featureloom.settings import INLINE_ROWS

_TABLE_COLUMNS = "_label string, _index bigint"
_TABLE_KEY = "label_table"
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class CategoryIndex(Storable):
    """A label lookup table, indexed from 0 by descending frequency, then code point order."""

    table: SizedTable

    @property
    def size(self) -> int:
        """The number of labels."""
        return self.table.n_rows

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "CategoryIndex":
        """Fit an index on a column's non-null values. Labels are case- and whitespace-sensitive."""
        return cls.fit_each(df, [column])[column]

    @classmethod
    def fit_each(
        cls, df: DataFrame, columns: Sequence[str]
    ) -> dict[str, "CategoryIndex"]:
        """Fit one index per column in a single pass over ``df``."""
        if not columns:
            return {}
        values = F.posexplode(
            F.array(*(F.col(name).cast("string") for name in columns))
        )
        non_null_df = df.select(values.alias("_column", "_label")).filter(
            "_label IS NOT NULL"
        )
        counts_df = materialize(
            non_null_df.groupBy("_column", "_label").count(), "label-counts"
        )
        return {
            name: cls._from_counts(
                counts_df.filter(F.col("_column") == i).drop("_column")
            )
            for i, name in enumerate(columns)
        }

    @classmethod
    def from_labels(cls, spark: SparkSession, labels: Sequence[str]) -> "CategoryIndex":
        """Build an index from distinct ``labels``, preserving their order."""
        if len(set(labels)) != len(labels):
            raise ValueError("Labels must be distinct.")
        labels_df = local_frame(spark, zip(labels, range(len(labels))), _TABLE_COLUMNS)
        n_bytes = sum(len(label.encode()) + _ROW_OVERHEAD_BYTES for label in labels)
        return cls(SizedTable(labels_df, len(labels), n_bytes))

    @classmethod
    def of_column(cls, df: DataFrame, column: str) -> "CategoryIndex":
        """Reconstruct the index from an indexed column's metadata."""
        spark = df.sparkSession
        metadata = df.schema[column].metadata
        if _TABLE_KEY in metadata:
            return cls(read_sized(spark, metadata[_TABLE_KEY], _TABLE_COLUMNS))
        if "vals" in metadata.get("ml_attr", {}):
            return cls.from_labels(spark, metadata["ml_attr"]["vals"])
        raise ValueError(f"The metadata of {column} holds no labels.")

    @classmethod
    def _from_counts(cls, counts_df: DataFrame) -> "CategoryIndex":
        spark = counts_df.sparkSession
        limit = INLINE_ROWS.of(spark)
        rows = counts_df.take(limit + 1)
        if len(rows) <= limit:
            sorted_rows = sorted(rows, key=lambda row: (-row["count"], row["_label"]))
            return cls.from_labels(spark, [row["_label"] for row in sorted_rows])
        indexed_df = number_rows(counts_df, [F.desc("count"), "_label"], "_index")
        path = durable_path(spark, "labels")
        indexed_df.select("_label", "_index").write.parquet(path)
        return cls(read_sized(spark, path, _TABLE_COLUMNS))

    def transform(
        self, df: DataFrame, column: str, output: str, keep_unseen: bool = False
    ) -> DataFrame:
        """Index the values with ``number`` and attach nominal metadata with the label table's path.

        Regardless of its size, the label table is stored in the warehouse, or alongside the saved
        index if the index was loaded from storage.
        """
        attribute = {"type": "nominal", "num_vals": self.size + keep_unseen}
        metadata = {"ml_attr": attribute, _TABLE_KEY: self._durable_table}
        return self.number(df, column, output, keep_unseen).withMetadata(
            output, metadata
        )

    def number(
        self, df: DataFrame, column: str, output: str, keep_unseen: bool = False
    ) -> DataFrame:
        """Add a column with the category index of each value.

        Null and unseen values map to null, or to the next unused index if ``keep_unseen`` is set.
        """
        keyed_df = df.withColumn("_label", F.col(column).cast("string"))
        index = (
            F.coalesce("_index", F.lit(self.size)) if keep_unseen else F.col("_index")
        )
        indexed_df = lookup_join(keyed_df, self.table, ["_label"]).withColumn(
            output, index
        )
        return indexed_df.drop("_label", "_index")

    def restore(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Map the indices in ``column`` back to their labels. Unknown indices map to null."""
        keyed_df = df.withColumn("_index", F.col(column).cast("bigint"))
        labelled_df = lookup_join(keyed_df, self.table, ["_index"])
        return labelled_df.withColumn(output, F.col("_label")).drop("_label", "_index")

    def labels(self) -> list[str]:
        """Collect all labels to the driver in index order, as Spark's ``IndexToString`` expects."""
        return self.table.df.toArrow().sort_by("_index")["_label"].to_pylist()

    @cached_property
    def _durable_table(self) -> str:
        if self.table.path is not None:
            return self.table.path
        path = durable_path(self.table.df.sparkSession, "labels")
        self.table.df.coalesce(1).write.parquet(path)
        return path


def restore_labels(df: DataFrame, column: str, output: str) -> DataFrame:
    """Convert an indexed column back to string labels using only its metadata."""
    return CategoryIndex.of_column(df, column).restore(df, column, output)


def most_frequent(df: DataFrame, column: str) -> str:
    """Return a column's most frequent non-null value, breaking ties by code point order."""
    counts_df = (
        df.select(F.col(column).alias("value")).dropna().groupBy("value").count()
    )
    top_row = counts_df.orderBy(F.desc("count"), "value").first()
    if top_row is None:
        raise NotEnoughRows(f"There are no values in {column}.")
    return top_row.value
