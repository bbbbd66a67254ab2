"""Encoding of categorical and numeric columns into a label and a single feature vector."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import RFormula
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.functions.names import quoted
from featureloom.operators.features.categories import CategoryIndex
from featureloom.operators.features.one_hot import OneHot
from featureloom.operators.features.vectors import assemble, interact
from featureloom.operators.prepare import check_label_leakage
from featureloom.operators.storable import Storable


@dataclass(frozen=True)
class FeatureEncoder(Storable):
    """Assembles one-hot encoded categories, then numeric and vector columns, into ``features``.

    Null and unseen values are encoded as all zeros, as is the least frequent category when
    ``drop_last`` is set.
    """

    categories: Mapping[str, CategoryIndex]
    numeric: tuple[str, ...]
    drop_last: bool = True

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categorical: Sequence[str],
        numeric: Sequence[str],
        drop_last: bool = True,
    ) -> "FeatureEncoder":
        """Fit an index for every categorical column in one pass."""
        return cls(CategoryIndex.fit_each(df, categorical), tuple(numeric), drop_last)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` column."""
        one_hot_cols = [f"_indicator_{i}" for i in range(len(self.categories))]
        encoded_df = _one_hot_encode(df, self.categories, one_hot_cols, self.drop_last)
        return assemble(encoded_df, [*one_hot_cols, *self.numeric]).drop(*one_hot_cols)


@dataclass(frozen=True)
class TabularEncoder(Storable):
    """Indexes a string label and assembles one-hot encoded categories, then numeric columns."""

    label: str
    label_index: CategoryIndex
    features: FeatureEncoder

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str,
        categorical: Sequence[str],
        numeric: Sequence[str],
    ) -> "TabularEncoder":
        """Fit indexes for the label and every categorical column in one pass."""
        check_label_leakage(label, [*categorical, *numeric])
        indexes = _fit_indexes(df, [label, *categorical])
        return cls(label, indexes.pop(label), FeatureEncoder(indexes, tuple(numeric)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``, plus ``label`` if ``df`` contains the label column."""
        if self.label in df.columns:
            df = self.label_index.transform(df, self.label, "label")
        return self.features.transform(df)


@dataclass(frozen=True)
class FormulaEncoder(Storable):
    """Builds ``features`` and ``label`` from an R-style formula such as ``y ~ a + b + a:b``.

    Spark resolves the formula into ``terms``. String columns are one-hot encoded via lookup tables,
    which supports empty strings, single-category columns and cardinalities too high for one
    machine. A column's least frequent category is always the reference level, encoded as all zeros.
    """

    label: str
    label_index: CategoryIndex | None
    categories: Mapping[str, CategoryIndex]
    terms: tuple[str, ...]

    @staticmethod
    def columns_of(df: DataFrame, formula: str) -> list[str]:
        """Return the label column, then the columns the formula references by name or via ``.``."""
        label, tilde, terms = (part.strip() for part in formula.partition("~"))
        if not tilde:
            raise ValueError(
                f"A formula has the form 'label ~ terms', got {formula!r}."
            )
        referenced = re.findall(r"[\w.]+", terms)
        check_label_leakage(label, referenced)
        candidate_cols = (name for name in df.columns if name != label)
        return [
            label,
            *(
                name
                for name in candidate_cols
                if name in referenced or "." in referenced
            ),
        ]

    @classmethod
    def fit(cls, df: DataFrame, formula: str) -> "FormulaEncoder":
        """Fit indexes for the formula's string columns in one pass."""
        cols = cls.columns_of(df, formula)
        label = cols[0]
        indexes = _fit_indexes(
            df, [c for c, dtype in df.dtypes if dtype == "string" and c in cols]
        )
        return cls(label, indexes.pop(label, None), indexes, _terms(df, cols, formula))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``, plus ``label`` if ``df`` contains the label column."""
        one_hot_cols = {
            name: f"_indicator_{i}" for i, name in enumerate(self.categories)
        }
        encoded_df = _one_hot_encode(df, self.categories, list(one_hot_cols.values()))
        inputs = []
        for i, term in enumerate(self.terms):
            factors = [one_hot_cols.get(name, name) for name in term.split(":")]
            inputs.append(factors[0] if len(factors) == 1 else f"_term_{i}")
            if len(factors) > 1:
                encoded_df = interact(encoded_df, factors, inputs[-1])
        assembled_df = assemble(encoded_df, inputs).select(
            *map(quoted, df.columns), "features"
        )
        if self.label not in df.columns:
            return assembled_df
        if self.label_index is None:
            return assembled_df.withColumn("label", F.col(self.label).cast("double"))
        return self.label_index.transform(assembled_df, self.label, "label")


def _terms(df: DataFrame, columns: Sequence[str], formula: str) -> tuple[str, ...]:
    """Resolve a formula into terms such as ``a`` and ``a:b``, treating all columns as numeric."""
    empty_df = df.sparkSession.range(0).select(
        *(F.lit(0.0).alias(name) for name in columns)
    )
    features = (
        RFormula(formula=formula).fit(empty_df).transform(empty_df).schema["features"]
    )
    return tuple(
        attr["name"] for attr in features.metadata["ml_attr"]["attrs"]["numeric"]
    )


def _fit_indexes(df: DataFrame, columns: Sequence[str]) -> dict[str, CategoryIndex]:
    indexes = CategoryIndex.fit_each(df, columns)
    empty_cols = [name for name, index in indexes.items() if index.size == 0]
    if empty_cols:
        raise NotEnoughRows(f"There are no values in {empty_cols}.")
    return indexes


def _one_hot_encode(
    df: DataFrame,
    categories: Mapping[str, CategoryIndex],
    outputs: Sequence[str],
    drop_last: bool = True,
) -> DataFrame:
    """Index and one-hot encode each string column into its output column."""
    widths = {}
    for (name, index), output in zip(categories.items(), outputs, strict=True):
        df = index.number(df, name, output)
        widths[output] = max(index.size - drop_last, 0)
    return OneHot(widths).transform(df)
