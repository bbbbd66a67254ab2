"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.names import ColumnOrName, quoted
from featureloom.plans.storage import materialize


def named(value: ColumnOrName) -> Column:
    """Resolve a string to the column with exactly that name; return a Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def stash_input_columns(df: DataFrame, /, **working_columns: ColumnOrName) -> DataFrame:
    """Add ``working_columns`` and give the input columns internal names to avoid collisions."""
    extended_df = df.select("*", *map(named, working_columns.values()))
    return extended_df.toDF(
        *map(_input_column_name, range(len(df.columns))), *working_columns
    )


def restore(
    stashed_df: DataFrame, original: DataFrame, /, **outputs: ColumnOrName
) -> DataFrame:
    """Undo ``stash_input_columns``, restoring the columns of ``original``.

    Each of ``outputs`` replaces the column of the same name (ignoring case) or is appended.
    """
    pending = {
        name.lower(): named(value).alias(name) for name, value in outputs.items()
    }
    output_names, columns = set(pending), []
    for position, name in enumerate(original.columns):
        if name.lower() not in output_names:
            columns.append(F.col(_input_column_name(position)).alias(name))
        elif name.lower() in pending:
            columns.append(pending.pop(name.lower()))
    return stashed_df.select(*columns, *pending.values())


def row_key(id_column: ColumnOrName, content: ColumnOrName) -> Column:
    """Build a join key that tolerates null or duplicate ids. Identical rows share a key."""
    return F.xxhash64(named(id_column), named(content), named(content).isNull())


def uniform_draw(seed: int, *values: ColumnOrName) -> Column:
    """Hash the arguments to a deterministic pseudorandom number in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *map(named, values)), 12)
    return (bits + 0.5) / 2**52


def sample_by_lowest_draw(df: DataFrame, n_rows: int) -> DataFrame:
    """Deterministically sample up to ``n_rows`` distinct rows with the lowest uniform ``draw``.

    Rows whose draw is far too high to be selected are filtered out first; otherwise every task
    would emit its own ``n_rows`` candidates.
    """
    candidates = df.filter(F.col("draw") < (2 * n_rows + 100) / max(df.count(), 1))
    return candidates.distinct().orderBy("draw").limit(n_rows)


def sample_rows_by_id(
    df: DataFrame, eligible_df: DataFrame, id_column: str, n_ids: int
) -> DataFrame:
    """Deterministically sample up to ``n_ids`` ids also in ``eligible_df``; return all their rows.

    Only ids are shuffled. The sample is bounded, so it is broadcast regardless of input size.
    """
    input_ids, eligible_ids = (
        table.select(named(id_column).alias("id")).distinct()
        for table in (df, eligible_df)
    )
    common_ids = input_ids.join(eligible_ids, "id", "semi").withColumn(
        "draw", uniform_draw(0, "id")
    )
    sampled_ids = sample_by_lowest_draw(materialize(common_ids, "ids"), n_ids)
    stashed_df = stash_input_columns(df, id=id_column)
    return restore(stashed_df.join(F.broadcast(sampled_ids), "id", "semi"), df)


def _input_column_name(place: int) -> str:
    return f"_input_{place}"
