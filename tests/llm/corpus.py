"""Test helpers for building small synthetic corpora."""

import random

from featureloom.plans.storage import local_frame

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "_input_0",
    "_block",
    "_salt",
    "_key",
    "row",
    "node",
    "n",
    "group",
    "position",
    "first",
    "turn",
    "weight",
    "parts",
    "candidates",
    "draw",
    "id",
    "vector",
    "page",
    "length",
    "a.b",
    "x `y`",
)


def words(seed, n_words):
    """Generate a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdgklmnorstuvz", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def make_random_text(seed, n_sentences, n_words=8):
    """Generate sentences of random words."""
    return " ".join(
        " ".join(words(f"{seed}/{n}", n_words)) + "." for n in range(n_sentences)
    )


def make_df(spark, rows, schema=TEXT_SCHEMA, n_partitions=3):
    """Create a DataFrame from ``rows`` with ``n_partitions`` partitions."""
    return local_frame(spark, rows, schema).repartition(n_partitions)


def with_conflicting_columns(df, *extra_cols):
    """Add ``CONFLICTING_COLUMNS`` and ``extra_cols``, each with its own name as the value."""
    names = (*CONFLICTING_COLUMNS, *extra_cols)
    return df.selectExpr("*", *(f"'{name}'" for name in names)).toDF(
        *df.columns, *names
    )


def assert_conflicting_columns_preserved(rows):
    """Assert that the columns added by ``with_conflicting_columns`` are present and unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def sort_rows(rows):
    """Return the rows as tuples in a deterministic order."""
    return sorted(map(tuple, rows), key=repr)


def components(n_nodes, edges):
    """Return the connected component of each node as a set of nodes."""
    component_by_node = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node


def smallest_id(ids):
    """Return the minimum non-null ID, or None if there is none."""
    return min((value for value in ids if value is not None), default=None)
