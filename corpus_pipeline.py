"""Build training batches from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.llm import queries
from featureloom.llm.credentials import redact_secrets
from featureloom.llm.mixing import mix_sources, repeat_copies
from featureloom.llm.ngram_join import NgramJoin
from featureloom.llm.packing import plan_batches
from featureloom.llm.rows import restore, stash_input_columns
from featureloom.llm.tables import read_documents, read_labels
from featureloom.llm.tokens import BytePairTokenizer, word_count
from featureloom.plans.partitions import spread
from featureloom.plans.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags.

    Null and empty texts are scored like non-toxic text. Duplicate rows get the same result.
    """
    model = queries.fit_toxicity(
        docs.select("doc_id", "text"), read_labels(spark, sf_dir)
    )
    return docs.filter(model.score("text") < queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by 5-word shingle similarity (threshold 0.8), keeping the lowest id per group.

    Duplicate rows are removed too. Texts with no words never match and are all kept.
    """
    return NgramJoin(docs, width=5, threshold=0.8).deduplicated()


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and update ``n_chars`` for the modified rows.

    No rows are dropped, and null text stays null.
    """
    stashed_df = stash_input_columns(
        docs, text="text", original="text", n_chars="n_chars"
    )
    is_changed = F.col("text") != F.col("original")
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return restore(redact_secrets(stashed_df), docs, text="text", n_chars=n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that per-source word counts follow the source weights.

    Copies keep their ``doc_id``. Null counts as a source, and texts with no words are sampled once.
    """
    sized_df = stash_input_columns(
        docs, doc_id="doc_id", source="source", size=word_count("text")
    )
    mixed_df = mix_sources(
        sized_df,
        queries.assign_round_robin_weights(docs),
        "size",
        budget=queries.MIX_BUDGET,
        max_copies=queries.MAX_COPIES,
    )
    return restore(repeat_copies(mixed_df), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every copy into batches. Texts with no tokens get a row but no batch."""
    return plan_batches(docs, BytePairTokenizer.from_rank_file().count("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = spread(read_documents(spark, sf_dir))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
