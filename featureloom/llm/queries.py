"""Queries that run each operator on a full corpus directory with production parameters."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.llm import credentials, pii_candidates
from featureloom.llm.embedding_dedup import find_near_duplicates
from featureloom.llm.mixing import mix_sources
from featureloom.llm.ngram_join import NgramJoin
from featureloom.llm.packing import plan_batches
from featureloom.llm.passage_dedup import remove_repeated_passages
from featureloom.llm.pii import PiiModel
from featureloom.llm.pii_examples import generate_synthetic_examples
from featureloom.llm.pivot_search import PivotIndex, quantize
from featureloom.llm.rows import sample_rows_by_id
from featureloom.llm.shard_links import NeighborSearchConfig
from featureloom.llm.sharding import assign_shards
from featureloom.llm.tables import read_documents, read_embeddings, read_labels
from featureloom.llm.tokens import BytePairTokenizer, word_count
from featureloom.llm.toxicity import ToxicityModel
from featureloom.plans.ordering import number_rows
from featureloom.plans.partitions import spread
from featureloom.plans.storage import materialize

N_SHARDS = 16
TOXICITY_THRESHOLD = 0.7

# Weights are assigned to sources round-robin. The budget is a multiple of the corpus word count.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_BUDGET = 1.5
MAX_COPIES = 2


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards of similar byte size, co-locating identical texts."""
    digests = read_documents(spark, data_dir).select(
        "doc_id",
        (F.zeroifnull(F.octet_length("text")).cast("bigint") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded = assign_shards(
        materialize(digests, "digests"), N_SHARDS, group="text_hash", size="size"
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and duplicate cluster at cosine similarity >= 0.9."""
    duplicates = find_near_duplicates(
        read_embeddings(spark, data_dir), NeighborSearchConfig(threshold=0.9)
    )
    return duplicates.rows.select("vec_id", "n_links", "component_id", "kept")


def ngram_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have Jaccard similarity >= 0.85."""
    return NgramJoin(_read_texts(spark, data_dir), width=4, threshold=0.85).classes()


def linked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong secrets, plus all its secret spans."""
    kinds = credentials.STRONG_KINDS + credentials.LINKED_KINDS
    scanned = credentials.scan_secrets(_read_texts(spark, data_dir), output="spans")
    return _build_span_report(
        scanned,
        credentials.STRONG_KINDS,
        is_base=lambda span: span.kind.isin(*credentials.STRONG_KINDS),
        order=lambda span: (span.start, _kind_rank(span.kind, kinds)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of them from training."""
    texts = _read_texts(spark, data_dir)
    model = fit_toxicity(texts, read_labels(spark, data_dir))
    scored = model.transform(texts, TOXICITY_THRESHOLD)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report what was removed."""
    texts = _read_texts(spark, data_dir).withColumn("n_chars_before", F.length("text"))
    n_removed = F.zeroifnull(F.col("n_chars_before") - F.length("text")).cast("bigint")
    return remove_repeated_passages(texts).select(
        "doc_id", "text", n_removed.alias("n_chars_removed"), "removed"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for each vector whose id is divisible by 50."""
    embeddings = read_embeddings(spark, data_dir)
    vector = quantize("embedding", 256)
    index = PivotIndex.build(embeddings, "vec_id", vector)
    top_hits = index.search(
        embeddings.filter(F.col("vec_id") % 50 == 0), "vec_id", vector, k=5
    )
    return top_hits.withColumnRenamed("id", "vec_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's definite PII, plus all its PII spans."""
    texts = _read_texts(spark, data_dir)
    return _build_span_report(
        PiiModel.fit(generate_synthetic_examples(texts)).scan(texts, output="spans"),
        pii_candidates.CERTAIN_KINDS,
        is_base=lambda span: span.probability.isNull(),
        order=lambda span: (_kind_rank(span.kind, pii_candidates.KINDS), span.start),
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a length bucket and batch to each document chunk of up to 4,096 BPE tokens."""
    return plan_batches(
        _read_texts(spark, data_dir), BytePairTokenizer.from_rank_file().count("text")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mixture 150% the size of the corpus."""
    docs = read_documents(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    mixed = mix_sources(
        sizes,
        assign_round_robin_weights(sizes),
        "size",
        budget=MIX_BUDGET,
        max_copies=MAX_COPIES,
    )
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "rate",
        "copies",
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train on the labels that are not held out. Non-toxic labels are used only for the prior.

    The class prior is estimated from all training labels, and all documents form the unlabelled
    set. The positive examples are the documents for a sample of at most ``max_examples`` toxic ids.
    """
    train_labels = labels.filter(
        ~_is_held_out() & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    doc_labels = train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    (prior,) = doc_labels.agg(F.avg("toxic")).first()
    positives = sample_rows_by_id(
        docs, doc_labels.filter("toxic = 1"), "doc_id", max_examples
    )
    return ToxicityModel.fit(positives, docs, prior or 0.0, max_examples=max_examples)


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with null last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("place") % len(SOURCE_WEIGHTS)]
    return sources.select("source", weight.alias("weight"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_documents(spark, data_dir).select("doc_id", "text"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _kind_rank(kind: Column, kinds: Sequence[str]) -> Column:
    return F.array_position(F.lit(list(kinds)), kind)


def _build_span_report(
    scanned: DataFrame,
    base_kinds: Sequence[str],
    is_base: Callable[[Column], Column],
    order: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Report each document's base span counts by kind, the base spans' SHA-256, and all spans."""

    def serialize_spans(spans: Column) -> Column:
        def to_sort_entry(span: Column) -> Column:
            label = F.concat_ws(":", span.kind, span.start, span.end).alias("label")
            return F.struct(F.array(*order(span), span.end).alias("order"), label)

        return F.array_join(
            F.sort_array(F.transform(spans, to_sort_entry))["label"], ","
        )

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    base_spans = F.filter("spans", is_base)
    return scanned.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
