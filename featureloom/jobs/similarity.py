"""Similarity join and nearest-neighbor search jobs for points, sets and texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions.arrays import posexplode_once
from featureloom.functions.text import ngrams
from featureloom.functions.vectors import dense_vector
from featureloom.jobs import inputs
from featureloom.jobs.base import job
from featureloom.jobs.inputs import MAX_POINT_DISTANCE, POINT_WIDTH
from featureloom.operators.features.vectors import normalize
from featureloom.operators.similarity import euclidean, jaccard
from featureloom.operators.similarity.minhash import MinHash
from featureloom.operators.similarity.projections import HASHES, RandomProjections
from featureloom.operators.text.tokens import split_words
from featureloom.operators.text.word_vectors import WordVectors
from featureloom.plans.partitions import spread
from featureloom.plans.storage import materialize
from featureloom.sources.tables import read_table

MAX_SET_DISTANCE = 0.6
N_NEIGHBORS = 2
QUERY_POINT = (1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
QUERY_SET = (1, 3)
SIGNATURE_LENGTH = 5

# The first few embedding dimensions separate languages; topics need more dimensions and epochs.
WORD_EMBEDDING_WIDTH = 8
WORD_EMBEDDING_EPOCHS = 8

_PAIR_COLUMNS = "id_a bigint, id_b bigint, distance double"
_NEIGHBOR_COLUMNS = "id_b bigint, id_a bigint, distance double, neighbor_rank int"
_TEXT_MATCH_COLUMNS = (
    "unlabelled_id bigint, labelled_id bigint, label double, distance double"
)


def _load_points(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return inputs.filter_valid_points(read_table(spark, data_dir, f"points_{side}"))


def _sets(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return read_table(spark, data_dir, f"sets_{side}")


@job("point_id bigint, hash_table int, projection double, bucket bigint")
def euclidean_lsh_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each reference point into three LSH tables; nearby points tend to share buckets."""
    hasher = RandomProjections(POINT_WIDTH, n_tables=3, bucket_length=2.0)
    hashed = hasher.transform(_load_points(spark, data_dir, "a"), "features")
    exploded = hashed.select(
        "point_id", posexplode_once(HASHES).alias("hash_table", "hash")
    )
    return exploded.select("point_id", "hash_table", "hash.*")


@job(_PAIR_COLUMNS)
def euclidean_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of reference and query points with Euclidean distance below 1.5."""
    a = _load_points(spark, data_dir, "a")
    b = _load_points(spark, data_dir, "b")
    return euclidean.euclidean_join(
        a, b, "point_id", "features", POINT_WIDTH, MAX_POINT_DISTANCE
    )


@job("point_id bigint, distance double, neighbor_rank int")
def euclidean_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two reference points nearest to ``QUERY_POINT``."""
    points = _load_points(spark, data_dir, "a")
    return euclidean.nearest_to_point(
        points, "point_id", "features", QUERY_POINT, N_NEIGHBORS
    )


@job(_NEIGHBOR_COLUMNS)
def euclidean_neighbors_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query point's two nearest reference points with Euclidean distance below 1.5."""
    a = _load_points(spark, data_dir, "a")
    b = _load_points(spark, data_dir, "b")
    return euclidean.nearest_points(
        a, b, "point_id", "features", POINT_WIDTH, N_NEIGHBORS, MAX_POINT_DISTANCE
    )


@job("set_id bigint, hash_table int, min_hash bigint, min_member int")
def minhash_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five MinHash values for each reference set; similar sets tend to share hashes."""
    sets = spread(_sets(spark, data_dir, "a"))
    return MinHash(SIGNATURE_LENGTH).describe(sets, "set_id", "members")


@job("id_b bigint, id_a bigint, distance double, shared_hashes int, neighbor_rank int")
def minhash_neighbor_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query set's two nearest reference sets among those that share a hash with it."""
    hasher = MinHash(SIGNATURE_LENGTH)
    a, b = (spread(_sets(spark, data_dir, side)) for side in "ab")
    hashed = materialize(hasher.transform(a, "members"), "signed-sets")
    return hasher.nearest(hashed, b, "set_id", "members", N_NEIGHBORS, MAX_SET_DISTANCE)


@job(_PAIR_COLUMNS)
def jaccard_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of reference and query sets with Jaccard similarity above 0.4."""
    a, b = (spread(_sets(spark, data_dir, side)) for side in "ab")
    return jaccard.jaccard_join(a, b, "set_id", "members", MAX_SET_DISTANCE)


@job(_PAIR_COLUMNS)
def minhash_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find set pairs with Jaccard similarity above 0.4 using an approximate MinHash LSH join.

    Twenty bands of two hashes give 97% recall at the threshold, and higher for more similar pairs.
    """
    a, b = (spread(_sets(spark, data_dir, side)) for side in "ab")
    return MinHash(n_tables=40).join(
        a, b, "set_id", "members", MAX_SET_DISTANCE, band_size=2
    )


@job("set_id bigint, distance double, neighbor_rank int")
def jaccard_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two reference sets nearest to ``QUERY_SET``."""
    sets = _sets(spark, data_dir, "a")
    return jaccard.nearest_to_set(sets, "set_id", "members", QUERY_SET, N_NEIGHBORS)


@job(_NEIGHBOR_COLUMNS)
def jaccard_neighbors_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query set's two nearest reference sets with Jaccard similarity above 0.4."""
    a, b = (spread(_sets(spark, data_dir, side)) for side in "ab")
    return jaccard.nearest_sets(
        a, b, "set_id", "members", N_NEIGHBORS, MAX_SET_DISTANCE
    )


@job(_TEXT_MATCH_COLUMNS)
def text_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unlabelled texts to labelled near-duplicates so they can inherit their labels.

    Two texts match if their bigrams, compared as 64-bit hashes, have Jaccard similarity above 0.4.
    """
    tokenized = split_words(
        inputs.texts(spark, data_dir), "text", "words", lowercase=True
    )
    bigram_hashes = F.transform(
        ngrams("words"), lambda bigram: F.xxhash64(bigram)
    ).alias("word_pairs")
    join_sides = _split_labelled_unlabelled(
        tokenized.select("sample_id", "label", bigram_hashes)
    )
    return _format_text_matches(
        jaccard.jaccard_join(*join_sides, "sample", "word_pairs", MAX_SET_DISTANCE)
    )


@job(f"{_TEXT_MATCH_COLUMNS}, neighbor_rank int")
def embedded_text_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each unlabelled text's two nearest labelled texts by embedding distance.

    A text's embedding is the normalized, IDF-weighted sum of its skip-gram word vectors, so
    neighbors need not share any words. Texts without tokens have no embedding and are excluded.
    """
    tokenized = split_words(
        inputs.texts(spark, data_dir), "text", "words", lowercase=True
    )
    word_vectors = WordVectors.fit(
        tokenized, "words", WORD_EMBEDDING_WIDTH, n_epochs=WORD_EMBEDDING_EPOCHS
    )
    non_blank = tokenized.filter(F.col("text").rlike(r"\S"))
    weighted_sums = word_vectors.embed(
        non_blank, ["sample_id", "label"], "words", "sum", by_idf=True
    )
    embeddings = normalize(
        weighted_sums.withColumn("sum", dense_vector("sum")), "sum", "meaning"
    )
    join_sides = _split_labelled_unlabelled(embeddings.drop("sum"))
    neighbors = euclidean.nearest_points(
        *join_sides, "sample", "meaning", WORD_EMBEDDING_WIDTH, N_NEIGHBORS
    )
    return _format_text_matches(neighbors)


def _split_labelled_unlabelled(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split samples into labelled and unlabelled DataFrames.

    The ``sample`` key includes the label, which avoids a lookup join after matching.
    """
    keyed = materialize(samples, "samples").withColumn(
        "sample", F.struct("sample_id", "label")
    )
    return keyed.filter(F.isnotnull("label")), keyed.filter(F.isnull("label"))


def _format_text_matches(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "*",
        "id_b.sample_id AS unlabelled_id",
        "id_a.sample_id AS labelled_id",
        "id_a.label",
    )
