"""Tokenization, term frequency, TF-IDF and embedding jobs for text samples and documents."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions import text as text_functions
from featureloom.functions.arrays import posexplode_once
from featureloom.functions.vectors import vector_entries
from featureloom.jobs.base import job
from featureloom.jobs.inputs import EMBEDDING_WIDTH, MIN_DOC_FREQUENCY, texts
from featureloom.operators.features.hashing import hash_tokens
from featureloom.operators.text import tokens
from featureloom.operators.text.stop_words import remove_listed_stop_words
from featureloom.operators.text.tf_idf import SlotWeights, TermWeights
from featureloom.operators.text.vocabulary import Vocabulary
from featureloom.operators.text.word_vectors import WordVectors
from featureloom.plans.joins import lookup_join
from featureloom.plans.partitions import spread
from featureloom.plans.storage import materialize
from featureloom.sources.tables import read_table

_TOKEN_COLUMNS = "sample_id bigint, pos int, token string"
_FILTERED_COLUMNS = "sample_id bigint, filtered string, n_kept int, n_removed int"


@job(_TOKEN_COLUMNS)
def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sample into lowercase tokens on whitespace."""
    samples = tokens.tokenize(texts(spark, data_dir), "text", "tokens")
    return samples.select("sample_id", posexplode_once("tokens").alias("pos", "token"))


@job(_TOKEN_COLUMNS)
def regex_tokenize(
    spark: SparkSession,
    data_dir: str,
    pattern: str = tokens.NON_WORD,
    gaps: bool = True,
) -> DataFrame:
    """Split each sample into lowercase tokens by regex (default: runs of ASCII word characters)."""
    samples = tokens.regex_tokenize(
        texts(spark, data_dir), "text", "tokens", pattern, gaps=gaps
    )
    return samples.select("sample_id", posexplode_once("tokens").alias("pos", "token"))


@job("sample_id bigint, whitespace_tokens int, regex_tokens int")
def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whitespace and regex tokens per sample; the counts differ on punctuation-heavy text."""
    samples = spread(read_table(spark, data_dir, "text_samples"))
    samples = tokens.regex_tokenize(
        tokens.tokenize(samples, "text", "whitespace"), "text", "regex"
    )
    return samples.withColumns(
        {
            f"{name}_tokens": text_functions.token_count(name)
            for name in ("whitespace", "regex")
        }
    )


@job(_FILTERED_COLUMNS)
def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each sample, regardless of its language."""
    return _filter_stop_words(spark, data_dir, F.lit("en"))


@job(_FILTERED_COLUMNS)
def remove_stop_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove language-specific stop words from each sample."""
    return _filter_stop_words(spark, data_dir, F.col("lang"))


def _filter_stop_words(
    spark: SparkSession, data_dir: str, language: Column
) -> DataFrame:
    samples = tokens.split_words(texts(spark, data_dir), "text", "words")
    stop_words = read_table(spark, data_dir, "stop_words")
    samples = remove_listed_stop_words(
        samples, "sample_id", "words", "kept", language, stop_words
    )
    return samples.select(
        "sample_id",
        F.array_join("kept", " ").alias("filtered"),
        F.array_size("kept").alias("n_kept"),
        (F.array_size("words") - F.array_size("kept")).alias("n_removed"),
    )


@job("sample_id bigint, pos int, ngram string")
def ngrams(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Extract word n-grams (bigrams by default) from each sample without normalizing the text."""
    samples = tokens.split_words(texts(spark, data_dir), "text", "words")
    exploded_ngrams = F.posexplode(text_functions.ngrams("words", n))
    return samples.select("sample_id", exploded_ngrams.alias("pos", "ngram"))


@job("sample_id bigint, slot int, tf bigint")
def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per sample, hashing tokens into 262,144 buckets."""
    samples = tokens.tokenize(texts(spark, data_dir), "text", "tokens")
    term_counts = hash_tokens(samples, "tokens", "counts")
    return term_counts.select(
        "sample_id", F.inline(vector_entries("counts")).alias("slot", "tf")
    )


@job("sample_id bigint, slot int, tf bigint, weight double")
def tf_idf(spark: SparkSession, data_dir: str, width: int = 20) -> DataFrame:
    """Compute TF-IDF weights from each sample's hashed term frequencies."""
    samples = tokens.tokenize(texts(spark, data_dir), "text", "tokens")
    term_counts = hash_tokens(samples, "tokens", "counts", width)
    weighted = SlotWeights.fit(term_counts, "counts").transform(
        term_counts, "counts", "weights"
    )
    entries = F.arrays_zip(
        *(vector_entries(name).alias(name) for name in ("counts", "weights"))
    )
    return weighted.select("sample_id", F.inline(entries)).selectExpr(
        "sample_id", "counts.slot", "counts.value AS tf", "weights.value AS weight"
    )


@job("sample_id bigint, slot int, term string, tf bigint")
def count_vectorize(spark: SparkSession, data_dir: str, n_terms: int = 3) -> DataFrame:
    """Count the corpus's most frequent terms in each sample, including zero counts."""
    samples = tokens.split_words(texts(spark, data_dir), "text", "words")
    vocabulary = Vocabulary.fit(samples, "words", n_terms, MIN_DOC_FREQUENCY)
    counts = vocabulary.transform(samples, "sample_id", "words", "counts").select(
        "sample_id", F.posexplode(vector_to_array(F.col("counts"))).alias("slot", "tf")
    )
    return lookup_join(counts, vocabulary.table, ["slot"], "inner")


def _load_document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents and add ``terms``: alphabetic tokens without language-specific stop words."""
    documents = texts(spark, data_dir, "documents")
    tokenized = tokens.regex_tokenize(
        documents, "text", "words", tokens.LETTERS, gaps=False
    )
    stop_words = read_table(spark, data_dir, "stop_words")
    return remove_listed_stop_words(
        tokenized, "doc_id", "words", "terms", "lang", stop_words
    )


@job("doc_id bigint, term string, tf bigint, weight double")
def vocabulary_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the vocabulary terms in each document."""
    documents = materialize(
        _load_document_terms(spark, data_dir).select("doc_id", "terms"), "terms"
    )
    weights = TermWeights.fit(documents, "terms", min_df=MIN_DOC_FREQUENCY)
    return weights.transform(documents, "doc_id", "terms")


@job("bigram string, slot int, occurrences bigint, df bigint")
def bigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of bigrams that occur in multiple documents, indexed by frequency."""
    bigrams = _load_document_terms(spark, data_dir).withColumn(
        "pairs", text_functions.ngrams("terms")
    )
    vocabulary = Vocabulary.fit(bigrams, "pairs", min_df=MIN_DOC_FREQUENCY)
    return vocabulary.table.df.withColumnRenamed("term", "bigram")


@job("kind string, item string, v0 double, v1 double, v2 double")
def word2vec_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a skip-gram embedding per word and the mean word embedding per sample."""
    samples = tokens.split_words(texts(spark, data_dir), "text", "words")
    model = WordVectors.fit(samples, "words", EMBEDDING_WIDTH)
    word_embeddings = model.table.df.selectExpr(
        "'word' AS kind", "word AS item", "vector"
    )
    sample_embeddings = model.embed(
        samples, ["sample_id"], "words", "vector"
    ).selectExpr("'sample' AS kind", "string(sample_id) AS item", "vector")
    return word_embeddings.union(sample_embeddings).withColumns(
        {f"v{slot}": F.col("vector")[slot] for slot in range(EMBEDDING_WIDTH)}
    )
