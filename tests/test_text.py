"""Tests for tokenizers, stop words, hashing, vocabularies and word vectors."""

import math
from collections import Counter

import numpy as np
import pytest

from featureloom.functions.text import ngrams, term_counts
from featureloom.jobs import text as jobs
from featureloom.operators.text import stop_words, tokens
from featureloom.operators.text.vocabulary import Vocabulary
from featureloom.operators.text.word_vectors import WordVectors
from tests import brute_force
from tests.support import assert_same_rows, rows, run_sql, values, write_tables

parametrize_datasets = pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])


def load_texts_by_id(data_dir):
    query = "SELECT sample_id, text FROM text_samples WHERE text IS NOT NULL"
    return dict(run_sql(data_dir, query).fetchall())


def count_hashed_tokens(data_dir, n_features):
    return Counter(
        (sample_id, brute_force.hash_bucket(token, n_features))
        for sample_id, text in load_texts_by_id(data_dir).items()
        for token in brute_force.whitespace_tokens(text)
    )


def make_words_df(spark, *word_lists):
    return spark.createDataFrame(
        list(enumerate(word_lists)), "id int, words array<string>"
    )


def test_only_trailing_empty_tokens_are_dropped(spark):
    texts_df = spark.createDataFrame([" A  b ", "", " ", None], "string")
    expected = [["", "a", "", "b"], [""], [], None]
    assert values(tokens.tokenize(texts_df, "value", "tokens"), "tokens") == expected


def test_regex_pattern_can_match_separators_or_tokens(spark, awkward_dir):
    matched_df = jobs.regex_tokenize(spark, awkward_dir, pattern=r"\w+", gaps=False)
    assert_same_rows(rows(matched_df), rows(jobs.regex_tokenize(spark, awkward_dir)))


def test_ngrams_of_any_length(spark):
    df = make_words_df(spark, list("abcd"), list("ab"), [], None)
    assert values(df, ngrams("words", 3)) == [["a b c", "b c d"], [], [], None]
    assert values(df, ngrams("words", 1)) == values(df, "words")


def test_terms_are_counted_per_row(spark):
    df = make_words_df(spark, list("banana"), [], None)
    assert values(df, term_counts("words")) == [
        [("a", 3), ("b", 1), ("n", 2)],
        [],
        None,
    ]


def test_default_stop_word_removal_preserves_order_case_and_duplicates(spark):
    df = make_words_df(spark, ["The", "Sun", "and", "und", "the", "Sun"], None)
    english_df = stop_words.remove_stop_words(df, "words", "kept")
    german_df = stop_words.remove_stop_words(
        df, "words", "kept", stop_words.load_default_stop_words("german")
    )
    assert values(english_df, "kept") == [["Sun", "und", "Sun"], None]
    assert values(german_df, "kept") == [["The", "Sun", "and", "the", "Sun"], None]


@parametrize_datasets
def test_hashed_counts_use_murmur3(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = [(*key, tf) for key, tf in count_hashed_tokens(data_dir, 2**18).items()]
    assert_same_rows(rows(jobs.hashing_tf(spark, data_dir)), expected)


@parametrize_datasets
def test_hashed_weights_match_tf_idf_formula(spark, request, data):
    data_dir = request.getfixturevalue(data)
    term_freqs = count_hashed_tokens(data_dir, 20)
    n_docs = len(load_texts_by_id(data_dir))
    doc_freqs = Counter(bucket for _, bucket in term_freqs)
    expected = [
        (sample_id, bucket, tf, tf * math.log((n_docs + 1) / (doc_freqs[bucket] + 1)))
        for (sample_id, bucket), tf in term_freqs.items()
    ]
    assert_same_rows(rows(jobs.tf_idf(spark, data_dir)), expected)


@pytest.mark.usefixtures("any_limits")
def test_vocabulary_breaks_ties_by_term_and_transforms_new_data(spark):
    train_df = make_words_df(spark, list("ccbad"), list("cbad"), list("zzzzz"))
    vocabulary = Vocabulary.fit(train_df, "words", max_size=3, min_df=2)
    test_df = make_words_df(spark, list("abbdz"), ["new"], None)
    counts = values(
        vocabulary.transform(test_df, "id", "words", "counts").orderBy("id"), "counts"
    )
    assert values(vocabulary.table.df.orderBy("slot"), "term") == ["c", "a", "b"]
    assert [list(vector.toArray()) for vector in counts] == [
        [0, 1, 2],
        [0, 0, 0],
        [0, 0, 0],
    ]


def test_empty_vocabulary_produces_no_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, text_samples=[(1, "said only once", None, "en")])
    assert jobs.count_vectorize(spark, data_dir).isEmpty()


@parametrize_datasets
def test_word2vec_embeds_every_word_and_averages_per_document(spark, request, data):
    data_dir = request.getfixturevalue(data)
    vectors = {
        (kind, item): v for kind, item, *v in rows(jobs.word2vec_embed(spark, data_dir))
    }
    words_by_id = {
        str(sample_id): brute_force.words(text)
        for sample_id, text in load_texts_by_id(data_dir).items()
    }
    matrices_by_id = {
        sample_id: np.array([vectors["word", w] for w in words])
        for sample_id, words in words_by_id.items()
    }

    assert len(vectors) == len(words_by_id) + len(set().union(*words_by_id.values()))
    for sample_id, matrix in matrices_by_id.items():
        mean = matrix.mean(axis=0) if len(matrix) else 0
        assert np.allclose(vectors["sample", sample_id], mean)

    if data == "sample_dir":
        nonempty_matrices = [
            matrix for matrix in matrices_by_id.values() if len(matrix)
        ]
        adjacent_diffs = np.vstack(
            [np.diff(matrix, axis=0) for matrix in nonempty_matrices]
        )
        mean_pairwise_sq_dist = 2 * np.vstack(nonempty_matrices).var(axis=0).sum()
        assert (adjacent_diffs**2).sum(axis=1).mean() < 0.9 * mean_pairwise_sq_dist


def test_trains_every_word_in_large_vocabulary(spark):
    words = "array(string(id % 2), concat('rare ', id % 2, ' ', id), string(id % 2)) AS words"
    texts_df = spark.range(264_000).selectExpr(words)
    vectors_df = WordVectors.fit(texts_df, "words", 3).table.df
    topic_vectors = np.array(
        values(vectors_df.filter("word IN ('0', '1')").orderBy("word"), "vector")
    )
    words, vectors = zip(
        *rows(vectors_df.filter("word LIKE 'rare%'").select("word", "vector"))
    )
    assert len(words) == 264_000
    assert np.array_equal(
        (np.array(vectors) @ topic_vectors.T).argmax(1),
        [int(word[5]) for word in words],
    )


def test_word_vectors_are_independent_of_partitioning(spark, request):
    df = make_words_df(
        spark, *[["sun", "rain"]] * 5, ["sun", "rare", "rain", "rain"], ["alone"], None
    )
    baseline = dict(rows(WordVectors.fit(df, "words", 3).table.df.drop("idf")))
    request.getfixturevalue("tiny_limits")
    repartitioned = dict(
        rows(WordVectors.fit(df.repartition(3), "words", 3).table.df.drop("idf"))
    )
    assert baseline.keys() == repartitioned.keys() == {"sun", "rain", "rare", "alone"}
    assert all(
        any(baseline[word]) and np.allclose(baseline[word], repartitioned[word])
        for word in baseline
    )
