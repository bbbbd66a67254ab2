"""Word vectors are trained and applied without shuffling skip-gram pairs or frequent words."""

import numpy as np
from pyspark.sql import functions as F

from featureloom.operators.text import skip_gram
from featureloom.operators.text.word_vectors import WordVectors
from featureloom.plans.storage import store
from featureloom.settings import BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    rows,
    session_settings,
    measure_shuffle_bytes,
)

NO_BROADCAST_CONF = {BROADCAST_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


def test_epochs_do_not_shuffle_word_pairs(spark):
    words_expr = (
        "transform(sequence(1, 50), n -> string(pmod(hash(id, n), 1000))) AS words"
    )
    texts_df = spark.range(2000).selectExpr(words_expr)
    with session_settings(spark, NO_BROADCAST_CONF):
        model, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: WordVectors.fit(texts_df, "words", 3)
        )
    n_cooccurrences = 2000 * 50 * 5
    assert model.table.n_rows == 1000
    assert shuffle_bytes < 30 * n_cooccurrences


def test_epoch_applies_gradient_summed_over_all_cooccurrences(spark):
    words_expr = (
        "transform(sequence(0, id % 9), n -> string(pmod(hash(id, n), 40))) AS words"
    )
    texts_df = spark.range(60).selectExpr(words_expr)
    initial, updated = (
        dict(rows(skip_gram.train(texts_df, "words", 3, 5, n_epochs, 7)))
        for n_epochs in (0, 1)
    )
    cooccurrences = [
        (key, context, 6 - abs(i - j))
        for (keys,) in rows(
            texts_df.selectExpr("transform(words, word -> xxhash64(word))")
        )
        for i, key in enumerate(keys)
        for j, context in enumerate(keys)
        if 0 < abs(i - j) <= 5
    ]
    pairs_df = spark.createDataFrame(
        cooccurrences, "key bigint, context bigint, weight bigint"
    )
    weight_sums = dict(rows(pairs_df.groupBy("key").sum("weight")))
    vectors_df = spark.createDataFrame(
        [(key, weight_sum, initial[key]) for key, weight_sum in weight_sums.items()],
        ["key", "mass", "vector"],
    )
    noise = skip_gram._sample_noise_vectors(vectors_df, sum(weight_sums.values()), 7)
    noise_idx_col = F.pmod(F.xxhash64(F.lit(7), "key", "context"), len(noise))

    gradients = {key: np.zeros(3) for key in weight_sums}
    for key, context, weight, noise_idx in rows(
        pairs_df.withColumn("pick", noise_idx_col)
    ):
        center_vec = np.array(initial[key])
        context_vec = np.array(initial[context])
        negative_term = (
            1 / (1 + np.exp(-center_vec @ noise[noise_idx])) - 0.5
        ) * noise[noise_idx] + noise.mean(axis=0) / 2
        gradients[key] += weight * (
            context_vec / (1 + np.exp(center_vec @ context_vec)) - negative_term
        )
    preconditioner = 2 * np.linalg.inv(noise.T @ noise / len(noise) + 1e-3 * np.eye(3))
    assert updated.keys() == gradients.keys()
    for key, gradient in gradients.items():
        step = preconditioner @ gradient / weight_sums[key]
        expected = initial[key] + step / max(np.linalg.norm(step), 1)
        assert np.allclose(updated[key], expected, rtol=0, atol=1e-10)


def test_embed_does_not_shuffle_frequent_words_with_large_vocabulary(spark):
    vector_expr = "transform(sequence(0, 2), n -> hash(id, n) / 1e9) AS vector"
    vectors_df = spark.range(5000).selectExpr(
        "string(id) AS word", vector_expr, "log(id + 2) AS idf"
    )
    model = WordVectors(store(vectors_df, "word-vectors"), 3)
    words_expr = "transform(sequence(1, 200), n -> string(pmod(hash(id, n), IF(n = 1, 6000, 50))))"
    texts_df = spark.range(2000).selectExpr(
        "id", f"IF(id = 0, NULL, {words_expr}) AS words"
    )
    with session_settings(spark, {**NO_BROADCAST_CONF, BROADCAST_BYTES.key: 20_000}):
        means, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: rows(model.embed(texts_df, ["id"], "words", "mean"))
        )
    vectors_by_word = dict(rows(vectors_df.drop("idf")))
    expected = (
        (
            doc_id,
            *np.mean(
                [vectors_by_word.get(word, [0.0] * 3) for word in words or [None]],
                axis=0,
            ).tolist(),
        )
        for doc_id, words in rows(texts_df)
    )
    assert_same_rows(((doc_id, *mean) for doc_id, mean in means), expected)
    assert shuffle_bytes < 2 * 2000 * 200
