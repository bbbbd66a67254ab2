"""Tests for optimal bucket boundaries, batch packing and the text-to-tensor round trip."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featureloom.llm import queries
from featureloom.llm.packing import fill_batches, materialize_batches, plan_batches
from featureloom.llm.tables import read_documents
from featureloom.llm.tokens import BytePairTokenizer, word_count
from tests.llm import corpus
from tests.llm.corpus import sort_rows, make_df, make_random_text

# The test vocabulary contains all 256 single bytes plus a few byte pairs.
BYTE_PAIRS = [b"  ", b" b", b"on", b"\n\n"]
TOKENIZER = BytePairTokenizer(
    {
        token: rank
        for rank, token in enumerate([*(bytes([n]) for n in range(256)), *BYTE_PAIRS])
    }
)


def make_reference_encoder(tokenizer):
    options = {"pat_str": tokenizer.pattern, "mergeable_ranks": tokenizer.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def assert_full_batches(plan, batch_tokens):
    batches = defaultdict(list)
    for chunk in (chunk for chunk in plan if chunk.n_tokens):
        batches[chunk.batch_id].append(chunk)
    assert sorted(batches) == list(range(len(batches)))
    boundaries = {chunks[0].padded_length for chunks in batches.values()}
    partial_batch_counts = Counter()
    for chunks in batches.values():
        (length,) = {chunk.padded_length for chunk in chunks}
        assert all(
            length == min(b for b in boundaries if b >= chunk.n_tokens)
            for chunk in chunks
        )
        assert sorted(chunk.batch_row for chunk in chunks) == list(range(len(chunks)))
        assert len(chunks) * length <= batch_tokens
        partial_batch_counts[length] += len(chunks) < batch_tokens // length
    assert max(partial_batch_counts.values()) <= 1


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    lengths, counts = np.array(sorted(histogram.items())).T
    candidates = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    actual = materialize_batches(lengths, counts, n_buckets)
    assert len(actual) <= n_buckets
    assert count_padded_tokens(actual) == min(
        count_padded_tokens([*inner, lengths[-1]]) for inner in candidates
    )


def test_batches_contain_every_token_once_for_edge_case_rows(spark, any_limits):
    rng = random.Random(1)
    encode = make_reference_encoder(TOKENIZER)
    rows = [(n, make_random_text(n, 1, rng.randrange(1, 30))) for n in range(150)]
    rows += [rows[0]] * 45 + [
        (None, "no id"),
        (1, "same id 😀"),
        (200, None),
        (201, ""),
    ]
    rows += [(202, "  \n\n".join(make_random_text(n, 3) for n in range(120)))]
    docs = corpus.with_conflicting_columns(make_df(spark, rows), "bucket", "copy")
    plan = plan_batches(
        docs, TOKENIZER.count("text"), max_length=128, n_buckets=4, batch_tokens=500
    )
    chunks = plan.collect()
    assert_full_batches(chunks, 500)
    assert sorted(chunk.doc_id for chunk in chunks if chunk.batch_id is None) == [
        200,
        201,
    ]

    batches_df = fill_batches(plan, docs, TOKENIZER.token_ids("text"), pad_id=-1)
    batches = dict(batches_df.select("batch_id", "input_ids").collect())
    restored = defaultdict(list)
    for chunk in sorted(
        (c for c in chunks if c.n_tokens), key=lambda chunk: chunk.token_start
    ):
        padded = batches[chunk.batch_id][chunk.batch_row]
        assert padded[chunk.n_tokens :] == [-1] * (chunk.padded_length - chunk.n_tokens)
        restored[chunk.doc_id, chunk.doc_key, chunk.copy] += padded[: chunk.n_tokens]
    expected = [(doc_id, encode(text)) for doc_id, text in rows if text]
    assert sort_rows((key[0], ids) for key, ids in restored.items()) == sort_rows(
        expected
    )


def test_empty_input(spark):
    assert plan_batches(make_df(spark, []), F.length("text")).collect() == []


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t", "a", " a\x0bb\rc ", "a\xa0b\x1cc", "w " * 50_000]
    counts_df = make_df(spark, enumerate(texts)).select("doc_id", word_count("text"))
    assert [n for _, n in sorted(counts_df.collect())] == [0, 0, 0, 1, 3, 1, 50_000]


def test_query_packs_all_sample_tokens_with_low_padding_overhead(spark, sample_dir):
    encode = make_reference_encoder(BytePairTokenizer.from_rank_file())
    token_counts = Counter()
    chunks = queries.length_bucket_batches(spark, sample_dir).collect()
    for chunk in chunks:
        token_counts[chunk.doc_id] += chunk.n_tokens
    docs = read_documents(spark, sample_dir).collect()
    assert token_counts == {doc.doc_id: len(encode(doc.text)) for doc in docs}
    assert_full_batches(chunks, 65_536)
    assert sum(chunk.padded_length for chunk in chunks) < 1.15 * token_counts.total()
