"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from featureloom.llm.tables import read_documents
from featureloom.plans.storage import materialize
from tests.llm import corpus
from tests.llm.corpus import DOCUMENT_SCHEMA, make_df
from tests.llm.test_toxicity import make_text

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
TOXIC_DOC_IDS = range(0, 300, 5)

# This is a fake password used only for testing.
TEXT_WITH_SECRET = "to log in use password=madeup12345 and wait"


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (
            doc_id,
            text,
            None,
            (None, "a", "b", "c")[i % 4],
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(texts)
    ]
    docs = corpus.with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "score", "size", "copies"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    texts = [(n, make_text(n, n in TOXIC_DOC_IDS)) for n in range(300)]
    texts += [
        (300, texts[1][1]),
        (301, f"{texts[2][1]} more"),
        texts[3],
        (302, TEXT_WITH_SECRET),
    ]
    texts += [
        (303, None),
        (304, None),
        (305, ""),
        (None, "no id"),
        (306, corpus.make_random_text(1, 4000)),
    ]
    labels = [(n, 1, int(n in TOXIC_DOC_IDS)) for n in range(200)] + [
        (None, 1, 1),
        (7, None, None),
        (5, 1, 1),
    ]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts, labels)
    docs = read_documents(spark, data_dir)
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        results[name] = docs.collect()
    return results


def test_toxicity_stage_removes_only_toxic_documents(kept):
    assert Counter(kept["toxicity"]) == Counter(
        r for r in kept["input"] if r.doc_id not in TOXIC_DOC_IDS
    )


def test_dedup_stage_keeps_one_document_per_cluster(kept):
    dropped = Counter(kept["toxicity"]) - Counter(kept["near_duplicates"])
    assert sorted(row.doc_id for row in dropped.elements()) == [3, 300, 301]


def test_secrets_stage_redacts_only_the_secret(kept):
    (changed,) = Counter(kept["secrets"]) - Counter(kept["near_duplicates"])
    assert len(kept["secrets"]) == len(kept["near_duplicates"])
    assert (changed.text, changed.n_chars) == ("to log in use [REDACTED] and wait", 33)


def test_mixing_stage_increases_word_count_by_50_percent(kept):
    words_before, words_after = (
        sum(len((r.text or "").split()) for r in kept[s]) for s in ("secrets", "mixing")
    )
    assert abs(words_after - 1.5 * words_before) <= 32_000 / 2 + 3 * 100
    assert set(kept["mixing"]) <= set(kept["secrets"])
    assert max(Counter(kept["mixing"]).values()) == 2


def test_packing_stage_includes_every_document_copy(kept):
    copy_counts = Counter(
        chunk.doc_id for chunk in kept["packing"] if chunk.token_start == 0
    )
    assert copy_counts == Counter(row.doc_id for row in kept["mixing"])


def test_all_stages_except_last_preserve_columns(kept):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(kept[name][0].asDict()) == list(kept["input"][0].asDict())


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
