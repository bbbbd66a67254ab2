"""Tests for passage deduplication against a sequential reference implementation."""

import random
import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from featureloom.llm import queries
from featureloom.llm.passage_dedup import remove_repeated_passages
from featureloom.llm.sentences import SentenceWindowConfig, find_sentence_windows
from featureloom.llm.tables import read_documents
from tests.llm import corpus
from tests.llm.corpus import sort_rows, make_df, make_random_text, words


def split_clauses(text, config):
    """Yield the word matches of each sentence, splitting very long sentences into clauses."""
    sentences, in_sentence = [], False
    for match in re.finditer(r"([^\s。！？]+)([\s。！？]*)", text, re.ASCII):
        if not in_sentence:
            sentences.append([])
        sentences[-1].append(match)
        in_sentence = not (
            re.search(r"""[.!?]["')\]]?$""", match[1])
            or re.search("[\n。！？]", match[2])
        )
    for sentence in sentences:
        encoded = [match[1].encode() for match in sentence]
        ends = [
            n
            for n, word in enumerate(encoded[:-1], 1)
            if (word[0] + word[-1] + len(word)) % 4 == 0
        ]
        boundaries = [
            0,
            *(ends if len(sentence) > config.max_words else ()),
            len(sentence),
        ]
        yield from (sentence[start:end] for start, end in pairwise(boundaries))


def runs(text, config):
    """Return (words, start, end) for the minimal windows starting or ending at each sentence."""
    matches = list(split_clauses(text, config))
    sentences = [tuple(match[1] for match in clause) for clause in matches]
    starts = [clause[0].start() for clause in matches]
    sizes = [len("".join(sentence).encode()) for sentence in sentences]
    n = len(sentences)

    def find_shortest_window(candidates):
        for start, end in candidates:
            size = sum(sizes[start:end])
            if (
                end - start >= config.n_sentences
                and size >= config.min_bytes
                or size >= config.long_bytes
            ):
                return start, end
        return None

    bounds = {
        find_shortest_window((i, j) for j in range(i + 1, n + 1)) for i in range(n)
    }
    bounds |= {
        find_shortest_window((i, j + 1) for i in range(j, -1, -1)) for j in range(n)
    }
    starts.append(len(text))
    return [
        (tuple(sentences[i:j]), starts[i], starts[j])
        for i, j in sorted(bounds - {None})
    ]


def windows(text, config):
    """Return (words, start, end) for each sliding window of ``config.passage_words`` words."""
    matches = [match for clause in split_clauses(text, config) for match in clause]
    tokens = [match[1] for match in matches]
    n = config.passage_words
    starts = [*(match.start() for match in matches), len(text)]
    return [
        (tuple(tokens[i : i + n]), starts[i], starts[i + n])
        for i in range(len(tokens) - n + 1)
    ]


def dedup_sequentially(rows, config):
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows):
        removed_offsets = set()
        for passage, start, end in runs(text, config) + windows(text, config):
            removed_offsets.update(range(start, end) if passage in seen else ())
            seen.add(passage)
        cleaned.append(
            (doc_id, "".join(c for i, c in enumerate(text) if i not in removed_offsets))
        )
    return cleaned


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.text('ab é😀.?")\n。', max_size=60), min_size=1, max_size=4)
)
def test_hashed_sentence_windows_match_reference(texts):
    config = SentenceWindowConfig(2, 5, 12, 2)
    actual = find_sentence_windows(pa.array(texts, pa.string()), config)
    expected = [
        (n, *window)
        for n, text in enumerate(texts)
        for window in runs(text or "", config)
    ]
    assert list(zip(actual.text, actual.starts, actual.ends)) == [
        (n, a, b) for n, _, a, b in expected
    ]
    passages = [passage for _, passage, _, _ in expected]
    assert (
        len(set(zip(actual.hashes, passages)))
        == len(set(actual.hashes))
        == len(set(passages))
    )


def test_matches_reference_on_highly_repetitive_texts(spark, any_limits):
    rng = random.Random(1)
    sentence_pool = [make_random_text(n, 1, 2 + n) for n in range(7)]
    rows = [
        (n, " ".join(rng.choices(sentence_pool, k=rng.randrange(12))))
        for n in range(-20, 200)
    ]
    cleaned_df = remove_repeated_passages(make_df(spark, rows)).select("doc_id", "text")
    assert sorted(cleaned_df.collect()) == dedup_sequentially(
        rows, SentenceWindowConfig()
    )


def test_handles_edge_case_rows_ties_and_unpunctuated_passages(spark):
    passage = make_random_text("shared", 7)
    unpunctuated = " ".join(words("long", 55))
    unique_text = make_random_text("own", 2)
    long_text = make_random_text("huge", 5000)
    unchanged = [
        (1, f"{passage}\n{unpunctuated}"),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "No. No. No."),
    ]
    unchanged += [(6, "No. No. No."), (7, long_text), unchanged[0]]
    duplicates = [
        (8, f"{unique_text} {passage.replace(' ', '  ')} Bye."),
        (9, f"é😀\n{unpunctuated}"),
        (None, passage),
    ]
    docs = corpus.with_conflicting_columns(
        make_df(spark, [*unchanged, *duplicates, (10, long_text)]), "removed"
    )
    rows = remove_repeated_passages(docs).collect()
    expected = [
        *unchanged,
        (8, f"{unique_text} Bye."),
        (9, "é😀\n"),
        (None, ""),
        (10, ""),
    ]
    assert sort_rows(row[:2] for row in rows) == sort_rows(expected)
    assert [row.removed for row in rows if row.doc_id == 9] == [
        [(3, 3 + len(unpunctuated))]
    ]
    corpus.assert_conflicting_columns_preserved(rows)


def test_removes_repeated_passage_inside_unpunctuated_text(spark):
    passage = words("passage", 51)
    rows = [
        (n, " ".join([*words(n, 30), *passage, *words(-n - 1, 30)])) for n in (10, 20)
    ]
    first, second = sorted(remove_repeated_passages(make_df(spark, rows)).collect())
    removed_words = set(rows[1][1].split()) - set(second.text.split())
    assert (
        first.text == rows[0][1]
        and removed_words <= set(passage)
        and len(removed_words) > 35
    )


def test_removes_punctuated_passages_that_start_and_end_mid_sentence(spark, any_limits):
    rows, expected = [], []
    for n_words in range(51, 61):
        passage = words(f"passage {n_words}", n_words)
        for i in (17, 25, 33):
            passage[i] += "."
        for copy_index in range(4):
            doc_id = 4 * n_words + copy_index
            prefix = [
                make_random_text(f"é {doc_id}", 4),
                "é😀",
                *words(f"before {doc_id}", 5),
            ]
            suffix = [*words(f"after {doc_id}", 5), make_random_text(doc_id, 4)]
            inserted = passage if copy_index < 3 else words(f"clean {doc_id}", n_words)
            rows.append((doc_id, " ".join(prefix + inserted + suffix)))
            expected.append(
                (doc_id, " ".join(prefix + suffix))
                if copy_index in (1, 2)
                else rows[-1]
            )
    cleaned_df = remove_repeated_passages(make_df(spark, rows)).select("doc_id", "text")
    pairs = zip(sorted(cleaned_df.collect()), expected, strict=True)
    assert [row.doc_id for row, expected_row in pairs if row != expected_row] == []


def test_removes_exactly_the_repeated_word_windows(spark):
    rng, source, rows = random.Random(2), words("source", 1500), [(-1, "la " * 52)]
    for doc_id in range(80):
        starts = rng.choices(range(len(source)), k=3)
        passages = (
            " ".join(source[start : start + rng.randint(45, 70)]) for start in starts
        )
        rows.append((doc_id, " ".join(passages)))
    rows += [(100 + doc_id, text) for doc_id, text in rows[:5]]
    config = SentenceWindowConfig(long_bytes=10**6, min_bytes=10**6)
    cleaned_df = remove_repeated_passages(make_df(spark, rows), config).select(
        "doc_id", "text"
    )
    assert sorted(cleaned_df.collect()) == dedup_sequentially(rows, config)


def test_empty_input(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    cleaned_df = queries.repeated_passages(spark, sample_dir).select("doc_id", "text")
    assert sorted(cleaned_df.collect()) == dedup_sequentially(
        rows, SentenceWindowConfig()
    )
