"""DuckDB reference queries for the text jobs."""

from featureloom.jobs.inputs_sql import REGEX_WORDS, WORDS

_TOKENS = r"""CASE WHEN regexp_full_match(text, '[\t-\r ]+') THEN []::VARCHAR[] ELSE
    string_split_regex(regexp_replace(lower(text), '[\t-\r ]+$', ''), '[\t-\r ]') END"""


def _posexplode_sql(list_expr: str, output_col: str) -> str:
    return f"""
    SELECT sample_id, unnest(range(len(items)))::INT AS pos, unnest(items) AS {output_col}
    FROM (SELECT sample_id, {WORDS} AS words, {list_expr} AS items FROM text_samples)"""


def _filter_stop_words_sql(table: str, words_expr: str, language_expr: str) -> str:
    return f"""
    SELECT texts.*, {words_expr} AS words,
           list_filter(words, lambda w: NOT list_contains(coalesce(listed, []), lower(w))) AS kept
    FROM {table} texts
    LEFT JOIN (SELECT lang, list(lower(word)) AS listed FROM stop_words GROUP BY lang) lists
           ON lists.lang = {language_expr}
    WHERE text IS NOT NULL"""


def _filtered_samples_sql(language_expr: str) -> str:
    return f"""
    SELECT sample_id, coalesce(array_to_string(kept, ' '), '') AS filtered,
           len(kept)::INT AS n_kept, (len(words) - len(kept))::INT AS n_removed
    FROM ({_filter_stop_words_sql("text_samples", WORDS, language_expr)})"""


def word_pairs(words_expr: str) -> str:
    """Build a SQL expression that extracts bigrams from a list of words."""
    return f"list_transform(list_zip({words_expr}, {words_expr}[2:], true), lambda p: p[1] || ' ' || p[2])"


def _vocabulary_sql(max_size: int) -> str:
    """Build a query for the frequency-indexed vocabulary of the (id, term) rows in ``running``."""
    return f"""
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS slot,
           count(*) AS occurrences, count(DISTINCT id) AS df
    FROM running GROUP BY term HAVING df >= 2 QUALIFY slot < {max_size}"""


WHITESPACE_TOKENS = _posexplode_sql(_TOKENS, "token")

REGEX_TOKENS = _posexplode_sql(REGEX_WORDS, "token")

BIGRAMS = _posexplode_sql(word_pairs("words"), "ngram")

TOKEN_COUNTS = f"""
SELECT sample_id, len({_TOKENS})::INT AS whitespace_tokens,
       len({REGEX_WORDS})::INT AS regex_tokens
FROM text_samples"""

WITHOUT_ENGLISH_STOP_WORDS = _filtered_samples_sql("'en'")

WITHOUT_PER_LANGUAGE_STOP_WORDS = _filtered_samples_sql("texts.lang")

TOP_WORD_COUNTS = f"""
WITH running AS (SELECT sample_id AS id, unnest({WORDS}) AS term FROM text_samples),
terms AS (SELECT list(term ORDER BY slot) FROM ({_vocabulary_sql(3)}))
SELECT sample_id, slot, term, len(list_filter({WORDS}, lambda word: word = term)) AS tf
FROM (
    SELECT *, unnest(range(len(known)))::INT AS slot, unnest(known) AS term
    FROM (SELECT *, (FROM terms) AS known FROM text_samples WHERE text IS NOT NULL)
)"""

_DOCUMENT_TERMS = _filter_stop_words_sql(
    "documents", r"regexp_extract_all(lower(text), '\p{L}+')", "texts.lang"
)

TERM_WEIGHTS = f"""
WITH running AS (SELECT doc_id AS id, unnest(kept) AS term FROM ({_DOCUMENT_TERMS}))
SELECT id AS doc_id, term, count(*) AS tf,
       count(*) * ln(((SELECT count(text) FROM documents) + 1) / (df + 1)) AS weight
FROM running JOIN ({_vocabulary_sql(262144)}) USING (term) GROUP BY id, term, df"""

BIGRAM_VOCABULARY = f"""
WITH running AS (SELECT doc_id AS id, unnest({word_pairs("kept")}) AS term FROM ({_DOCUMENT_TERMS}))
SELECT term AS bigram, slot, occurrences, df FROM ({_vocabulary_sql(262144)})"""
