"""DuckDB reference queries for the exact (non-approximate) vocabulary jobs."""

from inkprint.plans.shared_sql import (
    CLEANED_CORPUS,
    arabic_runs,
    ascii_words,
    folded,
    ngrams,
    stem,
    words,
)


def _top_words_sql(group_by: str, where: str, k: int, source: str = "stems") -> str:
    return f"""
SELECT {group_by},
       (row_number() OVER (PARTITION BY {group_by} ORDER BY count(*) DESC, word))::INTEGER AS word_rank,
       word, count(*) AS count
FROM {source} WHERE {where} GROUP BY {group_by}, word QUALIFY word_rank <= {k}"""


WORD_COUNT = (
    f"WITH {CLEANED_CORPUS} SELECT word, count(*) AS count FROM stems GROUP BY word"
)

WORD_COUNT_BY_LABEL = f"""
SELECT label, word, count(*) AS count
FROM (SELECT label, unnest({ascii_words("text")}) AS word FROM abstracts) GROUP BY label, word
"""

EXPORT_TOP_WORDS = f"""
WITH {CLEANED_CORPUS}
SELECT CASE label WHEN 0 THEN 'human' ELSE 'ai' END AS class_name, word_rank, word, count
FROM ({_top_words_sql("label", "label IN (0, 1)", 50)})
"""

TOP_WORDS_BY_METHOD = f"""
WITH {CLEANED_CORPUS}
{_top_words_sql("label, generation_method", "label IN (0, 1) AND generation_method IS NOT NULL", 15)}
"""

TOP_WORDS_BY_JOURNAL = (
    f"WITH {CLEANED_CORPUS} {_top_words_sql('journal_id', 'true', 10)}"
)

_METHOD_AND_SOURCE_NOT_NULL = (
    "generation_method IS NOT NULL AND source_model IS NOT NULL"
)

ZIPF_RANK_FREQUENCY = f"""
WITH {CLEANED_CORPUS}
SELECT *, log10(word_rank) AS log_rank, log10(count) AS log_count
FROM ({_top_words_sql("generation_method, source_model", _METHOD_AND_SOURCE_NOT_NULL, 100)})
"""

WORDCLOUD_WEIGHTS = f"""
WITH {CLEANED_CORPUS},
clouds AS (
    SELECT label, generation_method, word FROM stems WHERE generation_method IS NOT NULL
    UNION ALL SELECT label, NULL, word FROM stems)
SELECT label, generation_method, word, count,
       count / max(count) OVER (PARTITION BY label, generation_method) AS weight
FROM ({_top_words_sql("label, generation_method", "label IN (0, 1)", 300, source="clouds")})
"""

TOP_NGRAMS_BY_CLASS = f"""
WITH {CLEANED_CORPUS}
SELECT label, n,
       (row_number() OVER (PARTITION BY label, n ORDER BY count(*) DESC, ngram))::INTEGER
           AS ngram_rank,
       ngram, count(*) AS count
FROM {ngrams("cleaned", "clean_words", "text_id, label")}
WHERE label IN (0, 1) GROUP BY label, n, ngram QUALIFY ngram_rank <= 15
"""

NGRAM_FREQUENCY = f"""
SELECT n, ngram, count(*) AS count
FROM {ngrams("feature_rows", ascii_words("lower(text_clean)"), "row_id")} GROUP BY n, ngram
"""

CORPUS_HAPAX_RATIO = f"""
SELECT coalesce(sum(count), 0)::BIGINT AS n_tokens, count(*) AS n_types,
       count(*) FILTER (count = 1) AS n_hapax,
       CASE WHEN n_tokens > 0 THEN n_hapax / n_tokens ELSE 0 END AS hapax_ratio
FROM ({WORD_COUNT})
"""

CORPUS_WORD_ENTROPY = f"""
SELECT coalesce(sum(count), 0)::BIGINT AS n_tokens, count(*) AS n_types,
       coalesce(-sum(p * log2(p)), 0) AS entropy_bits
FROM (SELECT count(*) AS count, count(*) / sum(count(*)) OVER () AS p
      FROM (SELECT unnest({ascii_words("text_clean")}) AS word FROM feature_rows) GROUP BY word)
"""

VOCABULARY_BY_SOURCE = f"""
WITH {CLEANED_CORPUS}
SELECT source_model, sum(count)::BIGINT AS n_tokens, count(*) AS n_types,
       count(*) FILTER (count = 1) AS n_hapax, n_hapax / n_tokens AS hapax_ratio,
       -sum(p * log2(p)) AS entropy_bits
FROM (SELECT source_model, count(*) AS count,
             count(*) / sum(count(*)) OVER (PARTITION BY source_model) AS p
      FROM stems GROUP BY source_model, word)
GROUP BY source_model
"""

LIGHT_STEM_VOCABULARY = f"""
SELECT *, count(*) OVER (PARTITION BY stem) AS n_forms
FROM (SELECT word, {stem("word")} AS stem, count(*) AS occurrences
      FROM (SELECT unnest({arabic_runs(folded("text"))}) AS word FROM abstracts) GROUP BY word)
"""

ANALYSE_VOCABULARY = f"""
WITH counted AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest({words("text")}) AS word FROM abstracts) GROUP BY word),
likeliest AS (
    SELECT token, pos, lemma, count(DISTINCT analysis_rank) OVER (PARTITION BY token) AS n
    FROM morph_lexicon QUALIFY row_number() OVER (PARTITION BY token ORDER BY analysis_rank) = 1)
SELECT word, occurrences, coalesce(n, 0)::INTEGER AS n_analyses, pos,
       coalesce(nullif(lemma, ''), word) AS lemma
FROM counted LEFT JOIN likeliest ON word = token
"""
