"""DuckDB reference queries for the exact exploration jobs."""

from inkprint.plans.shared_sql import CLEANED_CORPUS, quick_word_count, round_half_up

_WORD_COUNT_EXPR = quick_word_count("text")

EXPLORATION_REPORT = f"""
WITH {CLEANED_CORPUS},
lengths AS (
    SELECT generation_method, source_model, count(*) AS n_docs,
           avg({_WORD_COUNT_EXPR}) AS avg_words, stddev_samp({_WORD_COUNT_EXPR}) AS std_words
    FROM abstracts GROUP BY ALL),
ranked AS (
    SELECT generation_method, source_model,
           list(word ORDER BY n DESC, word) AS ws, list(n ORDER BY n DESC, word) AS ns
    FROM (SELECT generation_method, source_model, word, count(*) AS n FROM stems GROUP BY ALL)
    GROUP BY ALL)
SELECT l.*, coalesce(ws[:10], []) AS top_words, coalesce(ns[:10], []) AS top_counts
FROM lengths l LEFT JOIN ranked r
  ON l.generation_method IS NOT DISTINCT FROM r.generation_method
 AND l.source_model IS NOT DISTINCT FROM r.source_model
"""


def _mean_words_sql(method: str) -> str:
    mean = f"avg({_WORD_COUNT_EXPR}) FILTER (generation_method = '{method}')"
    return f"{round_half_up(mean, 1)} AS {method}"


AVG_WORDS_PIVOT = f"""
SELECT source_model, {_mean_words_sql("by_polishing")}, {_mean_words_sql("from_title")},
       {_mean_words_sql("from_title_and_content")}
FROM abstracts GROUP BY source_model
"""

STYLE_BY_SOURCE = f"""
WITH {CLEANED_CORPUS}
SELECT source_model, avg(greatest(len(clean_words), 1)) AS avg_words,
       avg(length(clean_text)) AS avg_chars, count(*) AS n_docs
FROM cleaned GROUP BY source_model
"""


def _histogram_sql(group_cols: str, subquery: str) -> str:
    """Build histogram SQL over a subquery with ``group_cols``, value ``v`` and bin count ``b``."""
    return f"""(
WITH ranged AS (
    SELECT *, min(v) OVER g AS lo, max(v) OVER g AS hi
    FROM ({subquery}) WHERE v IS NOT NULL WINDOW g AS (PARTITION BY {group_cols})),
filled AS (
    SELECT {group_cols}, count(*) AS n,
           CASE WHEN hi = lo THEN 0 ELSE least(b - 1, b * (v - lo) // (hi - lo)) END AS bin
    FROM ranged GROUP BY ALL),
bins AS (SELECT *, unnest(range(b)) AS bin FROM (SELECT DISTINCT {group_cols}, b, lo, hi FROM ranged))
SELECT {group_cols}, bin::INTEGER AS bin, lo + bin * (hi - lo) / b AS bin_start,
       lo + (bin + 1) * (hi - lo) / b AS bin_end, coalesce(n, 0) AS n_texts
FROM bins LEFT JOIN filled USING ({group_cols}, bin))"""


_CHAR_LENGTHS = (
    "SELECT label, length(text) AS v, 40 AS b FROM abstracts WHERE label IN (0, 1)"
)

CHAR_LENGTH_HISTOGRAM = f"SELECT * FROM {_histogram_sql('label', _CHAR_LENGTHS)}"

_WORD_COUNTS = f"""
SELECT 'label' AS dimension, label::VARCHAR AS group_value, {_WORD_COUNT_EXPR} AS v, 40 AS b
FROM abstracts WHERE label IN (0, 1)
UNION ALL
SELECT 'source_model', source_model, {_WORD_COUNT_EXPR}, 30 FROM abstracts WHERE source_model IS NOT NULL
"""

WORD_COUNT_HISTOGRAM = f"""
SELECT * EXCLUDE (bin_end) FROM {_histogram_sql("dimension, group_value", _WORD_COUNTS)}
"""

TTR_BY_CLASS = f"""
WITH {CLEANED_CORPUS}
SELECT label, {round_half_up("avg(ttr)", 4)} AS mean_ttr, {round_half_up("stddev_pop(ttr)", 4)} AS std_ttr,
       count(*) AS n_docs
FROM (SELECT label, len(list_distinct(clean_words)) / len(clean_words) AS ttr
      FROM cleaned WHERE label IN (0, 1) AND len(clean_words) > 5)
GROUP BY label
"""
