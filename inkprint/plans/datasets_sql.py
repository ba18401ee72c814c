"""DuckDB reference queries for the dataset jobs that use no hashing or random sampling."""

from inkprint.plans.shared_sql import ascii_words, number, round_half_up
from inkprint.schema import MEASURES

STRATIFIED_HEAD = """
SELECT text_id, text, label, source_model, generation_method FROM abstracts
QUALIFY row_number() OVER (PARTITION BY label ORDER BY text_id)
        <= CASE label WHEN 0 THEN 60 WHEN 1 THEN 140 END
"""

LOAD_FEATURE_CSV = f"""
SELECT row_id, split_name, coalesce(text_clean, '') AS text_clean, {number("label")} AS label,
       nullif(model_name, '') AS model_name,
       {", ".join(f"coalesce({number(measure)}, 0) AS {measure}" for measure in MEASURES)}
FROM feature_rows WHERE {number("label")} IS NOT NULL
"""

SPLIT_BALANCE = f"""
SELECT split_name, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_machine,
       {round_half_up("100 * n_machine / n_rows", 1)} AS machine_pct
FROM (SELECT split_name, {number("label")} AS label FROM feature_rows)
WHERE label IS NOT NULL GROUP BY split_name
"""

FEATURE_DESCRIBE = "UNION ALL".join(f"""
SELECT '{measure}' AS feature, count(v) AS n_values, avg(v) AS mean_value,
       stddev_samp(v) AS std_value, min(v) AS min_value, max(v) AS max_value
FROM (SELECT {number(measure)} AS v FROM feature_rows WHERE split_name = 'train')
""" for measure in MEASURES)

TFIDF_TERMS = f"""
WITH counted AS (
    SELECT row_id, split_name, term, count(*)::INTEGER AS tf
    FROM (SELECT row_id, split_name, unnest({ascii_words("lower(text_clean)")}) AS term
          FROM feature_rows)
    GROUP BY ALL)
SELECT row_id, term, tf,
       count(*) FILTER (split_name = 'train') OVER (PARTITION BY term) AS df,
       CASE WHEN df >= 2 THEN tf * ln((m + 1) / (df + 1)) ELSE 0 END AS tfidf
FROM counted, (SELECT count(*) AS m FROM feature_rows WHERE split_name = 'train')
"""
