"""DuckDB reference queries for the preprocessing jobs. Two are omitted because DuckDB lacks NFKC."""

from inkprint.plans.shared_sql import (
    CLEANED_CORPUS,
    STOP_LIST_CTE,
    arabic_runs,
    folded,
    join_words,
    words,
)

PREPROCESS_CORPUS = f"""
WITH {CLEANED_CORPUS}
SELECT text_id, text, label, source_model, generation_method, clean_text FROM cleaned
"""

NORMALIZE_TEXT = (
    f"SELECT text_id, {join_words(words(folded('text')))} AS normalized FROM abstracts"
)

KEEP_SCRIPT = (
    f"SELECT text_id, {join_words(arabic_runs('text'))} AS script_text FROM abstracts"
)

TOKENIZE_SCRIPT = rf"""
SELECT text_id,
       list_filter({words("text")},
           lambda w: regexp_full_match(w, '[\x{{0600}}-\x{{06FF}}\x{{0750}}-\x{{077F}}]+')
       ) AS tokens,
       len(tokens)::INTEGER AS n_tokens
FROM abstracts
"""

REMOVE_STOPWORDS = f"""
WITH {STOP_LIST_CTE},
split AS (
    SELECT text_id, {words(folded("text"))} AS ws,
           list_filter(ws, lambda w: length(w) > 1 AND NOT list_contains(stops, w)) AS kept
    FROM abstracts, (SELECT coalesce(list(word), []) AS stops FROM stop_list))
SELECT text_id, {join_words("kept")} AS kept_text, (len(ws) - len(kept))::INTEGER AS n_removed
FROM split
"""

CLEAN_VS_RAW_LENGTH = f"""
WITH {CLEANED_CORPUS}
SELECT avg(length(text)) AS avg_original_chars, avg(length(clean_text)) AS avg_clean_chars,
       min(length(clean_text))::INTEGER AS min_clean_chars,
       max(length(clean_text))::INTEGER AS max_clean_chars
FROM cleaned
"""

PREVIEW_TEXTS = f"""
WITH {CLEANED_CORPUS}
SELECT text_id, label, source_model,
       left(text, 300) AS text_start, left(clean_text, 200) AS clean_start
FROM cleaned WHERE label IN (0, 1) AND text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY label ORDER BY text_id) <= 2
"""
