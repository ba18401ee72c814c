"""DuckDB reference queries for the acquisition jobs."""

from inkprint.plans.shared_sql import quick_word_count, round_half_up

BUILD_LABELLED_CORPUS = """
SELECT paper_id, generation_method,
       CASE cell WHEN 'original_abstract' THEN 'human' ELSE split_part(cell, '_', 1) END
           AS source_model,
       (cell <> 'original_abstract')::INTEGER AS label,
       text
FROM (
    UNPIVOT (
        SELECT *, 'by_polishing' AS generation_method FROM raw_by_polishing
        UNION ALL BY NAME
        SELECT *, 'from_title' AS generation_method FROM raw_from_title
        UNION ALL BY NAME
        SELECT *, 'from_title_and_content' AS generation_method FROM raw_from_title_and_content)
    ON COLUMNS('_abstract$') INTO NAME cell VALUE text)
WHERE length(text) > 10
"""

_PCT = round_half_up("100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension)", 2)

ACQUISITION_REPORT = f"""
WITH corpus AS ({BUILD_LABELLED_CORPUS})
SELECT dimension, group_value, count(*) AS n_texts, {_PCT} AS pct,
       avg(length(text)) AS avg_chars,
       min(length(text))::INTEGER AS min_chars,
       max(length(text))::INTEGER AS max_chars,
       stddev_samp(length(text)) AS std_chars,
       avg({quick_word_count("text")}) AS avg_words
FROM (SELECT 'label' AS dimension, label::VARCHAR AS group_value, text FROM corpus
      UNION ALL SELECT 'source_model', source_model, text FROM corpus
      UNION ALL SELECT 'generation_method', generation_method, text FROM corpus)
GROUP BY dimension, group_value
"""

CLASS_DISTRIBUTION = f"""
SELECT label, CASE WHEN label = 0 THEN 'Human' WHEN label <> 0 THEN 'AI' END AS class_name,
       count(*) AS n_texts, {round_half_up("100 * count(*) / sum(count(*)) OVER ()", 2)} AS pct
FROM abstracts GROUP BY label
"""

CORPUS_COMPOSITION = f"""
SELECT dimension, group_value, count(*) AS n_texts, {_PCT} AS pct
FROM (SELECT 'source_model' AS dimension, source_model AS group_value FROM abstracts
      UNION ALL SELECT 'generation_method', generation_method FROM abstracts)
GROUP BY dimension, group_value
"""

TEXT_LENGTH_STATS = f"""
SELECT label, avg(chars) AS avg_len, min(chars) AS min_len, max(chars) AS max_len,
       stddev_samp(chars) AS std_len,
       avg(words) AS avg_words, min(words) AS min_words, max(words) AS max_words
FROM (SELECT label, length(text)::INTEGER AS chars, {quick_word_count("text")} AS words
      FROM abstracts)
GROUP BY label
"""

NULL_COUNTS = """
SELECT count(*) - count(text_id) AS text_id,
       count(*) - count(text) AS text,
       count(*) - count(label) AS label,
       count(*) - count(source_model) AS source_model,
       count(*) - count(generation_method) AS generation_method,
       count(*) - count(journal_id) AS journal_id
FROM abstracts
"""
