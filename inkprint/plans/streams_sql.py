"""DuckDB reference queries for the non-ML streaming jobs' output after all input is processed."""

from inkprint.plans.evaluation_sql import ACCURACY
from inkprint.plans.features_sql import style_features_sql
from inkprint.plans.shared_sql import build_cleaning_ctes

# DuckDB accepts NaN, infinities and trailing commas, so check for them outside string literals.
_OBJECTS = r"""(
    SELECT file_no,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'),
                                        '(?i)nan|inf|,\s*[\]}]')
                THEN payload END AS doc
    FROM stream_inbox)"""

STREAM_INGEST_JSON = f"""
SELECT file_no, doc ->> 'text' AS text,
       CASE WHEN json_type(doc, 'label') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'label' AS INTEGER) END AS label,
       doc ->> 'source_model' AS source_model,
       doc ->> 'generation_method' AS generation_method,
       doc IS NULL AS malformed
FROM {_OBJECTS}
"""

_CLEANED_RECORDS = (
    f"records AS ({STREAM_INGEST_JSON}), {build_cleaning_ctes('records', 'file_no')}"
)

STREAM_PREPROCESS = f"""
WITH {_CLEANED_RECORDS}
SELECT file_no, label, clean_text FROM cleaned WHERE length(clean_text) > 5
"""

STREAM_WORD_COUNTS = f"""
WITH {_CLEANED_RECORDS}
SELECT label, word, count(*) AS count FROM stems GROUP BY label, word
"""

STREAM_FEATURES = f"""
WITH texts AS (
    SELECT file_no, doc ->> 'text' AS text FROM {_OBJECTS} WHERE json_type(doc, 'text') = 'VARCHAR')
{style_features_sql("texts", "file_no")}
"""

STREAM_ACCURACY_BY_HOUR = f"""
SELECT date_trunc('hour', ingest_timestamp AT TIME ZONE 'UTC') AS hour_start, source_model,
       count(*) AS n_records, count(*) FILTER (predicted_label = 1) AS n_flagged,
       count(true_label) AS n_labelled, {ACCURACY}
FROM stream_outputs GROUP BY ALL
"""
