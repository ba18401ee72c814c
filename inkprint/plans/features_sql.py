"""DuckDB reference queries for the feature extraction jobs."""

from inkprint.plans.shared_sql import (
    CLEANED_CORPUS,
    SPACES,
    round_half_up,
    sentences,
    words,
)
from inkprint.schema import FEATURES


def _count_matches_sql(pattern: str) -> str:
    return f"len(regexp_extract_all(coalesce(text, ''), '{pattern}'))::INTEGER"


def _surface_features_sql(table: str, key: str) -> str:
    spaces = _count_matches_sql(f"[{SPACES}]")
    quotes = _count_matches_sql(r"[\x{27}\x{2018}\x{2019}]")
    tanween = _count_matches_sql(r"[\x{064B}\x{064C}\x{064D}]")
    links = _count_matches_sql(
        f"(?:[hH][tT][tT][pP][sS]?://|[fF][tT][pP]://|[wW][wW][wW][.])[^{SPACES}]+"
    )
    return f"""
SELECT {key}, coalesce(length(text), 0)::INTEGER AS feat_f1_total_chars,
       {round_half_up(f"{spaces} / greatest(length(text), 1)", 6)} AS feat_f4_whitespace_ratio,
       {quotes} AS feat_f25_single_quotes, {tanween} AS feat_f106_tanween_freq,
       {links} AS feat_f109_link_freq
FROM {table}"""


def _vocabulary_features_sql(table: str, key: str) -> str:
    return f"""
SELECT {key}, {round_half_up("coalesce(hapax, 0)", 6)} AS feat_f13_hapax_ratio,
       {round_half_up("coalesce(entropy, 0)", 6)} AS feat_f22_word_entropy
FROM {table} LEFT JOIN (
    SELECT {key}, count(*) FILTER (n = 1) / sum(n) AS hapax, -sum(p * log2(p)) AS entropy
    FROM (SELECT {key}, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY {key}) AS p
          FROM (SELECT {key}, unnest({words("text")}) AS word FROM {table}) GROUP BY {key}, word)
    GROUP BY {key}) USING ({key})"""


def _sentences(table: str, key: str) -> str:
    return f"""
SELECT {key}, len(lengths)::INTEGER AS feat_f34_num_sentences,
       {round_half_up("coalesce(list_var_pop(lengths), 0)", 6)} AS feat_f85_sent_len_variance
FROM (SELECT {key}, list_transform({sentences("text")}, lambda s: len({words("s")})) AS lengths
      FROM {table})"""


_TOP_RANKED_ANALYSES = """(
    SELECT * FROM morph_lexicon
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY analysis_rank) = 1)"""


def _morphology_features_sql(
    table: str, key: str, analyses: str = _TOP_RANKED_ANALYSES
) -> str:
    return f"""
WITH traits AS (
    SELECT token, bool_or(pos LIKE '%noun%') AS noun, bool_or(pos LIKE '%verb%') AS verb,
           bool_or(pos LIKE 'adv%') AS adverb, bool_or(num = 's') AS singular,
           bool_or(cas IN ('n', 'nom', 'nominative')) AS nominative, bool_or(voice = 'p') AS passive
    FROM {analyses} GROUP BY token),
by_word AS (
    SELECT {key}, count(*) FILTER (noun) AS nouns, count(*) FILTER (verb) AS verbs,
           count(*) FILTER (adverb) AS adverbs, count(*) FILTER (nominative) AS nominatives,
           count(*) FILTER (singular) AS singulars
    FROM (SELECT {key}, unnest({words("text")}) AS token FROM {table}) JOIN traits USING (token)
    GROUP BY {key}),
numbered AS (
    SELECT {key}, unnest(ss) AS sentence, generate_subscripts(ss, 1) AS place
    FROM (SELECT {key}, {sentences("text")} AS ss FROM {table})),
by_sentence AS (
    SELECT {key}, count(DISTINCT place) AS passives
    FROM (SELECT {key}, place, unnest({words("sentence")}) AS token FROM numbered)
    JOIN traits USING (token) WHERE passive GROUP BY {key})
SELECT {key}, coalesce(nouns, 0)::INTEGER AS feat_f43_num_nouns,
       coalesce(adverbs, 0)::INTEGER AS feat_f46_num_adverbs,
       {round_half_up("coalesce(nouns, 0) / greatest(verbs, 1)", 6)} AS feat_f55_noun_verb_ratio,
       coalesce(nominatives, 0)::INTEGER AS feat_f64_num_nominatives,
       coalesce(singulars, 0)::INTEGER AS feat_f67_num_singular,
       coalesce(passives, 0)::INTEGER AS feat_f76_passive_sents
FROM {table} LEFT JOIN by_word USING ({key}) LEFT JOIN by_sentence USING ({key})"""


def _light_features_sql(table: str, key: str) -> str:
    return f"""
SELECT * FROM ({_surface_features_sql(table, key)})
JOIN ({_vocabulary_features_sql(table, key)}) USING ({key}) JOIN ({_sentences(table, key)}) USING ({key})"""


def style_features_sql(table: str, key: str) -> str:
    """Build SQL for the 15 light and morphology features of the ``text`` column in ``table``."""
    return f"SELECT * FROM ({_light_features_sql(table, key)}) JOIN ({_morphology_features_sql(table, key)}) USING ({key})"


def _similarity_sql(
    feature: str,
    vector_column: str,
    dimensions: int,
    max_sentences: int,
    longer_than: int,
) -> str:
    return f"""
WITH wanted AS (
    SELECT text_id, sentence_no
    FROM (SELECT text_id, unnest(ss) AS sentence, generate_subscripts(ss, 1) AS sentence_no
          FROM (SELECT text_id, {sentences("text")} AS ss FROM abstracts))
    WHERE length(sentence) > {longer_than}
    QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY sentence_no) <= {max_sentences}),
usable AS MATERIALIZED (
    SELECT DISTINCT text_id, sentence_no, {vector_column}::DOUBLE[] AS v
    FROM wanted JOIN sentence_vectors USING (text_id, sentence_no)
    WHERE len(v) = {dimensions} AND len(list_filter(v, lambda x: isfinite(x))) = {dimensions}
      AND len(list_filter(v, lambda x: x <> 0)) > 0),
pairs AS (
    SELECT a.text_id, avg(list_cosine_similarity(a.v, b.v)) AS cosine
    FROM usable a JOIN usable b ON a.text_id = b.text_id AND a.sentence_no < b.sentence_no
    GROUP BY a.text_id)
SELECT text_id, coalesce(n, 0)::INTEGER AS n_vectors,
       {round_half_up("coalesce(cosine, 0)", 6)} AS {feature}
FROM abstracts LEFT JOIN pairs USING (text_id)
LEFT JOIN (SELECT text_id, count(*) AS n FROM usable GROUP BY text_id) USING (text_id)"""


SURFACE_FEATURES = _surface_features_sql("abstracts", "text_id")

VOCABULARY_FEATURES = _vocabulary_features_sql("abstracts", "text_id")

SENTENCE_FEATURES = _sentences("abstracts", "text_id")

MORPHOLOGY_FEATURES = _morphology_features_sql("abstracts", "text_id")

MORPHOLOGY_FEATURES_ANY = f"""
SELECT * EXCLUDE (feat_f55_noun_verb_ratio)
FROM ({_morphology_features_sql("abstracts", "text_id", analyses="morph_lexicon")})
"""

PASSIVE_SENTENCES_BY_PATTERN = rf"""
SELECT text_id, len(ss)::INTEGER AS n_sentences,
       len(list_filter(ss, lambda s: regexp_matches(
           s, '[\x{{064A}}\x{{062A}}\x{{0646}}\x{{0645}}]\x{{064F}}[^{SPACES}]*\x{{0650}}'
       )))::INTEGER AS feat_f76_passive_sents
FROM (SELECT text_id, {sentences("text")} AS ss FROM abstracts)
"""

SENTENCE_SIMILARITY = _similarity_sql(
    "feat_f88_semantic_sim", "sentence_vec", 16, 10, longer_than=0
)

LONG_SENTENCE_SIMILARITY = _similarity_sql(
    "feat_f97_bert_sim", "cls_vec", 12, 6, longer_than=10
)

EXTRACT_FEATURES_TIERED = f"""
SELECT text_id, label, {", ".join(FEATURES)}
FROM abstracts JOIN ({style_features_sql("abstracts", "text_id")}) USING (text_id)
JOIN ({SENTENCE_SIMILARITY}) USING (text_id) JOIN ({LONG_SENTENCE_SIMILARITY}) USING (text_id)
"""

CLEAN_TEXT_FEATURES_FAST = f"""
WITH {CLEANED_CORPUS},
clean_texts AS (SELECT text_id, clean_text AS text FROM cleaned)
SELECT text_id, {", ".join(FEATURES)}
FROM (SELECT *, 0::DOUBLE AS feat_f88_semantic_sim, 0::DOUBLE AS feat_f97_bert_sim
      FROM ({style_features_sql("clean_texts", "text_id")}))
"""

FEATURE_CONTRAST_BY_SOURCE = f"""
WITH wide AS (
    SELECT source_model, COLUMNS('^feat_')::DOUBLE
    FROM abstracts JOIN ({_light_features_sql("abstracts", "text_id")}) USING (text_id)
    WHERE source_model IS NOT NULL),
summary AS (
    SELECT source_model, feature, count(*) AS n_docs,
           avg(value) AS mean_value, stddev_samp(value) AS std_value
    FROM (UNPIVOT wide ON COLUMNS('^feat_') INTO NAME feature VALUE value) GROUP BY ALL)
SELECT s.*, h.mean_value AS human_mean
FROM summary s LEFT JOIN summary h ON h.feature = s.feature AND h.source_model = 'human'
"""
