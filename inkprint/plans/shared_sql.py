"""DuckDB SQL fragments shared by the reference queries.

The queries define each job's expected output, favouring clarity over performance. They share
no constants with the Spark code, so a bug in either implementation shows up as a mismatch.
"""

SPACES = (
    r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
DIACRITICS_AND_TATWEEL = (
    r"\x{0610}-\x{061A}\x{0640}\x{064B}-\x{065F}\x{0670}"
    r"\x{06D6}-\x{06DC}\x{06DF}-\x{06E4}\x{06E7}-\x{06E8}\x{06EA}-\x{06ED}"
)
ARABIC = r"\x{0600}-\x{06FF}\x{0750}-\x{077F}\x{08A0}-\x{08FF}"
SENTENCE_TERMINATORS = r".!?\x{061F}\x{0964}\x{2026}"


def round_half_up(value: str, decimals: int) -> str:
    """Return SQL that rounds ``value`` half up to ``decimals`` places."""
    return f"round(({value})::DECIMAL(38, 13), {decimals})::DOUBLE"


def words(text: str) -> str:
    """Return SQL that tokenizes ``text`` on Unicode whitespace."""
    return f"regexp_extract_all(coalesce({text}, ''), '[^{SPACES}]+')"


def ascii_words(text: str) -> str:
    """Return SQL that tokenizes ``text`` on ASCII whitespace."""
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\t-\r ]+')"


def quick_word_count(text: str) -> str:
    """Return SQL that estimates the word count as the number of ASCII whitespace runs plus one."""
    return rf"(1 + len(regexp_extract_all({text}, '[\t-\r ]+')))::INTEGER"


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{SPACES}]+|[{SPACES}]+$', '', 'g')"


def sentences(text: str) -> str:
    """Return SQL that splits ``text`` into trimmed, non-empty sentences."""
    segments = (
        f"regexp_split_to_array(coalesce({text}, ''), '[{SENTENCE_TERMINATORS}]')"
    )
    return f"list_filter(list_transform({segments}, lambda p: {trim_whitespace('p')}), lambda p: p <> '')"


def folded(text: str) -> str:
    """Return SQL that strips diacritics and tatweel and normalizes Arabic letter variants."""
    stripped = (
        f"regexp_replace(coalesce({text}, ''), '[{DIACRITICS_AND_TATWEEL}]', '', 'g')"
    )
    return f"translate({stripped}, 'أإآٱةى', 'ااااهي')"


def arabic_runs(text: str) -> str:
    """Return SQL that extracts all contiguous sequences of Arabic-script characters."""
    return f"regexp_extract_all(coalesce({text}, ''), '[{ARABIC}]+')"


def stem(word: str) -> str:
    """Return SQL that stems ``word`` by stripping at most one prefix and one suffix."""
    without_prefix = (
        rf"regexp_replace({word}, '^(?:وال|بال|كال|فال|لل|ال)(...+)$', '\1')"
    )
    return rf"regexp_replace({without_prefix}, '^(...+)(?:ات|ون|ين|ان|ها|هم|هن|كم|كن|نا|تم)$', '\1')"


def join_words(word_list: str) -> str:
    """Return SQL that joins ``word_list`` with single spaces."""
    return f"coalesce(array_to_string({word_list}, ' '), '')"


def number(field: str) -> str:
    """Return SQL that parses ``field`` as a finite double, yielding null if it is invalid."""
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    value = f"try_cast({field} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({field}, {pattern}) AND isfinite({value}) THEN {value} END"


def ngrams(table: str, word_list: str, key: str) -> str:
    """Return a subquery with columns ``key``, ``n`` and ``ngram`` for n from 1 to 3."""
    return f"""(
    WITH placed AS (
        SELECT {key}, unnest(ws) AS w1, generate_subscripts(ws, 1) AS place
        FROM (SELECT {key}, {word_list} AS ws FROM {table})),
    following AS (
        SELECT *, lead(w1, 1) OVER in_text AS w2, lead(w1, 2) OVER in_text AS w3
        FROM placed WINDOW in_text AS (PARTITION BY {key} ORDER BY place))
    SELECT {key}, 1 AS n, w1 AS ngram FROM following
    UNION ALL SELECT {key}, 2, concat_ws(' ', w1, w2) FROM following WHERE w2 IS NOT NULL
    UNION ALL SELECT {key}, 3, concat_ws(' ', w1, w2, w3) FROM following WHERE w3 IS NOT NULL)"""


STOP_LIST_CTE = f"stop_list AS (SELECT DISTINCT {trim_whitespace(folded('word'))} AS word FROM stop_words)"


def build_cleaning_ctes(table: str, key: str) -> str:
    """Build the text cleaning CTEs: ``stems`` (one row per word) and ``cleaned`` (one per text)."""
    return f"""{STOP_LIST_CTE},
runs AS (
    SELECT {key}, unnest(rs) AS run, generate_subscripts(rs, 1) AS place
    FROM (SELECT {key}, {arabic_runs(folded("text"))} AS rs FROM {table})),
stems AS (
    SELECT t.* EXCLUDE (text), place, {stem("run")} AS word
    FROM runs JOIN {table} t USING ({key})
    WHERE length(run) > 1 AND run NOT IN (SELECT word FROM stop_list)),
cleaned AS (
    SELECT t.*, coalesce(ws, []) AS clean_words, {join_words("ws")} AS clean_text
    FROM {table} t
    LEFT JOIN (SELECT {key}, list(word ORDER BY place) AS ws FROM stems GROUP BY {key})
    USING ({key}))"""


CLEANED_CORPUS = build_cleaning_ctes("abstracts", "text_id")
