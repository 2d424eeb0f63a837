"""DuckDB SQL fragments shared by the expected-result queries of several domains."""


def divide_half_up(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that divides using integer arithmetic, rounding half away from zero; null if ``denominator`` is 0."""
    num = f"(({numerator}) * 100000)::HUGEINT"
    den = f"nullif((({denominator}) * 100000)::HUGEINT, 0)"
    unscaled = f"sign({num}) * sign({den}) * ((2 * {10**scale} * abs({num}) + abs({den})) // (2 * abs({den})))"
    return f"(({unscaled})::DECIMAL(30, 0) * {10**-scale:.{scale}f})"


def json_object(text: str) -> str:
    """Return SQL that parses ``text`` as JSON; null unless it is a single valid JSON object."""
    return f"(CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN ({text})::JSON END END)"


def json_string(document: str, path: str) -> str:
    """Return SQL that extracts the string at ``path`` from a JSON document; null for any other type."""
    return f"(CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END)"


def tokens(text: str) -> str:
    """Return SQL that splits ``text`` into a list of lowercase search tokens."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only the ASCII letters in ``text``; null becomes an empty string."""
    return f"translate(coalesce({text}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def elements(table: str, column: str) -> str:
    """Return a subquery that explodes a list column, with each element as ``e`` and its 1-based index as ``place``."""
    return f"(SELECT *, unnest({column}) AS e, generate_subscripts({column}, 1)::INT AS place FROM {table})"


def bm25_scores(documents: str, queries: str) -> str:
    """Return a subquery with the BM25 ``score`` of each document's ``text`` for every ``query_text`` it matches."""
    return f"""(
    WITH corpus AS (SELECT * EXCLUDE (text), {tokens("text")} AS words, len(words) AS size FROM ({documents})),
    postings AS (
        SELECT *, count(*) AS tf FROM (SELECT * EXCLUDE (words), unnest(words) AS term FROM corpus) GROUP BY ALL),
    terms AS (
        SELECT term, ln(1 + ((SELECT count(*) FROM corpus) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
        FROM postings GROUP BY term),
    asked AS (SELECT DISTINCT query_text, unnest({tokens("query_text")}) AS term FROM ({queries})),
    hits AS (
        SELECT * EXCLUDE (term, tf, size, idf),
               idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / (SELECT avg(size) FROM corpus))) AS gain
        FROM asked JOIN postings USING (term) JOIN terms USING (term))
    SELECT * EXCLUDE (gain), sum(gain) AS score FROM hits GROUP BY ALL)"""


def search_rank(partition_by: str, tiebreakers: str) -> str:
    """Return SQL that ranks documents by descending score within each partition, as ``result_rank``."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY round(score, 9) DESC, {tiebreakers})::INT AS result_rank"
