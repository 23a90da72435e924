"""DuckDB reference queries that tests use to validate the output of the corpus jobs."""

from string import ascii_lowercase, ascii_uppercase

from feeline.llm.columns import ALPHANUMERIC_WORD, WHITESPACE_DELIMITED_WORD

_LOWERCASE_TEXT = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"


def _words_sql(
    table: str, key: str, pattern: str, ngram_size: int, text: str = _LOWERCASE_TEXT
) -> str:
    """Build a subquery that explodes each text into one row per word.

    Each row has the word's zero-based position (``start``), the text's word count (``n``) and the
    n-gram of up to ``ngram_size`` words starting at that position (``ahead``).
    """
    return f"""(
        SELECT {key}, start, n, list(word) OVER (
            PARTITION BY serial ORDER BY start ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
        ) AS ahead
        FROM (SELECT {key}, serial, len(words) AS n, unnest(words) AS word,
                     unnest(range(len(words))) AS start
              FROM (SELECT {key}, row_number() OVER () AS serial,
                           regexp_extract_all({text}, '{pattern}') AS words FROM {table})))
    """


ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY html) AS newest
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
           IF(payload_bytes >= 1000 AND page_id < newest, 'revisit', 'response') AS record_type,
           IF(record_type = 'revisit', newest, NULL) AS refers_to
    FROM payloads
"""

BENCHMARK_OVERLAP = f"""
    WITH words AS MATERIALIZED {_words_sql("documents", "doc_id", ALPHANUMERIC_WORD, 13)},
    windows AS (
        SELECT item_id::VARCHAR AS item_id, ahead AS phrase
        FROM {_words_sql("benchmark", "item_id", ALPHANUMERIC_WORD, 13)}
        WHERE len(ahead) = least(n, 13)),
    hits AS (
        SELECT doc_id, item_id, unnest(range(start, start + len(phrase))) AS word
        FROM words JOIN (SELECT DISTINCT len(phrase) AS size FROM windows) ON size <= len(ahead)
        JOIN windows ON ahead[:size] = phrase),
    found AS (
        SELECT doc_id, count(DISTINCT word) AS hit_words, list_sort(list(DISTINCT item_id)) AS ids
        FROM hits GROUP BY doc_id)
    SELECT doc_id, coalesce(n, 0) AS n_words, coalesce(hit_words, 0) AS n_hit,
           coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM documents LEFT JOIN (SELECT DISTINCT doc_id, n FROM words) USING (doc_id)
    LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE postings AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id, array_to_string(ahead, ' ') AS shingle
              FROM {_words_sql("documents", "doc_id", WHITESPACE_DELIMITED_WORD, 4)} WHERE len(ahead) = least(n, 4))),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other, count(*) = greatest(a.size, b.size) AS equal
        FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
    SELECT doc_id, (SELECT count(*) FROM postings WHERE doc_id = d.doc_id) AS n_shingles,
           (SELECT min(other) FROM reached WHERE doc_id = d.doc_id) AS component_id,
           least(doc_id, (SELECT min(other) FROM links WHERE doc_id = d.doc_id AND equal))
               AS class_id,
           (SELECT count(*) FROM links WHERE doc_id = d.doc_id) AS n_links
    FROM documents AS d
"""

# These queries cover only the leading columns of the license and quality reports.
CORE_LICENSE_MENTIONS = f"""
    WITH places AS (
        SELECT *, CASE WHEN ahead = ['under', 'the', 'mit', 'license'] THEN 'mit'
                       WHEN ahead = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                       WHEN ahead[:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS name
        FROM {_words_sql("documents", "doc_id", ALPHANUMERIC_WORD, 4)})
    SELECT doc_id, count(start) AS n_words, count(name) AS n_base,
           min(start) FILTER (name IS NOT NULL) AS first_word,
           max(start) FILTER (name IS NOT NULL) AS last_word,
           coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
    FROM documents LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

TEXT_MEASURES = f"""
    WITH docs AS (
        SELECT doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '{WHITESPACE_DELIMITED_WORD}') AS words,
               [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '{WHITESPACE_DELIMITED_WORD}')] AS lines
        FROM documents),
    repeats AS (
        SELECT doc_id, unnest(range(start, start + 5)) AS word
        FROM (FROM {_words_sql("documents", "doc_id", WHITESPACE_DELIMITED_WORD, 5, text="text")}
              QUALIFY count(*) OVER (PARTITION BY doc_id, ahead) > 1)),
    covered AS (SELECT doc_id, count(DISTINCT word) AS n FROM repeats GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[[:space:]]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM docs LEFT JOIN covered USING (doc_id)
"""
