"""Reference SQL queries for cross-checking the output of selected jobs in DuckDB.

The queries favor simplicity over scalability and share no code with the jobs.
"""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_TEXT = _LOWER.format("coalesce(text, '')")
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS start,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) + 1)]) AS run
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM runs JOIN windows USING (run)
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, E'\n') AS parts FROM documents)
),
judged AS (
    SELECT *, trim(line, E' \t\r') AS bare,
        bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS removed
    FROM lines
)
SELECT
    doc_id,
    coalesce(
        string_agg(line, E'\n' ORDER BY place) FILTER (NOT removed), if(count(line) > 0, '', NULL)
    ) AS text,
    count(line) AS n_lines,
    count(*) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 3], ' ')
        FOR i IN range(1, 1 + greatest(len(words) - 3, least(len(words), 1)))]) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words
        FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id
"""

URL_VERDICTS_SQL = f"""
WITH rules (own_host, own_path, own_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
places AS (
    SELECT
        page_id,
        {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        list_intersect(regexp_extract_all(host, '[a-z0-9]+'), [
            'bets', 'betting', 'casino', 'poker', 'slots', 'adult', 'escort', 'porn', 'xxx',
            'pills', 'spam', 'viagra', 'ads', 'adserver', 'tracker']) AS unwanted
    FROM pages
)
SELECT
    page_id, host, path, own_host || own_path AS rule,
    coalesce(own_verdict, if(len(unwanted) > 0, 'block', 'allow')) AS verdict,
    if(rule IS NULL, '*^' || list_max([(length(w), w) FOR w IN unwanted])[2] || '^*', NULL)
        AS pattern
FROM places
    LEFT JOIN rules ON ends_with('.' || host, '.' || own_host) AND starts_with(path, own_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
