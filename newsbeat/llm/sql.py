"""Independent DuckDB SQL reference implementations of some of the `queries`.

The statements read from the `documents` and `benchmark` views. They use brute-force pairwise
comparisons, so they are only suitable for small tables.
"""

# Lowercase ASCII only; DuckDB's `lower` would also convert non-ASCII letters.
_LOWERED = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

# Cap runs at 50 lines: with newlines they always reach 50 characters, so longer runs add nothing.
LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), runs AS (
    SELECT head.doc_id, head.place AS start, tail.place AS stop,
        sum(length(tail.line) + 1) OVER so_far AS chars,
        bool_or(regexp_matches(tail.line, '[^\x20\x09-\x0D]')) OVER so_far AS has_word,
        md5(string_agg(md5(tail.line)) OVER so_far) AS content
    FROM lines head JOIN lines tail
        ON head.doc_id = tail.doc_id AND tail.place BETWEEN head.place AND head.place + 49
    WINDOW so_far AS (PARTITION BY head.doc_id, head.place ORDER BY tail.place)
), later AS (
    FROM runs WHERE has_word OR chars >= 50
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), removed AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM (SELECT DISTINCT doc_id, unnest(generate_series(start, stop)) AS place FROM later)
)
SELECT doc_id,
    CASE WHEN count(line) > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (run IS NULL), '') END AS text,
    count(line) AS n_lines, count(run) AS n_removed_lines, count(DISTINCT run)::INTEGER AS n_runs
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM ahead JOIN windows ON words[1] = phrase[1] AND words[1:size] = phrase
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, len(found) AS n, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') found FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
