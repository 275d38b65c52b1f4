"""Brute-force DuckDB reference implementations of the corpus queries, intended for small sample tables."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_PLACED_WORDS = "FROM split SELECT doc_id, len(words) n, unnest(words) word, generate_subscripts(words, 1) place"

# Connected components, labelled by the smallest reachable id. `links(a, b)` must contain each edge in both directions.
_COMPONENTS = """
    reach(id, other) AS (SELECT a, a FROM links UNION SELECT id, b FROM reach JOIN links ON a = other),
    components AS (SELECT id, min(other) AS component FROM reach GROUP BY id)
"""

LINE_DEDUP = r"""
    WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
    numbered AS (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
    lines AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM numbered),
    sites AS (SELECT source, count(*) AS site_pages FROM documents GROUP BY source),
    counted AS (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS n_pages FROM lines),
    judged AS (
        SELECT counted.*, bare != '' AND n_pages >= 3 AND n_pages / site_pages > 0.02 AS boilerplate
        FROM counted JOIN sites ON counted.source IS NOT DISTINCT FROM sites.source
    ),
    cleaned AS (
        SELECT doc_id, count(*) FILTER (boilerplate) AS removed,
            coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT boilerplate), '') AS rest
        FROM judged GROUP BY doc_id
    )
    SELECT doc_id, source, rest AS text, coalesce(removed, 0) AS n_lines_removed, length(rest) AS n_chars
    FROM documents LEFT JOIN cleaned USING (doc_id)
"""

EMBEDDING_DEDUP = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ),
    links AS (
        SELECT one.vec_id AS a, other.vec_id AS b
        FROM usable one JOIN usable other ON len(one.vector) = len(other.vector) AND one.vec_id != other.vec_id
        WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9
    ),
    {_COMPONENTS}
    SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
        coalesce(component, vec_id) AS component_id, component_id = vec_id AS kept
    FROM embeddings LEFT JOIN components ON id = vec_id
"""

MINHASH_DEDUP = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}
        ) AS words
        FROM documents
    ),
    placed AS ({_PLACED_WORDS}),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place <= greatest(n - 4, 1)
    ),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    overlap AS (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
        FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
        GROUP BY ALL
    ),
    links AS (
        SELECT a, b FROM overlap JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
        WHERE 100 * shared >= 75 * (one.size + other.size - shared)
    ),
    {_COMPONENTS}
    SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component, doc_id) AS component_id,
        component_id = doc_id AS kept
    FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""

QUALITY_RULES = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
            list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines
        FROM documents
    ),
    placed AS ({_PLACED_WORDS}),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER three AS phrase FROM placed
        WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
        QUALIFY place <= n - 2
    ),
    twice AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS covered FROM twice, range(3) steps(step) GROUP BY doc_id
    ),
    measured AS (
        SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
            len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
            len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals
        FROM split LEFT JOIN repeats USING (doc_id)
    ),
    judged AS (
        SELECT *, [
            n_words < 50, 2 * n_repeat_words > n_words, 10 * n_symbols > n_words, 2 * n_dup_lines > n_lines,
            word_chars < 3 * n_words, word_chars > 10 * n_words, 5 * n_letters < 3 * word_chars,
            2 * n_capitals > n_letters
        ] AS failed
        FROM measured
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed[1] OR failed[2] AS base_failed,
        NOT list_bool_or(failed) AS kept, 'v2' AS policy,
        coalesce(list_sum(list_where([1, 2, 4, 8, 16, 32, 64, 128], failed)), 0)::BIGINT AS failure_bits,
        array_to_string(list_where([
            'too_few_words', 'repeated_phrases', 'many_symbols', 'repeated_lines', 'short_words', 'long_words',
            'few_letters', 'mostly_capitals'
        ], failed), ',') AS failed_rules
    FROM judged
"""
