"""The results of the deduplication queries, restated plainly for DuckDB. The tests compare the two."""

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_REACHABILITY_CTE = """
    reached(id, other) AS (
        SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON a = other
    ),
    components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

EXACT_DUPLICATE_GROUPS = f"""
    WITH folded AS (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS text FROM documents)
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
    FROM folded
    WINDOW copies AS (PARTITION BY text)"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE split AS (SELECT doc_id AS id, {_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT id, array_to_string(words[start : start + 4], ' ') AS shingle
        FROM (SELECT id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM split WHERE len(words) > 0)
    ),
    nodes AS (SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id),
    common AS (SELECT x.id AS a, y.id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
    links AS (
        SELECT a, b FROM common JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
        WHERE 100 * n >= 75 * (x.size + y.size - n)
    ),{_REACHABILITY_CTE}
    SELECT id AS doc_id, size AS n_shingles, component_id,
        count(*) OVER (PARTITION BY component_id) AS component_size, id = component_id AS kept
    FROM nodes JOIN components USING (id)"""

WORDS_OUTSIDE_REPEATS = f"""
    WITH split AS (SELECT doc_id, {_WORDS_SQL.format(text="coalesce(text, '')")} AS words FROM documents),
    repeated AS (
        SELECT doc_id, start FROM (SELECT doc_id, words, unnest(range(1, len(words) - 33)) AS start FROM split)
        QUALIFY count(*) OVER (PARTITION BY array_to_string(words[start : start + 34], ' ')) > 1
    ),
    covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place FROM repeated),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""

SIMILAR_VECTOR_GROUPS = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (
        SELECT * FROM nodes
        WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
            AND len(list_filter(vector, lambda x: x != 0)) > 0
    ),
    links AS (
        SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.id != y.id
        WHERE list_cosine_similarity(x.vector, y.vector) >= 0.9
    ),{_REACHABILITY_CTE}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
    FROM components"""
