"""Reference DuckDB SQL for some of the corpus queries, run against views named after the input tables."""

NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector) AS score
    FROM usable AS asked JOIN usable AS other ON len(asked.vector) = len(other.vector)
    WHERE asked.vec_id % 20 = 0 AND asked.vec_id != other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE sequences AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
    )) AS shingle
    FROM sequences
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM shared JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * n >= 85 * (one.n_shingles + other.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
