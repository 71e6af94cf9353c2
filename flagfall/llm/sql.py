"""Reference implementations of the corpus queries expressible in plain DuckDB SQL, used by the tests."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
    ),
    scores AS (
        SELECT asked.vec_id AS query_id, other.vec_id,
            list_inner_product(asked.vector, other.vector)::BIGINT AS score
        FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
        WHERE asked.vec_id % 20 = 0
    )
    SELECT query_id, row_number() OVER best_first::INT AS rank, vec_id, score
    FROM scores
    WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
    QUALIFY rank <= 20
"""

ARCHIVED_PAGES = """
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string([
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[place:place + 4])::INT]
            FOR place IN range(1, 160, 5)
        ], '') AS payload_digest,
        if(page_id = original, 'response', 'revisit') AS record_type,
        nullif(original, page_id) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::TEXT AS bits,
            max(page_id) OVER (PARTITION BY payload) AS original
        FROM pages
    )
"""
