"""DuckDB reference SQL for the corpus queries that use no trained model or randomness."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.vector, d.vector), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

REMOVED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM placed
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(run) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n
    FROM shingles a JOIN shingles b ON a.run = b.run AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT s.doc_id, other_id
    FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_FEATURES = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

# DuckDB has no CRC-32 function, so compute it bit by bit; 3988292384 is the reversed polynomial.
RESAMPLED_DOCUMENTS = f"""
WITH features AS (
    SELECT doc_id, unnest({_FEATURES}) AS word FROM documents UNION ALL SELECT NULL, unnest({_FEATURES}) FROM benchmark
), spelled AS (
    SELECT word, flatten(list_transform(regexp_extract_all(hex(word), '..'), lambda byte:
        list_transform(range(8), lambda place: (('0x' || byte)::BIGINT >> place) & 1))) AS bits
    FROM (SELECT DISTINCT word FROM features)
), hashed AS MATERIALIZED (
    SELECT word, xor(4294967295, list_reduce(bits, lambda crc, bit:
        xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295)) % 10000 AS bucket
    FROM spelled
), counts AS (
    SELECT bucket, count(doc_id)::DOUBLE AS s, (count(*) - count(doc_id))::DOUBLE AS t
    FROM features JOIN hashed USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts
), weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight
    FROM documents LEFT JOIN (FROM features JOIN hashed USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), scored AS (
    SELECT *, weight + floor(-1000 * ln(-ln(
        (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score
    FROM weighed
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
SELECT * FROM scored LEFT JOIN drawn USING (doc_id)
"""


def _assign_clusters_sql(number: int) -> str:
    """Build the CTE that assigns each vector to its nearest centroid after ``number`` iterations."""
    return f"""assigned_{number} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM components JOIN centroids_{number} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _update_centroids_sql(number: int) -> str:
    """Build the CTEs for one k-means iteration: assign clusters, then update the centroids."""
    return f"""{_assign_clusters_sql(number)}, centroids_{number + 1} AS MATERIALIZED (
    SELECT cluster, place, coalesce((total - (total % size + size) % size) // size, centre)::BIGINT AS centre
    FROM centroids_{number} LEFT JOIN (
        SELECT cluster, place, sum(x) AS total, count(*) AS size
        FROM components JOIN assigned_{number} USING (vec_id) GROUP BY ALL) USING (cluster, place))"""


EMBEDDING_CLUSTERS = f"""
WITH kept AS (
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM kept
), centroids_0 AS MATERIALIZED (
    SELECT cluster, place, x AS centre
    FROM (SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster FROM kept)
    JOIN components USING (vec_id) WHERE cluster < 8
), {", ".join(map(_update_centroids_sql, range(10)))}, {_assign_clusters_sql(10)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_10 JOIN (
    SELECT cluster, sha256(string_agg(centre::VARCHAR, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids_10 GROUP BY cluster) USING (cluster)
"""
