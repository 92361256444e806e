WITH RECURSIVE kept AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
entries AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS entry
    FROM kept),
starts AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster
    FROM kept QUALIFY cluster < 40),
centroids(moves, cluster, axis, centre) AS (
    SELECT 0, cluster, axis, entry FROM starts JOIN entries USING (vec_id)
    UNION ALL
    SELECT moves + 1, cluster, axis,
           coalesce((total - (total % size + size) % size) // size, centre)::BIGINT
    FROM centroids LEFT JOIN (
        SELECT cluster, axis, sum(entry) AS total, count(*) AS size
        FROM entries JOIN (
            SELECT vec_id, cluster FROM entries JOIN centroids USING (axis)
            GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (
                PARTITION BY vec_id ORDER BY sum((entry - centre) * (entry - centre)), cluster) = 1
        ) USING (vec_id)
        GROUP BY cluster, axis) USING (cluster, axis)
    WHERE moves < 5),
settled AS (FROM centroids WHERE moves = 5),
members AS (
    SELECT vec_id, cluster, sum((entry - centre) * (entry - centre))::BIGINT AS distance
    FROM entries JOIN settled USING (axis)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1),
digests AS (
    SELECT cluster, sha256(string_agg(centre::VARCHAR, ',' ORDER BY axis)) AS centroid_sha256
    FROM settled GROUP BY cluster)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM members JOIN digests USING (cluster)
