WITH RECURSIVE vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
components AS (
    SELECT vec_id, generate_subscripts(vector, 1) AS place, unnest(vector) AS value FROM vectors
),
seeds AS (
    SELECT row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster, vec_id
    FROM vectors QUALIFY cluster < 16
),
centroids AS (
    SELECT 0 AS moves, cluster, place, value AS centre FROM seeds JOIN components USING (vec_id)
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, cluster, sum((value - centre) * (value - centre)) AS distance
            FROM centroids JOIN components USING (place) GROUP BY ALL
        ),
        nearest AS (
            SELECT vec_id, first(cluster ORDER BY distance, cluster) AS cluster
            FROM distances GROUP BY vec_id
        ),
        means AS (
            SELECT cluster, place, floor(sum(value) / count(*))::BIGINT AS mean
            FROM nearest JOIN components USING (vec_id) GROUP BY ALL
        )
        SELECT moves + 1, cluster, place, coalesce(mean, centre)
        FROM centroids LEFT JOIN means USING (cluster, place) WHERE moves < 3
    )
),
assigned AS (
    SELECT vec_id, cluster, sum((value - centre) * (value - centre))::BIGINT AS distance,
           sha256(string_agg(centre, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids JOIN components USING (place) WHERE moves = 3
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INT AS cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned
