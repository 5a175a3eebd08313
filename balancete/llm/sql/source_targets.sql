WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels (per_weight) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT sum(source_size * if(weight * per_weight > 2 * source_size, 1.5 - 2, 1.5))::DOUBLE
        / sum(weight) FILTER (weight * per_weight <= 2 * source_size)
    FROM levels JOIN sources ON per_weight IS NOT NULL
    GROUP BY per_weight
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
