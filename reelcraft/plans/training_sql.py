"""Reference SQL (DuckDB dialect) for the image-preparation queries."""

_USABLE = """
SELECT DISTINCT ON (image_id) image_id, subset, CAST(label AS INTEGER) AS label,
       list_transform(pixels, lambda p: CAST(p AS DOUBLE) / 255.0) AS features
FROM digit_images
WHERE pixels IS NOT NULL AND len(pixels) = 784
  AND list_bool_and(list_transform(pixels, lambda p: p IS NOT NULL AND p BETWEEN 0 AND 255))
  AND label BETWEEN 0 AND 9
"""

PREPARE_FEATURES_SQL = f"""
WITH u AS ({_USABLE})
(SELECT * FROM u WHERE subset = 'train' ORDER BY image_id LIMIT 12000)
UNION ALL
(SELECT * FROM u WHERE subset = 'test' ORDER BY image_id LIMIT 2000)
"""

EPOCH_SHARDS_SQL = f"""
WITH u AS ({_USABLE}),
     t AS (SELECT image_id FROM u WHERE subset = 'train' ORDER BY image_id LIMIT 12000),
     e AS (SELECT epoch, image_id,
                  row_number() OVER (PARTITION BY epoch
                                     ORDER BY md5(concat_ws(':', '2026', CAST(epoch AS VARCHAR),
                                                            CAST(image_id AS VARCHAR))),
                                              image_id) - 1 AS p,
                  count(*) OVER (PARTITION BY epoch) AS n
           FROM t, (VALUES (1), (2)) AS ep(epoch)),
     d AS (SELECT epoch, image_id, p FROM e
           UNION ALL
           SELECT epoch, image_id, p + n FROM e WHERE p < (CAST(ceil(n / 2.0) AS BIGINT) * 2 - n))
SELECT CAST(epoch AS INTEGER) AS epoch, CAST(p % 2 AS INTEGER) AS shard,
       CAST(p // 2 AS INTEGER) AS slot, CAST((p // 2) // 64 AS INTEGER) AS batch, image_id
FROM d
"""
