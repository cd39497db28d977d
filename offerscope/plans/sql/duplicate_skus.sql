-- SKUs whose on-demand terms hold more than one price dimension within a document.
WITH d AS (
  SELECT doc_id, json_extract(body, '$.terms.OnDemand') AS od
  FROM offer_files WHERE json_valid(body)
), s AS (
  SELECT doc_id, od, unnest(json_keys(od)) AS sku FROM d
), t AS (
  SELECT doc_id, sku, json_extract(od, '$."' || sku || '"') AS terms FROM s
), k AS (
  SELECT doc_id, sku, terms, unnest(json_keys(terms)) AS term_key FROM t
)
SELECT doc_id, sku,
       CAST(sum(coalesce(len(json_keys(json_extract(terms, '$."' || term_key || '".priceDimensions'))), 0)) AS BIGINT) AS dimensions
FROM k
GROUP BY doc_id, sku
HAVING sum(coalesce(len(json_keys(json_extract(terms, '$."' || term_key || '".priceDimensions'))), 0)) > 1
