-- Cheapest offers per valid request and provider, brute force.
WITH m AS (
  SELECT * FROM ({matches})
  WHERE inc OR (price IS NOT NULL AND price <> 0)
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY request_id, provider
    ORDER BY price ASC NULLS LAST, offer_id, name NULLS LAST, ocpus NULLS LAST,
             oram NULLS LAST, ogpus NULLS LAST, ogram NULLS LAST) AS rank
  FROM m
)
SELECT request_id, provider, CAST(rank AS INTEGER) AS rank, offer_id, price
FROM ranked WHERE rank <= n
