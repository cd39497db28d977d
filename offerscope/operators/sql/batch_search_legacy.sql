-- Cheapest offers per valid request with the historic quirks: unknown prices
-- kept, and each provider's last candidate dropped.
WITH m AS (
  SELECT * FROM ({matches})
  WHERE inc OR price IS NULL OR price <> 0
), trimmed AS (
  SELECT *, row_number() OVER (
    PARTITION BY request_id, provider
    ORDER BY price DESC NULLS FIRST, offer_id DESC, name DESC NULLS FIRST, ocpus DESC NULLS FIRST,
             oram DESC NULLS FIRST, ogpus DESC NULLS FIRST, ogram DESC NULLS FIRST) AS from_end
  FROM m
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY request_id
    ORDER BY price ASC NULLS LAST, provider, offer_id, name NULLS LAST, ocpus NULLS LAST,
             oram NULLS LAST, ogpus NULLS LAST, ogram NULLS LAST) AS rank
  FROM trimmed WHERE from_end > 1
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, provider, offer_id, price
FROM ranked WHERE rank <= n
