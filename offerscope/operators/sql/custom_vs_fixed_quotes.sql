-- Per valid request: its cheapest eligible catalog price and its cheapest adequate build-to-order quote.
WITH m AS (
  SELECT * FROM ({matches})
  WHERE inc OR (price IS NOT NULL AND price <> 0)
), fixed AS (
  SELECT request_id, min(price) AS cheapest_fixed FROM m GROUP BY request_id
), r AS (
  SELECT request_id, CAST(coalesce(cpus, 4) AS INTEGER) AS cpus, CAST(coalesce(ram_gb, 8) AS INTEGER) AS ram_gb,
         CAST(coalesce(gpus, 0) AS INTEGER) AS gpus, CAST(coalesce(gpu_ram_gb, 10) AS INTEGER) AS gpu_ram_gb,
         (providers IS NULL OR upper(trim(providers)) = 'ALL'
          OR len(list_filter(list_transform(string_split(providers, ','), lambda x: lower(trim(x))),
                             lambda x: x NOT IN ('aws', 'azure', 'gcp'))) = 0) AS valid
  FROM search_requests
), quotes AS (
  SELECT r.request_id, c.cpu_rate * r.cpus + c.ram_rate * r.ram_gb AS price_hr
  FROM r JOIN cpu_rate_cards c ON true WHERE r.gpus <= 0
  UNION ALL
  SELECT request_id, cpu_rate * cpus + ram_rate * ram_gb + gpu_rate * cnt AS price_hr FROM (
    SELECT r.*, c.cpu_rate, c.ram_rate, g.gpu_rate, g.card_ram_gb,
           CASE WHEN g.card_ram_gb IS NULL OR g.card_ram_gb = 0 THEN NULL
                ELSE least(greatest(r.gpus, CAST(ceil(r.gpu_ram_gb / g.card_ram_gb) AS BIGINT)), g.max_count) END AS cnt
    FROM r JOIN cpu_rate_cards c ON true JOIN gpu_rate_cards g ON g.region = c.region
    WHERE r.gpus > 0
  ) WHERE cnt >= gpus AND cnt * card_ram_gb >= gpu_ram_gb
), custom AS (
  SELECT request_id, min(price_hr) AS cheapest_custom FROM quotes GROUP BY request_id
)
SELECT r.request_id, CAST(fixed.cheapest_fixed AS DECIMAL(18,10)) AS cheapest_fixed,
       CAST(custom.cheapest_custom AS DECIMAL(18,10)) AS cheapest_custom
FROM r LEFT JOIN fixed USING (request_id) LEFT JOIN custom USING (request_id)
WHERE r.valid
