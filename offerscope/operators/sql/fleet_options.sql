-- Groups of identical machines per valid request, brute force over every request and offer.
WITH r AS (
  SELECT request_id,
         coalesce(cpus, 4) AS cpus, coalesce(ram_gb, 8) AS ram_gb,
         coalesce(gpus, 0) AS gpus, coalesce(gpu_ram_gb, 10) AS gpu_ram_gb, coalesce(spot, false) AS spot,
         (providers IS NULL OR upper(trim(providers)) = 'ALL') AS all_p,
         list_transform(string_split(providers, ','), lambda x: lower(trim(x))) AS pieces
  FROM search_requests
), pairs AS (
  SELECT r.request_id, o.provider, o.offer_id, CASE WHEN r.spot THEN o.spot_hr ELSE o.price_hr END AS price,
         CASE WHEN o.cpus >= r.cpus AND o.ram_gb >= r.ram_gb
                   AND (r.gpus <= 0 OR coalesce(o.gpus >= r.gpus AND o.gpu_ram_gb >= r.gpu_ram_gb, false)) THEN 1
              WHEN (r.cpus > 0 AND o.cpus <= 0) OR (r.ram_gb > 0 AND o.ram_gb <= 0) THEN NULL
              WHEN r.gpus <= 0 THEN greatest(2, ceil((r.cpus - 1e-9) / o.cpus), ceil((r.ram_gb - 1e-9) / o.ram_gb))
              WHEN o.gpus > 0 AND (o.gpu_ram_gb > 0 OR r.gpu_ram_gb <= 0) AND isfinite(o.gpu_ram_gb)
              THEN greatest(2, ceil((r.cpus - 1e-9) / o.cpus), ceil((r.ram_gb - 1e-9) / o.ram_gb),
                            ceil((r.gpus - 1e-9) / o.gpus), ceil((r.gpu_ram_gb - 1e-9) / o.gpu_ram_gb))
         END::BIGINT AS machines
  FROM r JOIN offers o
    ON (r.all_p OR list_contains(r.pieces, lower(o.provider))) AND (NOT r.spot OR o.provider <> 'AWS')
   AND isfinite(o.cpus) AND isfinite(o.ram_gb)
  WHERE r.all_p OR len(list_filter(r.pieces, lambda x: x NOT IN ('aws', 'azure', 'gcp'))) = 0
), best AS (
  SELECT request_id, machines, min((machines * price::DECIMAL(28,10), provider, offer_id)) AS first
  FROM pairs WHERE price <> 0 AND machines IS NOT NULL
  GROUP BY ALL
), compared AS (
  SELECT *, min(first[1]) OVER (
    PARTITION BY request_id ORDER BY machines ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lowest
  FROM best
)
SELECT request_id, machines, first[2] AS provider, first[3] AS offer_id, first[1]::DECIMAL(38,10) AS total_hr
FROM compared WHERE lowest IS NULL OR first[1] < lowest
