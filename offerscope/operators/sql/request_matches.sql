-- Every (valid request, eligible offer) pair, brute force.
WITH r AS (
  SELECT request_id,
         coalesce(cpus, 4) AS cpus, coalesce(ram_gb, 8) AS ram_gb,
         coalesce(gpus, 0) AS gpus, coalesce(gpu_ram_gb, 10) AS gpu_ram_gb,
         coalesce(spot, false) AS spot, coalesce(include_unknown_price, false) AS inc,
         coalesce(n, 10) AS n,
         (providers IS NULL OR upper(trim(providers)) = 'ALL') AS all_p,
         list_transform(string_split(providers, ','), lambda x: lower(trim(x))) AS pieces
  FROM search_requests
), v AS (
  SELECT * FROM r
  WHERE all_p OR len(list_filter(pieces, lambda x: x NOT IN ('aws', 'azure', 'gcp'))) = 0
)
SELECT v.request_id, v.n, v.inc, v.spot, o.provider, o.offer_id, o.name,
       o.cpus AS ocpus, o.ram_gb AS oram, o.gpus AS ogpus, o.gpu_ram_gb AS ogram,
       CASE WHEN v.spot THEN o.spot_hr ELSE o.price_hr END AS price
FROM v JOIN offers o
  ON o.cpus >= v.cpus AND isfinite(o.cpus)
 AND o.ram_gb >= v.ram_gb AND isfinite(o.ram_gb)
 AND (v.gpus <= 0 OR (o.gpus >= v.gpus AND o.gpu_ram_gb >= v.gpu_ram_gb AND isfinite(o.gpu_ram_gb)))
 AND (v.all_p OR list_contains(v.pieces, lower(o.provider)))
 AND (NOT v.spot OR o.provider <> 'AWS')
