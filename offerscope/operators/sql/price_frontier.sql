-- Offers of a provider's region that no other there beats on price and all sizes.
WITH usable AS (
  SELECT provider, region, cpus, ram_gb, gpus, CASE WHEN isfinite(gpu_ram_gb) THEN gpu_ram_gb END AS gpu_ram_gb,
         price_hr, offer_id, name
  FROM offers
  WHERE price_hr <> 0 AND isfinite(cpus) AND isfinite(ram_gb)
), priced AS (
  SELECT provider, region, cpus, ram_gb, gpus, gpu_ram_gb, price_hr,
         min((offer_id, name)) AS first,
         coalesce(gpus::DOUBLE, '-infinity'::DOUBLE) AS g, coalesce(gpu_ram_gb, '-infinity'::DOUBLE) AS m
  FROM usable
  GROUP BY ALL
)
SELECT provider, region, cpus, ram_gb, gpus, gpu_ram_gb, price_hr, first[1] AS offer_id, first[2] AS name
FROM priced a
WHERE NOT EXISTS (
  SELECT 1 FROM priced b
  WHERE b.provider = a.provider AND b.region IS NOT DISTINCT FROM a.region
    AND b.price_hr <= a.price_hr AND b.cpus >= a.cpus AND b.ram_gb >= a.ram_gb AND b.g >= a.g AND b.m >= a.m
    AND (b.price_hr < a.price_hr OR b.cpus > a.cpus OR b.ram_gb > a.ram_gb OR b.g > a.g OR b.m > a.m)
)
