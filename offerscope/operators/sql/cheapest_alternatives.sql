-- Each other provider's cheapest offer that is at least as large as a machine.
WITH usable AS (
  SELECT provider, name, cpus, ram_gb, gpus, CASE WHEN isfinite(gpu_ram_gb) THEN gpu_ram_gb END AS gpu_ram_gb,
         price_hr, offer_id
  FROM offers
  WHERE price_hr <> 0 AND isfinite(cpus) AND isfinite(ram_gb)
), machines AS (
  SELECT provider, name, cpus, ram_gb, gpus, gpu_ram_gb, min(price_hr) AS price_hr FROM usable GROUP BY ALL
)
SELECT m.*, o.provider AS other_provider, min((o.price_hr, o.offer_id, o.name))[2] AS other_offer_id,
       min((o.price_hr, o.offer_id, o.name))[3] AS other_name, min(o.price_hr) AS other_price_hr
FROM machines m JOIN usable o
  ON o.provider <> m.provider AND o.cpus >= m.cpus AND o.ram_gb >= m.ram_gb
 AND (coalesce(m.gpus, 0) <= 0 OR (o.gpus >= m.gpus AND (coalesce(m.gpu_ram_gb, 0) <= 0 OR o.gpu_ram_gb >= m.gpu_ram_gb)))
GROUP BY ALL
