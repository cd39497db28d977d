-- The ten cheapest offers with 8 CPUs, 32 GB, one GPU and 16 GB of total GPU memory.
SELECT CAST(row_number() OVER (ORDER BY price_hr, provider, offer_id, name NULLS LAST, cpus, ram_gb, gpus, gpu_ram_gb) AS INTEGER) AS rank,
       provider, offer_id, name, cpus, ram_gb, gpus, gpu_ram_gb, price_hr
FROM offers
WHERE price_hr IS NOT NULL AND price_hr <> 0
  AND cpus >= 8 AND isfinite(cpus) AND ram_gb >= 32 AND isfinite(ram_gb)
  AND gpus >= 1 AND gpu_ram_gb >= 16 AND isfinite(gpu_ram_gb)
ORDER BY rank LIMIT 10
