-- The ten cheapest offers of each provider meeting the default request.
SELECT provider, CAST(rank AS INTEGER) AS rank, offer_id, name, price_hr FROM (
  SELECT provider, offer_id, name, price_hr,
         row_number() OVER (PARTITION BY provider
                            ORDER BY price_hr, offer_id, name NULLS LAST, cpus, ram_gb,
                                     gpus NULLS LAST, gpu_ram_gb NULLS LAST) AS rank
  FROM offers
  WHERE price_hr IS NOT NULL AND price_hr <> 0
    AND cpus >= 4 AND isfinite(cpus) AND ram_gb >= 8 AND isfinite(ram_gb)
) WHERE rank <= 10
