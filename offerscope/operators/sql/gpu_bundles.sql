-- Stored GPU-capable GCP machines paired with every GPU option of their region.
WITH o AS (
  SELECT region, gpu_name, c AS gpus, c * card_ram_gb AS gpu_ram_gb,
         price_hr * c AS price_hr, spot_hr * c AS spot_hr
  FROM (SELECT *, unnest(gpu_counts) AS c FROM accelerators)
)
SELECT m.provider, m.offer_id AS machine_offer_id, m.name || ' with GPU' AS name, m.region,
       m.cpus, m.ram_gb, CAST(o.gpus AS INTEGER) AS gpus, o.gpu_name, o.gpu_ram_gb,
       CAST(m.price_hr + o.price_hr AS DECIMAL(18,10)) AS price_hr,
       CAST(m.spot_hr + o.spot_hr AS DECIMAL(18,10)) AS spot_hr
FROM offers m JOIN o ON m.region = o.region
WHERE m.provider = 'GCP' AND starts_with(m.name, 'n1') AND m.gpus IS NULL
