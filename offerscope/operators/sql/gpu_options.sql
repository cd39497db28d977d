-- One priced option per accelerator row and allowed card count.
SELECT region, gpu_name, CAST(c AS INTEGER) AS gpus, c * card_ram_gb AS gpu_ram_gb,
       CAST(price_hr * c AS DECIMAL(18,10)) AS price_hr, CAST(spot_hr * c AS DECIMAL(18,10)) AS spot_hr
FROM (SELECT *, unnest(gpu_counts) AS c FROM accelerators)
