"""Requests that ask for the same share the pricing of their quotes."""

from pyspark.sql import functions as F

from offerscope.operators import configure

SIZES = "cpus int, ram_gb int, gpus int, gpu_ram_gb int"


def test_equal_requests_are_priced_together_and_each_keeps_its_quotes(spark):
    n = 2 * configure.PRICED_TOGETHER + 1
    # Made-up requests: most ask for the same, one by default values, two share an id, one has none.
    rows = [(i, 2, 4, 0, 0) for i in range(n)] + [(n, None, None, None, None), (7, 2, 4, 0, 0), (None, 2, 4, 1, 20)]
    requests = spark.createDataFrame(rows, f"request_id long, {SIZES}")
    groups = configure._grouped(configure.request_values(requests), ["request_id"])
    sizes = [r.n for r in groups.select(F.size("asked_by").alias("n")).collect()]
    assert sum(sizes) == len(rows) and max(sizes) == configure.PRICED_TOGETHER and len(sizes) == 5

    cpu = spark.createDataFrame([("r", "a", "t", 1, 2), ("s", "b", "t", 3, 4)], "region string, name string, type string, cpu_rate int, ram_rate int")
    cpu = cpu.withColumns({c: F.col(c).cast("decimal(18,10)") for c in ("cpu_rate", "ram_rate")})
    gpu = spark.createDataFrame([("r", "g", 16.0, 4, 5)], "region string, gpu_name string, card_ram_gb double, max_count int, gpu_rate int")
    gpu = gpu.withColumn("gpu_rate", F.col("gpu_rate").cast("decimal(18,10)"))
    quotes = configure.quote_custom(requests, cpu, gpu)
    found = sorted((r.request_id if r.request_id is not None else -1, r.region, int(r.price_hr)) for r in quotes.collect())
    plain = [(i, region, price) for i in [*range(n), 7] for region, price in (("r", 10), ("s", 22))]
    assert found == sorted([*plain, (n, "r", 20), (n, "s", 44), (-1, "r", 20)])
