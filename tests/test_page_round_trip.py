"""Pages rendered by Spark from the part table parse back to the values they were made from."""

import decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from offerscope.plans import gcp
from offerscope.plans.pages import CapturedPages

D = decimal.Decimal


def _azure_pages(part):
    price = (F.col("p_retailprice").cast("decimal(12,2)") / 100).cast("decimal(12,4)")
    row = F.concat(
        F.lit("<tr><td>P"), F.col("p_partkey").cast("string"), F.lit("</td><td>"),
        F.col("p_size").cast("string"), F.lit("</td><td>"),
        F.format_number(F.col("p_size") * 1000, 0), F.lit(" GiB</td><td>"),
        F.col("p_brand"), F.lit(" &amp; co</td><td><span data-amount='{\"regional\":{\"us-east\":"),
        price.cast("string"), F.lit("}}'>$-</span></td></tr>"),
    )
    rows = part.select("p_brand", "p_partkey", row.alias("tr"))
    pages = rows.groupBy("p_brand").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("p_partkey", "tr"))), lambda x: x["tr"]), "\n"
        ).alias("body")
    )
    head = "<tr><th>Instance</th><th>vCPU(s)</th><th>RAM</th><th>Temporary storage</th><th>Pay as you go*</th></tr>"
    return pages.select(
        F.concat(F.lit("https://azure.example/"), F.col("p_brand")).alias("url"),
        F.lit("azure").alias("provider"),
        F.concat(F.lit("<html><table>" + head), F.col("body"), F.lit("</table></html>")).alias("html"),
        F.lit("2026-03-01 00:00:00").cast("timestamp").alias("fetched_at"),
    )


def _gcp_pages(part):
    """One index page per brand embedding a machine frame and a GPU frame (rowspans)."""
    base = "https://gcp.example"
    mrow = F.concat(
        F.lit("<tr><td>n1-p"), F.col("p_partkey").cast("string"), F.lit("</td><td>"),
        F.col("p_size").cast("string"), F.lit("</td><td>"), F.col("p_size").cast("string"),
        F.lit(".5GB</td><td sc-hourly=\"$"), F.col("p_size").cast("string"), F.lit(".25\"></td></tr>"),
    )
    frames = part.groupBy("p_brand").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("p_partkey", mrow.alias("r")))),
                                 lambda x: x["r"]), "").alias("rows")
    )
    head = "<tr><th>Machine type</th><th>vCPUs</th><th>Memory</th><th>Price (USD)</th></tr>"
    gpu = (
        "<table><tr><th>Model</th><th>GPUs</th><th>GPU memory</th><th>GPU price (USD)</th></tr>"
        "<tr><td rowspan=\"2\">NVIDIA T4</td><td>1 GPU</td><td>16 GB</td>"
        "<td rowspan=\"2\" sc-hourly=\"$1.00 per GPU\"></td></tr><tr><td>2 GPUs</td><td>32 GB</td></tr></table>"
    )
    b = F.col("p_brand")
    index = F.concat(
        F.lit('<div class="devsite-article-body"><h3 data-text="Standard">S</h3><div><iframe src="/'),
        b, F.lit('/m"></iframe></div><h3 data-text="GPU pricing">G</h3><div><iframe src="/'),
        b, F.lit('/g"></iframe></div></div>'),
    )
    t = F.lit("2026-03-01 00:00:00").cast("timestamp")
    return (
        frames.select(F.concat(F.lit(base + "/"), b, F.lit("/index")).alias("url"), F.lit("gcp").alias("provider"), index.alias("html"), t.alias("fetched_at"))
        .unionByName(frames.select(F.concat(F.lit(base + "/"), b, F.lit("/m")).alias("url"), F.lit("gcp").alias("provider"),
                                   F.concat(F.lit("<table>" + head), F.col("rows"), F.lit("</table>")).alias("html"), t.alias("fetched_at")))
        .unionByName(frames.select(F.concat(F.lit(base + "/"), b, F.lit("/g")).alias("url"), F.lit("gcp").alias("provider"),
                                   F.lit(gpu).alias("html"), t.alias("fetched_at")))
    )


def test_gcp_round_trip(spark, sf001):
    part = spark.read.parquet(f"{sf001}/part.parquet")
    prices = gcp.GcpPrices(CapturedPages(_gcp_pages(part), base_url="https://gcp.example"))
    rows = prices.catalog.collect()
    machines = {r.name: (r.cpus, r.ram_gb, r.price_hr) for r in rows if r.gpus is None}
    assert machines == {
        f"n1-p{r.p_partkey}": (float(r.p_size), r.p_size + 0.5, D(f"{r.p_size}.25")) for r in part.collect()
    }
    bundles = [r for r in rows if r.gpus is not None]
    assert len(bundles) == 2 * len(machines)
    for r in bundles:
        base = machines[r.name.removesuffix(" with GPU")]
        assert r.price_hr == base[2] + r.gpus and r.gpu_ram_gb == 16.0 * r.gpus
