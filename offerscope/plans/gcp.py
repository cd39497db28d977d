"""GCP part of the catalog, from captured index pages and their price frames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.functions import parsing
from offerscope.functions.lookups import GCP_GPU_FAMILIES, GCP_REGION_CODES
from offerscope.operators.configure import gpu_capable, money_times
from offerscope.plans.pages import CapturedPages, titled_rows
from offerscope.schemas import CATALOG_COLUMNS, MONEY
from offerscope.session import materialize

DEFAULT_REGIONS = ("us-east1",)

# Machine-table titles that become catalog columns; any other title goes to attrs.
MACHINE_TITLES = (
    "Machine type", "Virtual CPUs", "vCPUs", "Memory", "Price", "Evaluative price",
    "Preemptible price",
)


def _capture_id(url: Column) -> Column:
    return F.regexp_extract(url, r"/captures/([^/]+)/", 1)


def _first(title: str) -> Column:
    return F.get(F.try_element_at(F.col("m"), F.lit(title)), 0)


def _all(title: str) -> Column:
    return F.try_element_at(F.col("m"), F.lit(title))


def _money_text(v: Column) -> Column:
    """Text of the number in a '$'-prefixed value, otherwise the value itself."""
    num = F.regexp_substr(F.replace(v, F.lit(","), F.lit("")), F.lit(r"[0-9]+(?:\.[0-9]+)?"))
    return F.when(v.startswith("$"), num).otherwise(v)


def _price_text(price: Column) -> Column:
    """A price in plain digits with at least four decimals."""
    text = F.when(price == 0, F.lit("0.0000")).otherwise(price.cast("string"))
    return F.regexp_replace(text, r"(\.[0-9]{4}[0-9]*?)0+$", "$1")


@dataclass
class GcpPrices:
    """GCP machines, GPU options, bundles and unit rates for the chosen regions."""

    pages: CapturedPages
    regions: Sequence[str] = DEFAULT_REGIONS
    legacy: bool = False
    codes: dict[str, str] | None = None
    families: Sequence[str] = GCP_GPU_FAMILIES

    def __post_init__(self) -> None:
        self.pages = self.pages.of("gcp")

    @cached_property
    def frame_index(self) -> DataFrame:
        """frame url -> index page url, kind and heading of each resolved reference."""
        return self.pages.resolved_frames.select(
            F.col("frame_url").alias("url"), F.col("url").alias("index_url"), "kind", "heading"
        )

    @cached_property
    def rows(self) -> DataFrame:
        """Titled rows of every resolved frame for the chosen regions.

        Machines, GPU options and rate cards all start from these rows, so
        they are written once as a table in the shared folder.
        """
        rows = self.pages.gcp_rows(list(self.regions), self.codes or GCP_REGION_CODES)
        return materialize(rows, "gcp_rows")

    def _table_rows(self, urls: DataFrame) -> DataFrame:
        rows = self.rows.join(urls.select("url").distinct(), "url", "left_semi")
        return titled_rows(rows, ["url", "row_idx", "region", "fetched_at"], "values")

    # -- machines ------------------------------------------------------------

    @cached_property
    def machines_by_page(self) -> DataFrame:
        """Machine rows with the url of their frame page."""
        tables = self.pages.pricing_tables.where(F.col("kind") == F.lit("machine"))
        m = self._table_rows(tables)
        price_text = F.coalesce(_first("Price"), _first("Evaluative price"))
        m = m.where(~parsing.is_missing_price(price_text))
        memory = parsing.first_int if self.legacy else parsing.first_number
        known = F.array(*[F.lit(t) for t in MACHINE_TITLES])
        extra = F.map_filter(F.col("m"), lambda k, v: ~F.array_contains(known, k))
        attrs = F.map_filter(
            F.transform_values(
                F.transform_keys(extra, lambda k, v: F.regexp_replace(k, r"^(.* commitment) price$", "$1")),
                lambda k, v: _money_text(F.get(v, 0)),
            ),
            lambda k, v: v.isNotNull(),
        )
        out = m.select(
            "url", "row_idx", "region", "fetched_at",
            _first("Machine type").alias("name"),
            F.coalesce(_first("Virtual CPUs"), _first("vCPUs")).alias("raw_cpus"),
            _first("Memory").alias("raw_memory"),
            price_text.alias("raw_price"),
            _first("Preemptible price").alias("raw_spot"),
            attrs.alias("attrs"),
        ).select(
            "*",
            parsing.strict_double(F.col("raw_cpus")).alias("cpus"),
            memory(F.col("raw_memory")).cast("double").alias("ram_gb"),
            parsing.money(F.col("raw_price")).alias("price_hr"),
            parsing.money(F.col("raw_spot")).alias("spot_hr"),
        )
        machines = out.select(
            "url",
            F.lit("GCP").alias("provider"),
            F.concat_ws(
                "/", "region", "name",
                F.concat_ws("-", _capture_id(F.col("url")), F.col("row_idx").cast("string")),
            ).alias("offer_id"),
            "name",
            "region",
            "cpus",
            "ram_gb",
            F.lit(None).cast("string").alias("storage"),
            F.lit(None).cast("int").alias("gpus"),
            F.lit(None).cast("string").alias("gpu_name"),
            F.lit(None).cast("double").alias("gpu_ram_gb"),
            "price_hr",
            "spot_hr",
            "attrs",
            "fetched_at",
            parsing.parse_errors(
                ("cpus", F.col("raw_cpus"), F.col("cpus")),
                ("ram_gb", F.col("raw_memory"), F.col("ram_gb")),
            ).alias("parse_errors"),
        )
        return materialize(machines, "gcp_machines")

    @property
    def machines(self) -> DataFrame:
        return self.machines_by_page.select(*CATALOG_COLUMNS)

    # -- GPU options, bundles and rate cards ----------------------------------

    @cached_property
    def gpu_rows(self) -> DataFrame:
        """Lead rows of GPU frames whose GPU price is available, with parsed parts."""
        frames = self.frame_index.where(F.col("kind") == F.lit("gpu"))
        m = self._table_rows(frames)
        m = m.where(~parsing.is_missing_price(_first("GPU price")))
        return m.select(
            "url", "row_idx", "region",
            _first("Model").alias("gpu_name"),
            F.transform(_all("GPUs"), lambda x: parsing.first_int(x)).alias("counts"),
            F.array_min(F.transform(_all("GPU memory"), lambda x: parsing.first_number(x))).alias("card_ram_gb"),
            parsing.money(_first("GPU price")).alias("gpu_rate"),
            parsing.money(_first("Preemptible GPU price")).alias("gpu_spot_rate"),
        )

    @property
    def gpu_rate_cards(self) -> DataFrame:
        return self.gpu_rows.select(
            "url", "region", "gpu_name", "card_ram_gb",
            F.array_max("counts").alias("max_count"), "gpu_rate",
        )

    def gpu_pages_beside(self, kind: str) -> DataFrame:
        """url, gpu_url: frames of ``kind`` with every GPU frame on an index page they share, each pair once."""
        gpu = self.frame_index.where(F.col("kind") == F.lit("gpu")).select(F.col("url").alias("gpu_url"), "index_url")
        frames = self.frame_index.where(F.col("kind") == F.lit(kind)).select("url", "index_url")
        return frames.join(gpu, "index_url").select("url", "gpu_url").distinct()

    @property
    def bundles(self) -> DataFrame:
        """Every n1 machine with every GPU option of its region on the same index page."""
        return self.bundles_by_page.select(*CATALOG_COLUMNS)

    @property
    def bundles_by_page(self) -> DataFrame:
        machines = self.machines_by_page.where(gpu_capable(self.machines_by_page, self.families))
        options = self.gpu_rows.withColumnRenamed("url", "gpu_url").select(
            "gpu_url", "region", "gpu_name", "card_ram_gb", "gpu_rate", "gpu_spot_rate", F.explode("counts").alias("count")
        )
        c = F.col("count")
        price, spot = money_times(F.col("gpu_rate"), c), money_times(F.col("gpu_spot_rate"), c)
        of_gpus = F.create_map(
            F.lit("GPU Region"), F.col("region"),
            F.lit("GPU Price ($/hr)"), _price_text(price),
            F.lit("GPU Spot ($/hr)"), _price_text(spot),
        )
        joined = (
            machines.drop("gpus", "gpu_name", "gpu_ram_gb")
            .join(self.gpu_pages_beside("predefined"), "url")
            .join(options, ["gpu_url", "region"])
        )
        return joined.select(
            "url",
            "provider",
            F.format_string("%s/%sx%s", "offer_id", "gpu_name", "count").alias("offer_id"),
            F.concat(F.col("name"), F.lit(" with GPU")).alias("name"),
            "region",
            "cpus",
            "ram_gb",
            "storage",
            c.cast("int").alias("gpus"),
            "gpu_name",
            (c * F.col("card_ram_gb")).cast("double").alias("gpu_ram_gb"),
            (F.col("price_hr") + price).cast(MONEY).alias("price_hr"),
            (F.col("spot_hr") + spot).cast(MONEY).alias("spot_hr"),
            F.map_concat(
                F.map_filter("attrs", lambda k, v: ~k.startswith("GPU ")), F.map_filter(of_gpus, lambda k, v: v.isNotNull())
            ).alias("attrs"),
            "fetched_at",
            "parse_errors",
        )

    @property
    def catalog(self) -> DataFrame:
        return self.machines.unionByName(self.bundles)

    @property
    def catalog_by_page(self) -> DataFrame:
        """url and the catalog rows of the machines on that frame page."""
        return self.machines_by_page.select("url", *CATALOG_COLUMNS).unionByName(self.bundles_by_page)

    @property
    def cpu_rate_cards(self) -> DataFrame:
        """url, region, name, type, cpu_rate, ram_rate from custom-machine frames."""
        tables = self.pages.pricing_tables.where(F.col("kind") == F.lit("custom"))
        m = self._table_rows(tables)
        item = _first("Item")
        price = _first("On-demand price")
        rates = m.groupBy("url", "region").agg(
            F.min_by(F.struct(price.alias("p")), F.when(item.contains("CPU"), F.col("row_idx"))).alias("cpu"),
            F.min_by(F.struct(price.alias("p")), F.when(F.lower(item).contains("memory"), F.col("row_idx"))).alias("ram"),
            F.max(item.contains("CPU").cast("int")).alias("_has_cpu"),
        )
        names = self.frame_index.where(F.col("kind") == F.lit("custom")).groupBy("url").agg(
            F.min("heading").alias("name")
        )
        return (
            rates.where(
                (F.col("_has_cpu") == 1) & ~F.col("cpu.p").eqNullSafe(F.lit(parsing.NOT_AVAILABLE))
            )
            .join(names, "url", "left")
            .select(
                "url", "region", "name", F.lit("custom").alias("type"),
                parsing.money(F.col("cpu.p")).alias("cpu_rate"),
                parsing.money(F.col("ram.p")).alias("ram_rate"),
            )
        )
