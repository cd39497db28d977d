"""From captured pages to titled table rows: the shared steps of Azure and GCP parsing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.functions import parsing
from offerscope.functions.lookups import GCP_REGION_CODES, region_code_pairs
from offerscope.schemas import CELL_SCHEMA, SECTION_SCHEMA
from offerscope.session import materialize, python_batches
from offerscope.sources import html_pages

GCP_BASE_URL = "https://gcp-prices.example"

CELL_COLUMNS = [
    "url", "table_idx", "row_idx", "col_idx", "is_header", "text", "attrs", "data_amount",
]

# Column titles that mark an Azure table as a machine price table.
AZURE_MACHINE_TITLES = ("vCPU(s)", "GPU", "Core", "RAM")

_REGIONAL = "regional MAP<STRING, STRING>"
_BLANK_CELL = r"– –\s*\n\s*Blank"


def frame_kind(heading: Column) -> Column:
    """'gpu' if the heading mentions GPU, else 'custom' if it mentions custom
    (case-sensitive), else 'predefined'; no heading is predefined."""
    return (
        F.when(heading.contains("GPU"), F.lit("gpu"))
        .when(heading.contains("custom"), F.lit("custom"))
        .otherwise(F.lit("predefined"))
    )


def _clean_title(text: Column, provider: Column) -> Column:
    return (
        F.when(provider == F.lit("azure"), parsing.strip(F.replace(text, F.lit("*"), F.lit(""))))
        .when(provider == F.lit("gcp"), F.replace(parsing.strip(text), F.lit(" (USD)"), F.lit("")))
        .otherwise(parsing.strip(text))
    )


@dataclass
class CapturedPages:
    """The latest capture of every page URL and what parsing derives from it.

    ``pages`` is the landing table (url, provider, html, fetched_at), repeats
    and re-captures included.  Each property is a lazy DataFrame; nothing is
    collected to the driver.
    """

    pages: DataFrame
    base_url: str = GCP_BASE_URL
    provider: str | None = None
    _parts: dict[str, CapturedPages] = field(default_factory=dict, repr=False)

    def of(self, provider: str) -> CapturedPages:
        """The pages of one provider, so that those of others are neither moved nor parsed."""
        if self.provider == provider:
            return self
        if provider not in self._parts:
            self._parts[provider] = CapturedPages(self.pages, self.base_url, provider)
        return self._parts[provider]

    @cached_property
    def parsed(self) -> DataFrame:
        """Page, cell and section records of the latest captures, parsed once.

        The parse is the expensive step (Python over every page), and every
        later step reads its output several times, so it is written once as a
        table in the shared folder: one pass over the pages, later steps read
        only the columns they need, and a lost executor never re-parses.
        Pages reach the workers a few megabytes at a time.
        """
        latest = html_pages.latest_captures(self.pages, self.provider)
        with python_batches(self.pages.sparkSession, "4m"):
            return materialize(html_pages.parse_pages(latest), "parsed_pages")

    @property
    def latest(self) -> DataFrame:
        """url, provider, fetched_at, copies, changed of every page URL's latest capture."""
        return self.parsed.where(F.col("record") == "page").select(
            "url", "provider", "fetched_at", "copies", "changed"
        )

    @property
    def capture_report(self) -> DataFrame:
        """The same for every URL without parsing any page."""
        return html_pages.capture_facts(self.pages)

    @property
    def cells(self) -> DataFrame:
        """Cells of every latest capture, with the page's provider and capture time."""
        return self.parsed.where(F.col("record") == "cell").select(
            *[f.name for f in CELL_SCHEMA.fields], "provider", "fetched_at"
        )

    @property
    def table_cells(self) -> DataFrame:
        return self.cells.select(*CELL_COLUMNS)

    @property
    def sections(self) -> DataFrame:
        return self.parsed.where(F.col("record") == "section").select(
            *[f.name for f in SECTION_SCHEMA.fields]
        )

    @cached_property
    def frame_sections(self) -> DataFrame:
        """Every embedded frame with the heading in force and its kind."""
        w = Window.partitionBy("url").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
        is_heading = F.col("tag").isin(*html_pages.HEADING_TAGS)
        in_force = F.last(F.when(is_heading, F.struct(F.col("heading").alias("h"))), True).over(w)
        return (
            self.sections.withColumn("_in_force", in_force)
            .where(F.col("frame_src").isNotNull())
            .select(
                "url",
                "pos",
                "frame_src",
                F.concat(F.lit(self.base_url), F.col("frame_src")).alias("frame_url"),
                F.col("_in_force.h").alias("heading"),
                frame_kind(F.col("_in_force.h")).alias("kind"),
            )
        )

    @cached_property
    def resolved_frames(self) -> DataFrame:
        """Frame references whose page was captured, with that page's capture time.

        A small table that most GCP steps start from, so it is written once.
        """
        frames = self.latest.select(
            F.col("url").alias("frame_url"), F.col("fetched_at").alias("frame_fetched_at")
        )
        resolved = self.frame_sections.join(frames, "frame_url").select(
            "url", "pos", "frame_url", "heading", "kind", "frame_fetched_at"
        )
        return materialize(resolved, "resolved_frames")

    # -- titles and pricing tables -------------------------------------------

    @cached_property
    def titles(self) -> DataFrame:
        """Per table: the row holding its titles and the cleaned titles in order."""
        headers = self.cells.where("is_header").groupBy("url", "table_idx").agg(
            F.first("provider").alias("provider"),
            F.sort_array(F.collect_list(F.struct("row_idx", "kind_idx", "text"))).alias("_h"),
        )
        first_row = F.col("_h")[0]["row_idx"]
        return headers.select(
            "url",
            "table_idx",
            "provider",
            first_row.alias("title_row"),
            F.transform(
                F.filter(F.col("_h"), lambda x: x["row_idx"] == first_row),
                lambda x: _clean_title(x["text"], F.col("provider")),
            ).alias("titles"),
        )

    @cached_property
    def pricing_tables(self) -> DataFrame:
        """url, table_idx, kind for tables that hold machine prices (written once)."""
        return materialize(self._pricing_tables(), "pricing_tables")

    def _pricing_tables(self) -> DataFrame:
        t = self.titles
        azure = t.where(
            (F.col("provider") == F.lit("azure"))
            & F.arrays_overlap(F.col("titles"), F.array(*[F.lit(x) for x in AZURE_MACHINE_TITLES]))
        ).select("url", "table_idx", F.lit("azure").alias("kind"))
        if self.provider == "azure":
            return azure
        refs = self.resolved_frames.select(F.col("frame_url").alias("url"), "kind").distinct()

        def has(name: str) -> Column:
            return F.array_contains(F.col("titles"), F.lit(name))

        gcp = (
            t.where(F.col("provider") == F.lit("gcp"))
            .join(refs.withColumnRenamed("kind", "ref_kind"), "url")
            .select(
                "url",
                "table_idx",
                F.when(
                    (F.col("ref_kind") == "predefined")
                    & has("Machine type")
                    & (has("Price") | has("Evaluative price")),
                    F.lit("machine"),
                )
                .when((F.col("ref_kind") == "custom") & has("On-demand price"), F.lit("custom"))
                .alias("kind"),
            )
            .where(F.col("kind").isNotNull())
            .groupBy("url", "table_idx")
            .agg(F.min("kind").alias("kind"))
        )
        return azure.unionByName(gcp)

    # -- Azure rows ----------------------------------------------------------

    def azure_cells(self) -> DataFrame:
        """Azure data cells with their title, first occurrence of each title only."""
        data = self.cells.where((F.col("provider") == F.lit("azure")) & ~F.col("is_header"))
        joined = data.join(self.titles.drop("provider"), ["url", "table_idx"])
        k = F.col("kind_idx")
        title = F.get(F.col("titles"), k)
        return (
            joined.where((F.col("row_idx") > F.col("title_row")) & (k < F.size("titles")))
            .withColumn("title", title)
            .where(F.array_position(F.col("titles"), F.col("title")) == k + 1)
        )

    @staticmethod
    def azure_value(region: Column) -> Column:
        """The cell's value in ``region``: the data-amount price as written, else the text;
        'N/A' and blank markers become NULL."""
        # Numbers become text first: the JSON reader would rewrite 0.0960 as 0.096.
        quoted = F.regexp_replace("data_amount", r'("\s*:\s*)(-?[0-9][0-9.eE+-]*)(?=\s*[,}])', '$1"$2"')
        regional = F.from_json(quoted, _REGIONAL)["regional"]
        v = F.when(
            F.col("data_amount").isNotNull(), F.try_element_at(regional, region)
        ).otherwise(F.col("text"))
        return F.when(~(v.contains("N/A") | v.rlike(_BLANK_CELL)), v)

    def azure_rows(self, regions: Sequence[str] | None) -> DataFrame:
        """url, table_idx, row_idx, title, region, value for Azure data cells.

        ``regions=None`` takes, per page, every region named in any of its
        data-amount prices.
        """
        cells = self.azure_cells()
        if regions is None:
            page_regions = (
                self.parsed.where("record = 'amount' and provider = 'azure'")
                .select(
                    "url",
                    F.explode(F.map_keys(F.from_json("data_amount", _REGIONAL)["regional"])).alias("region"),
                )
                .groupBy("url")
                .agg(F.array_sort(F.collect_set("region")).alias("_regions"))
            )
            cells = cells.join(page_regions, "url").withColumn("region", F.explode("_regions"))
        else:
            cells = cells.withColumn("region", F.explode(F.array(*[F.lit(r) for r in regions])))
        return cells.select(
            "url", "table_idx", "row_idx", "title", "region",
            self.azure_value(F.col("region")).alias("value"),
            "fetched_at",
        )

    # -- GCP rows ------------------------------------------------------------

    def gcp_rows(self, regions: Sequence[str], codes: dict[str, str] | None = None) -> DataFrame:
        """url, row_idx (lead row), title, region, values for first tables of resolved frames.

        A lead row's cell takes its regional '<code>-hourly' price (else its
        text, else its default); cells of rows still covered by a row span
        are continuation values and add their text to the column they fall in.
        """
        codes = GCP_REGION_CODES if codes is None else codes
        frame_urls = self.resolved_frames.select(F.col("frame_url").alias("url")).distinct()
        data = (
            self.cells.where((F.col("provider") == F.lit("gcp")) & (F.col("table_idx") == 0))
            .join(frame_urls, "url", "left_semi")
            .join(self.titles.select("url", "table_idx", "title_row", "titles"), ["url", "table_idx"])
            .where((F.col("row_idx") > F.col("title_row")) & ~F.col("is_header"))
        )
        w = Window.partitionBy("url", "table_idx").orderBy("row_idx", "col_idx").rowsBetween(
            Window.unboundedPreceding, 0
        )
        lead = F.last(F.when(~F.col("row_covered"), F.col("row_idx")), True).over(w)
        data = data.withColumn("lead_row", lead).where(
            F.col("lead_row").isNotNull()
            & (F.col("grid_col") < F.size("titles"))
            & (F.array_position(F.col("titles"), F.get(F.col("titles"), F.col("grid_col"))) == F.col("grid_col") + 1)
        )
        data = data.withColumn("_rc", F.explode(region_code_pairs(regions, codes)))
        key = F.concat(F.col("_rc.code"), F.lit("-hourly"))
        value = F.when(
            ~F.col("row_covered"), parsing.attr_value(F.col("attrs"), F.col("text"), key)
        ).otherwise(F.col("text"))
        return (
            data.select(
                "url", "lead_row", "grid_col", "row_idx", "fetched_at",
                F.get(F.col("titles"), F.col("grid_col")).alias("title"),
                F.col("_rc.region").alias("region"),
                value.alias("value"),
            )
            .groupBy("url", "lead_row", "grid_col", "title", "region")
            .agg(
                F.sort_array(F.collect_list(F.struct("row_idx", "value"))).alias("_v"),
                F.first("fetched_at").alias("fetched_at"),
            )
            .select(
                "url",
                F.col("lead_row").alias("row_idx"),
                "grid_col",
                "title",
                "region",
                F.transform("_v", lambda x: x["value"]).alias("values"),
                "fetched_at",
            )
        )


def titled_rows(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Pivot (keys..., title, value) rows into keys... plus ``m``, a title -> value map."""
    return rows.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("title"), F.col(value)))).alias("m")
    )
