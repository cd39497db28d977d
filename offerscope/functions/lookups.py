"""Fixed lookup values the providers' data needs, as plain literals.

Each lookup can be replaced by the caller; these are the defaults.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# AWS instance family (first two characters of the instance type) -> GPU model
# and memory per card in GB.
AWS_GPU_FAMILIES: dict[str, tuple[str, float]] = {
    "p3": ("V100", 16.0),
    "p2": ("K80", 12.0),
    "g4": ("T4", 16.0),
    "g3": ("M60", 8.0),
}

# Azure GPU model -> memory per card in GB.
AZURE_GPU_MEMORY: dict[str, float] = {
    "K80": 12.0,
    "M60": 8.0,
    "P100": 16.0,
    "P40": 24.0,
    "T4": 16.0,
    "V100": 16.0,
    "A100": 40.0,
}

# GCP region -> code used in the '<code>-hourly' price attributes of the
# captured price frames.
GCP_REGION_CODES: dict[str, str] = {
    "us-central1": "io",
    "us-west1": "ore",
    "us-west2": "la",
    "us-west3": "slc",
    "us-west4": "lv",
    "us-east4": "nv",
    "us-east1": "sc",
    "northamerica-northeast1": "mtreal",
    "southamerica-east1": "spaulo",
    "europe-west1": "eu",
    "europe-north1": "fi",
    "europe-west2": "lon",
    "europe-west3": "ffurt",
    "europe-west4": "nether",
    "europe-west6": "zur",
    "asia-south1": "mbai",
    "asia-southeast1": "sg",
    "asia-southeast2": "jk",
    "australia-southeast1": "syd",
    "asia-east1": "tw",
    "asia-east2": "hk",
    "asia-northeast1": "ja",
    "asia-northeast2": "osa",
    "asia-northeast3": "kr",
}

# GCP machine families that accept attached GPUs.
GCP_GPU_FAMILIES: tuple[str, ...] = ("n1",)


def literal_map(values: Mapping[str, object]) -> Column:
    """A constant MAP column built from a small Python dict."""
    parts: list[Column] = []
    for key, value in values.items():
        parts.extend([F.lit(key), F.lit(value)])
    return F.create_map(*parts)


def region_code_pairs(regions, codes: Mapping[str, str] | None = None) -> Column:
    """Constant ARRAY<STRUCT<region, code>> for the chosen GCP regions."""
    codes = GCP_REGION_CODES if codes is None else codes
    unknown = [r for r in regions if r not in codes]
    if unknown:
        raise ValueError(f"no price attribute code for GCP regions {unknown}")
    return F.array(
        *[F.struct(F.lit(r).alias("region"), F.lit(codes[r]).alias("code")) for r in regions]
    )
