"""Seed data for the default watch lists. They are ordinary tables and can be edited or extended."""

from __future__ import annotations

from tremorline.schemas import (
    MONITORED_REGIONS,
    REGION_COUNTRIES,
    SERIES_COMMODITIES,
    TRACKED_COUNTRIES,
    TRACKED_SERIES,
)
from tremorline.sources.services import COMMODITIES_SOURCE, ENERGY_SOURCE
from tremorline.storage.warehouse import Warehouse

# Conflict events are loaded for hotspots; major trading countries get reference data only.
HOTSPOT_CODES = "IRN IRQ YEM ISR PSE SAU SYR LBN RUS UKR CHN TWN PRK SDN LBY NGA COD ETH VEN COL".split()
TRADING_COUNTRY_CODES = "USA GBR DEU FRA JPN KOR IND BRA SGP NLD ARE EGY TUR".split()

# Price and energy series: (source series ID, source, internal name, publication frequency).
SERIES = [
    ("DCOILBRENTEU", COMMODITIES_SOURCE, "brent_crude_usd_per_barrel", "daily"),
    ("DCOILWTICO", COMMODITIES_SOURCE, "wti_crude_usd_per_barrel", "daily"),
    ("DHHNGSP", COMMODITIES_SOURCE, "natural_gas_usd_per_mmbtu", "daily"),
    ("GASREGW", COMMODITIES_SOURCE, "us_regular_gas_price_per_gallon", "weekly"),
    ("PET.WCESTUS1.W", ENERGY_SOURCE, "us_crude_oil_stocks_thousand_barrels", "weekly"),
    (
        "PET.WCRFPUS2.W",
        ENERGY_SOURCE,
        "us_crude_oil_production_thousand_barrels_per_day",
        "weekly",
    ),
    ("PET.WPULEUS3.W", ENERGY_SOURCE, "us_refinery_utilization_pct", "weekly"),
    (
        "PET.WCEIMUS2.W",
        ENERGY_SOURCE,
        "us_crude_oil_imports_thousand_barrels_per_day",
        "weekly",
    ),
]

# Producing regions: (ID, name, commodities, latitude, longitude).
REGIONS = [
    ("us_midwest", "US Midwest (Corn Belt)", "corn, soybeans", 41.5, -93.0),
    ("us_gulf", "US Gulf Coast (Oil Refineries)", "oil refining", 29.7, -95.3),
    ("ukraine", "Ukraine (Wheat Belt)", "wheat, sunflower oil", 49.0, 32.0),
    ("brazil_south", "Brazil South (Coffee)", "coffee, sugar", -22.9, -47.0),
    ("india_north", "India North (Rice, Wheat)", "rice, wheat, spices", 28.6, 77.2),
    (
        "southeast_asia",
        "Southeast Asia (Palm Oil, Rice)",
        "palm oil, rice, rubber",
        3.1,
        101.7,
    ),
    ("middle_east", "Middle East (Oil Region)", "oil, natural gas", 26.0, 50.5),
    (
        "europe_west",
        "Western Europe (Industry)",
        "manufacturing, energy demand",
        50.1,
        8.7,
    ),
]

# Maps each region to the country that contains its coordinates.
REGION_COUNTRY_PAIRS = [
    ("us_midwest", "USA"),
    ("us_gulf", "USA"),
    ("ukraine", "UKR"),
    ("brazil_south", "BRA"),
    ("india_north", "IND"),
    ("southeast_asia", "MYS"),
    ("middle_east", "BHR"),
    ("europe_west", "DEU"),
]

# Maps each series to its commodity, spelled as in REGIONS.
SERIES_COMMODITY_PAIRS = [
    ("DCOILBRENTEU", "oil"),
    ("DCOILWTICO", "oil"),
    ("DHHNGSP", "natural gas"),
    ("GASREGW", "oil refining"),
    ("PET.WCESTUS1.W", "oil"),
    ("PET.WCRFPUS2.W", "oil"),
    ("PET.WPULEUS3.W", "oil refining"),
    ("PET.WCEIMUS2.W", "oil"),
]


def create_watch_lists(inputs: Warehouse) -> list[str]:
    """Seed any missing watch list tables and return their names."""
    countries = [
        (code, code in HOTSPOT_CODES) for code in HOTSPOT_CODES + TRADING_COUNTRY_CODES
    ]
    seed_data = {
        TRACKED_COUNTRIES: countries,
        TRACKED_SERIES: SERIES,
        MONITORED_REGIONS: REGIONS,
        REGION_COUNTRIES: REGION_COUNTRY_PAIRS,
        SERIES_COMMODITIES: SERIES_COMMODITY_PAIRS,
    }
    created = []
    for spec, rows in seed_data.items():
        table = inputs.open(spec)
        if not table.location.exists():
            table.append(inputs.spark.createDataFrame(rows, spec.schema))
            created.append(spec.name)
    return created
