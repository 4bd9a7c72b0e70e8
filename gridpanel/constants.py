"""Domain constants of the US electricity panel.

Every value here is a default; the jobs accept other values as parameters.
"""

from __future__ import annotations

# Generation categories, in the order every wide table lists them.
FUELS = ("fossil", "geo", "hydro", "nuclear", "secondary", "solar", "wind")

# The four price targets of the model, as column names (the price sheet spells the
# first one "all sectors").
SECTORS = ("all_sectors", "commercial", "industrial", "residential")
SECTOR_NAMES = {
    "all sectors": "all_sectors",
    "commercial": "commercial",
    "industrial": "industrial",
    "residential": "residential",
}

# AER fuel codes and the category each one belongs to. HPS (pumped storage) is not a
# category: its lines are removed before any total.
FUEL_CODES = {
    "fossil": ("COL", "DFO", "NG", "OOG", "PC", "RFO", "WOC", "WOO"),
    "secondary": ("MLG", "ORW", "OTH", "WWW"),
    "geo": ("GEO",),
    "hydro": ("HYC",),
    "nuclear": ("NUC",),
    "solar": ("SUN",),
    "wind": ("WND",),
}
STORAGE_CODE = "HPS"

# Monthly generation columns of a cleaned generation line, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")
MONTH_COLUMNS = tuple(f"netgen_{m}" for m in MONTH_ABBREVIATIONS)

# Report years the cleaning job keeps by default; the latest sheet is partial.
FIRST_YEAR = 2001
LAST_YEAR = 2023

# Prices from this year on are dropped by the price cleaning.
PRICE_END_YEAR = 2024

# Census years used as interpolation knots for the monthly population.
CENSUS_YEARS = (2000, 2010, 2020)

# Features of the price model besides the state indicators.
NUMERIC_FEATURES = FUELS + ("population",)
