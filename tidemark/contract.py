"""The site contract: column types, vocabularies, bounds and reference constants.

One object serves both the Spark schema and the data-quality checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Closed vocabularies of the site table, in their documented order.
REGIONS = ["Salish Sea", "West Coast VI", "Central Coast", "North Coast", "Haida Gwaii", "NE Pacific"]
HABITATS = ["eelgrass", "eelgrass_dwarf", "kelp", "saltmarsh", "mixed_seagrass"]
SEDIMENTS = ["mud", "sand", "mud_sand", "gravel", "rocky", "organic", "unknown"]
ACCESS_TYPES = ["open", "restricted", "grey_literature", "academic", "estimated"]

VOCABULARIES = {
    "region": REGIONS,
    "habitat_type": HABITATS,
    "sediment_type": SEDIMENTS,
    "access_type": ACCESS_TYPES,
}

# Inclusive coordinate bounds of a valid site.
RANGES = {"latitude": (48.0, 60.0), "longitude": (-140.0, -114.0)}

# Declared site-id pattern: two letters, three letters, three digits.
SITE_ID_PATTERN = "[A-Z]{2}-[A-Z]{3}-[0-9]{3}"

# Data-gap tokens carried in free-text notes (case-sensitive, colon included).
NOTE_TOKENS = {
    "has_carbon_gap": "CARBON_GAP:",
    "has_coord_approx": "COORD_APPROX:",
    "has_year_est": "YEAR_EST:",
    "has_dupe_check": "DUPE_CHECK:",
}
CARBON_GAP_TOKEN = NOTE_TOKENS["has_carbon_gap"]

# Canonical site columns and their Spark types, in schema order.
SITE_COLUMNS = [
    ("site_id", T.StringType()),
    ("site_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("region", T.StringType()),
    ("habitat_type", T.StringType()),
    ("sediment_type", T.StringType()),
    ("carbon_density_gCm2", T.DoubleType()),
    ("sequestration_rate_gCm2yr", T.DoubleType()),
    ("measurement_depth_cm", T.LongType()),
    ("survey_year", T.LongType()),
    ("data_source", T.StringType()),
    ("access_type", T.StringType()),
    ("notes", T.StringType()),
]
SITE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SITE_COLUMNS])
SITE_COLUMN_NAMES = [n for n, _ in SITE_COLUMNS]
DOUBLE_COLUMNS = [n for n, t in SITE_COLUMNS if isinstance(t, T.DoubleType)]
WHOLE_COLUMNS = [n for n, t in SITE_COLUMNS if isinstance(t, T.LongType)]

REQUIRED_COLUMNS = [
    "site_id", "site_name", "latitude", "longitude", "region",
    "habitat_type", "survey_year", "data_source", "access_type",
]

TARGET = "carbon_density_gCm2"

# Source ranks of the unified site table: later sources win deduplication.
RANK_SEED, RANK_POLYGONS, RANK_CORES, RANK_CARBON = 1, 2, 3, 4

# Provenance labels appended to data_source by the source adapters.
CORE_SURVEY_LABEL = "core survey compilation"
CARBON_SURVEY_LABEL = "sediment carbon survey"

# Raw seabed sediment codes and their class in the sediment vocabulary;
# every other code, and null, becomes 'unknown'.
SEDIMENT_RECODE = {
    "mud/sand": "mud_sand",
    "gravelly mud/san": "mud_sand",
    "vegetation": "organic",
    "gravelly sand": "sand",
}

# Isotope site-name aliases (stored spelling -> site-table spelling).
ISOTOPE_SITE_ALIASES = {
    "Padilla Bay": "Padilla Bay, WA",
    "Skagit Bay": "Skagit County (3 Bays)",
}

# Grain-size imputation: samples of this region and cover count, and the
# last-resort percent-fines value.
SAMPLE_REGION = "British Columbia"
SAMPLE_COVER = "Vegetated"
DEFAULT_PERCENT_FINES = 1.92

# Ports as (name, latitude, longitude).
PORTS = [
    ("Victoria", 48.4284, -123.3698),
    ("Vancouver", 49.2827, -123.1207),
    ("Prince Rupert", 54.3164, -130.3259),
]

# Earth radii in km: the haversine helper uses the first, the neighbour count
# the second (the mean radius of the WGS84 ellipsoid).
EARTH_RADIUS_KM = 6371.0
MEAN_EARTH_RADIUS_KM = 6371.0088
# Web Mercator sphere radius in metres.
MERCATOR_RADIUS_M = 6378137.0

NEIGHBOR_RADIUS_KM = 15.0

# Constants stamped on polygon-derived proxy sites.
POLYGON_SITE_ID_PREFIX = "CRD-EEL-"
POLYGON_SITE_NAME_PREFIX = "CRD Eelgrass Site "
POLYGON_SITE_DEFAULTS = {
    "region": "Salish Sea",
    "habitat_type": "eelgrass",
    "survey_year": 2024,
    "access_type": "open",
    "data_source": "habitat polygon extent; nearest measured site",
    "notes": "CARBON_GAP proxy from nearest measured eelgrass site",
}

# Gridded climatology dataset names.
SST_DATASET = "sst_mean_climatology"
SSS_DATASET = "sss_mean_climatology"
GRID_HALF_BOX_DEG = 0.05

# Trailing window of the station means.
DEFAULT_AS_OF = "2024-12-31 00:00:00"
TRAILING_DAYS = 365

# Model presets: random seed, cluster count.
SEED = 42
N_CLUSTERS = 6
N_CLUSTER_STARTS = 10
