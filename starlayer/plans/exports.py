"""The export-statistics preset: names, types and request values of the beef-export job."""

from __future__ import annotations

# Raw service field -> warehouse column. kgLiquido keeps its name.
SILVER_RENAMES = {
    "coAno": "ano",
    "coMes": "mes",
    "coNcm": "cod_ncm",
    "noNcmpt": "desc_item",
    "noUf": "uf_origem",
    "noPaispt": "pais",
    "noBlocopt": "bloco_economico",
    "noVia": "via",
    "noUrf": "urf",
    "vlFob": "valor_fob_us",
}

# Silver column types: year and month as 32-bit ints, money and weight as 32-bit floats.
SILVER_TYPES = {"ano": "int", "mes": "int", "valor_fob_us": "float", "kgLiquido": "float"}

# The eleven fields every extract must carry.
BRONZE_FIELDS = [
    "coAno", "coMes", "coNcm", "noNcmpt", "noUf", "noPaispt",
    "noBlocopt", "noVia", "noUrf", "vlFob", "kgLiquido",
]

# Descriptive attribute -> dimension table name (the state dimension is dim_uf).
DIMENSION_TABLES = {
    "urf": "dim_urf",
    "uf_origem": "dim_uf",
    "bloco_economico": "dim_bloco_economico",
    "via": "dim_via",
    "pais": "dim_pais",
    "desc_item": "dim_desc_item",
}

# Fact layout: these silver columns, then the keys in this order.
FACT_COLUMNS = ["mes", "ano", "valor_fob_us", "kgLiquido", "cod_ncm"]
FACT_KEY_ORDER = ["desc_item", "uf_origem", "bloco_economico", "via", "pais", "urf"]
FACT_TABLE = "fato"

# Silver attribute -> raw field, for reports that speak raw names.
RAW_ATTRIBUTE = {silver: raw for raw, silver in SILVER_RENAMES.items()}

# The service request the job reproduces: exports (flow 1) of beef headings in 2023, all months.
EXPORT_FLOW = 1
REQUEST_YEARS = (2023, 2023)
REQUEST_MONTHS = (1, 12)
BEEF_HEADINGS = ["0201", "0202", "0206"]

# Product codes of those headings, as the request lists them.
BEEF_CODES = [
    "02011000", "02012010", "02012020", "02012090", "02013000",
    "02021000", "02022010", "02022020", "02022090", "02023000",
    "02061000", "02062100", "02062200", "02062910", "02062990",
]

# What the service breaks totals down by: field, its label, where its members are listed, kind of list.
REQUEST_DETAILS = [
    ("noPaispt", "País", "/pt/location/countries", "1"),
    ("noUf", "UF do Produto", "/pt/location/states", "1"),
    ("noNcmpt", "NCM - Nomenclatura Comum do Mercosul", "/pt/product/ncm", "2"),
    ("noUrf", "URF", "/pt/location/urf", "1"),
    ("noVia", "Via", "/pt/location/via", "1"),
    ("noBlocopt", "Bloco Econômico", "/pt/location/blocks", "1"),
]


def export_request(
    members: dict[str, list[str]] | None = None,
    flow: int = EXPORT_FLOW,
    years: tuple[int, int] = REQUEST_YEARS,
    months: tuple[int, int] = REQUEST_MONTHS,
) -> dict:
    """The service's filter object: monthly value and weight by the six descriptive attributes.

    ``members`` limits attributes to the given members (by default products to the beef codes).
    """
    members = {"noNcmpt": BEEF_CODES} if members is None else members
    code = {"parentId": "coNcm", "parent": "Código NCM"}  # delivers the code beside its description
    return {
        "yearStart": str(years[0]),
        "yearEnd": str(years[1]),
        "typeForm": flow,
        "typeOrder": 2,
        "filterList": [{"id": f, "text": text, "route": route, "type": kind} for f, text, route, kind in REQUEST_DETAILS],
        "filterArray": [{"item": members.get(f, []), "idInput": f} for f, *_ in REQUEST_DETAILS],
        "rangeFilter": [],
        "detailDatabase": [{"id": f, "text": text} | (code if f == "noNcmpt" else {}) for f, text, *_ in REQUEST_DETAILS],
        "monthDetail": True,
        "metricFOB": True,
        "metricKG": True,
        "metricStatistic": False,
        "monthStart": f"{months[0]:02d}",
        "monthEnd": f"{months[1]:02d}",
        "formQueue": "general",
        "langDefault": "pt",
    }


# Catalog databases: the star of the full run from service responses, and the one built from raw extracts.
GOLD_DATABASE = "gold_exports"
EXTRACTS_DATABASE = "gold_extracts"
