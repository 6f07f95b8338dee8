"""Raw column lists and the typed layouts of the staged models.

Raw snapshots hold every value as text. Each staged model is described once
here as (raw column, staged name, rule) so that staging, null profiling and
the streaming upserts share one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

REQUEST_RAW_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name",
    "complaint_type", "descriptor", "incident_zip", "borough", "status",
    "latitude", "longitude", "incident_address", "resolution_description",
    "open_data_channel_type", "updated_at", "partition_0",
]

LICENSE_RAW_COLUMNS = [
    "license_nbr", "business_unique_id", "business_name", "dba_trade_name",
    "business_category", "license_type", "license_status", "license_creation_date",
    "lic_expir_dd", "address_building", "address_street_name", "address_city",
    "address_state", "address_zip", "address_borough", "latitude", "longitude",
    "partition_0",
]

LOT_RAW_COLUMNS = [
    "bbl", "zipcode", "borough", "yearbuilt", "landuse", "bldgclass", "numfloors",
    "unitstotal", "unitsres", "assessland", "assesstot", "latitude", "longitude",
    "address", "ownername", "appdate", "partition_0",
]

# Staged layouts: (raw column, staged column, rule). Rules name functions in
# zipmarts.functions: "text" copies, "zip", "blank", "timestamp", "date",
# "double", "int", "borough".
LICENSE_STAGING = [
    ("license_nbr", "license_number", "text"),
    ("business_unique_id", "business_id", "text"),
    ("business_name", "business_name", "text"),
    ("dba_trade_name", "dba_name", "blank"),
    ("business_category", "license_category", "text"),
    ("license_type", "license_type", "text"),
    ("license_status", "license_status", "text"),
    ("license_creation_date", "license_created_date", "date"),
    ("lic_expir_dd", "license_expiration_date", "date"),
    ("address_building", "address_building", "text"),
    ("address_street_name", "address_street", "text"),
    ("address_city", "address_city", "text"),
    ("address_state", "address_state", "text"),
    ("address_zip", "zip_code", "zip"),
    ("address_borough", "borough", "text"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("partition_0", "extract_date", "int"),
]

REQUEST_STAGING = [
    ("unique_key", "request_id", "text"),
    ("created_date", "created_at", "timestamp"),
    ("closed_date", "closed_at", "timestamp"),
    ("agency", "agency", "text"),
    ("agency_name", "agency_name", "text"),
    ("complaint_type", "complaint_type", "text"),
    ("descriptor", "complaint_descriptor", "text"),
    ("incident_zip", "zip_code", "zip"),
    ("borough", "borough", "text"),
    ("status", "request_status", "text"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("partition_0", "extract_date", "int"),
]

LOT_STAGING = [
    ("bbl", "bbl", "text"),
    ("zipcode", "zip_code", "zip"),
    ("borough", "borough", "borough"),
    ("yearbuilt", "year_built", "int"),
    ("landuse", "land_use_code", "text"),
    ("bldgclass", "building_class", "text"),
    ("numfloors", "floor_count", "double"),
    ("unitstotal", "total_units", "int"),
    ("unitsres", "residential_units", "int"),
    ("assessland", "assessed_land_value", "double"),
    ("assesstot", "assessed_total_value", "double"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("partition_0", "extract_date", "int"),
]

_RULE_TYPES = {
    "text": T.StringType(),
    "zip": T.StringType(),
    "blank": T.StringType(),
    "borough": T.StringType(),
    "timestamp": T.TimestampNTZType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
}


def raw_schema(columns: list[str]) -> T.StructType:
    """All-text schema for a raw snapshot with the given columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def staged_schema(layout: list[tuple[str, str, str]]) -> T.StructType:
    """Typed schema of a staged model."""
    return T.StructType([T.StructField(name, _RULE_TYPES[rule], True) for _, name, rule in layout])


def staged_columns(layout: list[tuple[str, str, str]]) -> list[str]:
    return [name for _, name, _ in layout]


# The three raw datasets as they are landed: table name, folder name, columns.
RAW_DATASETS = {
    "issued_licenses": ("issued-licenses", LICENSE_RAW_COLUMNS),
    "service_requests": ("311-service-request", REQUEST_RAW_COLUMNS),
    "tax_lots": ("pluto", LOT_RAW_COLUMNS),
}
