"""Declared schemas of the nine raw sources of the launch data feed.

Nested leaves are text; the staging models cast them. JSON columns hold
JSON text. Timestamps are zoneless UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Load metadata carried by the replicated tables.
LOAD_METADATA = (
    "_sdc_extracted_at TIMESTAMP_NTZ, _sdc_received_at TIMESTAMP_NTZ, "
    "_sdc_batched_at TIMESTAMP_NTZ, _sdc_deleted_at TIMESTAMP_NTZ, "
    "_sdc_sequence BIGINT, _sdc_table_version BIGINT, _sdc_sync_started_at BIGINT"
)

LOAD_METADATA_COLUMNS = [
    "_sdc_extracted_at",
    "_sdc_received_at",
    "_sdc_batched_at",
    "_sdc_deleted_at",
    "_sdc_sequence",
    "_sdc_table_version",
    "_sdc_sync_started_at",
]

SOURCE_DDL = {
    "launches": (
        "id STRING, rocket STRING, name STRING, date_utc TIMESTAMP_NTZ, success BOOLEAN, "
        "net BOOLEAN, `window` INT, upcoming BOOLEAN, payloads ARRAY<STRING>, "
        "cores ARRAY<STRUCT<core: STRING, flight: STRING, landing_success: STRING, "
        "landpad: STRING>>, capsules ARRAY<STRING>, crew STRING, failures STRING"
    ),
    "payloads": (
        "id STRING, name STRING, type STRING, reused BOOLEAN, launch STRING, "
        "customers ARRAY<STRING>, norad_ids ARRAY<STRING>, nationalities ARRAY<STRING>, "
        "manufacturers ARRAY<STRING>, mass_kg DOUBLE, mass_lbs DOUBLE, orbit STRING, "
        "reference_system STRING, regime STRING, longitude DOUBLE, "
        "semi_major_axis_km DOUBLE, eccentricity DOUBLE, periapsis_km DOUBLE, "
        "apoapsis_km DOUBLE, inclination_deg DOUBLE, period_min DOUBLE, "
        "lifespan_years DOUBLE, epoch STRING, mean_motion DOUBLE, raan DOUBLE, "
        "arg_of_pericenter DOUBLE, mean_anomaly DOUBLE, "
        "dragon STRUCT<capsule: STRING, mass_returned_kg: STRING, "
        "mass_returned_lbs: STRING, flight_time_sec: STRING, manifest: STRING, "
        "water_landing: STRING, land_landing: STRING>, " + LOAD_METADATA
    ),
    "satellites": (
        "id STRING, version STRING, launch STRING, longitude DOUBLE, latitude DOUBLE, "
        "height_km DOUBLE, velocity_kms DOUBLE, "
        "spaceTrack STRUCT<OBJECT_NAME: STRING, NORAD_CAT_ID: STRING, OBJECT_ID: STRING, "
        "OBJECT_TYPE: STRING, CLASSIFICATION_TYPE: STRING, COUNTRY_CODE: STRING, "
        "LAUNCH_DATE: STRING, DECAY_DATE: STRING, SITE: STRING, EPOCH: STRING, "
        "PERIOD: STRING, INCLINATION: STRING, APOAPSIS: STRING, PERIAPSIS: STRING, "
        "RCS_SIZE: STRING>, " + LOAD_METADATA
    ),
    "rockets": (
        "id STRING, name STRING, active BOOLEAN, cost_per_launch BIGINT, "
        "success_rate_pct INT, first_flight STRING, stages INT, description STRING, "
        "engines STRUCT<number: STRING, type: STRING, version: STRING, layout: STRING, "
        "isp: STRUCT<sea_level: STRING, vacuum: STRING>, engine_loss_max: STRING>, "
        "payload_weights ARRAY<STRUCT<id: STRING, kg: STRING, lb: STRING>>"
    ),
    "cores": (
        "id STRING, serial STRING, status STRING, rtls_attempts INT, rtls_landings INT, "
        "asds_attempts INT, asds_landings INT, last_update STRING, "
        "launches ARRAY<STRING>, " + LOAD_METADATA
    ),
    "crew": (
        "id STRING, name STRING, status STRING, agency STRING, image STRING, "
        "wikipedia STRING, launches ARRAY<STRING>"
    ),
    "capsules": (
        "id STRING, status STRING, type STRING, reuse_count INT, water_landings INT, "
        "land_landings INT"
    ),
    "landpads": (
        "id STRING, name STRING, full_name STRING, status STRING, type STRING, "
        "locality STRING, region STRING, latitude DOUBLE, longitude DOUBLE, "
        "landing_attempts INT, landing_successes INT, details STRING, launches STRING, "
        + LOAD_METADATA
    ),
    "dragons": (
        "id STRING, name STRING, type STRING, active BOOLEAN, crew_capacity INT, "
        "sidewall_angle_deg DOUBLE, orbit_duration_yr INT, dry_mass_kg INT, "
        "dry_mass_lb INT, first_flight STRING, heat_shield STRING, thrusters STRING, "
        "launch_payload_mass STRING, launch_payload_vol STRING, "
        "return_payload_mass STRING, return_payload_vol STRING, "
        "pressurized_capsule STRING, trunk STRING, height_w_trunk STRING, "
        "diameter STRING, flickr_images STRING, wikipedia STRING, description STRING, "
        + LOAD_METADATA
    ),
}

SOURCE_NAMES = list(SOURCE_DDL)

# Sources that carry load metadata.
METADATA_SOURCES = ["payloads", "satellites", "cores", "landpads", "dragons"]


def source_schema(name: str) -> T.StructType:
    """The declared schema of a raw source as a ``StructType``."""
    return T.DataType.fromDDL(SOURCE_DDL[name])


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(
            _strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True
        )
    return dt


def schema_mismatches(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences in column names, order-free presence, types and nesting.

    Nullability is ignored: Parquet writers mark columns as they please.
    """
    problems = []
    actual_fields = {f.name: f for f in actual.fields}
    declared_fields = {f.name: f for f in declared.fields}
    for name in declared_fields:
        if name not in actual_fields:
            problems.append(f"missing column {name}")
    for name in actual_fields:
        if name not in declared_fields:
            problems.append(f"unexpected column {name}")
    for name, field in declared_fields.items():
        if name in actual_fields:
            got = _strip_nullability(actual_fields[name].dataType)
            want = _strip_nullability(field.dataType)
            if got != want:
                problems.append(
                    f"column {name}: {got.simpleString()} is not {want.simpleString()}"
                )
    return problems
