"""Declared schemas of the raw tables, as a laboratory database delivers them.

Reading with a declared schema keeps types stable across deliveries and lets
the Parquet reader skip schema inference on large folders.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()
LIST = ArrayType(StringType(), True)

SCHEMAS: dict[str, StructType] = {
    "site": _schema(("facility_id", I), ("facility_name", S)),
    "site_area": _schema(("facility_id", I), ("subfacility_code", S), ("subfacility_name", S)),
    "sampling_location": _schema(
        ("facility_id", I), ("sys_loc_code", S), ("loc_name", S), ("subfacility_code", S),
        ("loc_type", S), ("loc_groups", LIST), ("well_segments", LIST), ("elev_refs", LIST),
    ),
    "location_coord": _schema(
        ("facility_id", I), ("sys_loc_code", S), ("coord_type_code", S), ("identifier", S),
        ("x_coord", S), ("y_coord", S), ("coord_date", T),
    ),
    "field_sample": _schema(
        ("facility_id", I), ("sample_id", L), ("sys_sample_code", S), ("sample_name", S),
        ("parent_sample_code", S), ("sys_loc_code", S), ("sample_type_code", S),
        ("sample_source", S), ("matrix_code", S), ("task_code", S), ("sample_date", T),
        ("start_depth", D), ("end_depth", D), ("duration", D), ("duration_unit", S),
        ("ebatch", L), ("sample_remark", S),
    ),
    "lab_test": _schema(
        ("facility_id", I), ("test_id", L), ("sample_id", L), ("analytic_method", S),
        ("fraction", S), ("lab_sdg", S), ("lab_sample_id", S), ("lab_name_code", S),
        ("analysis_date", T), ("ebatch", L),
    ),
    "lab_result": _schema(
        ("facility_id", I), ("test_id", L), ("cas_rn", S), ("result_text", S),
        ("result_numeric", D), ("result_unit", S), ("result_error_delta", S),
        ("result_type_code", S), ("detect_flag", S), ("reporting_detection_limit", S),
        ("method_detection_limit", S), ("quantitation_limit", S), ("lab_qualifiers", S),
        ("validator_qualifiers", S), ("interpreted_qualifiers", S), ("validated_yn", S),
        ("approval_a", S), ("result_comment", S), ("ebatch", L), ("load_date", T),
    ),
    "test_batch_link": _schema(
        ("facility_id", I), ("test_id", L), ("test_batch_type", S), ("test_batch_id", S),
    ),
    "location_reading": _schema(
        ("facility_id", I), ("sys_loc_code", S), ("param_code", S), ("param_desc", S),
        ("measurement_date", T), ("param_value", S), ("param_unit", S), ("measurement_method", S),
    ),
    "vertical_elevation": _schema(
        ("facility_id", I), ("sys_loc_code", S), ("elev_reference_type_code", S), ("elevation", D), ("survey_date", T),
    ),
    "sample_reading": _schema(
        ("facility_id", I), ("sample_id", L), ("param_code", S), ("param_value", S),
    ),
    "edd_load": _schema(
        ("ebatch", L), ("edd_date", T), ("edd_file", S), ("lab_name_code", S),
        ("facility_id", I), ("declared_rows", L),
    ),
    "analyte_ref": _schema(
        ("cas_rn", S), ("chemical_name", S), ("analyte_group", S), ("analytic_method", S),
        ("default_unit", S), ("report_order", I), ("action_level", D), ("action_level_unit", S),
    ),
    "holding_time": _schema(("analytic_method", S), ("cas_rn", S), ("holding_days", I)),
    "action_level": _schema(("action_level_code", S), ("cas_rn", S), ("action_level", D), ("action_level_unit", S)),
    "custody_entry": _schema(
        ("facility_id", I), ("entry_id", L), ("sys_loc_code", S), ("collected", T), ("matrix_code", S), ("bottles", I),
    ),
}

# Code columns compared case-blind and without trailing blanks, per table.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "site_area": ("subfacility_code",),
    "sampling_location": ("sys_loc_code", "subfacility_code", "loc_type"),
    "location_coord": ("sys_loc_code", "coord_type_code", "identifier"),
    "field_sample": (
        "sys_sample_code", "parent_sample_code", "sys_loc_code", "sample_type_code",
        "sample_source", "matrix_code", "task_code",
    ),
    "lab_test": ("analytic_method", "fraction", "lab_sdg", "lab_name_code"),
    "lab_result": (
        "cas_rn", "result_type_code", "detect_flag", "validated_yn",
        "lab_qualifiers", "validator_qualifiers", "interpreted_qualifiers",
    ),
    "test_batch_link": ("test_batch_type",),
    "location_reading": ("sys_loc_code", "param_code"),
    "vertical_elevation": ("sys_loc_code", "elev_reference_type_code"),
    "sample_reading": ("param_code",),
    "analyte_ref": ("cas_rn", "analyte_group", "analytic_method"),
    "holding_time": ("analytic_method", "cas_rn"),
    "action_level": ("action_level_code", "cas_rn"),
    "custody_entry": ("sys_loc_code", "matrix_code"),
}

# Columns holding lists of codes; each element is normalised.
CODE_LIST_COLUMNS: dict[str, tuple[str, ...]] = {
    "sampling_location": ("loc_groups", "well_segments", "elev_refs"),
}
