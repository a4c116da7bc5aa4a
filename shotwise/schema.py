"""Column names and table schemas. A shot is one moulding cycle of one machine."""

from collections.abc import Iterable

# Sensors that every machine reports. Sequential trimming processes them in this order.
BASE_SENSORS = (
    "average_back_pressure",
    "average_screw_rpm",
    "clamp_close_time",
    "clamp_open_position",
    "cushion_position",
    "cycle_time",
    "filling_time",
    "injection_time",
    "plasticizing_position",
    "plasticizing_time",
    "switch_over_position",
)
SENSORS = (
    *BASE_SENSORS,
    "clamp_open_time",
    "max_back_pressure",
    "max_injection_pressure",
    "max_injection_speed",
    "max_screw_rpm",
    "max_switch_over_pressure",
    *(f"barrel_temperature_{zone}" for zone in range(1, 8)),
)
# Sensors excluded from the sequence models.
UNMODELLED_SENSORS = (
    "plasticizing_position",
    "clamp_open_time",
    "barrel_temperature_1",
)
MODELLED_SENSORS = tuple(
    sensor for sensor in SENSORS if sensor not in UNMODELLED_SENSORS
)

# Autoencoder input features, in the order expected by the registered scalers and networks.
FEATURES = ("filling_time", "plasticizing_time", "cycle_time", "cushion_position")
# Input features of the one-class detector.
ONE_CLASS_FEATURES = ("cycle_time", "cushion_position")

# additional_info_1 is the product name; additional_info_2 is the lot or an operator's note.
NAME_COLUMNS = ("machine_name", "additional_info_1", "additional_info_2")
IDENTITY_COLUMNS = ("idx", *NAME_COLUMNS, "shot_number")
SHOT_COLUMNS = (*IDENTITY_COLUMNS, "time_stamp", *SENSORS)
# Columns ingested from the plants but not persisted in the shot store.
PLANT_TEMPERATURES = (
    *(f"mold_temperature_{zone}" for zone in range(1, 13)),
    "hopper_temperature",
)
PLANT_COLUMNS = (*PLANT_TEMPERATURES, "cavity", "ngmark")

# Plant column names are title-cased, with these exceptions.
_PLANT_NAME_OVERRIDES = {
    "idx": "idx",
    "time_stamp": "TimeStamp",
    "average_screw_rpm": "Average_Screw_RPM",
    "max_screw_rpm": "Max_Screw_RPM",
    "clamp_open_time": "Clamp_open_time",
}

# Columns of the manually maintained defect records.
DEFECT_KINDS = ("crack", "foreign_matter", "shrinkage", "first_run", "bubble")
WEATHER_COLUMNS = ("temperature", "humidity", "fine_dust")
LEDGER_NUMERIC_COLUMNS = ("produced", "defective", *DEFECT_KINDS, *WEATHER_COLUMNS)
LEDGER_COLUMNS = ("production_date", *LEDGER_NUMERIC_COLUMNS, "air_quality")

VIBRATION_AXES = ("x", "y", "z")


def ddl_fields(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema fragment for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


def to_plant_column_name(column: str) -> str:
    """Map a shot column to its name in the plant's source systems."""
    return _PLANT_NAME_OVERRIDES.get(column, column.title())


LAYERS_TYPE = "array<struct<weights: array<array<double>>, bias: array<double>>>"
_MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_time timestamp_ntz, msg_key string, msg_value string"
)

TABLE_SCHEMAS = {
    "shots": f"""
        idx bigint, {ddl_fields(NAME_COLUMNS, "string")}, shot_number bigint, time_stamp timestamp_ntz,
        {ddl_fields(SENSORS + PLANT_TEMPERATURES, "double")}, cavity int, ngmark int""",
    "shot_landing": f"doc_id bigint, {ddl_fields(SHOT_COLUMNS + PLANT_COLUMNS, 'string')}",
    "shot_store": f"{ddl_fields(SHOT_COLUMNS, 'string')}, store_id string",
    "shot_changes": _MESSAGE_SCHEMA,
    "press_changes": _MESSAGE_SCHEMA,
    "labeled_shots": f"""
        idx bigint, {ddl_fields(NAME_COLUMNS, "string")}, shot_number bigint, epoch_seconds double,
        {ddl_fields(BASE_SENSORS, "double")}, class_label int""",
    "model_registry": f"""
        file_id string, model_name string, inserted_time timestamp_ntz,
        data_min array<double>, data_max array<double>, layers {LAYERS_TYPE}""",
    "one_class_models": """
        file_id string, gamma double, rho double, support_vectors array<array<double>>, coefficients array<double>""",
    "sequence_models": f"""
        model_id string, sensor string, inserted_time timestamp_ntz, value_min double, value_max double,
        threshold double, encoder {LAYERS_TYPE}, generator {LAYERS_TYPE}""",
    "reconstructions": f"""
        result_id string, idx bigint, time_stamp timestamp_ntz, scored_at timestamp_ntz,
        scaler_id string, {ddl_fields((f"in_{name}" for name in FEATURES), "double")},
        {ddl_fields((f"out_{name}" for name in FEATURES), "double")}""",
    "window_predictions": "series_id string, window_start bigint, predicted array<double>",
    "vibration_readings": f"""
        reading_id bigint, sensor_id string, read_time string, {ddl_fields(VIBRATION_AXES, "string")}""",
    "weight_points": """
        point_time timestamp_ntz, measurement string, scale_id string, cavity string,
        field_name string, field_value double""",
    "defect_sheets": f"""
        sheet_name string, row_no bigint, material string, {ddl_fields(LEDGER_COLUMNS, "string")}""",
    "defect_csv_lines": "file_name string, line_no bigint, line_text string",
}
