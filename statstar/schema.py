"""Column names shared by every layer.

Observation rows are addressed by variable, section, four (dimension, position)
slots, period, presentation and year.  The landing adds run bookkeeping columns.
"""

SLOTS = (1, 2, 3, 4)

# The 13 columns that address one observation cell.
ADDRESS_COLUMNS = (
    "variable_id", "section_id",
    "dimension_id_1", "position_id_1",
    "dimension_id_2", "position_id_2",
    "dimension_id_3", "position_id_3",
    "dimension_id_4", "position_id_4",
    "period_id", "presentation_id", "year_id",
)

# Observations are downloaded slice by slice, so an update changes whole slices.
SLICE_COLUMNS = ("variable_id", "section_id", "period_id", "year_id")

# A series is an address without its year.
SERIES_COLUMNS = ADDRESS_COLUMNS[:-1]

# Everything an observation page carries about a cell besides its address.
MEASURE_COLUMNS = (
    "missing_reason_id", "confidentiality_id", "flag_id",
    "value", "value_text", "value_precision",
)

# The 19 data columns of an observation CSV page, in the API's order.
OBSERVATION_COLUMNS = ADDRESS_COLUMNS + MEASURE_COLUMNS

# Columns the landing adds to every observation row.
OBSERVATION_LANDING_COLUMNS = ("run_time", "source_file", "landed_at")

# Data columns of each dictionary as landed (run_time is added by the landing).
DICTIONARY_COLUMNS = {
    "positions": ("section_id", "dimension_id", "position_id", "dimension_name", "position_name"),
    "section_periods": ("variable_id", "variable_name", "section_id", "section_name", "period_id"),
    "periods": ("period_id", "symbol", "description", "frequency_id", "frequency_name",
                "type_id", "type_name"),
    "year_dictionary": ("year_id",),
    "areas": ("area_id", "area_name", "parent_id", "level_id", "level_name", "has_variables"),
    "flags": ("flag_id", "symbol", "description"),
    "presentations": ("presentation_id", "name", "unit"),
}

DEFAULT_SNAPSHOT_DATE = "2025-01-09"


def slot_columns(n):
    """(dimension column, position column) of observation slot ``n``."""
    return f"dimension_id_{n}", f"position_id_{n}"
