"""Declared schemas and table rules of the operations and procurement mart.

Every raw input is read with the schema declared here rather than an inferred
one, so a file with a drifted column type fails at the scan instead of
silently changing results downstream.  The same module declares the rules the
quality jobs check: required columns, string length limits, primary and
unique keys, and foreign keys.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, I, D, B, T = StringType(), LongType(), IntegerType(), DateType(), BooleanType(), TimestampNTZType()

# The snapshot of a flight as the change feed and the history carry it.
SNAPSHOT_COLUMNS = [
    "flight_number", "op_date", "airline_code", "origin", "destination",
    "std", "sta", "etd", "eta", "atd", "ata",
    "status_code", "gate", "stand", "terminal_code",
]

SCHEMAS: dict[str, StructType] = {
    "flight_changes": _schema(
        ("flight_id", L), ("flight_number", S), ("op_date", D), ("airline_code", S),
        ("origin", S), ("destination", S), ("std", T), ("sta", T), ("etd", T), ("eta", T),
        ("atd", T), ("ata", T), ("status_code", S), ("gate", S), ("stand", S),
        ("terminal_code", S), ("change_ts", T), ("seq", L), ("changed_by", S),
    ),
    "flights": _schema(
        ("flight_id", L), ("flight_number", S), ("airline_code", S), ("origin", S),
        ("destination", S), ("sta", T), ("ata", T), ("std", T), ("atd", T),
        ("terminal_code", S), ("stand", S), ("is_turnaround", B),
    ),
    "turnaround_events": _schema(
        ("event_id", L), ("flight_id", L), ("event_type", S), ("event_time", T),
        ("workgroup", S), ("source", S),
    ),
    "baggage_scans": _schema(
        ("bag_tag", S), ("flight_id", L), ("scan_type", S), ("scan_time", T),
        ("location", S), ("is_transfer", B),
    ),
    "task_requirements": _schema(
        ("req_id", L), ("flight_id", L), ("role", S), ("location", S),
        ("start_time", T), ("end_time", T), ("required_staff", I),
    ),
    "rosters": _schema(
        ("roster_id", L), ("staff_id", L), ("staff_name", S), ("role", S), ("terminal", S),
        ("shift_start", T), ("shift_end", T),
    ),
    "suppliers": _schema(
        ("supplier_id", L), ("supplier_code", S), ("supplier_name", S), ("region", S),
        ("oem_flag", B), ("quality_rating", DecimalType(3, 1)), ("on_time_rating", DecimalType(3, 1)),
    ),
    "contracts": _schema(
        ("contract_id", L), ("supplier_id", L), ("contract_code", S), ("start_date", D),
        ("end_date", D), ("currency", S), ("discount_pct", DecimalType(5, 2)),
        ("warranty_months", I), ("pbth_flag", B), ("remarks", S),
    ),
    "parts": _schema(
        ("part_id", L), ("part_number", S), ("description", S), ("ata_chapter", S),
        ("aircraft_family", S), ("repairable_flag", B), ("uom", S),
    ),
    "contract_prices": _schema(
        ("contract_price_id", L), ("contract_id", L), ("part_id", L), ("effective_from", D),
        ("effective_to", D), ("unit_price", DecimalType(14, 4)), ("currency", S),
    ),
    "part_usage_monthly": _schema(
        ("part_id", L), ("aircraft_family", S), ("year_month", D),
        ("flight_hours", DecimalType(12, 1)), ("flight_cycles", DecimalType(12, 1)), ("removals", I),
    ),
    "lcc_scenarios": _schema(
        ("scenario_id", L), ("scenario_name", S), ("part_id", L), ("supplier_id", L),
        ("horizon_years", I), ("discount_rate", DecimalType(5, 4)), ("annual_fh", DecimalType(10, 1)),
        ("fh_per_failure", DecimalType(10, 1)), ("base_unit_price", DecimalType(14, 4)),
        ("annual_esc_pct", DecimalType(5, 2)), ("interrupt_cost_per_event", DecimalType(14, 4)),
    ),
}

MART_TABLES = list(SCHEMAS)

# Incoming tables that have jobs of their own and are not part of the mart load.
SCHEMAS |= {
    "flight_notices": _schema(
        ("notice_id", L), ("flight_number", S), ("op_date", D), ("delay_minutes", I), ("status_code", S),
        ("part_id", L), ("root_cause", S), ("issued_at", T), ("issued_by", S),
    ),
    "baggage_reports": _schema(
        ("report_id", L), ("flight_id", L), ("report_type", S), ("total_bags", I), ("transfer_bags", I),
        ("local_bags", I), ("bag_tag", S), ("status", S), ("cause_code", S), ("created_at", T), ("closed_at", T),
    ),
    "po_lines": _schema(
        ("po_line_id", L), ("po_id", L), ("po_number", S), ("supplier_id", L), ("po_date", D), ("contract_id", L),
        ("status", S), ("payment_terms", S), ("line_no", I), ("part_id", L), ("quantity", DecimalType(12, 2)),
        ("unit_price", DecimalType(14, 4)), ("currency", S), ("promised_date", D), ("delivered_date", D),
    ),
    "price_sheets": _schema(
        ("sheet_row_id", L), ("contract_code", S), ("supplier_code", S), ("part_number", S), ("start_date", D),
        ("end_date", D), ("currency", S), ("effective_from", D), ("effective_to", D), ("unit_price", DecimalType(14, 4)),
    ),
}

# Values of columns that a load leaves out; an explicit NULL stays NULL.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {"contracts": {"pbth_flag": False}}
# Columns that loads add to stored rows: who loaded them, and when.
STAMP_COLUMNS = _schema(("loaded_by", S), ("loaded_at", T))

# Columns that must not be NULL.  Tables not listed require their first column.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "flight_changes": ["flight_id", "flight_number", "op_date", "airline_code", "origin",
                       "destination", "change_ts", "seq"],
    "suppliers": ["supplier_id", "supplier_code", "supplier_name"],
    "parts": ["part_id", "part_number"],
    "contracts": ["contract_id", "contract_code", "start_date", "currency"],
    "contract_prices": ["contract_price_id", "effective_from", "currency"],
    "part_usage_monthly": ["part_id", "year_month"],
}

# Character limits of the mart's VARCHAR columns, by column name; strings not
# listed are unlimited.
LENGTH_LIMITS: dict[str, int] = {
    "flight_number": 10, "origin": 10, "destination": 10, "gate": 10, "stand": 10,
    "airline_code": 5, "terminal_code": 5, "terminal": 5,
    "status_code": 20, "bag_tag": 20, "scan_type": 20, "supplier_code": 20, "region": 20,
    "aircraft_family": 20,
    "changed_by": 50, "event_type": 50, "location": 50, "scenario_name": 50,
    "role": 30, "workgroup": 30, "source": 30, "contract_code": 30,
    "staff_name": 100, "supplier_name": 100,
    "part_number": 40,
    "description": 200,
    "currency": 3,
}

# Primary keys, by table.  baggage_scans has none.
PRIMARY_KEYS: dict[str, list[str]] = {
    "flights": ["flight_id"],
    "flight_changes": ["seq"],
    "turnaround_events": ["event_id"],
    "task_requirements": ["req_id"],
    "rosters": ["roster_id"],
    "suppliers": ["supplier_id"],
    "contracts": ["contract_id"],
    "parts": ["part_id"],
    "contract_prices": ["contract_price_id"],
    "part_usage_monthly": ["part_id", "year_month"],
    "lcc_scenarios": ["scenario_id"],
}

UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "suppliers": [["supplier_code"]],
    "contracts": [["contract_code"]],
    "parts": [["part_number"]],
    "lcc_scenarios": [["scenario_name"]],
}

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("flight_changes", "flight_id", "flights", "flight_id"),
    ("turnaround_events", "flight_id", "flights", "flight_id"),
    ("baggage_scans", "flight_id", "flights", "flight_id"),
    ("task_requirements", "flight_id", "flights", "flight_id"),
    ("contracts", "supplier_id", "suppliers", "supplier_id"),
    ("lcc_scenarios", "supplier_id", "suppliers", "supplier_id"),
    ("contract_prices", "contract_id", "contracts", "contract_id"),
    ("contract_prices", "part_id", "parts", "part_id"),
    ("part_usage_monthly", "part_id", "parts", "part_id"),
    ("lcc_scenarios", "part_id", "parts", "part_id"),
]

# The stored stability fact and its declared schema.
FACT_TABLE = "fact_flight_stability"
FACT_SCHEMA = StructType([
    StructField("flight_id", L, False),
    StructField("op_date", D, True),
    StructField("flight_number", S, True),
    StructField("airline_code", S, True),
    StructField("etd_change_count", I, False),
    StructField("total_etd_shift_min", DoubleType(), False),
    StructField("stability_score", DoubleType(), False),
])
FACT_PRIMARY_KEY = ["op_date", "flight_number"]


def required_columns(table: str) -> list[str]:
    """Columns of `table` that must not be NULL."""
    return REQUIRED_COLUMNS.get(table, [SCHEMAS[table].fieldNames()[0]])


def length_limits(table: str) -> dict[str, int]:
    """Limited string columns of `table` and their limits."""
    return {
        f.name: LENGTH_LIMITS[f.name]
        for f in SCHEMAS[table].fields
        if isinstance(f.dataType, StringType) and f.name in LENGTH_LIMITS
    }
