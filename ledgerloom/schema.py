"""Payroll configuration: column names, table schemas and the cleaning vocabulary.

Every operator in the package takes column names as parameters; this module is the one place
that binds them to the payroll warehouse.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landing metadata carried by every extract row.
SRC_FILE = "src_file"
SRC_LINE = "src_line"
RECEIVED_AT = "received_at"
LANDING_COLUMNS = [SRC_FILE, SRC_LINE, RECEIVED_AT]

# The 16 payload columns of an extract, in file order.
PAYLOAD_COLUMNS = [
    "fiscal_year",
    "last_name",
    "first_name",
    "mid_init",
    "agency_name",
    "agency_start_date",
    "borough",
    "title_description",
    "leave_status",
    "base_salary",
    "pay_basis",
    "regular_hours",
    "regular_gross_paid",
    "ot_hours",
    "total_ot_paid",
    "total_other_pay",
]

# CSV header of an extract file -> payload column name.
CSV_HEADERS = {
    "Fiscal Year": "fiscal_year",
    "Last Name": "last_name",
    "First Name": "first_name",
    "Mid Init": "mid_init",
    "Agency Name": "agency_name",
    "Agency Start Date": "agency_start_date",
    "Work Location Borough": "borough",
    "Title Description": "title_description",
    "Leave Status as of June 30": "leave_status",
    "Base Salary": "base_salary",
    "Pay Basis": "pay_basis",
    "Regular Hours": "regular_hours",
    "Regular Gross Paid": "regular_gross_paid",
    "OT Hours": "ot_hours",
    "Total OT Paid": "total_ot_paid",
    "Total Other Pay": "total_other_pay",
}

# Cell values that mean "missing" in an extract, matched exactly and case-sensitively.
# These are the default missing-value markers of the common CSV tooling the extracts come from.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

MONEY_COLUMNS = ["base_salary", "regular_gross_paid", "total_ot_paid", "total_other_pay"]
HOURS_COLUMNS = ["regular_hours", "ot_hours"]
# Text columns whose missing values become UNKNOWN during cleaning.
FILLED_TEXT_COLUMNS = ["borough", "last_name", "first_name", "title_description"]
UNKNOWN = "Unknown"
# Category columns whose cardinality the profile reports.
CATEGORY_COLUMNS = [
    "agency_name",
    "borough",
    "title_description",
    "leave_status",
    "pay_basis",
    "fiscal_year",
]
EMPLOYEE_KEY = ["last_name", "first_name", "agency_start_date"]

# Base salaries below this are dropped by cleaning.
MIN_BASE_SALARY = 1

# Money is exact: cents in a decimal wide enough for any payroll line.
MONEY_TYPE = T.DecimalType(18, 2)
COMPENSATION_TYPE = T.DecimalType(20, 2)

RAW_SCHEMA = T.StructType(
    [
        T.StructField(SRC_FILE, T.StringType()),
        T.StructField(SRC_LINE, T.LongType()),
        T.StructField(RECEIVED_AT, T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in PAYLOAD_COLUMNS]
)

# The 15 fields that identify a cleaned record (the payload minus the middle initial).
RECORD_FIELDS = [c for c in PAYLOAD_COLUMNS if c != "mid_init"]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("agency_name", T.StringType()),
        T.StructField("agency_start_date", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("title_description", T.StringType()),
        T.StructField("leave_status", T.StringType()),
        T.StructField("base_salary", MONEY_TYPE),
        T.StructField("pay_basis", T.StringType()),
        T.StructField("regular_hours", T.DoubleType()),
        T.StructField("regular_gross_paid", MONEY_TYPE),
        T.StructField("ot_hours", T.DoubleType()),
        T.StructField("total_ot_paid", MONEY_TYPE),
        T.StructField("total_other_pay", MONEY_TYPE),
        T.StructField("total_compensation", COMPENSATION_TYPE),
        T.StructField("has_overtime", T.BooleanType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]


class Dimension:
    """A dimension table: its name, surrogate id column and natural key columns."""

    def __init__(self, name: str, table: str, id_column: str, key: list[str]):
        self.name = name
        self.table = table
        self.id_column = id_column
        self.key = key

    def __repr__(self) -> str:
        return f"Dimension({self.name!r})"


AGENCY = Dimension("agency", "dim_agency", "agency_id", ["agency_name"])
TITLE = Dimension("title", "dim_title", "title_id", ["title_description"])
LOCATION = Dimension("location", "dim_location", "location_id", ["borough"])
TIME = Dimension("time", "dim_time", "time_id", ["fiscal_year"])
EMPLOYEE = Dimension("employee", "dim_employee", "employee_id", EMPLOYEE_KEY)

# Single-column dimensions, in the order reports and merges list them.
MEMBER_DIMENSIONS = [AGENCY, TITLE, LOCATION, TIME]
DIMENSIONS = [AGENCY, TITLE, LOCATION, TIME, EMPLOYEE]

DIMENSION_SCHEMAS = {
    "dim_agency": T.StructType(
        [T.StructField("agency_id", T.LongType()), T.StructField("agency_name", T.StringType())]
    ),
    "dim_title": T.StructType(
        [T.StructField("title_id", T.LongType()), T.StructField("title_description", T.StringType())]
    ),
    "dim_location": T.StructType(
        [T.StructField("location_id", T.LongType()), T.StructField("borough", T.StringType())]
    ),
    "dim_time": T.StructType(
        [T.StructField("time_id", T.LongType()), T.StructField("fiscal_year", T.IntegerType())]
    ),
    "dim_employee": T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("agency_start_date", T.DateType()),
        ]
    ),
}

FACT_SCHEMA = T.StructType(
    [
        T.StructField("payroll_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("agency_id", T.LongType()),
        T.StructField("title_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("base_salary", MONEY_TYPE),
        T.StructField("regular_hours", T.DoubleType()),
        T.StructField("regular_gross_paid", MONEY_TYPE),
        T.StructField("ot_hours", T.DoubleType()),
        T.StructField("total_ot_paid", MONEY_TYPE),
        T.StructField("total_other_pay", MONEY_TYPE),
        T.StructField("pay_basis", T.StringType()),
        T.StructField("leave_status", T.StringType()),
        T.StructField("total_compensation", COMPENSATION_TYPE),
        T.StructField("has_overtime", T.BooleanType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FOREIGN_KEYS = [EMPLOYEE, AGENCY, TITLE, LOCATION, TIME]
# Measures and attributes copied from a cleaned record into the fact.
FACT_MEASURES = FACT_COLUMNS[6:]
# Sort order that numbers fact rows (payroll_id); these columns tell fact rows apart.
PAYROLL_ID_ORDER = [
    "time_id",
    "employee_id",
    "agency_id",
    "title_id",
    "location_id",
    "base_salary",
    "regular_hours",
    "regular_gross_paid",
    "ot_hours",
    "total_ot_paid",
    "total_other_pay",
    "pay_basis",
    "leave_status",
]

WAREHOUSE_TABLES = ["fact_payroll", "dim_agency", "dim_title", "dim_location", "dim_time", "dim_employee"]
LOADED_EXTRACTS_SCHEMA = T.StructType(
    [
        T.StructField(SRC_FILE, T.StringType()),
        T.StructField(RECEIVED_AT, T.TimestampNTZType()),
        T.StructField("fiscal_year", T.IntegerType()),
    ]
)
TABLE_SCHEMAS = dict(
    DIMENSION_SCHEMAS,
    fact_payroll=FACT_SCHEMA,
    payroll_raw=RAW_SCHEMA,
    staging_payroll=RAW_SCHEMA,
    cleaned_records=CLEAN_SCHEMA,
    loaded_extracts=LOADED_EXTRACTS_SCHEMA,
)
# The key of the member that stands for a missing value, by dimension.
MISSING_MEMBERS = {
    "dim_agency": (None,),
    "dim_title": (UNKNOWN,),
    "dim_location": (UNKNOWN,),
    "dim_time": (None,),
    "dim_employee": (UNKNOWN, UNKNOWN, None),
}

# Longest texts, in characters, that the warehouse tables hold in a relational database.
COLUMN_LIMITS = {
    ("dim_agency", "agency_name"): 255,
    ("dim_title", "title_description"): 255,
    ("dim_location", "borough"): 100,
    ("dim_employee", "last_name"): 100,
    ("dim_employee", "first_name"): 100,
    ("fact_payroll", "pay_basis"): 50,
    ("fact_payroll", "leave_status"): 100,
}

TABLE_IDS = {
    "fact_payroll": "payroll_id",
    "dim_agency": "agency_id",
    "dim_title": "title_id",
    "dim_location": "location_id",
    "dim_time": "time_id",
    "dim_employee": "employee_id",
}
