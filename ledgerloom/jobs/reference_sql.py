"""Reference SQL for the jobs, written for DuckDB over the input tables registered as views.

Each constant states, independently of the Spark code, what the job of the same name returns;
``tests/`` compare the two. The cleaning rules are spelled out once as SQL expressions and
composed into the statements below.
"""

from __future__ import annotations

from ledgerloom.schema import COLUMN_LIMITS, NULL_TOKENS, PAYLOAD_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUM = r"[+-]?(\d+(\.\d*)?|\.\d+)"
_SCI = _NUM + r"([eE][+-]?\d+)?"


def _trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _money_text(x: str) -> str:
    return _trim_ws(f"translate({x}, '$,', '')")


def _is_money(x: str) -> str:
    return f"regexp_full_match({_money_text(x)}, '{_SCI}')"


def _money(x: str) -> str:
    zero = rf"regexp_full_match({_money_text(x)}, '[+-]?(0+(\.0*)?|\.0+)([eE][+-]?\d+)?')"
    return (
        f"(CASE WHEN {zero} THEN CAST(0 AS DECIMAL(18,2)) "
        f"WHEN {_is_money(x)} THEN TRY_CAST({_money_text(x)} AS DECIMAL(18,2)) END)"
    )


def _hours(x: str) -> str:
    t = _trim_ws(x)
    return f"(coalesce(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END, 0.0) + 0.0)"


def _year(x: str) -> str:
    t = _trim_ws(x)
    return rf"(CASE WHEN regexp_full_match({t}, '[+-]?\d+(\.0)?') THEN TRY_CAST(regexp_extract({t}, '^([+-]?\d+)', 1) AS INTEGER) END)"


def _date(x: str) -> str:
    d = (
        rf"(CASE WHEN regexp_full_match({x}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN try_strptime({x}, '%m/%d/%Y')::DATE "
        rf"WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime({x}, '%Y-%m-%d')::DATE END)"
    )
    return f"(CASE WHEN {d} BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN {d} END)"


def _canon(x: str) -> str:
    return f"upper(trim({x}, ' '))"


_STAGED_COLS = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in PAYLOAD_COLUMNS)
STAGED_CTE = f"staged AS (SELECT src_file, src_line, received_at, {_STAGED_COLS} FROM payroll_raw)"

_TYPED_COLS = ", ".join(
    [
        f"{_year('fiscal_year')} AS fiscal_year",
        "coalesce(last_name, 'Unknown') AS last_name",
        "coalesce(first_name, 'Unknown') AS first_name",
        "agency_name",
        f"{_date('agency_start_date')} AS agency_start_date",
        "coalesce(borough, 'Unknown') AS borough",
        "coalesce(title_description, 'Unknown') AS title_description",
        "leave_status",
        f"coalesce({_money('base_salary')}, 0) AS base_salary",
        "pay_basis",
        f"{_hours('regular_hours')} AS regular_hours",
        f"coalesce({_money('regular_gross_paid')}, 0) AS regular_gross_paid",
        f"{_hours('ot_hours')} AS ot_hours",
        f"coalesce({_money('total_ot_paid')}, 0) AS total_ot_paid",
        f"coalesce({_money('total_other_pay')}, 0) AS total_other_pay",
    ]
)
_RECORD = (
    "fiscal_year, last_name, first_name, agency_name, agency_start_date, borough, title_description, "
    "leave_status, base_salary, pay_basis, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay"
)
CLEAN_CTES = (
    f"{STAGED_CTE}, typed AS (SELECT src_file, src_line, received_at, base_salary AS raw_salary, {_TYPED_COLS} FROM staged), "
    f"distinct_records AS (SELECT DISTINCT {_RECORD} FROM typed), "
    f"clean AS (SELECT {_RECORD}, CAST(base_salary + total_ot_paid + total_other_pay AS DECIMAL(20,2)) AS total_compensation, "
    "ot_hours > 0 AS has_overtime FROM distinct_records WHERE base_salary >= 1)"
)

STAGE_RAW_EXTRACTS = f"WITH {STAGED_CTE} SELECT * FROM staged"
CLEAN_RECORDS = f"WITH {CLEAN_CTES} SELECT * FROM clean"


def _dim_sql(id_col: str, cols: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols)
    sel = ", ".join(cols)
    return f"SELECT row_number() OVER (ORDER BY {order}) AS {id_col}, {sel} FROM (SELECT DISTINCT {sel} FROM clean)"


DIM_CTES = (
    f"{CLEAN_CTES}, "
    f"d_agency AS ({_dim_sql('agency_id', ['agency_name'])}), "
    f"d_title AS ({_dim_sql('title_id', ['title_description'])}), "
    f"d_location AS ({_dim_sql('location_id', ['borough'])}), "
    f"d_time AS ({_dim_sql('time_id', ['fiscal_year'])}), "
    f"d_employee AS ({_dim_sql('employee_id', ['last_name', 'first_name', 'agency_start_date'])})"
)
BUILD_DIM_AGENCY = f"WITH {DIM_CTES} SELECT * FROM d_agency"
BUILD_DIM_TITLE = f"WITH {DIM_CTES} SELECT * FROM d_title"
BUILD_DIM_LOCATION = f"WITH {DIM_CTES} SELECT * FROM d_location"
BUILD_DIM_TIME = f"WITH {DIM_CTES} SELECT * FROM d_time"
BUILD_DIM_EMPLOYEE = f"WITH {DIM_CTES} SELECT * FROM d_employee"

_MEASURES = (
    "base_salary, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay, "
    "pay_basis, leave_status, total_compensation, has_overtime"
)
_ID_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in [
        "time_id", "employee_id", "agency_id", "title_id", "location_id", "base_salary", "regular_hours",
        "regular_gross_paid", "ot_hours", "total_ot_paid", "total_other_pay", "pay_basis", "leave_status",
    ]
)


def _keyed(src: str, agency: str, title: str, location: str, time: str, employee: str) -> str:
    """Clean rows of ``src`` with the five ids looked up (smallest id when a key repeats)."""
    return (
        f"SELECT (SELECT min(e.employee_id) FROM {employee} e WHERE e.last_name IS NOT DISTINCT FROM c.last_name "
        "AND e.first_name IS NOT DISTINCT FROM c.first_name AND e.agency_start_date IS NOT DISTINCT FROM c.agency_start_date) AS employee_id, "
        f"(SELECT min(a.agency_id) FROM {agency} a WHERE a.agency_name IS NOT DISTINCT FROM c.agency_name) AS agency_id, "
        f"(SELECT min(t.title_id) FROM {title} t WHERE t.title_description IS NOT DISTINCT FROM c.title_description) AS title_id, "
        f"(SELECT min(l.location_id) FROM {location} l WHERE l.borough IS NOT DISTINCT FROM c.borough) AS location_id, "
        f"(SELECT min(y.time_id) FROM {time} y WHERE y.fiscal_year IS NOT DISTINCT FROM c.fiscal_year) AS time_id, "
        f"{_MEASURES} FROM {src} c"
    )


FACT_CTES = (
    f"{DIM_CTES}, keyed AS ({_keyed('clean', 'd_agency', 'd_title', 'd_location', 'd_time', 'd_employee')}), "
    f"fact AS (SELECT row_number() OVER (ORDER BY {_ID_ORDER}) AS payroll_id, employee_id, agency_id, title_id, "
    f"location_id, time_id, {_MEASURES} FROM keyed)"
)
ASSIGN_PAYROLL_IDS = f"WITH {FACT_CTES} SELECT * FROM fact"
LOAD_FACT_PAYROLL = ASSIGN_PAYROLL_IDS
BUILD_WAREHOUSE = (
    f"WITH {FACT_CTES} "
    "SELECT 'staging_payroll' AS table_name, count(*) AS row_count FROM payroll_raw "
    "UNION ALL SELECT 'dim_agency', count(*) FROM d_agency UNION ALL SELECT 'dim_title', count(*) FROM d_title "
    "UNION ALL SELECT 'dim_location', count(*) FROM d_location UNION ALL SELECT 'dim_time', count(*) FROM d_time "
    "UNION ALL SELECT 'dim_employee', count(*) FROM d_employee UNION ALL SELECT 'fact_payroll', count(*) FROM fact"
)
LOAD_DIMENSIONS = (
    f"WITH {DIM_CTES} "
    "SELECT 'dim_agency' AS table_name, count(*) AS row_count FROM d_agency UNION ALL SELECT 'dim_title', count(*) FROM d_title "
    "UNION ALL SELECT 'dim_location', count(*) FROM d_location UNION ALL SELECT 'dim_time', count(*) FROM d_time "
    "UNION ALL SELECT 'dim_employee', count(*) FROM d_employee"
)

# --- incremental loads against the existing warehouse -----------------------------------------


def _added(table: str, id_col: str, cols: list[str], existing: str) -> str:
    sel = ", ".join(cols)
    match = " AND ".join(f"x.{c} IS NOT DISTINCT FROM n.{c}" for c in cols)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols)
    return (
        f"SELECT (SELECT coalesce(max({id_col}), 0) FROM {existing}) + row_number() OVER (ORDER BY {order}) AS {id_col}, {sel} "
        f"FROM (SELECT DISTINCT {sel} FROM clean) n WHERE NOT EXISTS (SELECT 1 FROM {existing} x WHERE {match})"
    )


MERGE_CTES = (
    f"{CLEAN_CTES}, "
    f"m_agency AS (SELECT agency_id, agency_name FROM dim_agency UNION ALL {_added('dim_agency', 'agency_id', ['agency_name'], 'dim_agency')}), "
    f"m_title AS (SELECT title_id, title_description FROM dim_title UNION ALL {_added('dim_title', 'title_id', ['title_description'], 'dim_title')}), "
    f"m_location AS (SELECT location_id, borough FROM dim_location UNION ALL {_added('dim_location', 'location_id', ['borough'], 'dim_location')}), "
    f"m_time AS (SELECT time_id, fiscal_year FROM dim_time UNION ALL {_added('dim_time', 'time_id', ['fiscal_year'], 'dim_time')}), "
    "m_employee AS (SELECT employee_id, last_name, first_name, agency_start_date FROM dim_employee UNION ALL "
    f"{_added('dim_employee', 'employee_id', ['last_name', 'first_name', 'agency_start_date'], 'dim_employee')})"
)
MERGE_DIMENSION_MEMBERS = (
    f"WITH {MERGE_CTES} "
    "SELECT 'agency' AS dimension, agency_id AS member_id, agency_name AS member FROM m_agency "
    "UNION ALL SELECT 'title', title_id, title_description FROM m_title "
    "UNION ALL SELECT 'location', location_id, borough FROM m_location "
    "UNION ALL SELECT 'time', time_id, CAST(fiscal_year AS VARCHAR) FROM m_time"
)
UPSERT_DIM_EMPLOYEE = f"WITH {MERGE_CTES} SELECT * FROM m_employee"


def _new_members(name: str, col: str, dim: str) -> str:
    return (
        f"SELECT '{name}' AS dimension, CAST({col} AS VARCHAR) AS member, count(*) AS rows FROM clean c "
        f"WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{col} IS NOT DISTINCT FROM c.{col}) GROUP BY {col}"
    )


NEW_DIMENSION_MEMBERS = (
    f"WITH {CLEAN_CTES} "
    + " UNION ALL ".join(
        [
            _new_members("agency", "agency_name", "dim_agency"),
            _new_members("title", "title_description", "dim_title"),
            _new_members("location", "borough", "dim_location"),
            _new_members("time", "fiscal_year", "dim_time"),
        ]
    )
)

_INCREMENT_CTES = (
    f"{MERGE_CTES}, inc_keyed AS ({_keyed('clean', 'm_agency', 'm_title', 'm_location', 'm_time', 'm_employee')}), "
    f"increment AS (SELECT (SELECT coalesce(max(payroll_id), 0) FROM fact_payroll) + row_number() OVER (ORDER BY {_ID_ORDER}) AS payroll_id, "
    f"employee_id, agency_id, title_id, location_id, time_id, {_MEASURES} FROM inc_keyed)"
)
APPEND_FACT_INCREMENT = f"WITH {_INCREMENT_CTES} SELECT * FROM increment"

_RELOAD_YEAR = "(SELECT max(fiscal_year) FROM dim_time)"
RELOAD_FISCAL_YEAR = (
    f"WITH {MERGE_CTES}, "
    f"year_clean AS (SELECT * FROM clean WHERE fiscal_year = {_RELOAD_YEAR}), "
    f"y_keyed AS ({_keyed('year_clean', 'm_agency', 'm_title', 'm_location', 'm_time', 'm_employee')}), "
    f"y_rows AS (SELECT (SELECT coalesce(max(payroll_id), 0) FROM fact_payroll) + row_number() OVER (ORDER BY {_ID_ORDER}) AS payroll_id, "
    f"employee_id, agency_id, title_id, location_id, time_id, {_MEASURES} FROM y_keyed) "
    "SELECT * FROM fact_payroll WHERE time_id IS NULL OR time_id NOT IN "
    f"(SELECT time_id FROM m_time WHERE fiscal_year = {_RELOAD_YEAR}) UNION ALL SELECT * FROM y_rows"
)

# --- cleaning accounts ---------------------------------------------------------------------------

RECONCILE_LOAD_COUNTS = (
    f"WITH {CLEAN_CTES}, t AS (SELECT (SELECT count(*) FROM payroll_raw) AS raw, "
    "(SELECT count(*) FROM distinct_records) AS d, (SELECT count(*) FROM distinct_records WHERE base_salary < 1) AS b) "
    "SELECT 'raw' AS stage, raw AS rows FROM t UNION ALL SELECT 'distinct_records', d FROM t "
    "UNION ALL SELECT 'duplicates_removed', raw - d FROM t UNION ALL SELECT 'below_min_salary', b FROM t "
    "UNION ALL SELECT 'clean', d - b FROM t"
)
REJECTED_PAYROLL_ROWS = (
    f"WITH {CLEAN_CTES}, r AS (SELECT *, CASE WHEN raw_salary IS NULL THEN 'base_salary_missing' "
    f"WHEN {_money('raw_salary')} IS NULL THEN 'base_salary_unparseable' "
    "WHEN base_salary < 1 THEN 'base_salary_below_1' END AS reason FROM typed), "
    f"ok AS (SELECT *, row_number() OVER (PARTITION BY {_RECORD} ORDER BY received_at, src_file, src_line) AS rn "
    "FROM r WHERE reason IS NULL) "
    "SELECT src_file, src_line, received_at, reason FROM r WHERE reason IS NOT NULL "
    "UNION ALL SELECT src_file, src_line, received_at, 'duplicate' FROM ok WHERE rn > 1"
)

# --- profiles ------------------------------------------------------------------------------------

PROFILE_SHAPE = f"WITH {STAGED_CTE} SELECT count(*) AS rows, CAST(16 AS INTEGER) AS columns FROM staged"


_INT = r"[+-]?\d+"


def _type_of(c: str) -> str:
    t = _trim_ws(c)

    def ok(cond: str) -> str:
        return f"coalesce(bool_and({t} IS NULL OR ({cond})), true)"

    is_int = f"regexp_full_match({t}, '{_INT}')"
    return (
        f"SELECT '{c}' AS column_name, CASE WHEN count({t}) = 0 THEN 'string' "
        f"WHEN {ok(f'{is_int} AND TRY_CAST({t} AS INTEGER) IS NOT NULL')} THEN 'int' "
        f"WHEN {ok(f'{is_int} AND TRY_CAST({t} AS BIGINT) IS NOT NULL')} THEN 'bigint' "
        f"WHEN {ok(f'regexp_full_match({t}, {_q(_SCI)})')} THEN 'double' "
        "ELSE 'string' END AS inferred_type FROM staged"
    )


def _q(text: str) -> str:
    return "'" + text + "'"


PROFILE_TYPES = f"WITH {STAGED_CTE} " + " UNION ALL ".join(_type_of(c) for c in PAYLOAD_COLUMNS)

_PCT = "CASE WHEN count(*) > 0 THEN CAST(((2000 * count_if({c} IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10 END"
PROFILE_NULLS = f"WITH {STAGED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, {_PCT.format(c=c)} AS null_pct FROM staged"
    for c in PAYLOAD_COLUMNS
)
_ALL_PAYLOAD = ", ".join(PAYLOAD_COLUMNS)
PROFILE_DUPLICATES = (
    f"WITH {STAGED_CTE} SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows "
    f"FROM (SELECT count(*) AS n FROM staged GROUP BY {_ALL_PAYLOAD})"
)
PROFILE_PARSE_QUALITY = (
    f"WITH {STAGED_CTE} SELECT 'base_salary' AS column_name, "
    f"CAST(count_if({_is_money('base_salary')}) AS BIGINT) AS valid, "
    f"CAST(count_if(base_salary IS NOT NULL AND NOT {_is_money('base_salary')}) AS BIGINT) AS bad, "
    "CAST(count_if(base_salary IS NULL) AS BIGINT) AS nulls FROM staged"
)
PROFILE_NUMERIC = (
    f"WITH {STAGED_CTE}, v AS (SELECT {_money('base_salary')} AS v FROM staged), "
    "s AS (SELECT CAST(sum(v * 100) AS HUGEINT) AS cents, count(v) AS n, min(v) AS lo, max(v) AS hi FROM v) "
    "SELECT CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DOUBLE) / 100 ELSE 0.0 END AS avg_value, "
    "lo AS min_value, hi AS max_value FROM s"
)
_CATS = ["agency_name", "borough", "title_description", "leave_status", "pay_basis", "fiscal_year"]
PROFILE_CARDINALITY = f"WITH {STAGED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM staged" for c in _CATS
)
PROFILE_BY_FISCAL_YEAR = (
    f"WITH {STAGED_CTE} SELECT fiscal_year, count(*) AS rows, "
    f"CAST(count_if({_is_money('base_salary')}) AS BIGINT) AS salary_valid, "
    f"CAST(count_if(base_salary IS NOT NULL AND NOT {_is_money('base_salary')}) AS BIGINT) AS salary_bad, "
    "CAST(count_if(base_salary IS NULL) AS BIGINT) AS salary_null FROM staged GROUP BY fiscal_year"
)
PARSE_MONEY_VALUES = (
    f"WITH {STAGED_CTE}, t AS (SELECT base_salary AS x FROM staged UNION ALL SELECT regular_gross_paid FROM staged "
    "UNION ALL SELECT total_ot_paid FROM staged UNION ALL SELECT total_other_pay FROM staged) "
    f"SELECT x AS raw_text, {_money('x')} AS amount, count(*) AS rows FROM t WHERE x IS NOT NULL GROUP BY x"
)
PARSE_START_DATES = (
    f"WITH {STAGED_CTE} SELECT agency_start_date AS raw_text, {_date('agency_start_date')} AS start_date, count(*) AS rows "
    "FROM staged WHERE agency_start_date IS NOT NULL GROUP BY agency_start_date"
)
SPELLING_VARIANT_GROUPS = f"WITH {STAGED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_canon(c)} AS canonical, count(DISTINCT {c}) AS spellings, count(*) AS rows "
    f"FROM staged WHERE {c} IS NOT NULL GROUP BY {_canon(c)}"
    for c in ["agency_name", "borough", "title_description", "pay_basis"]
)
LATE_EXTRACTS = (
    f"WITH a AS (SELECT src_file, received_at, count(*) AS rows, max({_year('fiscal_year')}) AS fiscal_year "
    "FROM payroll_raw GROUP BY src_file, received_at), "
    "l AS (SELECT *, CAST(floor(date_diff('microsecond', make_timestamp(fiscal_year, 7, 1, 0, 0, 0), received_at) / 86400000000) AS BIGINT) AS lateness_days FROM a) "
    "SELECT src_file, received_at, rows, fiscal_year, lateness_days, coalesce(lateness_days > 365, false) AS is_late FROM l"
)

# --- warehouse audits and reports ----------------------------------------------------------------

_FK = [
    ("employee_id", "dim_employee"),
    ("agency_id", "dim_agency"),
    ("title_id", "dim_title"),
    ("location_id", "dim_location"),
    ("time_id", "dim_time"),
]
AUDIT_FOREIGN_KEYS = " UNION ALL ".join(
    f"SELECT '{k}' AS fact_column, '{d}' AS dimension, CAST(count_if(f.{k} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(count_if(f.{k} IS NOT NULL AND f.{k} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL)) AS BIGINT) AS orphan_rows, "
    f"(SELECT count(DISTINCT {k}) FROM fact_payroll WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL)) AS orphan_keys "
    "FROM fact_payroll f"
    for k, d in _FK
)
_PK = [
    ("fact_payroll", "payroll_id"),
    ("dim_agency", "agency_id"),
    ("dim_title", "title_id"),
    ("dim_location", "location_id"),
    ("dim_time", "time_id"),
    ("dim_employee", "employee_id"),
]
AUDIT_PRIMARY_KEYS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS id_column, count(*) AS rows, CAST(count_if({k} IS NULL) AS BIGINT) AS null_ids, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS duplicate_ids, "
    f"count(*) - count_if({k} IS NULL) - count(DISTINCT {k}) AS surplus_rows FROM {t}"
    for t, k in _PK
)
ORPHAN_FACT_ROWS = " UNION ALL ".join(
    f"SELECT payroll_id, '{k}' AS key_column, {k} AS key_value FROM fact_payroll "
    f"WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL)"
    for k, d in _FK
)
_CONTENT = (
    "employee_id, agency_id, title_id, location_id, time_id, base_salary, regular_hours, regular_gross_paid, ot_hours, "
    "total_ot_paid, total_other_pay, pay_basis, leave_status, total_compensation, has_overtime"
)
FACT_REPEAT_GROUPS = (
    f"SELECT min(payroll_id) AS first_payroll_id, count(*) AS copies FROM fact_payroll GROUP BY {_CONTENT} HAVING count(*) > 1"
)
DEDUPE_FACT_PAYROLL = (
    f"SELECT min(payroll_id) AS payroll_id, {_CONTENT} FROM fact_payroll GROUP BY {_CONTENT}"
)
LAYOUT_FACT_PAYROLL = "SELECT * FROM fact_payroll"
DENORMALIZE_PAYROLL = (
    "SELECT f.payroll_id, t.fiscal_year, a.agency_name, ti.title_description, l.borough, e.last_name, e.first_name, "
    "e.agency_start_date, f.base_salary, f.regular_hours, f.regular_gross_paid, f.ot_hours, f.total_ot_paid, "
    "f.total_other_pay, f.pay_basis, f.leave_status, f.total_compensation, f.has_overtime FROM fact_payroll f "
    "LEFT JOIN dim_time t ON f.time_id = t.time_id LEFT JOIN dim_agency a ON f.agency_id = a.agency_id "
    "LEFT JOIN dim_title ti ON f.title_id = ti.title_id LEFT JOIN dim_location l ON f.location_id = l.location_id "
    "LEFT JOIN dim_employee e ON f.employee_id = e.employee_id"
)
LOAD_SUMMARY = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t, _ in _PK)
PUBLISH_WAREHOUSE_SNAPSHOT = LOAD_SUMMARY

_PAY = "f.regular_gross_paid + f.total_ot_paid + f.total_other_pay"
YEARLY_PAYROLL_TREND = (
    f"SELECT d.fiscal_year, CAST(sum({_PAY}) AS DOUBLE) AS yearly_payroll FROM fact_payroll f "
    "JOIN dim_time d ON f.time_id = d.time_id GROUP BY d.fiscal_year ORDER BY d.fiscal_year"
)


def _agency_total(measure: str, name: str, limit: str = "LIMIT 10") -> str:
    return (
        f"SELECT {_canon('a.agency_name')} AS cleaned_agency, CAST(sum(f.{measure}) AS DOUBLE) AS {name} FROM fact_payroll f "
        f"JOIN dim_agency a ON f.agency_id = a.agency_id GROUP BY 1 ORDER BY {name} DESC, cleaned_agency ASC NULLS LAST {limit}"
    )


TOP_AGENCIES = _agency_total("regular_gross_paid", "total_salary")
TOP_OVERTIME_AGENCIES = _agency_total("total_ot_paid", "overtime_cost")
PAYROLL_BY_BOROUGH = (
    f"SELECT {_canon('l.borough')} AS cleaned_borough, CAST(sum(f.regular_gross_paid) AS DOUBLE) AS total_salary "
    "FROM fact_payroll f JOIN dim_location l ON f.location_id = l.location_id GROUP BY 1 ORDER BY total_salary DESC"
)
TOP_TITLES = (
    f"SELECT {_canon('t.title_description')} AS cleaned_title, CAST(sum(f.base_salary) AS DOUBLE) / count(f.base_salary) AS avg_salary "
    "FROM fact_payroll f JOIN dim_title t ON f.title_id = t.title_id GROUP BY 1 "
    "ORDER BY avg_salary DESC, cleaned_title ASC NULLS LAST LIMIT 10"
)
SALARY_BY_PAY_BASIS = (
    f"SELECT {_canon('pay_basis')} AS cleaned_basis, CAST(sum(base_salary) AS DOUBLE) / count(base_salary) AS average_salary "
    "FROM fact_payroll GROUP BY 1 ORDER BY average_salary DESC"
)
BOROUGH_YEAR_TOTALS = (
    f"SELECT d.fiscal_year, {_canon('l.borough')} AS cleaned_borough, CAST(sum(f.regular_gross_paid) AS DOUBLE) AS total_salary "
    "FROM fact_payroll f JOIN dim_time d ON f.time_id = d.time_id JOIN dim_location l ON f.location_id = l.location_id "
    "GROUP BY 1, 2"
)
AGENCY_YEAR_PAYROLL = (
    f"SELECT d.fiscal_year, {_canon('a.agency_name')} AS cleaned_agency, count(*) AS rows, "
    "CAST(sum(f.regular_gross_paid) AS DOUBLE) AS regular_gross, CAST(sum(f.total_ot_paid) AS DOUBLE) AS overtime, "
    "CAST(sum(f.total_other_pay) AS DOUBLE) AS other_pay FROM fact_payroll f JOIN dim_agency a ON f.agency_id = a.agency_id "
    "JOIN dim_time d ON f.time_id = d.time_id GROUP BY 1, 2"
)
TOP_AGENCIES_PER_YEAR = (
    f"WITH g AS (SELECT d.fiscal_year, {_canon('a.agency_name')} AS cleaned_agency, sum(f.regular_gross_paid) AS total "
    "FROM fact_payroll f JOIN dim_agency a ON f.agency_id = a.agency_id JOIN dim_time d ON f.time_id = d.time_id GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY total DESC, cleaned_agency ASC NULLS LAST) AS rank FROM g) "
    "SELECT fiscal_year, CAST(rank AS INTEGER) AS rank, cleaned_agency, CAST(total AS DOUBLE) AS total_salary FROM r WHERE rank <= 10"
)
EMPLOYEE_YEAR_COMPENSATION = (
    "SELECT f.employee_id, d.fiscal_year, count(*) AS rows, CAST(sum(f.total_compensation) AS DOUBLE) AS total_compensation, "
    "CAST(sum(f.total_ot_paid) AS DOUBLE) AS overtime_paid FROM fact_payroll f JOIN dim_time d ON f.time_id = d.time_id GROUP BY 1, 2"
)
OVERTIME_SHARE_BY_AGENCY = (
    f"SELECT {_canon('a.agency_name')} AS cleaned_agency, count(*) AS rows, CAST(count_if(f.has_overtime) AS BIGINT) AS overtime_rows, "
    "count_if(f.has_overtime) / count(*) AS overtime_share, sum(f.ot_hours) AS ot_hours "
    "FROM fact_payroll f JOIN dim_agency a ON f.agency_id = a.agency_id GROUP BY 1"
)


def _label(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} >= 1e9 THEN '$' || printf('%.1f', {v} * 1e-9) || 'B' "
        f"WHEN {v} >= 1e6 THEN '$' || printf('%.1f', {v} * 1e-6) || 'M' "
        f"WHEN {v} >= 1e3 THEN '$' || printf('%.0f', {v} * 1e-3) || 'K' ELSE '$' || printf('%.0f', {v}) END"
    )


YEARLY_PAYROLL_LABELS = (
    f"SELECT fiscal_year, yearly_payroll, {_label('yearly_payroll')} AS label FROM ({YEARLY_PAYROLL_TREND})"
)
REPORT_CURRENCY_LABELS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {g} AS group_value, CAST({v} AS DOUBLE) AS value, {_label(v)} AS label FROM ({sql})"
    for name, g, v, sql in [
        ("top_agencies", "cleaned_agency", "total_salary", TOP_AGENCIES),
        ("payroll_by_borough", "cleaned_borough", "total_salary", PAYROLL_BY_BOROUGH),
        ("top_titles", "cleaned_title", "avg_salary", TOP_TITLES),
        ("top_overtime_agencies", "cleaned_agency", "overtime_cost", TOP_OVERTIME_AGENCIES),
        ("salary_by_pay_basis", "cleaned_basis", "average_salary", SALARY_BY_PAY_BASIS),
    ]
)
# First arrival of every extract line, as the continuous job keeps it.
FIRST_ARRIVAL_ROWS = (
    "SELECT * FROM payroll_raw QUALIFY row_number() OVER (PARTITION BY src_file, src_line ORDER BY received_at) = 1"
)
YEARLY_CLEAN_PAYROLL = (
    f"WITH {CLEAN_CTES} SELECT fiscal_year, count(*) AS rows, "
    "CAST(sum(regular_gross_paid + total_ot_paid + total_other_pay) AS DOUBLE) AS yearly_payroll FROM clean GROUP BY fiscal_year"
)
TITLE_SALARY_BY_PAY_BASIS = (
    f"SELECT {_canon('t.title_description')} AS cleaned_title, {_canon('f.pay_basis')} AS cleaned_basis, count(*) AS rows, "
    "CAST(sum(f.base_salary) AS DOUBLE) / count(f.base_salary) AS avg_salary "
    "FROM fact_payroll f JOIN dim_title t ON f.title_id = t.title_id GROUP BY 1, 2"
)
AGENCY_HEADCOUNT_BY_YEAR = (
    f"SELECT d.fiscal_year, {_canon('a.agency_name')} AS cleaned_agency, count(DISTINCT f.employee_id) AS employees "
    "FROM fact_payroll f JOIN dim_agency a ON f.agency_id = a.agency_id JOIN dim_time d ON f.time_id = d.time_id GROUP BY 1, 2"
)
AGENCY_STAFF_TURNOVER = (
    f"WITH s AS (SELECT DISTINCT d.fiscal_year AS y, {_canon('a.agency_name')} AS a, f.employee_id AS e FROM fact_payroll f "
    "JOIN dim_agency a ON f.agency_id = a.agency_id JOIN dim_time d ON f.time_id = d.time_id "
    "WHERE f.employee_id IS NOT NULL AND d.fiscal_year IS NOT NULL), "
    "years AS (SELECT DISTINCT y FROM s WHERE y - 1 IN (SELECT y FROM s)), "
    "now AS (SELECT * FROM s WHERE y IN (FROM years)), "
    "before AS (SELECT y + 1 AS y, a, e FROM s WHERE y + 1 IN (FROM years)) "
    "SELECT coalesce(n.y, b.y) AS fiscal_year, CASE WHEN n.y IS NULL THEN b.a ELSE n.a END AS cleaned_agency, "
    "count_if(b.y IS NULL) AS joined, count_if(n.y IS NOT NULL AND b.y IS NOT NULL) AS stayed, count_if(n.y IS NULL) AS left_agency "
    "FROM now n FULL JOIN before b ON n.y = b.y AND n.e = b.e AND coalesce(n.a, chr(1)) = coalesce(b.a, chr(1)) GROUP BY 1, 2"
)
_BASIS = _canon("f.pay_basis")
ANNUALIZED_SALARY_BY_TITLE = (
    "WITH r AS (SELECT t.title_description AS title, "
    f"CASE WHEN {_BASIS} IN ('PER ANNUM', 'PRORATED ANNUAL') THEN f.base_salary WHEN {_BASIS} = 'PER HOUR' THEN f.base_salary * 2080 "
    f"WHEN {_BASIS} = 'PER DAY' THEN f.base_salary * 260 END AS rate FROM fact_payroll f JOIN dim_title t ON f.title_id = t.title_id) "
    f"SELECT {_canon('title')} AS cleaned_title, count(rate) AS rows, CAST(sum(rate) AS DOUBLE) / nullif(count(rate), 0) AS annual_salary "
    "FROM r GROUP BY 1"
)
RECONCILE_WAREHOUSE_YEARS = (
    f"WITH {CLEAN_CTES}, b AS (SELECT fiscal_year, 1 AS x, 0 AS w, regular_gross_paid + total_ot_paid + total_other_pay AS pay FROM clean "
    f"UNION ALL SELECT d.fiscal_year, 0, 1, {_PAY} FROM fact_payroll f LEFT JOIN dim_time d ON f.time_id = d.time_id), "
    "g AS (SELECT fiscal_year, sum(x)::BIGINT AS xr, sum(w)::BIGINT AS wr, coalesce(sum(pay) FILTER (x = 1), 0) AS xp, "
    "coalesce(sum(pay) FILTER (w = 1), 0) AS wp FROM b GROUP BY 1) "
    "SELECT fiscal_year, xr AS extract_rows, wr AS warehouse_rows, xp::DOUBLE AS extract_payroll, wp::DOUBLE AS warehouse_payroll, "
    "xr = wr AND xp = wp AS matches FROM g"
)


def _kept(dim: str, id_col: str, same: list[str]) -> str:
    """The fact's id of ``dim`` after merging members that are equal in ``same``."""
    match = " AND ".join(f"{x.format('k')} IS NOT DISTINCT FROM {x.format('m')}" for x in same)
    return (f"coalesce((SELECT min(k.{id_col}) FROM {dim} m JOIN {dim} k ON {match} WHERE m.{id_col} = f.{id_col}), "
            f"f.{id_col}) AS {id_col}")


CONFORM_WAREHOUSE_MEMBERS = (
    "SELECT f.payroll_id, "
    + ", ".join([
        _kept("dim_employee", "employee_id", ["{}.last_name", "{}.first_name", "{}.agency_start_date"]),
        _kept("dim_agency", "agency_id", [_canon("{}.agency_name")]),
        _kept("dim_title", "title_id", [_canon("{}.title_description")]),
        _kept("dim_location", "location_id", [_canon("{}.borough")]),
    ])
    + f", f.time_id, {_MEASURES} FROM fact_payroll f"
)

_RESTORED = (
    f"{CLEAN_CTES}, dated AS (SELECT last_name AS l, first_name AS f, {_canon('agency_name')} AS a, min(agency_start_date) AS d "
    "FROM clean WHERE last_name <> 'Unknown' AND first_name <> 'Unknown' AND agency_start_date IS NOT NULL "
    "GROUP BY ALL HAVING count(DISTINCT agency_start_date) = 1), restored AS (SELECT DISTINCT clean.* "
    "REPLACE (coalesce(agency_start_date, d) AS agency_start_date) FROM clean LEFT JOIN dated "
    f"ON last_name = l AND first_name = f AND {_canon('agency_name')} IS NOT DISTINCT FROM a)"
)
RESTORE_START_DATES = f"WITH {_RESTORED} SELECT * FROM restored"
_JOB = "last_name, first_name, agency_start_date, cleaned_agency, cleaned_title"
EMPLOYEE_JOB_HISTORY = (
    f"WITH {_RESTORED}, y AS (SELECT last_name, first_name, agency_start_date, {_canon('agency_name')} AS cleaned_agency, "
    f"{_canon('title_description')} AS cleaned_title, fiscal_year, sum(regular_gross_paid + total_ot_paid + total_other_pay) AS pay "
    "FROM restored WHERE fiscal_year IS NOT NULL GROUP BY ALL), "
    f"s AS (SELECT *, fiscal_year - 1 IS DISTINCT FROM lag(fiscal_year) OVER (PARTITION BY {_JOB} ORDER BY fiscal_year) AS starts FROM y), "
    f"r AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY {_JOB} ORDER BY fiscal_year) AS run FROM s) "
    f"SELECT {_JOB}, min(fiscal_year) AS from_year, max(fiscal_year) AS to_year, sum(pay)::DOUBLE AS total_paid FROM r GROUP BY {_JOB}, run"
)
PAYROLL_CHANGE_DRIVERS = (
    f"WITH p AS (SELECT fiscal_year AS y, {_canon('agency_name')} AS a, employee_id AS e, sum({_PAY}) AS pay FROM fact_payroll f "
    "JOIN dim_agency USING (agency_id) JOIN dim_time USING (time_id) WHERE fiscal_year IS NOT NULL GROUP BY ALL), "
    "j AS (SELECT coalesce(n.y, b.y + 1) AS y, coalesce(n.a, b.a) AS a, coalesce(n.e, b.e) AS e, n.pay AS now, b.pay AS old FROM p n FULL JOIN p b "
    "ON n.y = b.y + 1 AND n.a IS NOT DISTINCT FROM b.a AND n.e IS NOT DISTINCT FROM b.e), "
    "k AS (SELECT *, coalesce(now, 0) - coalesce(old, 0) AS change, CASE WHEN e IS NULL THEN 'unknown' WHEN old IS NULL THEN 'joined' "
    "WHEN now IS NULL THEN 'left' ELSE 'stayed' END AS why FROM j WHERE y IN (SELECT y FROM p) AND y - 1 IN (SELECT y FROM p)) "
    "SELECT y AS fiscal_year, a AS cleaned_agency, sum(change)::DOUBLE AS payroll_change, "
    + ", ".join(f"coalesce(sum(change) FILTER (why = '{w}'), 0)::DOUBLE AS {c}" for w, c in [
        ("joined", "joined_pay"), ("left", "left_pay"), ("stayed", "stayed_change"), ("unknown", "unknown_change")])
    + " FROM k GROUP BY ALL"
)
SUSPECT_PAY_RATES = (
    f"WITH b AS (SELECT payroll_id, {_canon('pay_basis')} AS basis, base_salary AS pay FROM fact_payroll WHERE pay_basis IS NOT NULL), "
    "o AS (SELECT *, row_number() OVER (PARTITION BY basis ORDER BY pay) AS i, count(*) OVER (PARTITION BY basis) AS n FROM b), "
    "m AS (SELECT basis, pay AS median FROM o WHERE i = (n + 1) // 2) "
    "SELECT payroll_id, basis AS cleaned_basis, pay AS base_salary, median AS median_salary FROM b JOIN m USING (basis) "
    "WHERE pay * 10 < median OR pay > median * 10"
)
VALUES_OVER_COLUMN_LIMIT = f"WITH {CLEAN_CTES} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, length({c})::INTEGER AS length, {n}::INTEGER AS max_length, count(*) AS rows "
    f"FROM clean WHERE length({c}) > {n} GROUP BY {c}" for (t, c), n in COLUMN_LIMITS.items())


def _found(dim: str, id_col: str, missing: str) -> str:
    """The conformed fact's id of ``dim``, or that of the missing member where it is null or unknown."""
    return (f"coalesce((SELECT min({id_col}) FROM {dim} d WHERE d.{id_col} = c.{id_col}), (SELECT min({id_col}) FROM {dim} WHERE {missing}), "
            f"(SELECT coalesce(max({id_col}), 0) + 1 FROM {dim})) AS {id_col}")


REPAIR_WAREHOUSE = (
    f"WITH c AS ({CONFORM_WAREHOUSE_MEMBERS}), r AS (SELECT payroll_id, "
    + ", ".join([
        _found("dim_employee", "employee_id", "last_name = 'Unknown' AND first_name = 'Unknown' AND agency_start_date IS NULL"),
        _found("dim_agency", "agency_id", "agency_name IS NULL"),
        _found("dim_title", "title_id", f"{_canon('title_description')} = 'UNKNOWN'"),
        _found("dim_location", "location_id", f"{_canon('borough')} = 'UNKNOWN'"),
        _found("dim_time", "time_id", "fiscal_year IS NULL"),
    ])
    + f", {_MEASURES} FROM c) SELECT min(payroll_id) AS payroll_id, * EXCLUDE (payroll_id) FROM r GROUP BY ALL"
)
