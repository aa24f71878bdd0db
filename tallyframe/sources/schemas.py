"""Declared schemas of the ledger and staffing tables.

Every table is read with its explicit schema, never inferred.  Money is
``decimal(18,2)``, rates ``decimal(18,8)``, times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 8)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BANK_CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("iin", T.StringType()),
    ("full_name", T.StringType()),
    ("phone", T.StringType()),
    ("email", T.StringType()),
    ("status", T.StringType()),
    ("created_at", T.TimestampType()),
    ("daily_limit_kzt", MONEY),
)

ACCOUNTS = _schema(
    ("account_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("account_number", T.StringType()),
    ("currency", T.StringType()),
    ("balance", MONEY),
    ("is_active", T.BooleanType()),
    ("opened_at", T.TimestampType()),
    ("closed_at", T.TimestampType()),
)

EXCHANGE_RATES = _schema(
    ("rate_id", T.LongType()),
    ("from_currency", T.StringType()),
    ("to_currency", T.StringType()),
    ("rate", RATE),
    ("valid_from", T.TimestampType()),
    ("valid_to", T.TimestampType()),
)

TRANSACTIONS = _schema(
    ("transaction_id", T.LongType()),
    ("from_account_id", T.LongType()),
    ("to_account_id", T.LongType()),
    ("amount", MONEY),
    ("currency", T.StringType()),
    ("exchange_rate", RATE),
    ("amount_kzt", MONEY),
    ("type", T.StringType()),
    ("status", T.StringType()),
    ("created_at", T.TimestampType()),
    ("completed_at", T.TimestampType()),
    ("description", T.StringType()),
)

TRANSFER_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("requested_at", T.TimestampType()),
    ("from_account_number", T.StringType()),
    ("to_account_number", T.StringType()),
    ("amount", MONEY),
    ("currency", T.StringType()),
    ("description", T.StringType()),
)

PAYROLL_BATCHES = _schema(
    ("batch_id", T.LongType()),
    ("company_account_number", T.StringType()),
    ("submitted_at", T.TimestampType()),
    ("payments", T.StringType()),
)

AUDIT_LOG = _schema(
    ("log_id", T.LongType()),
    ("table_name", T.StringType()),
    ("record_id", T.LongType()),
    ("action", T.StringType()),
    ("old_values", T.StringType()),
    ("new_values", T.StringType()),
    ("changed_by", T.StringType()),
    ("changed_at", T.TimestampType()),
    ("ip_address", T.StringType()),
)

DEPARTMENTS = _schema(
    ("dept_id", T.LongType()),
    ("dept_name", T.StringType()),
    ("location", T.StringType()),
    ("budget", T.DecimalType(12, 2)),
    ("manager_id", T.LongType()),
)

EMPLOYEES = _schema(
    ("emp_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("dept_id", T.LongType()),
    ("salary", T.DecimalType(10, 2)),
    ("hire_date", T.DateType()),
    ("manager_id", T.LongType()),
    ("status", T.StringType()),
)

PROJECTS = _schema(
    ("project_id", T.LongType()),
    ("project_name", T.StringType()),
    ("dept_id", T.LongType()),
    ("budget", T.DecimalType(12, 2)),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("status", T.StringType()),
    ("created_date", T.TimestampType()),
)

ASSIGNMENTS = _schema(
    ("assignment_id", T.LongType()),
    ("emp_id", T.LongType()),
    ("project_id", T.LongType()),
    ("hours_worked", T.DecimalType(5, 1)),
    ("assignment_date", T.DateType()),
)

GRANT_STATEMENTS = _schema(
    ("stmt_id", T.LongType()),
    ("issued_at", T.TimestampType()),
    ("action", T.StringType()),
    ("privilege", T.StringType()),
    ("object_name", T.StringType()),
    ("role_name", T.StringType()),
    ("grantee", T.StringType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "bank_customers": BANK_CUSTOMERS,
    "accounts": ACCOUNTS,
    "exchange_rates": EXCHANGE_RATES,
    "transactions": TRANSACTIONS,
    "transfer_requests": TRANSFER_REQUESTS,
    "payroll_batches": PAYROLL_BATCHES,
    "audit_log": AUDIT_LOG,
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "projects": PROJECTS,
    "assignments": ASSIGNMENTS,
    "grant_statements": GRANT_STATEMENTS,
}

# Key column of each table: its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Payroll payment element as stored in the JSON array of a batch.  The amount
# is read as text so that quoted numbers can be converted explicitly.
PAYMENT_ELEMENT = T.StructType(
    [
        T.StructField("iin", T.StringType(), True),
        T.StructField("amount", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)
