"""Declared schemas of the eight warehouse tables. The first column of each lookup table is its key."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)


class SchemaError(ValueError):
    """Raised when a source table is missing, lacks a column or has a column of the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "order_lines": _build_schema(
        order_id=ID,
        member_id=ID,
        sku_id=ID,
        store_id=ID,
        store_name=TEXT,
        distributor=TEXT,
        paid_ts=TIME,
        txn_date=DATE,
        cal_year=INT,
        cal_month=INT,
        fiscal_year=INT,
        fiscal_month=INT,
        fiscal_week=INT,
        qty=INT,
        list_amount=MONEY,
        product_rrp=MONEY,
        is_list_sale=INT,
        is_effective=BooleanType(),
        product_line=TEXT,
        join_date=DATE,
        reg_channel=TEXT,
        ytd_member_label=TEXT,
        ingest_ts=TIME,
    ),
    "products": _build_schema(
        sku_id=ID,
        sku_name=TEXT,
        sku_name_en=TEXT,
        list_price=MONEY,
        catalog_line=TEXT,
        planned_launch_date=DATE,
        on_street_date=DATE,
        age_mark=TEXT,
    ),
    "members": _build_schema(
        member_id=ID,
        gender_code=INT,
        birthday=DATE,
        beneficiary_birthday=DATE,
        beneficiary_type=INT,
        has_kid_flag=INT,
        tier_code=TEXT,
    ),
    "birthday_history": _build_schema(
        member_id=ID, person_type=INT, status=INT, birthday=DATE, created_ts=TIME
    ),
    "stores": _build_schema(
        store_id=ID, city=TEXT, city_en=TEXT, province=TEXT, province_en=TEXT
    ),
    "city_maturity": _build_schema(city=TEXT, maturity=TEXT),
    "city_tiers": _build_schema(city=TEXT, city_tier=TEXT),
    "assortment": _build_schema(sku_id=ID, product_status=TEXT),
}

LOOKUP_TABLES = tuple(name for name in SCHEMAS if name != "order_lines")


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise a ``SchemaError`` listing any missing columns and type mismatches in ``actual_schema``."""
    dtypes = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in dtypes:
            errors.append(f"{field.name} is missing")
        elif dtypes[field.name] != field.dataType:
            errors.append(
                f"{field.name} is {dtypes[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
