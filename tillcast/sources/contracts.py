"""Data contracts: the expected columns, types and keys of each table."""

from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from tillcast.columns import MARKDOWN_COLUMNS


@dataclass(frozen=True)
class Field:
    """A column definition. ``header`` is the column's name in delivered CSV files."""

    name: str
    header: str
    type: str
    nullable: bool = False
    required: bool = True


@dataclass(frozen=True)
class Contract:
    """A table's expected schema and unique key. Extra columns are always allowed."""

    table: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def schema_failures(self, schema: StructType) -> list[str]:
        """Return the names of failed checks: ``missing_<column>`` and ``type_<column>``. Types are not coerced."""
        actual_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        missing = [
            field
            for field in self.fields
            if field.required and field.name not in actual_types
        ]
        type_mismatches = [
            field
            for field in self.fields
            if actual_types.get(field.name, field.type) != field.type
        ]
        return [f"missing_{field.name}" for field in missing] + [
            f"type_{field.name}" for field in type_mismatches
        ]

    def has_key(self, schema: StructType) -> bool:
        """Return whether all key columns are present with the expected types."""
        key_fields = tuple(field for field in self.fields if field.name in self.key)
        return not replace(self, fields=key_fields).schema_failures(schema)


_STORE = Field("store", "Store", "bigint")
_DEPT = Field("dept", "Dept", "bigint")
_WEEK = Field("week_end", "Date", "date")
_AMOUNT = Field("weekly_sales", "Weekly_Sales", "double")
_HOLIDAY = Field("is_holiday", "IsHoliday", "boolean")
_ATTRIBUTES = (
    Field("store_type", "Type", "string"),
    Field("store_size", "Size", "bigint"),
)
_CONDITIONS = (
    Field("temperature", "Temperature", "double"),
    Field("fuel_price", "Fuel_Price", "double"),
    *(
        Field(name, f"MarkDown{name[-1]}", "double", nullable=True, required=False)
        for name in MARKDOWN_COLUMNS
    ),
    Field("cpi", "CPI", "double", nullable=True),
    Field("unemployment", "Unemployment", "double", nullable=True),
)

SALES = Contract(
    "dept_sales",
    ("store", "dept", "week_end"),
    (_STORE, _DEPT, _WEEK, _AMOUNT, _HOLIDAY),
)
REQUESTS = Contract(
    "dept_requests", ("store", "dept", "week_end"), (_STORE, _DEPT, _WEEK, _HOLIDAY)
)
CONDITIONS = Contract(
    "store_conditions", ("store", "week_end"), (_STORE, _WEEK, *_CONDITIONS, _HOLIDAY)
)
STORES = Contract("stores", ("store",), (_STORE, *_ATTRIBUTES))
STORE_WEEK_SALES = Contract(
    "store_week_sales", ("store", "week_end"), (_STORE, _WEEK, _AMOUNT, _HOLIDAY)
)
STORE_WEEK_REQUESTS = Contract(
    "store_week_requests", ("store", "week_end"), (_STORE, _WEEK, _HOLIDAY)
)

# The model-ready splits. Rows uploaded for scoring have the same columns.
PREPARED = Contract(
    "prepared_splits",
    ("store", "week_end"),
    (
        _STORE,
        _WEEK,
        replace(_AMOUNT, nullable=True),
        replace(_HOLIDAY, type="int"),
        *(replace(field, nullable=True) for field in (*_ATTRIBUTES, *_CONDITIONS)),
        *(
            Field(f"lag_{n}", f"Lag_{n}", "double", nullable=True)
            for n in (1, 4, 12, 52)
        ),
        Field("rolling_mean_4w", "Rolling_Mean_4w", "double", nullable=True),
        Field("cal_year", "Year", "int"),
        Field("cal_month", "Month", "int"),
        Field("week_of_year", "WeekOfYear", "int"),
        Field("type_encoded", "Type_encoded", "int", nullable=True),
    ),
)

# Target table contract for each kind of delivered file.
FILE_KINDS = {
    "train": SALES,
    "test": REQUESTS,
    "features": CONDITIONS,
    "stores": STORES,
}

# Values parsed as null in delivered files.
NULL_TOKENS = ("", "NA", "NaN")
