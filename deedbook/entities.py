"""Warehouse entities and their schemas. Leads and sales configure the same jobs; more entities can be added."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from deedbook.functions.dates import Layout

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Entity:
    """A record type, identified in its source by the business key ``id``.

    A *landing* table holds raw source rows, plus ``row_no`` (unique, in arrival order) and ``loaded_at`` (the batch
    timestamp). A *history* table (SCD Type 2) holds one row per version: a surrogate ``id``, the business key as
    ``src_id``, the cleaned attributes, and the validity period.

    Attributes:
        name: Prefix of the entity's table names.
        sheet: Name of the entity's worksheet in uploaded workbooks.
        attributes: Column names and their types in the landing table.
        dates: Attributes that are parsed into timestamps.
        flags: Attributes that are parsed into booleans.
        required: Attributes that a history row must have.
        expected: Attributes that the source should always populate, though a row can be stored without them.
        free_text: The attribute that a language model corrects, if any.
        date_layouts: Fallback layouts for dates that cleaning cannot otherwise parse.
    """

    name: str
    sheet: str
    attributes: Mapping[str, DataType] = field(hash=False)
    dates: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    expected: tuple[str, ...] = ()
    free_text: str | None = None
    date_layouts: tuple[Layout, ...] = ()

    @property
    def texts(self) -> list[str]:
        """The string attributes that are neither dates nor flags."""
        return [
            name
            for name, data_type in self.cleaned_attributes.items()
            if data_type == STRING
        ]

    @property
    def cleaned_attributes(self) -> dict[str, DataType]:
        return {
            **self.attributes,
            **dict.fromkeys(self.dates, TIMESTAMP),
            **dict.fromkeys(self.flags, BOOLEAN),
        }

    @property
    def source_schema(self) -> StructType:
        return _schema({"id": BIGINT, **self.attributes})

    @property
    def landing_schema(self) -> StructType:
        return _schema(
            {"row_no": BIGINT, "loaded_at": TIMESTAMP, "id": BIGINT, **self.attributes}
        )

    @property
    def history_schema(self) -> StructType:
        scd_columns = {
            "effective_start_date": TIMESTAMP,
            "effective_end_date": TIMESTAMP,
            "is_current": BOOLEAN,
            "version_id": BIGINT,
        }
        return _schema(
            {"id": BIGINT, "src_id": BIGINT, **self.cleaned_attributes, **scd_columns}
        )


def _schema(columns: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LEADS = Entity(
    name="leads",
    sheet="DE LEADS",
    attributes={
        "date_of_last_request": STRING,
        "buyer": BIGINT,
        "seller": BIGINT,
        "best_time_to_call": STRING,
        "budget": DOUBLE,
        "created_at": STRING,
        "updated_at": STRING,
        "user_id": BIGINT,
        "location": STRING,
        "date_of_last_contact": STRING,
        "status_name": STRING,
        "commercial": STRING,
        "merged": DOUBLE,
        "area_id": BIGINT,
        "compound_id": BIGINT,
        "developer_id": BIGINT,
        "meeting_flag": DOUBLE,
        "do_not_call": STRING,
        "lead_type_id": BIGINT,
        "customer_id": BIGINT,
        "method_of_contact": STRING,
        "lead_source": STRING,
        "campaign": STRING,
        "lead_type": STRING,
    },
    dates=("date_of_last_request", "created_at", "updated_at", "date_of_last_contact"),
    flags=("buyer", "seller", "commercial", "merged", "do_not_call"),
    required=(
        "buyer",
        "seller",
        "status_name",
        "commercial",
        "do_not_call",
        "lead_type_id",
        "customer_id",
        "method_of_contact",
        "lead_type",
    ),
    expected=("date_of_last_request", "created_at", "updated_at"),
    free_text="best_time_to_call",
)

SALES = Entity(
    name="sales",
    sheet="DE SALES",
    attributes={
        "lead_id": BIGINT,
        "unit_value": DOUBLE,
        "unit_location": STRING,
        "expected_value": DOUBLE,
        "actual_value": DOUBLE,
        "date_of_reservation": STRING,
        "reservation_update_date": STRING,
        "date_of_contraction": STRING,
        "property_type_id": BIGINT,
        "area_id": BIGINT,
        "compound_id": BIGINT,
        "sale_category": STRING,
        "years_of_payment": DOUBLE,
        "property_type": STRING,
    },
    dates=("date_of_reservation", "reservation_update_date", "date_of_contraction"),
    required=("lead_id", "property_type_id", "property_type"),
)

# The correction cache is an append-only log. Each entry has a sequence number, the input note and the model's response.
NOTE = "best_time_to_call"
CORRECTION = "correction_best_time_to_call"
CACHE_SCHEMA = _schema({"seq": BIGINT, NOTE: STRING, CORRECTION: STRING})
