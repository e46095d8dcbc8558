"""Table definitions: schemas, primary keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

ID = "bigint"
TEXT = "string"
MONEY = "decimal(19,4)"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class Table:
    """Schema and key metadata for a table.

    Attributes:
        columns: Spark SQL type of each column, in storage order.
        key: Columns that make up the intended primary key.
        parents: Referenced tables. Each foreign key has the same name as the parent's key column.
        numbered: Whether new rows get an auto-increment id instead of supplying their own key.
        may_repeat: Whether a raw extract can contain duplicate keys.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    parents: tuple[Table, ...] = ()
    numbered: bool = False
    may_repeat: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def id_column(self) -> str:
        """The first column of the primary key."""
        return self.key[0]

    @property
    def text_columns(self) -> list[str]:
        """The string columns, which are subject to the text length limit."""
        return [name for name, dtype in self.columns.items() if dtype == TEXT]

    @property
    def plain_columns(self) -> dict[str, str]:
        """The scalar columns, which can be written to a delimited file."""
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if not dtype.startswith("array")
        }

    @property
    def fields(self) -> dict[str, str]:
        """The manually entered columns: everything except ids, timestamps and arrays."""
        input_types = (TEXT, MONEY, "int", "double", "date")
        return {
            name: dtype for name, dtype in self.columns.items() if dtype in input_types
        }


CODE_LIST = Table(
    "code_list",
    {"code_id": ID, "list_name": TEXT, "code_name": TEXT},
    key=("code_id",),
    numbered=True,
)
CUSTOMER_SOURCE = Table(
    "customer_source",
    {"customer_source_id": ID, "source_name": TEXT},
    key=("customer_source_id",),
    numbered=True,
)
COVERAGE_OPTIONS = Table(
    "coverage_options",
    {"coverage_id": ID, "coverage_name": TEXT},
    key=("coverage_id",),
    numbered=True,
)
COMMUNITY = Table(
    "community_environment",
    {
        "zipcode": TEXT,
        "crime_rate": "int",
        "population": "int",
        "earthquake_rate": "int",
        "fire_rate": "int",
        "flood_freq": "int",
    },
    key=("zipcode",),
)
ADDRESS = Table(
    "address",
    {
        "address_id": ID,
        "address_line1": TEXT,
        "address_line2": TEXT,
        "city": TEXT,
        "state_name": TEXT,
        "zipcode": TEXT,
    },
    key=("address_id",),
    parents=(COMMUNITY,),
    numbered=True,
)
HOUSE = Table(
    "house_info",
    {
        "house_id": ID,
        "build_year": "int",
        "renovated_year": "int",
        "floors": "int",
        "house_area": "int",
        "replacement_cost": MONEY,
        "construction_type": TEXT,
        "address_id": ID,
        "condition_level": "int",
        "main_road_distance": "double",
        "fire_station_distance": "double",
        "river_distance": "double",
        "security_systems": "array<string>",
    },
    key=("house_id",),
    parents=(ADDRESS,),
    numbered=True,
)
POSSESSION = Table(
    "internal_possession",
    {"house_id": ID, "item_name": TEXT, "item_value": MONEY},
    key=("house_id", "item_name"),
    parents=(HOUSE,),
    may_repeat=True,
)
SECURITY_SYSTEM = Table(
    "security_system",
    {"house_id": ID, "system_type": TEXT},
    key=("house_id", "system_type"),
    parents=(HOUSE,),
    may_repeat=True,
)
CUSTOMER = Table(
    "customer_info",
    {
        "customer_id": ID,
        "ssn": TEXT,
        "first_name": TEXT,
        "middle_name": TEXT,
        "last_name": TEXT,
        "sex": TEXT,
        "birth_date": "date",
        "address_id": ID,
        "phone": TEXT,
        "smoking": TEXT,
        "highest_education": TEXT,
        "credit_score": "int",
        "credit_date": "date",
        "customer_source_id": ID,
    },
    key=("customer_id",),
    parents=(ADDRESS, CUSTOMER_SOURCE),
    numbered=True,
)
CASE = Table(
    "case_portal",
    {
        "case_id": ID,
        "customer_id": ID,
        "house_id": ID,
        "start_date": "date",
        "end_date": "date",
        "deductible_amount": "int",
        "coverage_limit": "int",
    },
    key=("case_id",),
    parents=(CUSTOMER, HOUSE),
    numbered=True,
)
CASE_COVERAGE = Table(
    "case_coverage",
    {"case_id": ID, "coverage_id": ID},
    key=("case_id", "coverage_id"),
    parents=(CASE, COVERAGE_OPTIONS),
    may_repeat=True,
)
CLAIM = Table(
    "claim_history",
    {
        "claim_id": ID,
        "house_id": ID,
        "customer_id": ID,
        "claim_date": "date",
        "recorded_at": TIMESTAMP,
    },
    key=("claim_id",),
    parents=(HOUSE, CUSTOMER),
    numbered=True,
    may_repeat=True,
)
PAYMENT = Table(
    "payment",
    {
        "payment_id": ID,
        "claim_id": ID,
        "coverage_id": ID,
        "amount_paid": MONEY,
        "payment_status": TEXT,
        "recorded_at": TIMESTAMP,
    },
    key=("payment_id",),
    parents=(CLAIM, COVERAGE_OPTIONS),
    numbered=True,
    may_repeat=True,
)
EMAIL_DIRECTORY = Table(
    "email_directory",
    {"entity_id": ID, "email_address": TEXT},
    key=("entity_id",),
    may_repeat=True,
)
ENTRY_FEED = Table(
    "entry_feed",
    {
        "entry_id": ID,
        "batch_id": ID,
        "entered_at": TIMESTAMP,
        "target_table": TEXT,
        "change_kind": TEXT,
        "address_id": ID,
        "house_id": ID,
        "customer_id": ID,
        "case_id": ID,
        "claim_id": ID,
        "payment_id": ID,
        "coverage_id": ID,
        "customer_source_id": ID,
        "field_names": "array<string>",
        "field_values": "array<string>",
    },
    key=("entry_id",),
    may_repeat=True,
)
# The next month's change feed. ``parent_entry_id`` references the insert entry of a row that had no id yet.
FOLLOWUP_FEED = Table(
    "followup_feed",
    {**ENTRY_FEED.columns, "parent_entry_id": ID},
    key=("entry_id",),
    may_repeat=True,
)
# Premiums from the billing system. Like the email directory, this table is external, so it never blocks deletes.
CASE_PREMIUM = Table(
    "case_premium",
    {
        "case_id": ID,
        "annual_premium": MONEY,
        "charged_premium": MONEY,
        "renewal_offer": MONEY,
    },
    key=("case_id",),
    may_repeat=True,
)
# Entries accepted by an insert job, limited to the columns that downstream jobs read.
ACCEPTED_ENTRIES = Table(
    "accepted_entries",
    {"entry_id": ID, "target_table": TEXT, "claim_id": ID, "amount_paid": MONEY},
    key=("entry_id",),
)

# The insurer's source extracts in dependency order (parents before children).
EXTRACT_TABLES = (
    CODE_LIST,
    COMMUNITY,
    ADDRESS,
    HOUSE,
    POSSESSION,
    CUSTOMER,
    CASE,
    CASE_COVERAGE,
    CLAIM,
    PAYMENT,
)
# Tables whose rows are embedded in another extract.
EMBEDDED_TABLES = (CUSTOMER_SOURCE, COVERAGE_OPTIONS, SECURITY_SYSTEM)
# The database layout used for flat-file transfers, with the embedded tables split out.
FLAT_TABLES = tuple(
    table for table in (*EXTRACT_TABLES, *EMBEDDED_TABLES) if table is not CODE_LIST
)
# Additional inputs from external systems and manual data entry.
SUPPLIED_TABLES = (EMAIL_DIRECTORY, CASE_PREMIUM, ENTRY_FEED, FOLLOWUP_FEED)

TABLES = {
    table.name: table
    for table in (*EXTRACT_TABLES, *EMBEDDED_TABLES, *SUPPLIED_TABLES, ACCEPTED_ENTRIES)
}


def get_child_tables(parent: Table) -> list[Table]:
    """Return the tables that have a foreign key to ``parent``."""
    return [table for table in TABLES.values() if parent in table.parents]
