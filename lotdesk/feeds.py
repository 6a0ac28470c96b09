"""The four auction feeds, described declaratively.

A feed is a landed file family (name prefix and extension), a raw row table, the
column that carries its auction id and its deadline, the deadline format, the
``source`` label it gets in the combined listings and the header names its
conform step needs. The conform expressions themselves live in
``lotdesk.operators.conform``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The day the landed exports are evaluated against unless a caller says otherwise.
DEFAULT_AS_OF = dt.date(2025, 6, 30)

# Columns of the combined listings table, in order.
LISTING_COLUMNS = (
    "auction_id",
    "organisation",
    "location",
    "deadline",
    "reserve_price",
    "emd",
    "category",
    "source",
    "days_until_submission",
)

LISTING_SCHEMA = (
    "auction_id string, organisation string, location string, deadline date, "
    "reserve_price string, emd string, category string, source string, "
    "days_until_submission int"
)

# Display names used as CSV headers of exported listings, in column order.
DISPLAY_NAMES = (
    "Auction ID",
    "Bank/Organisation Name",
    "City/District/Location",
    "last_date_of_submission",
    "Reserve Price",
    "EMD",
    "Category",
    "Source",
    "days_until_submission",
)

# Columns every landed row carries besides the record itself.
FILE_COLUMNS = ("file_path", "file_modified")


@dataclass(frozen=True)
class Feed:
    name: str
    table: str
    file_prefix: str
    file_ext: str
    source_label: str
    id_column: str
    deadline_column: str
    deadline_format: str
    header_separator: str
    needed_headers: tuple[str, ...]
    min_header_fields: int
    record_columns: tuple[str, ...]
    amount_columns: tuple[str, ...]


IBBI = Feed(
    name="ibbi",
    table="ibbi_rows",
    file_prefix="ibbi_auctions_",
    file_ext=".xls",
    source_label="IBBI",
    id_column="cin_no",
    deadline_column="last_date_of_submission",
    deadline_format="dash",
    header_separator="\t",
    needed_headers=("CIN No.", "Name of Corporate Debtor", "Last date of Submission", "Reserve Price"),
    min_header_fields=0,
    record_columns=(
        "cin_no",
        "name_of_corporate_debtor",
        "type_of_sale",
        "date_of_announcement",
        "last_date_of_submission",
        "reserve_price",
    ),
    amount_columns=("reserve_price",),
)

ALBION = Feed(
    name="albion",
    table="albion_rows",
    file_prefix="albion_auctions_",
    file_ext=".csv",
    source_label="Albion",
    id_column="auction_id",
    deadline_column="auction_date",
    deadline_format="slash",
    header_separator=",",
    needed_headers=("Auction ID", "Heading", "Location", "Bank Name", "Reserve Price", "Auction Date"),
    min_header_fields=0,
    record_columns=("auction_id", "heading", "location", "bank_name", "reserve_price", "auction_date"),
    amount_columns=("reserve_price",),
)

BANK_E = Feed(
    name="bank_e",
    table="bank_e_rows",
    file_prefix="bank_e_auctions_",
    file_ext=".csv",
    source_label="link_of_e_auction",
    id_column="auction_id",
    deadline_column="sealed_bid_submission_last_date",
    deadline_format="month_name",
    header_separator=",",
    needed_headers=(
        "Auction ID",
        "Bank/Organisation Name",
        "City/District",
        "Sealed Bid Submission last date",
        "Reserve Price",
        "EMD",
    ),
    min_header_fields=14,
    record_columns=(
        "c0",
        "auction_id",
        "bank_organisation_name",
        "asset_on_auction",
        "city_district",
        "sealed_bid_submission_last_date",
        "reserve_price",
        "emd",
        "event_type",
        "drt_name",
        "c10",
        "c11",
        "c12",
        "c13",
        "c14",
    ),
    amount_columns=("reserve_price", "emd"),
)

WEB3 = Feed(
    name="web3",
    table="web3_rows",
    file_prefix="web3_auctions_",
    file_ext=".csv",
    source_label="link_of_website_web3",
    id_column="auction_id",
    deadline_column="submission_end_date",
    deadline_format="ampm",
    header_separator=",",
    needed_headers=(
        "Organisation Chain",
        "Auction ID",
        "EMD Amount",
        "Starting Price",
        "Submission End Date",
        "Product Category",
    ),
    min_header_fields=0,
    record_columns=(
        "organisation_chain",
        "auction_id",
        "emd_amount",
        "starting_price",
        "submission_start_date",
        "submission_end_date",
        "auction_start_date",
        "product_category",
    ),
    amount_columns=("starting_price", "emd_amount"),
)

# Feed order is also the row order of the combined table (its "source rank").
FEEDS: tuple[Feed, ...] = (IBBI, ALBION, BANK_E, WEB3)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}
SOURCE_RANK = {f.source_label: i for i, f in enumerate(FEEDS)}
