"""Column expressions shared by the loaders, checks and reports."""

from receiptlake.functions.documents import (
    amount_value,
    bad_amount,
    bad_date_wrapper,
    bad_quantity,
    epoch_date,
    json_type,
    member,
    parse_document,
    parse_status,
    quantity_value,
    string_value,
)
from receiptlake.functions.values import month_label, rtrim_blank, status_key

__all__ = [
    "amount_value",
    "bad_amount",
    "bad_date_wrapper",
    "bad_quantity",
    "epoch_date",
    "json_type",
    "member",
    "month_label",
    "parse_document",
    "parse_status",
    "quantity_value",
    "rtrim_blank",
    "status_key",
    "string_value",
]
