"""Column expressions: tokenising, strict integers, message parsing, rendering."""

from eddy.functions.records import (
    json_from_pieces,
    json_pieces,
    order_from_steps,
    order_message_steps,
    vehicle_from_steps,
    vehicle_message_steps,
)
from eddy.functions.text import (
    format_time,
    join_fields,
    render_record,
    split_all,
    split_fields,
    split_tokens,
    strict_int,
    strict_long,
    strip_one_cr,
    text_or_null,
)

__all__ = [
    "format_time",
    "join_fields",
    "json_from_pieces",
    "json_pieces",
    "order_from_steps",
    "order_message_steps",
    "render_record",
    "split_all",
    "split_fields",
    "split_tokens",
    "strict_int",
    "strict_long",
    "strip_one_cr",
    "text_or_null",
    "vehicle_from_steps",
    "vehicle_message_steps",
]
