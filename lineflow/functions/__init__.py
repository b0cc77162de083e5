"""Column expressions shared by batch and streaming jobs.  All are built-in
Spark expressions, so they run inside whole-stage code generation."""

from lineflow.functions.tokens import split_tokens, token_class, nested_tokens
from lineflow.functions.orders import (
    ORDER_JSON_FIELDS,
    decode_order_json,
    decoded_order_array,
    encode_order_json,
    parse_key_count_csv,
    parse_order_csv,
)
from lineflow.functions.formats import format_record, batch_time, tab_line, tuple_line, kv_line
from lineflow.functions.collections import combine_lists, map_upsert, non_null_sum, null_as_empty

__all__ = [
    "split_tokens", "token_class", "nested_tokens",
    "ORDER_JSON_FIELDS", "decode_order_json", "decoded_order_array", "encode_order_json",
    "parse_order_csv", "parse_key_count_csv",
    "format_record", "batch_time", "tab_line", "tuple_line", "kv_line",
    "combine_lists", "map_upsert", "non_null_sum", "null_as_empty",
]
