"""Decoders and encoders for order and key/count messages.

Every decoder returns a struct column so one pass over the message text
yields both the typed fields and a validity flag; the DataFrame-level helpers in
:mod:`lineflow.operators.records` turn the flag into dropped rows, a
quarantine or a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire names of the JSON order message: order id, province id and price.
ORDER_JSON_FIELDS = ("orderId", "provinceId", "orderPrice")

PRICE_TYPE = "decimal(18,2)"

_JSON_INTEGER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT)$"
_JSON_NUMBER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Wire fields read as VARIANT, so one parse keeps the JSON type of each value.
_WIRE_SCHEMA = "map<string, struct<orderId: {}, provinceId: variant, orderPrice: variant>>"
_WIRE_OPTIONS = {"allowSingleQuotes": "false"}


def _order_fields(o: Column, price_type: str, text_id: bool) -> Column:
    """Typed order fields and the validity flag, from the parsed wire struct ``o``."""
    order_id = o["orderId"]
    province = F.try_variant_get(o["provinceId"], "$", "int")
    price = F.try_variant_get(o["orderPrice"], "$", price_type)
    valid = (F.coalesce(F.schema_of_variant(o["provinceId"]).rlike(_JSON_INTEGER_TYPES), F.lit(False))
             & F.coalesce(F.schema_of_variant(o["orderPrice"]).rlike(_JSON_NUMBER_TYPES), F.lit(False))
             & province.isNotNull() & price.isNotNull())
    if text_id:
        valid = valid & F.coalesce(F.schema_of_variant(order_id) == "STRING", F.lit(False))
        order_id = F.try_variant_get(order_id, "$", "string")
    return F.struct(order_id.alias("order_id"), province.alias("province_id"),
                    price.alias("order_price"), valid.alias("valid"))


def decoded_order_array(value: Column | str, price_type: str = PRICE_TYPE, text_id: bool = False) -> Column:
    """A one-element array holding the decoded order of ``value`` (see :func:`decode_order_json`).

    The message is parsed once and the parsed struct is bound by a lambda,
    so every field and the validity flag come from that single parse; ``inline``
    of this array yields the decoded columns.  With ``text_id`` an order is
    valid only if its ``orderId`` is a JSON string.
    """
    # The message is read as the first of two fields of an object of our own.  Text
    # that is more than one value adds a field or ends before the second one, whose
    # name no message can hold, as it is the hash of the whole message.
    value = _col(value)
    end = F.xxhash64(value).cast("string")
    framed = F.concat(F.lit('{"message":'), value, F.lit(',"'), end, F.lit('":{}}'))
    parsed = F.from_json(framed, _WIRE_SCHEMA.format("variant" if text_id else "string"), _WIRE_OPTIONS)
    return F.transform(F.array(parsed), lambda fields: _order_fields(
        F.when((F.size(fields) == 2) & F.map_contains_key(fields, end), fields["message"]), price_type, text_id))


def decode_order_json(value: Column | str, price_type: str = PRICE_TYPE) -> Column:
    """Decode a JSON order message.

    Returns ``struct<order_id string, province_id int, order_price price_type,
    valid boolean>``.  A message is valid only when it is a JSON object whose
    ``provinceId`` is a JSON integer that fits in INT and whose
    ``orderPrice`` is a JSON number: the wire fields are read as VARIANT, so
    a quoted number or a null is seen as such.  A missing field, malformed
    text (anywhere in the message, also after the closing brace), single
    quotes, a non-object or a NULL message is invalid.  Field names match
    exactly; extra fields are ignored and a repeated field takes its last
    value.
    """
    return F.element_at(decoded_order_array(value, price_type), 1)


def encode_order_json(order_id: Column | str, province_id: Column | str,
                      order_price: Column | str) -> Column:
    """JSON order message with exactly the wire fields, prices as JSON numbers."""
    return F.to_json(F.struct(
        _col(order_id).cast("string").alias("orderId"),
        _col(province_id).cast("int").alias("provinceId"),
        _col(order_price).alias("orderPrice"),
    ))


# Characters a whitespace trim removes: every code point up to and including
# the space.  A message made only of these is blank.
_BLANK = r"\A[\x00-\x20]*\z"


def _strip_trailing_commas(text: Column) -> Column:
    # \z is the very end of the text; $ would also match before a final newline.
    return F.regexp_replace(text, r",+\z", "")


def parse_order_csv(value: Column | str, price_type: str = PRICE_TYPE) -> Column:
    """Parse an ``id,province,price`` order message.

    Returns ``struct<order_id string, province_id int, order_price price_type,
    guarded boolean, bad boolean>``.  Trailing commas are dropped before the
    split.  ``guarded`` rows (NULL, blank, fewer than three fields) are
    always skipped; ``bad`` rows have more than three fields or a field that
    is not a number in range after trimming spaces.
    """
    text = _col(value)
    fields = F.split(_strip_trailing_commas(text), ",", -1)
    guarded = text.isNull() | text.rlike(_BLANK) | (F.size(fields) < 3)
    province = F.trim(F.get(fields, 1)).try_cast("int")
    price = F.trim(F.get(fields, 2)).try_cast(price_type)
    bad = ~guarded & ((F.size(fields) != 3) | province.isNull() | price.isNull())
    return F.struct(
        F.get(fields, 0).alias("order_id"),
        F.when(~guarded & ~bad, province).alias("province_id"),
        F.when(~guarded & ~bad, price).alias("order_price"),
        F.coalesce(guarded, F.lit(True)).alias("guarded"),
        F.coalesce(bad, F.lit(False)).alias("bad"),
    )


def parse_key_count_csv(value: Column | str) -> Column:
    """Parse a ``key,count`` message; the key stays exactly as written.

    Returns ``struct<province string, count int, guarded boolean, bad boolean>``.
    A message made only of commas is ``guarded`` (always skipped).  After
    dropping trailing commas the text must have exactly two fields and an
    INT count (spaces trimmed); NULL, empty, one field, three or more fields
    or a bad count make the row ``bad``.
    """
    text = _col(value)
    guarded = F.coalesce(text.rlike(r"\A,+\z"), F.lit(False))
    fields = F.split(_strip_trailing_commas(text), ",", -1)
    count = F.trim(F.get(fields, 1)).try_cast("int")
    ok = text.isNotNull() & (text != "") & (F.size(fields) == 2) & count.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    bad = ~guarded & ~ok
    return F.struct(
        F.when(ok, F.get(fields, 0)).alias("province"),
        F.when(ok, count).alias("count"),
        guarded.alias("guarded"),
        bad.alias("bad"),
    )
