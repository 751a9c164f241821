"""Typed columns for keyed tables, whose fields are all text: integers of any width, addresses and bytes.

Everything is a column expression.  Integers wider than Spark's own types are checked and kept as decimal digits.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.functions.columns import col
from blockscope.session import scratch_path
from blockscope.sources.tables import read_table, write_table


class Field(NamedTuple):
    """A text column of a table and the type to read it as: ``int<N>``, ``uint<N>``, ``address`` or ``bytes<N>``."""

    table: str
    column: str
    type: str


def _integer(text: Column, signed: bool, bits: int) -> Column:
    """Decimal text without leading zeros, or NULL where the number is no integer or outside its type's range."""
    number = F.regexp_extract(text, r"^\s*(-?[0-9]+)\s*$", 1)
    digits = F.regexp_replace(number, "^-?0*", "")
    digits = F.when(digits == "", "0").otherwise(digits)
    negative = number.startswith("-") & (digits != "0")

    def within(limit: int) -> Column:
        limit = str(limit)
        return (F.length(digits) < len(limit)) | ((F.length(digits) == len(limit)) & (digits <= limit))

    highest = 2 ** (bits - signed) - 1
    fits = F.when(negative, within(highest + 1) if signed else F.lit(False)).otherwise(within(highest))
    return F.when((number != "") & fits, F.when(negative, F.concat(F.lit("-"), digits)).otherwise(digits))


def typed_text(text: str | Column, kind: str) -> Column:
    """The value of a text field as text of its type, NULL where it can't be read.

    Integers have no leading zeros, addresses and bytes are '0x' and lower-case hex.  White space around integers and
    addresses is ignored.  ``bytes<N>`` is the first N bytes of the text in UTF-8; shorter text can't be read."""
    text = col(text)
    if kind == "address":
        digits = F.regexp_extract(text, r"^\s*(?:0x)?([0-9a-fA-F]{40})\s*$", 1)
        return F.when(digits != "", F.concat(F.lit("0x"), F.lower(digits)))
    sized = re.fullmatch(r"(u?int|bytes)([1-9][0-9]*)", kind)
    if sized is None:
        raise ValueError(f"unknown type {kind}")
    name, size = sized[1], int(sized[2])
    if name == "bytes":
        data = F.encode(text, "UTF-8")
        return F.when(F.octet_length(data) >= size, F.concat(F.lit("0x"), F.lower(F.hex(F.substring(data, 1, size)))))
    return _integer(text, name == "int", size)


def typed_column(text: str | Column, kind: str) -> Column:
    """A text field as a column of the closest Spark type: integers of up to 64 bits as long, up to 120 bits as decimal, wider
    ones as their digits; bytes as binary; addresses as text."""
    value = typed_text(text, kind)
    if kind.startswith("bytes"):
        return F.unhex(F.substring(value, 3, 2 * int(kind.removeprefix("bytes"))))
    if kind == "address":
        return value
    bits = int(kind.lstrip("uint")) + kind.startswith("u")
    return value.cast("long") if bits <= 64 else value.cast("decimal(38,0)") if bits <= 121 else value


def typed_fields(rows: DataFrame, key: str, fields: Sequence[Field]) -> DataFrame:
    """One row per row of a table and field that isn't NULL: field, type, row_id and the typed value as text."""
    each = F.array(*[F.struct(F.lit(f"{f.table}.{f.column}").alias("field"), F.lit(f.type).alias("type"), F.col(f.column).alias("text"), typed_text(f.column, f.type).alias("value"))
                     for f in fields])
    found = rows.select(F.col(key).alias("row_id"), F.explode(F.filter(each, lambda f: f["text"].isNotNull())).alias("f"))
    return found.select("f.field", "f.type", "row_id", "f.value", "f.text")


def write_typed_tables(tables: dict[str, tuple[DataFrame, str]], fields: Sequence[Field], out_dir: str) -> DataFrame:
    """Write each table (by name, with its key column) with a column ``<column>_<type>`` per field, and what can't be read.

    ``<out_dir>/rejects/<table>`` holds field, type, row_id and the text of the fields that can't be read.  Returns
    :func:`typed_fields` of all tables without the text."""
    found = None
    for name, (rows, key) in tables.items():
        own = [f for f in fields if f.table == name]
        write_table(rows.withColumns({f"{f.column}_{f.type}": typed_column(f.column, f.type) for f in own}), os.path.join(out_dir, name))
        values = typed_fields(rows, key, own)
        write_table(values.where("value IS NULL").drop("value"), os.path.join(out_dir, "rejects", name))
        found = values if found is None else found.unionByName(values)
    return found.select("field", "type", "row_id", "value")


#: Item numbers and names of the keyed entries, and the addresses that administration changes name.
FIELDS = (Field("kv_entries", "item_id", "int64"), Field("kv_entries", "item_id", "uint256"), Field("kv_entries", "item_name", "bytes64"),
          Field("admin_changes", "address", "address"))


def typed_table_fields_job(spark: SparkSession, folder: str, fields: Sequence[Field] = FIELDS, out_dir: str | None = None) -> DataFrame:
    keys = {"kv_entries": "entry_id", "admin_changes": "change_id"}
    tables = {name: (read_table(spark, folder, name), key) for name, key in keys.items() if any(f.table == name for f in fields)}
    return write_typed_tables(tables, fields, out_dir or scratch_path(spark, "typed_fields", uuid.uuid4().hex))
