"""Message reshaping: column-oriented batch JSON, row-oriented record JSON and validity.

A batch message is a whole table in one JSON document, ``{column: {row
index: value}}``. A record message is one reading as a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.json_checks import (
    STRICT_JSON,
    document_value,
    is_json_document,
    message_text,
    parse_single_object,
    parse_wrapped_document,
    single_object,
)
from sensorlake.functions.parsing import epoch_millis_to_instant, epoch_millis_to_utc_wall_clock, iso_utc_micros
from sensorlake.functions.util import as_col
from sensorlake.schemas import BATCH_MESSAGE_COLUMNS, RECORD_SCHEMA

# Numeric text: optional sign, digits with an optional fraction, optional exponent.
_NUMBER_TEXT = r"^\s*-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def cell_number(cell) -> Column:
    """A cell's value as a double when it is a number or numeric text; else null."""
    cell = as_col(cell)
    return F.when(cell.rlike(_NUMBER_TEXT), cell.try_cast("double"))


def integral_value(number) -> Column:
    """The bigint of a double with an integral value; else null.

    Select ``cell_number`` once as a column before applying this, so the
    text is matched and cast once.
    """
    d = as_col(number)
    return F.when((d % 1) == 0, d.try_cast("bigint"))


def unpack_column_json(messages: DataFrame, value: str = "value", id_cols=("partition", "offset")) -> DataFrame:
    """Reshape column-oriented batch messages into one typed reading per row index.

    A message is well formed when its value is UTF-8 text holding one JSON
    object whose members are all objects; others give no rows. Each index
    key found in any member gives a row ``row_index``; member names map to
    reading columns (``monoxyde_carbone`` to ``carbon_monoxide``, ``carbone``
    to ``carbon``) and other members add no column. A cell is its integer
    when integral, else null; ``timestamp`` cells are epoch milliseconds,
    returned as the UTC wall clock. Copies of one message collapse.

    All cells of a message sit in one input row, so the partial aggregation
    before the shuffle already assembles each reading; only finished rows
    cross the network, spread by (message, row index).
    """
    ids = list(id_cols)
    parsed = messages.select(
        *ids, parse_wrapped_document(message_text(F.col(value)), "map<string,map<string,string>>").alias("_sl_doc")
    )
    document = document_value("_sl_doc")
    whole = F.when(F.forall(F.map_values(document), lambda cells: cells.isNotNull()), document)
    members = parsed.select(*ids, F.explode(whole).alias("_sl_member", "_sl_cells"))
    cells = members.select(
        *ids,
        "_sl_member",
        F.explode("_sl_cells").alias("_sl_index", "_sl_cell"),
    ).select(
        *ids,
        "_sl_member",
        F.col("_sl_index").try_cast("int").alias("row_index"),
        cell_number("_sl_cell").alias("_sl_number"),
    ).select(*ids, "_sl_member", "row_index", integral_value("_sl_number").alias("_sl_value"))
    aggs = [
        F.max(F.when(F.col("_sl_member") == F.lit(src), F.col("_sl_value"))).alias(dst)
        for src, dst in BATCH_MESSAGE_COLUMNS
    ]
    readings = cells.groupBy(*ids, "row_index").agg(*aggs)
    out = [F.col(c) for c in ids] + [F.col("row_index")]
    for _, dst in BATCH_MESSAGE_COLUMNS:
        if dst == "ts":
            out.append(epoch_millis_to_utc_wall_clock(F.col("ts")).alias("ts"))
        else:
            out.append(F.col(dst).try_cast("int").alias(dst))
    return readings.select(*out)


def pack_column_json(rows: DataFrame, group_cols: list[str], index_col: str, columns: list[tuple[str, Column]]) -> DataFrame:
    """Pack each group of rows into one column-oriented JSON document.

    ``columns`` pairs a JSON member name with the Column holding its cells;
    the index keys are ``index_col`` as text, in index order. Returns the
    group columns, ``rows`` (cells per member) and ``value`` (the JSON text).
    Each group is held as one array, so callers bound the group size.
    """
    cells = F.struct(
        F.col(index_col).alias("i"), *[expr.alias(f"c{k}") for k, (_, expr) in enumerate(columns)]
    )
    packed = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("int").alias("rows"), F.array_sort(F.collect_list(cells)).alias("_sl_cells")
    )
    keys = F.transform("_sl_cells", lambda x: x["i"].cast("string"))
    def field(k: int):
        return lambda x: x[f"c{k}"]

    members = [
        F.map_from_arrays(keys, F.transform("_sl_cells", field(k))).alias(name)
        for k, (name, _) in enumerate(columns)
    ]
    return packed.select(*group_cols, "rows", F.to_json(F.struct(*members)).alias("value"))


def _unquoted(number: Column, name: str, text: Column) -> Column:
    """``number`` unless it is a NaN or infinity that the message holds as quoted text."""
    special = F.isnan(number) | (F.abs(number) == float("inf"))
    return F.when(~(special & text.rlike(f'"{name}"\\s*:\\s*"')), number)


def parse_records(messages: DataFrame, value: str = "value", millis: bool = False) -> DataFrame:
    """Decode record messages into ``sensor_id, temperature, humidity, timestamp`` and ``malformed``.

    A member that is missing, null or of the wrong JSON type is null; NaN
    stays NaN; unknown members are ignored. Timestamp text with ``Z`` or an
    offset is that instant and text without a zone is UTC; a JSON number is
    epoch seconds, or milliseconds with ``millis``. ``malformed`` is true when the value is null, not UTF-8 or
    not exactly one JSON object, and then all four fields are null. Other
    columns of ``messages`` are kept in front.
    """
    keep = [c for c in messages.columns if c != value]
    # One parse, selected once: a mistyped member is null and leaves the others.
    text = F.col("_sl_text")
    doc = parse_single_object(text, RECORD_SCHEMA, {"timeZone": "UTC"})
    texts = messages.select(*keep, message_text(F.col(value)).alias("_sl_text"))
    parsed = texts.select(*keep, "_sl_text", doc.alias("_sl_doc"))
    rec = single_object("_sl_doc")
    fields = {f.name: rec[f.name] for f in RECORD_SCHEMA.fields}
    for name in ("temperature", "humidity"):
        fields[name] = _unquoted(fields[name], name, text)
    if millis:
        number = F.from_json(text, "struct<timestamp: bigint>", STRICT_JSON)["timestamp"]
        instant = F.when(number.isNull(), fields["timestamp"]).otherwise(epoch_millis_to_instant(number))
        fields["timestamp"] = F.when(rec.isNotNull(), instant)
    return parsed.select(*keep, *(c.alias(name) for name, c in fields.items()), rec.isNull().alias("malformed"))


def with_validity(messages: DataFrame, value: str = "value", out: str = "valid") -> DataFrame:
    """Add ``valid``: the value is UTF-8 text holding exactly one complete JSON document."""
    return messages.withColumn(out, is_json_document(message_text(F.col(value))))


def record_json(sensor_id="sensor_id", temperature="temperature", humidity="humidity", timestamp="timestamp") -> Column:
    """One reading as a JSON object text.

    Null members are written as ``null``; NaN and infinities as the bare
    tokens ``NaN``, ``Infinity`` and ``-Infinity``; the timestamp as ISO-8601
    UTC text with microseconds. Reading it back with the record schema gives
    the same values.
    """

    def number(c) -> Column:
        return F.coalesce(as_col(c).cast("string"), F.lit("null"))

    ts = F.coalesce(F.concat(F.lit('"'), iso_utc_micros(timestamp), F.lit('"')), F.lit("null"))
    return F.concat(
        F.lit('{"sensor_id":'), number(sensor_id),
        F.lit(',"temperature":'), number(temperature),
        F.lit(',"humidity":'), number(humidity),
        F.lit(',"timestamp":'), ts,
        F.lit("}"),
    )
