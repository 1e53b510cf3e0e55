"""Schema repair: column-name rules, header promotion and per-column type inference.

Type inference must see every value (one bad value keeps a column text), so it is a single
aggregation over the whole table producing one flag pair per column; only that one row of flags
reaches the driver, to build the typed projection.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Characters the match cleansing rule turns into '_': space, newline, tab and , ; { } ( ) =
MATCH_NAME_CHARACTERS = r"[ ,;{}()\n\t=]"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def sanitize_match_name(name: str) -> str:
    """Match rule: each space, newline, tab and each of , ; { } ( ) = becomes '_', then lower-case."""
    return re.sub(MATCH_NAME_CHARACTERS, "_", name).lower()


def normalize_player_name(name: str) -> str:
    """Player rule: each space becomes '_', then lower-case; other characters stay."""
    return name.replace(" ", "_").lower()


def clean_names(names: list[str], rule) -> list[tuple[str, str]]:
    """(source, clean) pairs; two source names mapping to one clean name is an error."""
    pairs = [(n, rule(n)) for n in names]
    seen: dict[str, str] = {}
    for source, clean in pairs:
        if clean in seen and seen[clean] != source:
            raise ValueError(f"columns {seen[clean]!r} and {source!r} both clean to {clean!r}")
        seen[clean] = source
    return pairs


def _rename(df: DataFrame, rule) -> DataFrame:
    return df.toDF(*[clean for _, clean in clean_names(df.columns, rule)])


def normalize_player_names(df: DataFrame) -> DataFrame:
    return _rename(df, normalize_player_name)


def sanitize_match_names(df: DataFrame) -> DataFrame:
    return _rename(df, sanitize_match_name)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _flags(c: str) -> Column:
    t = F.trim(F.col(c))
    missing = t.isNull() | (t == "")
    all_integer = F.bool_and(F.coalesce(t.rlike(INTEGER_TEXT), F.lit(False)))
    all_numeric = F.bool_and(missing | t.rlike(NUMERIC_TEXT))
    kind = F.when(all_integer, "bigint").when(all_numeric, "double").otherwise("string")
    return F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"))


def inferred_types(df: DataFrame) -> DataFrame:
    """(column_name, inferred_type) for every text column, from one pass over all rows.

    'bigint': every value is integer text and none is missing; 'double': every present value is
    numeric (also when no value is present); otherwise 'string'.  Missing means NULL or blank.
    """
    cols = text_columns(df)
    return df.agg(F.array(*[_flags(c) for c in cols]).alias("t")).select(F.inline("t"))


def infer_types(df: DataFrame) -> dict[str, str]:
    """Inferred type per text column, fetched as one small row of flags."""
    return {r["column_name"]: r["inferred_type"] for r in inferred_types(df).collect()}


def cast_inferred(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to their inferred numeric types in one projection."""
    out = []
    for c in df.columns:
        kind = types.get(c, "string")
        if kind == "string":
            out.append(F.col(c))
        else:
            out.append(F.trim(F.col(c)).try_cast(kind).alias(c))
    return df.select(*out)


def promote_header(df: DataFrame, order_col: str, group_col: str | None = None) -> DataFrame:
    """Use the first row (smallest ``order_col``, per ``group_col`` if given) as column names.

    That row is dropped; later rows that repeat the header stay as data.  All groups must carry the
    same header.  Only rows that read like the header are compared with the first row of their group,
    so no other row is shuffled; ``df`` is read several times and should be a stored table.
    """
    data_cols = [c for c in df.columns if c not in (order_col, group_col)]
    key = group_col or "_group"
    keyed = (df if group_col else df.withColumn(key, F.lit(0))).where(F.col(key).isNotNull() & F.col(order_col).isNotNull())
    first = keyed.orderBy(order_col).select(F.array(*[F.col(c) for c in data_cols]).alias("h")).first()
    header = first["h"] if first else []
    like = F.lit(True)
    for c, value in zip(data_cols, header):
        like = like & F.col(c).cast("string").eqNullSafe(F.lit(value))
    firsts = keyed.groupBy(key).agg(F.min(order_col).alias("_first"), F.min(F.when(~like, F.col(order_col))).alias("_first_other"))
    if first is None or not firsts.where("_first = _first_other").isEmpty():
        raise ValueError("groups disagree on the header row")
    names = [n if n is not None else f"_c{i}" for i, n in enumerate(header)]
    repeats = keyed.where(like).join(firsts.select(key, "_first"), key).where(F.col(order_col) != F.col("_first"))
    lead = [F.col(group_col)] if group_col else []
    columns = [*lead, *[F.col(c).alias(n) for c, n in zip(data_cols, names)]]
    return keyed.where(~like).select(*columns).union(repeats.select(*columns))


def reorder_columns(df: DataFrame, columns: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in order; a name the frame lacks comes back as a typed NULL column."""
    types = types or {}
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).cast(types.get(c, "string")).alias(c)
                       for c in columns])


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns by a map, failing the job on a value that is missing or does not convert.

    For loads where a malformed value must stop the load rather than become NULL.
    """
    out = []
    for c in df.columns:
        if c not in types:
            out.append(F.col(c))
            continue
        converted = F.col(c).try_cast(types[c])
        out.append(F.when(converted.isNull(), F.raise_error(F.concat(
            F.lit(f"column {c}: cannot convert "), F.coalesce(F.col(c).cast("string"), F.lit("NULL")))
        )).otherwise(converted).cast(types[c]).alias(c))
    return df.select(*out)
