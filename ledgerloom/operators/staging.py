"""Stage landed extract rows: fixed all-text schema, null tokens turned into nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import null_tokens_to_null
from ledgerloom.schema import NULL_TOKENS, PAYLOAD_COLUMNS, RAW_SCHEMA


def stage_extracts(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """One row per landed row: landing columns copied, payload cells kept byte for byte except
    that a cell equal to a null token becomes null. Columns bind by name; a payload column the
    input lacks (for example ``mid_init``) is all null."""
    present = set(raw.columns)
    cols = []
    for field in RAW_SCHEMA.fields:
        c = F.col(field.name) if field.name in present else F.lit(None)
        c = c.cast(field.dataType)
        if field.name in PAYLOAD_COLUMNS:
            c = null_tokens_to_null(c, tokens)
        cols.append(c.alias(field.name))
    return raw.select(cols)

