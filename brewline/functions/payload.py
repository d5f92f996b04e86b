"""Column functions that read listing payload text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work unchanged on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewline.schemas import PAYLOAD_FIELDS, PAYLOAD_SCHEMA

# Quality outcomes of a bronze row, in the order they are tested.
OUTCOME_EMPTY = "empty"
OUTCOME_MALFORMED = "malformed"
OUTCOME_MISSING_STATE = "missing_state"
OUTCOME_KEPT = "kept"
OUTCOMES = (OUTCOME_EMPTY, OUTCOME_MALFORMED, OUTCOME_MISSING_STATE, OUTCOME_KEPT)


def parse_payload(json_col: Column | str, schema=PAYLOAD_SCHEMA) -> Column:
    """Payload text to a struct of text fields, permissively.

    Keys match case-sensitively; unknown keys are ignored; absent keys and
    JSON nulls give NULL; numbers, booleans, arrays and objects come back as
    their JSON text. Text that is not exactly one JSON object gives NULL: it is
    parsed inside another object, so single quotes, a bare ``NaN`` or text after
    the closing brace break the whole and its last key is missing. Only further
    keys of that other object could follow; as an item of an array they break it.
    """
    fields = schema if isinstance(schema, str) else ", ".join(f"{f.name} string" for f in schema.fields)
    whole = F.from_json(
        F.concat(F.lit('{"p":'), _col(json_col), F.lit(',"end":1}')), f"p struct<{fields.replace(' string', ':string')}>, end int",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    text = F.rtrim(_col(json_col))
    one_brace = F.instr(text, "}") == F.length(text)  # nothing can follow, as in nearly all payloads
    alone = one_brace | (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    closed = F.filter(F.array(whole), lambda w: (w.getField("end") == 1) & alone)
    return F.get(F.transform(closed, lambda w: w.getField("p")), F.lit(0))


def payload_columns(struct_col: Column | str, fields=PAYLOAD_FIELDS) -> list[Column]:
    """The struct's fields as top-level columns, in payload order."""
    s = _col(struct_col)
    return [s.getField(f).alias(f) for f in fields]


def encode_record(*cols: Column | str) -> Column:
    """Fields as the text of one JSON object; NULL fields are kept as JSON null."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})


def is_object(json_col: Column | str) -> Column:
    """True when the text is exactly one JSON object, by the rule of ``parse_payload``."""
    return parse_payload(json_col, "state string").isNotNull()


def is_blank(text: Column | str) -> Column:
    """True when the text is NULL or holds only white space."""
    c = _col(text)
    return c.isNull() | c.rlike(r"^\s*$")


def quality_outcome(json_col: Column | str) -> Column:
    """One outcome per bronze row: empty, malformed, missing_state or kept.

    A row is kept exactly when its parsed state is not NULL, which is the
    silver rule, so the kept count always equals the silver row count.
    """
    j = _col(json_col)
    parsed = F.array(parse_payload(j, "state string"))  # read once, in the lambda below
    return F.when(is_blank(j), F.lit(OUTCOME_EMPTY)).otherwise(F.get(F.transform(parsed, payload_outcome), F.lit(0)))


def payload_outcome(payload: Column) -> Column:
    """Outcome of a parsed payload whose text was not blank."""
    return (
        F.when(payload.isNull(), F.lit(OUTCOME_MALFORMED))
        .when(payload.getField("state").isNull(), F.lit(OUTCOME_MISSING_STATE))
        .otherwise(F.lit(OUTCOME_KEPT))
    )


def json_type(variant_col: Column | str) -> Column:
    """JSON type name of a variant value: string, number, boolean, null, array or object."""
    t = F.upper(F.schema_of_variant(_col(variant_col)))
    return (
        F.when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == F.lit("STRING"), F.lit("string"))
        .when(t == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(t == F.lit("VOID"), F.lit("null"))
        .when(t.isNull(), F.lit(None).cast("string"))
        .otherwise(F.lit("number"))
    )


def utf8_text(binary_col: Column | str) -> Column:
    """Bytes to text when they are valid UTF-8, else NULL."""
    return F.try_validate_utf8(_col(binary_col).cast("string"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
