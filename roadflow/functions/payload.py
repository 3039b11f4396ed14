"""JSON parsing and serialization for reading payloads.

``from_json`` is the fast path, but it does not detect duplicate keys or trailing content and cannot
report a value's JSON type. The variant parser can, at several times the cost, so it is used only for
payloads that do not exactly match the canonical sensor layout.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.numbers import finite_or_null
from roadflow.schemas import MEASURES, READING_TYPES, to_ddl

NUMERIC_TYPES = {
    name: dtype for name, dtype in READING_TYPES.items() if dtype != "string"
}

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

# Valid JSON values guaranteed to fit each column type. Quantifiers are possessive, so matching needs
# no backtracking or stack growth, regardless of value length.
_UNESCAPED_PATTERN = r'[^"\\\x00-\x1f]*+'
_CANONICAL_VALUE_PATTERNS = {
    "string": rf'"{_UNESCAPED_PATTERN}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_UNESCAPED_PATTERN})*+"',
    "int": r"(?:0|[1-9]\d{0,8}+)",
    "bigint": r"(?:0|[1-9]\d{0,17}+)",
    "double": r"(?:0|[1-9]\d{0,8}+)(?:\.\d{1,20}+)?+",
}

# Keys whose JSON type is validated, mapped to a pattern of the accepted variant types.
_EXPECTED_TYPE_PATTERNS = {
    **dict.fromkeys(("sensor_id", "zone"), "^STRING"),
    **dict.fromkeys(MEASURES, "^(?:BIGINT|DECIMAL|DOUBLE|BOOLEAN)"),
}


def _build_canonical_pattern() -> str:
    """Build a regex for the ten keys in wire order; ``lane`` and one extra trailing key are optional."""
    first, *others = (
        f'"{name}": ?+{_CANONICAL_VALUE_PATTERNS[dtype]}'
        for name, dtype in READING_TYPES.items()
    )
    members = (
        f"(?:, ?+{pattern})?+" if pattern.startswith('"lane"') else f", ?+{pattern}"
        for pattern in others
    )
    extra_key = rf'"(?!(?:{"|".join(READING_TYPES)})")\w++"'
    extra = f"(?:, ?+{extra_key}: ?+(?:{_CANONICAL_VALUE_PATTERNS['string']}|{_CANONICAL_VALUE_PATTERNS['double']}))?+"
    return rf"\A\{{{first}{''.join(members)}{extra}\}}\z"


def has_canonical_layout(payload: Column) -> Column:
    """Return whether a payload is guaranteed to be a valid JSON object that needs no type coercion."""
    return payload.rlike(_build_canonical_pattern()).eqNullSafe(True)


def parse_raw_fields(payload: Column) -> Column:
    """Parse the fields that have the expected JSON type into a struct, with ``vehicle_count`` as a double.

    String fields hold the compact JSON of any non-string value. The corrupt-record field ``misfit`` is
    populated if the payload is malformed or a numeric field has a non-numeric type.
    """
    schema = to_ddl({**READING_TYPES, "vehicle_count": "double", "misfit": "string"})
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "misfit",
    }
    return F.from_json(payload, schema, options)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def parse_strict_json(payload: Column) -> Column:
    """Parse a payload as a variant; null unless it is exactly one valid JSON value.

    Spark stops reading after the first value, so the payload is wrapped in an array with its own
    hash appended as a sentinel. A payload cannot feasibly contain its own hash, so the sentinel
    is the second element only if there is no trailing content.
    """
    sentinel = F.xxhash64(payload)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), payload, F.lit(","), sentinel, F.lit("]"))
    )
    return _bind(
        wrapped,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == sentinel,
            F.try_variant_get(parsed, "$[0]", "variant"),
        ),
    )


def status(payload: Column, parsed: Column) -> Column:
    """Return ``empty``, ``malformed``, ``object`` or ``not_object``, given the :func:`parse_strict_json` result."""
    trimmed = F.btrim(payload, F.lit(" \t\r\n"))
    return (
        F.when(payload.isNull() | (trimmed == ""), "empty")
        .when(parsed.isNull(), "malformed")
        .when(trimmed.startswith("{"), "object")
        .otherwise("not_object")
    )


def json_type(variant_col: str) -> Column:
    """Return the JSON type name of a variant column."""
    return F.expr(f"""decode(substring_index(schema_of_variant({variant_col}), '<', 1),
            'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',
            'ARRAY', 'array', 'OBJECT', 'object', 'number')""")


def _coerce_numeric(value: Column, dtype: str) -> Column:
    """Coerce a variant to a number: integer casts truncate, booleans give 1 or 0, numeric strings are parsed."""
    number = F.try_variant_get(value, "$", dtype)
    pattern, number = (
        (_DECIMAL_PATTERN, finite_or_null(number))
        if dtype == "double"
        else (_INTEGER_PATTERN, number)
    )
    is_non_string = F.schema_of_variant(value) != "STRING"
    return F.when(is_non_string | value.cast("string").rlike(pattern), number)


def inspect_payload(payload: Column) -> Column:
    """Return a struct of the details that :func:`parse_raw_fields` cannot provide for an arbitrary payload.

    * ``status``: see :func:`status`;
    * ``absent``: the reading keys missing from the payload;
    * ``mistyped``: a non-string sensor id or zone, and measures that are neither numeric nor boolean;
    * the four numeric fields after coercion, null where coercion fails.
    """

    def build_diagnostics(parsed: Column) -> Column:
        def get_field(name: str) -> Column:
            return F.try_variant_get(parsed, f"$.{name}", "variant")

        mistyped = (
            F.when(~F.schema_of_variant(get_field(name)).rlike(type_pattern), name)
            for name, type_pattern in _EXPECTED_TYPE_PATTERNS.items()
        )
        return F.struct(
            status(payload, parsed).alias("status"),
            F.array_except(
                F.lit(list(READING_TYPES)), F.json_object_keys(payload)
            ).alias("absent"),
            F.array_compact(F.array(*mistyped)).alias("mistyped"),
            *(
                _coerce_numeric(get_field(name), dtype).alias(name)
                for name, dtype in NUMERIC_TYPES.items()
            ),
        )

    return _bind(parse_strict_json(payload), build_diagnostics)


def parse_stored_fields(line: Column, raw_fields: Column) -> Column:
    """Build the ten-field reading struct for a lake line from its :func:`parse_raw_fields` result.

    No coercion or defaults are applied. A mistyped or overflowing value nulls only its own field, a
    fractional count is truncated, and a malformed line nulls the whole struct.
    """
    fields = {name: raw_fields[name] for name in READING_TYPES}
    fields["vehicle_count"] = fields["vehicle_count"].try_cast("int")
    fields |= {
        name: finite_or_null(fields[name])
        for name in ("average_speed", "occupancy_rate")
    }
    is_valid_json = raw_fields["misfit"].isNull() | F.try_parse_json(line).isNotNull()
    return F.when(
        is_valid_json, F.struct(*(value.alias(name) for name, value in fields.items()))
    )


def to_single_line(payload: Column) -> Column:
    """Collapse valid JSON onto one line. Raw line breaks only occur between tokens, so no value changes."""
    is_clean = (
        F.is_valid_utf8(payload) & ~payload.contains("\n") & ~payload.contains("\r")
    )
    return F.trim(
        F.when(is_clean, payload).otherwise(F.regexp_replace(payload, r"[\r\n]", " "))
    )


def to_json_payload(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object in a ``payload`` column, keeping null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("payload")


def wire_payload() -> Column:
    """Serialize the ten reading columns in sensor wire format. JSON lacks NaN and infinity, so they become null."""
    fields = READING_TYPES.items()
    return to_json_payload(
        *(
            finite_or_null(F.col(n)).alias(n) if dtype == "double" else n
            for n, dtype in fields
        )
    )
