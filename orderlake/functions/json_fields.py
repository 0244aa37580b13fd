"""Strictly typed JSON parsing and validation.

``from_json`` coerces the number 1 to the string "1" and ignores trailing content, so it cannot
validate messages. This module parses the text once into variants, which preserve each value's
JSON type, and extracts the declared fields from them. Everything runs in the JVM.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import MONEY

MAX_INT = 2**31 - 1
MAX_UNSIGNED_INT = 2**32 - 1
MAX_BIGINT = 2**63 - 1


@dataclass(frozen=True)
class FieldType:
    """A JSON value type and the steps that convert a variant to it, or to null if invalid.

    Each step is a SQL expression in which ``@`` is a placeholder for the previous step's result.
    That result is a computed column, so a step can reference it repeatedly at no extra cost.
    """

    description: str
    steps: tuple[str, ...]


@dataclass(frozen=True)
class Field:
    """A schema field. Optional fields may be missing or null, but must otherwise match the type."""

    name: str
    kind: FieldType
    required: bool = True


_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches a number after a colon that the parser would round to a double (exponent or too long).
_INEXACT_NUMBER = r"\s*+-?(?:[\d.]++[eE]|[\d.]{38})"
# Captures the text before the next such number outside a string, then the number itself.
_NEXT_INEXACT_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!{_INEXACT_NUMBER}))*+:\s*+)({_NUMBER})'
)
# ISO 8601 timestamps. Seconds and offset are required when strict and optional when lenient.
_STRICT_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_LENIENT_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)
# ISO 8601 basic format, without hyphen or colon separators.
_BASIC_TIME_PATTERN = (
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d+)?)(Z|[+-](?:\d\d){1,2})?\z"
)
# Bounds of a Spark timestamp (years 1 to 9999) in epoch milliseconds.
_FIRST_MS = -62_135_596_800_000
_LAST_MS = 253_402_300_799_999

_CAST_TO_STRING = "try_cast(@ AS string)"
_STRING_TEXT = f"IF(schema_of_variant(@) = 'STRING', {_CAST_TO_STRING}, NULL)"
_PRESERVED_DIGITS = "try_cast(@ AS map<string,string>)[seal]"
_IS_NUMBER = "left(schema_of_variant(@), 3) IN ('BIG', 'DEC', 'DOU')"
_NUMBER_TEXT = f"IF({_IS_NUMBER}, {_CAST_TO_STRING}, {_PRESERVED_DIGITS})"
_NUMBER_OR_TEXT = f"coalesce({_PRESERVED_DIGITS}, {_CAST_TO_STRING})"
_NUMERIC_OR_NULL = rf"IF(@ RLIKE r'\A{_NUMBER}\z', @, NULL)"
_IS_ZERO = "@ NOT RLIKE '^[-0.]*[1-9]'"
# Check the magnitude as a double first, because a huge exponent makes a decimal cast very slow.
_ABS_VALUE = "abs(try_cast(@ AS double))"
_TO_MONEY = f"try_cast(CASE WHEN {_ABS_VALUE} < 1e-3 THEN '0' WHEN {_ABS_VALUE} < 1e9 THEN @ END AS {MONEY})"
_TO_POSITIVE_MONEY = f"IF(@ RLIKE '^[0.]*[1-9]', {_TO_MONEY}, NULL)"
# Base-10 exponent of a number's last non-zero digit.
_LAST_DIGIT_EXPONENT = r"""coalesce(try_cast(regexp_extract(@, '[eE](.+)') AS double), 0)
    + length(regexp_extract(@, r'(\d+)'))
    - length(regexp_extract(replace(@, '.'), r'(\d*[1-9])'))"""
_TO_INTEGER = f"""coalesce(try_cast(@ AS bigint), CASE
    WHEN {_IS_ZERO} THEN 0
    WHEN {_ABS_VALUE} < 1e19 AND {_LAST_DIGIT_EXPONENT} >= 0
    THEN try_cast(try_cast(@ AS decimal(38,0)) AS bigint) END)"""
_EXTENDED_TIME = rf"""IF(@ RLIKE r'{_STRICT_TIME_PATTERN}', @, regexp_replace(
    regexp_replace(replace(@, ',', '.'), r'\A(\d{{8}}T\d{{4}})(?![\d.])', r'$1\00'),
    r'{_BASIC_TIME_PATTERN}', '$1-$2-$3T$4:$5:$6$7'))"""
_EPOCH_MS = rf"""unix_millis(try_cast(CASE
    WHEN @ RLIKE r'{_STRICT_TIME_PATTERN}' THEN @
    WHEN @ RLIKE r'{_LENIENT_TIME_PATTERN}' THEN
        regexp_replace(regexp_replace(@, r'(T\d\d:\d\d)(?!:)', '$1:00'), r'(T[\d:.]+)\z', '$1Z')
    END AS timestamp_ltz))"""
_TIMESTAMP = f"IF(@ >= {_FIRST_MS} AND @ <= {_LAST_MS}, timestamp_millis(@), NULL)"


def integer_type(
    min_value: int, max_value: int, *, may_be_quoted: bool = False
) -> FieldType:
    """Build a field type for integers in an inclusive range; values such as 2.0 are accepted."""
    extract_steps = (
        (_NUMBER_OR_TEXT, _NUMERIC_OR_NULL) if may_be_quoted else (_NUMBER_TEXT,)
    )
    range_check = f"IF(@ >= {min_value} AND @ <= {max_value}, @, NULL)"
    return FieldType(
        f"a whole number from {min_value} to {max_value}",
        (*extract_steps, _TO_INTEGER, range_check),
    )


TEXT = FieldType("a string", (_STRING_TEXT,))
IDENTIFIER = FieldType("a non-empty string", (_STRING_TEXT, "IF(@ = '', NULL, @)"))
AMOUNT = FieldType(f"a number that fits {MONEY}", (_NUMBER_TEXT, _TO_MONEY))
PRICE = FieldType(
    f"a number above 0 that fits {MONEY}",
    (_NUMBER_OR_TEXT, _NUMERIC_OR_NULL, _TO_POSITIVE_MONEY),
)
ISO_TIME = FieldType(
    "an ISO 8601 date and time", (_STRING_TEXT, _EXTENDED_TIME, _EPOCH_MS, _TIMESTAMP)
)
UNSIGNED_INT = integer_type(0, MAX_UNSIGNED_INT)
VERSION = integer_type(0, MAX_BIGINT)


def _iter_step_batches(fields: Sequence[Field]) -> Iterator[dict[str, str]]:
    """Yield a mapping of field name to SQL expression for each successive conversion step."""
    for steps in zip_longest(*(field.kind.steps for field in fields), fillvalue="@"):
        yield {field.name: step for field, step in zip(fields, steps)}


def object_array_type(*fields: Field) -> FieldType:
    """Build a field type for a possibly empty array of objects with exactly these fields."""

    def transform_entries(steps: dict[str, str]) -> str:
        field_exprs = (
            f"{step} AS {name}".replace("@", f"entry.{name}")
            for name, step in steps.items()
        )
        return f"transform(@, entry -> struct({', '.join(field_exprs)}))"

    def require_all(condition: str) -> str:
        return f"IF(forall(@, entry -> {condition}), @, NULL)"

    steps = (
        "try_cast(@ AS array<map<string,variant>>)",
        require_all(f"size(entry) = {len(fields)}"),
        *map(transform_entries, _iter_step_batches(fields)),
        require_all(
            " AND ".join(f"entry.{field.name} IS NOT NULL" for field in fields)
        ),
    )
    expected_fields = ", ".join(
        f"{field.name} ({field.kind.description})" for field in fields
    )
    return FieldType(f"an array of objects with exactly {expected_fields}", steps)


def decode(df: DataFrame, text_col: str, fields: Sequence[Field] = ()) -> DataFrame:
    """Parse ``text_col`` as JSON and add a typed column per field, null if missing or invalid.

    Also adds ``json``, a map of all field names to variants, which is null unless the text is
    exactly one JSON object.

    The parser stops after the first value, so the text is wrapped in an array with a trailing
    sentinel object. Its key is the text's own hash (``seal``), so input cannot forge it to close
    the array early. Numbers the parser would round are preserved as strings under the same key.
    """
    quoted_sql = f"""regexp_replace({text_col}, r'{_NEXT_INEXACT_NUMBER}', '$1{{"' || seal || '":"$2"}}')"""
    lossless_sql = (
        f"IF({text_col} RLIKE r':{_INEXACT_NUMBER}', {quoted_sql}, {text_col})"
    )
    parse_sql = (
        f"""try_parse_json('[' || {lossless_sql} || ',{{"' || seal || '":0}}]')"""
    )
    is_single_object = "size(json) = 2 AND get(json, 1)[seal] IS NOT NULL"
    df = df.withColumn("seal", F.md5(text_col))
    df = df.withColumn(
        "json", F.expr(f"try_cast({parse_sql} AS array<map<string,variant>>)")
    )
    df = df.withColumn("json", F.expr(f"IF({is_single_object}, get(json, 0), NULL)"))
    df = df.selectExpr(
        "*", *(f"json['{field.name}'] AS {field.name}" for field in fields)
    )
    for steps in _iter_step_batches(fields):
        df = df.withColumns(
            {name: F.expr(step.replace("@", name)) for name, step in steps.items()}
        )
    return df.drop("seal")


def first_validation_error(fields: Sequence[Field]) -> Column:
    """Return the first validation error message for these fields, or null. Use after ``decode``."""
    cases = ["WHEN json IS NULL THEN 'not a JSON object'"]
    for field in fields:
        value = f"json['{field.name}']"
        should_validate = (
            "true"
            if field.required
            else f"isnotnull({value}) AND !is_variant_null({value})"
        )
        error_message = f"{field.name} must be {field.kind.description}"
        cases.append(
            f"WHEN {field.name} IS NULL AND {should_validate} THEN '{error_message}'"
        )
    return F.expr(f"CASE {' '.join(cases)} END")


def unknown_field_error(fields: Sequence[Field]) -> Column:
    """Return an error message for the first undeclared field, or null. Use after ``decode``."""
    unknown_fields = F.array_except(
        F.map_keys("json"), F.lit([field.name for field in fields])
    )
    return F.concat(F.lit("unknown field "), F.get(unknown_fields, 0))


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator expression to block predicate pushdown.

    A pushed-down filter inlines the expressions it references, which would parse the JSON again
    for every field it uses.
    """
    return df.selectExpr("inline(array(struct(*)))")
