"""JSON values as Spark VARIANT columns.

Payloads arrive as text.  ``parse`` turns each into a VARIANT (NULL when the text is not
JSON), and the helpers below read kinds and fields from it without leaving the JVM, so no
per-row Python runs.

A VARIANT keeps a number's value but not its text: ``2.50`` would come back as ``2.5``.  So
numbers are marked before parsing: they become strings that begin with ``#``, and strings
that begin with ``#`` get a second one.  The helpers here take the marks off again; other
VARIANT functions would show them.

JSON kinds follow the JSON grammar: 'array', 'boolean', 'null', 'number',
'object' and 'string'.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A string of decimal digits, optionally signed, converts to a whole number.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Spark's JSON reader takes 'text' and NaN unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number as JSON writes it, with the end of a value behind it.
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?=\s*+(?:[,\]}]|\z))"
_CHARACTERS = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# From the last match on: other text and strings, then a number or a string that begins with '#'.
_TO_MARK = rf'(?s)\G((?:[^"0-9-]++|"(?!#){_CHARACTERS}")*+)(?:({_NUMBER})|"(#{_CHARACTERS})")'

# Marks in the text of an array or object; a quote inside a string has a backslash before it.
_MARKED_NUMBER, _MARKED_HASH = r'(?<!\\)"#(-?[0-9][^"]*+)"', r'(?<!\\)"##'


def compact(text: Column | str) -> Column:
    """JSON text without the white space between its values; numbers and strings stay as written."""
    return F.regexp_replace(_col(text), rf'(?s)\G((?:[^"\s]++|"{_CHARACTERS}")*+)\s++', "$1")


def _marked(text: Column) -> Column:
    """JSON text with its numbers marked.  Text that is not JSON stays so: marking ends at
    the first number that is malformed or out of place."""
    return F.regexp_replace(text, _TO_MARK, '$1"#$2$3"')


def _unmarked(text: Column) -> Column:
    """Text of an array or object without its marks."""
    return F.regexp_replace(F.regexp_replace(text, _MARKED_NUMBER, "$1"), _MARKED_HASH, '"#')


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANT values take objects that repeat a key; the last value counts.

    Spark has this as a session setting only. Without it such an object is no VARIANT.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json(text: Column | str) -> Column:
    """True if the whole text is one JSON value, of any size; false otherwise and for NULL.

    Spark's parsers stop after the first value and ignore what follows. So the text is
    read as a member of an object, with another member behind it, and as the only element
    of an array: text after the value breaks at least one of the two. Neither builds the value.
    """
    text = _col(text)
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')), "end int", STRICT)
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce((element == 1) & (member["end"] == 1), F.lit(False))


def parse(text: Column | str) -> Column:
    """Parse JSON text to a VARIANT; NULL for SQL NULL, text that is not JSON, or a value
    above the size limit of a VARIANT (see ``elements`` for long arrays)."""
    return F.when(is_json(text), F.try_parse_json(_marked(_col(text))))


def elements(text: Column | str) -> Column:
    """Elements of a JSON array as ``array<variant>``; NULL for any other text.

    Each element is a VARIANT of its own, so the array may exceed a VARIANT's size limit.
    One parse both reads and checks the text: it is the first of two arrays, and the second
    one, its hash, is found only if nothing but the array stands before it.
    """
    text = _col(text)
    end = F.xxhash64(text).cast("string")
    both = F.from_json(F.concat(F.lit("["), _marked(text), F.lit(',["'), end, F.lit('"]]')), "array<array<variant>>", STRICT)
    last = F.try_variant_get(F.get(F.get(both, F.lit(1)), F.lit(0)), "$", "string")
    return F.when((F.size(both) == 2) & (last == end), F.get(both, F.lit(0)))


def _step(name: str) -> str:
    """One path step naming a member; the path grammar has no escapes, so quote by content."""
    name = f"#{name}" if name.startswith("#") else name
    if "'" not in name:
        return f"['{name}']"
    if '"' not in name:
        return f'["{name}"]'
    raise ValueError(f"a member name with both quote kinds cannot be addressed: {name!r}")


def field(value: Column, name: str) -> Column:
    """Member ``name`` of an object VARIANT (case-sensitive); NULL when absent.

    A JSON null member gives a VARIANT null, which ``kind`` reports as 'null'.
    """
    return F.try_variant_get(value, "$" + _step(name), "variant")


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT, or NULL when the value itself is SQL NULL."""
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(F.try_variant_get(value, "$", "string").rlike("^#[^#]"), F.lit("number"))
            .otherwise(F.lit("string")))


def _own_text(value: Column) -> Column:
    """Text of a string or number, without its mark."""
    return F.regexp_replace(F.try_variant_get(value, "$", "string"), "^#", "")


def text_kind(text: Column) -> Column:
    """JSON kind of valid JSON text, read from its first non-blank character.

    Constant time whatever the document size; only meaningful where the text
    parses (check with ``parse``).
    """
    first = F.regexp_extract(text, r"^[ \t\r\n]*(\S)", 1)
    return (F.when(first == "[", F.lit("array")).when(first == "{", F.lit("object"))
            .when(first == '"', F.lit("string")).when(first == "n", F.lit("null"))
            .when(first.isin("t", "f"), F.lit("boolean")).otherwise(F.lit("number")))


def text_is_falsy(text: Column, k: Column) -> Column:
    """Falsiness of valid JSON text of kind ``k``.

    Empty arrays and objects are recognised on the text, so a large document
    is not walked; only single values are parsed.
    """
    return (F.when(k == "array", text.rlike(r"^\s*\[\s*\]\s*$"))
            .when(k == "object", text.rlike(r"^\s*\{\s*\}\s*$"))
            .otherwise(is_falsy(F.try_parse_json(_marked(text)), k)))


def _whole(number: Column) -> Column:
    """A number's text as bigint; NULL if it has a fractional part or doesn't fit."""
    as_double = number.try_cast("double")
    return (F.when(number.rlike(SIGNED_DIGITS), number.try_cast("bigint"))
            .when(as_double == F.floor(as_double), number.try_cast("decimal(38,0)").try_cast("bigint")))


def is_whole_number(value: Column, k: Column | None = None) -> Column:
    """True for a JSON number with no fractional part that fits in a bigint."""
    k = kind(value) if k is None else k
    return (k == "number") & _whole(_own_text(value)).isNotNull()


def as_array(value: Column) -> Column:
    """Elements of an array VARIANT as ``array<variant>``; NULL for other kinds."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_object(value: Column) -> Column:
    """Members of an object VARIANT as ``map<string, variant>``; NULL otherwise."""
    members = F.try_variant_get(value, "$", "map<string,variant>")
    return F.transform_keys(members, lambda name, _: F.regexp_replace(name, "^#", ""))


def is_falsy(value: Column, k: Column | None = None) -> Column:
    """True for [], {}, null, false, 0 and "" (JSON values that carry nothing)."""
    k = kind(value) if k is None else k
    return (F.when(value.isNull(), F.lit(None).cast("boolean"))
            .when(k == "null", F.lit(True))
            .when(k == "boolean", ~F.try_variant_get(value, "$", "boolean"))
            .when(k == "number", _own_text(value).try_cast("double") == 0)
            .when(k == "string", F.try_variant_get(value, "$", "string") == "")
            .when(k == "array", F.array_size(as_array(value)) == 0)
            .otherwise(F.schema_of_variant(value) == "OBJECT<>"))


def to_bigint(value: Column, k: Column | None = None) -> Column:
    """Whole JSON numbers and signed digit strings as bigint; anything else NULL."""
    k = kind(value) if k is None else k
    text = F.try_variant_get(value, "$", "string")
    return (F.when(k == "number", _whole(_own_text(value)))
            .when((k == "string") & text.rlike(SIGNED_DIGITS), text.try_cast("bigint")))


def to_text(value: Column, k: Column | None = None) -> Column:
    """JSON strings unchanged, numbers as they were written; other non-null values as JSON text."""
    k = kind(value) if k is None else k
    return (F.when(k.isin("string", "number"), _own_text(value))
            .when(k != "null", _unmarked(F.to_json(value))))


def to_boolean(value: Column, k: Column | None = None) -> Column:
    """A JSON boolean as boolean; every other value NULL."""
    k = kind(value) if k is None else k
    return F.when(k == "boolean", F.try_variant_get(value, "$", "boolean"))


def to_double(value: Column, k: Column | None = None) -> Column:
    """A JSON number as double; every other value NULL."""
    k = kind(value) if k is None else k
    return F.when(k == "number", _own_text(value).try_cast("double"))


def typed_value(value: Column, type_name: str, k: Column | None = None) -> Column:
    """Convert a VARIANT member to the given column type by the rules above."""
    if type_name == "bigint":
        return to_bigint(value, k)
    if type_name == "double":
        return to_double(value, k)
    if type_name == "boolean":
        return to_boolean(value, k)
    return to_text(value, k)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _path(names: tuple[str, ...]) -> str:
    """SQL literal of the JSON path to a nested member (names case-sensitive)."""
    return _sql_string("$" + "".join(_step(n) for n in names))


def kind_sql(name: str) -> str:
    """``kind`` of the VARIANT column ``name`` as one SQL expression."""
    c = _q(name)
    s = f"schema_of_variant({c})"
    return (f"CASE WHEN {c} IS NULL THEN CAST(NULL AS STRING) WHEN {s} = 'VOID' THEN 'null' "
            f"WHEN startswith({s}, 'OBJECT') THEN 'object' WHEN startswith({s}, 'ARRAY') THEN 'array' "
            f"WHEN {s} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN try_variant_get({c}, '$', 'string') RLIKE '^#[^#]' THEN 'number' ELSE 'string' END")


def typed_sql(value: str, type_name: str, kind: str) -> str:
    """``typed_value`` of VARIANT column ``value`` with kind column ``kind``, as SQL.

    Building each conversion as one SQL string keeps the cost of defining a
    wide table to one call per column.
    """
    v, k = _q(value), _q(kind)
    text = f"regexp_replace(try_variant_get({v}, '$', 'string'), '^#', '')"
    if type_name == "bigint":
        digits, as_double = f"{text} RLIKE r'{SIGNED_DIGITS}'", f"try_cast({text} AS DOUBLE)"
        return (f"CASE WHEN {k} NOT IN ('number', 'string') THEN NULL WHEN {digits} THEN try_cast({text} AS BIGINT) "
                f"WHEN {k} = 'number' AND {as_double} = floor({as_double}) "
                f"THEN try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT) END")
    if type_name == "double":
        return f"CASE WHEN {k} = 'number' THEN try_cast({text} AS DOUBLE) END"
    if type_name == "boolean":
        return f"CASE WHEN {k} = 'boolean' THEN try_variant_get({v}, '$', 'boolean') END"
    nested = f"regexp_replace(regexp_replace(to_json({v}), r'{_MARKED_NUMBER}', '$1'), r'{_MARKED_HASH}', '\"#')"
    return f"CASE WHEN {k} IN ('number', 'string') THEN {text} WHEN {k} <> 'null' THEN {nested} END"


def with_members(df, source: str, members: dict[str, tuple[str, ...]], prefix: str = "_j"):
    """Add each named member of the VARIANT column ``source`` and its kind as columns.

    ``members`` maps an output stem to a member path (a tuple of names).  The
    result has ``<prefix>_<stem>`` (VARIANT) and ``<prefix>_<stem>_kind``,
    each evaluated once per row (see ``tierline.operators.projection``).
    """
    from tierline.operators.projection import with_columns_once
    extracted = {f"{prefix}_{stem}": F.expr(f"try_variant_get({_q(source)}, {_path(path)}, 'variant')")
                 for stem, path in members.items()}
    df = with_columns_once(df, extracted)
    return with_columns_once(df, {f"{name}_kind": F.expr(kind_sql(name)) for name in extracted})
