"""Parsing of raw CSV drops stored one physical line per row.

The landing table holds every line of every dropped file (``file_name``,
``line_no``, ``line``). Parsing runs as column expressions on those rows,
so files are checked and typed in parallel, line by line, and per-file
verdicts are ordinary grouped aggregates. ``checked_lines`` parses each line;
all loads work on its result.

Format: comma separated; a field may be enclosed in double quotes, inside
which commas are literal and a doubled quote stands for one quote; a
trailing carriage return is dropped; empty lines are ignored; line 1 is a
header; an empty field is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Schemas bound by position: (column name, type) in file order.
CUSTOMER_FIELDS = [("customerid", "bigint"), ("signup_date", "date"), ("channel", "string"),
                   ("first_subscription_date", "date"), ("cancel_date", "date")]
USAGE_FIELDS = [("CUSTOMERID", "bigint"), ("action_type_id", "bigint"), ("total_usage", "bigint")]
SCHEMAS = {"customers": CUSTOMER_FIELDS, "usage": USAGE_FIELDS}

# Stands for a comma between fields while a line is cut; texts that hold these
# two characters already are written with the escape in front.
_CUT, _ESCAPE = "\u0001", "\u0002"
# \z, unlike $, does not accept a line break at the end.
_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def file_kind(name: Column | str) -> Column:
    """``customers`` or ``usage`` from the file name, NULL for other files."""
    c = F.col(name) if isinstance(name, str) else name
    return F.when(c.contains("/customers"), F.lit("customers")).when(c.contains("/usage"), F.lit("usage"))


def clean_line(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), F.left(c, F.char_length(c) - 1)).otherwise(c)


def split_fields(text: Column) -> Column:
    """Array of field texts: quotes removed, doubled quotes made single,
    empty fields as NULL."""
    def replaced(x: Column, *pairs: tuple[str, str]) -> Column:
        for old, new in pairs:
            x = F.replace(x, F.lit(old), F.lit(new))
        return x

    escaped = replaced(text, (_ESCAPE, _ESCAPE + "b"), (_CUT, _ESCAPE + "a"))
    # Every other piece between quote characters lies outside quotes.
    pieces = F.transform(F.split(escaped, '"', -1), lambda x, i: F.when(i % 2 == 0, replaced(x, (",", _CUT))).otherwise(x))
    raw = F.split(F.array_join(pieces, '"'), _CUT, -1)

    def unquote(f: Column) -> Column:
        inner = F.substring(f, 2, F.length(f) - 2)
        enclosed = (f.startswith('"') & f.endswith('"') & (F.length(f) > 1)
                    & ~replaced(inner, ('""', "")).contains('"'))
        value = F.when(enclosed, replaced(inner, ('""', '"'))).otherwise(f)
        value = replaced(value, (_ESCAPE + "a", _CUT), (_ESCAPE + "b", _ESCAPE))
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def is_integer(field: Column) -> Column:
    """An optional minus sign and digits that fit in 64 bits."""
    return field.rlike(_INTEGER) & field.try_cast("bigint").isNotNull()


def is_date(field: Column) -> Column:
    """A real calendar date written YYYY-MM-DD."""
    return field.rlike(_DATE) & F.try_to_date(field, "yyyy-MM-dd").isNotNull()


def field_ok(field: Column, kind: str) -> Column:
    """Empty (NULL) or well-formed for its type; text takes any value."""
    if kind == "bigint":
        return field.isNull() | is_integer(field)
    if kind == "date":
        return field.isNull() | is_date(field)
    return F.lit(True)


def typed(field: Column, kind: str) -> Column:
    if kind == "bigint":
        return field.try_cast("bigint")
    if kind == "date":
        return F.try_to_date(field, "yyyy-MM-dd")
    return field


def _first_problem(fields: Column, schema: list[tuple[str, str]]) -> Column:
    """Struct (reason, column_name) of the leftmost problem, NULL when none."""
    checks = [F.when(F.size(fields) != len(schema),
                     F.struct(F.lit("field_count").alias("reason"),
                              F.lit(None).cast("string").alias("column_name")))]
    for i, (name, kind) in enumerate(schema):
        if kind == "string":
            continue
        f = F.get(fields, i)
        checks.append(F.when(~field_ok(f, kind),
                             F.struct(F.lit(f"bad_{'integer' if kind == 'bigint' else 'date'}").alias("reason"),
                                      F.lit(name).alias("column_name"))))
    return F.coalesce(*checks)


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every line of customer and usage files with its ``kind``, its ``fields``
    and its first ``problem`` (NULL when good).

    Headers and empty lines hold no data: their ``fields`` are NULL. The raw
    ``line`` stays, so this can be stored once and serve every later step.
    """
    kind, text = file_kind("file_name"), clean_line("line")
    fields = F.when((F.col("line_no") > 1) & (text != ""), split_fields(text))
    problem = F.when(F.col("kind") == "customers", _first_problem(F.col("fields"), CUSTOMER_FIELDS)) \
        .otherwise(_first_problem(F.col("fields"), USAGE_FIELDS))
    return (lines.where(kind.isNotNull())
            .select("file_name", "line_no", "line", kind.alias("kind"), fields.alias("fields"))
            .withColumn("problem", F.when(F.col("fields").isNotNull(), problem)))


def line_audit(checked: DataFrame) -> DataFrame:
    """One row per bad data line: file, line number, reason, column and raw text."""
    return (checked.where(F.col("problem").isNotNull())
            .select("file_name", "line_no", F.col("problem.reason").alias("reason"),
                    F.col("problem.column_name").alias("column_name"), "line"))


def file_status(checked: DataFrame) -> DataFrame:
    """One row per customer or usage file: kind, data lines, ``loaded`` or
    ``rejected`` and the first bad line number."""
    first_bad = F.min(F.when(F.col("problem").isNotNull(), F.col("line_no")))
    return (checked.groupBy("file_name", "kind")
            .agg(F.count("fields").alias("data_lines"), first_bad.alias("first_bad_line"))
            .select("file_name", "kind", "data_lines",
                    F.when(F.col("first_bad_line").isNull(), "loaded").otherwise("rejected").alias("status"),
                    "first_bad_line"))


def accepted_rows(checked: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the files of ``kind`` that have no bad line, with
    ``file_name`` and ``line_no``; nothing from a rejected file."""
    of_kind = checked.where(F.col("kind") == kind)
    rejected = of_kind.where(F.col("problem").isNotNull()).select("file_name").distinct()
    good = of_kind.where(F.col("fields").isNotNull()).join(rejected, "file_name", "left_anti")
    return good.select("file_name", "line_no", *[typed(F.get(F.col("fields"), i), t).alias(name)
                                                 for i, (name, t) in enumerate(SCHEMAS[kind])])


def _missing(field: Column) -> Column:
    return field.isNull() | (field == "NA")


def customers_lenient(checked: DataFrame) -> DataFrame:
    """Notebook-style customer load.

    ``NA`` or an empty field is missing. A file is rejected whole when a line
    has not 5 fields, a customer id that is not an integer, or a signup or
    subscription date that is neither missing nor a real date. An unparsable
    cancel date becomes NULL, and a missing channel becomes ``Unknown``.
    """
    parsed = checked.where((F.col("kind") == "customers") & F.col("fields").isNotNull())
    f = [F.get(F.col("fields"), i) for i in range(5)]
    bad = ((F.size("fields") != 5)
           | ~(_missing(f[0]) | is_integer(f[0]))
           | ~(_missing(f[1]) | is_date(f[1]))
           | ~(_missing(f[3]) | is_date(f[3])))
    rejected = parsed.where(bad).select("file_name").distinct()

    def as_date(x: Column) -> Column:
        return F.when(_missing(x) | ~is_date(x), F.lit(None).cast("date")).otherwise(typed(x, "date"))

    return parsed.join(rejected, "file_name", "left_anti").select(
        "file_name", "line_no",
        F.when(_missing(f[0]), F.lit(None).cast("bigint")).otherwise(f[0].try_cast("bigint")).alias("customerid"),
        as_date(f[1]).alias("signup_date"),
        F.when(_missing(f[2]), F.lit("Unknown")).otherwise(f[2]).alias("channel"),
        as_date(f[3]).alias("first_subscription_date"),
        as_date(f[4]).alias("cancel_date"))


USAGE_NAMES = ["CUSTOMERID", "action_type_id", "total_usage"]


def usage_by_header(checked: DataFrame) -> DataFrame:
    """Usage files bound by header name, so column order does not matter.

    A file is rejected whole when its header lacks a name, a line has another
    field count than the header, or a named field is not an integer (``NA``
    or empty is NULL).
    """
    usage_lines = checked.where(F.col("kind") == "usage")
    header = (usage_lines.where(F.col("line_no") == 1)
              .select("file_name",
                      F.transform(split_fields(clean_line("line")),
                                  lambda h: F.regexp_replace(h, r"(?U)^\s+|\s+$", "")).alias("names")))
    positions = header.select(
        "file_name", F.size("names").alias("width"),
        *[F.array_position("names", n).alias(f"pos_{n}") for n in USAGE_NAMES])
    parsed = usage_lines.where(F.col("fields").isNotNull()).join(positions, "file_name", "left")
    values = {n: F.when(F.col(f"pos_{n}") > 0, F.element_at("fields", F.col(f"pos_{n}").cast("int")))
              for n in USAGE_NAMES}
    missing_name = F.lit(False)
    for n in USAGE_NAMES:
        missing_name = missing_name | F.coalesce(F.col(f"pos_{n}") == 0, F.lit(True))
    bad = missing_name | (F.size("fields") != F.col("width"))
    for n in USAGE_NAMES:
        bad = bad | ~(_missing(values[n]) | is_integer(values[n]))
    flagged = parsed.withColumn("_bad", F.coalesce(bad, F.lit(True)))
    rejected = flagged.where("_bad").select("file_name").distinct()
    headers_missing = positions.where(
        F.greatest(*[F.coalesce(F.col(f"pos_{n}") == 0, F.lit(True)) for n in USAGE_NAMES])).select("file_name")
    dropped = rejected.unionByName(headers_missing).distinct()
    as_long = {n: F.when(_missing(values[n]), F.lit(None).cast("bigint")).otherwise(values[n].try_cast("bigint"))
               for n in USAGE_NAMES}
    return flagged.join(dropped, "file_name", "left_anti").select(
        "file_name", "line_no", as_long["CUSTOMERID"].alias("customerid"),
        as_long["action_type_id"].alias("action_type_id"), as_long["total_usage"].alias("total_usage"))
