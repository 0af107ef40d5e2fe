"""Strict text-to-type casts for staging.

Raw API fields arrive as text.  Staging accepts exactly these forms and fails
the job on anything else, so a bad value never turns silently into NULL:

* integer: an optionally signed decimal in range, surrounding white space ignored
* boolean: ``0``, ``1``, ``true`` or ``false``, case ignored
* date:    a valid ``YYYY-MM-DD``

NULL stays NULL.  Every expression is a built-in Spark expression, so the casts
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BOOL_TRUE = ["1", "true"]
BOOL_FALSE = ["0", "false"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_value(c: str | Column, sql_type: str = "int") -> Column:
    """The integer value of valid text, NULL otherwise (never fails).

    Spark's ``try_cast`` already reads exactly an optionally signed decimal
    with surrounding white space and returns NULL out of range, so no regular
    expression is needed.
    """
    return _col(c).try_cast(sql_type)


def int_ok(c: str | Column, sql_type: str = "int") -> Column:
    """True when non-NULL text is a valid integer of ``sql_type``."""
    return int_value(c, sql_type).isNotNull()


def bool_value(c: str | Column) -> Column:
    """True for 1/true, false for 0/false (case ignored), NULL otherwise.

    ``0`` and ``1`` are matched first so the case folding runs only for the
    rare spelled-out flags.
    """
    c = _col(c)
    low = F.lower(c)
    return (
        F.when(c == "1", F.lit(True))
        .when(c == "0", F.lit(False))
        .when(low.isin(*BOOL_TRUE), F.lit(True))
        .when(low.isin(*BOOL_FALSE), F.lit(False))
    )


def bool_ok(c: str | Column) -> Column:
    return bool_value(c).isNotNull()


def date_value(c: str | Column) -> Column:
    """The date of valid ``YYYY-MM-DD`` text, NULL otherwise (never fails).

    The shape is checked with cheap character tests (ten characters, digits
    at both ends, dashes at positions 5 and 8); ``try_cast`` then rejects
    impossible days such as February 30.
    """
    c = _col(c)
    shaped = (
        (F.length(c) == 10)
        & (c.substr(5, 1) == "-")
        & (c.substr(8, 1) == "-")
        & c.substr(1, 1).between("0", "9")
        & c.substr(10, 1).between("0", "9")
    )
    return F.when(shaped, c.try_cast("date"))


def date_ok(c: str | Column) -> Column:
    return date_value(c).isNotNull()


def _fail(name: str, c: Column, kind: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot cast {name} to {kind}: '"), c, F.lit("'")))


def _strict(value: Column, c: Column, name: str, kind: str) -> Column:
    # The value is computed once; the error branch runs only for non-NULL text
    # that did not convert.
    return F.when(c.isNull(), F.lit(None).cast(kind)).otherwise(
        F.coalesce(value, _fail(name, c, kind).cast(kind))
    )


def strict_int(c: str | Column, name: str | None = None, sql_type: str = "int") -> Column:
    """Cast text to an integer type, failing the job on invalid text."""
    label = name or (c if isinstance(c, str) else "value")
    return _strict(int_value(c, sql_type), _col(c), label, sql_type)


def strict_bool(c: str | Column, name: str | None = None) -> Column:
    """Cast a text flag to boolean, failing the job on anything but 0/1/true/false."""
    label = name or (c if isinstance(c, str) else "value")
    return _strict(bool_value(c), _col(c), label, "boolean")


def strict_date(c: str | Column, name: str | None = None) -> Column:
    """Cast ``YYYY-MM-DD`` text to a date, failing the job on any other text."""
    label = name or (c if isinstance(c, str) else "value")
    return _strict(date_value(c), _col(c), label, "date")


CAST_CHECKS = {"int": int_ok, "bigint": lambda c: int_ok(c, "bigint"), "boolean": bool_ok, "date": date_ok}


def strict_cast(c: str | Column, sql_type: str, name: str | None = None) -> Column:
    """Dispatch to the strict cast for ``sql_type`` (int, bigint, boolean or date)."""
    if sql_type in ("int", "bigint"):
        return strict_int(c, name, sql_type)
    if sql_type == "boolean":
        return strict_bool(c, name)
    if sql_type == "date":
        return strict_date(c, name)
    raise ValueError(f"no strict cast to {sql_type}")


def strict_sql(name: str, sql_type: str) -> str:
    """``strict_cast`` of the column ``name`` as SQL text, for views that a catalog keeps."""
    c = "`" + name.replace("`", "``") + "`"
    value = {
        "boolean": f"CASE WHEN lower({c}) IN ('1', 'true') THEN true WHEN lower({c}) IN ('0', 'false') THEN false END",
        "date": f"CASE WHEN length({c}) = 10 AND substr({c}, 5, 1) = '-' AND substr({c}, 8, 1) = '-' AND substr({c}, 1, 1) BETWEEN '0' AND '9'"
                f" AND substr({c}, 10, 1) BETWEEN '0' AND '9' THEN try_cast({c} AS date) END",
    }.get(sql_type, f"try_cast({c} AS {sql_type})")
    fail = f"raise_error(concat('cannot cast ', '{name}', ' to {sql_type}: ', {c}))"
    return f"CASE WHEN {c} IS NOT NULL THEN coalesce({value}, CAST({fail} AS {sql_type})) END"


def utc_day(c: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))
