"""Text rules: headcount parsing, fences, industry keys, templates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipewright import config

# Unicode-aware white space at either end of a string.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def trim_space(c: Column) -> Column:
    """Remove surrounding white space, Unicode spaces and newlines included.

    The pattern tries every character of a text, so it is left to texts that start or end with white space.
    """
    ends = F.concat(F.left(c, F.lit(1)), F.right(c, F.lit(1)))
    return F.when(ends.rlike(r"(?U)\s"), F.regexp_replace(c, _OUTER_SPACE, "")).otherwise(c)


def industry_key(industry: Column) -> Column:
    """Merge key for free-text industries: outer white space trimmed, lower-cased."""
    return F.lower(trim_space(industry))


def headcount_text(numemployees: Column) -> Column:
    """Headcount text reduced to its number part: before the first '-', '+' removed, trimmed."""
    return F.trim(F.replace(F.substring_index(numemployees, "-", 1), F.lit("+"), F.lit("")))


def headcount(numemployees: Column, default: int = config.DEFAULT_HEADCOUNT) -> Column:
    """Employee count from CRM headcount text such as '100-500', '1000+' or '240'.

    Empty or missing text gives ``default``. Anything but ASCII digits gives NULL.
    """
    part = headcount_text(numemployees)
    parsed = F.when(part.rlike(r"\A[0-9]+\z"), part.try_cast("int"))
    return F.when(numemployees.isNull() | (part == ""), F.lit(default)).otherwise(parsed)


def strip_fences(reply: Column) -> Column:
    """Remove every code fence (with an optional 'json' tag), then outer white space."""
    return trim_space(F.when(F.contains(reply, F.lit("```")), F.regexp_replace(reply, "```(json)?", "")).otherwise(reply))


def fill_template(template: Column, values: Mapping[str, Column]) -> Column:
    """Replace each ``{name}`` in ``template`` by its value; NULL values give ''.

    The template is cut at its placeholders before anything is put in, so a
    value that holds a placeholder's text is inserted unchanged.
    """
    names = "|".join(values)
    pieces = F.split(template, rf"(?=\{{(?:{names})\}})|(?<=\{{(?:{names})\}})", -1)

    def filled(piece: Column) -> Column:
        out = piece
        for name, value in values.items():
            out = F.when(piece == "{" + name + "}", F.coalesce(value.cast("string"), F.lit(""))).otherwise(out)
        return out

    return F.array_join(F.transform(pieces, filled), "")


def prompt(company: Column, industry: Column, numemployees: Column, source: Column) -> Column:
    """Scoring prompt from the raw contact properties; NULL properties give ''."""
    parts = [
        F.lit("Company: "), company, F.lit(" | Industry: "), industry,
        F.lit(" | Employees: "), numemployees, F.lit(" | Source: "), source,
    ]
    return F.concat(*[F.coalesce(p, F.lit("")) for p in parts])
