"""Column expressions that turn provider text into typed values.

All functions take and return ``Column`` objects and use only built-in Spark expressions, so they
stay inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English month abbreviations, as the provider writes them in kick-off texts.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Kick-off text such as 'Aug 10 2018 - 7:00pm': month, day, year, hour, minute, am/pm in any case.
KICKOFF_PATTERN = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{1,2}) ([0-9]{4}) - ([0-9]{1,2}):([0-9]{2})([AaPp][Mm])$"

DIGITS = r"^[0-9]+$"
SIGNED_INTEGER = r"^[+-]?[0-9]+$"
NUMERIC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding whitespace; empty text becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def _unsigned(t: Column) -> Column:
    return ~(t.startswith("+") | t.startswith("-"))


# Digit checks avoid regular expressions: casting text to long succeeds exactly for optionally
# signed ASCII digit strings that fit in a long (no fraction, exponent or other digits), so a cast
# plus a sign test decides "digits only" without turning every value into a Java string.


def is_digits(c: Column | str) -> Column:
    """True when the trimmed text is one or more ASCII digits (fitting a long); NULL gives False."""
    t = F.trim(_col(c))
    return F.coalesce(t.try_cast("long").isNotNull() & _unsigned(t), F.lit(False))


def digits_to_long(c: Column | str) -> Column:
    """Long from digit-only text after trimming, else NULL ('N/A', '1O', '-3' and NULL give NULL)."""
    t = F.trim(_col(c))
    return F.when(_unsigned(t), t.try_cast("long"))


def signed_to_long(c: Column | str) -> Column:
    """Long from trimmed text of an optional '-' and digits, else NULL."""
    t = F.trim(_col(c))
    return F.when(~t.startswith("+"), t.try_cast("long"))


def numeric_to_double(c: Column | str) -> Column:
    """Double from trimmed numeric text ('1.37', '2', '1e3'), else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMERIC), t.try_cast("double"))


def kickoff_parts(c: Column | str) -> dict[str, Column]:
    """Calendar fields of a kick-off text; ``matched`` says whether the text has the expected shape.

    One regular-expression match validates the shape; the fields are then cut out with a plain
    split on spaces and ':' (much cheaper than one regular-expression extraction per field).
    """
    t = F.trim(_col(c))
    parts = F.split(t, " ")
    clock = F.get(parts, 4)
    hour12 = F.substring_index(clock, ":", 1).try_cast("int")
    pm = F.lower(F.substring(clock, -2, 2)) == "pm"
    return {
        "matched": F.coalesce(t.rlike(KICKOFF_PATTERN), F.lit(False)),
        "year": F.get(parts, 2).try_cast("int"),
        "month": F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.get(parts, 0)).cast("int"),
        "day": F.get(parts, 1).try_cast("int"),
        "hour12": hour12,
        "hour": (hour12 % 12) + F.when(pm, 12).otherwise(0),
        "minute": F.substring(F.substring_index(clock, ":", -1), 1, 2).try_cast("int"),
    }


def parse_kickoff(c: Column | str) -> Column:
    """Zone-less timestamp from text like 'Aug 10 2018 - 7:00pm'; NULL when it does not parse.

    Day and hour may have one or two digits, am/pm may be in any case.  Impossible dates such as
    'Feb 30' and hours outside 1..12 give NULL instead of an error.
    """
    p = kickoff_parts(c)
    ok = p["matched"] & p["hour12"].between(1, 12) & (p["minute"] < 60)
    return F.when(ok, F.try_make_timestamp_ntz(p["year"], p["month"], p["day"], p["hour"], p["minute"], F.lit(0)))


def kickoff_utc(ntz: Column | str) -> Column:
    """Read a zone-less kick-off as a UTC instant, independent of the session time zone."""
    t = _col(ntz)
    return F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0), F.lit("UTC"))


def timing_tokens(c: Column | str) -> Column:
    """Comma tokens of a goal-timing text; NULL or empty text gives an empty array."""
    t = F.trim(_col(c))
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(F.split(t, ","))


def timings_valid(c: Column | str) -> Column:
    """True when every comma token of the timing text starts with a digit (NULL/empty text is valid)."""
    return F.forall(timing_tokens(c), lambda x: x.rlike("^[0-9]"))


def parse_minutes(c: Column | str) -> Column:
    """Goal minutes: the integer before any apostrophe of each token ('45'2' is 45), order and repeats kept."""
    return F.transform(timing_tokens(c), lambda x: F.regexp_extract(x, "^[0-9]+", 0).try_cast("long"))


def added_time_tokens(c: Column | str) -> Column:
    """Minutes of the tokens written with an apostrophe, i.e. goals in added time."""
    return F.transform(
        F.filter(timing_tokens(c), lambda x: F.instr(x, "'") > 0),
        lambda x: F.regexp_extract(x, "^[0-9]+", 0).try_cast("long"),
    )


PARENTHESIZED = r"\((.*?)\)"


def extract_parenthesized(c: Column | str) -> Column:
    """Text inside the first parentheses, or NULL when there are none."""
    s = _col(c)
    return F.when(s.rlike(PARENTHESIZED), F.regexp_extract(s, PARENTHESIZED, 1))


def strip_parenthesized(c: Column | str) -> Column:
    """Remove every parenthesized group together with the whitespace before it."""
    return F.regexp_replace(_col(c), r"\s*\(.*?\)", "")


def result_code(goals_for: Column | str, goals_against: Column | str) -> Column:
    """'W', 'D' or 'L' from one side's point of view; NULL when a count is NULL."""
    gf, ga = _col(goals_for), _col(goals_against)
    return F.when(gf > ga, "W").when(gf < ga, "L").when(gf == ga, "D")


def result_points(goals_for: Column | str, goals_against: Column | str) -> Column:
    """League points for one side: 3 for a win, 1 for a draw, 0 for a defeat."""
    gf, ga = _col(goals_for), _col(goals_against)
    return F.when(gf > ga, 3).when(gf == ga, 1).when(gf < ga, 0).cast("long")


def three_way(a: Column | str, b: Column | str, greater, smaller, equal) -> Column:
    """Pick ``greater``, ``smaller`` or ``equal`` by comparing ``a`` with ``b`` (values or literals)."""
    x, y = _col(a), _col(b)

    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    return F.when(x > y, lit(greater)).when(x < y, lit(smaller)).when(x == y, lit(equal))


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Ratio rounded to 2 decimals on its exact binary value, halves to even; 0.0 when the numerator is 0.

    ``format_number`` rounds the double's exact value half-even, so 1/8 gives 0.12, 1/40 gives 0.03
    and 3/40 gives 0.07.  NULL numerator or denominator (other than a zero numerator) gives NULL;
    a non-zero numerator over zero shots raises under ANSI division.
    """
    n, d = _col(numerator), _col(denominator)
    q = n.cast("double") / d.cast("double")
    return F.when(n == 0, F.lit(0.0)).otherwise(F.call_function("format_number", q, F.lit("0.00")).cast("double"))
