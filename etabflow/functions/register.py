"""Column expressions for the register's derived fields.

Every function takes and returns ``Column`` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site-type labels for head offices and other sites.
HEAD_OFFICE_LABEL = "Siège"
SECONDARY_SITE_LABEL = "Établissement"

# Zone codes that mean "not in a priority zone": empty, commune without zone,
# outside any zone.
NON_ZONE_CODES = ("", "CSZ", "HZ")

# Zone-assignment quality codes and their labels.
ZONE_QUALITY_LABELS = {
    "1": "Sûr",
    "2": "Probable",
    "3": "Aléatoire ou indéterminé",
}

# Geocoding quality codes and their labels.
GEOCODING_QUALITY_LABELS = {
    "11": "Voie sûre, numéro trouvé",
    "12": "Voie sûre, position aléatoire dans la voie",
    "21": "Voie probable, numéro trouvé",
    "22": "Voie probable, position aléatoire dans la voie",
    "33": "Voie inconnue, position aléatoire dans la commune",
}

# Leading or trailing Unicode white space (Java's White_Space class).
_OUTER_WHITE_SPACE = r"(?U)\A\s+|\s+\z"
# A year, a month and a day joined by hyphens, ASCII digits, nothing else.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DAYS_PER_YEAR = 365.25


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """Keys and codes as text, with no padding or trimming."""
    return _col(c).cast("string")


def display_name(company: Column | str, surname: Column | str, given: Column | str) -> Column:
    """Company name if not null (even empty), else 'surname given'.

    ``concat`` is null when either part is null, so a person with no first name
    has no display name.
    """
    return F.coalesce(_col(company), F.concat(_col(surname), F.lit(" "), _col(given)))


def site_type(is_head_office: Column | str) -> Column:
    """'Siège' for a head office; any other value, null included, is a site."""
    return F.when(_col(is_head_office), F.lit(HEAD_OFFICE_LABEL)).otherwise(
        F.lit(SECONDARY_SITE_LABEL)
    )


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spacing."""
    return F.regexp_replace(_col(c), _OUTER_WHITE_SPACE, "")


def one_line_address(number: Column | str, street: Column | str) -> Column:
    """'number street', nulls as empty, outer white space removed; never null."""
    joined = F.concat(
        F.coalesce(as_text(number), F.lit("")),
        F.lit(" "),
        F.coalesce(as_text(street), F.lit("")),
    )
    return strip_white_space(joined)


def lenient_date(c: Column | str) -> Column:
    """Parse year-month-day text; anything else, or an impossible day, is null."""
    text = as_text(c)
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, "yyyy-M-d"))


def is_valid_lenient_date(c: Column | str) -> Column:
    """True when :func:`lenient_date` yields a date."""
    return lenient_date(c).isNotNull()


def closure_date(state: Column | str, period_start: Column | str) -> Column:
    """The parsed period start for a site whose state is exactly 'F'."""
    return F.when(_col(state) == F.lit("F"), lenient_date(period_start))


def age_in_years(
    created: Column | str, closed: Column | str, as_of: _dt.date
) -> Column:
    """Years from creation to closure (or ``as_of``), to one decimal.

    Uses parsed date columns. The result may be negative.
    """
    end = F.coalesce(_col(closed), F.lit(as_of))
    return F.round(F.datediff(end, _col(created)) / F.lit(DAYS_PER_YEAR), 1)


def has_zone_code(code: Column | str) -> Column:
    """True for a real zone code: not null, not empty, not a sentinel."""
    c = _col(code)
    return c.isNotNull() & ~c.isin(*NON_ZONE_CODES)


def decode(code: Column | str, labels: dict[str, str]) -> Column:
    """Map exact codes to labels; anything else gives null."""
    c = _col(code)
    expr = None
    for key, label in labels.items():
        expr = (F.when(c == F.lit(key), F.lit(label)) if expr is None
                else expr.when(c == F.lit(key), F.lit(label)))
    return expr


def zone_quality(code: Column | str) -> Column:
    return decode(code, ZONE_QUALITY_LABELS)


def geocoding_quality(code: Column | str) -> Column:
    return decode(code, GEOCODING_QUALITY_LABELS)


def department_of_postcode(postcode: Column | str) -> Column:
    """Department of a postcode: 3 characters for overseas ('97…'), else 2.

    Surrounding white space is removed first; a null postcode gives null.
    """
    p = strip_white_space(postcode)
    return F.when(p.startswith("97"), F.substring(p, 1, 3)).otherwise(F.substring(p, 1, 2))


def raw_department_of_postcode(postcode: Column | str) -> Column:
    """Department from the raw postcode, for partitioned exports: 3 characters
    for '97…', else 2; null unless the postcode starts with two ASCII digits."""
    p = _col(postcode)
    return F.when(
        p.rlike("^[0-9]{2}"),
        F.when(p.startswith("97"), F.substring(p, 1, 3)).otherwise(F.substring(p, 1, 2)),
    )


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def is_active(state: Column | str) -> Column:
    """State exactly 'A'."""
    return F.coalesce(_col(state) == F.lit("A"), F.lit(False))


def ascii_digits(c: Column | str, length: int) -> Column:
    """True when the text is exactly ``length`` ASCII digits; null gives false."""
    return F.coalesce(_col(c).rlike(rf"\A[0-9]{{{length}}}\z"), F.lit(False))


def luhn_valid(digits: Column | str, length: int = 14) -> Column:
    """Luhn check on a text of exactly ``length`` ASCII digits: from the
    right, every second digit is doubled (minus 9 above 9) and the sum must
    divide by 10. Unrolled over the fixed positions so it stays in generated
    code; texts of another shape give false."""
    d = _col(digits)
    total = None
    for k in range(length):
        # k counts from the right: position length - k from the left.
        digit = F.substring(d, length - k, 1).cast("int")
        term = digit if k % 2 == 0 else F.when(digit * 2 > 9, digit * 2 - 9).otherwise(digit * 2)
        total = term if total is None else total + term
    # The digit sum is only evaluated for well-formed texts (casts are strict).
    return F.when(ascii_digits(d, length), total % 10 == 0).otherwise(F.lit(False))


def address_key(
    number: Column | str,
    repetition: Column | str,
    street_type: Column | str,
    street: Column | str,
    postcode: Column | str,
) -> Column:
    """Normalised address for grouping sites at the same place.

    Number, repetition index, street type and street name, each trimmed,
    upper-cased and with inner white-space runs made one space, then the
    trimmed postcode, joined with single spaces skipping nulls. Null when the
    street name or the postcode is null.
    """

    def norm(c: Column | str) -> Column:
        squeezed = F.regexp_replace(F.upper(_col(c)), r"(?U)\s+", " ")
        return strip_white_space(squeezed)

    parts = [norm(number), norm(repetition), norm(street_type), norm(street),
             strip_white_space(_col(postcode))]
    key = F.concat_ws(" ", *parts)
    return F.when(_col(street).isNotNull() & _col(postcode).isNotNull(), key)
