"""Column expressions: each returns a ``Column`` built from Spark built-ins."""

from etabflow.functions.register import (
    GEOCODING_QUALITY_LABELS,
    HEAD_OFFICE_LABEL,
    NON_ZONE_CODES,
    SECONDARY_SITE_LABEL,
    ZONE_QUALITY_LABELS,
    address_key,
    age_in_years,
    as_text,
    ascii_digits,
    closure_date,
    decode,
    department_of_postcode,
    display_name,
    geocoding_quality,
    has_zone_code,
    is_active,
    is_valid_lenient_date,
    lenient_date,
    luhn_valid,
    one_line_address,
    raw_department_of_postcode,
    site_type,
    strip_white_space,
    utc_day,
    zone_quality,
)

__all__ = [
    "GEOCODING_QUALITY_LABELS",
    "HEAD_OFFICE_LABEL",
    "NON_ZONE_CODES",
    "SECONDARY_SITE_LABEL",
    "ZONE_QUALITY_LABELS",
    "address_key",
    "age_in_years",
    "as_text",
    "ascii_digits",
    "closure_date",
    "decode",
    "department_of_postcode",
    "display_name",
    "geocoding_quality",
    "has_zone_code",
    "is_active",
    "is_valid_lenient_date",
    "lenient_date",
    "luhn_valid",
    "one_line_address",
    "raw_department_of_postcode",
    "site_type",
    "strip_white_space",
    "utc_day",
    "zone_quality",
]
