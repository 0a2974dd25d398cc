"""Text normalisation that Spark's built-in functions cannot express.

Unicode canonical decomposition has no built-in equivalent, so legal names
are normalised by a vectorised pandas UDF (Arrow batches, one Python call per
batch). The per-value work is a few string operations.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python tasks; shipping them by value
# lets tasks run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Legal-form words removed once from the end of a normalised name.
LEGAL_FORM_WORDS = ("SAS", "SARL", "SA", "SCI", "EURL", "SASU", "SNC", "SCOP")


def normalize_legal_name(text: str | None) -> str | None:
    """Decompose, drop combining marks, upper-case, keep letters and digits
    (others become spaces), squeeze spaces and drop one trailing legal-form
    word. Empty results are None."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    upper = bare.upper()
    cleaned = "".join(
        ch if unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd" else " "
        for ch in upper
    )
    words = cleaned.split()
    if words and words[-1] in LEGAL_FORM_WORDS:
        words = words[:-1]
    return " ".join(words) or None


@F.pandas_udf(T.StringType())
def _normalize_batch(names: pd.Series) -> pd.Series:
    return names.map(normalize_legal_name, na_action="ignore")


def normalized_legal_name(c: Column | str) -> Column:
    """Column form of :func:`normalize_legal_name`."""
    return _normalize_batch(F.col(c) if isinstance(c, str) else c)


def bare_lower_case(text: str) -> str:
    """Decompose, drop combining marks and lower-case; nothing else changes."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).lower()


@F.pandas_udf(T.StringType())
def _bare_batch(texts: pd.Series) -> pd.Series:
    return texts.map(bare_lower_case, na_action="ignore")


# Spark repeats a deterministic call in every filter that it derives from a join.
_bare_once = _bare_batch.asNondeterministic()


def without_case_and_accents(c: Column | str) -> Column:
    """Column form of :func:`bare_lower_case`."""
    return _bare_once(F.col(c) if isinstance(c, str) else c)
