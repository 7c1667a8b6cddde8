"""Name and category normalisation as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a name.
_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Maximal runs of letters or of non-letters; a letter run starts either the
# text or right after a non-letter, which is where title case puts a capital.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def _simple_upper(ch: Column) -> Column:
    """Upper-case one character with its simple (one-to-one) mapping.

    Spark's ``upper`` applies full mappings, which can expand a character
    (``ß`` becomes ``SS``); where that happens the simple mapping leaves the
    character as it is.
    """
    up = F.upper(ch)
    return F.when(F.length(up) == F.length(ch), up).otherwise(ch)


def _simple_lower(s: Column) -> Column:
    """Lower-case text with simple mappings.

    Two full mappings differ from the simple ones: capital I with dot above expands (its simple
    mapping is plain ``i``), and capital sigma looks at its place in the word (it is always ``σ`` here).
    """
    return F.lower(F.translate(s, "İΣ", "iσ"))


def normalize_name(c: Column | str) -> Column:
    """Strip Unicode white space, then title-case.

    A letter at the start or after any non-letter becomes upper-case, every
    other letter lower-case, so ``o'neil-ray jr`` becomes ``O'Neil-Ray Jr``.
    Unlike ``initcap`` this capitalises after apostrophes and hyphens. Blank
    names become empty text; null stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(col, _UNICODE_EDGE_SPACE, "")
    runs = F.regexp_extract_all(stripped, F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^\p{L}"),
            F.concat(_simple_upper(F.substring(run, 1, 1)), _simple_lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def normalize_gender(c: Column | str) -> Column:
    """Trim, upper-case, then recode MALE to M and FEMALE to F.

    Other values (``OTHER``, ``U``, empty) and null pass through as cleaned.
    """
    col = F.col(c) if isinstance(c, str) else c
    g = F.upper(F.btrim(col, F.lit(" \t\n\r\f\x0b")))
    return F.when(g == "MALE", F.lit("M")).when(g == "FEMALE", F.lit("F")).otherwise(g)


def doctor_label(c: Column | str) -> Column:
    """Display name of a doctor id: ``Doctor 7``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("Doctor "), col.cast("string"))


def fold_label(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case, to compare labels loosely."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
