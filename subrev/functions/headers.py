"""CSV header cleaning and record splitting, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after its separating comma: a quoted field with doubled quotes
# inside (RFC 4180) and any stray text after it, or another run, in which quotes
# are ordinary text.  The possessive group needs no stack for long fields.
QUOTED = r'"((?:[^"]++|"")*+)"'
CSV_FIELD_PATTERN = rf',({QUOTED}[^,]*|[^,]*)'

# Column renames applied after cleaning, per target table.
RENAMES = {
    "customers": {"id": "customer_id"},
    "invoices": {"id": "invoice_id", "customer": "customer_id", "date": "invoice_ts"},
}

# Tokens that mean a missing value in the exports, besides the empty field.
NULL_TOKENS = ("", "NA")


def split_csv_record(record) -> Column:
    """Array of the unquoted fields of one CSV record (quoted newlines allowed)."""
    rec = F.col(record) if isinstance(record, str) else record
    rec = F.regexp_replace(rec, '^\ufeff(?=")', "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), rec), F.lit(CSV_FIELD_PATTERN), 1)
    inside = lambda f: F.replace(F.regexp_extract(f, f"^{QUOTED}", 1), F.lit('""'), F.lit('"'))
    after = lambda f: F.regexp_extract(f, f"(?s)^{QUOTED}(.*)$", 2)
    return F.transform(raw, lambda f: F.when(f.rlike(f"^{QUOTED}"), F.concat(inside(f), after(f))).otherwise(f))


def clean_header(header) -> Column:
    """Drop a leading byte-order mark, lower-case, trim, ``(utc)`` to ``_utc``, spaces to ``_``."""
    h = F.col(header) if isinstance(header, str) else header
    h = F.regexp_replace(h, "^\ufeff", "")
    h = F.lower(h)
    h = F.regexp_replace(h, r"(?U)^\s+|\s+$", "")
    h = F.regexp_replace(h, r"(?U)\s*\(utc\)\s*", "_utc")
    return F.regexp_replace(h, r"(?U)\s+", "_")


def renamed(cleaned, target) -> Column:
    """The cleaned header after the renames of its target table."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    t = F.col(target) if isinstance(target, str) else target
    expr = c
    for table, mapping in RENAMES.items():
        for old, new in mapping.items():
            expr = F.when((t == table) & (c == old), F.lit(new)).otherwise(expr)
    return expr


def null_token(value) -> Column:
    """NULL for empty fields and the ``NA`` token, else the field."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(~v.isin(*NULL_TOKENS), v)
