"""Rules for tenant ids, which also name per-tenant tables and storage folders."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1 to 100 characters, each a lower-case ASCII letter, digit or underscore,
# judged on the stored text (no trimming, no case folding).
TENANT_ID_PATTERN = r"\A[a-z0-9_]{1,100}\z"
_TENANT_ID_RE = re.compile(r"[a-z0-9_]{1,100}")


def is_valid_tenant_id(c) -> Column:
    """True when the id can safely form a table or folder name; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(TENANT_ID_PATTERN)


def is_valid_tenant_id_text(value) -> bool:
    """The same rule for a Python string."""
    return isinstance(value, str) and _TENANT_ID_RE.fullmatch(value) is not None
