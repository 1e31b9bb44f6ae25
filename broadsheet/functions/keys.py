"""Deterministic content-hash keys, so that a retried write produces the same keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, struct, to_json

SURROGATE_KEY_PREFIX = "generated:"


def digest(*columns: str) -> Column:
    """Hash the columns with SHA-256, distinguishing nulls from empty strings and preserving column boundaries."""
    return sha2(to_json(struct(*columns), {"ignoreNullFields": "false"}), 256)


def generate_surrogate_key(*columns: str) -> Column:
    """Generate a surrogate key for a row with no id. The prefix avoids collisions with publisher ids."""
    return concat(lit(SURROGATE_KEY_PREFIX), digest(*columns))
