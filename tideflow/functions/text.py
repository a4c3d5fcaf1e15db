"""String splitting with the semantics of Java's ``String.split``.

``"a  b ".split(" ")`` gives ``["a", "", "b"]``: empty pieces between or
before separators are kept, trailing empty pieces are dropped, a string
made only of separators gives no piece, and the empty string gives one
empty piece.  Spark's ``split`` keeps trailing pieces, hence this helper.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_split(col: Column, sep: str) -> Column:
    """Split ``col`` at every occurrence of the literal ``sep``."""
    pattern = re.escape(sep)
    stripped = F.regexp_replace(col, f"(?:{pattern})+\\z", "")
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )
