"""Parser for tab-separated score lines: name, age, gender, score.

Files may end lines with CRLF; one trailing carriage return is removed before
splitting.  Fields after the fourth are ignored.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from linesmith.functions import field, int_or_null, split_fields
from linesmith.sources.lines import LineClassifier

SCORE_FIELDS = 4
SCORE_COLUMNS = ["line_id", "file_name", "line_no", "name", "age", "gender", "score"]


def _without_final_cr(line):
    """The line without one trailing carriage return (CRLF files)."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _score_parser() -> dict:
    f = F.col("_f")
    return dict(
        prepare={"_f": split_fields(_without_final_cr(F.col("line")), "\t")},
        header=None,
        checks=[("field_count", F.col("_n") < SCORE_FIELDS),
                ("bad_age", F.col("age").isNull()),
                ("bad_score", F.col("score").isNull())],
        values={"_n": F.size(f), "name": field(f, 0), "age": int_or_null(field(f, 1)),
                "gender": field(f, 2), "score": int_or_null(field(f, 3))},
    )


classify_score_lines = LineClassifier(_score_parser)
