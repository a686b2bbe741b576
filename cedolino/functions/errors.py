"""Operator-facing explanations of rejected submissions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cedolino.functions.text import after_first, strip

INVALID_MARK = "invalid :"
OVERSPEND_MARK = "overspend"
TRIED_MARK = "tried to spend"


def classify_rejection(error: Column) -> Column:
    """``struct<class, message, hint>`` for a rejection text.

    ``invalid`` when the text names ``invalid :`` (message: the reason after
    it); ``overspend`` when it reports an overspend with the attempted amount;
    otherwise ``other`` with the text itself.  Matching is case-sensitive.
    """
    is_invalid = error.contains(INVALID_MARK)
    is_overspend = error.contains(OVERSPEND_MARK) & error.contains(TRIED_MARK)
    cls = F.when(is_invalid, F.lit("invalid")).when(is_overspend, F.lit("overspend")).otherwise(F.lit("other"))
    message = (
        F.when(is_invalid, strip(after_first(error, INVALID_MARK)))
        .when(
            is_overspend,
            F.concat(F.lit("overspend. Tried to spend: "), strip(after_first(error, TRIED_MARK))),
        )
        .otherwise(error)
    )
    hint = F.when(is_invalid, F.lit("check amount and receiver")).when(is_overspend, F.lit("check balance"))
    return F.struct(cls.alias("class"), message.alias("message"), hint.alias("hint"))
