"""Outcome class of a response code.

``'00'`` is an approval (``sukses``); the system failure codes are failures of
the switch or host (``gagal_sistem``); every other code, NULL and padded or
lower-case variants included, is a business decline (``gagal_bisnis``).
Codes are compared exactly, with no trimming or case folding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from atmpulse.config import (GAGAL_BISNIS, GAGAL_SISTEM, SUCCESS_CODES,
                             SUKSES, SYSTEM_FAILURE_CODES)


def classify_outcome(code: Column | str,
                     success_codes: Sequence[str] = SUCCESS_CODES,
                     system_codes: Sequence[str] = SYSTEM_FAILURE_CODES) -> Column:
    code = F.col(code) if isinstance(code, str) else code
    success = list(success_codes)
    system = list(system_codes)
    expr = F.when(code.isin(success), F.lit(SUKSES)) if success else None
    if system:
        expr = (expr.when(code.isin(system), F.lit(GAGAL_SISTEM)) if expr is not None
                else F.when(code.isin(system), F.lit(GAGAL_SISTEM)))
    if expr is None:
        return F.lit(GAGAL_BISNIS)
    return expr.otherwise(F.lit(GAGAL_BISNIS))


def is_approved(code: Column | str) -> Column:
    """True for an approval code, false otherwise (NULL codes are not approvals)."""
    code = F.col(code) if isinstance(code, str) else code
    return F.coalesce(code.isin(list(SUCCESS_CODES)), F.lit(False))


def outcome_counts(outcome: Column | str) -> list[Column]:
    """Row counts per outcome class, for use inside ``agg``."""
    outcome = F.col(outcome) if isinstance(outcome, str) else outcome
    return [
        F.count_if(outcome == F.lit(SUKSES)).alias(SUKSES),
        F.count_if(outcome == F.lit(GAGAL_SISTEM)).alias(GAGAL_SISTEM),
        F.count_if(outcome == F.lit(GAGAL_BISNIS)).alias(GAGAL_BISNIS),
    ]
