"""Fragments shared by the DuckDB statements kept beside each job.

DuckDB turns decimal division into a float, so exact means are written as integer
ratios and rounded here with explicit tie rules.
"""

from __future__ import annotations


def sql_ratio_half_even(num: str, den: str, digits: int, precision: int) -> str:
    """SQL for num/den (integer-valued expressions, den > 0) rounded half-to-even.

    The quotient is taken to ``digits + 9`` places with a sticky last digit for a
    non-zero remainder, so ``round_even`` sees a tie only when there is one.
    """
    extra = digits + 9
    scale = 10 ** extra
    a = f"CAST(abs({num}) AS HUGEINT)"
    b = f"CAST({den} AS HUGEINT)"
    q = f"(({a} * {scale}) // {b})"
    sticky = f"(CASE WHEN ({a} * {scale}) % {b} <> 0 AND {q} % 10 = 0 THEN 1 ELSE 0 END)"
    as_dec = f"(CAST({q} + {sticky} AS DECIMAL(38,0)) * CAST('1e-{extra}' AS DECIMAL(38,{extra})))"
    return f"CAST(sign({num}) * round_even({as_dec}, {digits}) AS DECIMAL({precision},{digits}))"


def sql_ratio_half_up(num: str, den: str, digits: int, precision: int) -> str:
    """SQL for num/den (integer-valued, den > 0) rounded with halves away from zero."""
    scale = 10 ** digits
    a = f"CAST(abs({num}) AS HUGEINT)"
    b = f"CAST({den} AS HUGEINT)"
    q = f"(({a} * {scale} * 2 + {b}) // (2 * {b}))"
    return (f"CAST(sign({num}) * CAST({q} AS DECIMAL(38,0)) * CAST('1e-{digits}' AS DECIMAL(38,{digits})) "
            f"AS DECIMAL({precision},{digits}))")
