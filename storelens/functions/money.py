"""Amounts are published as doubles but summed as decimals, so totals don't depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact(amount: Column | str) -> Column:
    """Cast an amount to a decimal with scale 6."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(28,6)")


def exact_total(amount: Column | str) -> Column:
    """Return the unrounded decimal sum, or zero if there are no non-null amounts."""
    return F.coalesce(F.sum(exact(amount)), F.lit(0))


def round_money(total: Column | str) -> Column:
    """Round a decimal to two places, half away from zero, and cast it to double."""
    return F.round(total, 2).cast("double")


def money_total(amount: Column | str) -> Column:
    """Sum amounts as decimals and round only the final total."""
    return round_money(exact_total(amount))
