"""Association rule metrics.

Each metric uses the count columns present in every rule table: ``freq_antecedent``, ``freq_consequent`` and
``freq_both``, the number of baskets containing each side and both sides. ``total`` is the total basket count.
A metric is null when its denominator is zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid overflow and precision loss."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def share(count: Column | str, total: int) -> Column:
    """Return ``count`` as a fraction of ``total``."""
    return F.try_divide(count, F.lit(total))


def confidence() -> Column:
    """Return the fraction of baskets containing the antecedent that also contain the consequent."""
    return F.try_divide("freq_both", "freq_antecedent")


def interest(total: int) -> Column:
    """Return the absolute difference between the confidence and the consequent's support."""
    return F.abs(confidence() - share("freq_consequent", total))


def lift(total: int) -> Column:
    """Return the ratio of observed co-occurrence to that expected if the two sides were independent."""
    marginal_product = F.col("freq_antecedent").cast("double") * F.col(
        "freq_consequent"
    )
    return F.try_divide(F.col("freq_both") * float(total), marginal_product)


def conviction(total: int) -> Column:
    """Return the ratio of the rule's expected error rate under independence to its observed error rate."""
    error_rate = F.try_divide(
        F.col("freq_antecedent") - F.col("freq_both"), "freq_antecedent"
    )
    return F.try_divide(share(total - F.col("freq_consequent"), total), error_rate)


def chi_square(total: int) -> Column:
    """Return Pearson's chi-square statistic for the rule's 2x2 contingency table, without continuity correction."""
    antecedent = F.col("freq_antecedent")
    consequent = F.col("freq_consequent")
    deviation = exact_product(F.lit(total), F.col("freq_both")) - exact_product(
        antecedent, consequent
    )
    marginal_product = (
        antecedent.cast("double")
        * consequent
        * (total - antecedent)
        * (total - consequent)
    )
    return F.try_divide(F.pow(deviation.cast("double"), 2) * total, marginal_product)
