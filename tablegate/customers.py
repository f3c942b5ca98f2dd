"""Data contract for labelled customer records, used by the built-in jobs."""

from tablegate.contract import Contract, Field, Kind, Role, RowRule

# Use decimal arithmetic because an 18-digit age can overflow 64 bits when converted to months.
TENURE_EXCESS = "tenure_months - (CAST(age AS DECIMAL(19, 0)) - 18) * 12"

# Integer fast path. Decimals are slow, so they are used only when this overflows and returns null.
_TENURE_CONDITION = "tenure_months <= try_multiply(try_subtract(age, 18), 12)"

TENURE_RULE = RowRule(
    code="tenure_inconsistent_with_age",
    holds=f"coalesce({_TENURE_CONDITION}, {TENURE_EXCESS} <= 0)",
    message="The subscription would have started before the customer turned 18.",
)

# Customer columns in schema order, with their inclusive bounds and allowed values.
CUSTOMERS = Contract(
    fields=(
        Field("customer_id", Kind.TEXT, Role.KEY),
        Field("age", Kind.INTEGER, bounds=(18, 100)),
        Field("tenure_months", Kind.INTEGER, bounds=(0, 120)),
        Field("monthly_spend", Kind.DECIMAL, bounds=(0, 500)),
        Field("support_tickets_90d", Kind.INTEGER, bounds=(0, 20)),
        Field("late_payments_12m", Kind.INTEGER, bounds=(0, 12)),
        Field("usage_hours_monthly", Kind.DECIMAL, bounds=(0, 300)),
        Field("plan_type", Kind.TEXT, allowed=("basic", "standard", "premium")),
        Field("region", Kind.TEXT, allowed=("north", "south", "east", "west")),
        Field("churned", Kind.INTEGER, Role.TARGET, allowed=(0, 1)),
    ),
    row_rules=(TENURE_RULE,),
    missing_tokens=("", "NA", "N/A", "NaN", "NULL", "null"),
)
