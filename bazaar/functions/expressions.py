"""Column expressions for the shop's business formulas.

All of them are built from ``pyspark.sql.functions``, so they run inside
whole-stage code generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar import schemas

# Statuses of the shop's orders and the moves a status change may make.
DELIVERED = "delivered"
OPEN_STATUSES = ("pending", "confirmed", "shipped")
ALLOWED_MOVES = (
    ("pending", "confirmed"),
    ("pending", "cancelled"),
    ("confirmed", "shipped"),
    ("shipped", "delivered"),
)

# Payment methods that must carry a transaction id, and those that must not.
METHODS_WITH_TRANSACTION_ID = ("eSewa", "Khalti", "IME Pay", "Credit Card", "Debit Card")
METHODS_WITHOUT_TRANSACTION_ID = ("Cash on Delivery", "Bank Transfer")

# Floors that repricing never goes below.
PRICE_FLOOR = 50
COST_FLOOR = 20


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def age_in_years(birth: Column | str, as_of=None) -> Column:
    """Completed years from ``birth`` to ``as_of`` (today by default).

    A 29 February birthday completes a year on 1 March in common years.
    NULL birth gives NULL.
    """
    birth = F.col(birth) if isinstance(birth, str) else birth
    ref = F.current_date() if as_of is None else as_date(as_of)
    return F.timestamp_diff("YEAR", birth.cast("date"), ref).cast("int")


def line_total(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """unit_price * quantity - discount, exact in decimals, rounded half up to cents."""
    return F.round(unit_price * quantity.cast("decimal(10,0)") - discount, 2).cast(schemas.MONEY_SUM)


def order_total(base: Column, shipping: Column, discount: Column) -> Column:
    """base + shipping - discount, rounded half up to cents."""
    return F.round(base + shipping - discount, 2).cast(schemas.MONEY_SUM)


def product_name(brand: Column, subcategory: Column) -> Column:
    """Display name: brand, one space, subcategory; the subcategory alone without brand."""
    return F.when(brand.isNull() & subcategory.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", brand, subcategory)
    )


def is_allowed_move(current: Column, requested: Column) -> Column:
    """True for the one-step moves the shop accepts, compared exactly."""
    cond = F.lit(False)
    for old, new in ALLOWED_MOVES:
        cond = cond | ((current == F.lit(old)) & (requested == F.lit(new)))
    return F.coalesce(cond, F.lit(False))


def expected_transaction_prefix(method: Column) -> Column:
    """The method's first three characters in upper case."""
    return F.upper(F.substring(method, 1, 3))


def transaction_id_ok(method: Column, transaction_id: Column) -> Column:
    """Whether a payment's transaction id follows the shop's rule.

    Card and wallet methods need the method's first three letters in upper case
    followed by exactly six digits; cash and bank transfer need no id at all.
    Other or NULL methods break no rule.
    """
    well_formed = (
        (F.length(transaction_id) == 9)
        & (F.substring(transaction_id, 1, 3) == expected_transaction_prefix(method))
        & F.substring(transaction_id, 4, 6).rlike("^[0-9]{6}$")
    )
    return (
        F.when(method.isin(*METHODS_WITH_TRANSACTION_ID), F.coalesce(well_formed, F.lit(False)))
        .when(method.isin(*METHODS_WITHOUT_TRANSACTION_ID), transaction_id.isNull())
        .otherwise(F.lit(True))
    )


def transaction_id_for(method: Column, number: Column) -> Column:
    """Build a transaction id: prefix plus the number, or NULL for cash and bank."""
    return F.when(
        method.isin(*METHODS_WITH_TRANSACTION_ID),
        F.concat(expected_transaction_prefix(method), F.lpad(number.cast("string"), 6, "0")),
    )


# Java's \s only knows ASCII blanks; (?U) makes it follow Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(value: Column) -> Column:
    """Remove leading and trailing white space (Unicode rules)."""
    return F.regexp_replace(value, _EDGE_SPACE, "")


def normalized_email(email: Column) -> Column:
    """Email as compared for identity: trimmed and lower-cased; empty becomes NULL."""
    v = F.lower(strip_space(email))
    return F.when(v != F.lit(""), v)


def normalized_phone(phone: Column) -> Column:
    """Phone as compared for identity: trimmed; empty becomes NULL."""
    v = strip_space(phone)
    return F.when(v != F.lit(""), v)


def month_start(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")
