"""Column type inference from string values.

Each value maps to a bitmask of compatible types. The masks are combined with a bitwise AND
aggregate, so the result is independent of row order and partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.csv_fields import (
    BOOLEAN_PATTERN,
    NUMBER_PATTERN,
    strict_integer,
)

_BIGINT, _DOUBLE, _BOOLEAN = 1, 2, 4


def infer_column_type(value: Column) -> Column:
    """Return an aggregate that picks the first of bigint, double and boolean to fit all non-null values.

    Falls back to string if no type fits or the column has no non-null values.
    """
    # Cheap prechecks skip the regexes for most text: signs, the decimal point and digits sort between "+" and ":".
    may_be_number = value.between("+", ":")
    may_be_boolean = F.octet_length(value) <= len("false")
    type_mask = (
        F.when(
            may_be_number & strict_integer(value, "bigint").isNotNull(),
            _BIGINT | _DOUBLE,
        )
        .when(may_be_number & value.rlike(NUMBER_PATTERN), _DOUBLE)
        .when(may_be_boolean & value.rlike(BOOLEAN_PATTERN), _BOOLEAN)
        .when(value.isNotNull(), 0)
    )
    common_mask = F.bit_and(type_mask)
    return (
        F.when(common_mask.bitwiseAND(_BIGINT) > 0, "bigint")
        .when(common_mask.bitwiseAND(_DOUBLE) > 0, "double")
        .when(common_mask.bitwiseAND(_BOOLEAN) > 0, "boolean")
        .otherwise("string")
    )
