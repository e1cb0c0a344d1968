"""Age banding driven by a table of rule sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.ranges import in_range
from quayside.storage import materialize

_MAX_AGE_BUCKET = 32


def band_by_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each row once per ``scheme``, with the ``rule_no`` and ``band`` matching its ``age``.

    A rule covers ``from_age <= age < below_age``, where null means unbounded, and the lowest matching
    ``rule_no`` takes precedence. If none matches, rule and band are null. Rules are matched against
    distinct ages only. That lookup is materialized, so Spark knows its size and broadcasts it if it is
    small; otherwise adaptive query execution (AQE) splits the skewed partitions of common ages.
    """
    lookup = materialize(_matches_per_age(df, rules))
    return df.join(lookup, F.col("age").eqNullSafe(F.col("_age"))).select(
        *df.columns, "scheme", "match.*"
    )


def _matches_per_age(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the first matching rule for each distinct age and scheme by joining on age buckets.

    Each rule is exploded into the buckets its range overlaps. Each scheme also gets a placeholder
    rule with a null ``rule_no`` in every bucket, so the join retains unmatched ages.
    """
    buckets = F.sequence(
        _age_bucket(F.col("from_age"), -_MAX_AGE_BUCKET),
        _age_bucket(F.col("below_age"), _MAX_AGE_BUCKET),
    )
    candidate_rules = rules.unionByName(
        rules.select("scheme").distinct(), allowMissingColumns=True
    )
    ages = df.select(F.col("age").alias("_age")).distinct()
    is_match = F.col("rule_no").isNotNull() & in_range(
        F.col("_age"), F.col("from_age"), F.col("below_age")
    )
    return (
        ages.withColumn("block", _age_bucket(F.col("_age"), 0))
        .join(candidate_rules.withColumn("block", F.explode(buckets)), "block")
        .groupBy("_age", "scheme")
        .agg(F.min(F.when(is_match, F.struct("rule_no", "band"))).alias("match"))
    )


def _age_bucket(age: Column, null_bucket: int) -> Column:
    """Bucket an age by its signed bit length, which keeps buckets narrow for common ages."""
    bit_length = F.length(F.bin(F.abs(age.cast("bigint"))))
    return F.coalesce(
        F.when(age < 0, -bit_length).otherwise(bit_length), F.lit(null_bucket)
    )
