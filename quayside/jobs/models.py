"""Naive Bayes models that infer missing age bands and headers, recovering data that ingestion would lose."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.csv_fields import STAGED_CSV
from quayside.functions.people import DEFAULT_AGE_RULES, AgeRules, fold_name, given_name
from quayside.operators.naive_bayes import NaiveBayes
from quayside.operators.staged_lines import (
    filter_data_lines,
    parse_headers,
    visible_files,
)
from quayside.sources.staging import PEOPLE_COLUMNS
from quayside.storage import materialize

# Smoothing strength: the evidence a feature needs to outweigh the priors, in people and whole columns respectively.
_NAME_SMOOTHING = 2.0
_COLUMN_SMOOTHING = 0.1

# The value length feature is capped at this many characters.
_LONG_VALUE_LENGTH = 12


def train_age_model(
    persons: DataFrame, rules: AgeRules = DEFAULT_AGE_RULES
) -> NaiveBayes:
    """Train an age band classifier on given name and gender, using known ages. Expects one row per person."""
    labelled = persons.withColumn("label", rules.band_of_any(F.col("age")))
    return NaiveBayes.train(
        _person_features(labelled), rules.all_labels, _NAME_SMOOTHING
    )


def predict_age_bands(
    model: NaiveBayes, persons: DataFrame, rules: AgeRules = DEFAULT_AGE_RULES
) -> DataFrame:
    """Return the ``predicted_band`` for each ``id``, along with ``known_band`` where the age is known."""
    features = _person_features(
        persons.withColumn("known_band", rules.band_of_any(F.col("age")))
    )
    return model.predict(features, ["id", "known_band"]).withColumnRenamed(
        "prediction", "predicted_band"
    )


def _person_features(persons: DataFrame) -> DataFrame:
    # In "Family, Given" the given name follows the comma.
    name = F.coalesce(
        given_name(F.substring_index("name", ",", -1)), given_name(F.col("name"))
    )
    features = F.array(
        _feature("name", name), _feature("gender", fold_name(F.col("gender")))
    )
    return persons.withColumn("feature", F.explode(features)).withColumn(
        "weight", F.lit(1.0)
    )


def extract_column_features(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Extract features for the first four columns of each staged file, labelled with the role from its header.

    Features are derived only from the values: their shape, length and repetition rate. Each is weighted
    by its relative frequency within the column, so large files carry the same weight as small ones.
    """
    key_cols = ["file_id", "column_no"]
    value = F.col("value")
    count = F.col("count")
    first_fields = F.slice(
        STAGED_CSV.raw_fields(F.col("line_text")), 1, len(PEOPLE_COLUMNS)
    )
    shape = (
        F.when(~value.rlike(r"\p{L}"), "digits")
        .when(F.trim(value).contains(" "), "words")
        .otherwise("word")
    )
    length = F.least(
        F.length(F.substring_index(F.trim(value), ".", 1)), F.lit(_LONG_VALUE_LENGTH)
    )
    value_stats = (
        filter_data_lines(lines)
        .select("file_id", F.posexplode(first_fields))
        .select(
            "file_id",
            (F.col("pos") + 1).alias("column_no"),
            STAGED_CSV.unquote(F.col("col")).alias("value"),
        )
        .filter(value != "")
        .groupBy(*key_cols, shape.alias("shape"), length.alias("length"))
        .agg(
            F.count("*").alias("count"),
            F.approx_count_distinct(value, rsd=0.2).alias("n_distinct"),
        )
    )
    repetitive = count >= 2 * F.col("n_distinct")
    features = [
        _feature("length", F.col("shape"), F.col("length")),
        _feature("recurs", F.col("shape"), repetitive),
    ]
    # The feature set is small and fixed, which bounds the size of each window partition.
    frequency = count / F.sum(count).over(Window.partitionBy(*key_cols))
    header = F.try_element_at("names", "column_no")
    return materialize(
        value_stats.withColumn("feature", F.explode(F.array(*features)))
        .groupBy(*key_cols, "feature")
        .agg(F.sum(count).alias("count"))
        .withColumn("weight", len(features) * frequency)
        .join(visible_files(files), "file_id", "left_semi")
        .join(parse_headers(lines), "file_id", "left")
        .select(
            *key_cols,
            F.when(header.isin(*PEOPLE_COLUMNS), header).alias("header_role"),
            "feature",
            "weight"
        )
    )


def train_role_model(features: DataFrame) -> NaiveBayes:
    """Train a classifier to identify id, name, age and gender columns, using ``header_role`` as the label."""
    return NaiveBayes.train(
        features.withColumnRenamed("header_role", "label"),
        PEOPLE_COLUMNS,
        _COLUMN_SMOOTHING,
    )


def predict_column_roles(model: NaiveBayes, features: DataFrame) -> DataFrame:
    """Return the ``predicted_role`` for each file column, along with its ``header_role`` where known."""
    predictions = model.predict(features, ["file_id", "column_no", "header_role"])
    return predictions.withColumnRenamed("prediction", "predicted_role")


def _feature(kind: str, *values: Column) -> Column:
    return F.concat_ws(":", F.lit(kind), *values)
