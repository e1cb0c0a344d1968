"""Plans that transform and report on the typed people feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.people import DEFAULT_AGE_RULES
from quayside.functions.ranges import in_range
from quayside.jobs import people_reports
from quayside.operators import rows
from quayside.operators.banding import band_by_rules
from quayside.plans.shared_sql import BAND_SQL, utc_day_sql
from quayside.sources.archive import Archive


def _load_feed(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).table("people_feed")


def _normalize_text_sql(expr: str) -> str:
    return f"nullif(regexp_replace(trim(lower({expr}), ' '), ' +', ' ', 'g'), '')"


def filter_min(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the feed to rows that meet the minimum age for loading."""
    return rows.filter_min(_load_feed(spark, folder), "age", DEFAULT_AGE_RULES.min_age)


MIN_AGE_FILTER_SQL = "SELECT * FROM people_feed WHERE age >= 25"


def range_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the feed to the middle age band (lower bound inclusive, upper bound exclusive)."""
    return _load_feed(spark, folder).filter(
        in_range(F.col("age"), *DEFAULT_AGE_RULES.edges)
    )


MIDDLE_AGED_SQL = "SELECT * FROM people_feed WHERE age >= 35 AND age < 50"


def band_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age and age band of every row, unfiltered. A null age yields a null band."""
    return _load_feed(spark, folder).select(
        "row_id", "age", DEFAULT_AGE_RULES.band(F.col("age")).alias("band")
    )


BANDS_SQL = f"SELECT row_id, age, replace({BAND_SQL}, 'under-25', 'young') AS band FROM people_feed"


def replace_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the numeric age with its band label, preserving the column's name and position."""
    return rows.replace_columns(
        _load_feed(spark, folder), {"age": DEFAULT_AGE_RULES.band_of_any(F.col("age"))}
    )


LABELLED_FEED_SQL = f"SELECT * REPLACE ({BAND_SQL} AS age) FROM people_feed"


def lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase the gender column without trimming or recoding it."""
    return rows.replace_columns(
        _load_feed(spark, folder), {"gender": F.lower("gender")}
    )


LOWER_GENDER_SQL = "SELECT * REPLACE (lower(gender) AS gender) FROM people_feed"


def people_band_schemes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each row an age band for every scheme in the rule table."""
    ages_df = _load_feed(spark, folder).select("row_id", "age").distinct()
    banded_df = band_by_rules(ages_df, Archive(spark, folder).table("age_bands"))
    return banded_df.select("row_id", "scheme", "age", "rule_no", "band")


BANDS_PER_SCHEME_SQL = """
SELECT row_id, scheme, age, min(rule_no) FILTER (fits) AS rule_no, arg_min(band, rule_no) FILTER (fits) AS band
FROM (SELECT *, age IS NOT NULL AND coalesce(from_age <= age, true) AND coalesce(age < below_age, true) AS fits
      FROM (SELECT row_id, age, unnest((SELECT list(age_bands) FROM age_bands), recursive := true) FROM people_feed))
GROUP BY ALL
"""


def people_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute head counts by age band, gender and producer, including all subtotals."""
    return people_reports.head_count_cube(_load_feed(spark, folder))


CUBE_SQL = f"""
SELECT CAST(grouping(band, gender, producer) AS INT) AS rolled_up, band, gender, producer,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM (SELECT id, {BAND_SQL} AS band, lower(gender) AS gender, producer FROM people_feed WHERE age >= 25)
GROUP BY CUBE (band, gender, producer) HAVING count(*) > 0
"""


def people_top_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most common given names per age band and gender."""
    return people_reports.top_given_names(_load_feed(spark, folder))


TOP_NAMES_SQL = f"""
WITH bearers AS (
    SELECT {BAND_SQL} AS band, lower(gender) AS gender, lower(regexp_extract(name, '[^ ]+')) AS given_name,
           count(DISTINCT id) AS n_ids
    FROM people_feed WHERE id IS NOT NULL AND age >= 25 AND given_name <> '' GROUP BY 1, 2, 3)
SELECT band, gender,
       CAST(row_number() OVER (PARTITION BY band, gender ORDER BY n_ids DESC, given_name) AS INT) AS place,
       given_name, n_ids
FROM bearers QUALIFY place <= 10
"""


def people_age_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact age distribution statistics per producer."""
    return people_reports.age_statistics(_load_feed(spark, folder))


AGE_STATISTICS_SQL = """
SELECT producer, count(*) AS n_rows, count(age) AS n_ages, count(*) FILTER (age < 25) AS n_under_25,
       min(age) AS min_age, max(age) AS max_age, avg(age) AS mean_age, quantile_cont(age, 0.25) AS q1,
       quantile_cont(age, 0.5) AS median_age, quantile_cont(age, 0.75) AS q3
FROM (SELECT DISTINCT * FROM people_feed) GROUP BY producer
"""


def people_band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count age band transitions between each person's consecutive exports."""
    return people_reports.band_transitions(_load_feed(spark, folder))


TRANSITIONS_SQL = f"""
WITH exports AS (
    SELECT id, exported_at, arg_max({BAND_SQL}, row_id) AS to_band FROM people_feed
    WHERE id IS NOT NULL AND age IS NOT NULL AND exported_at IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, lag(to_band) OVER (PARTITION BY id ORDER BY exported_at) AS from_band FROM exports)
SELECT from_band, to_band, count(*) AS n_steps, count(DISTINCT id) AS n_ids
FROM steps WHERE from_band IS NOT NULL GROUP BY ALL
"""


def people_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs with conflicting names or ages."""
    return people_reports.id_conflicts(_load_feed(spark, folder))


ID_CONFLICTS_SQL = f"""
SELECT id, count(DISTINCT row_id) AS n_rows, count(DISTINCT {_normalize_text_sql("name")}) AS n_names,
       count(DISTINCT producer) AS n_producers, min(age) AS min_age, max(age) AS max_age
FROM people_feed WHERE id IS NOT NULL GROUP BY id HAVING n_names > 1 OR CAST(max_age AS BIGINT) - min_age > 1
"""


def producer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the person IDs shared by each pair of producers."""
    return people_reports.producer_overlap(_load_feed(spark, folder))


PRODUCER_OVERLAP_SQL = """
WITH delivered AS (
    SELECT *, count(*) OVER (PARTITION BY producer) AS n
    FROM (SELECT DISTINCT id, producer FROM people_feed WHERE id IS NOT NULL AND producer IS NOT NULL))
SELECT a.producer AS producer_a, b.producer AS producer_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM delivered a JOIN delivered b ON a.id = b.id AND a.producer < b.producer GROUP BY 1, 2, 3, 4
"""


def people_daily_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Report the feed's growth by arrival date."""
    return people_reports.daily_growth(_load_feed(spark, folder))


DAILY_GROWTH_SQL = f"""
WITH dated AS (SELECT DISTINCT row_id, id, {utc_day_sql("arrived_at")} AS seen FROM people_feed),
firsts AS (SELECT min(seen) AS seen FROM dated WHERE id IS NOT NULL GROUP BY id),
days AS (SELECT seen AS arrival_day, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM dated GROUP BY seen)
SELECT *, (SELECT count(*) FROM firsts WHERE seen = arrival_day) AS new_ids,
       (SELECT count(*) FROM firsts WHERE seen <= arrival_day) AS total_ids,
       (SELECT count(DISTINCT id) FROM dated WHERE seen BETWEEN arrival_day - 6 AND arrival_day) AS week_ids
FROM days
"""


def people_record_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the person's latest record as of each erasure request."""
    return people_reports.get_records_as_of(
        _load_feed(spark, folder), Archive(spark, folder).table("erase_requests")
    )


RECORDS_AS_OF_SQL = """
SELECT request_id, r.id, count(row_id) OVER (PARTITION BY request_id) AS n_held, row_id, name, age, gender
FROM erase_requests r LEFT JOIN (SELECT DISTINCT * FROM people_feed) f ON f.id = r.id AND arrived_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY exported_at DESC NULLS LAST, row_id DESC) = 1
"""


def people_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve identities by grouping IDs that belong to the same person."""
    return people_reports.resolve_identities(_load_feed(spark, folder))


IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE traits AS (
    SELECT DISTINCT id, {_normalize_text_sql("name")} AS name, age, {_normalize_text_sql("gender")} AS gender
    FROM people_feed WHERE id IS NOT NULL),
links AS (SELECT DISTINCT a.id, b.id AS other FROM traits a JOIN traits b USING (name, age, gender) WHERE a.id <> b.id),
reached(id, origin) AS (
    SELECT id, id FROM traits
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other),
grouped AS (SELECT id, min(origin) AS group_id FROM reached GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
"""
