"""Reports on the typed people feed.

A feed row has ``row_id``, ``id``, ``name``, ``age``, ``gender``, ``producer``, ``exported_at`` and
``arrived_at``. Rows that share a ``row_id`` are duplicates caused by retries. The feed may be heavily
skewed on ``id``, so every report pre-aggregates or splits hot keys before sorting or joining.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.people import DEFAULT_AGE_RULES, AgeRules, fold_name, given_name
from quayside.functions.times import utc_day
from quayside.operators.graphs import connected_components
from quayside.operators.grouping import deduplicate_exports, top_per_key
from quayside.operators.rows import curate_people_with_band
from quayside.operators.skew import salted_join, with_key_totals
from quayside.operators.timeline import Timeline, previous, running_max, running_sum
from quayside.storage import materialize


def head_count_cube(feed: DataFrame, rules: AgeRules = DEFAULT_AGE_RULES) -> DataFrame:
    """Count rows and distinct ids by age band, gender and producer, including all subtotals.

    ``rolled_up`` is the grouping ID: bits 4, 2 and 1 mark the respective columns as aggregated.
    """
    dimensions = ["band", "gender", "producer"]
    return (
        curate_people_with_band(feed, rules)
        .groupBy(*dimensions, "id")
        .count()
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
        )
        .select("rolled_up", *dimensions, "n_rows", "n_ids")
    )


def top_given_names(
    feed: DataFrame, top_n: int = 10, rules: AgeRules = DEFAULT_AGE_RULES
) -> DataFrame:
    """Return the ``top_n`` given names per age band and gender, ranked by distinct id count."""
    name_counts = (
        curate_people_with_band(feed, rules)
        .withColumn("given_name", given_name(F.col("name")))
        .dropna(subset=["id", "given_name"])
        .groupBy("band", "gender", "given_name")
        .agg(F.count_distinct("id").alias("n_ids"))
    )
    ranked = top_per_key(
        name_counts, ["band", "gender"], [F.desc("n_ids"), F.asc("given_name")], top_n
    )
    return ranked.select("band", "gender", "place", "given_name", "n_ids")


def age_statistics(feed: DataFrame, rules: AgeRules = DEFAULT_AGE_RULES) -> DataFrame:
    """Compute exact age statistics per producer. Quartiles use per-age frequencies instead of individual rows."""
    age, count = F.col("age"), F.col("count")
    age_counts = (
        feed.select("row_id", "producer", "age")
        .distinct()
        .groupBy("producer", "age")
        .count()
    )
    n_ages = F.sum(F.when(age.isNotNull(), count).otherwise(0))
    quartiles = F.percentile(age, [0.25, 0.5, 0.75], count)
    return age_counts.groupBy("producer").agg(
        F.sum(count).alias("n_rows"),
        n_ages.alias("n_ages"),
        F.sum(F.when(~rules.admits(age), count).otherwise(0)).alias(
            f"n_under_{rules.min_age}"
        ),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
        F.try_divide(F.sum(age.cast("double") * count), n_ages).alias("mean_age"),
        *(
            quartiles[i].alias(name)
            for i, name in enumerate(["q1", "median_age", "q3"])
        ),
    )


def band_transitions(feed: DataFrame, rules: AgeRules = DEFAULT_AGE_RULES) -> DataFrame:
    """Count occurrences and distinct ids for each age band transition between consecutive exports."""
    ages = feed.select("id", "exported_at", "row_id", "age").dropna()
    transitions = Timeline(ages, "id", "exported_at").scan(
        deduplicate_exports(ages), earlier_age=previous(F.col("age"))
    )
    return (
        transitions.dropna(subset=["earlier_age"])
        .withColumn("from_band", rules.band_of_any(F.col("earlier_age")))
        .withColumn("to_band", rules.band_of_any(F.col("age")))
        .groupBy("from_band", "to_band")
        .agg(F.count("*").alias("n_steps"), F.count_distinct("id").alias("n_ids"))
    )


def id_conflicts(feed: DataFrame) -> DataFrame:
    """Return ids with multiple normalized names or with ages more than one year apart."""
    return (
        feed.dropna(subset=["id"])
        .groupBy("id")
        .agg(
            F.count_distinct("row_id").alias("n_rows"),
            F.count_distinct(fold_name(F.col("name"))).alias("n_names"),
            F.count_distinct("producer").alias("n_producers"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
        .filter(
            (F.col("n_names") > 1)
            | (F.col("max_age").cast("bigint") - F.col("min_age") > 1)
        )
    )


def producer_overlap(feed: DataFrame) -> DataFrame:
    """Compute the shared id count and Jaccard index for each pair of overlapping producers.

    Ids are first counted by their exact set of producers. Pairs are then generated per distinct
    set rather than per id, without a self-join on the feed.
    """
    producer_sets = (
        feed.dropna(subset=["id", "producer"])
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("producer")).alias("producers"))
        .groupBy("producers")
        .count()
    )
    members = producer_sets.select(
        "*", F.posexplode("producers").alias("position", "producer")
    )
    id_counts = members.groupBy("producer").agg(F.sum("count").alias("n"))
    later_members = F.slice("producers", F.col("position") + 2, F.size("producers"))
    shared_counts = (
        members.select(
            F.col("producer").alias("producer_a"),
            F.explode(later_members).alias("producer_b"),
            "count",
        )
        .groupBy("producer_a", "producer_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return (
        shared_counts.join(id_counts.toDF("producer_a", "n_a"), "producer_a")
        .join(id_counts.toDF("producer_b", "n_b"), "producer_b")
        .select(
            "producer_a",
            "producer_b",
            "n_a",
            "n_b",
            "n_shared",
            jaccard.alias("overlap"),
        )
    )


def daily_growth(feed: DataFrame, window_days: int = 7) -> DataFrame:
    """Return the row count and the distinct, new, cumulative and rolling id counts per arrival day.

    An id is active from each arrival day until its next arrival, for at most ``window_days`` days.
    A running sum of interval starts minus ends gives the rolling distinct count without a range join.
    Both windows have one row per day, so their partition sizes are bounded by the date range.
    """
    day = F.col("arrival_day")
    has_id = F.col("id").isNotNull()
    is_start = F.col("exit") == 0
    id_window = Window.partitionBy("id").orderBy(day)
    global_window = Window.orderBy(day)
    intervals = (
        feed.groupBy("id", utc_day(F.col("arrived_at")).alias("arrival_day"))
        .agg(F.count_distinct("row_id").alias("n_rows"))
        .withColumn("is_first", F.lag(day).over(id_window).isNull())
        .withColumn("until", F.least(F.lead(day).over(id_window), day + window_days))
    )
    return (
        intervals.select(
            "id",
            "n_rows",
            "is_first",
            F.posexplode(F.array(day, "until")).alias("exit", "arrival_day"),
        )
        .groupBy(day)
        .agg(
            F.sum(F.when(is_start, F.col("n_rows"))).alias("n_rows"),
            F.count_if(is_start & has_id).alias("n_ids"),
            F.count_if(is_start & has_id & F.col("is_first")).alias("new_ids"),
            F.count_if(~is_start & has_id).alias("n_exits"),
        )
        .withColumn("total_ids", F.sum("new_ids").over(global_window))
        .withColumn(
            "week_ids", F.sum(F.col("n_ids") - F.col("n_exits")).over(global_window)
        )
        .dropna(subset=["n_rows"])
        .drop("n_exits")
    )


def get_records_as_of(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest record for each request's id among those that had arrived by ``requested_at``.

    This as-of join unions arrivals and requests into one timeline per id, then carries the row count and
    latest record forward. The cost scales with rows plus requests, not their product as in a range join.
    """
    record = F.struct("exported_at", "row_id", "name", "age", "gender").alias("record")
    all_arrivals = feed.select("id", F.col("arrived_at").alias("at"), record)
    arrivals = salted_join(
        all_arrivals, requests.select("id").distinct(), ["id"], "left_semi"
    )
    request_times = requests.select(
        "request_id", "id", F.col("requested_at").alias("at")
    )
    events = arrivals.unionByName(
        request_times.select("id", "at").dropna(), allowMissingColumns=True
    )
    events_by_time = materialize(
        events.distinct()
        .groupBy("id", "at")
        .agg(
            F.count("record").alias("n_rows"),
            F.max("record").alias("record"),
            F.bool_or(F.isnull("record")).alias("has_request"),
        )
    )
    timeline = Timeline(events_by_time, "id", "at")
    snapshots = timeline.scan(
        events_by_time,
        n_held=running_sum(F.col("n_rows")),
        held=running_max(F.col("record")),
    )
    return (
        request_times.join(snapshots.filter("has_request"), ["id", "at"], "left")
        .select(
            "request_id",
            "id",
            "n_held",
            "held.row_id",
            "held.name",
            "held.age",
            "held.gender",
        )
        .fillna({"n_held": 0})
    )


def resolve_identities(feed: DataFrame) -> DataFrame:
    """Group ids that belong to the same person, matching transitively on name, age and gender.

    Each id is linked only to the lowest id with the same match key. This gives the same connected
    components as linking all pairs, with just one edge per id and match key.
    """
    match_cols = ["name", "age", "gender"]
    normalized = feed.select("id", *match_cols).withColumns(
        {name: fold_name(F.col(name)) for name in ("name", "gender")}
    )
    edges = with_key_totals(
        materialize(normalized.dropna().distinct()), match_cols, lowest_id=F.min("id")
    )
    nodes = feed.select(F.col("id").alias("node")).dropna().distinct()
    components = connected_components(
        nodes, edges.select("id", "lowest_id").toDF("a", "b")
    )
    return components.toDF("id", "group_id", "group_size")
