"""Plans that create, load, query and modify warehouse tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import utc_day
from quayside.jobs import maintenance
from quayside.operators.rows import curate_people, empty_dataframe
from quayside.plans.shared_sql import (
    BAND_SQL,
    END_SQL,
    FEBRUARY_SQL,
    LATEST_RECORDS_SQL,
    MARCH_SQL,
    STAGED_PEOPLE_SQL,
    curated_sql,
    utc_day_sql,
)
from quayside.plans.workspace import MARCH, MONTHLY_CUTOFFS, Workspace, split_by_cutoffs
from quayside.sources.staging import PEOPLE_COLUMNS
from quayside.storage import materialize
from quayside.streaming.people import start_people_etl
from quayside.streaming.run import await_termination
from quayside.warehouse import Warehouse
from quayside.warehouse.scripts import run_script

_SALES_TABLE_NAMES = ("lineitem", "orders", "customer", "nation", "region")

# Pre-aggregate by the join key before each join to avoid skew from hot order or customer keys.
_REVENUE_QUERY = """
WITH per_order AS (
    SELECT l_orderkey, count(*) AS n_lines, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM IDENTIFIER(:lineitem)
    GROUP BY l_orderkey
), per_customer AS (
    SELECT o_custkey, year(o_orderdate) AS order_year,
           sum(n_lines) AS n_lines, count(*) AS n_orders, sum(revenue) AS revenue
    FROM per_order JOIN IDENTIFIER(:orders) ON o_orderkey = l_orderkey
    GROUP BY ALL
)
SELECT r_name AS region_name, n_name AS nation_name, order_year,
       sum(n_lines) AS n_lines, sum(n_orders) AS n_orders, count(*) AS n_customers, sum(revenue) AS revenue
FROM per_customer
JOIN IDENTIFIER(:customer) ON c_custkey = o_custkey
JOIN IDENTIFIER(:nation) ON n_nationkey = c_nationkey
JOIN IDENTIFIER(:region) ON r_regionkey = n_regionkey
GROUP BY ALL
"""

_ELIGIBLE_PER_PRODUCER_QUERY = """
SELECT producer, count(*) AS n_rows, count_if(age >= :min_age) AS n_admitted, max(arrived_at) AS last_arrival
FROM IDENTIFIER(:feed)
GROUP BY producer
"""

_INSERT_LATE_FEED = """
INSERT INTO IDENTIFIER(:people)
SELECT try_cast(id AS INT), name,
       CASE WHEN age < 35 THEN 'young' WHEN age < 50 THEN 'middle-aged' ELSE 'senior' END, lower(gender)
FROM IDENTIFIER(:feed)
WHERE age >= 25 AND arrived_at >= :cut_off
"""

_ARRIVALS_PER_DAY_QUERY = """
SELECT :phase AS phase, arrival_day, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       coalesce(sum(length(name)), 0) AS name_chars
FROM IDENTIFIER(:feed)
GROUP BY arrival_day
"""
_DAILY_TOTALS_SCHEMA = (
    "phase string, arrival_day date, n_rows bigint, n_ids bigint, name_chars bigint"
)

_CREATE_SUMMARIES_SCRIPT = """
USE IDENTIFIER(:namespace);
CREATE TABLE base USING parquet AS SELECT * FROM people_feed WHERE arrived_at < :cut_off;
CREATE VIEW live AS
    SELECT producer, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count_if(age >= 25) AS n_kept
    FROM base GROUP BY producer;
CREATE TABLE frozen (producer STRING, n_rows BIGINT, n_ids BIGINT, n_kept BIGINT) USING parquet;
CREATE TABLE refreshed LIKE frozen;
INSERT INTO frozen SELECT * FROM live;
INSERT INTO refreshed SELECT * FROM live;
"""
_REFRESH_SUMMARIES_SCRIPT = """
USE IDENTIFIER(:namespace);
INSERT INTO base SELECT * FROM people_feed WHERE arrived_at >= :cut_off;
INSERT OVERWRITE refreshed SELECT * FROM live;
SELECT 'live' AS summary_name, * FROM live
UNION ALL SELECT 'frozen', * FROM frozen
UNION ALL SELECT 'refreshed', * FROM refreshed;
"""


def _compute_band_totals(
    snapshots: dict[object, DataFrame],
    label_col: str,
    *extra_aggs: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows and distinct IDs per age band for each snapshot of the people table."""
    labelled_df = reduce(
        DataFrame.unionByName,
        (df.withColumn(label_col, F.lit(key)) for key, df in snapshots.items()),
    )
    grouped = labelled_df.groupBy(label_col, F.col("age").alias("band"), *by)
    return grouped.agg(
        F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids"), *extra_aggs
    )


def warehouse_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into a catalog table in two batches, rerunning the create statements before each."""
    workspace = Workspace(spark, folder)
    for batch_df in split_by_cutoffs(workspace.archive.table("people_feed"), MARCH):
        workspace.warehouse.create_namespace(workspace.namespace)
        table = workspace.warehouse.table(workspace.name("feed"))
        table.create(batch_df.schema)
        table.append(batch_df)
    return table.read()


FEED_SQL = "SELECT * FROM people_feed"


def warehouse_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed to an ORC table and read it back with SQL."""
    workspace = Workspace(spark, folder)
    workspace.warehouse.table(workspace.name("feed"), "orc").append(
        workspace.archive.table("people_feed")
    )
    return workspace.warehouse.sql(
        "SELECT * FROM IDENTIFIER(:feed)", {"feed": workspace.name("feed")}
    )


def warehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed to the warehouse and read it back by its fully qualified table name."""
    workspace = Workspace(spark, folder)
    workspace.warehouse.table(workspace.name("feed")).append(
        workspace.archive.table("people_feed")
    )
    return workspace.warehouse.open(f"spark_catalog.{workspace.namespace}.feed").read()


def create_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """Create a namespace, load the erasure requests into it, and repeat the create to show it is idempotent."""
    workspace = Workspace(spark, folder)
    workspace.warehouse.create_namespace(workspace.namespace)
    requests = workspace.warehouse.table(workspace.name("erase_requests"))
    requests.append(workspace.archive.table("erase_requests"))
    workspace.warehouse.create_namespace(workspace.namespace)
    return requests.read()


REQUESTS_SQL = "SELECT * FROM erase_requests"


def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create and batch-load the people table, then repeat the create to show it preserves existing rows."""
    workspace = Workspace(spark, folder)
    curated_df = curate_people(
        workspace.archive.table("people_feed").select(*PEOPLE_COLUMNS)
    )
    people = workspace.warehouse.table(workspace.name("people"))
    people.create(curated_df.schema)
    people.append(curated_df)
    people.create(curated_df.schema)
    return people.read()


def drop_table(spark: SparkSession, folder: str) -> DataFrame:
    """Drop and reload a table for each of two batches, leaving only the second batch."""
    workspace = Workspace(spark, folder)
    table = workspace.warehouse.table(workspace.name("feed"))
    for batch_df in split_by_cutoffs(workspace.archive.table("people_feed"), MARCH):
        table.drop()
        table.append(batch_df)
    return table.read()


LAST_DELIVERY_SQL = f"SELECT * FROM people_feed WHERE arrived_at >= {MARCH_SQL}"


def sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the feed per producer with a parameterized SQL query on a registered table."""
    workspace = Workspace(spark, folder)
    workspace.warehouse.register(
        workspace.name("feed"), workspace.archive.path("people_feed")
    )
    return workspace.warehouse.sql(
        _ELIGIBLE_PER_PRODUCER_QUERY, {"feed": workspace.name("feed"), "min_age": 25}
    )


ELIGIBLE_PER_PRODUCER_SQL = """
SELECT producer, count(*) AS n_rows, count(*) FILTER (age >= 25) AS n_admitted, max(arrived_at) AS last_arrival
FROM people_feed GROUP BY producer
"""


def warehouse_sql_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join five registered tables in SQL to compute revenue by region, nation and year."""
    workspace = Workspace(spark, folder)
    for table in _SALES_TABLE_NAMES:
        workspace.warehouse.register(
            workspace.name(table), workspace.archive.path(table)
        )
    return workspace.warehouse.sql(
        _REVENUE_QUERY, {table: workspace.name(table) for table in _SALES_TABLE_NAMES}
    )


REVENUE_SQL = """
SELECT r_name AS region_name, n_name AS nation_name, CAST(year(o_orderdate) AS INT) AS order_year, count(*) AS n_lines,
       count(DISTINCT o_orderkey) AS n_orders, count(DISTINCT c_custkey) AS n_customers,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey JOIN region ON r_regionkey = n_regionkey GROUP BY ALL
"""


def people_table_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the people table's totals after each write: stream, batch append, SQL insert and resumed stream."""
    workspace = Workspace(spark, folder)
    people = workspace.warehouse.table(workspace.name("people"))
    batches = workspace.deliver_staged_files(MARCH)
    feed = workspace.warehouse.register(
        workspace.name("feed"), workspace.archive.path("people_feed")
    )
    early_df = (
        feed.read()
        .filter(F.col("arrived_at") < MARCH)
        .withColumn("id", F.col("id").try_cast("int"))
    )
    parameters = {
        "people": str(people.name),
        "feed": str(feed.name),
        "cut_off": MARCH.isoformat(),
    }
    writes = (
        lambda: await_termination(
            start_people_etl(next(batches), people, workspace.run)
        ),
        lambda: people.append(curate_people(early_df.select(*PEOPLE_COLUMNS))),
        lambda: workspace.warehouse.sql(_INSERT_LATE_FEED, parameters),
        lambda: await_termination(
            start_people_etl(next(batches), people, workspace.run)
        ),
    )
    totals = []
    for write_no, write in enumerate(writes, start=1):
        write()
        totals.append(
            materialize(
                _compute_band_totals(
                    {write_no: people.read()}, "write_no", by=["gender"]
                )
            )
        )
    return reduce(DataFrame.unionByName, totals)


TOTALS_PER_WRITE_SQL = f"""
WITH {STAGED_PEOPLE_SQL},
written AS (
    SELECT CASE WHEN arrived_at < {MARCH_SQL} THEN 1 ELSE 4 END AS written_by, id, age, gender FROM staged_people
    UNION ALL
    SELECT CASE WHEN arrived_at < {MARCH_SQL} THEN 2 ELSE 3 END, TRY_CAST(id AS INT), age, gender FROM people_feed),
writes(write_no) AS (VALUES (1), (2), (3), (4))
SELECT write_no, {BAND_SQL} AS band, lower(gender) AS gender, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM writes JOIN written ON written_by <= write_no WHERE age >= 25 GROUP BY 1, 2, 3
"""


def warehouse_external_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return an external table's daily totals after registration, partition discovery and re-registration."""
    workspace = Workspace(spark, folder)
    name = workspace.name("feed")
    location = workspace.path("feed")
    totals = [empty_dataframe(spark, _DAILY_TOTALS_SCHEMA)]
    feed_df = workspace.archive.table("people_feed").withColumn(
        "arrival_day", utc_day(F.col("arrived_at"))
    )
    early_df, late_df = split_by_cutoffs(feed_df, MARCH)

    def write_partitions(df: DataFrame) -> None:
        df.hint("rebalance", "arrival_day").write.mode("append").partitionBy(
            "arrival_day"
        ).parquet(location)

    def record_totals(warehouse: Warehouse, phase: str) -> None:
        totals.append(
            materialize(
                warehouse.sql(_ARRIVALS_PER_DAY_QUERY, {"phase": phase, "feed": name})
            )
        )

    # An empty folder has no schema to infer, so it cannot be registered.
    write_partitions(early_df)
    if not early_df.isEmpty():
        workspace.warehouse.register(name, location, "parquet")
        record_totals(workspace.warehouse, "registered")
    write_partitions(late_df)
    if not feed_df.isEmpty():
        reopened = workspace.later_warehouse()
        (
            reopened.open(name)
            if len(totals) > 1
            else reopened.register(name, location, "parquet")
        ).take_in_partitions()
        record_totals(reopened, "extended")
        reopened.open(name).drop()
        reopened.register(name, location, "parquet")
        record_totals(reopened, "reattached")
    return reduce(DataFrame.unionByName, totals)


ARRIVALS_PER_PHASE_SQL = f"""
WITH phases(phase, cut_off) AS (VALUES ('registered', {MARCH_SQL}), ('extended', {END_SQL}), ('reattached', {END_SQL}))
SELECT phase, {utc_day_sql("arrived_at")} AS arrival_day, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       CAST(coalesce(sum(length(name)), 0) AS BIGINT) AS name_chars
FROM phases JOIN people_feed ON arrived_at < cut_off GROUP BY ALL
"""


def warehouse_sql_script(spark: SparkSession, folder: str) -> DataFrame:
    """Create a summary view and two summary tables with a SQL script, then refresh one table from another session."""
    workspace = Workspace(spark, folder)
    workspace.warehouse.register(
        workspace.name("people_feed"), workspace.archive.path("people_feed")
    )
    parameters = {"namespace": workspace.namespace, "cut_off": MARCH.isoformat()}
    run_script(workspace.later_warehouse(), _CREATE_SUMMARIES_SCRIPT, parameters)
    summaries_df = run_script(
        workspace.later_warehouse(), _REFRESH_SUMMARIES_SCRIPT, parameters
    )
    return empty_dataframe(spark, summaries_df.schema).union(summaries_df)


PRODUCER_SUMMARIES_SQL = f"""
WITH summaries(summary_name, cut_off) AS (VALUES ('live', {END_SQL}), ('frozen', {MARCH_SQL}), ('refreshed', {END_SQL}))
SELECT summary_name, producer, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(*) FILTER (age >= 25) AS n_kept
FROM summaries JOIN people_feed ON arrived_at < cut_off GROUP BY ALL
"""


def people_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each person after upserting the March batch."""
    workspace = Workspace(spark, folder)
    persons = workspace.warehouse.versioned(workspace.name("persons"))
    for batch_df in split_by_cutoffs(workspace.archive.table("people_feed"), MARCH):
        maintenance.upsert_people(persons, batch_df)
    return persons.read()


UPSERTED_PEOPLE_SQL = f"""
WITH {LATEST_RECORDS_SQL}
SELECT id, a.name, a.age, a.gender, a.exported_at, a.row_id,
       CASE WHEN b.row_id IS NULL THEN 'inserted' WHEN b.row_id <> a.row_id THEN 'updated' ELSE 'kept' END AS outcome
FROM latest a LEFT JOIN latest_before_march b USING (id)
"""


def people_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the summary table and return person counts per group, with the changes from the March batch."""
    workspace = Workspace(spark, folder)
    persons, summary = (
        workspace.warehouse.versioned(workspace.name(table))
        for table in ("persons", "summary")
    )
    for batch_df in split_by_cutoffs(workspace.archive.table("people_feed"), MARCH):
        maintenance.upsert_people(persons, batch_df)
        maintenance.refresh_summary(summary, persons)
    return summary.read()


SUMMARY_CHANGES_SQL = f"""
WITH {LATEST_RECORDS_SQL},
b AS (SELECT id, {BAND_SQL} AS band, lower(gender) AS gender FROM latest_before_march WHERE age >= 25),
a AS (SELECT id, {BAND_SQL} AS band, lower(gender) AS gender FROM latest WHERE age >= 25)
SELECT coalesce(a.band, b.band) AS band, coalesce(a.gender, b.gender) AS gender, count(b.id) AS n_before,
       count(*) - count(b.id) AS n_entered, count(*) - count(a.id) AS n_left, count(a.id) AS n_after
FROM b FULL JOIN a ON a.id = b.id AND a.band = b.band AND a.gender IS NOT DISTINCT FROM b.gender GROUP BY 1, 2
"""


def people_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's SCD Type 2 history after merging the March batch."""
    workspace = Workspace(spark, folder)
    history, exports = (
        workspace.warehouse.versioned(workspace.name(table))
        for table in ("history", "exports")
    )
    for batch_df in split_by_cutoffs(workspace.archive.table("people_feed"), MARCH):
        maintenance.merge_history(history, exports, batch_df)
    return history.read()


HISTORY_SQL = """
WITH exports AS (
    SELECT id, exported_at, name, age, lower(gender) AS gender FROM people_feed
    WHERE id IS NOT NULL AND exported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, exported_at ORDER BY row_id DESC) = 1),
changes AS (
    SELECT * FROM exports
    QUALIFY {name: name, age: age, gender: gender} IS DISTINCT FROM
            lag({name: name, age: age, gender: gender}) OVER (PARTITION BY id ORDER BY exported_at))
SELECT id, row_number() OVER person AS version_no, name, age, gender, exported_at AS valid_from,
       lead(exported_at) OVER person AS valid_to
FROM changes WINDOW person AS (PARTITION BY id ORDER BY exported_at)
"""


def people_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staged files into the people table, then deduplicate identical rows."""
    workspace = Workspace(spark, folder)
    people = workspace.warehouse.versioned(workspace.name("people"))
    await_termination(start_people_etl(workspace.staged_files(), people, workspace.run))
    maintenance.dedupe(people, count_copies=True)
    return people.read()


DISTINCT_PEOPLE_SQL = f"""
WITH {STAGED_PEOPLE_SQL} SELECT *, count(*) AS n_copies FROM ({curated_sql("staged_people")}) GROUP BY ALL
"""


def people_erase(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed table after applying all erasure requests."""
    workspace = Workspace(spark, folder)
    table = workspace.warehouse.versioned(workspace.name("feed"))
    table.append(workspace.archive.table("people_feed"))
    maintenance.erase(table, workspace.archive.table("erase_requests"))
    return table.read()


FEED_AFTER_ERASURE_SQL = """
SELECT * FROM people_feed f
WHERE NOT EXISTS (SELECT 1 FROM erase_requests r WHERE r.id = f.id AND r.requested_at >= f.arrived_at)
"""


def people_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the people table's totals before compaction, after compaction, and after the stream resumes."""
    workspace = Workspace(spark, folder)
    people = workspace.warehouse.versioned(workspace.name("people"))
    batches = workspace.deliver_feed(*MONTHLY_CUTOFFS)
    for _ in MONTHLY_CUTOFFS:
        await_termination(start_people_etl(next(batches), people, workspace.run))
    snapshots = {"before": people.read()}
    people.compact()
    snapshots["compacted"] = people.read()
    await_termination(start_people_etl(next(batches), people, workspace.run))
    snapshots["resumed"] = people.read()
    return _compute_band_totals(
        snapshots, "phase", F.zeroifnull(F.sum(F.length("name"))).alias("name_chars")
    )


TOTALS_PER_PHASE_SQL = f"""
WITH phases(phase, cut_off) AS (VALUES ('before', {MARCH_SQL}), ('compacted', {MARCH_SQL}), ('resumed', {END_SQL}))
SELECT phase, {BAND_SQL} AS band, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       CAST(coalesce(sum(length(name)), 0) AS BIGINT) AS name_chars
FROM phases JOIN people_feed ON arrived_at < cut_off WHERE age >= 25 GROUP BY ALL
"""


def people_day_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts per export day before and after backfilling the March batch."""
    workspace = Workspace(spark, folder)
    table = workspace.warehouse.versioned(workspace.name("feed_by_day"))
    for batch_df in split_by_cutoffs(workspace.archive.table("people_feed"), MARCH):
        maintenance.backfill_daily_partitions(table, batch_df)
    before_df = table.read(version=1).select("export_day")
    after_df = table.read().select("export_day", "row_id", "id")
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy("export_day")
        .agg(
            F.count_if(F.isnull("row_id")).alias("n_before"),
            F.count("row_id").alias("n_after"),
            F.count_distinct("id").alias("n_ids"),
        )
        .withColumn("rewritten", F.col("n_after") > F.col("n_before"))
    )


TOTALS_PER_DAY_SQL = f"""
SELECT {utc_day_sql("exported_at")} AS export_day, count(DISTINCT row_id) FILTER (arrived_at < {MARCH_SQL}) AS n_before,
       count(DISTINCT row_id) AS n_after, count(DISTINCT id) AS n_ids, max(arrived_at) >= {MARCH_SQL} AS rewritten
FROM people_feed GROUP BY ALL
"""


def people_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for every table version after three monthly loads and a rollback of the last one."""
    workspace = Workspace(spark, folder)
    people = workspace.warehouse.versioned(workspace.name("people"))
    batches = split_by_cutoffs(workspace.archive.table("people_feed"), *MONTHLY_CUTOFFS)
    versions = [
        people.append(curate_people(batch_df.select(*PEOPLE_COLUMNS)))
        for batch_df in batches
    ]
    versions.append(people.roll_back(versions[-2]))
    return _compute_band_totals(
        {version: people.read(version) for version in versions}, "version_no"
    )


TOTALS_PER_VERSION_SQL = f"""
WITH versions(version_no, cut_off) AS (VALUES (1, {FEBRUARY_SQL}), (2, {MARCH_SQL}), (3, {END_SQL}), (4, {MARCH_SQL}))
SELECT version_no, {BAND_SQL} AS band, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM versions JOIN people_feed ON arrived_at < cut_off WHERE age >= 25 GROUP BY ALL
"""
