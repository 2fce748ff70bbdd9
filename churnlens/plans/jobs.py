"""Batch jobs composing sources, operators and sinks."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.operators import drivers, events, model, north_star, validation
from churnlens.plans.views import publish_views, view_row_counts
from churnlens.sources import csv_files, landing, sinks

log = logging.getLogger(__name__)


class BadInputFile(ValueError):
    """A dropped file failed the strict load; nothing was changed."""


def stage_lines(lines: DataFrame, path: str) -> DataFrame:
    """Check every line of the dropped files once and store the outcome at ``path``.

    Rows lie in file order, so a later step that asks for one file reads only
    the row groups that hold it.
    """
    (landing.checked_lines(lines).repartitionByRange("file_name", "line_no")
     .sortWithinPartitions("file_name", "line_no").write.parquet(path))
    return lines.sparkSession.read.parquet(path)


def strict_file_rows(checked: DataFrame, file_name: str, kind: str) -> DataFrame:
    """Typed rows of one dropped file, bound by position with the fixed
    schema (header skipped); raises :class:`BadInputFile` on any bad line."""
    one = checked.where((F.col("file_name") == file_name) & (F.col("kind") == kind))
    lines, bad = one.agg(F.count(F.lit(1)), F.min(F.when(F.col("problem").isNotNull(),
                                                         F.struct("line_no", "problem.reason")))).first()
    if bad:
        raise BadInputFile(f"{file_name}: line {bad['line_no']} is bad ({bad['reason']})")
    if not lines:
        raise BadInputFile(f"{file_name}: no such {kind} file")
    return landing.accepted_rows(one, kind).select(*[n for n, _ in landing.SCHEMAS[kind]])


def refresh_from_files(spark: SparkSession, customers_path: str, usage_path: str, database: str,
                       location: str | None = None) -> DataFrame:
    """The batch refresh from CSV files: strict positional load, full
    replacement of the raw tables (writing every column, so a malformed value
    fails the run before any view changes), views, and the checks."""
    customers = csv_files.load_customers_csv(spark, customers_path)
    usage = csv_files.load_usage_csv(spark, usage_path)
    csv_files.require_valid(customers)
    csv_files.require_valid(usage)
    sinks.replace_raw_tables(spark, customers, usage, database, location)
    publish_views(spark, database)
    return check_measures(spark.table(f"{database}.customers_raw"), spark.table(f"{database}.usage_raw"))


def check_measures(customers_raw: DataFrame, usage_raw: DataFrame) -> DataFrame:
    """The five data checks as (check_type, metric, value) rows."""
    checks = [validation.check_row_counts(customers_raw, usage_raw),
              validation.check_nulls_customers(customers_raw),
              validation.check_nulls_usage(usage_raw),
              validation.check_join_integrity(customers_raw, usage_raw),
              validation.check_channel_share(customers_raw)]
    parts = []
    for check in checks:
        metrics = [c for c in check.columns if c != "check_type"]
        parts.append(check.select(
            "check_type",
            F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                               for m in metrics]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh(spark: SparkSession, checked: DataFrame, customers_file: str, usage_file: str,
            database: str, location: str | None = None) -> DataFrame:
    """The whole batch refresh from two files of the checked lines.

    Both files are looked at before anything is written, so a bad line fails
    the run and leaves the earlier tables and views unchanged. Then the raw
    tables are replaced in full, the cleaning and KPI views are published
    and the data checks over the new tables are returned. Safe to repeat.
    """
    customers = strict_file_rows(checked, customers_file, "customers")
    usage = strict_file_rows(checked, usage_file, "usage")
    sinks.replace_raw_tables(spark, customers, usage, database, location)
    publish_views(spark, database)
    return check_measures(spark.table(f"{database}.customers_raw"), spark.table(f"{database}.usage_raw"))


def deliveries(lines: DataFrame) -> list[tuple[str, str]]:
    """(customers file, usage file) pairs whose names differ in that word alone, in order."""
    names = lines.select("file_name").distinct()
    customers = names.where(F.col("file_name").contains("/customers")).select(
        F.col("file_name").alias("customers_file"),
        F.replace("file_name", F.lit("/customers"), F.lit("/usage")).alias("file_name"))
    # One row for each delivery, which is one run of the refresh.
    return [(r[0], r[1]) for r in customers.join(names, "file_name")
            .select("customers_file", "file_name").orderBy("customers_file").collect()]


def refresh_deliveries(spark: SparkSession, lines: DataFrame, database: str, state_dir: str,
                       report: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Refresh from each delivery in turn, validate what was loaded and write a notification of what failed.

    ``report`` gives the validation report of the raw tables. A delivery with a
    bad file changes nothing and does not stop later ones. Reports are appended
    to ``history`` in ``state_dir`` and notifications to ``notifications``. All
    lines are checked once, before the first delivery.
    """
    outcomes, checked = [], stage_lines(lines, f"{state_dir}/lines")
    for number, (customers_file, usage_file) in enumerate(deliveries(checked)):
        failed, message = None, None
        try:
            refresh(spark, checked, customers_file, usage_file, database, f"{state_dir}/tables-{number}")
        except BadInputFile as error:
            message = str(error)
        else:
            checks = report(spark.table(f"{database}.customers_raw"), spark.table(f"{database}.usage_raw")).collect()
            record_validation(spark.createDataFrame(checks, "check string, status string, run_date date"),
                              f"{state_dir}/history")
            failed = sorted(r["check"] for r in checks if r["status"] != "PASS" and r["check"] != "overall")
            if failed:
                message = f"{customers_file}: failed {', '.join(failed)}"
        if message:
            log.warning("refresh: %s", message)
            spark.createDataFrame([(customers_file, message)], "customers_file string, message string") \
                .write.mode("append").parquet(f"{state_dir}/notifications")
        outcomes.append((customers_file, usage_file, failed is not None, failed))
    return spark.createDataFrame(outcomes, "customers_file string, usage_file string, refreshed boolean, "
                                           "failed_checks array<string>")


def publish_kpi_views(spark: SparkSession, customers_raw: DataFrame, usage_raw: DataFrame,
                      database: str, location: str | None = None) -> DataFrame:
    """Write the raw tables, publish the nine views and return their row counts."""
    sinks.replace_raw_tables(spark, customers_raw, usage_raw, database, location)
    names = publish_views(spark, database)
    return view_row_counts(spark, database, names)


def record_validation(report: DataFrame, history_path: str) -> DataFrame:
    """Append today's report to the history; the report itself is returned
    unchanged (it never gates the refresh)."""
    sinks.append_validation_history(report, history_path)
    return report


@dataclass
class NorthStarDashboard:
    """Serves the dashboard slices from one read of the detail view.

    The (channel-filtered) detail is persisted once and every slice reads
    the persisted rows; :meth:`refresh` drops them so the next read sees
    new data. Give ``detail`` as a function where a table or view is read by
    name, so that a refresh also finds a table that was replaced.
    """

    detail: DataFrame | Callable[[], DataFrame]
    channels: Sequence[str] | None = None

    def __post_init__(self) -> None:
        self._rows = north_star.filter_channels(self._detail(), self.channels).persist(
            StorageLevel.MEMORY_AND_DISK)

    def _detail(self) -> DataFrame:
        return self.detail() if callable(self.detail) else self.detail

    def headline(self) -> DataFrame:
        return north_star.north_star_headline(self._rows)

    def by_channel(self) -> DataFrame:
        return north_star.north_star_by_channel(self._rows)

    def volume(self) -> DataFrame:
        return north_star.subscriber_volume_by_channel(self._rows)

    def by_churn(self) -> DataFrame:
        return north_star.north_star_by_churn(self._rows)

    def preview(self, n: int = 200) -> DataFrame:
        return north_star.subscriber_preview(self._rows, n)

    def options(self) -> DataFrame:
        return north_star.channel_options(self._detail())

    def refresh(self) -> None:
        self._rows.unpersist()
        self.__post_init__()

    def close(self) -> None:
        """Release the persisted detail rows."""
        self._rows.unpersist()

    def figures(self) -> DataFrame:
        """All slices as (slice, channel, customerid, metric, value) rows; true is 1 and false 0."""
        def longform(df: DataFrame, name: str, key: str | None) -> DataFrame:
            metrics = [c for c in df.columns if c != key]
            chan = F.col(key) if key else F.lit(None).cast("string")
            return df.select(F.lit(name).alias("slice"), chan.alias("channel"),
                             F.lit(None).cast("long").alias("customerid"),
                             F.inline(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                         F.col(m).cast("double").alias("value"))
                                                for m in metrics])))
        return (longform(self.headline(), "headline", None)
                .unionByName(longform(self.by_channel(), "by_channel", "channel"))
                .unionByName(longform(self.by_churn(), "by_churn", None))
                .unionByName(self.preview().select(
                    F.lit("preview").alias("slice"), "channel", "customerid",
                    F.lit("north_star_both_core").alias("metric"),
                    F.col("north_star_both_core").cast("double").alias("value"))))

    def summary(self) -> DataFrame:
        """The figures as (slice, channel, metric, value) rows; a preview row's metric names its customer."""
        named = F.when(F.col("slice") == "preview", F.concat_ws("_", F.lit("customer"), "customerid"))
        return self.figures().select("slice", "channel", F.coalesce(named, "metric").alias("metric"), "value")


def churn_driver_study(customers_raw: DataFrame, usage_raw: DataFrame, action_labels: DataFrame,
                       c: float = 1.0, model_path: str | None = None) -> DataFrame:
    """The churn-driver analysis end to end, summarised as (section, item,
    value) rows: population, lift per action, training AUC, odds ratios and
    the rows dropped for a missing tenure. The fitted model is saved to
    ``model_path`` when given."""
    spark = customers_raw.sparkSession
    acts = drivers.action_ids(action_labels)
    features = drivers.churn_feature_table(customers_raw, usage_raw, acts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labelled = drivers.churn_labels(customers_raw)
        fitted = model.fit_churn_model(features, acts, c=c)
        if model_path:
            fitted.save(spark, model_path)
        pop = drivers.churn_population_summary(labelled, usage_raw).select(
            F.lit("population").alias("section"),
            F.inline(F.array(*[F.struct(F.lit(m).alias("item"), F.col(m).cast("double").alias("value"))
                               for m in ("subscribers", "churned", "not_churned")])))
        lift = drivers.adoption_lift(features, acts).select(
            F.lit("lift").alias("section"), F.concat(F.lit("action_"), F.col("action_type_id")).alias("item"),
            F.col("lift").alias("value"))
        auc = model.roc_auc(model.score_churn(fitted, features)).select(
            F.lit("model").alias("section"), F.lit("train_auc").alias("item"), F.col("train_auc").alias("value"))
        odds = model.adjusted_odds_ratios(spark, fitted).select(
            F.lit("odds_ratio").alias("section"), F.concat(F.lit("action_"), F.col("action_type_id")).alias("item"),
            F.col("adjusted_or_churn_proxy").alias("value"))
        dropped = spark.createDataFrame(
            [("model", "dropped_rows_missing_tenure", float(fitted.dropped_rows)),
             ("model", "training_rows", float(fitted.training_rows))], "section string, item string, value double")
        result = pop.unionByName(lift).unionByName(auc).unionByName(odds).unionByName(dropped)
        return _materialise(result)
    finally:
        features.unpersist()


def _materialise(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small result by checkpointing it to the shared
    checkpoint folder, so the inputs can be released."""
    return df.checkpoint(eager=True)


def quarantine_events(feed: DataFrame, customers_raw: DataFrame, labels: DataFrame, target: str) -> DataFrame:
    """Check every event row once; append those that break a rule, with their
    reason, to ``quarantine`` in the folder ``target`` and the others, unchanged,
    to ``events``. Returns the rows set aside in this run."""
    checked = f"{target}/checked-{uuid.uuid4().hex[:12]}"
    events.quarantine_reasons(feed, customers_raw, labels).write.parquet(checked)
    rows = feed.sparkSession.read.parquet(checked)
    bad = rows.where(F.col("reason").isNotNull())
    bad.write.mode("append").parquet(f"{target}/quarantine")
    rows.where(F.col("reason").isNull()).select(*events.EVENT_COLUMNS).write.mode("append").parquet(f"{target}/events")
    return bad


def quarantine_bad_lines(lines: DataFrame, target: str) -> DataFrame:
    """Append every bad line of the dropped CSV files, with its reason, column
    and raw text, to ``bad_lines`` in the folder ``target``; returns what this run found."""
    found = landing.line_audit(stage_lines(lines, f"{target}/lines-{uuid.uuid4().hex[:12]}"))
    found.write.mode("append").parquet(f"{target}/bad_lines")
    return found


def load_landing_files(lines: DataFrame, target: str) -> DataFrame:
    """Append the typed rows of every dropped file that has no bad line to
    ``customers`` and ``usage`` in the folder ``target`` (nothing from a rejected
    file) and return the status of each file."""
    checked = stage_lines(lines, f"{target}/lines-{uuid.uuid4().hex[:12]}")
    for kind in landing.SCHEMAS:
        landing.accepted_rows(checked, kind).write.mode("append").parquet(f"{target}/{kind}")
    return landing.file_status(checked)
