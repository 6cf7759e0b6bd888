"""Named jobs: each reads the input tables under ``root`` and returns a DataFrame.

``root`` is a folder holding the input tables as ``{root}/{name}.parquet``
(see ``playlens.sources.tables``). Jobs are lazy: they return a plan and
leave the action to the caller. Jobs that write (gold refresh, landing,
views) write under a fresh folder inside the session's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens import session
from playlens.operators import approx, audience, channels, cursor, daily, quality, responses
from playlens.operators import dedup, history, privacy, repair, urls, visitors
from playlens.plans import gold
from playlens.sources import tables

# Parameters of the fixed-window jobs.
RUN_DATE = "2026-03-30"
BACKFILL_START, BACKFILL_END = "2026-03-02", "2026-03-08"
FILTER_START, FILTER_END = "2026-02-01", "2026-02-14"


def _prep(spark: SparkSession) -> SparkSession:
    return session.prepare(spark)


# --- gold tables ---------------------------------------------------------

def _written(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Write one gold table to a fresh folder and return what reads back."""
    from playlens.sinks.gold import gold_scan, write_gold
    gold_root = session.scratch_path(spark, name)
    write_gold({name: table}, gold_root)
    return gold_scan(spark, gold_root, name)


def dim_media(spark: SparkSession, root: str) -> DataFrame:
    """Media dimension: one row per media with title, duration, creation time, channel and top embed page."""
    _prep(spark)
    return _written(spark, "dim_media", gold.dim_media(tables.media_meta(spark, root),
                                                       tables.play_events(spark, root)))


def dim_visitor(spark: SparkSession, root: str) -> DataFrame:
    """Visitor dimension: address, location and device from each visitor's latest event."""
    _prep(spark)
    return _written(spark, "dim_visitor", gold.dim_visitor(tables.play_events(spark, root)))


def fact_visitor_events(spark: SparkSession, root: str) -> DataFrame:
    """Event fact: one row per play with instant, event day, share watched, page and watch hours."""
    _prep(spark)
    facts = gold.fact_visitor_events(tables.play_events(spark, root),
                                     gold.media_records(tables.media_meta(spark, root)))
    return _written(spark, "fact_visitor_events", facts)


def fact_media_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily engagement fact: API loads, plays and hours per media-day, with audience from events."""
    _prep(spark)
    facts = gold.fact_media_engagement_daily(tables.daily_stats(spark, root),
                                             tables.play_events(spark, root))
    return _written(spark, "fact_media_engagement_daily", facts)


# --- operators -----------------------------------------------------------

def classify_channel(spark: SparkSession, root: str) -> DataFrame:
    """Each metadata row's ad channel by the ordered title rules."""
    from playlens.functions import classify_channel as rule
    _prep(spark)
    mm = tables.media_meta(spark, root)
    return mm.select("hashed_id", "name", rule("name").alias("channel"))


def embed_url_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays per media and embed page, ordered by media, then count, then page."""
    _prep(spark)
    return urls.embed_url_counts(tables.play_events(spark, root), ordered=True)


def top_embed_url(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent embed page per media, with a flag for ties."""
    _prep(spark)
    return urls.top_embed_url(tables.play_events(spark, root), with_ties=True)


def daily_event_audience(spark: SparkSession, root: str) -> DataFrame:
    """Plays, distinct visitors and mean share watched per media and event day."""
    _prep(spark)
    return daily.daily_event_audience(tables.play_events(spark, root))


def dedup_media(spark: SparkSession, root: str) -> DataFrame:
    """One whole metadata row per media id by a total order, with its number of copies."""
    _prep(spark)
    return dedup.dedup_media(tables.media_meta(spark, root))


def dedup_visitors(spark: SparkSession, root: str) -> DataFrame:
    """One whole event row per visitor key (the latest), with the visitor's play count."""
    _prep(spark)
    return dedup.dedup_visitors(tables.play_events(spark, root))


def watch_time_hours(spark: SparkSession, root: str) -> DataFrame:
    """Watch hours of every play from its share watched and its media's duration."""
    from playlens.functions import watch_time_hours as hours
    _prep(spark)
    media = gold.media_records(tables.media_meta(spark, root))
    ev = tables.play_events(spark, root).select("event_key", "media_id", "percent_viewed")
    return (ev.join(media.select("media_id", "duration_secs"), "media_id", "left")
            .select("event_key", "media_id", "percent_viewed", "duration_secs",
                    hours("percent_viewed", "duration_secs").alias("watch_hrs")))


def daily_play_rate(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily statistics with the rounded play rate; zero-load days kept."""
    _prep(spark)
    return daily.daily_play_rate(tables.daily_stats(spark, root))


def event_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each event's time text as an instant, its written day and its landing prefix."""
    _prep(spark)
    return quality.event_time_parse(tables.play_events(spark, root))


def bucket_events_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Plays per media and landing-day bucket, the unit of one landed event file."""
    _prep(spark)
    return quality.bucket_events_by_date(tables.play_events(spark, root))


def preview_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The first ten rows of the media dimension by media id."""
    from playlens.plans.serving import preview
    return preview(dim_media(spark, root), 10, order_by="media_id")


# --- reports ---------------------------------------------------------------

def _media(spark: SparkSession, root: str) -> DataFrame:
    return gold.media_channels(tables.media_meta(spark, root))


def channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ad channel: active days, plays, loads, mean daily play rate and watch hours."""
    _prep(spark)
    return channels.channel_summary(daily.daily_play_rate(tables.daily_stats(spark, root)),
                                    _media(spark, root))


def channel_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and day: media, loads, plays, watch hours and play rate."""
    _prep(spark)
    return channels.channel_daily_trend(tables.daily_stats(spark, root), _media(spark, root))


def weekly_channel_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and week: plays, loads and the change on the previous week."""
    _prep(spark)
    return channels.weekly_channel_plays(tables.daily_stats(spark, root), _media(spark, root))


def channel_watch_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's share of the day's API watch hours."""
    _prep(spark)
    return channels.channel_watch_share_daily(tables.daily_stats(spark, root),
                                              _media(spark, root))


def top_media_by_watch_time(spark: SparkSession, root: str) -> DataFrame:
    """The ten media with the most API watch hours in each channel."""
    _prep(spark)
    return channels.top_media_by_watch_time(tables.daily_stats(spark, root), _media(spark, root))


def media_performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """One scorecard per media: API totals and play rate with event audience."""
    _prep(spark)
    return channels.media_performance_summary(tables.daily_stats(spark, root),
                                              tables.play_events(spark, root),
                                              _media(spark, root))


def rolling_7day_play_rate(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling loads, plays and play rate per media and day."""
    _prep(spark)
    return channels.rolling_7day_play_rate(tables.daily_stats(spark, root))


def completion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per media: plays reaching a quarter, half, three quarters and all of the video."""
    _prep(spark)
    return channels.completion_funnel(tables.play_events(spark, root))


def watched_share_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Share watched per media in ten-percent bins, full views in their own bin."""
    _prep(spark)
    return channels.watched_share_histogram(tables.play_events(spark, root))


def audience_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Plays, visitors, mean share watched and share of plays per country."""
    _prep(spark)
    return audience.audience_by_country(tables.play_events(spark, root))


def audience_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Plays, visitors and mean share watched per country, region and city."""
    _prep(spark)
    return audience.audience_by_location(tables.play_events(spark, root))


def device_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mobile versus desktop plays per channel with each group's share of the channel."""
    _prep(spark)
    return audience.device_mix(tables.play_events(spark, root), _media(spark, root))


def browser_platform_mix(spark: SparkSession, root: str) -> DataFrame:
    """Plays, visitors and mobile plays per browser and platform."""
    _prep(spark)
    return audience.browser_platform_mix(tables.play_events(spark, root))


def hourly_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Plays, visitors and mean share watched per UTC hour of day."""
    _prep(spark)
    return audience.hourly_engagement(tables.play_events(spark, root))


def embed_page_performance(spark: SparkSession, root: str) -> DataFrame:
    """Plays, media, visitors and mean share watched per embed page."""
    _prep(spark)
    return audience.embed_page_performance(tables.play_events(spark, root))


def visitor_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor: plays, media, active days, first and last seen, watch hours."""
    _prep(spark)
    return visitors.visitor_activity(tables.play_events(spark, root), _media(spark, root))


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: active, first-time and returning visitors."""
    _prep(spark)
    return visitors.new_vs_returning_daily(tables.play_events(spark, root))


def visitor_weekly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of visitors grouped by the week of their first play."""
    _prep(spark)
    return visitors.visitor_weekly_cohorts(tables.play_events(spark, root))


def top_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The hundred visitors with the most plays and their share of all plays."""
    _prep(spark)
    return visitors.top_visitors(tables.play_events(spark, root))


def visitor_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Visitors whose events report more than one address, location or device."""
    _prep(spark)
    return visitors.visitor_conflicts(tables.play_events(spark, root))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Viewing sessions: runs of a visitor's plays with gaps of at most 30 minutes."""
    _prep(spark)
    return visitors.visitor_sessions(tables.play_events(spark, root))


def visitor_ip_components(spark: SparkSession, root: str) -> DataFrame:
    """Visitor keys linked through shared IP addresses, as connected components."""
    _prep(spark)
    session.checkpoint_root(spark)
    return visitors.visitor_ip_components(tables.play_events(spark, root))


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and invalid values per column of the three raw datasets."""
    _prep(spark)
    return quality.raw_quality_report({
        "media_meta": tables.media_meta(spark, root),
        "daily_stats": tables.daily_stats(spark, root),
        "play_events": tables.play_events(spark, root),
    })


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Plays of media ids without metadata: counts, day range and stats presence."""
    _prep(spark)
    return quality.orphan_events(tables.play_events(spark, root), tables.media_meta(spark, root),
                                 tables.daily_stats(spark, root))


def duplicate_event_keys(spark: SparkSession, root: str) -> DataFrame:
    """Event keys seen in several rows, with how many distinct versions."""
    _prep(spark)
    return quality.duplicate_event_keys(tables.play_events(spark, root))


def stats_event_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Media-days present in only one of daily statistics and play events."""
    _prep(spark)
    return quality.stats_event_coverage(tables.daily_stats(spark, root),
                                        tables.play_events(spark, root))


def watch_time_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """API daily watch hours against hours summed from play events."""
    _prep(spark)
    return quality.watch_time_reconciliation(tables.daily_stats(spark, root),
                                             tables.play_events(spark, root),
                                             _media(spark, root))


def play_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """API daily plays against play events received."""
    _prep(spark)
    return quality.play_count_reconciliation(tables.daily_stats(spark, root),
                                             tables.play_events(spark, root))


def media_title_changes(spark: SparkSession, root: str) -> DataFrame:
    """Media whose metadata carries more than one title, with every title seen."""
    _prep(spark)
    return quality.media_title_changes(tables.media_meta(spark, root))


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per media and day, exact for small groups."""
    _prep(spark)
    return approx.approx_daily_visitors(tables.play_events(spark, root))


def approx_watch_share_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of share watched per media."""
    _prep(spark)
    return approx.approx_watch_share_quantiles(tables.play_events(spark, root))


def approx_top_embed_urls(spark: SparkSession, root: str) -> DataFrame:
    """Embed pages carrying at least a tenth of their media's plays."""
    _prep(spark)
    return approx.approx_top_embed_urls(tables.play_events(spark, root))


# --- cursor and staged responses ------------------------------------------

def next_day_string(spark: SparkSession, root: str) -> DataFrame:
    """Each stored cursor text with its status and the next start day."""
    _prep(spark)
    return cursor.next_day_string(tables.ingest_cursor(spark, root))


def next_start_date(spark: SparkSession, root: str) -> DataFrame:
    """First day of the next ingest window from the latest cursor, or the default."""
    _prep(spark)
    return cursor.next_start_date(tables.ingest_cursor(spark, root))


def ingest_window(spark: SparkSession, root: str) -> DataFrame:
    """Inclusive window of the next run up to the run date; empty when up to date."""
    _prep(spark)
    return cursor.ingest_window(tables.ingest_cursor(spark, root), RUN_DATE)


def plan_requests(spark: SparkSession, root: str) -> DataFrame:
    """Metadata, statistics and events requests for every tracked media."""
    _prep(spark)
    window = cursor.ingest_window(tables.ingest_cursor(spark, root), RUN_DATE)
    return cursor.plan_requests(tables.tracked_media(spark, root), window)


def commit_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Per run: requests, failures, and the cursor day it commits if all succeeded.

    The runs are landed first, then each clean run's day is appended to the cursor.
    """
    from playlens.plans import ingest
    _prep(spark)
    staged = tables.api_responses(spark, root)
    raw_root = session.scratch_path(spark, "commit")
    ingest.incremental_ingest(spark, staged, raw_root, cursor_path=f"{raw_root}/_cursor")
    return cursor.commit_cursor(staged)


def concat_event_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per event record of every fetched events page."""
    _prep(spark)
    return responses.concat_event_pages(tables.api_responses(spark, root))


def response_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per day record of every statistics response, extra fields named."""
    _prep(spark)
    return responses.response_records(tables.api_responses(spark, root))


def window_edge_events(spark: SparkSession, root: str) -> DataFrame:
    """Event records dated outside the window their run requested."""
    _prep(spark)
    return responses.window_edge_events(tables.api_responses(spark, root))


def request_urls(spark: SparkSession, root: str) -> DataFrame:
    """The request path and query string of every fetched page."""
    _prep(spark)
    return responses.request_urls(tables.api_responses(spark, root))


# --- landing and ingest replay ----------------------------------------------

def _replay(spark: SparkSession, root: str, *datasets: str) -> str:
    """Land every staged run's records of the datasets; returns the new raw tree's root."""
    from playlens.plans import ingest
    _prep(spark)
    raw_root = session.scratch_path(spark, "land")
    ingest.land_runs(spark, tables.api_responses(spark, root), raw_root, datasets)
    return raw_root


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Replay every staged run: land, audit, append cursor rows; then plan the next run.

    The next run's window starts the day after the latest cursor; its requests,
    three for each tracked media, are written beside the raw tree.
    """
    from playlens.plans import ingest
    _prep(spark)
    raw_root = session.scratch_path(spark, "ingest")
    cursor_path = f"{raw_root}/_cursor"
    tables.ingest_cursor(spark, root).write.parquet(cursor_path)
    audit = ingest.incremental_ingest(spark, tables.api_responses(spark, root), raw_root,
                                      cursor_path=cursor_path)
    window = cursor.ingest_window(spark.read.parquet(cursor_path), RUN_DATE)
    (cursor.plan_requests(tables.tracked_media(spark, root), window)
     .write.parquet(f"{raw_root}/_plan"))
    return audit


def ingest_rerun_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Land all runs, land the last run again, and list the final partitions."""
    from playlens.plans import ingest
    from playlens.sinks.landing import DATASETS
    raw_root = _replay(spark, root, *DATASETS)
    staged = tables.api_responses(spark, root)
    last = staged.where(F.col("run_at") == staged.select(F.max("run_at")).scalar())
    ingest.land_runs(spark, last, raw_root)
    return ingest.landed_inventory(spark, raw_root)


def land_media(spark: SparkSession, root: str) -> DataFrame:
    """Replay every staged run's metadata into a raw tree; return the final landed objects."""
    from playlens.plans import ingest
    return ingest.landed_media(spark, _replay(spark, root, "metadata"))


def land_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Replay every staged run's daily statistics into a raw tree; return the final landed days."""
    from playlens.plans import ingest
    return ingest.landed_stats(spark, _replay(spark, root, "stats_by_date"))


def land_events(spark: SparkSession, root: str) -> DataFrame:
    """Replay every staged run's event pages into a raw tree; return the final landed events."""
    from playlens.plans import ingest
    return ingest.landed_events(spark, _replay(spark, root, "events"))


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per media and dataset over all runs: requests, failures, records, partitions."""
    from playlens.operators.responses import dedupe_pages, landed_records
    from playlens.plans import ingest
    _prep(spark)
    pages = dedupe_pages(tables.api_responses(spark, root))
    return ingest.landing_audit(pages, landed_records(pages))


# --- fetching, from prepared replies ------------------------------------------

def _fetch(spark: SparkSession, root: str, *datasets: str) -> DataFrame:
    """Fetch the next run's requests once, stage the responses and return them."""
    from playlens.plans.ingest import stage_responses
    from playlens.sources.replay import replay_responses
    _prep(spark)
    window = cursor.ingest_window(tables.ingest_cursor(spark, root), RUN_DATE)
    plan = (cursor.plan_requests(tables.tracked_media(spark, root), window).where(F.col("dataset").isin(*datasets))
            .withColumn("run_at", F.lit(f"{RUN_DATE} 08:00:00").cast("timestamp")))
    staged = stage_responses(replay_responses(plan, tables.canned_replies(spark, root)), session.scratch_path(spark, "fetched"))
    return staged.select("media_id", "dataset", "page", "attempts", "http_status", "outcome", "error", "body",
                         "window_start", "window_end")


def api_media_fetch(spark: SparkSession, root: str) -> DataFrame:
    """The metadata object of every tracked media, as the next run fetches it."""
    return _fetch(spark, root, "metadata")


def api_daily_stats_fetch(spark: SparkSession, root: str) -> DataFrame:
    """The daily statistics of every tracked media over the next run's window."""
    return _fetch(spark, root, "stats_by_date")


def api_events_paged_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Every events page of every tracked media over the next run's window."""
    return _fetch(spark, root, "events")


def api_fetch_retry_status(spark: SparkSession, root: str) -> DataFrame:
    """Tries, status and outcome of every page that the next run fetches."""
    return _fetch(spark, root, *responses.DATASETS).drop("body")


def backfill_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Fetch and land one past week again for all tracked media; the cursor stays."""
    from playlens.plans import ingest
    from playlens.sources.replay import replay_responses
    _prep(spark)
    base = session.scratch_path(spark, "backfill")
    replies = tables.canned_replies(spark, root)
    return ingest.backfill(spark, tables.tracked_media(spark, root), tables.ingest_cursor(spark, root), None,
                           BACKFILL_START, BACKFILL_END, f"{base}/raw", f"{base}/staged", cursor_path=f"{base}/cursor",
                           fetch=lambda plan: replay_responses(plan, replies))


def scheduled_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily job: ingest the open window, rebuild gold if all of it came; returns the daily fact."""
    from playlens.plans.scheduled import scheduled_refresh as run
    from playlens.sources.replay import replay_responses
    _prep(spark)
    base = session.scratch_path(spark, "daily")
    cursor_path, gold_root = f"{base}/cursor", f"{base}/gold"
    tables.ingest_cursor(spark, root).write.parquet(cursor_path)
    history, replies = _raw_tables(spark, root), tables.canned_replies(spark, root)
    if not run(spark, tables.tracked_media(spark, root), spark.read.parquet(cursor_path), lambda plan: replay_responses(plan, replies),
               history, f"{base}/raw", gold_root, cursor_path, RUN_DATE):
        # No earlier run has left gold tables here, so they are built from the raw data as it was.
        from playlens.plans.refresh import refresh_gold as refresh
        refresh(spark, history, gold_root)
    from playlens.sinks.gold import gold_scan
    return gold_scan(spark, gold_root, "fact_media_engagement_daily")


# --- upkeep of the event layer --------------------------------------------------

def clean_play_events(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per play event; rows of no use go to a quarantine table with their reason."""
    _prep(spark)
    base = session.scratch_path(spark, "clean-events")
    clean, unusable = repair.clean_play_events(tables.play_events(spark, root))
    unusable.write.parquet(f"{base}/quarantine")
    clean.write.parquet(f"{base}/events")
    return spark.read.parquet(f"{base}/events")


def ingest_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days that each media still lacks after failed or too early runs: what a backfill has to cover."""
    _prep(spark)
    return repair.ingest_gaps(tables.api_responses(spark, root))


def repair_event_days(spark: SparkSession, root: str) -> DataFrame:
    """Restore events lost from days that a later run overwrote with a few late ones."""
    from playlens.plans.ingest import repair_event_days as mend
    return mend(spark, tables.api_responses(spark, root), _replay(spark, root, "events"))


def payload_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field the API has sent, with its types, records and first and last run."""
    _prep(spark)
    return repair.payload_field_inventory(tables.api_responses(spark, root))


# --- gold refresh, serving ------------------------------------------------------

def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"media_meta": tables.media_meta(spark, root),
            "daily_stats": tables.daily_stats(spark, root),
            "play_events": tables.play_events(spark, root)}


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the gold tables into a fresh folder and report row counts."""
    from playlens.plans.refresh import refresh_gold as refresh
    _prep(spark)
    gold_root = session.scratch_path(spark, "gold")
    return refresh(spark, _raw_tables(spark, root), gold_root)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the raw datasets and the four gold tables as built."""
    from playlens.plans.refresh import table_row_counts as counts
    _prep(spark)
    return counts(_raw_tables(spark, root))


def write_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the gold tables twice to one folder and describe what reads back."""
    from playlens.plans.gold import build_gold
    from playlens.sinks.gold import gold_scan, write_gold
    _prep(spark)
    raw = _raw_tables(spark, root)
    gold_root = session.scratch_path(spark, "gold-write")
    built = build_gold(raw["media_meta"], raw["daily_stats"], raw["play_events"])
    write_gold(built, gold_root)
    write_gold(build_gold(raw["media_meta"], raw["daily_stats"], raw["play_events"]),
               gold_root)
    out = None
    for name in built:
        back = gold_scan(spark, gold_root, name)
        part = back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array(*[F.lit(c) for c in back.columns]).alias("column_names"))
        out = part if out is None else out.unionByName(part)
    return out


def register_gold_views(spark: SparkSession, root: str) -> DataFrame:
    """Write the gold tables, register the serving views and count through them."""
    from playlens.plans import serving
    from playlens.plans.refresh import refresh_gold as refresh
    _prep(spark)
    gold_root = session.scratch_path(spark, "gold-views")
    refresh(spark, _raw_tables(spark, root), gold_root).collect()
    names = serving.register_views(spark, gold_root,
                                   location=session.scratch_path(spark, "serving-db"))
    return serving.view_row_counts(spark, serving.DEFAULT_DATABASE, names)



# --- further engagement reports -------------------------------------------------

def embed_domain_performance(spark: SparkSession, root: str) -> DataFrame:
    """Plays, pages, media and visitors per embedding site."""
    _prep(spark)
    return audience.embed_domain_performance(tables.play_events(spark, root))


def channel_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Visitors grouped by the set of ad channels they watched."""
    _prep(spark)
    return audience.channel_audience_overlap(tables.play_events(spark, root),
                                             _media(spark, root))


def visitor_frequency_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Visitors by how many times they played, for frequency caps."""
    _prep(spark)
    return visitors.visitor_frequency_distribution(tables.play_events(spark, root))


def media_launch_week(spark: SparkSession, root: str) -> DataFrame:
    """Each media's plays, visitors and mean share watched in its first week after upload."""
    from playlens.functions import classify_channel as rule
    _prep(spark)
    media = gold.media_records(tables.media_meta(spark, root))
    return channels.media_launch_week(tables.play_events(spark, root),
                                      media.withColumn("channel", rule("title")))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Plays, media, visitors and mean share watched per advertising campaign."""
    _prep(spark)
    return audience.campaign_performance(tables.play_events(spark, root))


def media_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each media's metadata with the time it was valid."""
    _prep(spark)
    return _written(spark, "media_history", history.media_history(tables.api_responses(spark, root)))


def anonymise_old_events(spark: SparkSession, root: str) -> DataFrame:
    """Play events without personal data once they are thirty days old."""
    _prep(spark)
    done = privacy.anonymise_old_events(tables.play_events(spark, root), RUN_DATE, secrets.token_hex(32))
    return _written(spark, "play_events_anonymised", done)
