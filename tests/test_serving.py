"""Serving views follow gold rewrites without being registered again."""

from __future__ import annotations

from playlens.plans import serving
from playlens.plans.refresh import refresh_gold
from playlens.sources import tables


def _raw(spark, root):
    return {"media_meta": tables.media_meta(spark, root),
            "daily_stats": tables.daily_stats(spark, root),
            "play_events": tables.play_events(spark, root)}


def test_views_show_rewritten_gold(spark, data_dir, scratch):
    gold_root, db = f"{scratch}/gold", "serving_test"
    refresh_gold(spark, _raw(spark, f"{data_dir}/sf0.001"), gold_root).collect()
    names = serving.register_views(spark, gold_root, database=db, location=f"{scratch}/db")
    serving.register_views(spark, gold_root, database=db, location=f"{scratch}/db")
    before = {r[0]: r[1] for r in serving.view_row_counts(spark, db, names).collect()}
    refresh_gold(spark, _raw(spark, f"{data_dir}/sf0.01"), gold_root).collect()
    after = {r[0]: r[1] for r in serving.view_row_counts(spark, db, names).collect()}
    want = {"fact_visitor_events": tables.play_events(spark, f"{data_dir}/sf0.01").count(),
            "fact_media_engagement_daily": tables.daily_stats(spark, f"{data_dir}/sf0.01").count()}
    for name, count in want.items():
        assert after[name] == count and before[name] != count
    spark.range(1).createOrReplaceTempView("not_listed")
    listed = sorted(r[0] for r in serving.list_views(spark, db).collect())
    assert listed == sorted(names)
