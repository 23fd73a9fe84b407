"""Each query over the test tables equals its reference SQL run by DuckDB."""

import pytest

from tableshift.plans import (
    changes,
    constructions,
    duplicates,
    events,
    news,
    operator_runs,
    places,
    quality,
    references,
    refresh,
    runs,
    tickets,
    trial,
)
from tests.support import compare, data_dir, duck_for

CASES = {
    "ticket_backlog_by_day": changes.BACKLOG_BY_DAY_SQL,
    "trial_source_copy": trial.TRIAL_ROWS_SQL,
    "ticket_district_proposals": places.DISTRICT_PROPOSALS_SQL,
    "ticket_hot_spots": places.HOT_SPOTS_SQL,
    "events_near_public_works": places.EVENTS_NEAR_WORKS_SQL,
    "target_drift_report": changes.TICKET_DRIFT_SQL,
    "sync_ticket_domain": changes.SYNCED_TICKETS_SQL,
    "stream_ticket_upsert": changes.CURRENT_MIGRATED_TICKETS_SQL,
    "ticket_status_history": changes.STATUS_HISTORY_SQL,
    "ticket_sla_compliance": changes.SERVICE_TIMES_SQL,
    "migrate_tickets": tickets.MIGRATED_TICKETS_SQL,
    "migrate_ticket_categories": tickets.MIGRATED_TICKET_CATEGORIES_SQL,
    "migrate_ticket_comments": tickets.MIGRATED_TICKET_COMMENTS_SQL,
    "migrate_ticket_images": tickets.MIGRATED_TICKET_IMAGES_SQL,
    "ticket_rejection_report": tickets.TICKET_REJECTIONS_SQL,
    "unmapped_ticket_labels": tickets.UNMAPPED_TICKET_LABELS_SQL,
    "ticket_activity_summary": tickets.TICKET_ACTIVITY_SQL,
    "fk_clean_ticket_comments": tickets.FK_CLEAN_TICKET_COMMENTS_SQL,
    "fk_clean_ticket_images": tickets.FK_CLEAN_TICKET_IMAGES_SQL,
    "open_tickets_source_query": tickets.OPEN_TICKETS_SQL,
    "preview_source_rows": tickets.FIRST_TICKETS_SQL,
    "number_ticket_comments": tickets.NUMBERED_TICKET_COMMENTS_SQL,
    "dedupe_ticket_comments": tickets.DISTINCT_TICKET_COMMENTS_SQL,
    "parallel_table_read": tickets.ALL_TICKET_COMMENTS_SQL,
    "migrate_news": news.MIGRATED_NEWS_SQL,
    "migrate_news_categories": news.MIGRATED_NEWS_CATEGORIES_SQL,
    "migrate_news_images": news.MIGRATED_NEWS_IMAGES_SQL,
    "migrate_news_category_links": news.NEWS_CATEGORY_LINKS_ONE_PER_NAME_SQL,
    "migrate_news_category_links_all": news.NEWS_CATEGORY_LINKS_ALL_SQL,
    "fk_clean_news_images": news.NEWS_IMAGES_WITH_ARTICLE_SQL,
    "migrate_events": events.MIGRATED_EVENTS_SQL,
    "migrate_event_categories": events.MIGRATED_EVENT_CATEGORIES_SQL,
    "migrate_event_images": events.MIGRATED_EVENT_IMAGES_SQL,
    "migrate_constructions": constructions.MIGRATED_CONSTRUCTIONS_SQL,
    "migrate_construction_types": constructions.MIGRATED_CONSTRUCTION_TYPES_SQL,
    "migrate_construction_images": constructions.MIGRATED_CONSTRUCTION_IMAGES_SQL,
    "fk_clean_construction_images": constructions.CONSTRUCTION_IMAGES_WITH_WORK_SQL,
    "dangling_reference_report": quality.DANGLING_REFERENCES_SQL,
    "skewed_key_report": quality.SKEWED_KEYS_SQL,
    "undeclared_reference_report": references.UNDECLARED_REFERENCES_SQL,
    "source_duplicate_report": quality.SOURCE_DUPLICATES_SQL,
    "category_repoint_maps": quality.CATEGORY_REPOINT_MAPS_SQL,
    "keyed_slug_registry": quality.KEYED_SLUGS_SQL,
    "media_file_manifest": quality.MEDIA_MANIFEST_SQL,
    "migration_row_reconciliation": quality.ROW_RECONCILIATION_SQL,
    "target_orphan_report": quality.TARGET_ORPHANS_SQL,
    "refresh_news": refresh.NEWS_REFRESH_COUNTS_SQL,
    "refresh_events": refresh.EVENT_REFRESH_COUNTS_SQL,
    "refresh_constructions": refresh.CONSTRUCTION_REFRESH_COUNTS_SQL,
    "stage_sources_to_parquet": refresh.SOURCE_COUNTS_SQL,
    "load_keep_source_ids": tickets.MIGRATED_TICKETS_SQL,
    "stream_ticket_migration": tickets.MIGRATED_TICKETS_SQL,
    "stream_ticket_comments": tickets.MIGRATED_TICKET_COMMENTS_SQL,
    "stream_comment_counts": tickets.COMMENT_COUNTS_SQL,
    "stream_comment_dedupe": tickets.DISTINCT_TICKET_COMMENTS_SQL,
    "duplicate_report_groups": duplicates.DUPLICATE_GROUPS_SQL,
    "migrate_events_repointed": events.MIGRATED_EVENTS_REPOINTED_SQL,
    "migrate_constructions_repointed": constructions.MIGRATED_CONSTRUCTIONS_REPOINTED_SQL,
    "media_copy_plan": quality.MEDIA_COPY_PLAN_SQL,
    "comment_rejection_report": tickets.COMMENT_REJECTIONS_SQL,
    "image_rejection_report": tickets.IMAGE_REJECTIONS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, duck, name):
    problem = compare(getattr(runs, name)(spark, folder), duck, CASES[name])
    assert problem is None, problem


OPERATORS = sorted(n[: -len("_run")] for n in dir(operator_runs) if n.endswith("_run"))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_matches_reference_sql(spark, folder, duck, name):
    sql = getattr(operator_runs, f"{name.upper()}_SQL")
    problem = compare(getattr(operator_runs, f"{name}_run")(spark, folder), duck, sql)
    assert problem is None, problem


def test_generated_keys_and_random_slugs(spark):
    folder = data_dir()
    comments = runs.append_with_generated_keys(spark, folder)
    expected = runs.migrate_ticket_comments(spark, folder)
    ids = [r.id for r in comments.select("id").collect()]
    assert None not in ids and len(ids) == len(set(ids)) == expected.count()
    slugs = [r.slug for r in runs.migrate_news_random_slugs(spark, folder).collect()]
    assert len(set(slugs)) == len(slugs)
    assert all(len(s) == 36 and s[14] == "4" and s[19] in "89ab" for s in slugs)


def test_profile_and_quantiles_within_bounds(spark):
    from pyspark.sql import functions as F
    folder = data_dir()
    src = runs.sources(spark, folder)
    for r in runs.source_column_profile(spark, folder).collect():
        col = F.col(f"`{r.column_name}`")
        exact = src[r.table_name].select(F.count_distinct(col.cast("string")),
                                         F.count_if(col.isNull()), F.count(F.lit(1))).first()
        assert abs(r.approx_distinct - exact[0]) <= 0.05 * exact[0], (r.table_name, r.column_name)
        assert (r.null_rows, r.rows) == (exact[1], exact[2])
    counts = sorted(x[0] for x in src["ticket_comments"].where("ticket_id IS NOT NULL")
                    .groupBy("ticket_id").count().select("count").collect())
    n = len(counts)
    for r in runs.comment_volume_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.comments]
        assert any(abs(k - r.q * n) <= 0.01 * n for k in ranks) or (r.q == 1.0 and r.comments == counts[-1])
