"""Every job by name: its runner over a folder of parquet tables and, where
the result can be stated in SQL, the DuckDB statement that tests compare
it with.  The command line uses this table to run jobs by name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelframe.plans import (
    agreement,
    approx,
    building_blocks as blocks,
    core,
    feeds,
    graphs,
    history,
    incremental,
    models,
    privacy,
    profile_history,
    profiles,
    quality,
    report_table,
    similarity,
    stats,
)
from reelframe.streaming import runs as streams


@dataclass(frozen=True)
class Job:
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None = None
    ordered: bool = False


JOBS: dict[str, Job] = {
    "young_male_users": Job(core.run_young_male_users, core.YOUNG_MALE_USERS_SQL),
    "users_by_gender_age": Job(core.run_users_by_gender_age, core.USERS_BY_GENDER_AGE_SQL, True),
    "movies_by_genre": Job(core.run_movies_by_genre, core.MOVIES_BY_GENRE_SQL),
    "movie_fans": Job(core.run_movie_fans, core.MOVIE_FANS_SQL),
    "top_movies": Job(core.run_top_movies, core.TOP_MOVIES_SQL, True),
    "top_movies_truncated": Job(core.run_top_movies_truncated, core.TOP_MOVIES_TRUNCATED_SQL, True),
    "top_movies_collapsed_titles": Job(core.run_top_movies_collapsed_titles,
                                       core.TOP_MOVIES_COLLAPSED_TITLES_SQL, True),
    "lowest_rated_movies": Job(core.run_lowest_rated_movies, core.LOWEST_RATED_MOVIES_SQL, True),
    "tagged_movie_records": Job(core.run_tagged_movie_records, core.TAGGED_MOVIE_RECORDS_SQL),
    "rating_histogram": Job(stats.run_rating_histogram, stats.RATING_HISTOGRAM_SQL),
    "movie_rating_stats": Job(stats.run_movie_rating_stats, stats.MOVIE_RATING_STATS_SQL),
    "top_movies_by_gender": Job(stats.run_top_movies_by_gender, stats.TOP_MOVIES_BY_GENDER_SQL),
    "top_movies_by_age": Job(stats.run_top_movies_by_age, stats.TOP_MOVIES_BY_AGE_SQL),
    "top_movies_min_count": Job(stats.run_top_movies_min_count, stats.TOP_MOVIES_MIN_COUNT_SQL, True),
    "gender_rating_gap": Job(stats.run_gender_rating_gap, stats.GENDER_RATING_GAP_SQL),
    "genre_rating_stats": Job(stats.run_genre_rating_stats, stats.GENRE_RATING_STATS_SQL),
    "genre_movie_counts": Job(stats.run_genre_movie_counts, stats.GENRE_MOVIE_COUNTS_SQL),
    "release_year_stats": Job(stats.run_release_year_stats, stats.RELEASE_YEAR_STATS_SQL),
    "user_activity_stats": Job(stats.run_user_activity_stats, stats.USER_ACTIVITY_STATS_SQL),
    "user_genre_affinity": Job(stats.run_user_genre_affinity, stats.USER_GENRE_AFFINITY_SQL),
    "users_without_ratings": Job(stats.run_users_without_ratings, stats.USERS_WITHOUT_RATINGS_SQL),
    "movies_without_ratings": Job(stats.run_movies_without_ratings, stats.MOVIES_WITHOUT_RATINGS_SQL),
    "controversial_movies": Job(stats.run_controversial_movies, stats.CONTROVERSIAL_MOVIES_SQL),
    "movie_percentile_rank": Job(stats.run_movie_percentile_rank, stats.MOVIE_PERCENTILE_RANK_SQL),
    "rating_rollup_gender_age": Job(stats.run_rating_rollup_gender_age,
                                    stats.RATING_ROLLUP_GENDER_AGE_SQL),
    "fan_counts": Job(stats.run_fan_counts, stats.FAN_COUNTS_SQL),
    "five_star_raters": Job(stats.run_five_star_raters, stats.FIVE_STAR_RATERS_SQL),
    "top_rated_per_genre": Job(stats.run_top_rated_per_genre, stats.TOP_RATED_PER_GENRE_SQL),
    "orphan_ratings": Job(quality.run_orphan_ratings, quality.ORPHAN_RATINGS_SQL),
    "ratings_from_unknown_users": Job(quality.run_ratings_from_unknown_users,
                                      quality.RATINGS_FROM_UNKNOWN_USERS_SQL),
    "conflicting_movie_ids": Job(quality.run_conflicting_movie_ids, quality.CONFLICTING_MOVIE_IDS_SQL),
    "shared_titles": Job(quality.run_shared_titles, quality.SHARED_TITLES_SQL),
    "conflicting_user_profiles": Job(quality.run_conflicting_user_profiles,
                                     quality.CONFLICTING_USER_PROFILES_SQL),
    "out_of_range_ratings": Job(quality.run_out_of_range_ratings, quality.OUT_OF_RANGE_RATINGS_SQL),
    "duplicate_rating_rows": Job(quality.run_duplicate_rating_rows, quality.DUPLICATE_RATING_ROWS_SQL),
    "late_ratings": Job(quality.run_late_ratings, quality.LATE_RATINGS_SQL),
    "rating_quality_summary": Job(quality.run_rating_quality_summary,
                                  quality.RATING_QUALITY_SUMMARY_SQL),
    "movies_by_title_text": Job(quality.run_movies_by_title_text, quality.MOVIES_BY_TITLE_TEXT_SQL),
    "ratings_latest_per_user_movie": Job(history.run_ratings_latest_per_user_movie,
                                         history.RATINGS_LATEST_PER_USER_MOVIE_SQL),
    "rating_snapshot_as_of": Job(history.run_rating_snapshot_as_of, history.RATING_SNAPSHOT_AS_OF_SQL),
    "user_favorite_movies": Job(history.run_user_favorite_movies, history.USER_FAVORITE_MOVIES_SQL),
    "rating_change_history": Job(history.run_rating_change_history, history.RATING_CHANGE_HISTORY_SQL),
    "user_sessions": Job(history.run_user_sessions, history.USER_SESSIONS_SQL),
    "monthly_movie_trend": Job(history.run_monthly_movie_trend, history.MONTHLY_MOVIE_TREND_SQL),
    "daily_rating_counts": Job(history.run_daily_rating_counts, history.DAILY_RATING_COUNTS_SQL),
    "rolling_7day_movie_counts": Job(history.run_rolling_7day_movie_counts,
                                     history.ROLLING_7DAY_MOVIE_COUNTS_SQL),
    "load_ratings_from_lines": Job(feeds.run_load_ratings_from_lines,
                                   feeds.LOAD_RATINGS_FROM_LINES_SQL),
    "load_users_from_lines": Job(feeds.run_load_users_from_lines, feeds.LOAD_USERS_FROM_LINES_SQL),
    "load_movies_from_lines": Job(feeds.run_load_movies_from_lines, feeds.LOAD_MOVIES_FROM_LINES_SQL),
    "quarantine_bad_lines": Job(feeds.run_quarantine_bad_lines, feeds.QUARANTINE_BAD_LINES_SQL),
    "merge_new_ratings": Job(feeds.run_merge_new_ratings, feeds.MERGE_NEW_RATINGS_SQL),
    "apply_user_updates": Job(profiles.run_apply_user_updates, profiles.APPLY_USER_UPDATES_SQL),
    "user_profile_history": Job(profile_history.run_user_profile_history,
                                profile_history.USER_PROFILE_HISTORY_SQL),
    "ratings_with_profile_at_time": Job(profile_history.run_ratings_with_profile_at_time,
                                        profile_history.RATINGS_WITH_PROFILE_AT_TIME_SQL),
    "rater_adjusted_movie_scores": Job(agreement.run_rater_adjusted_movie_scores),
    "rater_consensus_agreement": Job(agreement.run_rater_consensus_agreement,
                                     agreement.RATER_CONSENSUS_AGREEMENT_SQL),
    "rater_retention_by_cohort": Job(history.run_rater_retention_by_cohort,
                                     history.RATER_RETENTION_BY_COHORT_SQL),
    "landing_file_report": Job(feeds.run_landing_file_report, feeds.LANDING_FILE_REPORT_SQL),
    "publish_anonymous_ratings": Job(privacy.run_publish_anonymous_ratings),
    "erase_deleted_users": Job(privacy.run_erase_deleted_users, privacy.ERASE_DELETED_USERS_SQL),
    "rating_report_table": Job(report_table.run_rating_report_table, report_table.RATING_REPORT_TABLE_SQL),
    "incremental_movie_stats": Job(incremental.run_incremental_movie_stats,
                                   incremental.INCREMENTAL_MOVIE_STATS_SQL),
    "co_rated_movie_pairs": Job(similarity.run_co_rated_movie_pairs,
                                similarity.CO_RATED_MOVIE_PAIRS_SQL),
    "fans_also_liked": Job(similarity.run_fans_also_liked, similarity.FANS_ALSO_LIKED_SQL),
    "movie_cosine_neighbors": Job(similarity.run_movie_cosine_neighbors,
                                  similarity.MOVIE_COSINE_NEIGHBORS_SQL),
    "user_movie_components": Job(graphs.run_user_movie_components),
    "movie_pagerank": Job(graphs.run_movie_pagerank),
    "approx_distinct_raters": Job(approx.run_approx_distinct_raters),
    "approx_user_activity_quantiles": Job(approx.run_approx_user_activity_quantiles),
    "heavy_hitter_movies": Job(approx.run_heavy_hitter_movies, approx.HEAVY_HITTER_MOVIES_SQL),
    "sample_ratings_per_movie": Job(approx.run_sample_ratings_per_movie),
    "rating_matrix_factorization": Job(models.run_rating_matrix_factorization),
    "recommend_movies_for_users": Job(models.run_recommend_movies_for_users),
    "predict_held_out_ratings": Job(models.run_predict_held_out_ratings),
    "user_taste_clusters": Job(models.run_user_taste_clusters),
    "stream_movie_rating_counts": Job(streams.run_stream_movie_rating_counts,
                                      streams.STREAM_MOVIE_RATING_COUNTS_SQL),
    "stream_hourly_movie_counts": Job(streams.run_stream_hourly_movie_counts,
                                      streams.STREAM_HOURLY_MOVIE_COUNTS_SQL),
    "stream_late_rating_monitor": Job(streams.run_stream_late_rating_monitor,
                                      streams.STREAM_LATE_RATING_MONITOR_SQL),
    "stream_windowed_top_movies": Job(streams.run_stream_windowed_top_movies),
    "stream_rating_bursts": Job(streams.run_stream_rating_bursts, streams.STREAM_RATING_BURSTS_SQL),
    "stream_ingest_ratings": Job(streams.run_stream_ingest_ratings, feeds.LOAD_RATINGS_FROM_LINES_SQL),
    "stream_apply_user_updates": Job(streams.run_stream_apply_user_updates,
                                     profiles.APPLY_USER_UPDATES_SQL),
    "sink_keys": Job(blocks.run_sink_keys, blocks.SINK_KEYS_SQL),
    "sink_key_value": Job(blocks.run_sink_key_value, blocks.SINK_KEY_VALUE_SQL),
    "stage_ratings": Job(blocks.run_stage_ratings, blocks.STAGE_RATINGS_SQL),
    "project_columns": Job(blocks.run_project_columns, blocks.PROJECT_COLUMNS_SQL),
    "filter_equals_ignore_case": Job(blocks.run_filter_equals_ignore_case, blocks.FILTER_EQUALS_IGNORE_CASE_SQL),
    "filter_threshold": Job(blocks.run_filter_threshold, blocks.FILTER_THRESHOLD_SQL),
    "filter_all": Job(blocks.run_filter_all, blocks.FILTER_ALL_SQL),
    "filter_contains_ignore_case": Job(blocks.run_filter_contains_ignore_case, blocks.FILTER_CONTAINS_IGNORE_CASE_SQL),
    "drop_empty_records": Job(blocks.run_drop_empty_records, blocks.DROP_EMPTY_RECORDS_SQL),
    "broadcast_semi_join": Job(blocks.run_broadcast_semi_join, blocks.BROADCAST_SEMI_JOIN_SQL),
    "shuffle_semi_join": Job(blocks.run_shuffle_semi_join, blocks.SHUFFLE_SEMI_JOIN_SQL),
    "shuffle_inner_join": Job(blocks.run_shuffle_inner_join, blocks.SHUFFLE_INNER_JOIN_SQL),
    "count_by": Job(blocks.run_count_by, blocks.COUNT_BY_SQL),
    "mean_by": Job(blocks.run_mean_by, blocks.MEAN_BY_SQL),
    "truncated_mean_by": Job(blocks.run_truncated_mean_by, blocks.TRUNCATED_MEAN_BY_SQL),
    "distinct_keys": Job(blocks.run_distinct_keys, blocks.DISTINCT_KEYS_SQL),
    "keep_last_by": Job(blocks.run_keep_last_by, blocks.KEEP_LAST_BY_SQL),
    "sort_by_key": Job(blocks.run_sort_by_key, blocks.SORT_BY_KEY_SQL),
    "sort_by_value": Job(blocks.run_sort_by_value, blocks.SORT_BY_VALUE_SQL, True),
    "top_k": Job(blocks.run_top_k, blocks.TOP_K_SQL, True),
    "union_tagged": Job(blocks.run_union_tagged, blocks.UNION_TAGGED_SQL),
    "split_field": Job(blocks.run_split_field, blocks.SPLIT_FIELD_SQL),
    "trim_text": Job(blocks.run_trim_text, blocks.TRIM_TEXT_SQL),
    "lower_text": Job(blocks.run_lower_text, blocks.LOWER_TEXT_SQL),
    "concat_fields": Job(blocks.run_concat_fields, blocks.CONCAT_FIELDS_SQL),
    "parse_int": Job(blocks.run_parse_int, blocks.PARSE_INT_SQL),
    "number_to_text": Job(blocks.run_number_to_text, blocks.NUMBER_TO_TEXT_SQL),
}
