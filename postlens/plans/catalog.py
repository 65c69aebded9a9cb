"""Every named query of the library, by name.

Each entry takes ``(spark, table_folder)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from postlens.plans import features, ingest, jobs, places, reports

QUERIES = {
    # posts table reports
    "count_posts": reports.count_posts,
    "language_counts": reports.language_counts,
    "hourly_post_volume": reports.hourly_post_volume,
    "actor_activity_summary": reports.actor_activity_summary,
    "top_posting_actors": reports.top_posting_actors,
    "duplicate_body_groups": reports.duplicate_body_groups,
    "text_length_stats_by_language": reports.text_length_stats_by_language,
    "new_actor_daily_counts": reports.new_actor_daily_counts,
    "actor_sessions": reports.actor_sessions,
    "actor_location_changes": reports.actor_location_changes,
    "validate_posts": reports.validate_posts,
    "quarantine_bad_geo": reports.quarantine_bad_geo,
    "place_country_counts": reports.place_country_counts,
    "geo_grid_counts": reports.geo_grid_counts,
    "dedupe_posts": reports.dedupe_posts,
    "location_string_counts": reports.location_string_counts,
    "sample_profile_locations": reports.sample_profile_locations,
    "post_tokens": reports.post_tokens,
    "top_hashtags": reports.top_hashtags,
    "top_mentions": reports.top_mentions,
    "url_host_counts": reports.url_host_counts,
    "vocabulary_token_totals": reports.vocabulary_token_totals,
    "approx_heavy_hitter_tokens": reports.approx_heavy_hitter_tokens,
    "approx_body_length_quantiles": reports.approx_body_length_quantiles,
    "approx_daily_distinct_actors": reports.approx_daily_distinct_actors,
    "mention_graph_edges": reports.mention_graph_edges,
    "mention_pagerank": reports.mention_pagerank,
    "mention_components": reports.mention_components,
    "infer_states_from_mentions": reports.infer_states_from_mentions,
    "word_bursts": reports.word_bursts,
    # place tagging
    "english_profile_posts": places.english_profile_posts,
    "tag_city_posts": places.tag_city_posts,
    "tag_state_posts": places.tag_state_posts,
    "tag_states_by_name": places.tag_states_by_name,
    "tag_gazetteer_places": places.tag_gazetteer_places,
    "gazetteer_state_rollup": places.gazetteer_state_rollup,
    "location_spelling_clusters": places.location_spelling_clusters,
    "city_post_counts": places.city_post_counts,
    "city_state_crosstab": places.city_state_crosstab,
    "location_tag_coverage": places.location_tag_coverage,
    "untagged_location_counts": places.untagged_location_counts,
    "daily_city_volume": places.daily_city_volume,
    "daily_tag_rate": places.daily_tag_rate,
    "place_vs_profile_city": places.place_vs_profile_city,
    "approx_distinct_actors_by_city": places.approx_distinct_actors_by_city,
    # stored tagged tables and text features
    "top_city_keys": features.top_city_keys,
    "top_state_keys": features.top_state_keys,
    "city_examples": features.city_examples,
    "export_city_subset": features.export_city_subset,
    "export_state_subset": features.export_state_subset,
    "state_word_counts": features.state_word_counts,
    "city_word_counts": features.city_word_counts,
    "top_words_per_city": features.top_words_per_city,
    "distinctive_state_words": features.distinctive_state_words,
    "state_vocabulary_similarity": features.state_vocabulary_similarity,
    "hashtags_by_state": features.hashtags_by_state,
    "bigram_counts_by_state": features.bigram_counts_by_state,
    "approx_distinct_tokens_by_state": features.approx_distinct_tokens_by_state,
    "year_mentions_by_state": features.year_mentions_by_state,
    "geo_text_length_histogram": features.geo_text_length_histogram,
    "text_length_histogram": features.text_length_histogram,
    "year_candidates": features.year_candidates,
    "year_mention_counts": features.year_mention_counts,
    "predict_state_from_text": features.predict_state_from_text,
    "state_word_counts_from_posts": features.state_word_counts_from_posts,
    "year_mentions_by_city": features.year_mentions_by_city,
    # archive
    "scan_archive_lines": ingest.scan_archive_lines,
    "list_archive_files": ingest.list_archive_files,
    "ingest_activity": ingest.ingest_activity,
    "ingest_rejects": ingest.ingest_rejects,
    "resume_ingest": ingest.resume_ingest,
    "merge_posts_by_id": ingest.merge_posts_by_id,
    "delivery_lateness_report": ingest.delivery_lateness_report,
    "archive_coverage_gaps": ingest.archive_coverage_gaps,
    "salvage_archive_posts": jobs.salvage_archive_posts,
    "write_posts_by_day": jobs.write_posts_by_day,
}

# DuckDB SQL that states the result of a query, for the queries where SQL can
# say it exactly (sketches, models, graphs and ingest parsing are checked by
# other means in the tests).
REFERENCE_SQL = {
    "count_posts": reports.COUNT_POSTS_SQL,
    "language_counts": reports.LANGUAGE_COUNTS_SQL,
    "hourly_post_volume": reports.HOURLY_POST_VOLUME_SQL,
    "actor_activity_summary": reports.ACTOR_ACTIVITY_SUMMARY_SQL,
    "top_posting_actors": reports.TOP_POSTING_ACTORS_SQL,
    "duplicate_body_groups": reports.DUPLICATE_BODY_GROUPS_SQL,
    "text_length_stats_by_language": reports.TEXT_LENGTH_STATS_BY_LANGUAGE_SQL,
    "new_actor_daily_counts": reports.NEW_ACTOR_DAILY_COUNTS_SQL,
    "actor_sessions": reports.ACTOR_SESSIONS_SQL,
    "actor_location_changes": reports.ACTOR_LOCATION_CHANGES_SQL,
    "validate_posts": reports.VALIDATE_POSTS_SQL,
    "quarantine_bad_geo": reports.QUARANTINE_BAD_GEO_SQL,
    "place_country_counts": reports.PLACE_COUNTRY_COUNTS_SQL,
    "geo_grid_counts": reports.GEO_GRID_COUNTS_SQL,
    "location_string_counts": reports.LOCATION_STRING_COUNTS_SQL,
    "sample_profile_locations": reports.SAMPLE_PROFILE_LOCATIONS_SQL,
    "post_tokens": reports.POST_TOKENS_SQL,
    "top_hashtags": reports.TOP_HASHTAGS_SQL,
    "top_mentions": reports.TOP_MENTIONS_SQL,
    "url_host_counts": reports.URL_HOST_COUNTS_SQL,
    "vocabulary_token_totals": reports.VOCABULARY_TOKEN_TOTALS_SQL,
    "mention_graph_edges": reports.MENTION_GRAPH_EDGES_SQL,
    "english_profile_posts": places.ENGLISH_PROFILE_POSTS_SQL,
    "tag_city_posts": places.TAG_CITY_POSTS_SQL,
    "tag_state_posts": places.TAG_STATE_POSTS_SQL,
    "tag_states_by_name": places.TAG_STATES_BY_NAME_SQL,
    "city_post_counts": places.CITY_POST_COUNTS_SQL,
    "city_state_crosstab": places.CITY_STATE_CROSSTAB_SQL,
    "location_tag_coverage": places.LOCATION_TAG_COVERAGE_SQL,
    "untagged_location_counts": places.UNTAGGED_LOCATION_COUNTS_SQL,
    "daily_city_volume": places.DAILY_CITY_VOLUME_SQL,
    "daily_tag_rate": places.DAILY_TAG_RATE_SQL,
    "place_vs_profile_city": places.PLACE_VS_PROFILE_CITY_SQL,
    "top_city_keys": features.TOP_CITY_KEYS_SQL,
    "top_state_keys": features.TOP_STATE_KEYS_SQL,
    "city_examples": features.CITY_EXAMPLES_SQL,
    "export_city_subset": features.EXPORT_CITY_SUBSET_SQL,
    "export_state_subset": features.EXPORT_STATE_SUBSET_SQL,
    "state_word_counts": features.STATE_WORD_COUNTS_SQL,
    "city_word_counts": features.CITY_WORD_COUNTS_SQL,
    "top_words_per_city": features.TOP_WORDS_PER_CITY_SQL,
    "distinctive_state_words": features.DISTINCTIVE_STATE_WORDS_SQL,
    "state_vocabulary_similarity": features.STATE_VOCABULARY_SIMILARITY_SQL,
    "hashtags_by_state": features.HASHTAGS_BY_STATE_SQL,
    "bigram_counts_by_state": features.BIGRAM_COUNTS_BY_STATE_SQL,
    "year_mentions_by_state": features.YEAR_MENTIONS_BY_STATE_SQL,
    "year_mentions_by_city": features.YEAR_MENTIONS_BY_CITY_SQL,
    "state_word_counts_from_posts": features.STATE_WORD_COUNTS_FROM_POSTS_SQL,
    "geo_text_length_histogram": features.GEO_TEXT_LENGTH_HISTOGRAM_SQL,
    "text_length_histogram": features.TEXT_LENGTH_HISTOGRAM_SQL,
    "year_candidates": features.YEAR_CANDIDATES_SQL,
    "year_mention_counts": features.YEAR_MENTION_COUNTS_SQL,
    "scan_archive_lines": ingest.SCAN_ARCHIVE_LINES_SQL,
    "list_archive_files": ingest.LIST_ARCHIVE_FILES_SQL,
    "archive_coverage_gaps": ingest.ARCHIVE_COVERAGE_GAPS_SQL,
}

# Queries whose row order is part of the result.
ORDERED = {"top_posting_actors", "top_hashtags", "top_mentions", "city_post_counts", "top_city_keys",
           "top_state_keys", "geo_text_length_histogram", "text_length_histogram"}
