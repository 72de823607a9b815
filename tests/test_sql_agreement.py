"""Compare every job that produces exact results against its reference SQL query."""

import pytest

from lexitide import jobs
from lexitide.plans.news import sql as news
from lexitide.plans.words import sql as words
from lexitide.streaming import sql as streams
from tests.awkward import write_edge_case_source
from tests.support import assert_matches_sql, write_tables

SQL_BY_JOB = {
    jobs.word_cooccurrence: words.WORD_COOCCURRENCE,
    jobs.top_cooccurring_words: words.TOP_COOCCURRING_WORDS,
    jobs.top_successors: words.TOP_SUCCESSORS,
    jobs.top_followers: words.TOP_FOLLOWERS,
    jobs.word_association_run: words.LISTING_SIZES,
    jobs.stream_state_actors: news.WEEKLY_STATE_ACTORS,
    jobs.stream_trending_leaders: news.TRENDING_LEADERS,
    jobs.stream_violence_hotspots: news.VIOLENCE_HOTSPOTS,
    jobs.weekly_state_actors: news.WEEKLY_STATE_ACTORS,
    jobs.trending_leaders: news.TRENDING_LEADERS,
    jobs.violence_hotspots: news.VIOLENCE_HOTSPOTS,
    jobs.weekly_top_countries: news.WEEKLY_TOP_COUNTRIES,
    jobs.weekly_top_event_codes: news.WEEKLY_TOP_EVENT_CODES,
    jobs.weekly_top_leaders: news.WEEKLY_TOP_LEADERS,
    jobs.weekly_violent_events: news.WEEKLY_VIOLENT_EVENTS,
    jobs.weekly_protests: news.WEEKLY_PROTESTS,
    jobs.weekly_violent_actors: news.WEEKLY_VIOLENT_ACTORS,
    jobs.weekly_reports_run: news.WEEKLY_REPORT_LINES,
    jobs.news_event_ingest: news.EVENT_TABLE,
    jobs.news_file_validation: news.NEWS_FILE_VALIDATION,
    jobs.news_unlisted_codes: news.NEWS_UNLISTED_CODES,
    jobs.news_event_upsert: news.LATEST_EVENTS,
    jobs.weekly_totals_merge: news.WEEKLY_VIOLENCE_TOTALS,
    jobs.successor_counts_merge: words.SUCCESSOR_COUNTS,
    jobs.delivery_delay_profile: news.DELIVERY_DELAY_PROFILE,
    jobs.hotspot_revisions: news.HOTSPOT_REVISIONS,
    jobs.line_words: words.LINE_WORDS,
    jobs.top_cooccurring_letters_only: words.TOP_COOCCURRING_LETTERS_ONLY,
    jobs.follower_counts_by_distance: words.FOLLOWER_COUNTS_BY_DISTANCE,
    jobs.neighbor_lists: words.NEIGHBOR_LISTS,
    jobs.document_top_cooccurring: words.DOCUMENT_TOP_COOCCURRING,
    jobs.watchlist_hits: news.WATCHLIST_HITS,
    jobs.weekly_leading_place: news.WEEKLY_LEADING_PLACE,
    jobs.hotspot_candidates: news.HOTSPOT_CANDIDATES,
    jobs.keyed_log_trends: news.KEYED_LOG_TRENDS,
    jobs.word_frequencies: words.WORD_FREQUENCIES,
    jobs.word_pair_pmi: words.WORD_PAIR_PMI,
    jobs.successor_probabilities: words.SUCCESSOR_PROBABILITIES,
    jobs.top_phrase_successors: words.TOP_PHRASE_SUCCESSORS,
    jobs.paragraph_top_successors: words.PARAGRAPH_TOP_SUCCESSORS,
    jobs.language_top_successors: words.LANGUAGE_TOP_SUCCESSORS,
    jobs.book_key_phrases: words.BOOK_KEY_PHRASES,
    jobs.similar_words: words.SIMILAR_WORDS,
    jobs.leader_rank_changes: news.LEADER_RANK_CHANGES,
    jobs.trending_leaders_whole_word: news.TRENDING_LEADERS_WHOLE_WORD,
    jobs.watchlist_entry_audit: news.WATCHLIST_ENTRY_AUDIT,
    jobs.actor_top_partners: news.ACTOR_TOP_PARTNERS,
    jobs.weekly_conflict_pairs: news.WEEKLY_CONFLICT_PAIRS,
    jobs.rising_link_words: news.RISING_LINK_WORDS,
    jobs.weekly_countries_unified: news.WEEKLY_COUNTRIES_UNIFIED,
    jobs.country_activity_rollup: news.COUNTRY_ACTIVITY_ROLLUP,
    jobs.country_top_event_codes: news.COUNTRY_TOP_EVENT_CODES,
    jobs.hotspot_streaks: news.HOTSPOT_STREAKS,
    jobs.violence_spikes: news.VIOLENCE_SPIKES,
    jobs.protest_escalation: news.PROTEST_ESCALATION,
    jobs.event_class_transitions: news.EVENT_CLASS_TRANSITIONS,
    jobs.stream_closed_weeks: streams.CLOSED_WEEKS,
    jobs.stream_distinct_events: streams.DISTINCT_EVENTS,
    jobs.stream_rolling_protests: streams.ROLLING_PROTESTS,
    jobs.stream_violence_episodes: streams.VIOLENCE_EPISODES,
    jobs.stream_hotspot_alerts: streams.HOTSPOT_ALERTS,
    jobs.stream_top_successors: words.TOP_SUCCESSORS,
    jobs.word_clusters: words.WORD_CLUSTERS,
    jobs.likely_phrases: words.LIKELY_PHRASES,
    jobs.leader_distances: news.LEADER_DISTANCES,
    jobs.approx_frequent_pairs: words.FREQUENT_PAIRS,
    jobs.next_word_model: words.NEXT_WORD_MODEL,
    jobs.stream_weekly_reports: news.ALL_WEEKLY_REPORTS,
    jobs.hotspot_corrections: news.HOTSPOT_CORRECTIONS,
    jobs.hotspot_top_actors: news.HOTSPOT_TOP_ACTORS,
    jobs.successor_examples: words.SUCCESSOR_EXAMPLES,
    jobs.violence_zones: news.VIOLENCE_ZONES,
    jobs.news_archive_compaction: news.ARCHIVE_FOLDERS,
}

# These jobs choose their execution plan from size metrics collected at runtime.
JOBS_WITH_METRICS = [
    jobs.word_cooccurrence,
    jobs.word_pair_pmi,
    jobs.approx_frequent_pairs,
    jobs.language_top_successors,
    jobs.paragraph_top_successors,
    jobs.book_key_phrases,
    jobs.similar_words,
    jobs.likely_phrases,
    jobs.successor_counts_merge,
    jobs.hotspot_top_actors,
    jobs.violence_zones,
]

parametrize_jobs_with_metrics = pytest.mark.parametrize(
    "job", JOBS_WITH_METRICS, ids=lambda job: job.__name__
)
parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_source(tmp_path_factory.mktemp("awkward"))


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, data_dir, job):
    source = str(data_dir / "sf0.001")
    assert_matches_sql(job(spark, source), SQL_BY_JOB[job], source)


@parametrize_jobs
def test_matches_sql_on_edge_cases(spark, awkward, job):
    assert_matches_sql(job(spark, awkward), SQL_BY_JOB[job], awkward)


@parametrize_jobs_with_metrics
def test_matches_sql_on_large_input_code_paths(
    spark, awkward, as_if_large, monkeypatch, job
):
    monkeypatch.setattr("lexitide.operators.cooccurrence.MAX_SHARD_TOKENS", 1_500)
    assert_matches_sql(job(spark, awkward), SQL_BY_JOB[job], awkward)


@parametrize_jobs_with_metrics
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    source = write_tables(tmp_path)
    assert_matches_sql(job(spark, source), SQL_BY_JOB[job], source)
