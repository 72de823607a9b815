"""Registry of built-in jobs. Each takes a SparkSession and a source directory and returns a DataFrame."""

from lexitide.plans.news.actors import (
    actor_communities,
    actor_influence,
    actor_top_partners,
    conflict_core_actors,
    leader_distances,
)
from lexitide.plans.news.archive import news_archive_compaction
from lexitide.plans.news.countries import (
    country_activity_rollup,
    country_top_event_codes,
    weekly_conflict_pairs,
    weekly_countries_unified,
)
from lexitide.plans.news.estimates import (
    approx_distinct_actors,
    approx_mention_quantiles,
)
from lexitide.plans.news.leaders import (
    leader_rank_changes,
    trending_leaders_whole_word,
    watchlist_entry_audit,
    watchlist_hits,
)
from lexitide.plans.news.models import place_profile_clusters, violence_forecast
from lexitide.plans.news.places import (
    event_class_transitions,
    hotspot_candidates,
    hotspot_corrections,
    hotspot_revisions,
    hotspot_streaks,
    hotspot_top_actors,
    protest_escalation,
    violence_spikes,
    violence_zones,
    weekly_leading_place,
)
from lexitide.plans.news.quality import (
    delivery_delay_profile,
    news_file_validation,
    news_unlisted_codes,
)
from lexitide.plans.news.reports import (
    trending_leaders,
    violence_hotspots,
    weekly_protests,
    weekly_reports_run,
    weekly_state_actors,
    weekly_top_countries,
    weekly_top_event_codes,
    weekly_top_leaders,
    weekly_violent_actors,
    weekly_violent_events,
)
from lexitide.plans.news.tables import (
    news_event_ingest,
    news_event_upsert,
    weekly_totals_merge,
)
from lexitide.plans.news.trends import keyed_log_trends, rising_link_words
from lexitide.plans.words.estimates import (
    approx_frequent_pairs,
    approx_nearest_words,
    approx_neighbor_counts,
)
from lexitide.plans.words.graphs import likely_phrases, word_centrality, word_clusters
from lexitide.plans.words.listings import (
    language_top_successors,
    top_cooccurring_words,
    top_followers,
    top_successors,
    word_association_run,
    word_cooccurrence,
)
from lexitide.plans.words.models import book_topics, next_word_model, word_embeddings
from lexitide.plans.words.statistics import (
    book_key_phrases,
    document_top_cooccurring,
    follower_counts_by_distance,
    line_words,
    neighbor_lists,
    paragraph_top_successors,
    similar_words,
    successor_examples,
    successor_probabilities,
    top_cooccurring_letters_only,
    top_phrase_successors,
    word_frequencies,
    word_pair_pmi,
)
from lexitide.plans.words.tables import book_ingest, successor_counts_merge
from lexitide.streaming.events import (
    stream_approx_top_actors,
    stream_distinct_events,
    stream_hotspot_alerts,
    stream_rolling_protests,
    stream_violence_episodes,
)
from lexitide.streaming.reports import (
    stream_closed_weeks,
    stream_state_actors,
    stream_trending_leaders,
    stream_violence_hotspots,
    stream_weekly_reports,
)
from lexitide.streaming.words import stream_top_successors

__all__ = sorted(name for name in dir() if not name.startswith("_"))
