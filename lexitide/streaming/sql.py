"""DuckDB reference queries for the final results of the streaming jobs, over tables of the same names.

Jobs that have a batch equivalent reuse its query.
"""

from lexitide.plans.news.sql import WITH_NEWS, top_k_sql

CLOSED_WEEKS = f"""{WITH_NEWS},
    totals AS (
        SELECT week_start, event_code, count(*) AS total FROM news
        WHERE delivered_at < week_start + INTERVAL 14 DAY
            AND week_start + INTERVAL 14 DAY <= (SELECT max(delivered_at) FROM news_lines)
        GROUP BY ALL)
    {top_k_sql("FROM totals", 5, "total DESC, event_code")}"""

DISTINCT_EVENTS = f"{WITH_NEWS} SELECT DISTINCT ON (line) event_id, event_date, root_code, location FROM news"

ROLLING_PROTESTS = f"""{WITH_NEWS}
    SELECT location_country AS country, event_date + ahead::INTEGER AS last_day, count(*) AS n_events,
        sum(weight)::BIGINT AS total
    FROM (SELECT *, unnest(range(7)) AS ahead FROM news WHERE root_code = '14' AND location_country <> '')
    GROUP BY ALL"""

VIOLENCE_EPISODES = f"""{WITH_NEWS},
    gaps AS (SELECT *, event_date - lag(event_date) OVER (PARTITION BY place ORDER BY event_date) AS gap FROM violence),
    numbered AS (SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY place ORDER BY event_date) AS episode FROM gaps)
    SELECT place, min(event_date) AS first_date, max(event_date) AS last_date, count(*) AS n_events,
        sum(weight)::BIGINT AS total
    FROM numbered GROUP BY place, episode"""

HOTSPOT_ALERTS = f"""{WITH_NEWS},
    running AS (
        SELECT *, sum(weight) OVER (PARTITION BY week_start, place ORDER BY delivered_at) AS total FROM violence)
    SELECT DISTINCT ON (week_start, place) week_start, place, delivered_at::DATE AS alert_date, total::BIGINT AS total
    FROM running WHERE total > 100 ORDER BY delivered_at"""
