"""Reference DuckDB queries for the expected output of the news jobs, using the same table names."""

_WEEK_START_TEMPLATE = "time_bucket(INTERVAL 7 DAY, {}, DATE '1970-01-01')"
_IS_VIOLENT = "root_code IN ('17', '18', '19', '20')"
_IS_STATE_ACTOR_TEMPLATE = "regexp_matches({}, 'gov|jud|uis')"

# DuckDB lists are 1-indexed, so f[2] is field 1.
WITH_NEWS = f"""
    WITH RECURSIVE parsed AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, file_name, delivered_at, line, f[1] AS event_id,
            CASE WHEN regexp_full_match(f[2], '[0-9]{{8}}') AND f[2] >= '0001'
                THEN try_strptime(f[2], '%Y%m%d')::DATE END AS event_date,
            f[6] AS actor1_code, f[7] AS actor1_name, f[8] AS actor1_country,
            f[16] AS actor2_code, f[17] AS actor2_name, f[18] AS actor2_country,
            f[27] AS event_code, f[29] AS root_code,
            CASE WHEN regexp_full_match(f[32], '[+-]?[0-9]+') THEN try_cast(f[32] AS INTEGER) END AS mentions,
            f[51] AS location, f[52] AS location_country, f[58] AS link
        FROM (SELECT *, string_split(lower(line) || repeat(chr(9), 58), chr(9)) AS f FROM news_lines)),
    news AS (
        SELECT *, {_WEEK_START_TEMPLATE.format("event_date")} AS week_start, coalesce(mentions, 1) AS weight, location AS place
        FROM parsed WHERE event_date IS NOT NULL),
    violence AS (SELECT * FROM news WHERE {_IS_VIOLENT} AND place <> ''),
    weekly_violence AS (
        SELECT week_start, place, sum(weight)::BIGINT AS total, count(*) AS n_events FROM violence GROUP BY ALL),
    actors AS (
        SELECT *, unnest([actor1_name, actor2_name]) AS name, unnest([actor1_code, actor2_code]) AS code FROM news),
    links AS (
        SELECT unnest([actor1_name, actor2_name]) AS name, unnest([actor2_name, actor1_name]) AS partner, root_code
        FROM news WHERE actor1_name <> '' AND actor2_name <> '' AND actor1_name <> actor2_name)"""


def top_k_sql(
    query: str, k: int, order_by: str, partition_by: str = "week_start"
) -> str:
    """Build SQL that selects the top ``k`` rows per group of ``query`` and adds a ``rank`` column."""
    return f"""SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INTEGER AS rank
        FROM ({query}) QUALIFY rank <= {k}"""


def _trending_sql(totals_query: str, key: str) -> str:
    return f"""SELECT * FROM ({top_k_sql(totals_query, 5, f"total DESC, {key}")})
        QUALIFY total / nullif(sum(total) OVER (PARTITION BY week_start), 0) > 0.05"""


def _hotspots_sql(totals_table: str) -> str:
    top_ten_query = top_k_sql(
        f"SELECT * FROM {totals_table} WHERE 3 * total > 10 * n_events",
        10,
        "total DESC, place",
    )
    return f"SELECT * FROM ({top_ten_query}) QUALIFY total > 100 AND 10 * total > sum(total) OVER (PARTITION BY week_start)"


def _week_label_sql(ranked_query: str) -> str:
    return f"""SELECT strftime(week_start, '%Y_%-m_%-d') || '/' || strftime(week_start + 7, '%Y_%-m_%-d') AS week,
        key, total, rank FROM ({ranked_query})"""


def _weekly_top_five_sql(key: str, from_clause: str) -> str:
    totals_query = f"SELECT week_start, {key} AS key, count(*) AS total FROM {from_clause} GROUP BY week_start, key"
    return (
        f"{WITH_NEWS} {_week_label_sql(top_k_sql(totals_query, 5, 'total DESC, key'))}"
    )


_HITS_CTE = """hits AS (
    SELECT *, if(side = 1, actor1_name, actor2_name) AS name,
        row_number() OVER (PARTITION BY row_id ORDER BY entry_no)::INTEGER AS hit_no
    FROM (
        SELECT news.*, entry_no,
            CASE WHEN contains(actor1_name, entry) AND NOT contains(actor1_name, 'for') THEN 1
                WHEN contains(actor2_name, entry) AND NOT contains(actor2_name, 'for') THEN 2 END AS side
        FROM news JOIN watchlist ON contains(actor1_name, entry) OR contains(actor2_name, entry))
    WHERE side IS NOT NULL QUALIFY hit_no <= 2)"""

_COUNTRY_CODES_SUBQUERY = """(
    SELECT * FROM (SELECT week_start, unnest([actor1_country, actor2_country, location_country]) AS code FROM news)
    WHERE code <> '')"""

WEEKLY_STATE_ACTORS = _weekly_top_five_sql(
    f"if({_IS_STATE_ACTOR_TEMPLATE.format('code')}, 'STATE', 'NO-STATE')", "actors"
)

WEEKLY_VIOLENT_ACTORS = _weekly_top_five_sql(
    "if(code IN ('reb', 'sep', 'ins'), 'VIOLENT', 'NO-VIOLENT')", "actors"
)

WEEKLY_TOP_COUNTRIES = _weekly_top_five_sql("code", _COUNTRY_CODES_SUBQUERY)

WEEKLY_TOP_EVENT_CODES = _weekly_top_five_sql("event_code", "news")

WEEKLY_TOP_LEADERS = _weekly_top_five_sql(
    "name", "actors WHERE name IN (SELECT entry FROM watchlist)"
)

WEEKLY_VIOLENT_EVENTS = _weekly_top_five_sql("'VIOLENT'", f"news WHERE {_IS_VIOLENT}")

WEEKLY_PROTESTS = _weekly_top_five_sql("'PROTEST'", "news WHERE root_code = '14'")

TRENDING_LEADERS = f"""{WITH_NEWS}, {_HITS_CTE},
    totals AS (
        SELECT week_start, name AS key, sum(mentions)::BIGINT AS total
        FROM hits WHERE mentions IS NOT NULL GROUP BY ALL)
    {_week_label_sql(_trending_sql("FROM totals", "key"))}"""

VIOLENCE_HOTSPOTS = f"""{WITH_NEWS}, hotspots AS ({_hotspots_sql("weekly_violence")})
    {_week_label_sql("SELECT *, place AS key FROM hotspots")}"""

ALL_WEEKLY_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, * FROM ({query})"
    for name, query in {
        "weekly_state_actors": WEEKLY_STATE_ACTORS,
        "trending_leaders": TRENDING_LEADERS,
        "violence_hotspots": VIOLENCE_HOTSPOTS,
        "weekly_top_countries": WEEKLY_TOP_COUNTRIES,
        "weekly_top_event_codes": WEEKLY_TOP_EVENT_CODES,
        "weekly_top_leaders": WEEKLY_TOP_LEADERS,
        "weekly_violent_events": WEEKLY_VIOLENT_EVENTS,
        "weekly_protests": WEEKLY_PROTESTS,
        "weekly_violent_actors": WEEKLY_VIOLENT_ACTORS,
    }.items()
)

WEEKLY_REPORT_LINES = f"""
    SELECT report, week,
        '(' || week || ',[' || string_agg('(' || key || ',' || total || ')', ', ' ORDER BY rank) || '])' AS line
    FROM ({ALL_WEEKLY_REPORTS}) GROUP BY report, week"""

EVENT_TABLE = f"""{WITH_NEWS}
    SELECT file_name, event_id, event_date, week_start, actor1_code, actor1_name, actor1_country, actor2_code,
        actor2_name, actor2_country, event_code, root_code, mentions, location, location_country
    FROM news"""

LATEST_EVENTS = f"""{WITH_NEWS}
    SELECT DISTINCT ON (event_id) event_id, event_date, root_code, location, mentions,
        delivered_at::DATE AS delivered_on
    FROM news WHERE event_id <> '' ORDER BY delivered_at DESC, lower(line) DESC"""

WEEKLY_VIOLENCE_TOTALS = f"{WITH_NEWS} SELECT * FROM weekly_violence"

NEWS_FILE_VALIDATION = f"""{WITH_NEWS}
    SELECT file_name, count(*) AS n_lines,
        count(*) FILTER (line IS NULL OR NOT contains(rtrim(line, chr(9)), chr(9))) AS n_blank,
        count(event_date) AS n_events, n_lines - n_blank - n_events AS n_bad_date,
        count(event_date) FILTER (length(line) - length(replace(line, chr(9), '')) < 51) AS n_short,
        count(event_date) FILTER (mentions IS NULL) AS n_bad_mentions,
        n_events - count(DISTINCT line) FILTER (event_date IS NOT NULL) AS n_repeats, n_bad_date = 0 AS passes
    FROM parsed GROUP BY file_name"""

NEWS_UNLISTED_CODES = f"""{WITH_NEWS},
    uses AS (
        SELECT event_date, unnest(['event_code', 'actor_country', 'actor_country', 'location_country']) AS kind,
            unnest([event_code, actor1_country, actor2_country, location_country]) AS code
        FROM news)
    SELECT kind, code, count(*) AS n, min(event_date) AS first_date, max(event_date) AS last_date
    FROM uses
    WHERE code <> '' AND if(
        kind = 'event_code',
        code NOT IN (SELECT lower(event_code) FROM event_codes),
        code NOT IN (SELECT lower(code) FROM country_codes))
    GROUP BY ALL"""

DELIVERY_DELAY_PROFILE = f"""{WITH_NEWS}
    SELECT delay_days, count(*) AS n_events, max(share) AS share_within
    FROM (
        SELECT delay_days, cume_dist() OVER (ORDER BY delay_days) AS share
        FROM (SELECT (delivered_at::DATE - event_date)::INTEGER AS delay_days FROM news))
    GROUP BY ALL"""

WEEKLY_LEADING_PLACE = f"""{WITH_NEWS}
    SELECT DISTINCT ON (week_start) week_start, place, total
    FROM weekly_violence WHERE 3 * total > 10 * n_events ORDER BY total DESC, place"""

HOTSPOT_CANDIDATES = f"""{WITH_NEWS},
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY week_start, competes ORDER BY total DESC, place) AS rank
        FROM (SELECT *, 3 * total > 10 * n_events AS competes FROM weekly_violence))
    SELECT week_start, place, total, n_events, CASE
        WHEN NOT competes THEN 'low_mean'
        WHEN rank > 10 THEN 'outside_top'
        WHEN 10 * total <= sum(total) FILTER (competes AND rank <= 10) OVER (PARTITION BY week_start) THEN 'low_share'
        WHEN total <= 100 THEN 'low_volume'
        ELSE 'hotspot' END AS outcome
    FROM ranked"""

HOTSPOT_REVISIONS = f"""{WITH_NEWS},
    early AS (
        SELECT week_start, place, sum(weight)::BIGINT AS total, count(*) AS n_events
        FROM violence WHERE delivered_at < week_start + INTERVAL 14 DAY GROUP BY ALL),
    first_edition AS ({_hotspots_sql("early")}),
    final_edition AS ({_hotspots_sql("weekly_violence")})
    SELECT week_start, place, a.total AS first_total, b.total AS final_total
    FROM first_edition a FULL JOIN final_edition b USING (week_start, place)"""

HOTSPOT_CORRECTIONS = f"""{WITH_NEWS},
    settled AS (
        SELECT * FROM news
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_at DESC, lower(line) DESC) = 1
            OR event_id = ''),
    corrected AS (
        SELECT week_start, place, sum(weight)::BIGINT AS total, count(*) AS n_events
        FROM settled WHERE {_IS_VIOLENT} AND place <> '' GROUP BY ALL),
    raw_edition AS ({_hotspots_sql("weekly_violence")}),
    corrected_edition AS ({_hotspots_sql("corrected")})
    SELECT week_start, place, a.total AS raw_total, b.total AS corrected_total
    FROM raw_edition a FULL JOIN corrected_edition b USING (week_start, place)"""

HOTSPOT_TOP_ACTORS = f"""{WITH_NEWS},
    hotspots AS ({_hotspots_sql("weekly_violence")}),
    named AS (SELECT DISTINCT row_id, week_start, place, name, weight FROM actors WHERE {_IS_VIOLENT} AND name <> ''),
    totals AS (
        SELECT week_start, place, name, sum(weight)::BIGINT AS total, count(*) AS n_events
        FROM named SEMI JOIN hotspots USING (week_start, place) GROUP BY ALL)
    {top_k_sql("FROM totals", 3, "total DESC, name", "week_start, place")}"""

HOTSPOT_STREAKS = f"""{WITH_NEWS},
    hotspots AS ({_hotspots_sql("weekly_violence")}),
    starts AS (
        SELECT place, week_start AS first_week FROM hotspots a
        WHERE NOT EXISTS (FROM hotspots b WHERE b.place = a.place AND b.week_start = a.week_start - 7))
    SELECT h.place, first_week, max(week_start) AS last_week, count(*)::INTEGER AS n_weeks,
        sum(total)::BIGINT AS run_total
    FROM hotspots h ASOF JOIN starts s ON h.place = s.place AND h.week_start >= s.first_week GROUP BY ALL"""

VIOLENCE_SPIKES = f"""{WITH_NEWS}
    SELECT a.week_start, a.place, a.n_events, coalesce(sum(b.n_events), 0) / 4 AS baseline
    FROM weekly_violence a
    LEFT JOIN weekly_violence b ON a.place = b.place AND a.week_start - b.week_start BETWEEN 7 AND 28
    GROUP BY a.week_start, a.place, a.n_events HAVING a.n_events >= 5 AND a.n_events > 3 * baseline"""

PROTEST_ESCALATION = f"""{WITH_NEWS},
    protests AS (
        SELECT place, event_date AS protest_date, count(*) AS n_protests
        FROM news WHERE root_code = '14' AND place <> '' GROUP BY ALL)
    SELECT p.place, protest_date, n_protests, count(v.event_date) AS n_violent,
        min(v.event_date - protest_date)::INTEGER AS days_to_violence
    FROM protests p LEFT JOIN violence v ON p.place = v.place AND v.event_date - protest_date BETWEEN 1 AND 7
    GROUP BY ALL"""

EVENT_CLASS_TRANSITIONS = f"""{WITH_NEWS},
    leading_class AS (
        SELECT DISTINCT ON (place, event_date) place, event_date, root_code
        FROM (
            SELECT place, event_date, root_code, count(*) AS n
            FROM news WHERE place <> '' AND root_code <> '' GROUP BY ALL)
        ORDER BY n DESC, root_code)
    SELECT a.root_code AS from_class, b.root_code AS to_class, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY a.root_code) AS probability
    FROM leading_class a JOIN leading_class b ON a.place = b.place AND a.event_date + 1 = b.event_date
    GROUP BY a.root_code, b.root_code"""

WEEKLY_COUNTRIES_UNIFIED = f"""{WITH_NEWS},
    named AS (
        SELECT week_start,
            coalesce((SELECT min(country) FROM country_codes c WHERE lower(c.code) = u.code), code) AS country
        FROM {_COUNTRY_CODES_SUBQUERY} u)
    {top_k_sql("SELECT *, count(*) AS total FROM named GROUP BY ALL", 5, "total DESC, country")}"""

WEEKLY_CONFLICT_PAIRS = f"""{WITH_NEWS},
    totals AS (
        SELECT week_start, actor1_country AS source_country, actor2_country AS target_country,
            sum(weight)::BIGINT AS total, count(*) AS n_events
        FROM news WHERE {_IS_VIOLENT} AND '' NOT IN (actor1_country, actor2_country) AND actor1_country <> actor2_country
        GROUP BY ALL)
    {top_k_sql("FROM totals", 5, "total DESC, source_country, target_country")}"""

COUNTRY_ACTIVITY_ROLLUP = f"""{WITH_NEWS}
    SELECT location_country AS country, week_start, count(*) AS n_events, count(*) FILTER ({_IS_VIOLENT}) AS n_violent,
        count(*) FILTER (root_code = '14') AS n_protests,
        count(*) FILTER ({_IS_STATE_ACTOR_TEMPLATE.format("actor1_code")} OR {_IS_STATE_ACTOR_TEMPLATE.format("actor2_code")}) AS n_state,
        n_violent / n_events AS violent_share
    FROM news GROUP BY CUBE (location_country, week_start) HAVING n_events > 0"""

COUNTRY_TOP_EVENT_CODES = f"""{WITH_NEWS},
    counts AS (
        SELECT location_country AS country, event_code, description, count(*) AS n,
            count(*) / sum(count(*)) OVER (PARTITION BY location_country) AS share
        FROM news LEFT JOIN event_codes USING (event_code) WHERE location_country <> '' GROUP BY 1, 2, 3)
    {top_k_sql("FROM counts", 5, "n DESC, event_code", "country")}"""

WATCHLIST_HITS = f"{WITH_NEWS}, {_HITS_CTE} SELECT event_id, event_date, hit_no, entry_no, side, name FROM hits"

WATCHLIST_ENTRY_AUDIT = f"""{WITH_NEWS},
    appearances AS (SELECT name, count(*) AS n FROM actors WHERE name <> '' GROUP BY ALL)
    SELECT entry_no, entry, coalesce(sum(n) FILTER (name = entry), 0)::BIGINT AS n_exact,
        coalesce(sum(n), 0)::BIGINT AS n_contained,
        coalesce(sum(n) FILTER (contains(name, 'for')), 0)::BIGINT AS n_blocked,
        count(name) AS n_names, first(name ORDER BY n DESC, name) AS top_name
    FROM watchlist LEFT JOIN appearances ON contains(name, entry) GROUP BY ALL"""

TRENDING_LEADERS_WHOLE_WORD = f"""{WITH_NEWS},
    totals AS (
        SELECT week_start, entry, sum(mentions)::BIGINT AS total
        FROM news JOIN (SELECT DISTINCT entry, ' ' || entry || ' ' AS padded FROM watchlist)
            ON contains(' ' || actor1_name || ' ', padded) OR contains(' ' || actor2_name || ' ', padded)
        WHERE mentions IS NOT NULL GROUP BY ALL)
    {_trending_sql("FROM totals", "entry")}"""

LEADER_RANK_CHANGES = f"""{WITH_NEWS},
    ranked AS (
        SELECT week_start, name, count(*) AS total,
            row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, name)::INTEGER AS rank
        FROM actors WHERE name IN (SELECT entry FROM watchlist) GROUP BY week_start, name)
    SELECT a.*, coalesce(b.total, 0) AS previous_total, b.rank AS previous_rank
    FROM ranked a LEFT JOIN ranked b ON a.name = b.name AND a.week_start - 7 = b.week_start WHERE a.rank <= 5"""

ACTOR_TOP_PARTNERS = f"""{WITH_NEWS},
    counts AS (SELECT name, partner, count(*) AS n, count(*) FILTER ({_IS_VIOLENT}) AS n_violent FROM links GROUP BY ALL)
    {top_k_sql("FROM counts", 10, "n DESC, partner", "name")}"""

LEADER_DISTANCES = f"""{WITH_NEWS},
    partners AS MATERIALIZED (SELECT DISTINCT name, partner FROM links),
    reached (name, distance, leader) USING KEY (name) AS (
        SELECT DISTINCT name, 0, name FROM partners WHERE name IN (SELECT entry FROM watchlist)
        UNION ALL
        SELECT partner, min(distance) + 1, min(leader) FROM reached JOIN partners USING (name)
        WHERE partner NOT IN (SELECT name FROM recurring.reached) GROUP BY partner)
    SELECT name, distance, leader FROM (SELECT DISTINCT name FROM partners) LEFT JOIN reached USING (name)"""

RISING_LINK_WORDS = f"""{WITH_NEWS},
    counts AS (
        SELECT week_start, word, count(DISTINCT link) AS n_links
        FROM (SELECT *, unnest(string_split(string_split(split_part(link, '?', 1), '/')[-1], '-')) AS word FROM news)
        WHERE word <> '' GROUP BY ALL),
    gains AS (
        SELECT a.*, a.n_links - coalesce(b.n_links, 0) AS gain
        FROM counts a LEFT JOIN counts b ON a.word = b.word AND a.week_start - 7 = b.week_start)
    {top_k_sql("FROM gains WHERE gain > 0", 10, "gain DESC, word")}"""

KEYED_LOG_TRENDS = f"""
    WITH totals AS (
        SELECT {_WEEK_START_TEMPLATE.format("ts::DATE")} AS week_start, user_id, count(*) AS total
        FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
    SELECT *, total / sum(total) OVER (PARTITION BY week_start) AS share
    FROM ({top_k_sql("FROM totals", 5, "total DESC, user_id")}) QUALIFY share > 0.05"""

ARCHIVE_FOLDERS = f"""{WITH_NEWS}
    SELECT coalesce(strftime(event_date, '%Y/%m'), 'undated') AS folder, count(*) AS n_lines,
        count(DISTINCT coalesce(line, '')) AS n_distinct, sum(strlen(coalesce(line, '')))::BIGINT AS n_bytes,
        count(*) FILTER ({_IS_VIOLENT}) AS n_violent
    FROM parsed GROUP BY folder"""

VIOLENCE_ZONES = f"""{WITH_NEWS},
    coordinates AS (
        SELECT week_start, weight, [
            try_cast(regexp_extract(text, '^[+-]?[0-9]+([.][0-9]+)?$') AS DOUBLE) + 0
            FOR text IN string_split(line, chr(9))[54:55]] AS degrees
        FROM news WHERE {_IS_VIOLENT}),
    sites AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY latitude, longitude) AS site FROM (
            SELECT week_start, degrees[1] AS latitude, degrees[2] AS longitude, count(*) AS n, sum(weight) AS weight
            FROM coordinates WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL)),
    hops AS MATERIALIZED (
        SELECT a.site, b.site AS other FROM sites a JOIN sites b USING (week_start)
        WHERE sin(radians(a.latitude - b.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ** 2 <= sin(100 / 6371 / 2) ** 2),
    reached (site, origin) AS (
        SELECT site, site FROM sites
        UNION
        SELECT other, origin FROM reached JOIN hops USING (site) WHERE origin < other)
    SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY sum(weight) DESC, origin)::INTEGER AS rank,
        arg_min(latitude, site) AS latitude, arg_min(longitude, site) AS longitude, count(*) AS n_sites,
        sum(n)::BIGINT AS n_events, sum(weight)::BIGINT AS total
    FROM sites JOIN (SELECT site, min(origin) AS origin FROM reached GROUP BY site) USING (site)
    GROUP BY week_start, origin"""
