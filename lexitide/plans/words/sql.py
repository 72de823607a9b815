"""DuckDB reference queries for the word jobs, over tables of the same names.

Unlike the Spark jobs, the queries build word pairs by self-joining on token position, so the two
implementations are unlikely to share a bug.
"""

_WHITESPACE_CHARS = r"\s\x0b\x1c-\x1f\x85\pZ"


def _tokenize_sql(text_expr: str) -> str:
    return f"list_filter(regexp_split_to_array({text_expr}, '[{_WHITESPACE_CHARS}]+'), lambda token: token <> '')"


_WORDS_EXPR = _tokenize_sql(
    "lower(regexp_replace(coalesce(line, ''), '[[:punct:]]', '', 'g'))"
)
_LETTER_WORDS_EXPR = _tokenize_sql(
    f"regexp_replace(lower(coalesce(line, '')), '[^a-z{_WHITESPACE_CHARS}]', '', 'g')"
)


def _token_positions_cte(
    tokens_expr: str = _WORDS_EXPR, lines: str = "book_lines"
) -> str:
    return f"""places AS MATERIALIZED (
        SELECT book_id, line_no, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
        FROM (SELECT book_id, line_no, {tokens_expr} AS tokens FROM {lines}))"""


def _top_k_sql(
    k: int, partition_by: str = "word", order: str = "n DESC, neighbor"
) -> str:
    return f"""SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order})::INTEGER AS rank
        FROM counts QUALIFY rank <= {k}"""


_COOCCURRENCE_CTES = """firsts AS (SELECT book_id, line_no, word, min(place) AS place FROM places GROUP BY ALL),
    counts AS (
        SELECT a.word, b.word AS neighbor, count(*) AS n
        FROM firsts a JOIN places b USING (book_id, line_no) WHERE a.place <> b.place GROUP BY ALL)"""

_FOLLOWING_CTES = f"""{_token_positions_cte()},
    following AS (
        SELECT a.book_id, a.line_no, a.word, b.word AS neighbor, distance
        FROM (SELECT *, unnest([1, 2, 3]) AS distance FROM places) a
        JOIN places b ON a.book_id = b.book_id AND a.line_no = b.line_no AND a.place + distance = b.place),
    adjacent AS (SELECT * FROM following WHERE distance = 1)"""

_SUCCESSOR_CTES = f"{_FOLLOWING_CTES}, counts AS (SELECT word, neighbor, count(*) AS n FROM adjacent GROUP BY ALL)"

_LIFT_CTES = f"""{_FOLLOWING_CTES},
    lifts AS (
        SELECT word, neighbor, n, n * sum(n) OVER () AS observed,
            sum(n) OVER (PARTITION BY word) * sum(n) OVER (PARTITION BY neighbor) AS expected
        FROM (SELECT word, neighbor, count(*) AS n FROM adjacent GROUP BY ALL))"""

WORD_COOCCURRENCE = (
    f"WITH {_token_positions_cte()}, {_COOCCURRENCE_CTES} SELECT * FROM counts"
)

TOP_COOCCURRING_WORDS = (
    f"WITH {_token_positions_cte()}, {_COOCCURRENCE_CTES} {_top_k_sql(3)}"
)

TOP_COOCCURRING_LETTERS_ONLY = f"WITH {_token_positions_cte(_LETTER_WORDS_EXPR)}, {_COOCCURRENCE_CTES} {_top_k_sql(10)}"

DOCUMENT_TOP_COOCCURRING = rf"""
    WITH document_lines AS (
        SELECT doc_id AS book_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (SELECT doc_id, regexp_split_to_array(text, '[\r\n]') AS lines FROM documents)),
    {_token_positions_cte(lines="document_lines")}, {_COOCCURRENCE_CTES} {_top_k_sql(3)}"""

NEIGHBOR_LISTS = f"""
    WITH {_token_positions_cte()}, {_COOCCURRENCE_CTES}
    SELECT word, count(*) AS n_neighbors, sum(n)::BIGINT AS total,
        string_agg(neighbor || ':' || n, ' ' ORDER BY n DESC, neighbor) AS neighbors
    FROM counts GROUP BY word"""

FREQUENT_PAIRS = f"""
    WITH {_token_positions_cte()}, {_COOCCURRENCE_CTES}
    SELECT word, neighbor, n AS estimate FROM counts QUALIFY n * 10000 >= sum(n) OVER ()"""

TOP_SUCCESSORS = f"WITH {_SUCCESSOR_CTES} {_top_k_sql(10)}"

TOP_FOLLOWERS = f"""
    WITH {_FOLLOWING_CTES}, counts AS (SELECT word, neighbor, count(*) AS n FROM following WHERE distance <= 2 GROUP BY ALL)
    {_top_k_sql(10)}"""

LISTING_SIZES = " UNION ALL ".join(
    f"""SELECT '{name}' AS listing, count(DISTINCT word) AS n_words, count(*) AS n_pairs,
        coalesce(sum(n), 0)::BIGINT AS sum_n FROM ({query})"""
    for name, query in {
        "word_cooccurrence": WORD_COOCCURRENCE,
        "top_cooccurring_words": TOP_COOCCURRING_WORDS,
        "top_successors": TOP_SUCCESSORS,
        "top_followers": TOP_FOLLOWERS,
    }.items()
)

LANGUAGE_TOP_SUCCESSORS = f"""
    WITH {_FOLLOWING_CTES},
    counts AS (
        SELECT coalesce(lang, 'unknown') AS lang, word, neighbor, count(*) AS n
        FROM adjacent LEFT JOIN books USING (book_id) GROUP BY 1, 2, 3)
    {_top_k_sql(10, "lang, word")}"""

SUCCESSOR_COUNTS = f"""
    WITH {_FOLLOWING_CTES}
    SELECT word, neighbor, count(*) AS n, count(DISTINCT book_id) AS n_books FROM adjacent GROUP BY ALL"""

LINE_WORDS = f"""
    SELECT book_id, line_no, coalesce(array_to_string({_WORDS_EXPR}, ' '), '') AS words,
        coalesce(array_to_string({_LETTER_WORDS_EXPR}, ' '), '') AS letter_words, len({_WORDS_EXPR})::INTEGER AS n_words
    FROM book_lines"""

WORD_FREQUENCIES = f"""
    WITH {_token_positions_cte()}
    SELECT word, count(*) AS n, count(DISTINCT (book_id, line_no)) AS n_lines, count(DISTINCT book_id) AS n_books,
        row_number() OVER (ORDER BY count(*) DESC, word) AS rank
    FROM places GROUP BY word"""

WORD_PAIR_PMI = f"""
    WITH {_token_positions_cte()},
    present AS (
        SELECT *, count(*) OVER (PARTITION BY word)::HUGEINT AS lines
        FROM (SELECT DISTINCT book_id, line_no, word FROM places)),
    pairs AS (
        SELECT a.word AS word_a, b.word AS word_b, a.lines * b.lines AS expected, count(*) AS n_lines
        FROM present a JOIN present b USING (book_id, line_no) WHERE a.word < b.word GROUP BY ALL)
    SELECT word_a, word_b, n_lines, log2(observed::DOUBLE / expected::DOUBLE) AS pmi
    FROM (SELECT *, n_lines::HUGEINT * (SELECT count(DISTINCT (book_id, line_no)) FROM places) AS observed FROM pairs)
    WHERE n_lines >= 5 AND observed > expected"""

FOLLOWER_COUNTS_BY_DISTANCE = f"""
    WITH {_FOLLOWING_CTES}
    SELECT word, neighbor, count(*) FILTER (distance = 1) AS n1, count(*) FILTER (distance = 2) AS n2,
        count(*) FILTER (distance = 3) AS n3, count(*) AS n
    FROM following GROUP BY ALL"""

SUCCESSOR_PROBABILITIES = f"""
    WITH {_SUCCESSOR_CTES} SELECT *, n / sum(n) OVER (PARTITION BY word) AS probability FROM counts"""

SUCCESSOR_EXAMPLES = f"""
    WITH {_SUCCESSOR_CTES}, best AS ({_top_k_sql(1)})
    SELECT DISTINCT ON (word, neighbor) word, neighbor, n, rank, book_id, line_no
    FROM best JOIN adjacent USING (word, neighbor) ORDER BY book_id, line_no"""

TOP_PHRASE_SUCCESSORS = f"""
    WITH {_token_positions_cte()},
    triples AS (
        SELECT word AS word1, lead(word) OVER line AS word2, lead(word, 2) OVER line AS neighbor
        FROM places WINDOW line AS (PARTITION BY book_id, line_no ORDER BY place)),
    counts AS (SELECT *, count(*) AS n FROM triples WHERE neighbor IS NOT NULL GROUP BY ALL)
    {_top_k_sql(10, "word1, word2")}"""

PARAGRAPH_TOP_SUCCESSORS = f"""
    WITH {_token_positions_cte()},
    pairs AS (
        SELECT word, lead(word) OVER book AS neighbor, lead(line_no) OVER book <> line_no AS across
        FROM book_lines LEFT JOIN places USING (book_id, line_no)
        WINDOW book AS (PARTITION BY book_id ORDER BY line_no, place)),
    counts AS (
        SELECT word, neighbor, count(*) AS n, count(*) FILTER (across) AS n_across
        FROM pairs WHERE word IS NOT NULL AND neighbor IS NOT NULL GROUP BY ALL)
    {_top_k_sql(10)}"""

BOOK_KEY_PHRASES = f"""
    WITH {_FOLLOWING_CTES},
    counts AS (
        SELECT *, n / n_books AS score
        FROM (
            SELECT book_id, word, neighbor, count(*) AS n, count(*) OVER (PARTITION BY word, neighbor) AS n_books
            FROM adjacent GROUP BY book_id, word, neighbor)
        WHERE n >= 2)
    {_top_k_sql(10, "book_id", "score DESC, n DESC, word, neighbor")}"""

SIMILAR_WORDS = f"""
    WITH {_LIFT_CTES},
    profiles AS (
        SELECT word, neighbor, count(*) OVER (PARTITION BY word) AS size
        FROM lifts WHERE n >= 2 AND observed >= 10 * expected),
    counts AS (
        SELECT a.word, b.word AS other, count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS similarity
        FROM profiles a JOIN profiles b USING (neighbor) WHERE a.word <> b.word
        GROUP BY a.word, b.word, a.size, b.size HAVING count(*) >= 2)
    {_top_k_sql(5, order="similarity DESC, other")}"""

WORD_CLUSTERS = f"""
    WITH RECURSIVE {_LIFT_CTES},
    strong AS (SELECT word, neighbor FROM lifts WHERE word <> neighbor AND n >= 3 AND observed >= 100 * expected),
    links AS MATERIALIZED (SELECT * FROM (SELECT word, neighbor FROM strong UNION SELECT neighbor, word FROM strong)),
    reached (word, origin) AS (
        SELECT word, word FROM links
        UNION
        SELECT neighbor, origin FROM reached JOIN links USING (word) WHERE origin < neighbor)
    SELECT word, min(origin) AS cluster, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY word"""

LIKELY_PHRASES = f"""
    WITH RECURSIVE {_SUCCESSOR_CTES},
    best AS MATERIALIZED ({_top_k_sql(1)}),
    walks (words) AS (
        SELECT [word] FROM best
        UNION ALL
        SELECT list_append(words, neighbor) FROM walks JOIN best ON word = words[-1]
        WHERE len(words) < 10 AND NOT list_contains(words, neighbor))
    SELECT words[1] AS word, arg_max(array_to_string(words, ' '), len(words)) AS phrase,
        max(len(words))::INTEGER AS n_words
    FROM walks GROUP BY ALL"""

NEXT_WORD_MODEL = f"""
    WITH {_FOLLOWING_CTES},
    counts AS (SELECT word, neighbor, count(*) AS n FROM adjacent WHERE line_no % 10 <> 0 GROUP BY ALL),
    suggestions AS ({_top_k_sql(10)})
    SELECT book_id, count(*) AS n_cases, count(*) FILTER (word NOT IN (SELECT word FROM counts)) AS n_unknown,
        count(*) FILTER (rank = 1) AS hits_1, count(rank) AS hits_10
    FROM adjacent LEFT JOIN suggestions USING (word, neighbor) WHERE line_no % 10 = 0 GROUP BY book_id"""
