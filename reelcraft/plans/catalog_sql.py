"""Reference SQL (DuckDB dialect) for the catalog queries.

Each constant states, over the raw ``movie_catalog`` table, what the query of
the same name returns. The test suite runs them in DuckDB and compares the
Spark results with them.
"""

# NaN tests go through a text round trip: DuckDB can fold isnan() on a Parquet
# column to false from the column statistics, which keeps stored NaN rows.

# Year text to int: a decimal number is truncated toward zero, anything else is null.
_YEAR_INT = (
    "CASE WHEN regexp_full_match(year, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN TRY_CAST(trunc(TRY_CAST(year AS DECIMAL(38,10))) AS INTEGER) END"
)

CAST_MOVIES_SQL = f"""
SELECT movie_id, title, original_title, {_YEAR_INT} AS year, rating_score, rating_count,
       genres, countries, directors, collect_count, summary
FROM movie_catalog
"""

PREPARED_MOVIES_SQL = f"""
SELECT movie_id, title, original_title, year, rating_score, rating_count,
       coalesce(genres, '未知') AS genres, countries, coalesce(directors, '未知') AS directors,
       collect_count, summary
FROM ({CAST_MOVIES_SQL}) c
WHERE title IS NOT NULL AND year IS NOT NULL
  AND rating_score IS NOT NULL AND NOT isnan(CAST(CAST(rating_score AS VARCHAR) AS DOUBLE))
"""

CLEAN_MOVIES_SQL = f"""
SELECT movie_id, title, original_title, year, rating_score, rating_count,
       coalesce(genres, '未知') AS genres, countries, coalesce(directors, '未知') AS directors,
       collect_count, coalesce(summary, '') AS summary
FROM ({CAST_MOVIES_SQL}) c
WHERE year IS NOT NULL AND rating_score IS NOT NULL AND NOT isnan(CAST(CAST(rating_score AS VARCHAR) AS DOUBLE))
"""

# Exact mean of a double column, summed as a wide decimal.
_EXACT_MEAN = "CAST(sum(CAST(rating_score AS DECIMAL(38,18))) / count(*) AS DOUBLE)"

LOAD_CATALOG_SQL = "SELECT * FROM movie_catalog"

CSV_ROUND_TRIP_SQL = """
SELECT movie_id, nullif(title, '') AS title, nullif(original_title, '') AS original_title,
       nullif(year, '') AS year, rating_score, rating_count, nullif(genres, '') AS genres,
       nullif(countries, '') AS countries, nullif(directors, '') AS directors, collect_count,
       nullif(summary, '') AS summary
FROM movie_catalog
"""

CLEAN_CATALOG_SQL = CLEAN_MOVIES_SQL

WRITE_CLEAN_PARQUET_SQL = CLEAN_MOVIES_SQL

WRITE_CLEAN_CSV_SQL = f"""
SELECT movie_id, nullif(title, '') AS title, nullif(original_title, '') AS original_title, year,
       rating_score, rating_count, nullif(genres, '') AS genres,
       nullif(countries, '') AS countries, nullif(directors, '') AS directors, collect_count,
       nullif(summary, '') AS summary
FROM ({CLEAN_MOVIES_SQL}) m
"""

CAST_COLUMNS_SQL = f"""
SELECT movie_id, year, rating_score, rating_count, collect_count FROM ({CAST_MOVIES_SQL}) c
"""

DROP_MISSING_SQL = f"""
SELECT * FROM ({CAST_MOVIES_SQL}) c
WHERE year IS NOT NULL AND rating_score IS NOT NULL AND NOT isnan(CAST(CAST(rating_score AS VARCHAR) AS DOUBLE))
"""

FILL_MISSING_SQL = """
SELECT movie_id, title, original_title, year, rating_score, rating_count,
       coalesce(genres, '未知') AS genres, countries, coalesce(directors, '未知') AS directors,
       collect_count, coalesce(summary, '') AS summary
FROM movie_catalog
"""

PREPARE_CATALOG_SQL = PREPARED_MOVIES_SQL

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({CAST_MOVIES_SQL}) c
ORDER BY movie_id NULLS FIRST, title NULLS FIRST, original_title NULLS FIRST,
         year NULLS FIRST, rating_score NULLS FIRST, rating_count NULLS FIRST,
         genres NULLS FIRST, countries NULLS FIRST, directors NULLS FIRST,
         collect_count NULLS FIRST, summary NULLS FIRST
LIMIT 5
"""

_MISSING_COLUMNS = ("movie_id", "title", "original_title", "year", "rating_score",
                    "rating_count", "genres", "countries", "directors", "collect_count",
                    "summary")

MISSING_REPORT_SQL = "WITH c AS (" + CAST_MOVIES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, "
    f"count(*) FILTER (WHERE {name} IS NULL OR trim(CAST({name} AS VARCHAR), ' ') = '') "
    f"AS missing_count, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE {name} IS NULL OR "
    f"trim(CAST({name} AS VARCHAR), ' ') = '') / count(*) END AS missing_ratio FROM c"
    for name in _MISSING_COLUMNS)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL"
    + (f" OR isnan(CAST(CAST({name} AS VARCHAR) AS DOUBLE))" if name == "rating_score" else "")
    + ") AS null_count FROM movie_catalog"
    for name in _MISSING_COLUMNS)

INSPECT_CATALOG_SQL = NULL_COUNTS_SQL

ROW_AUDIT_SQL = f"""
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE year IS NOT NULL AND rating_score IS NOT NULL
                        AND NOT isnan(CAST(CAST(rating_score AS VARCHAR) AS DOUBLE))) AS clean_rows,
       count(*) - count(*) FILTER (WHERE year IS NOT NULL AND rating_score IS NOT NULL
                                   AND NOT isnan(CAST(CAST(rating_score AS VARCHAR) AS DOUBLE))) AS dropped_rows
FROM ({CAST_MOVIES_SQL}) c
"""

NUMERIC_SUMMARY_SQL = "WITH k AS (" + CLEAN_MOVIES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, avg(CAST({name} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({name} AS DOUBLE)) AS stddev, min(CAST({name} AS DOUBLE)) AS min, "
    f"max(CAST({name} AS DOUBLE)) AS max FROM k"
    for name in ("year", "rating_score", "rating_count", "collect_count"))

DESCRIBE_SCHEMA_SQL = """
SELECT * FROM (VALUES
  (1, 'movie_id', 'bigint', true), (2, 'title', 'string', true),
  (3, 'original_title', 'string', true), (4, 'year', 'int', true),
  (5, 'rating_score', 'double', true), (6, 'rating_count', 'bigint', true),
  (7, 'genres', 'string', true), (8, 'countries', 'string', true),
  (9, 'directors', 'string', true), (10, 'collect_count', 'bigint', true),
  (11, 'summary', 'string', true)) AS t(position, column_name, data_type, nullable)
"""

EXPLODE_MULTIVALUE_SQL = f"""
SELECT movie_id, title, CAST(generate_subscripts(string_split(genres, '/'), 1) AS INTEGER)
         AS position,
       unnest(string_split(genres, '/')) AS genre
FROM ({PREPARED_MOVIES_SQL}) p
"""

_GENRE_TOKENS = f"""
SELECT unnest(string_split(genres, '/')) AS genre, year, rating_score
FROM ({PREPARED_MOVIES_SQL}) p
"""

GENRE_RATING_SQL = f"""
SELECT genre, count(*) AS movie_count, {_EXACT_MEAN} AS avg_rating
FROM ({_GENRE_TOKENS}) t GROUP BY genre
ORDER BY avg_rating DESC, movie_count DESC, genre
"""

YEAR_TREND_SQL = f"""
SELECT year, count(*) AS movie_count, {_EXACT_MEAN} AS avg_rating
FROM ({PREPARED_MOVIES_SQL}) p GROUP BY year ORDER BY year
"""

DIRECTOR_TOP_N_SQL = f"""
SELECT director, count(*) AS movie_count, {_EXACT_MEAN} AS avg_rating
FROM (SELECT unnest(string_split(directors, '/')) AS director, rating_score
      FROM ({PREPARED_MOVIES_SQL}) p) t
GROUP BY director
ORDER BY movie_count DESC, avg_rating DESC, director
LIMIT 20
"""

YEARLY_TOP_THREE_SQL = f"""
SELECT year, CAST(rank_in_year AS INTEGER) AS rank_in_year, title, rating_score FROM (
  SELECT year, title, rating_score,
         row_number() OVER (PARTITION BY year ORDER BY rating_score DESC, title, movie_id)
           AS rank_in_year
  FROM ({PREPARED_MOVIES_SQL}) p) r
WHERE rank_in_year <= 3
ORDER BY year, rank_in_year
"""

MOVIE_VS_GENRE_AVERAGE_SQL = f"""
WITH t AS (SELECT unnest(string_split(genres, '/')) AS genre, movie_id, title, rating_score
           FROM ({PREPARED_MOVIES_SQL}) p),
     m AS (SELECT genre, {_EXACT_MEAN} AS genre_avg_rating FROM t GROUP BY genre)
SELECT t.genre, t.movie_id, t.title, t.rating_score, m.genre_avg_rating,
       t.rating_score - m.genre_avg_rating AS difference_from_genre_avg
FROM t JOIN m USING (genre)
ORDER BY difference_from_genre_avg DESC, title, genre, movie_id
"""

GENRE_RATING_TOP_SQL = f"""
SELECT genre, count(*) AS movie_count, {_EXACT_MEAN} AS avg_rating
FROM (SELECT unnest(string_split(coalesce(genres, '未知'), '/')) AS genre, rating_score
      FROM movie_catalog
      WHERE rating_score IS NOT NULL AND NOT isnan(CAST(CAST(rating_score AS VARCHAR) AS DOUBLE))) t
GROUP BY genre
ORDER BY avg_rating DESC, movie_count DESC, genre
LIMIT 20
"""

COUNTRY_RATING_SQL = f"""
SELECT country, count(*) AS movie_count, {_EXACT_MEAN} AS avg_rating
FROM (SELECT unnest(string_split(countries, '/')) AS country, rating_score
      FROM ({PREPARED_MOVIES_SQL}) p WHERE countries IS NOT NULL) t
GROUP BY country
ORDER BY avg_rating DESC, movie_count DESC, country
"""

COUNTRY_GENRE_SHARE_SQL = f"""
WITH c AS (SELECT unnest(list_distinct(string_split(countries, '/'))) AS country, genres
           FROM ({PREPARED_MOVIES_SQL}) p WHERE countries IS NOT NULL),
     n AS (SELECT country, count(*) AS country_listings FROM c GROUP BY country),
     g AS (SELECT country, unnest(list_distinct(string_split(genres, '/'))) AS genre FROM c)
SELECT g.country, g.genre, n.country_listings, count(*) AS listings,
       count(*) / n.country_listings AS genre_share
FROM g JOIN n ON g.country = n.country GROUP BY g.country, g.genre, n.country_listings
"""

GENRE_YEAR_TREND_SQL = f"""
SELECT genre, year, count(*) AS movie_count, {_EXACT_MEAN} AS avg_rating
FROM ({_GENRE_TOKENS}) t GROUP BY genre, year ORDER BY genre, year
"""

GENRE_RATING_FROM_CLEAN_SQL = f"""
SELECT genre, count(*) AS movie_count, {_EXACT_MEAN} AS avg_rating
FROM (SELECT unnest(string_split(genres, '/')) AS genre, rating_score
      FROM ({CLEAN_MOVIES_SQL}) k) t
GROUP BY genre
ORDER BY avg_rating DESC, movie_count DESC, genre
"""

# Word separators: Unicode white space (the characters str.split() splits on).
_WORD = (r"[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
         r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")

SUMMARY_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(summary), '{_WORD}')) AS word
      FROM movie_catalog WHERE summary IS NOT NULL) w
GROUP BY word
ORDER BY count DESC, word
"""

DIRECTOR_GENRE_PROFILE_SQL = f"""
WITH d AS (SELECT unnest(list_distinct(string_split(directors, '/'))) AS director, genres, rating_score
           FROM ({PREPARED_MOVIES_SQL}) p),
     pairs AS (SELECT director, unnest(list_distinct(string_split(genres, '/'))) AS genre, rating_score FROM d),
     totals AS (SELECT director, count(*) AS director_listings FROM d GROUP BY director
                HAVING count(*) >= 5),
     g AS (SELECT director, genre, count(*) AS movie_count, {_EXACT_MEAN} AS avg_rating
           FROM pairs GROUP BY director, genre)
SELECT g.director, t.director_listings, g.genre, g.movie_count, g.avg_rating
FROM g JOIN totals t ON g.director = t.director
ORDER BY t.director_listings DESC, g.director, g.movie_count DESC, g.genre
"""

GENRE_DECADE_TREND_SQL = f"""
WITH t AS (SELECT unnest(string_split(genres, '/')) AS genre,
                  CAST(floor(year / 10) * 10 AS INTEGER) AS decade, rating_score
           FROM ({PREPARED_MOVIES_SQL}) p),
     g AS (SELECT genre, decade, count(*) AS movie_count,
                  sum(CAST(rating_score AS DECIMAL(38,18))) / count(*) AS m
           FROM t GROUP BY genre, decade)
SELECT genre, decade, movie_count, CAST(m AS DOUBLE) AS avg_rating,
       CAST(m - lag(m) OVER (PARTITION BY genre ORDER BY decade) AS DOUBLE)
         AS change_from_previous
FROM g ORDER BY genre, decade
"""

# The newest usable row of every listing.
PUBLISH_CATALOG_SQL = f"""
SELECT DISTINCT ON (movie_id) * FROM ({CLEAN_MOVIES_SQL}) c
ORDER BY movie_id, collect_count DESC, rating_count DESC, title DESC NULLS LAST, original_title DESC,
         year DESC, rating_score DESC, genres DESC, countries DESC NULLS LAST, directors DESC, summary DESC
"""

# Directors reach each other over the movies they share, however many it takes.
DIRECTOR_GROUPS_SQL = f"""
WITH RECURSIVE m AS (SELECT DISTINCT string_split(directors, '/') AS names FROM ({PREPARED_MOVIES_SQL}) p),
     l AS (SELECT DISTINCT names, unnest(names) AS name FROM m),
     k AS (SELECT names, name FROM l WHERE name NOT IN ('', '未知')),
     e AS (SELECT DISTINCT a.name AS a, b.name AS b FROM k a JOIN k b ON a.names = b.names),
     r AS (SELECT DISTINCT name AS start, name AS reached FROM k
           UNION SELECT r.start, e.b FROM r JOIN e ON r.reached = e.a)
SELECT start AS director, min(reached) AS group_name, count(*) AS group_size FROM r GROUP BY start
"""
