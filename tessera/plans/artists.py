"""Jobs over the artist catalog: play-count leaders, tag popularity and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_tags
from tessera.operators import tags as G
from tessera.operators.ranking import with_running_total
from tessera.operators.typos import one_character_apart
from tessera.session import checkpointed
from tessera.sources.tables import catalog_table, read_table

NAME = "artist_lastfm"
TAGS = "tags_lastfm"
LISTENERS = "listeners_lastfm"
PLAYS = "scrobbles_lastfm"


def max_scrobbles(spark: SparkSession, root: str) -> DataFrame:
    """``(artist_lastfm)``: names of rows whose play count is the catalog maximum."""
    artists = catalog_table(spark, root, "artists").select(NAME, PLAYS)
    return G.argmax_entities(artists, NAME, PLAYS)


def top_tag(spark: SparkSession, root: str) -> DataFrame:
    """``(tag, tag_count)``: the single most used tag (ties by tag)."""
    artists = catalog_table(spark, root, "artists").select(TAGS)
    return G.top_tags(G.tag_counts(artists, TAGS), 1)


def rank_by_listeners(spark: SparkSession, root: str) -> DataFrame:
    """``(artist_lastfm, max_l)`` for artists with a tag string, ranked by listeners."""
    artists = catalog_table(spark, root, "artists").select(NAME, TAGS, LISTENERS)
    return G.rank_entities(artists.where(F.col(TAGS).isNotNull()), NAME, LISTENERS)


def rank_top_tags(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """``(artist_lastfm, max_l)`` over rows carrying one of the ``k`` most used tags.

    The top tags are at most ``k`` values, so they are collected and applied
    as a literal array-overlap filter on each row's tags (no explode, no join).
    """
    artists = read_table(spark, root, "artists").select(NAME, TAGS, LISTENERS)
    top = [r["tag"] for r in G.top_tags(G.tag_counts(artists, TAGS), k).collect()]
    carrying = (artists.where(F.col(TAGS).isNotNull())
                .withColumn("_tags", F.array_remove(split_tags(TAGS), ""))
                .where(F.arrays_overlap("_tags", F.array(*[F.lit(t) for t in top])) if top else F.lit(False)))
    return G.rank_entities(carrying, NAME, LISTENERS)


def name_typos(spark: SparkSession, root: str) -> DataFrame:
    """``(name_a, name_b, listeners_a, listeners_b)``: artist names that differ by one typed character."""
    artists = read_table(spark, root, "artists").select(F.trim(F.lower(NAME)).alias("name"), LISTENERS)
    names = checkpointed(artists.where(F.col("name") != "").groupBy("name").agg(F.max(LISTENERS).cast("long").alias("listeners")))
    pairs = one_character_apart(names, "name")
    for side in ("a", "b"):
        pairs = pairs.join(names.select(F.col("name").alias(f"name_{side}"), F.col("listeners").alias(f"listeners_{side}")).hint("merge"), f"name_{side}")
    return pairs.select("name_a", "name_b", "listeners_a", "listeners_b")


def rank_top_tags_by_k(spark: SparkSession, root: str, sizes: tuple[int, ...] = (1, 3, 10)) -> DataFrame:
    """``(k, rank, artist_lastfm, max_l)``: the ranking of :func:`rank_top_tags` for several numbers of top tags.

    A row counts for every ``k`` above the place of its most used tag, so one pass
    serves all of them.  Places in the ranking come from running totals over bounded
    ranges of listener counts; no task sorts a whole ranking.
    """
    artists = read_table(spark, root, "artists").select(NAME, TAGS, LISTENERS).where(F.col(TAGS).isNotNull())
    top = [r["tag"] for r in G.top_tags(G.tag_counts(artists, TAGS), max(sizes)).collect()]
    place = F.coalesce(*[F.when(F.array_contains("_tags", tag), i) for i, tag in enumerate(top)], F.lit(max(sizes)))
    rows = artists.withColumn("_tags", split_tags(TAGS)).withColumn("_place", place)
    wanted = F.filter(F.array(*[F.lit(k) for k in sizes]), lambda k: k > F.col("_place"))
    best = (rows.select(F.explode(wanted).alias("k"), NAME, LISTENERS)
            .groupBy("k", NAME).agg(F.max(LISTENERS).alias("max_l")))
    # A thousandth of a doubling of the listeners; unknown counts come last.
    span = F.coalesce(-F.floor(F.log2(F.col("max_l") + 1.0) * 1000), F.lit(1))
    order = [F.desc_nulls_last("max_l"), F.asc_nulls_last(NAME)]
    ranked = with_running_total(best.withColumn("_span", span), ["k"], "_span", order, F.lit(1), "_before")
    return ranked.select("k", (F.col("_before") + 1).alias("rank"), NAME, "max_l")


def explode_tags(spark: SparkSession, root: str) -> DataFrame:
    """``(artist_lastfm, listeners_lastfm, tag)``: one row per tag piece, empty pieces kept."""
    artists = read_table(spark, root, "artists").select(NAME, LISTENERS, TAGS)
    return G.explode_tags(artists, TAGS, (NAME, LISTENERS))


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(tag, tag_count)`` for every non-empty tag."""
    return G.tag_counts(read_table(spark, root, "artists").select(TAGS), TAGS)


def tag_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """``(tag, rank, artist_lastfm, max_l)``: three most listened artists per tag."""
    artists = read_table(spark, root, "artists").select(NAME, TAGS, LISTENERS)
    return G.top_entities_per_tag(artists, TAGS, NAME, LISTENERS, 3)


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """``(tag_a, tag_b, pair_count)``: rows carrying both tags of each pair."""
    return G.tag_pair_counts(read_table(spark, root, "artists").select(TAGS), TAGS)


def tag_distinct_count_approx(spark: SparkSession, root: str) -> DataFrame:
    """``(approx_distinct_tags)``: approximate number of distinct non-empty tags."""
    return G.approx_distinct_tags(read_table(spark, root, "artists").select(TAGS), TAGS)


def tag_similarity(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """``(mbid_a, mbid_b, shared, similarity)``: artists with nearly the same tag set."""
    artists = read_table(spark, root, "artists").select("mbid", TAGS).dropDuplicates(["mbid"])
    pairs = G.similar_tag_sets(artists, "mbid", TAGS, threshold)
    return pairs.select(F.col("id_a").alias("mbid_a"), F.col("id_b").alias("mbid_b"), "shared", "similarity")


# -- equivalent SQL (DuckDB dialect), used by the tests to check the jobs above --

_TAGS_CTE = """
WITH pieces AS (
  SELECT artist_lastfm, listeners_lastfm, mbid, unnest(string_split(lower(tags_lastfm), '; ')) AS tag
  FROM artists WHERE tags_lastfm IS NOT NULL
),
occ AS (SELECT * FROM pieces WHERE tag <> ''),
counts AS (SELECT tag, count(*) AS tag_count FROM occ GROUP BY tag)
"""

MAX_SCROBBLES_SQL = """
SELECT DISTINCT artist_lastfm FROM artists
WHERE scrobbles_lastfm = (SELECT max(scrobbles_lastfm) FROM artists)
"""

TOP_TAG_SQL = _TAGS_CTE + "SELECT tag, tag_count FROM counts ORDER BY tag_count DESC, tag LIMIT 1"

RANK_BY_LISTENERS_SQL = """
SELECT artist_lastfm, max(listeners_lastfm) AS max_l FROM artists
WHERE tags_lastfm IS NOT NULL GROUP BY artist_lastfm
"""

RANK_TOP_TAGS_SQL = _TAGS_CTE + """
, top AS (SELECT tag FROM counts ORDER BY tag_count DESC, tag LIMIT 3),
rows_with_top AS (
  SELECT * FROM artists a WHERE tags_lastfm IS NOT NULL AND EXISTS (
    SELECT 1 FROM (SELECT unnest(string_split(lower(a.tags_lastfm), '; ')) AS t) x WHERE x.t IN (SELECT tag FROM top))
)
SELECT artist_lastfm, max(listeners_lastfm) AS max_l FROM rows_with_top GROUP BY artist_lastfm
"""

RANK_TOP_TAGS_BY_K_SQL = _TAGS_CTE + """
, top AS (SELECT tag, row_number() OVER (ORDER BY tag_count DESC, tag) AS place FROM counts),
best AS (
  SELECT k, artist_lastfm, max(listeners_lastfm) AS max_l
  FROM occ JOIN top USING (tag) JOIN (VALUES (1), (3), (10)) sizes(k) ON place <= k GROUP BY ALL
)
SELECT k, row_number() OVER (PARTITION BY k ORDER BY max_l DESC NULLS LAST, artist_lastfm NULLS LAST) AS rank,
       artist_lastfm, max_l FROM best
"""

EXPLODE_TAGS_SQL = _TAGS_CTE + "SELECT artist_lastfm, listeners_lastfm, tag FROM pieces"

TAG_COUNTS_SQL = _TAGS_CTE + "SELECT tag, tag_count FROM counts"

TAG_TOP_ARTISTS_SQL = _TAGS_CTE + """
, best AS (
  SELECT tag, artist_lastfm, max(listeners_lastfm) AS max_l FROM occ
  WHERE artist_lastfm IS NOT NULL GROUP BY tag, artist_lastfm HAVING max(listeners_lastfm) IS NOT NULL
)
SELECT tag, rank, artist_lastfm, max_l FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tag ORDER BY max_l DESC, artist_lastfm) AS INTEGER) AS rank
  FROM best) WHERE rank <= 3
"""

TAG_COOCCURRENCE_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_filter(string_split(lower(tags_lastfm), '; '), lambda x: x <> '')) AS tags
  FROM artists WHERE tags_lastfm IS NOT NULL
),
e AS (SELECT rid, unnest(tags) AS tag FROM r)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_count
FROM e a JOIN e b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""

TAG_SIMILARITY_SQL = """
WITH m AS (SELECT DISTINCT ON (mbid) mbid, tags_lastfm FROM artists),
s AS (
  SELECT mbid, list_distinct(list_filter(string_split(lower(tags_lastfm), '; '), lambda x: x <> '')) AS tags
  FROM m WHERE tags_lastfm IS NOT NULL
),
s5 AS (SELECT mbid, tags, len(tags) AS n FROM s WHERE len(tags) >= 5),
e AS (SELECT mbid, n, unnest(tags) AS tag FROM s5),
p AS (
  SELECT a.mbid AS mbid_a, b.mbid AS mbid_b, count(*) AS shared, any_value(a.n) AS na, any_value(b.n) AS nb
  FROM e a JOIN e b ON a.tag = b.tag AND a.mbid < b.mbid GROUP BY a.mbid, b.mbid
)
SELECT mbid_a, mbid_b, shared, shared / sqrt(na * nb) AS similarity FROM p
WHERE shared / sqrt(na * nb) >= 0.9
"""

NAME_TYPOS_SQL = """
WITH n AS (SELECT trim(lower(artist_lastfm), ' ') AS name, CAST(max(listeners_lastfm) AS BIGINT) AS listeners FROM artists
           WHERE trim(lower(artist_lastfm), ' ') <> '' GROUP BY 1),
near AS (SELECT a.name AS name_a, b.name AS name_b, a.listeners AS listeners_a, b.listeners AS listeners_b
         FROM n a JOIN n b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1),
-- Names one character apart agree before and after the first place where they differ.
p AS (SELECT *, (SELECT coalesce(min(i), least(length(name_a), length(name_b)) + 1)
                 FROM range(1, least(length(name_a), length(name_b)) + 1) t(i) WHERE name_a[i:i] <> name_b[i:i]) AS i FROM near)
SELECT name_a, name_b, listeners_a, listeners_b FROM p
WHERE CASE WHEN length(name_a) = length(name_b) THEN substr(name_a, i + 1) = substr(name_b, i + 1)
           WHEN length(name_a) > length(name_b) THEN substr(name_a, i + 1) = substr(name_b, i)
           ELSE substr(name_a, i) = substr(name_b, i + 1) END
"""
