"""Jobs over artist embeddings: validation, hashing, exact and hashed similarity.

Usable vectors are non-null with exactly 32 finite entries (the zero vector is
usable).  Hashing uses saved planes from ``lsh_planes`` or planes fitted with
seed 0.  Similarity joins run on the exact cell-partitioned self join of
:mod:`tessera.operators.similarity`; hashed joins keep the exact pairs that
also collide in a hash table, so no bucket ever expands into all its pairs.
Searches compare the table of keys with the vectors in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import tag_set
from tessera.functions.vectors import any_equal, cosine_distance_from, dot, invalid_reason, is_valid
from tessera.operators import similarity as S
from tessera.operators.lsh import RandomHyperplaneLSH, RandomHyperplaneLSHModel
from tessera.operators.neighbours import nearest_neighbours
from tessera.operators.vector_index import add_to_index, search_vector_index
from tessera.session import checkpointed, scratch_path
from tessera.sources.tables import read_table

DIM = 32
ID = "vec_id"
VEC = "vec"
NEAR = 0.02


def valid_vectors(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, "artist_vectors").select(ID, VEC, *cols).where(is_valid(VEC, DIM))


def saved_planes(spark: SparkSession, root: str, model_id: str) -> list[list[float]]:
    rows = (read_table(spark, root, "lsh_planes").where(F.col("model_id") == model_id)
            .dropDuplicates(["table_id"]).orderBy("table_id").collect())
    if not rows:
        raise KeyError(f"no saved planes for {model_id!r}")
    return [[float(v) for v in r["plane"]] for r in rows]


def search(spark: SparkSession, root: str, model_id: str | None = None, **choice) -> DataFrame:
    """Rows of :func:`tessera.operators.similarity.search_keys` for the keys in ``query_vectors``."""
    planes = saved_planes(spark, root, model_id) if model_id else None
    return S.search_keys(valid_vectors(spark, root), ID, VEC, read_table(spark, root, "query_vectors"), "query_id",
                         planes=planes, **choice)


# -- validation and hashing ----------------------------------------------------------

def validate(spark: SparkSession, root: str) -> DataFrame:
    """``(vec_id, reason)`` quarantine; usable vectors are written to a clean table."""
    vectors = read_table(spark, root, "artist_vectors").withColumn("reason", invalid_reason(VEC, DIM))
    base = scratch_path(spark, "artist_vectors")
    vectors.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{base}/clean")
    vectors.where(F.col("reason").isNotNull()).select(ID, "reason").write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def signatures(spark: SparkSession, root: str) -> DataFrame:
    """``(vec_id, signature)`` against the 16 saved planes of ``artist_vec_16``."""
    model = _saved_model(spark, root, "artist_vec_16", "signature")
    return model.transform(valid_vectors(spark, root)).select(ID, "signature")


def _fit_seed0(spark: SparkSession, root: str):
    vectors = valid_vectors(spark, root)
    lsh = RandomHyperplaneLSH(inputCol=VEC, outputCol="signature", numHashTables=3, seed=0)
    return vectors, lsh.fit(vectors)


def fit_transform(spark: SparkSession, root: str) -> DataFrame:
    """``(vec_id, signature)`` with three seed-0 planes fitted on the vectors; model saved."""
    vectors, model = _fit_seed0(spark, root)
    model.write().save(scratch_path(spark, "lsh_model"))
    return model.transform(vectors).select(ID, "signature")


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save, load in a new session and hash with the loaded model only."""
    _, model = _fit_seed0(spark, root)
    path = scratch_path(spark, "lsh_roundtrip_model")
    model.write().save(path)
    fresh = spark.newSession()
    loaded = RandomHyperplaneLSHModel.read().session(fresh).load(path)
    if loaded.planes != model.planes:
        raise AssertionError("reloaded planes differ from the fitted planes")
    vectors = fresh.read.parquet(f"{root.rstrip('/')}/artist_vectors.parquet").select(ID, VEC).where(is_valid(VEC, DIM))
    return loaded.transform(vectors).select(ID, "signature")


def _saved_model(spark: SparkSession, root: str, model_id: str, out: str,
                 bits_per_table: int = 1) -> RandomHyperplaneLSHModel:
    planes = saved_planes(spark, root, model_id)
    model = RandomHyperplaneLSHModel(planes)
    return model.copy({model.inputCol: VEC, model.outputCol: out, model.bitsPerTable: bits_per_table,
                       model.numHashTables: len(planes) // bits_per_table})


def _bucket_model(spark: SparkSession, root: str) -> RandomHyperplaneLSHModel:
    model = RandomHyperplaneLSHModel(saved_planes(spark, root, "artist_vec_16"))
    return model.copy({model.inputCol: VEC, model.outputCol: "buckets", model.bitsPerTable: 4,
                       model.numHashTables: 4})


def bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(table_id, bucket, vectors)`` with the 16 saved planes packed four to a table."""
    hashed = _bucket_model(spark, root).transform(valid_vectors(spark, root))
    exploded = hashed.select(F.posexplode("buckets").alias("table_id", "bucket"))
    return (exploded.groupBy(F.col("table_id").cast("int").alias("table_id"), "bucket")
            .agg(F.count(F.lit(1)).alias("vectors")))


# -- searches against the query keys ---------------------------------------------------

def cosine_distances(spark: SparkSession, root: str) -> DataFrame:
    """``(query_id, vec_id, distance)`` for every key and usable vector."""
    return search(spark, root).select("query_id", ID, "distance")


def hash_agreement(spark: SparkSession, root: str) -> DataFrame:
    """``(query_id, vec_id, agreement)``: share of equal signature positions (16 planes)."""
    return search(spark, root, "artist_vec_16").select("query_id", ID, (F.col("equal") / F.lit(16.0)).alias("agreement"))


def nearest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, distance)``: ``k`` closest colliding vectors per key."""
    return S.top_k_per_key(search(spark, root, "artist_vec_3", best=k, colliding=True), "query_id", ID, k)


def nearest_batch_join(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """``(query_id, vec_id, distance)``: colliding key-vector pairs closer than ``threshold``."""
    return search(spark, root, "artist_vec_3", closer_than=threshold, colliding=True).select("query_id", ID, "distance")


def multibit_nearest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, distance)``: ``k`` closest vectors per key among those sharing
    the key's 4-bit bucket (16 saved planes, four to a table) in at least one table."""
    shared = search(spark, root, "artist_vec_16", bits_per_table=4, best=k, colliding=True)
    return S.top_k_per_key(shared, "query_id", ID, k)


def exact_nearest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, distance)``: exact ``k`` nearest vectors per key."""
    return S.top_k_per_key(search(spark, root, best=k), "query_id", ID, k)


def nearest_multiprobe(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, distance)`` among vectors within the smallest hash radius
    holding ``k`` vectors (hash distance = 1 - agreement over the 16 saved planes).

    A vector is inside when fewer than ``k`` vectors agree with the key in more planes.
    """
    levels = search(spark, root, "artist_vec_16", best=k, by_level=True)
    higher = Window.partitionBy("query_id").orderBy(F.desc("equal")).rangeBetween(Window.unboundedPreceding, -1)
    closer = F.coalesce(F.sum("members").over(higher), F.lit(0))
    return S.top_k_per_key(levels.withColumn("closer", closer).where(F.col("closer") < k), "query_id", ID, k)


def index_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, distance)`` as :func:`nearest`, from a stored index that got the vectors in two deliveries."""
    path, model = scratch_path(spark, "vector_index"), _saved_model(spark, root, "artist_vec_3", "signature")
    vectors = valid_vectors(spark, root)
    for rest in (0, 1):
        add_to_index(vectors.where(F.pmod(ID, F.lit(2)) == rest), ID, VEC, model, path)
    return search_vector_index(read_table(spark, root, "query_vectors"), "query_id", ID, VEC, model, path, k)


# -- similarity joins ----------------------------------------------------------------

def exact_similarity_join(spark: SparkSession, root: str, threshold: float = NEAR) -> DataFrame:
    """``(vec_id_a, vec_id_b, distance)``: all pairs closer than ``threshold``, exactly."""
    pairs = S.self_join(valid_vectors(spark, root), ID, VEC, DIM, threshold)
    return pairs.select(F.col("id_a").alias("vec_id_a"), F.col("id_b").alias("vec_id_b"), "distance")


def similarity_join(spark: SparkSession, root: str, threshold: float = NEAR) -> DataFrame:
    """Ordered pairs (both orders, self-pairs of nonzero vectors) that collide on one of the
    three ``artist_vec_3`` planes and are closer than ``threshold``."""
    model = _saved_model(spark, root, "artist_vec_3", "_sig")
    planes = model.planes
    vectors = model.transform(valid_vectors(spark, root))
    pairs = S.self_join(vectors, ID, VEC, DIM, threshold, carry=("_sig",))
    hit = pairs.where(any_equal("_sig_a", "_sig_b", len(planes)))
    both_orders = hit.select(F.explode(F.array(
        F.struct(F.col("id_a"), F.col("id_b"), F.col("distance")),
        F.struct(F.col("id_b").alias("id_a"), F.col("id_a").alias("id_b"), F.col("distance")))).alias("_p"))
    selfs = (S.with_norm(vectors, VEC, DIM).where(F.col("_norm") > 0)
             .select(F.col(ID).alias("id_a"), F.col(ID).alias("id_b"),
                     cosine_distance_from(dot(VEC, VEC, DIM), F.col("_norm"), F.col("_norm")).alias("distance"))
             .where(F.col("distance") < threshold))
    out = both_orders.select("_p.*").unionByName(selfs)
    return out.select(F.col("id_a").alias("vec_id_a"), F.col("id_b").alias("vec_id_b"), "distance")


def multibit_join(spark: SparkSession, root: str, threshold: float = NEAR) -> DataFrame:
    """``(vec_id_a, vec_id_b, distance)``: pairs sharing a 4-bit bucket in one of four
    tables and closer than ``threshold``."""
    hashed = _bucket_model(spark, root).transform(valid_vectors(spark, root))
    pairs = S.self_join(hashed, ID, VEC, DIM, threshold, carry=("buckets",))
    hit = pairs.where(any_equal("buckets_a", "buckets_b", 4))
    return hit.select(F.col("id_a").alias("vec_id_a"), F.col("id_b").alias("vec_id_b"), "distance")


def join_quality(spark: SparkSession, root: str, threshold: float = NEAR) -> DataFrame:
    """Recall of the 4-bit hashed join against the exact join, and the share of pairs examined.

    Candidate pairs (sharing a bucket in any table) are counted from bucket
    sizes by inclusion-exclusion over the tables, never enumerated.
    """
    hashed = _bucket_model(spark, root).transform(valid_vectors(spark, root))
    m = hashed.count()
    pairs = S.self_join(hashed, ID, VEC, DIM, threshold, carry=("buckets",))
    counts = pairs.agg(F.count(F.lit(1)).alias("exact"),
                       F.count(F.when(any_equal("buckets_a", "buckets_b", 4), 1)).alias("found")).first()
    shares = {r["tables_mask"]: r["pairs"] for r in S.bucket_share_counts(hashed, "buckets", 4).collect()}
    candidates = S.union_pair_count(shares, 4)
    all_pairs = m * (m - 1) // 2
    exact, found = int(counts["exact"]), int(counts["found"])
    row = (exact, found, candidates, all_pairs,
           found / exact if exact else None, candidates / all_pairs if all_pairs else None)
    return spark.createDataFrame([row], "exact_pairs bigint, found_pairs bigint, candidate_pairs bigint, "
                                        "all_pairs bigint, recall double, candidate_share double")


def similar_artist_names(spark: SparkSession, root: str, threshold: float = NEAR) -> DataFrame:
    """``(mbid_a, mbid_b, name_a, name_b, distance)``: artists with nearly parallel embeddings.

    The distance of two artists is the smallest distance between their
    vectors; close vector pairs come from the exact self join.
    """
    vectors = valid_vectors(spark, root, "mbid").where(F.col("mbid").isNotNull())
    pairs = S.self_join(vectors, ID, VEC, DIM, threshold, carry=("mbid",))
    a, b = F.col("mbid_a"), F.col("mbid_b")
    oriented = (pairs.where(a != b)
                .select(F.least(a, b).alias("mbid_a"), F.greatest(a, b).alias("mbid_b"), "distance")
                .groupBy("mbid_a", "mbid_b").agg(F.min("distance").alias("distance")))
    names = read_table(spark, root, "artists").select("mbid", "artist_lastfm").dropDuplicates(["mbid"])
    na = names.select(F.col("mbid").alias("mbid_a"), F.col("artist_lastfm").alias("name_a"))
    nb = names.select(F.col("mbid").alias("mbid_b"), F.col("artist_lastfm").alias("name_b"))
    return oriented.join(na, "mbid_a").join(nb, "mbid_b").select("mbid_a", "mbid_b", "name_a", "name_b", "distance")


def catalog_vectors(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """``(mbid, vec, *cols)``: vectors with a direction, of artists in the catalog, with columns of the artist."""
    vectors = valid_vectors(spark, root, "mbid").where(F.exists(VEC, lambda x: x != 0)).select("mbid", VEC)
    return vectors.join(read_table(spark, root, "artists").select("mbid", *cols).dropDuplicates(["mbid"]), "mbid")


def suggest_tags(spark: SparkSession, root: str, neighbours: int = 10, k: int = 3) -> DataFrame:
    """``(mbid, rank, tag, votes)``: tags for artists without any, voted for by the nearest tagged artists."""
    artists = checkpointed(catalog_vectors(spark, root, "tags_lastfm").withColumn("tags", F.coalesce(tag_set("tags_lastfm"), F.array())))
    tagged = artists.where(F.size("tags") > 0)
    near = nearest_neighbours(artists.where(F.size("tags") == 0), tagged, "mbid", VEC, DIM, neighbours)
    tags = tagged.select(F.col("mbid").alias("neighbour"), "tags").dropDuplicates(["neighbour"])
    votes = near.join(tags, "neighbour").select("mbid", F.explode("tags").alias("tag")).groupBy("mbid", "tag").agg(F.count(F.lit(1)).alias("votes"))
    order = Window.partitionBy("mbid").orderBy(F.desc("votes"), F.asc("tag"))
    return votes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("mbid", "rank", "tag", "votes")


def similar_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``(mbid, rank, similar_mbid, similar_name, distance)``: the nearest other artists of every artist with an embedding."""
    artists = checkpointed(catalog_vectors(spark, root))
    near = nearest_neighbours(artists, artists, "mbid", VEC, DIM, k + 1).where("mbid != neighbour")
    order = Window.partitionBy("mbid").orderBy("rank")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = read_table(spark, root, "artists").dropDuplicates(["mbid"]).select(F.col("mbid").alias("neighbour"), F.col("artist_lastfm").alias("similar_name"))
    return near.join(names, "neighbour").select("mbid", "rank", F.col("neighbour").alias("similar_mbid"), "similar_name", "distance")


# -- equivalent SQL (DuckDB dialect), used by the tests to check the jobs above --

_VALID_CTE = """
WITH v0 AS (
  SELECT vec_id, mbid, vec FROM artist_vectors
  WHERE vec IS NOT NULL AND len(vec) = 32 AND list_bool_and(list_transform(vec, lambda x: coalesce(isfinite(x), false)))
),
v AS (SELECT vec_id, mbid, vec, sqrt(list_sum(list_transform(vec, lambda x: x * x))) AS nv FROM v0),
q AS (SELECT query_id, vec, sqrt(list_sum(list_transform(range(1, len(vec) + 1), lambda i: vec[i] * vec[i]))) AS nq FROM query_vectors),
qv AS (
  SELECT q.query_id, v.vec_id,
         CASE WHEN q.nq = 0 OR v.nv = 0 THEN 1.0
              ELSE greatest(0.0, least(2.0, 1 - list_sum(list_transform(range(1, len(q.vec) + 1), lambda i: q.vec[i] * v.vec[i])) / (q.nq * v.nv))) END AS distance,
         q.vec AS qvec, v.vec AS vvec
  FROM q, v
)
"""


def _bits_cte(model_id: str) -> str:
    return f"""
, p AS (SELECT DISTINCT table_id, plane FROM lsh_planes WHERE model_id = '{model_id}'),
vb AS (SELECT v.vec_id, p.table_id, CASE WHEN list_sum(list_transform(range(1, len(v.vec) + 1), lambda i: v.vec[i] * p.plane[i])) >= 0 THEN 1 ELSE -1 END AS bit FROM v, p),
qb AS (SELECT q.query_id, p.table_id, CASE WHEN list_sum(list_transform(range(1, len(q.vec) + 1), lambda i: q.vec[i] * p.plane[i])) >= 0 THEN 1 ELSE -1 END AS bit FROM q, p),
eq AS (
  SELECT qb.query_id, vb.vec_id, sum(CASE WHEN qb.bit = vb.bit THEN 1 ELSE 0 END) AS equal
  FROM qb JOIN vb USING (table_id) GROUP BY qb.query_id, vb.vec_id
)
"""


VALIDATE_SQL = """
SELECT vec_id, CASE WHEN vec IS NULL THEN 'null_vector' WHEN len(vec) <> 32 THEN 'wrong_length'
                    ELSE 'not_finite' END AS reason
FROM artist_vectors
WHERE vec IS NULL OR len(vec) <> 32 OR NOT list_bool_and(list_transform(vec, lambda x: coalesce(isfinite(x), false)))
"""

SIGNATURES_SQL = _VALID_CTE + _bits_cte("artist_vec_16") + """
SELECT vec_id, list(bit ORDER BY table_id) AS signature FROM vb GROUP BY vec_id
"""

BUCKET_COUNTS_SQL = _VALID_CTE + _bits_cte("artist_vec_16") + """
, bk AS (
  SELECT vec_id, CAST(table_id // 4 AS INTEGER) AS table_id,
         CAST(sum(CASE WHEN bit = 1 THEN pow(2, table_id % 4) ELSE 0 END) AS INTEGER) AS bucket
  FROM vb GROUP BY vec_id, table_id // 4
)
SELECT table_id, bucket, count(*) AS vectors FROM bk GROUP BY table_id, bucket
"""

COSINE_DISTANCES_SQL = _VALID_CTE + "SELECT query_id, vec_id, distance FROM qv"

HASH_AGREEMENT_SQL = _VALID_CTE + _bits_cte("artist_vec_16") + """
SELECT query_id, vec_id, equal / 16.0 AS agreement FROM eq
"""

EXACT_NEAREST_SQL = _VALID_CTE + """
SELECT query_id, rank, vec_id, distance FROM (
  SELECT query_id, vec_id, distance,
         CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS INTEGER) AS rank
  FROM qv) WHERE rank <= 10
"""

NEAREST_SQL = _VALID_CTE + _bits_cte("artist_vec_3") + """
SELECT query_id, rank, vec_id, distance FROM (
  SELECT qv.query_id, qv.vec_id, qv.distance,
         CAST(row_number() OVER (PARTITION BY qv.query_id ORDER BY qv.distance, qv.vec_id) AS INTEGER) AS rank
  FROM qv JOIN eq USING (query_id, vec_id) WHERE eq.equal > 0) WHERE rank <= 10
"""

NEAREST_BATCH_JOIN_SQL = _VALID_CTE + _bits_cte("artist_vec_3") + """
SELECT qv.query_id, qv.vec_id, qv.distance FROM qv JOIN eq USING (query_id, vec_id)
WHERE eq.equal > 0 AND qv.distance < 0.3
"""

NEAREST_MULTIPROBE_SQL = _VALID_CTE + _bits_cte("artist_vec_16") + """
, lv AS (SELECT query_id, equal, count(*) AS c FROM eq GROUP BY query_id, equal),
cum AS (SELECT query_id, equal, sum(c) OVER (PARTITION BY query_id ORDER BY equal DESC) AS seen FROM lv),
r AS (
  SELECT query_id, coalesce(max(CASE WHEN seen >= 10 THEN equal END), min(equal)) AS lowest
  FROM cum GROUP BY query_id
)
SELECT query_id, rank, vec_id, distance FROM (
  SELECT qv.query_id, qv.vec_id, qv.distance,
         CAST(row_number() OVER (PARTITION BY qv.query_id ORDER BY qv.distance, qv.vec_id) AS INTEGER) AS rank
  FROM qv JOIN eq USING (query_id, vec_id) JOIN r USING (query_id) WHERE eq.equal >= r.lowest)
WHERE rank <= 10
"""

_PAIRS_CTE = _VALID_CTE + """
, pr AS (
  SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b, a.mbid AS mbid_a, b.mbid AS mbid_b,
         CASE WHEN a.nv = 0 OR b.nv = 0 THEN 1.0
              ELSE greatest(0.0, least(2.0, 1 - list_sum(list_transform(range(1, len(a.vec) + 1), lambda i: a.vec[i] * b.vec[i])) / (a.nv * b.nv))) END AS distance
  FROM v a JOIN v b ON a.vec_id <= b.vec_id
)
"""

EXACT_SIMILARITY_JOIN_SQL = _PAIRS_CTE + """
SELECT vec_id_a, vec_id_b, distance FROM pr WHERE vec_id_a < vec_id_b AND distance < 0.02
"""

MULTIBIT_JOIN_SQL = _PAIRS_CTE + _bits_cte("artist_vec_16").replace(
    ", p AS", ", p0 AS").replace("FROM v, p)", "FROM v, p0)").replace("FROM q, p)", "FROM q, p0)").replace(
    "p.table_id", "p0.table_id").replace("p.plane", "p0.plane") + """
, bk AS (
  SELECT vec_id, table_id // 4 AS t, sum(CASE WHEN bit = 1 THEN pow(2, table_id % 4) ELSE 0 END) AS bucket
  FROM vb GROUP BY vec_id, table_id // 4
)
SELECT DISTINCT pr.vec_id_a, pr.vec_id_b, pr.distance FROM pr
JOIN bk ba ON ba.vec_id = pr.vec_id_a JOIN bk bb ON bb.vec_id = pr.vec_id_b AND ba.t = bb.t AND ba.bucket = bb.bucket
WHERE pr.vec_id_a < pr.vec_id_b AND pr.distance < 0.02
"""

SIMILARITY_JOIN_SQL = _PAIRS_CTE + _bits_cte("artist_vec_3").replace(
    ", p AS", ", p0 AS").replace("FROM v, p)", "FROM v, p0)").replace("FROM q, p)", "FROM q, p0)").replace(
    "p.table_id", "p0.table_id").replace("p.plane", "p0.plane") + """
, hit AS (
  SELECT DISTINCT pr.vec_id_a, pr.vec_id_b, pr.distance FROM pr
  JOIN vb ba ON ba.vec_id = pr.vec_id_a JOIN vb bb ON bb.vec_id = pr.vec_id_b AND ba.table_id = bb.table_id
  WHERE ba.bit = bb.bit AND pr.distance < 0.02
)
SELECT vec_id_a, vec_id_b, distance FROM hit
UNION ALL SELECT vec_id_b, vec_id_a, distance FROM hit WHERE vec_id_a <> vec_id_b
"""

SIMILAR_ARTIST_NAMES_SQL = _PAIRS_CTE + """
, mp AS (
  SELECT least(mbid_a, mbid_b) AS mbid_a, greatest(mbid_a, mbid_b) AS mbid_b, min(distance) AS distance
  FROM pr WHERE mbid_a IS NOT NULL AND mbid_b IS NOT NULL AND mbid_a <> mbid_b AND distance < 0.02
  GROUP BY 1, 2
),
names AS (SELECT DISTINCT ON (mbid) mbid, artist_lastfm FROM artists)
SELECT mp.mbid_a, mp.mbid_b, na.artist_lastfm AS name_a, nb.artist_lastfm AS name_b, mp.distance
FROM mp JOIN names na ON na.mbid = mp.mbid_a JOIN names nb ON nb.mbid = mp.mbid_b
"""


def nearest_recall(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``(query_id, exact, hashed_found, multiprobe_found, hashed_recall, multiprobe_recall)``:
    how many of each key's exact ``k`` nearest vectors the two hashed searches return.

    Ties at the ``k``-th exact distance are resolved by vec_id, as in the
    exact search, so recall is measured against a fixed set of ``k`` vectors.
    """
    exact = exact_nearest(spark, root, k).select("query_id", ID)
    hashed = nearest(spark, root, k).select("query_id", ID, F.lit(1).alias("_h"))
    probed = nearest_multiprobe(spark, root, k).select("query_id", ID, F.lit(1).alias("_m"))
    joined = exact.join(hashed, ["query_id", ID], "left").join(probed, ["query_id", ID], "left")
    per_key = joined.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("exact"),
        F.count("_h").alias("hashed_found"),
        F.count("_m").alias("multiprobe_found"))
    return per_key.select("query_id", "exact", "hashed_found", "multiprobe_found",
                          (F.col("hashed_found") / F.col("exact")).alias("hashed_recall"),
                          (F.col("multiprobe_found") / F.col("exact")).alias("multiprobe_recall"))

_CATALOG_PAIRS_CTE = _VALID_CTE + """
, art AS (SELECT DISTINCT ON (mbid) mbid, artist_lastfm,
                 list_distinct(list_filter(string_split(lower(tags_lastfm), '; '), lambda t: t <> '')) AS tags FROM artists),
vecs AS (
  SELECT DISTINCT a.mbid, a.tags, v.vec, v.nv FROM v JOIN art a ON a.mbid = v.mbid WHERE v.nv > 0
)
"""

SUGGEST_TAGS_SQL = _CATALOG_PAIRS_CTE + """
, dist AS (
  SELECT q.mbid, t.mbid AS near,
         round(min(1 - list_dot_product(q.vec, t.vec) / (q.nv * t.nv)), 9) AS d
  FROM vecs q, vecs t WHERE coalesce(len(q.tags), 0) = 0 AND len(t.tags) > 0 GROUP BY ALL
),
closest AS (SELECT mbid, near FROM dist QUALIFY row_number() OVER (PARTITION BY mbid ORDER BY greatest(d, 0), near) <= 10),
votes AS (SELECT c.mbid, unnest(a.tags) AS tag FROM closest c JOIN art a ON a.mbid = c.near)
SELECT mbid, CAST(row_number() OVER (PARTITION BY mbid ORDER BY count(*) DESC, tag) AS INTEGER) AS rank, tag, count(*) AS votes
FROM votes GROUP BY mbid, tag QUALIFY rank <= 3
"""

SIMILAR_ARTISTS_SQL = _CATALOG_PAIRS_CTE + """
, dist AS (
  SELECT q.mbid, t.mbid AS similar_mbid,
         greatest(min(1 - list_dot_product(q.vec, t.vec) / (q.nv * t.nv)), 0) AS distance
  FROM vecs q, vecs t WHERE q.mbid <> t.mbid GROUP BY ALL
)
SELECT d.mbid, CAST(row_number() OVER (PARTITION BY d.mbid ORDER BY round(distance, 9), similar_mbid) AS INTEGER) AS rank,
       similar_mbid, a.artist_lastfm AS similar_name, distance
FROM dist d JOIN art a ON a.mbid = similar_mbid QUALIFY rank <= 10
"""
