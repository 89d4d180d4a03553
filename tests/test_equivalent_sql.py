"""Each job against an equivalent SQL statement, run by DuckDB over the same tables."""

import os

import pytest

from tessera.plans import artists, hotels, regression, reviews, vectors

from helpers import assert_same

CASES = [
    (reviews.latest_versions, reviews.CURRENT_REVIEWS_SQL),
    (reviews.tokenize_reviews, reviews.TOKENIZE_SQL),
    (reviews.doc_frequency, reviews.DOC_FREQUENCY_SQL),
    (reviews.vocabulary, reviews.VOCABULARY_SQL),
    (reviews.idf, reviews.IDF_SQL),
    (reviews.term_frequency, reviews.TERM_FREQUENCY_SQL),
    (reviews.tfidf_long, reviews.TFIDF_LONG_SQL),
    (reviews.csv_tfidf, reviews.TFIDF_LONG_SQL),
    (reviews.top_terms, reviews.TOP_TERMS_SQL),
    (reviews.words_by_rating, reviews.WORDS_BY_RATING_SQL),
    (reviews.hotel_review_counts, reviews.HOTEL_REVIEW_COUNTS_SQL),
    (reviews.duplicate_texts, reviews.DUPLICATE_TEXTS_SQL),
    (reviews.near_duplicates, reviews.NEAR_DUPLICATES_SQL),
    (artists.max_scrobbles, artists.MAX_SCROBBLES_SQL),
    (artists.top_tag, artists.TOP_TAG_SQL),
    (artists.rank_by_listeners, artists.RANK_BY_LISTENERS_SQL),
    (artists.rank_top_tags, artists.RANK_TOP_TAGS_SQL),
    (artists.rank_top_tags_by_k, artists.RANK_TOP_TAGS_BY_K_SQL),
    (artists.explode_tags, artists.EXPLODE_TAGS_SQL),
    (artists.tag_counts, artists.TAG_COUNTS_SQL),
    (artists.tag_top_artists, artists.TAG_TOP_ARTISTS_SQL),
    (artists.tag_cooccurrence, artists.TAG_COOCCURRENCE_SQL),
    (artists.tag_similarity, artists.TAG_SIMILARITY_SQL),
    (regression.validate_samples, regression.VALIDATE_SAMPLES_SQL),
    (regression.gradient, regression.GRADIENT_SQL),
    (regression.mse, regression.MSE_SQL),
    (regression.residuals, regression.RESIDUALS_SQL),
    (regression.predict, regression.PREDICT_SQL),
    (regression.sql_scorer, regression.PREDICT_SQL),
    (regression.compare_models, regression.COMPARE_MODELS_SQL),
    (vectors.validate, vectors.VALIDATE_SQL),
    (vectors.signatures, vectors.SIGNATURES_SQL),
    (vectors.bucket_counts, vectors.BUCKET_COUNTS_SQL),
    (vectors.cosine_distances, vectors.COSINE_DISTANCES_SQL),
    (vectors.hash_agreement, vectors.HASH_AGREEMENT_SQL),
    (vectors.nearest, vectors.NEAREST_SQL),
    (vectors.index_search, vectors.NEAREST_SQL),
    (vectors.nearest_multiprobe, vectors.NEAREST_MULTIPROBE_SQL),
    (vectors.nearest_batch_join, vectors.NEAREST_BATCH_JOIN_SQL),
    (vectors.exact_nearest, vectors.EXACT_NEAREST_SQL),
    (vectors.exact_similarity_join, vectors.EXACT_SIMILARITY_JOIN_SQL),
    (vectors.similarity_join, vectors.SIMILARITY_JOIN_SQL),
    (vectors.multibit_join, vectors.MULTIBIT_JOIN_SQL),
    (vectors.similar_artist_names, vectors.SIMILAR_ARTIST_NAMES_SQL),
    (vectors.suggest_tags, vectors.SUGGEST_TAGS_SQL),
    (vectors.similar_artists, vectors.SIMILAR_ARTISTS_SQL),
    (reviews.search, reviews.SEARCH_SQL),
    (hotels.rating_history, hotels.RATING_HISTORY_SQL),
    (hotels.typical_reviews, hotels.TYPICAL_REVIEWS_SQL),
    (artists.name_typos, artists.NAME_TYPOS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_equivalent_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), sql, root)


def test_rank_by_listeners_is_delivered_in_rank_order(spark, sf001):
    rows = artists.rank_by_listeners(spark, sf001).collect()
    keys = [(-(r["max_l"]) if r["max_l"] is not None else float("inf"), r["artist_lastfm"] or "") for r in rows]
    assert keys == sorted(keys)
