"""Text feature extraction: n-grams, vocabularies, TF-IDF and subword tokenization."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.functions.text import term_word_count
from moodmill.operators import sketches, subwords, tfidf
from moodmill.operators.corpus import filter_known_classes
from moodmill.operators.terms import count_terms_per_text
from moodmill.plans.inputs import load_repartitioned_posts, load_accepted_requests
from moodmill.sources.scratch import checkpoint_dataframe, stored
from moodmill.sources.tables import read_table


def _filter_train_split(posts_df: DataFrame) -> DataFrame:
    return posts_df.filter(col("split") == "train")


def _load_subword_vocabulary(spark: SparkSession, data_dir: str) -> pa.Table:
    return subwords.collect_vocabulary(
        read_table(spark, data_dir, "subword_vocab").select("token_id", "token")
    )


def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram in each processed post."""
    term_counts_df = count_terms_per_text(
        load_repartitioned_posts(spark, data_dir).select("post_id", "text"),
        whole_text=False,
    )
    return term_counts_df.select(
        "post_id", "term", term_word_count(col("term")).alias("n_words"), "term_count"
    )


def vocabulary_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50,000 most frequent terms in the train split, with their inverse document frequencies."""
    return tfidf.fit_vocabulary(
        _filter_train_split(load_repartitioned_posts(spark, data_dir))
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF features for all processed posts, fitted on the train split only."""
    posts_df = load_repartitioned_posts(spark, data_dir).select("post_id", "text")
    return tfidf.compute_term_weights(
        posts_df, checkpoint_dataframe(vocabulary_topk(spark, data_dir))
    )


def class_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive terms for each class in the train split."""
    posts_df = filter_known_classes(
        _filter_train_split(load_repartitioned_posts(spark, data_dir))
    )
    return tfidf.find_distinctive_terms(
        posts_df, checkpoint_dataframe(vocabulary_topk(spark, data_dir))
    )


def approx_vocabulary_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50,000 most frequent terms in the train split without shuffling rare terms."""
    return sketches.estimate_frequent_terms(
        _filter_train_split(load_repartitioned_posts(spark, data_dir)), tfidf.MAX_TERMS
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams and bigrams in the corpus, per label and overall."""
    return sketches.estimate_vocabulary_sizes(load_repartitioned_posts(spark, data_dir))


def subword_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize processed posts (cleaned text) and pending requests (raw text) into encoder input."""
    posts_df = load_repartitioned_posts(spark, data_dir).selectExpr(
        "'post' AS origin", "post_id AS text_id", "text"
    )
    requests_df = load_accepted_requests(spark, data_dir).selectExpr(
        "'request' AS origin", "request_id AS text_id", "text"
    )
    tokenized_col = subwords.subwords(
        col("text"), _load_subword_vocabulary(spark, data_dir)
    )
    return (
        posts_df.unionByName(requests_df)
        .withColumn("text", tokenized_col)
        .select("origin", "text_id", "text.*")
    )


def padded_token_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the processed posts into encoder batches of 32, each padded to its longest sequence."""
    vocabulary = _load_subword_vocabulary(spark, data_dir)
    pad_id = vocabulary.filter(pc.field("token") == "[PAD]")["token_id"][0].as_py()
    token_ids = subwords.subwords(col("text"), vocabulary)["token_ids"].alias(
        "token_ids"
    )
    return subwords.build_padded_batches(
        stored(load_repartitioned_posts(spark, data_dir).select("post_id", token_ids)),
        pad_id,
    )


def subword_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subword sequence lengths and truncation at the 128-token limit, per label."""
    return subwords.compute_length_profile(
        load_repartitioned_posts(spark, data_dir),
        _load_subword_vocabulary(spark, data_dir),
    )
