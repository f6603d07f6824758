"""Load, export, transfer, lookup and merge queries."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import catalogue
from matinee.operators.lookup import KeySet
from matinee.operators.statistics import with_mean
from matinee.plans import load, merge, transfer
from matinee.plans.load import Delivery
from matinee.schemas import MOVIE_TEXT_FIELDS
from matinee.sources.tables import Warehouse

LOOKUP_SIZE = 20


def load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole delivery, and return the exported search documents."""
    target = Warehouse.temporary(spark)
    load.run_load(Delivery.stored_in(Warehouse(spark, folder)), target)
    return load.search_corpus(target).read()


def load_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid lines of the movie file as a typed table."""
    return _load_file(spark, folder, "movie_lines").read("delivered_movies")


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid lines of the rating file as a typed table."""
    return _load_file(spark, folder, "rating_lines").read("delivered_ratings")


def load_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid lines of the tag file as a typed table."""
    return _load_file(spark, folder, "tag_lines").read("delivered_tags")


def load_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every malformed line in the delivery with its rejection reason."""
    target = Warehouse.temporary(spark)
    load.validate(Delivery.stored_in(Warehouse(spark, folder)), target)
    return target.read("rejected_lines")


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the accepted and rejected lines in each delivered file."""
    return load.validate(
        Delivery.stored_in(Warehouse(spark, folder)), Warehouse.temporary(spark)
    )


def tags_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's distinct tags as a pipe-delimited string."""
    return catalogue.tags_per_movie(Warehouse(spark, folder).read("tags"))


def movies_with_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored movie with its concatenated tags, which are null if it has none."""
    source = Warehouse(spark, folder)
    return catalogue.movies_with_tags(source.read("movies"), source.read("tags"))


def search_documents_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export one JSON document per stored movie, with its tags, and read the export back."""
    source = Warehouse(spark, folder)
    corpus = load.search_corpus(Warehouse.temporary(spark))
    load.export_search_documents(source.read("movies"), source.read("tags"), corpus)
    return corpus.read()


def store_transfer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stored tables to gzipped JSON Lines, and return the union of the copies."""
    target = replace(
        Warehouse.temporary(spark), format="json", options={"compression": "gzip"}
    )
    transfer.run_transfer(Warehouse(spark, folder), target)
    copies = (
        target.read(t).withColumn("source", F.lit(t)) for t in transfer.STORED_TABLES
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), copies)
    texts = F.when(F.col("source") == "movies", F.array(*MOVIE_TEXT_FIELDS)).alias(
        "texts"
    )
    return unioned.select("source", "mid", "uid", "score", "ts", "tag", texts, "recs")


def lookup_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Store all ratings and tags by user, then look up the rows for the most active taggers."""
    source = Warehouse(spark, folder)
    target = Warehouse.temporary(spark)
    load.store_by_user(source.read("ratings"), source.read("tags"), target)
    tag_counts = (
        source.read("tags").groupBy("uid").count().orderBy(F.desc("count"), "uid")
    )
    user_keys = KeySet(tag_counts.limit(LOOKUP_SIZE).select("uid"), LOOKUP_SIZE)
    ratings = user_keys.rows_of(target.read("ratings")).selectExpr(
        "'ratings' AS source", "*"
    )
    tags = user_keys.rows_of(target.read("tags")).selectExpr("'tags' AS source", "*")
    matched = ratings.unionByName(tags, allowMissingColumns=True)
    return matched.select("source", "uid", "mid", "score", "tag", "ts")


def lookup_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Store movies, ratings and tags by movie, then look up the catalogue's lowest movie IDs."""
    source = Warehouse(spark, folder)
    target = Warehouse.temporary(spark)
    load.store_by_movie(
        source.read("movies"), source.read("ratings"), source.read("tags"), target
    )
    sorted_ids = source.read("movies").select("mid").orderBy("mid")
    movie_keys = KeySet(sorted_ids.limit(LOOKUP_SIZE), LOOKUP_SIZE)
    movies = movie_keys.rows_of(target.read("movies"))
    ratings = movie_keys.rows_of(target.read("ratings_by_movie"))
    tags = movie_keys.rows_of(target.read("tags_by_movie")).withColumnRenamed(
        "tag", "label"
    )
    return (
        movies.selectExpr("'movies' AS source", "mid", "title AS label")
        .unionByName(
            ratings.selectExpr("'ratings' AS source", "*"), allowMissingColumns=True
        )
        .unionByName(tags.selectExpr("'tags' AS source", "*"), allowMissingColumns=True)
        .select("source", "mid", "uid", "score", "label", "ts")
    )


def merge_movie_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered movies, and return the merged catalogue."""
    source = Warehouse(spark, folder)
    target = Warehouse.temporary(spark)
    merge.run_merge(source, Delivery.stored_in(source, "movie_lines"), 1, target)
    return merge.read_merged_movies(target)


def merge_delivery_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered ratings, and return each movie's rating count and mean score."""
    source = Warehouse(spark, folder)
    target = Warehouse.temporary(spark)
    merge.run_merge(source, Delivery.stored_in(source, "rating_lines"), 1, target)
    return with_mean(merge.read_merged_totals(target)).select(
        "mid", "n_ratings", "avg_score", "status"
    )


def _load_file(spark: SparkSession, folder: str, name: str) -> Warehouse:
    target = Warehouse.temporary(spark)
    load.load_typed(Delivery.stored_in(Warehouse(spark, folder), name), target)
    return target
