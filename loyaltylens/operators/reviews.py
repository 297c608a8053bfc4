"""What buyers write about products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltylens.functions.numeric import mean_double
from loyaltylens.functions.text import words


def review_word_ratings(reviews: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Per category and word of its reviews: reviews with the word and their mean rating, beside the category's mean.

    Repeated rows count once, and so does a word within one review.  Reviews without a rating say nothing.  Reviews of
    unknown products form a category of their own, which is null.
    """
    rated = (
        reviews.where(F.col("rating").isNotNull())
        .distinct()
        .select("product_id", "rating", F.array_distinct(words(F.concat_ws("\n", "review_title", "review_text"))).alias("words"))
        .join(stg_products.select("product_id", "category"), "product_id", "left")
    )
    by_word = (
        rated.select("category", "rating", F.explode("words").alias("word"))
        .groupBy("category", "word")
        .agg(F.count("*").alias("reviews"), mean_double("rating").alias("avg_rating"))
    )
    means = rated.groupBy(F.col("category").alias("_category")).agg(mean_double("rating").alias("category_avg_rating"))
    return by_word.join(means, F.col("category").eqNullSafe(F.col("_category"))).drop("_category")
