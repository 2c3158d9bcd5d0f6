"""Predict press release categories from their text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tickerfold.datasets import NEWS
from tickerfold.functions.literals import literal
from tickerfold.functions.text import words
from tickerfold.operators.keys import aggregate, first_per_key
from tickerfold.plans import history
from tickerfold.session import materialize
from tickerfold.tables import get_arrival_order_columns


def predict(news: DataFrame, cutoff: date, smoothing: float = 0.01) -> DataFrame:
    """Train on labelled releases published before ``cutoff`` and predict a category for all others.

    The model is multinomial naive Bayes over all words in the title and summary. It is stored in DataFrames, so the
    number of words and categories is unbounded. Each release gets the most likely category among those it shares a
    word with, falling back to the most frequent category.
    """
    output_cols = (*get_arrival_order_columns(news.columns), "symbol", "category")
    releases = materialize(
        history.deduplicate_keep_first(news, NEWS.key).selectExpr(
            *output_cols,
            "monotonically_increasing_id() AS release",
            f"""{words("concat_ws(' ', title, summary)")} AS words""",
            f"(category IS NOT NULL AND publisheddate < DATE '{cutoff}') IS TRUE AS example",
        )
    )
    train_df = releases.filter("example")
    inference_df = releases.filter("NOT example")
    categories = materialize(
        aggregate(
            train_df,
            ["category"],
            "count(*) AS n_releases",
            "sum(size(words)) AS n_words",
        )
    )
    most_frequent = categories.orderBy(desc("n_releases"), "category").first()
    if most_frequent is None:
        return inference_df.selectExpr(
            *output_cols, "string(NULL) AS predicted_category"
        )

    counts = aggregate(
        train_df.selectExpr("category", "explode(words) AS word"),
        ["word", "category"],
        "count(*) AS n",
    )
    weights_expr = f"collect_list(struct(category, log1p(n / {smoothing!r}D) AS weight)) AS weights"
    weights = materialize(aggregate(counts, ["word"], weights_expr))
    vocabulary_size = weights.count()

    tokens = inference_df.selectExpr(
        "release", "size(words) AS length", "explode(words) AS word"
    )
    # Join and shuffle one row per (release, word). Explode the category weights only in the partition that sums them.
    weighted = (
        aggregate(tokens, tokens.columns, "count(*) AS n")
        .join(weights, "word")
        .repartition("release")
    )
    exploded = weighted.selectExpr("release", "length", "n", "inline(weights)")
    weight_sums = aggregate(
        exploded, ["release", "length", "category"], "sum(n * weight) AS weight"
    )
    score = f"ln(n_releases) + weight - length * ln(n_words + {smoothing * vocabulary_size!r}D)"
    predictions = first_per_key(
        weight_sums.join(categories, "category"),
        ["release"],
        [f"{score} DESC", "category"],
    )
    return inference_df.join(
        predictions.selectExpr("release", "category AS best"), "release", "left"
    ).selectExpr(
        *output_cols,
        f"coalesce(best, {literal(most_frequent.category)}) AS predicted_category",
    )
