"""Full-text search over earnings call transcripts and press releases."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerfold.functions.literals import is_in_null_safe, literals
from tickerfold.functions.text import search_words
from tickerfold.operators.keys import aggregate
from tickerfold.session import materialize
from tickerfold.sources.files import create_literal_df, create_empty_df
from tickerfold.tables import FACT_KEY, columns

_MATCH_COLUMNS = columns(string="search symbol", date="date") | columns(
    string="metric_type", bigint="n_hits", double="score"
)


def search_documents(
    documents: DataFrame, searches: Iterable[str], k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return one row per search and text fact containing all its terms, with the hit count and BM25 ``score``.

    Documents are scanned once regardless of the number of searches, retaining only their lengths and search term
    frequencies. Collected and broadcast data is limited to one row per search term.
    """
    spark = documents.sparkSession
    searches_df = spark.sql(
        f"SELECT explode(CAST(array({literals(set(searches))}) AS array<string>)) AS search"
    )
    terms_by_search = dict(
        searches_df.selectExpr(
            "search", f"array_distinct({search_words('search')})"
        ).collect()
    )
    search_terms = {term for terms in terms_by_search.values() for term in terms}
    if not search_terms:
        return create_empty_df(spark, _MATCH_COLUMNS)

    tokens_expr = search_words("concat_ws(' ', title, content)")
    doc_hits = materialize(
        documents.selectExpr(
            *FACT_KEY, f"explode(array({tokens_expr})) AS words"
        ).selectExpr(
            *FACT_KEY,
            "size(words) AS length",
            f"filter(words, word -> {is_in_null_safe('word', search_terms)}) AS hits",
        )
    )
    doc_cols = [*FACT_KEY, "length"]
    postings = aggregate(
        doc_hits.selectExpr(*doc_cols, "explode(hits) AS term"),
        [*doc_cols, "term"],
        "count(*) AS n",
    )
    n_documents, mean_length = doc_hits.selectExpr("count(*)", "avg(length)").first()
    doc_freqs = dict(aggregate(postings, ["term"], "count(*)").collect())
    idf_rows = [
        (
            search,
            term,
            len(terms),
            repr(
                math.log1p(
                    (n_documents - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
                )
            ),
        )
        for search, terms in terms_by_search.items()
        if doc_freqs.keys() >= set(terms)
        for term in terms
    ]
    if not idf_rows:
        return create_empty_df(spark, _MATCH_COLUMNS)

    idf_weights = create_literal_df(
        spark, columns(string="search term", int="n_terms", double="rarity"), idf_rows
    )
    saturated_tf_expr = (
        f"{k1 + 1}D * n / (n + {k1}D * ({1 - b}D + {b}D * length / {mean_length!r}D))"
    )
    scored = aggregate(
        postings.join(broadcast(idf_weights), "term"),
        [*doc_cols, "search", "n_terms"],
        "count(*) AS n_held",
        "sum(n) AS n_hits",
        f"sum(rarity * {saturated_tf_expr}) AS score",
    )
    return scored.filter("n_held = n_terms").select(*_MATCH_COLUMNS)
