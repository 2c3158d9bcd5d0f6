"""Build two fact tables from the datasets: financial metrics and text documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tickerfold.datasets import NEWS, RATIOS, STATEMENTS, TRANSCRIPTS
from tickerfold.functions import bags, ratios
from tickerfold.functions.literals import is_in_null_safe, literal, literals
from tickerfold.functions.periods import fiscal_quarter
from tickerfold.operators.conform import cast_columns, cell, schema_cast_exprs
from tickerfold.operators.keys import (
    get_insert_candidates,
    first_per_key,
    match,
    get_new_rows,
    union_all,
)
from tickerfold.plans.valuation import Valuations
from tickerfold.tables import (
    FACT_KEY,
    LINEAGE_COLUMNS,
    get_arrival_order_columns,
    columns,
)

ENRICHED_TYPES = tuple(dataset.metric_type for dataset in (*STATEMENTS, RATIOS))

_TEXT_CONTEXT_COLUMNS = columns(string="period", int="fiscalyear")
_CONTEXT_COLUMNS = _TEXT_CONTEXT_COLUMNS | columns(
    string="reportedcurrency data_source"
)
_ANALYST_COUNT_COLUMNS = ("numanalystsrevenue", "numanalystseps", "numberofanalysts")
_FILING_COLUMNS = ("cik", "accepteddate")

# Candidate source columns for each document field, in priority order. Title and content use the first column
# present in the source schema; date uses the first non-null value in each row.
_TEXT_COLUMN_MAPPING = {
    TRANSCRIPTS.metric_type: {
        "title": ("title",),
        "content": ("content", "transcript"),
        "date": ("date",),
    },
    NEWS.metric_type: {
        "title": ("headline", "title"),
        "content": ("summary", "content"),
        "date": ("publisheddate", "published_date", "date"),
    },
}
_TEXT_SOURCE_COLUMNS = {
    name
    for mapping in _TEXT_COLUMN_MAPPING.values()
    for names in mapping.values()
    for name in names
}


def build_financial_facts(
    dfs_by_type: Mapping[str, DataFrame],
    valuations: Valuations | None = None,
    existing: DataFrame | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Build one fact per company, date and metric type from the earliest row, skipping keys in ``existing``.

    Measures go into the ``metric_values`` map and extra fields into ``attributes``. If ``valuations`` is given,
    statements and ratios are enriched with derived metrics after existing facts are filtered out.
    If ``clustered``, a single shuffle deduplicates the rows, looks up valuations and clusters by year for writing.
    """
    enriched_dfs = {
        metric_type: df
        for metric_type, df in dfs_by_type.items()
        if valuations and metric_type in ENRICHED_TYPES
    }
    plain_dfs = {
        metric_type: df
        for metric_type, df in dfs_by_type.items()
        if metric_type not in enriched_dfs
    }

    def build_facts(
        group: Mapping[str, DataFrame], lookup: Valuations | None
    ) -> DataFrame:
        df = _union_unpacked_facts(group)
        existing_facts = (
            None
            if existing is None
            else existing.filter(is_in_null_safe("metric_type", group))
        )
        if lookup and existing is not None:
            lookup = lookup.near(df)
        order_by = get_arrival_order_columns(df.columns)
        cluster_by = ["year(date)"] if clustered else []
        if not lookup:
            new_facts = get_new_rows(df, existing_facts, FACT_KEY, order_by, cluster_by)
        elif clustered:
            with_valuations = lookup.attach(
                get_insert_candidates(df, existing_facts, FACT_KEY, order_by),
                sort_by=["date", "metric_type", *order_by],
            )
            new_facts = first_per_key(
                with_valuations, [*cluster_by, *FACT_KEY], order_by
            )
        else:
            new_facts = lookup.attach(
                get_new_rows(df, existing_facts, FACT_KEY, order_by)
            )
        return _pack_facts(new_facts, group, is_valued=bool(lookup))

    return union_all(
        build_facts(group, lookup)
        for group, lookup in ((enriched_dfs, valuations), (plain_dfs, None))
        if group
    )


def build_corrections(dfs_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Build a full replacement fact from the latest row for each key, without derived metrics."""
    df = _union_unpacked_facts(dfs_by_type)
    latest = first_per_key(
        df, FACT_KEY, [f"{name} DESC" for name in get_arrival_order_columns(df.columns)]
    )
    return _pack_facts(latest, dfs_by_type, is_valued=False)


def build_text_facts(
    dfs_by_type: Mapping[str, DataFrame],
    run_date: date,
    existing: DataFrame | None = None,
    existing_undated: DataFrame | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Build one text fact per company, date and type from the earliest row, skipping keys in ``existing``.

    A missing fiscal year defaults to the year of the document's date. Undated documents are matched against
    ``existing_undated`` by lineage, so a later run does not insert them again under a new run date.
    If ``clustered``, the deduplication shuffle also clusters the documents by year for writing.
    """
    incoming = documents(dfs_by_type, run_date)
    arrival_columns = get_arrival_order_columns(incoming.columns)
    if existing_undated is not None:
        new_undated = match(
            incoming.filter("is_undated"),
            existing_undated,
            ["symbol", "metric_type", *arrival_columns],
            "left_anti",
        )
        incoming = incoming.filter("NOT is_undated").unionByName(new_undated)
    return get_new_rows(
        incoming,
        existing,
        FACT_KEY,
        arrival_columns,
        ["year(date)"] if clustered else [],
    ).selectExpr(
        "* EXCEPT (fiscalyear)",
        "coalesce(fiscalyear, year(date)) AS fiscalyear",
        f"{fiscal_quarter('period')} AS fiscalquarter",
    )


def documents(dfs_by_type: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    """Union all text sources, keeping duplicates. Missing dates are flagged ``is_undated`` and set to ``run_date``."""
    return union_all(
        _to_documents(metric_type, df) for metric_type, df in dfs_by_type.items()
    ).selectExpr(
        "* EXCEPT (date)",
        "date IS NULL AS is_undated",
        f"coalesce(date, DATE '{run_date}') AS date",
    )


def entries(facts: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``metric_values`` into ``metric`` and ``value``. An empty map yields one row with both null."""
    return facts.selectExpr(
        *keep_columns, "explode_outer(metric_values) AS (metric, value)"
    )


def extract_metrics(
    rows: DataFrame, metric_names: Sequence[str], map_column: str = "metric_values"
) -> DataFrame:
    """Extract metrics from a map or JSON string into lowercase double columns, matching keys case-insensitively."""
    map_expr = (
        bags.json_to_map(map_column)
        if dict(rows.dtypes)[map_column] == "string"
        else map_column
    )
    with_arrays = rows.selectExpr("*", f"{map_expr} AS _bag").selectExpr(
        "*",
        "transform(map_keys(_bag), name -> lower(name)) AS header",
        "map_values(_bag) AS cells",
    )
    metric_schema = dict.fromkeys((name.lower() for name in metric_names), "double")
    extracted = with_arrays.selectExpr(
        *rows.columns, *(f"{cell(name)} AS {name}" for name in metric_schema)
    )
    return cast_columns(extracted, metric_schema, *rows.columns)


def summarize_facts(
    financial_facts: DataFrame, text_facts: DataFrame, *lineage_columns: str
) -> DataFrame:
    """Summarize both fact tables with each fact's period, lineage and size."""
    common_columns = (
        *FACT_KEY,
        "period",
        "fiscalyear",
        "fiscalquarter",
        *lineage_columns,
    )
    sales_multiple = bags.get_map_value("metric_values", "ev_sales_ratio")
    return union_all(
        [
            financial_facts.selectExpr(
                *common_columns,
                "size(metric_values) AS n_metrics",
                f"{sales_multiple} AS ev_sales_ratio",
            ),
            text_facts.selectExpr(*common_columns, "length(content) AS content_chars"),
        ]
    )


def _get_measure_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in rows.dtypes
        if dtype == "double" or name in _ANALYST_COUNT_COLUMNS
    ]


def _get_extra_columns(rows: DataFrame) -> list[str]:
    known_columns = {
        *FACT_KEY,
        *_CONTEXT_COLUMNS,
        *LINEAGE_COLUMNS,
        *_FILING_COLUMNS,
        *_get_measure_columns(rows),
    }
    return [name for name in rows.columns if name not in known_columns]


def _union_unpacked_facts(dfs_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Union all metric types into one schema. Values are held in arrays to keep map keys out of sorts and shuffles."""

    def reshape(metric_type: str, rows: DataFrame) -> DataFrame:
        return rows.filter("symbol IS NOT NULL").selectExpr(
            "symbol",
            "date",
            f"{literal(metric_type)} AS metric_type",
            *schema_cast_exprs(rows, _CONTEXT_COLUMNS),
            *(
                name
                for name in rows.columns
                if name in LINEAGE_COLUMNS or name in ratios.INPUT_COLUMNS
            ),
            f"{bags.columns_to_array(_get_measure_columns(rows), 'double')} AS measures",
            f"{bags.columns_to_array(_get_extra_columns(rows), 'string')} AS leftovers",
        )

    return union_all(
        reshape(metric_type, df) for metric_type, df in dfs_by_type.items()
    )


def _pack_facts(
    facts: DataFrame, dfs_by_type: Mapping[str, DataFrame], is_valued: bool
) -> DataFrame:
    def build_keys_expr(get_columns: Callable[[DataFrame], list[str]]) -> str:
        map_args = ", ".join(
            f"{literal(metric_type)}, array({literals(get_columns(df))})"
            for metric_type, df in dfs_by_type.items()
        )
        return f"CAST(map({map_args}) AS map<string,array<string>>)[metric_type]"

    keys_expr = build_keys_expr(_get_measure_columns)
    values_expr = "measures"
    if is_valued:
        derived = ratios.derived_metrics(facts.columns)
        keys_expr = f"concat({keys_expr}, array({literals(derived)}))"
        values_expr = f"concat({values_expr}, array({', '.join(derived.values())}))"
    return facts.selectExpr(
        *FACT_KEY,
        *_CONTEXT_COLUMNS,
        f"{fiscal_quarter('period')} AS fiscalquarter",
        f"{bags.arrays_to_map(keys_expr, values_expr)} AS metric_values",
        f"{bags.arrays_to_map(build_keys_expr(_get_extra_columns), 'leftovers')} AS attributes",
        *(name for name in facts.columns if name in LINEAGE_COLUMNS),
    )


def _to_documents(metric_type: str, rows: DataFrame) -> DataFrame:
    source_columns = {
        field: [name for name in names if name in rows.columns]
        for field, names in _TEXT_COLUMN_MAPPING[metric_type].items()
    }
    known_columns = {
        "symbol",
        "fiscalquarter",
        *_TEXT_CONTEXT_COLUMNS,
        *_TEXT_SOURCE_COLUMNS,
        *LINEAGE_COLUMNS,
    }
    date_args = ", ".join(
        [
            *(f"try_cast({name} AS date)" for name in source_columns["date"]),
            "date(NULL)",
        ]
    )
    return rows.filter("symbol IS NOT NULL").selectExpr(
        "symbol",
        f"coalesce({date_args}) AS date",
        f"{literal(metric_type)} AS metric_type",
        *schema_cast_exprs(rows, _TEXT_CONTEXT_COLUMNS),
        *(
            f"{next(iter(source_columns[field]), 'string(NULL)')} AS {field}"
            for field in ("title", "content")
        ),
        f"{bags.columns_to_map([name for name in rows.columns if name not in known_columns], 'string')} AS metadata",
        *(name for name in rows.columns if name in LINEAGE_COLUMNS),
    )
