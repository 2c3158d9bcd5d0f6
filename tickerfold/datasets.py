"""Dataset definitions for the data service: each dataset's API endpoint and table schema.

Column names are the service's field names in lowercase, including misspellings such as ``fillingdate``.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from tickerfold.functions.numbers import bullish
from tickerfold.functions.periods import utc_day, year_end
from tickerfold.tables import ACCEPTED, LINEAGE_COLUMNS, Columns, Table, columns


@dataclass(frozen=True, eq=False)
class Dataset:
    """A service endpoint and its typed table.

    ``fields`` are normally present, while ``rare_fields`` are only available on some service plans. ``spellings``
    maps column names to source field names where they differ. ``computed`` holds SQL expressions that replace or
    add columns after type conversion. ``day`` is the SQL expression for the date of a row's key.
    """

    source: str
    path: str
    table_name: str
    metric_type: str | None
    fields: Columns
    rare_fields: Columns = field(default_factory=dict)
    key: tuple[str, ...] = ("symbol", "date")
    spellings: dict[str, str] = field(default_factory=dict)
    computed: dict[str, str] = field(default_factory=dict)
    day: str = "date"

    @property
    def table(self) -> Table:
        """The typed table: dataset fields followed by lineage columns, partitioned by year and sorted by symbol."""
        schema = self.fields | LINEAGE_COLUMNS
        return Table(
            self.table_name,
            schema,
            self.key,
            sort_by=("symbol",),
            day=self.day,
            state=ACCEPTED,
        )

    @property
    def file_prefix(self) -> str:
        """The prefix of this dataset's staged file names, up to the first underscore."""
        return self.source.partition("_")[0]

    def widened(self) -> Dataset:
        """Return a copy of this dataset with ``rare_fields`` merged into ``fields``."""
        return replace(self, fields=self.fields | self.rare_fields, rare_fields={})


_DATED_COLUMNS = columns(string="data_source symbol", date="date")
_PERIOD_COLUMNS = _DATED_COLUMNS | columns(
    string="period reportedcurrency", int="fiscalyear"
)
_FILING_COLUMNS = _PERIOD_COLUMNS | columns(
    string="cik link", date="fillingdate accepteddate"
)
_REQUEST_COLUMNS = columns(int="year quarter")
_OPTIONAL_FILING_COLUMNS = _REQUEST_COLUMNS | columns(string="calendaryear finallink")
_TEXT_COLUMNS = _DATED_COLUMNS | columns(
    string="period title content summary source url category publisher",
    int="fiscalyear year quarter",
    date="publisheddate",
)

MARGINS = (
    "grossprofitmargin",
    "ebitmargin",
    "ebitdamargin",
    "operatingprofitmargin",
    "pretaxprofitmargin",
    "continuousoperationsprofitmargin",
    "netprofitmargin",
)

INCOME = Dataset(
    "income_statement",
    "/income-statement",
    "income_statements",
    "income",
    _FILING_COLUMNS
    | columns(
        double="""revenue costofrevenue grossprofit researchanddevelopmentexpenses generalandadministrativeexpenses
        sellingandmarketingexpenses operatingexpenses operatingincome interestexpense ebitda netincome eps
        epsdiluted weightedaverageshsout weightedaverageshsoutdil"""
    ),
    _OPTIONAL_FILING_COLUMNS
    | columns(
        double="""ebitdaratio income_before_tax income_tax_expense gross_profit_ratio
        comprehensive_income_net_of_tax effective_tax_rate"""
    ),
)

BALANCE = Dataset(
    "balance_sheet_statement",
    "/balance-sheet-statement",
    "balance_sheets",
    "balance",
    _FILING_COLUMNS
    | columns(
        double="""cashandcashequivalents shortterminvestments netreceivables inventory totalcurrentassets
        propertyplantequipmentnet goodwill totalassets accountspayable shorttermdebt totalcurrentliabilities
        longtermdebt totalliabilities totalstockholdersequity totaldebt netdebt"""
    ),
    _OPTIONAL_FILING_COLUMNS
    | columns(
        double="""cashandshortterminvestments intangibleassets other_current_assets other_non_current_assets
        deferred_revenue deferred_tax_liabilities_non_current preferred_stock common_stock retained_earnings
        accumulated_other_comprehensive_income_loss othertotalstockholdersequity totalinvestments
        totalliabilitiesandtotalequity"""
    ),
)

CASH_FLOW = Dataset(
    "cash_flow_statement",
    "/cash-flow-statement",
    "cash_flow_statements",
    "cash_flow",
    _FILING_COLUMNS
    | columns(
        double="""netincome depreciationandamortization stockbasedcompensation changeinworkingcapital
        cashfromoperations capitalexpenditure acquisitionsnet cashfrominvesting debtrepayment
        commonstockrepurchased dividendspaid cashfromfinancing freecashflow"""
    ),
    _OPTIONAL_FILING_COLUMNS
    | columns(
        double="""commonstockissued operating_cash_flow inventory_changes accounts_receivables_changes
        accounts_payables_changes net_cash_used_provided_by_operating_activities purchases_of_investments
        sales_maturities_of_investments payments_for_acquisition_of_business effect_of_forex_changes_on_cash
        net_change_in_cash"""
    ),
)

RATIOS = Dataset(
    "ratios",
    "/ratios",
    "financial_ratios",
    "ratio",
    _PERIOD_COLUMNS
    | dict.fromkeys(MARGINS, "double")
    | columns(double="currentratio roe roa enterprisevalueoverebitda"),
    _REQUEST_COLUMNS
    | columns(
        double="""peratio pegration payoutratio quickratio cashration grosseprofitmargin debtratio debtequityratio
        dividendyield dividendyielttm dividendyieldpercentagettm pbratiottm ptbratiottm evtorevenue evtocff
        earningsyield dividend"""
    ),
)

ESTIMATES = Dataset(
    "analyst_estimates",
    "/analyst-estimates",
    "analyst_estimates",
    "analyst",
    _DATED_COLUMNS
    | columns(
        string="period",
        date="estimatedate",
        double="revenuelow revenuehigh revenueavg ebitdaavg netincomeavg epslow epshigh epsavg",
        int="fiscalyear numanalystsrevenue numanalystseps",
    ),
    _REQUEST_COLUMNS
    | columns(
        string="estimatetype",
        int="numberofanalysts",
        double="""estimate revenue ebitda ebitdalow ebitdahigh ebitlow ebithigh ebitavg netincome netincomelow
        netincomehigh sgaexpenselow sgaexpensehigh sgaexpenseavg eps""",
    ),
)

ENTERPRISE_VALUES = Dataset(
    "enterprise_values",
    "/enterprise-values",
    "enterprise_values",
    "enterprise_value",
    _DATED_COLUMNS
    | columns(
        double="stockprice numberofshares marketcapitalization minuscashandcashequivalents addtotaldebt enterprisevalue"
    ),
)

CASH_FLOW_MODELS = Dataset(
    "dcf",
    "/custom-discounted-cash-flow",
    "discounted_cash_flow",
    "dcf",
    _DATED_COLUMNS
    | columns(
        string="year",
        double="""revenue capitalexpenditure operatingcashflow freecashflow price beta dilutedsharesoutstanding wacc
        longtermgrowthrate terminalvalue enterprisevalue netdebt equityvaluepershare""",
    ),
    columns(
        double="""revenuepercentage capitalexpenditurepercentage costofdebt taxrate aftertaxcostofdebt riskfreerate
        marketriskpremium costofequity totaldebt totalequity totalcapital debtweighting equityweighting pvlfcf
        sumpvlfcf presentterminalvalue equityvalue freecashflowt1 operatingcashflowpercentage"""
    ),
    key=("symbol", "date", "year"),
    computed={"date": f"coalesce(date, {year_end('year')})"},
)

TRANSCRIPTS = Dataset(
    "earning_call_transcript",
    "/earning-call-transcript",
    "earnings_transcripts",
    "transcript",
    _TEXT_COLUMNS,
    columns(int="fiscalquarter"),
)

NEWS = Dataset(
    "news_press_releases",
    "/news/press-releases",
    "company_news",
    "news",
    _TEXT_COLUMNS,
    columns(string="image"),
    key=("symbol", "date", "publisheddate", "url"),
    day="coalesce(publisheddate, date)",
)

PRICE_TARGETS = Dataset(
    "price_target_news",
    "/price-target-news",
    "price_targets",
    None,
    columns(
        string="data_source symbol news_url news_title news_publisher news_base_url analyst_name analyst_company",
        timestamp="published_date",
        double="price_target adj_price_target price_when_posted",
        int="bullish",
    ),
    key=("symbol", "published_date", "coalesce(analyst_name, '')", "price_target"),
    spellings={
        "published_date": "publishedDate",
        "news_url": "newsURL",
        "news_title": "newsTitle",
        "news_publisher": "newsPublisher",
        "news_base_url": "newsBaseURL",
        "analyst_name": "analystName",
        "analyst_company": "analystCompany",
        "price_target": "priceTarget",
        "adj_price_target": "adjPriceTarget",
        "price_when_posted": "priceWhenPosted",
    },
    computed={
        "bullish": bullish("price_target", "price_when_posted"),
        "data_source": "'price_target_news'",
    },
    day=utc_day("published_date"),
)

# Peer lists are edges between companies, so they have an endpoint but no typed table of this kind.
PEERS_SOURCE = "stock_peers"
PEERS_PATH = "/stock-peers"

STATEMENTS = (INCOME, BALANCE, CASH_FLOW)
NUMERIC_DATASETS = (*STATEMENTS, RATIOS, ESTIMATES, ENTERPRISE_VALUES, CASH_FLOW_MODELS)
TEXT_DATASETS = (TRANSCRIPTS, NEWS)
DATASETS = (*NUMERIC_DATASETS, *TEXT_DATASETS, PRICE_TARGETS)
WIDE_DATASETS = tuple(dataset.widened() for dataset in DATASETS)
